"""Find personal data by fixed formats, and further identifiers by the contexts in which those formats occur.

Matches of the formats, labelled values and any identifiers that the caller knows are the seeds. The words around them
are lexical patterns, and every token that looks like an identifier is an instance of the patterns around it.
Confidence then flows back and forth on this graph, as in Agichtein and Gravano, "Snowball" (2000). Only DataFrame
functions are used.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.corpus import normalize_documents, unpack_document
from tillhouse.operators.joins import attach
from tillhouse.session import materialize

# Possessive quantifiers and lookbehinds do not affect the matches. They prevent quadratic time and stack overflows on
# long character runs.
FORMAT_PATTERNS = {
    "email": r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
DISCOVERED_KIND = "identifier"
PII_KINDS = (*FORMAT_PATTERNS, DISCOVERED_KIND)

# Field names that precede a secret or personal identifier, as in "password: ..." or "API_KEY = ...".
LABELS = (
    *(
        "password",
        "passwd",
        "passphrase",
        "pin",
        "secret",
        "token",
        "api key",
        "access key",
        "secret key",
    ),
    *(
        "ssn",
        "social security number",
        "passport number",
        "tax id",
        "iban",
        "account number",
        "customer id",
    ),
)

# An unlabelled candidate: six or more token characters, including a digit. A space is allowed between two digits.
_TOKEN_CHAR = r"[\w.@/-]"
_CANDIDATE_PATTERN = rf"(?<!{_TOKEN_CHAR})(?=[A-Za-z_.@/-]*+[0-9])(?:[.@/-]*+\w|(?<=[0-9])\x20(?=[0-9])){{6,}}+"
_LABEL_SEPARATOR = r"""["']?\h*+[:=](?:[=>]++(?=\h))?+\h*+"""
# A space inside a labelled value, such as between the groups of an account number.
_GROUP_SEPARATOR = r"(?<=[0-9])\x20(?=[0-9])|(?<=[0-9A-Z]{4})\x20(?=[0-9A-Z]{2,4}\b)"
# A known instance must not start or end mid-word. Caseless scripts are exempt, as they may lack spaces between words.
_WORD_CHAR = r"[\p{Lu}\p{Ll}\pN]"
_SUBTOKEN_PATTERN = rf"(?s){_WORD_CHAR}++|."
_SUBTOKEN_BOUNDARY = rf"(?:(?<!{_WORD_CHAR})|(?!{_WORD_CHAR}))"
# Scans are indexed in FORMAT_PATTERNS order, followed by the three identifier scans.
_SLOTS, _LABELLED, _KNOWN = range(len(FORMAT_PATTERNS), len(FORMAT_PATTERNS) + 3)
_CONTEXT_CHARS = 64
# Pseudocount of unconfirmed instances per pattern, so that a few chance matches cannot produce high confidence.
_CONFIDENCE_SMOOTHING = 1.0


def find_personal_data(
    docs: DataFrame,
    iterations: int = 3,
    min_confidence: float = 0.5,
    min_support: int = 2,
    labels: Sequence[str] = LABELS,
    known: DataFrame | None = None,
) -> DataFrame:
    """Add PII ``spans``, each with ``start`` and ``end`` (code points, end exclusive), ``kind`` and ``confidence``.

    Each format is matched independently, leftmost first and without overlap. IP addresses require octets up to 255,
    card numbers 14 to 19 digits that pass the Luhn check, and phone numbers 10 to 15 digits. A context pattern is
    accepted once it has ``min_support`` distinct confirmed instances and reaches ``min_confidence``. The instances it
    extracts are then confirmed wherever they occur, and become ``identifier`` spans unless they overlap a format
    match. Spans are sorted by start, then kind.

    A value following one of ``labels`` and a colon or equals sign is a seed regardless of format. It extends to its
    closing quote or, if unquoted, to the next whitespace that does not separate groups of a number, excluding any
    trailing period, comma or semicolon. An unquoted passphrase extends to the end of the line. Each value in the
    ``instance`` column of ``known``, which can be any size, is also a seed regardless of format wherever it matches on
    word boundaries. Both types of seed are marked in full unless contained in another span. Any other token must have
    at least six characters, including a digit.

    Null or empty text has no spans. Duplicate texts and rows get the same spans and add no support. See the
    ``corpus`` module for the handling of ids, other columns and empty input.
    """
    docs = normalize_documents(docs)
    if known is not None:
        known = (
            known.select(F.col("instance").cast("string"))
            .filter("instance != ''")
            .distinct()
        )
    candidates = materialize(_extract_mentions(docs, labels, known))
    mentions = candidates.filter("NOT covered")
    seeds = candidates.filter("seed").select("instance")
    instances = _bootstrap_instances(
        mentions, seeds, iterations, min_confidence, min_support
    )
    span = F.struct("start", F.col("kind").alias("rank"), "end", "confidence")
    sorted_spans = F.sort_array(F.collect_list(span))
    output_spans = F.transform(
        sorted_spans,
        lambda s: F.struct(
            s.start.alias("start"),
            s.end.alias("end"),
            F.lit(list(PII_KINDS))[s.rank].alias("kind"),
            s.confidence.alias("confidence"),
        ),
    )
    spans_by_doc = (
        attach(mentions, instances, ["instance"])
        .groupBy("version")
        .agg(output_spans.alias("spans"))
    )
    joined = docs.select(_document_version_key(), F.struct("*").alias("document")).join(
        spans_by_doc, "version", "left"
    )
    return unpack_document(joined, {"spans": F.coalesce("spans", F.array())})


def redact_spans(text: str = "text", spans: str = "spans") -> Column:
    """Replace each span in the text with its kind in brackets, skipping spans contained in earlier ones."""

    def redact_span(acc: Column, span: Column) -> Column:
        gap = F.substr(F.col(text), acc.end + 1, span.start - acc.end)
        redacted = F.concat(acc.text, gap, F.format_string("[%s]", span.kind))
        return F.when(
            span.end > acc.end, F.struct(redacted.alias("text"), span.end.alias("end"))
        ).otherwise(acc)

    initial = F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("end"))
    return F.aggregate(
        spans,
        initial,
        redact_span,
        lambda acc: F.concat(acc.text, F.substr(F.col(text), acc.end + 1)),
    )


def _document_version_key() -> Column:
    return F.struct("doc_id", F.xxhash64("text").alias("digest")).alias("version")


def _extract_mentions(
    docs: DataFrame, labels: Sequence[str], known: DataFrame | None
) -> DataFrame:
    """Extract PII mentions with their offsets and context patterns.

    Mentions are valid format matches, labelled values, known instances and candidates that overlap no format match.
    An identifier contained in a seed is flagged as ``covered``, so each occurrence yields one span and counts once
    towards support.
    """
    has_digit = F.col("text").rlike("[0-9]")
    prefilters = {
        "email": F.col("text").contains("@"),
        "phone": F.col("text").contains("+"),
    }
    scans = [
        F.when(prefilters.get(kind, F.col("has_digit")), _scan(F.lit(pattern)))
        for kind, pattern in {
            **FORMAT_PATTERNS,
            DISCOVERED_KIND: _CANDIDATE_PATTERN,
        }.items()
    ]
    if labels:
        scans.append(_build_labelled_value_scan(labels))
    scanned = docs.select(
        _document_version_key(), "text", has_digit.alias("has_digit")
    ).select(
        "version",
        F.lit("").alias("sought"),
        F.posexplode(F.array(*scans)).alias("kind", "scan"),
    )
    if known is not None:
        scanned = scanned.unionByName(_build_known_instance_scans(docs, known))
    segment = F.posexplode(F.arrays_zip("scan.before", "scan.match")).alias(
        "number", "part"
    )
    segments = (
        scanned.filter("size(scan.match) > 0")
        .select("version", "kind", "sought", segment)
        .select(
            "version",
            "kind",
            "sought",
            "number",
            F.col("part.match").alias("instance"),
            (F.length("part.before") + F.length("part.match")).alias("advance"),
            F.right("part.before", F.lit(_CONTEXT_CHARS)).alias("left"),
            F.left("part.before", F.lit(_CONTEXT_CHARS)).alias("opening"),
        )
        .repartition("version")
        .distinct()
    )
    scan_window = Window.partitionBy("version", "kind", "sought").orderBy("number")
    with_offsets = segments.withColumns(
        {
            "end": F.sum("advance").over(scan_window),
            "right": F.lead("opening").over(scan_window),
        }
    )
    valid_matches = with_offsets.filter(
        F.isnotnull("instance") & _is_valid()
    ).withColumns(
        {
            "start": F.col("end") - F.length("instance"),
            "seed": F.col("kind") < len(FORMAT_PATTERNS),
        }
    )
    doc_window = Window.partitionBy("version")
    seed_end = F.max(F.when(F.col("seed"), F.col("end"))).over(
        doc_window.orderBy("start")
    )
    seed_start = F.min(F.when(F.col("seed"), F.col("start"))).over(
        doc_window.orderBy(F.desc("start"))
    )
    overlaps_seed = F.coalesce(
        (seed_end > F.col("start")) | (seed_start < F.col("end")), F.lit(False)
    )
    filtered_matches = valid_matches.withColumn("overlapped", overlaps_seed).filter(
        f"kind != {_SLOTS} OR NOT overlapped"
    )
    with_seed_flag = filtered_matches.withColumn(
        "seed", (F.col("kind") != _SLOTS) | _follows_label(labels)
    )
    preceding_window = doc_window.orderBy(
        "start", F.desc("end"), F.desc("seed"), "kind"
    ).rowsBetween(Window.unboundedPreceding, -1)
    max_prior_seed_end = F.coalesce(
        F.max(F.when(F.col("seed"), F.col("end"))).over(preceding_window), F.lit(0)
    )
    is_covered = (
        (F.col("kind") >= _SLOTS) & (max_prior_seed_end >= F.col("end"))
    ).alias("covered")
    mentions = with_seed_flag.select(
        "version",
        "kind",
        "start",
        "end",
        "instance",
        "seed",
        is_covered,
        _build_context_patterns().alias("patterns"),
    )
    return mentions.withColumn(
        "kind", F.least("kind", F.lit(PII_KINDS.index(DISCOVERED_KIND)))
    )


def _scan(pattern: Column) -> Column:
    """Return a struct of the regex matches and the text segments before each match and after the last."""
    return F.struct(
        F.split("text", pattern).alias("before"),
        F.regexp_extract_all("text", pattern, 0).alias("match"),
    )


def _build_label_regex(labels: Sequence[str]) -> str:
    alternatives = "|".join(
        "[ _-]?".join(map(re.escape, label.split())) for label in labels
    )
    return rf"(?<!\pL)(?iu:{alternatives})"


def _follows_label(labels: Sequence[str]) -> Column:
    return (
        F.col("left").rlike(
            rf"""{_build_label_regex(labels)}{_LABEL_SEPARATOR}["']?\z"""
        )
        if labels
        else F.lit(False)
    )


def _build_labelled_value_scan(labels: Sequence[str]) -> Column:
    """Build a scan for values following labels. The empty capture group 2 matches only after a passphrase label."""
    label = _build_label_regex(labels)
    prefix = rf"""{label}(?:(?<=(?i:phrase))()|){_LABEL_SEPARATOR}(?!(?:""|'')(?!["']))["']*+"""
    quoted = [rf"(?<={quote})(?:[^{quote}\\\r\n]|\\.)++(?={quote})" for quote in "\"'"]
    next_field = rf"""{label}{_LABEL_SEPARATOR}(?:(?<=\h)|["'])"""
    unquoted = rf"(?:[.,;]*+(?!{next_field})[^\s.,;]|{_GROUP_SEPARATOR})++"
    value = "|".join([*quoted, r"\2\V*[^\s.,;]", unquoted])
    pattern = F.lit(f"({prefix})({value})")
    prefixes, values = (
        F.regexp_extract_all("text", pattern, group) for group in (1, 3)
    )
    before = F.zip_with(
        F.split("text", pattern),
        prefixes,
        lambda gap, prefix_text: F.concat_ws("", gap, prefix_text),
    )
    has_separator = F.col("text").contains(":") | F.col("text").contains("=")
    return F.when(
        has_separator & F.rlike("text", pattern),
        F.struct(before.alias("before"), values.alias("match")),
    )


def _build_known_instance_scans(docs: DataFrame, known: DataFrame) -> DataFrame:
    """Build a scan for each known instance in each text that contains it.

    The pairs are found with equi-joins: an instance's first subtoken and subtoken count determine which n-grams of
    a text to look up.
    """

    def extract_subtokens(column: str) -> Column:
        return F.regexp_extract_all(column, F.lit(_SUBTOKEN_PATTERN), 0)

    texts = docs.select(_document_version_key(), "text").distinct()
    prefix_index = known.select(
        F.get(extract_subtokens("instance"), 0).alias("piece"),
        F.size(extract_subtokens("instance")).alias("size"),
    )
    subtokens = texts.select(
        "version", F.posexplode(extract_subtokens("text")).alias("place", "piece")
    )
    starts = attach(subtokens, prefix_index.distinct(), ["piece"])
    ngrams = (
        texts.join(
            starts.groupBy("version").agg(
                F.collect_list(F.struct("place", "size")).alias("runs")
            ),
            "version",
        )
        .select("version", "runs", extract_subtokens("text").alias("pieces"))
        .select("version", "pieces", F.inline("runs"))
        .select(
            "version",
            F.expr("array_join(slice(pieces, place + 1, size), '') AS instance"),
        )
    )
    instances_by_doc = (
        attach(ngrams, known, ["instance"], "left_semi")
        .groupBy("version")
        .agg(F.collect_set("instance").alias("all"))
    )
    literal_pattern = F.concat(
        F.lit(_SUBTOKEN_BOUNDARY),
        F.regexp_replace("sought", r"\p{Punct}", r"\\$0"),
        F.lit(_SUBTOKEN_BOUNDARY),
    )
    pairs = texts.join(instances_by_doc, "version").select(
        "version", "text", F.explode("all").alias("sought")
    )
    return pairs.select(
        "version",
        "sought",
        F.lit(_KNOWN).alias("kind"),
        _scan(literal_pattern).alias("scan"),
    )


def _is_valid() -> Column:
    digits = F.regexp_replace("instance", "[^0-9]", "")
    luhn_doubled = F.lit([0, 2, 4, 6, 8, 1, 3, 5, 7, 9])
    reversed_digits = F.split(F.reverse(digits), "").cast("array<int>")
    luhn_terms = F.transform(
        reversed_digits,
        lambda digit, index: F.when(index % 2 == 1, luhn_doubled[digit]).otherwise(
            digit
        ),
    )
    checks = {
        "ip": F.forall(
            F.split("instance", r"\."), lambda octet: octet.try_cast("int") <= 255
        ),
        "card": F.length(digits).between(14, 19)
        & (F.aggregate(luhn_terms, F.lit(0), lambda acc, x: acc + x) % 10 == 0),
        "phone": F.length(digits).between(10, 15),
    }
    is_valid = F.lit(True)
    for kind, check in checks.items():
        is_valid = F.when(F.col("kind") == PII_KINDS.index(kind), check).otherwise(
            is_valid
        )
    return is_valid


def _build_context_patterns() -> Column:
    """Build a mention's contexts, including punctuation: one word before, two before, two after, and one each side."""
    left, right = (
        F.regexp_replace(F.lower(side), r"\s+", " ") for side in ("left", "right")
    )

    def extract_words(context: Column, pattern: str) -> Column:
        return F.regexp_substr(context, F.lit(pattern))

    previous_word = extract_words(left, r"\pL++\PL*+$")
    next_word = extract_words(right, r"^\PL*+\pL++")
    contexts = [
        (previous_word, F.lit("")),
        (extract_words(left, r"\pL++\PL++\pL++\PL*+$"), F.lit("")),
        (F.lit(""), extract_words(right, r"^\PL*+\pL++\PL++\pL++")),
        (previous_word, next_word),
    ]
    return F.array_compact(
        F.array(*(F.concat(before, F.lit("\n"), after) for before, after in contexts))
    )


def _bootstrap_instances(
    mentions: DataFrame,
    seeds: DataFrame,
    iterations: int,
    min_confidence: float,
    min_support: int,
) -> DataFrame:
    """Return the confirmed instances with their ``confidence``, which is 1 for seeds.

    A pattern's confidence is the smoothed mean over its instances, and an instance's is the maximum over its
    patterns, so confidence decays with each hop from the seeds. Decimal sums make the result independent of row order.
    """
    edges = materialize(
        mentions.select(F.explode("patterns").alias("pattern"), "instance").distinct()
    )
    seeds = seeds.withColumn("confidence", F.lit(1.0))
    confirmed = seeds.distinct()
    for _ in range(iterations):
        smoothed_mean = F.sum(F.col("confidence").cast("decimal(7, 6)")) / (
            F.count("*") + _CONFIDENCE_SMOOTHING
        )
        patterns = (
            attach(edges, confirmed, ["instance"], "left")
            .groupBy("pattern")
            .agg(
                F.count("confidence").alias("support"),
                smoothed_mean.alias("confidence"),
            )
            .filter(
                (F.col("support") >= min_support)
                & (F.col("confidence") >= min_confidence)
            )
        )
        extracted = attach(edges, patterns, ["pattern"]).select(
            "instance", "confidence"
        )
        confirmed = materialize(
            extracted.union(seeds)
            .groupBy("instance")
            .agg(F.max("confidence").alias("confidence"))
        )
    return confirmed
