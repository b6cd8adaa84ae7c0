"""Score toxicity using weak supervision (Ratner et al., "Data Programming", 2016).

Labeling functions (lexicons and regex patterns) vote on every document. A generative label model estimates their
accuracies and correlations from the votes. Its posterior labels train a linear classifier, which uses continuous
features where the labeling functions only apply thresholds. Manual labels are optional: they are used to learn
additional lexicons in any language and to anchor the label model.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.corpus import map_text_batches, normalize_documents
from tillhouse.llm.label_model import (
    ABSTAIN,
    NO,
    UNLABELLED,
    YES,
    LabelModel,
    fit_logistic,
)
from tillhouse.llm.words import (
    RollingHasher,
    WordSpans,
    to_uint64_windows,
    expand_ranges,
    find_group_bounds,
    mix64,
    sizes_to_offsets,
    iter_text_slices,
)
from tillhouse.session import materialize

# Abusive English words, by category.
SEED_LEXICONS = {
    "stupidity": "clown cretin dimwit dumb dumbass idiot idiotic idiots imbecile moron moronic morons stupid",
    "contempt": "despicable disgusting filth loser losers pathetic scum scumbag trash vermin worthless",
    "profanity": "asshole bastard bitch bullshit cunt dickhead fuck fucked fucker fucking shit shitty whore",
    "violence": "behead exterminate kill lynch murder slaughter strangle",
}

# Regex patterns for phrases and typography that indicate abuse.
PATTERNS = {
    "dismissal": r"(?i)shut up|go to hell|screw you|drop dead|kill yourself|nobody likes you",
    "hostility": r"(?i)i hate you|you people|you suck|you(?:'re| are) (?:such|nothing but) an? ",
    "masked_word": r"[A-Za-z]\*{2,}[A-Za-z]",
    "shouting": r"[A-Z]{3,} [A-Z]{3,}!{2,}",
}

# Lexicons are learned for whole words (0) and for prefixes of these byte lengths.
TERM_BYTES = (0, 4, 5, 6, 7, 8)
MIN_RATE_RATIO = 12
MIN_EVIDENCE = 12
PASSAGE_WORDS = 600
# A lexicon votes toxic when both the hit count and hit density reach these thresholds, and clean when it has no hits.
MIN_HITS, MIN_DENSITY = 2, 0.004

_LETTERS = np.array([byte >= 128 or chr(byte).isalpha() for byte in range(256)])


@dataclass(frozen=True)
class Voters:
    """Labeling functions: the lexicons, their union and ``PATTERNS``.

    Each lexicon is a pair of its ``TERM_BYTES`` entry and its term keys.
    """

    lexicons: tuple[tuple[int, np.ndarray], ...]

    def evidence(self, texts: pa.Array) -> np.ndarray:
        """Return per-text counts of words, distinct matched words, and hits for each labeling function.

        Patterns are matched against the full text. Everything else is counted in the passage with the most lexicon
        hits, so that surrounding clean text cannot dilute a toxic passage.
        """
        words = _split_alphabetic_words(texts)
        terms = _compute_term_keys(words)
        hits = [
            pc.is_in(terms[size], pa.array(keys)).to_numpy(zero_copy_only=False)
            for size, keys in self.lexicons
        ]
        rows, hit_indices = _select_densest_passage_words(
            words, np.flatnonzero(np.any(hits, axis=0))
        )
        unique_indices = np.unique(
            terms[0][hit_indices] + mix64(rows), return_index=True
        )[1]
        rows_by_feature = (
            rows[unique_indices],
            *(rows[mask[hit_indices]] for mask in hits),
            rows,
        )
        hit_counts = [
            np.bincount(feature_rows, minlength=len(texts))
            for feature_rows in rows_by_feature
        ]
        matched = [
            pc.match_substring_regex(texts, pattern).fill_null(False)
            for pattern in PATTERNS.values()
        ]
        return np.column_stack(
            [np.minimum(words.counts, PASSAGE_WORDS), *hit_counts, *matched]
        )

    def votes(self, evidence: np.ndarray) -> np.ndarray:
        sizes, _, hits, matched = self._parts(evidence)
        meets_thresholds = (hits >= MIN_HITS) & (hits >= MIN_DENSITY * sizes)
        lexicon_votes = np.select([meets_thresholds, hits == 0], [YES, NO], ABSTAIN)
        return np.hstack([lexicon_votes, np.where(matched, YES, ABSTAIN)])

    def features(self, evidence: np.ndarray) -> np.ndarray:
        sizes, n_distinct, hits, matched = self._parts(evidence)
        densities = hits / (hits + MIN_DENSITY * sizes + 1)
        capped_hits = np.minimum(hits[:, -1:], [1, 2, 3])
        return np.hstack(
            [
                np.ones_like(sizes),
                np.log1p(sizes),
                np.minimum(n_distinct, 3),
                capped_hits,
                densities,
                matched,
            ]
        )

    def _parts(self, evidence: np.ndarray) -> list[np.ndarray]:
        width = 3 + len(self.lexicons) + len(PATTERNS)
        return np.split(
            evidence.reshape(-1, width), [1, 2, width - len(PATTERNS)], axis=1
        )


@dataclass(frozen=True)
class ToxicityModel:
    voters: Voters
    label_model: LabelModel
    weights: np.ndarray

    def probability(self) -> Column:
        """Return the probability that a document is toxic, based only on its full ``text``."""
        voters, weights = self.voters, self.weights
        logit = map_text_batches(
            lambda texts: pa.array(
                (voters.features(voters.evidence(texts)) * weights).sum(1)
            ),
            "double",
        )
        return 1 / (1 + F.exp(-logit))

    def score(self, docs: DataFrame) -> DataFrame:
        """Add a ``score`` column. Identical texts score the same; null texts get the low score of an empty text."""
        return normalize_documents(docs).withColumn("score", self.probability())

    def keep_clean(self, docs: DataFrame, threshold: float) -> DataFrame:
        """Return the documents that score below ``threshold``."""
        return normalize_documents(docs).filter(self.probability() < threshold)


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    seed_lexicons: Mapping[str, str] = SEED_LEXICONS,
    max_labelled: int = 10_000,
    max_terms: int = 20_000,
    max_training_rows: int = 100_000,
) -> ToxicityModel:
    """Fit a model on the documents and ``labels`` (``doc_id``, ``toxic`` as 0 or 1), which may be empty.

    Up to ``max_terms`` terms are learned from up to ``max_labelled`` labels per class. The label model is fitted on
    the votes for all documents, and the classifier on up to ``max_training_rows`` documents with their posterior
    labels. Sampling uses a hash of the id, so results are deterministic.

    Null labels are ignored, and conflicting labels resolve to toxic. An empty corpus produces a model that treats
    every document as clean. See the ``corpus`` module for the handling of ids and other columns.
    """
    docs = normalize_documents(docs).select("doc_id", "text")
    valid_labels = labels.selectExpr("doc_id", "int(toxic)").filter("toxic IN (0, 1)")
    doc_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    clean, toxic = (
        _sample_up_to(doc_labels.filter(F.col("toxic") == label), max_labelled)
        for label in (0, 1)
    )
    label_sample = F.broadcast(materialize(clean.union(toxic)))
    seeds = [
        (0, _compute_term_keys(_split_alphabetic_words(pa.array([lexicon])))[0])
        for lexicon in seed_lexicons.values()
    ]
    voters = Voters(
        (*seeds, *_learn_lexicons(docs.join(label_sample, "doc_id"), max_terms))
    )

    def compute_votes(texts: pa.Array) -> pa.Array:
        evidence = voters.evidence(texts)
        return pa.StructArray.from_arrays(
            [list(evidence), list(voters.votes(evidence))], ["evidence", "votes"]
        )

    votes_col = map_text_batches(
        compute_votes, "evidence array<long>, votes array<long>"
    ).alias("poll")
    doc_votes = materialize(docs.select("doc_id", votes_col).select("doc_id", "poll.*"))
    # Safe to collect: the number of vote patterns is bounded by the labeling functions, regardless of corpus size.
    vote_counts = (
        doc_votes.join(doc_labels, "doc_id", "left")
        .fillna({"toxic": UNLABELLED})
        .groupBy("votes", "toxic")
        .count()
    )
    empty_evidence = voters.evidence(pa.array([""]))
    vote_patterns = [
        (voters.votes(empty_evidence)[0], 0, 1),
        *sorted(vote_counts.collect()),
    ]
    votes, classes, counts = map(np.array, zip(*vote_patterns, strict=True))
    label_model = LabelModel.fit(votes, counts, classes)

    training_sample = (
        _sample_up_to(doc_votes, max_training_rows).select("evidence").toArrow()
    )
    evidence = np.concatenate(
        [empty_evidence[0], pc.list_flatten(training_sample["evidence"]).to_numpy()]
    )
    weights = fit_logistic(
        voters.features(evidence), label_model.posterior(voters.votes(evidence))
    )
    return ToxicityModel(voters, label_model, weights)


def _sample_up_to(df: DataFrame, max_rows: int) -> DataFrame:
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(1 << 48))
    return (
        df.filter(id_hash / (1 << 48) < max_rows / max(df.count(), 1))
        .orderBy(id_hash, *df.columns)
        .limit(max_rows)
    )


def _split_alphabetic_words(texts: pa.Array) -> WordSpans:
    return WordSpans(pc.ascii_lower(texts), _LETTERS)


def _compute_term_keys(words: WordSpans) -> dict[int, np.ndarray]:
    """Return each word's key per ``TERM_BYTES`` entry: its hash, or its prefix (zero if the word is too short)."""
    prefixes = to_uint64_windows(words.data)[words.starts]
    lengths = words.ends - words.starts
    return {
        size: (
            (prefixes << 64 - 8 * size) * (lengths >= size) if size else words.hashes()
        )
        for size in TERM_BYTES
    }


def _select_densest_passage_words(
    words: WordSpans, hit_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the text and word indices of the hits in each text's densest passage. Ties go to the earliest passage."""
    rows = np.searchsorted(words.bounds, hit_indices, "right") - 1
    ends = np.minimum(hit_indices + PASSAGE_WORDS, words.bounds[rows + 1])
    counts = np.searchsorted(hit_indices, ends) - np.arange(len(hit_indices))
    densest_starts = np.lexsort((-counts, rows))[find_group_bounds(rows)[:-1]]
    _, selected = expand_ranges(densest_starts, counts[densest_starts])
    return rows[selected], hit_indices[selected]


def _compute_minhash(texts: pa.Array) -> pa.Array:
    """Return each text's MinHash over five-word shingles. Near-duplicates usually share the same value."""
    words = _split_alphabetic_words(texts)
    counts = np.maximum(words.counts - 4, 1)
    rows, starts = expand_ranges(words.bounds[:-1], counts)
    keys = RollingHasher(words).of(
        starts, np.minimum(starts + 5, words.bounds[rows + 1])
    )
    return pa.array(
        np.minimum.reduceat(keys, sizes_to_offsets(counts)[:-1]).view(np.int64)
    )


def _count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Count term occurrences in toxic and clean texts, counting each distinct word once per text."""
    for batch in batches:
        for label in (0, 1):
            for texts in iter_text_slices(
                batch["text"].filter(pc.equal(batch["toxic"], label))
            ):
                words = _split_alphabetic_words(texts)
                terms = _compute_term_keys(words)
                rows = np.repeat(np.arange(len(texts)), words.counts)
                _, unique_indices = np.unique(terms[0] + mix64(rows), return_index=True)
                for size, keys in terms.items():
                    keys, counts = np.unique(keys[unique_indices], return_counts=True)
                    columns = [
                        np.full(len(keys), size),
                        keys.view(np.int64),
                        counts * label,
                        counts * (1 - label),
                    ]
                    yield pa.record_batch(
                        columns, names=["size", "term", "toxic", "clean"]
                    )


def _learn_lexicons(
    labelled: DataFrame, max_terms: int
) -> list[tuple[int, np.ndarray]]:
    """Select terms that are strongly and significantly overrepresented in toxic texts. Near-duplicates count once."""
    clusters = labelled.withColumn(
        "family", map_text_batches(_compute_minhash, "long")
    ).groupBy("family", "toxic")
    texts = clusters.agg(F.min("text").alias("text"))
    counts = texts.mapInArrow(
        _count_terms, "size long, term long, toxic long, clean long"
    )
    terms = materialize(
        counts.groupBy("size", "term").agg(
            *(F.sum(name).alias(name) for name in ("toxic", "clean"))
        )
    )
    total_toxic, total_clean = (
        terms.filter("size = 0").agg(F.sum("toxic"), F.sum("clean")).first()
    )
    top_terms = []
    if total_toxic and total_clean:
        toxic, clean = F.col("toxic"), F.col("clean")
        expected_rate = (toxic + clean) / (total_toxic + total_clean)
        llr = sum(
            F.when(
                observed > 0, observed * F.log(observed / (expected_rate * total))
            ).otherwise(0.0)
            for observed, total in ((toxic, total_toxic), (clean, total_clean))
        )
        is_predictive = (
            toxic / total_toxic >= MIN_RATE_RATIO * (clean + 0.5) / total_clean
        ) & (llr >= MIN_EVIDENCE)
        top_terms = (
            terms.filter(is_predictive & (F.col("term") != 0))
            .orderBy(-llr, "size", "term")
            .take(max_terms)
        )
    keys = [
        np.array([row.term for row in top_terms if row.size == size], np.int64)
        for size in TERM_BYTES
    ]
    return [
        (size, term_keys.view(np.uint64))
        for size, term_keys in zip(TERM_BYTES, keys, strict=True)
    ]
