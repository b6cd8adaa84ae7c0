"""PII detection and redaction tests. All addresses, numbers and account names are synthetic."""

import random
import re

from pyspark.sql import functions as F

from tests.compare import rows_of
from tests.llm.corpora import EDGE_CASE_TEXTS, create_corpus, numbered
from tillhouse.llm import pii
from tillhouse.llm.pii import find_personal_data, redact_spans


def extract_digits(text):
    return [int(char) for char in re.findall("[0-9]", text)]


def passes_luhn(digits):
    return (
        sum(
            sum(divmod(digit * (1 + i % 2), 10))
            for i, digit in enumerate(reversed(digits))
        )
        % 10
        == 0
    )


REFERENCE_FORMATS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda value: max(map(int, value.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([\x20-]?[0-9])+",
        lambda value: 14 <= len(extract_digits(value)) <= 19
        and passes_luhn(extract_digits(value)),
    ),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda value: 10 <= len(extract_digits(value)) <= 15,
    ),
}


def brute_force(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_FORMATS.items()
        for match in re.finditer(
            pattern, text if text and re.search("[0-9@]", text) else ""
        )
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def detect_spans(spark, rows, **options):
    results = find_personal_data(create_corpus(spark, rows), **options).collect()
    assert len(results) == len(rows)
    return {
        row.doc_id: [(span.kind, span.start, span.end) for span in row.spans]
        for row in results
    }


def test_format_spans_match_reference_and_never_overlap_discovered_identifiers(spark):
    rng = random.Random(7)
    parts = [
        "a@b.c",
        "_x@y.org",
        "10.0.0.1",
        "1.2.3.256",
        "0000000000255.0.0.1",
        "4111 1111 1111 1111",
        "ab12cd34",
    ]
    parts += [
        "4111-1111-1111-1112",
        "+1 (555) 010-0199",
        "+30569309025904",
        "😀é",
        *" .-@+1\n",
        " ",
        " to ",
    ]
    rows = numbered(
        ["".join(rng.choices(parts, k=rng.randrange(14))) for _ in range(400)]
        + EDGE_CASE_TEXTS
    )
    actual = detect_spans(spark, rows + rows[:20], min_confidence=0.3)
    for doc_id, text in rows:
        expected = brute_force(text)
        assert [span for span in actual[doc_id] if span[0] != "identifier"] == expected
        assert not any(
            a < end and start < b
            for _, a, b in set(actual[doc_id]) - set(expected)
            for _, start, end in expected
        )
    assert any(
        kind == "identifier" for spans in actual.values() for kind, _, _ in spans
    )


def test_identifiers_from_high_confidence_patterns_bootstrap_new_patterns(spark):
    texts = [f"Please reach me at user{i}@example.org any day." for i in range(60)]
    texts += [f"Please reach me at handle_{i}x." for i in range(8)]
    texts += [f"Logged in as handle_{i}x" for i in range(8)]
    texts += [f"The order total was 1000{i}.50 euros" for i in range(30)] + [
        "The order total was 10.0.0.1"
    ]
    rows = [
        *enumerate(texts),
        (1000, "Logged in as ghost_77"),
        (1001, "Please reach me at home tomorrow"),
    ]
    one_pass, two_pass = (
        detect_spans(spark, rows, iterations=count, min_confidence=0.6)
        for count in (1, 2)
    )
    assert (
        one_pass[60] == [("identifier", 19, 28)]
        and one_pass[68] == [("identifier", 13, 22)]
        and one_pass[1000] == []
    )
    assert two_pass[1000] == [("identifier", 13, 21)]
    assert not any(two_pass[doc_id] for doc_id in (*range(76, 106), 1001))


def test_labeled_and_known_values_seed_bootstrapping(spark):
    texts = [f'Sign in with DB_PASSWORD = "madeup{i}" when asked' for i in range(4)]
    texts += [f"My badge reads ZX-900{i}" for i in range(4)]
    texts += [
        "It was madeup0 all along",
        'Type "other77" when asked',
        "A spin: 123456",
        "Our token sold 250000 times",
    ]
    rows = list(enumerate(texts))
    known_df = spark.range(3).selectExpr("concat('ZX-900', id) AS instance")
    spans = detect_spans(spark, rows, known=known_df)
    actual = [
        texts[doc_id][start:end]
        for doc_id, _ in rows
        for _, start, end in spans[doc_id]
    ]
    assert actual == [
        *(f"{prefix}{i}" for prefix in ("madeup", "ZX-900") for i in range(4)),
        "madeup0",
        "other77",
    ]
    assert not any(detect_spans(spark, rows, iterations=1, labels=()).values())


def detect_substrings(spark, texts, **options):
    spans = detect_spans(spark, list(enumerate(texts)), iterations=1, **options)
    return {
        text: [text[start:end] for _, start, end in spans[doc_id]]
        for doc_id, text in enumerate(texts)
    }


def test_detects_full_labeled_value_in_any_format(spark):
    # These credentials are synthetic test data.
    expected = {
        "password: correcthorse": ["correcthorse"],
        "é😀 pin: 4821, PIN = 77.": ["4821", "77"],
        "use password=Tr0ub4dor&3x today": ["Tr0ub4dor&3x"],
        r'{"secret": "two \"odd\" words", "token": "", "pin": "1"}': [
            r"two \"odd\" words",
            "1",
        ],
        "passphrase: correct horse battery\nnext line": ["correct horse battery"],
        "iban: XX00 MADE 0000 11 is mine": ["XX00 MADE 0000 11"],
        "password=P@ss.word!x": ["P@ss.word", "P@ss.word!x"],
        "token = a@b.org": ["a@b.org"],
        "secret: password: nested": ["nested"],
        "a correcthorse ran 4821 miles with a spin: fast": [],
    }
    assert detect_substrings(spark, expected) == expected


def test_detects_known_value_in_any_format(spark):
    # These names and credentials are synthetic test data.
    known_values = [
        "Ann",
        "Ann Other",
        "4821",
        r"$(a\E)*&b",
        "张三",
        "ab12cd34",
        "Ann",
        "",
        None,
    ]
    expected = {
        "é😀 Ann Other met Ann.": ["Ann Other", "Ann"],
        "Annual 148210 and 4821": ["4821"],
        r"it is $(a\E)*&b now": [r"$(a\E)*&b"],
        "我是张三啊": ["张三"],
        "Ann-99999 has ab12cd34": ["Ann", "ab12cd34"],
        None: [],
    }
    known_df = spark.range(1).select(F.explode(F.lit(known_values)).alias("instance"))
    assert detect_substrings(spark, expected, known=known_df) == expected


def test_duplicates_do_not_increase_pattern_support(spark):
    rows = [*enumerate(["write to a1@example.org"] * 50), (99, "write to room12345")]
    assert detect_spans(spark, rows)[99] == []


def test_long_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "1" * 300_000,
        "1 " * 150_000,
        "a" * 300_000 + "@",
        "a@" + "b." * 100_000 + "c",
        "a@b.c " * 20_000,
    ]
    texts += ["a1" * 150_000, "-" * 300_000 + "1", "+1" + "(" * 300_000]
    spans = detect_spans(spark, list(enumerate(texts)))
    assert [len(spans[doc_id]) for doc_id in range(len(texts))] == [
        0,
        0,
        0,
        1,
        20_000,
        0,
        0,
        0,
    ]


def test_redaction_covers_overlapping_spans(spark):
    rows = [(1, "é a@b.org, +30569309025904!"), (2, "nothing"), (3, None)]
    redacted_df = find_personal_data(create_corpus(spark, rows)).select(
        "doc_id", redact_spans()
    )
    assert rows_of(redacted_df) == [
        (1, "é [email], [phone]!"),
        (2, "nothing"),
        (3, None),
    ]


def test_physical_plans_contain_no_python_udfs(spark, monkeypatch):
    captured_dfs = []
    original_materialize = pii.materialize
    monkeypatch.setattr(
        pii,
        "materialize",
        lambda df: captured_dfs.append(df) or original_materialize(df),
    )
    result = find_personal_data(
        spark.range(3).selectExpr("id AS doc_id", "'a@b.c' AS text")
    )
    plans = "".join(
        df._jdf.queryExecution().executedPlan().toString()
        for df in (*captured_dfs, result)
    )
    assert not re.search("Python|Pandas|Arrow", plans)
