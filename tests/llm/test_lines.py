import random
import tracemalloc

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    apply_random_edits,
    numbered,
    random_words,
    split_words,
)
from tillhouse.llm.lines import (
    _remove_lines,
    remove_similar_lines,
    is_within_edit_distance,
)


def edit_distance(left, right):
    row = list(range(len(right) + 1))
    for i, a in enumerate(left, 1):
        prev_row, row = row, [i]
        for j, b in enumerate(right):
            row.append(min(prev_row[j] + (a != b), prev_row[j + 1] + 1, row[-1] + 1))
    return row[-1]


def brute_force(rows, max_edits, min_words):
    def is_near_duplicate(a, b):
        return (
            a == b
            or min(len(a), len(b)) >= min_words
            and abs(len(a) - len(b)) <= max_edits >= edit_distance(a, b)
        )

    seen_lines = []
    for doc_id, text in sorted(rows):
        lines, retained_lines = (text or "").split("\n"), []
        for line in lines:
            words = split_words(line)
            if not words or not any(
                is_near_duplicate(words, other) for other in seen_lines
            ):
                retained_lines.append(line)
            seen_lines.append(words)
        yield doc_id, "\n".join(retained_lines), sum(
            bool(split_words(line)) for line in lines
        ), len(lines) - len(retained_lines)


@pytest.mark.parametrize(("edits", "min_words"), [(0, 6), (1, 6), (1, 1), (2, 5)])
def test_line_dedup_matches_brute_force(spark, edits, min_words):
    rng = random.Random(edits)
    templates = [
        random_words(rng, rng.randrange(3, 14), vocab_size)
        for vocab_size in (3, 5000)
        for _ in range(15)
    ]

    def make_line():
        return rng.choice([" ", "  ", "\t"]).join(
            apply_random_edits(rng, rng.choice(templates), rng.randrange(5), 20)
        )

    texts = [
        "\n".join(
            rng.choice([make_line(), make_line(), make_line(), " "])
            for _ in range(rng.randrange(7))
        )
        for _ in range(90)
    ]
    rows = numbered(
        texts
        + [
            text
            for text in EDGE_CASE_TEXTS * 2
            if edits < 2 or len(split_words(text)) < 100
        ]
    )
    deduped_df = remove_similar_lines(
        create_corpus(spark, rows), edits, min_words, block_bytes=8000
    )
    assert rows_of(deduped_df) == list(brute_force(rows, edits, min_words))


@settings(max_examples=500)
@given(st.text("abc", max_size=7), st.text("abc", max_size=7), st.integers(0, 3))
def test_bounded_check_matches_full_edit_distance(left, right, max_edits):
    assert is_within_edit_distance(left, right, max_edits) == (
        edit_distance(left, right) <= max_edits
    )


def test_keeps_one_line_from_large_near_duplicate_cluster(spark):
    docs = spark.range(50_000).selectExpr(
        "id AS doc_id", "concat('posted by user', id, ' in the main forum') AS text"
    )
    assert rows_of(
        remove_similar_lines(docs).filter("n_removed = 0").select("doc_id")
    ) == [(0,)]


def test_deduplicates_lines_across_identical_rows(spark):
    assert rows_of(remove_similar_lines(create_corpus(spark, [(1, "a b\nc")] * 2))) == [
        (1, "", 2, 2),
        (1, "a b\nc", 2, 0),
    ]


def test_large_block_is_processed_in_small_batches(spark):
    unique_lines = [" ".join(f"w{i}x{j}" for j in range(12)) for i in range(12_000)]
    texts = [
        f"{line}\n{unique_lines[i // 2]} more\n{i}"
        for i, line in enumerate(unique_lines)
    ]
    deduped_df = remove_similar_lines(
        create_corpus(spark, list(enumerate(texts)))
    ).select("doc_id", "text")
    assert rows_of(deduped_df) == [
        (i, f"{line}\n{i}") for i, line in enumerate(unique_lines)
    ]

    block = pa.table({"text": texts})
    tracemalloc.start()
    _remove_lines(block, pa.table({"place": [1]}))
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert peak_bytes < block.nbytes
