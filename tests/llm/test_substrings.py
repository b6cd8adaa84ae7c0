import random

import pytest

from tests.compare import rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_corpus,
    apply_random_edits,
    numbered,
    random_words,
    split_words,
)
from tillhouse.llm import counting
from tillhouse.llm.substrings import remove_repeated_passages


def brute_force(rows, window):
    seen = set()
    for doc_id, text in sorted(rows):
        words, removed = split_words(text), set()
        for start in range(len(words) - window + 1):
            ngram = tuple(words[start : start + window])
            if ngram in seen:
                removed.update(range(start, start + window))
            seen.add(ngram)
        yield doc_id, [word for i, word in enumerate(words) if i not in removed], len(
            words
        ), len(removed)


def run_passage_dedup(spark, rows, window):
    deduped_df = remove_repeated_passages(
        create_corpus(spark, rows), window, block_bytes=8000
    )
    return [
        (doc_id, split_words(text), *counts)
        for doc_id, text, *counts in rows_of(deduped_df)
    ]


@pytest.fixture
def rows():
    rng = random.Random(1)
    passage = random_words(rng, 60)
    texts = [
        random_words(rng, rng.randrange(40))
        + apply_random_edits(rng, passage, rng.randrange(3))
        for _ in range(30)
    ]
    texts += [
        random_words(rng, rng.randrange(80), vocab_size)
        for vocab_size in (2, 3, 5000)
        for _ in range(20)
    ]
    return numbered([*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])


@pytest.mark.parametrize("window", [1, 4, 20])
def test_passage_dedup_matches_brute_force(spark, rows, window):
    assert run_passage_dedup(spark, rows, window) == list(brute_force(rows, window))


def test_saturated_sketch_does_not_affect_results(spark, rows, monkeypatch):
    monkeypatch.setattr(counting, "SKETCH_DEPTH", 1)
    monkeypatch.setattr(counting, "CELLS_PER_KEY", 1)
    assert run_passage_dedup(spark, rows, 6) == list(brute_force(rows, 6))


def test_preserves_whitespace_in_retained_text(spark):
    rows = [(1, " a b\tc\n"), (2, "x\n\na  b c y\tz"), (3, "q a b c"), (4, None)]
    deduped_df = remove_repeated_passages(create_corpus(spark, rows), window=3).select(
        "doc_id", "text"
    )
    assert rows_of(deduped_df) == [
        (1, " a b\tc\n"),
        (2, "x\n\ny\tz"),
        (3, "q"),
        (4, ""),
    ]


def test_deduplicates_passages_across_identical_rows(spark):
    deduped_df = remove_repeated_passages(
        create_corpus(spark, [(1, "a b c")] * 2), window=3
    )
    assert rows_of(deduped_df) == [(1, "", 3, 3), (1, "a b c", 3, 0)]
