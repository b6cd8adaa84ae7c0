import random
from itertools import combinations

import pytest

from tests.compare import assert_same_rows, rows_of
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    ascii_lower,
    create_corpus,
    apply_random_edits,
    numbered,
    random_words,
    split_words,
)
from tillhouse.llm import jaccard
from tillhouse.llm.jaccard import JaccardJoin, drop_near_duplicates


def shingles(text, size):
    words = split_words(ascii_lower(text))
    return frozenset(
        tuple(words[start : start + size])
        for start in range(max(len(words) - size + 1, bool(words)))
    )


def brute_force_similar_pairs(shingle_sets, threshold_pct):
    for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2):
        if left and 100 * len(left & right) >= threshold_pct * len(left | right):
            yield a, b, len(left & right) / len(left | right)


def components(shingle_sets, threshold_pct):
    clusters = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in brute_force_similar_pairs(shingle_sets, threshold_pct):
        merged = clusters[a] | clusters[b]
        clusters.update(dict.fromkeys(merged, merged))
    return sorted(
        (doc_id, len(shingle_sets[doc_id]), min(clusters[doc_id]))
        for doc_id in shingle_sets
    )


@pytest.fixture(scope="module")
def rows():
    """Generate near-threshold clusters (originals excluded), sliding-window chains and tiny-vocabulary texts."""
    rng, texts = random.Random(3), []
    for length in (5, 12, 30, 60, 90, 150, 400):
        original = window = random_words(rng, length)
        texts += [
            apply_random_edits(rng, original, rng.randrange(1, 3 + length // 60))
            for _ in range(20)
        ]
        texts += [window := window[1:] + random_words(rng, 1) for _ in range(12)]
    texts += [random_words(rng, rng.randrange(1, 30), 2) for _ in range(80)]
    return numbered([*map(" ".join, texts), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS])


@pytest.mark.parametrize(
    ("size", "percent", "boundary"),
    [(4, 85, None), (5, 80, 57), (2, 60, 1000), (3, 100, None)],
)
def test_components_match_brute_force(spark, rows, size, percent, boundary):
    join = JaccardJoin(
        create_corpus(spark, rows), size, percent / 100, boundary, block_bytes=50_000
    )
    assert rows_of(join.components()) == components(
        {doc_id: shingles(text, size) for doc_id, text in rows}, percent
    )


@pytest.mark.parametrize("boundary", [0, 57, 1000])
def test_finds_all_similar_pairs_regardless_of_boundary(
    spark, rows, boundary, monkeypatch
):
    monkeypatch.setattr(jaccard, "LIST_SLICE", 8)
    shingle_sets = {doc_id: shingles(text, 4) for doc_id, text in rows}
    canonical_ids = {
        doc_id: (
            min(
                other_id
                for other_id in shingle_sets
                if shingle_sets[other_id] == doc_shingles
            )
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingle_sets.items()
    }
    join = JaccardJoin(create_corpus(spark, rows), 4, 0.8, boundary)
    assert_same_rows(
        join.pairs(),
        brute_force_similar_pairs(
            {doc_id: shingle_sets[doc_id] for doc_id in canonical_ids.values()}, 80
        ),
    )
    assert_same_rows(
        join.membership(),
        [
            (doc_id, len(shingle_sets[doc_id]), canonical_ids[doc_id])
            for doc_id in shingle_sets
        ],
    )


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(21)]
    rows = [
        (1, " ".join(words[:17])),
        (2, " ".join(words[:20])),
        (3, " ".join(words[4:])),
    ]
    assert rows_of(JaccardJoin(create_corpus(spark, rows), 1, 0.85).pairs()) == [
        (1, 2, 0.85)
    ]


def test_boundary_favors_subsets_for_dissimilar_candidates_and_scans_for_near_duplicates(
    spark,
):
    def get_boundary(texts):
        return JaccardJoin(
            create_corpus(spark, enumerate(map(" ".join, texts))), shingle_words=1
        ).boundary

    rng = random.Random(24)
    vocabulary = [f"w{i}" for i in range(300)]
    assert (
        get_boundary(
            rng.sample(vocabulary, size) for size in (30, 200) for _ in range(2000)
        )
        == 128
    )
    assert get_boundary([*vocabulary[:29], f"own{i}"] for i in range(2000)) == 16


def test_large_near_duplicate_cluster_forms_one_component(spark):
    shared_prefix = " ".join(random_words(random.Random(4), 60))
    docs = spark.range(20_000).selectExpr(
        "id AS doc_id", f"concat('{shared_prefix} end', id) AS text"
    )
    assert rows_of(JaccardJoin(docs).components().groupBy("component_id").count()) == [
        (0, 20_000)
    ]


def test_shared_passage_does_not_cause_all_pairs_comparison(spark):
    passage = " ".join(random_words(random.Random(25), 44))
    suffix_expr = "array_join(transform(sequence(1, 8), n -> concat(id, '-', n)), ' ')"
    docs = spark.range(60_000).selectExpr(
        "id AS doc_id", f"concat('{passage} ', {suffix_expr}) AS text"
    )
    assert (
        JaccardJoin(docs).components().filter("doc_id = component_id").count() == 60_000
    )


def test_keeps_one_document_per_cluster(spark):
    rows = [
        (5, "a b c"),
        (2, "A  b c"),
        (2, "A  b c"),
        (3, "other"),
        (7, ""),
        (8, ""),
        (9, None),
    ]
    assert_same_rows(drop_near_duplicates(create_corpus(spark, rows)), rows[2:])
