import math

import numpy as np
import pytest

from tests.compare import rows_of
from tests.frames import create_df
from tests.llm.corpora import with_conflicting_columns
from tillhouse.llm.search import quantize_vector, prune_candidates, top_inner_products

SCHEMA = "vec_id long, vector array<long>"


def brute_force(queries, rows, k):
    for query_id, query in sorted(queries):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, vector)), key)
            for key, vector in rows
            if key != query_id
        )
        yield from (
            (query_id, rank, key, -score)
            for rank, (score, key) in enumerate(scores[:k], 1)
        )


def search(spark, queries, rows, k=5, **options):
    queries_df, vectors_df = (
        with_conflicting_columns(create_df(spark, SCHEMA, data))
        for data in (queries, rows)
    )
    return rows_of(top_inner_products(queries_df, vectors_df, k, **options))


def sample_sphere(rng, num_points, dim):
    points = rng.normal(size=(num_points, dim))
    return 1000 * points / np.linalg.norm(points, axis=1, keepdims=True)


VECTOR_DISTRIBUTIONS = {
    "lengths far apart": lambda rng: rng.normal(size=(900, 8))
    * rng.lognormal(3, 1.5, (900, 1)),
    "equal lengths": lambda rng: sample_sphere(rng, 900, 2),
    "ties and zeros": lambda rng: rng.integers(-1, 2, (900, 3)),
    "one hot vector": lambda rng: np.where(
        rng.random((900, 1)) < 0.4, 90, rng.normal(size=(900, 16)) * 90
    ),
}


@pytest.mark.parametrize("shape", VECTOR_DISTRIBUTIONS)
def test_search_matches_brute_force(spark, shape):
    rows = list(
        enumerate(
            VECTOR_DISTRIBUTIONS[shape](np.random.default_rng(5)).astype(int).tolist()
        )
    )
    assert search(spark, rows[::7], rows, bucket_rows=200, block_rows=50) == list(
        brute_force(rows[::7], rows, 5)
    )


def test_handles_negative_scores_short_vectors_and_large_components(spark):
    rows = [
        (1, [-3, -1]),
        (2, [5]),
        (3, [2**31 + 1, 7, 1]),
        (4, []),
        (5, [2**31 - 1, 1]),
    ]
    assert search(spark, rows, rows, bucket_rows=2) == list(brute_force(rows, rows, 5))
    assert search(spark, rows, rows, k=1, bucket_rows=2) == list(
        brute_force(rows, rows, 1)
    )


def test_handles_nulls_duplicates_and_empty_inputs(spark):
    rows = [
        (1, [1, 2]),
        (2, [3, 4]),
        (2, [3, 4]),
        (3, None),
        (4, [1, None]),
        (None, [9, 9]),
    ]
    assert search(spark, rows, rows) == [(1, 1, 2, 11), (2, 1, 1, 11)]
    assert search(spark, [], rows) == search(spark, rows, []) == []


def test_quantization_floors_and_rejects_non_finite_values(spark):
    vectors = [[0.5, -0.001], [math.nan], [1.0, -math.inf], [None], None, [], [3e38]]
    df = create_df(spark, "id long, vector array<float>", enumerate(vectors)).select(
        "id", quantize_vector("vector", 256)
    )
    assert [vector for _, vector in rows_of(df)] == [
        [128, -1],
        None,
        None,
        None,
        None,
        [],
        [2**63 - 1],
    ]


def test_local_cosine_threshold_controls_bucket_pruning():
    vectors = (
        sample_sphere(np.random.default_rng(6), 4000, 3)
        * np.linspace(1, 0.999, 4000)[:, None]
    )

    def count_candidates(threshold):
        return sum(
            len(indices)
            for _, indices in prune_candidates(
                np.array([[600, 0, 800]]), np.array([threshold]), vectors
            )
        )

    assert (
        count_candidates(1_000_100) == 0
        and 0 < count_candidates(998_000) < 40
        and count_candidates(100_000) == count_candidates(-math.inf) == 4000
    )
