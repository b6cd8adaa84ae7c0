"""Exact top-k inner product search over vectors bucketed by norm.

A query q with score threshold t skips every bucket whose maximum norm is below t / |q|. In the remaining buckets,
the threshold implies a minimum cosine similarity. A high minimum restricts each coordinate to a narrow range; a low
one only allows pruning by norm (Teflioudi, Gemulla and Mykytiuk, "LEMP: Fast Retrieval of Large Entries in a Matrix
Product", 2015). The remaining candidates are scored exactly.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.session import materialize

BANDS_PER_DOUBLING = 8
FOCUS_COORDINATES = 4
# Random access to one vector costs about as much as scoring this many contiguous vectors.
GATHER_COST = 8
QUERIES_PER_MATMUL = 128
# Relax the bounds by this much so that rounding error never prunes a valid hit.
PRUNING_TOLERANCE = 1e-6


def quantize_vector(vector: Column | str, scale: int) -> Column:
    """Map each component x to floor(``scale`` * x). Null if the vector is null or has a null or non-finite value."""
    scaled = F.transform(vector, lambda x: x.cast("double") * scale)
    return F.when(
        F.forall(scaled, lambda x: F.abs(x) < math.inf),
        F.transform(scaled, lambda x: F.floor(x)),
    )


def top_inner_products(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    bucket_rows: int = 8192,
    block_rows: int = 8192,
) -> DataFrame:
    """Return up to ``k`` top candidates per query as ``query_id``, ``rank``, ``vec_id`` and ``score``.

    Both inputs need a ``vec_id`` and an integer ``vector``. Self-matches are excluded and ties go to the smaller id.
    Each task searches one bucket of about ``bucket_rows`` candidates for one block of about ``block_rows`` queries.
    The highest-norm bucket is searched first, and its k-th best score is the threshold for the remaining buckets.

    Rows with a null id, vector or component are dropped, and ids are deduplicated by keeping the smallest vector.
    Vectors with fewer dimensions are zero-padded. Scores saturate at the int64 limits. Other columns are ignored,
    and the result is empty if either input is empty.
    """
    queries = _materialize_with_norms(queries)
    candidates = _materialize_with_norms(candidates)
    block_count = max(1, math.ceil(queries.count() / block_rows))
    bucket, eligible_buckets = _build_bucket_columns(
        candidates, bucket_rows, max(k + 1, bucket_rows // 8)
    )
    queries = queries.withColumn(
        "block", F.pmod(F.xxhash64(F.lit("query"), "vec_id"), F.lit(block_count))
    )
    all_blocks = F.explode(F.sequence(F.lit(0), F.lit(block_count - 1).cast("long")))
    candidates = candidates.withColumn("bucket", bucket).withColumn("block", all_blocks)

    def search(query_df: DataFrame, candidate_df: DataFrame) -> DataFrame:
        cogrouped = query_df.groupBy("block", "bucket").cogroup(
            candidate_df.groupBy("block", "bucket")
        )
        return cogrouped.applyInArrow(
            lambda a, b: _search_bucket(a, b, k),
            "query_id long, vec_id long, score long",
        )

    initial_queries = queries.withColumns(
        {"bucket": F.lit(0).cast("long"), "floor": F.lit(-math.inf)}
    )
    initial_hits = materialize(search(initial_queries, candidates.filter("bucket = 0")))
    threshold = F.when(F.count("*") == k, F.min("score").cast("double")).alias("floor")
    thresholds = initial_hits.groupBy(F.col("query_id").alias("vec_id")).agg(threshold)
    bounded_queries = queries.join(thresholds, "vec_id", "left").fillna(
        {"floor": -math.inf}
    )
    bucketed_queries = bounded_queries.withColumn("bucket", F.explode(eligible_buckets))
    remaining_hits = search(
        bucketed_queries.filter("bucket > 0"), candidates.filter("bucket > 0")
    )
    rank = (
        F.row_number()
        .over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
        .alias("rank")
    )
    return (
        initial_hits.union(remaining_hits)
        .select("query_id", rank, "vec_id", "score")
        .filter(F.col("rank") <= k)
    )


def _materialize_with_norms(vectors: DataFrame) -> DataFrame:
    valid = vectors.filter(F.isnotnull("vec_id") & F.forall("vector", F.isnotnull))
    deduped = valid.groupBy(F.col("vec_id").cast("long").alias("vec_id")).agg(
        F.min("vector").cast("array<long>").alias("vector")
    )
    return materialize(
        deduped.withColumn(
            "norm", F.expr("sqrt(aggregate(vector, 0D, (s, x) -> s + double(x) * x))")
        )
    )


@dataclass
class _NormTier:
    """Adjacent norm bands, merged to reach the minimum bucket size."""

    longest: float
    shortest: float
    rows: int


def _build_bucket_columns(
    candidates: DataFrame, bucket_rows: int, min_tier_rows: int
) -> tuple[Column, Column]:
    """Build columns for a candidate's bucket and for the buckets that can meet a query's threshold (``floor``).

    Buckets are numbered by descending norm, and large tiers are hash-partitioned by id. There are at most a few
    hundred bands to collect, regardless of input size.
    """
    band = F.floor(F.log2(F.col("norm") + 1) * BANDS_PER_DOUBLING)
    bands = (
        candidates.groupBy(band)
        .agg(F.max("norm"), F.min("norm"), F.count("*"))
        .collect()
    )
    tiers = [_NormTier(0.0, 0.0, 0)]
    for _, max_norm, min_norm, row_count in sorted(bands, reverse=True):
        if tiers[-1].rows >= min_tier_rows:
            tiers.append(_NormTier(0.0, 0.0, 0))
        tiers[-1] = _NormTier(
            max(tiers[-1].longest, max_norm), min_norm, tiers[-1].rows + row_count
        )

    bucket_cases = []
    max_buckets = [F.lit(0)]
    offset = 0
    for tier in tiers:
        count = max(1, math.ceil(tier.rows / bucket_rows))
        bucket_cases.append(
            F.when(
                F.col("norm") >= tier.shortest,
                offset + F.pmod(F.xxhash64("vec_id"), F.lit(count)),
            )
        )
        offset += count
        max_buckets.append(
            F.when(
                F.col("norm") * tier.longest * (1 + PRUNING_TOLERANCE)
                >= F.col("floor"),
                offset - 1,
            )
        )
    return F.coalesce(*bucket_cases), F.sequence(
        F.lit(0), F.greatest(*max_buckets).cast("long")
    )


def _search_bucket(queries: pa.Table, bucket: pa.Table, k: int) -> pa.Table:
    bucket = bucket.sort_by([("norm", "descending")])
    query_ids = queries["vec_id"].to_numpy()
    candidate_ids = bucket["vec_id"].to_numpy()
    thresholds = queries["floor"].to_numpy()
    query_vectors, candidate_vectors = _to_padded_matrices(
        queries["vector"], bucket["vector"]
    )
    hits = [np.zeros((3, 0), np.int64)]
    for rows, columns in prune_candidates(query_vectors, thresholds, candidate_vectors):
        scores = _compute_exact_inner_products(
            query_vectors[rows], candidate_vectors[columns]
        )
        is_hit = (scores >= thresholds[rows, None]) & (
            query_ids[rows, None] != candidate_ids[columns]
        )
        if scores.shape[1] > k + 1:
            is_hit &= scores >= np.partition(scores, -k - 1)[:, -k - 1, None]
        row, column = np.nonzero(is_hit)
        batch_hits = np.stack(
            [query_ids[rows][row], candidate_ids[columns][column], scores[row, column]]
        )
        batch_hits = batch_hits[:, np.lexsort((batch_hits[1], ~batch_hits[2], row))]
        hits.append(batch_hits[:, np.arange(len(row)) - np.searchsorted(row, row) < k])
    return pa.table(
        list(np.concatenate(hits, axis=1)), names=["query_id", "vec_id", "score"]
    )


def prune_candidates(
    queries: np.ndarray, thresholds: np.ndarray, candidates: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Prune a bucket by norm or by coordinate, whichever is cheaper for each query.

    ``candidates`` must be sorted by descending norm. Yields pairs of query indices and candidate indices to score.
    """
    if not len(queries) or not len(candidates):
        return
    (query_norms, unit_queries), (norms, unit_candidates) = _normalize_vectors(
        queries
    ), _normalize_vectors(candidates)
    min_norms = (
        np.where(thresholds > 0, thresholds, 0)
        / np.maximum(query_norms, 1)
        * (1 - PRUNING_TOLERANCE)
    )
    scan_counts = np.searchsorted(-norms, -min_norms, "right")
    min_cosines = min_norms / max(norms[0], 1)

    focus_dims = np.argsort(-np.abs(unit_queries))[:, :FOCUS_COORDINATES]
    angles = np.arccos(np.take_along_axis(unit_queries, focus_dims, axis=1).clip(-1, 1))
    angle_margins = np.arccos(min_cosines.clip(0, 1))[:, None] + PRUNING_TOLERANCE
    lower_bounds = np.cos(np.minimum(angles + angle_margins, np.pi)) - PRUNING_TOLERANCE
    upper_bounds = np.cos(np.maximum(angles - angle_margins, 0)) + PRUNING_TOLERANCE

    @cache
    def sort_by_coordinate(coordinate: int) -> tuple[np.ndarray, np.ndarray]:
        order = np.argsort(unit_candidates[:, coordinate])
        return order, unit_candidates[order, coordinate]

    use_norm_scan = scan_counts > 0
    for query in np.flatnonzero(use_norm_scan & (min_cosines > 0)):
        order, values = sort_by_coordinate(focus_dims[query, 0])
        start, end = np.searchsorted(
            values, [lower_bounds[query, 0], upper_bounds[query, 0]]
        )
        if (end - start) * GATHER_COST < scan_counts[query]:
            use_norm_scan[query] = False
            coordinates = unit_candidates[order[start:end, None], focus_dims[query]]
            feasible = (
                (coordinates >= lower_bounds[query])
                & (coordinates <= upper_bounds[query])
            ).all(axis=1)
            yield np.array([query]), order[start:end][feasible]

    scan_queries = np.flatnonzero(use_norm_scan)[np.argsort(scan_counts[use_norm_scan])]
    for start in range(0, len(scan_queries), QUERIES_PER_MATMUL):
        rows = scan_queries[start : start + QUERIES_PER_MATMUL]
        yield rows, np.arange(scan_counts[rows].max())


def _normalize_vectors(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    norms = np.linalg.norm(vectors, axis=1)
    return norms, vectors / np.maximum(norms, 1)[:, None]


def _to_padded_matrices(*columns: pa.ChunkedArray) -> Iterator[np.ndarray]:
    sizes = [pc.list_value_length(column).to_numpy() for column in columns]
    width = max(size.max(initial=1) for size in sizes)
    for column, size in zip(columns, sizes, strict=True):
        matrix = np.zeros((len(size), width), np.int64)
        matrix[np.arange(width) < size[:, None]] = pc.list_flatten(column).to_numpy()
        yield matrix


def _compute_exact_inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Multiply in float64 if every partial sum is exactly representable, otherwise in arbitrary-precision integers."""
    a, b = left.astype(float), right.astype(float)
    if np.abs(a).max(initial=0) * np.abs(b).max(initial=0) * a.shape[1] < 2**53:
        return (a @ b.T).astype(np.int64)
    return (
        (left.astype(object) @ right.astype(object).T)
        .clip(-(2**63), 2**63 - 1)
        .astype(np.int64)
    )
