"""Partitioning and broadcast strategies based on a plan's input size."""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.session import has_scratch_dir, materialize, preferring

MIB = 1024 * 1024
# Narrow rows expand to at least 30 times their on-disk size when sorted or aggregated in memory.
TASK_BYTES = 8 * MIB
# Each clustered file is sorted in memory by a single task.
FILE_BYTES = 2 * TASK_BYTES
MIN_CLUSTERED_FILES = 8
MIN_SPLIT_BYTES = 4 * MIB
MIN_REPARTITION_BYTES = MIB // 2
UNKNOWN_BYTES = 2**63 - 1


def estimate_input_bytes(df: DataFrame) -> int:
    """Sum a plan's input file sizes without executing it. Unmeasurable sources count as ``UNKNOWN_BYTES``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    sizes = []
    for index in range(leaves.size()):
        leaf = leaves.apply(index)
        is_measurable = leaf.nodeName() in ("LogicalRelation", "LocalRelation", "Range")
        sizes.append(
            int(leaf.stats().sizeInBytes()) if is_measurable else UNKNOWN_BYTES
        )
    return min(sum(sizes), UNKNOWN_BYTES)


def get_shuffle_partition_count(df: DataFrame) -> int:
    """Return the larger of the session's shuffle partition count and its default parallelism."""
    spark = df.sparkSession
    return max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )


def _get_broadcast_threshold(df: DataFrame) -> int:
    return (
        df.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )


def fits_broadcast_threshold(dimension: DataFrame) -> bool:
    """Return whether a plan's input size is within the session's broadcast threshold."""
    return estimate_input_bytes(dimension) <= _get_broadcast_threshold(dimension)


def would_broadcast(df: DataFrame) -> bool:
    """Return whether Spark's output size estimate is within the broadcast threshold. Also works for micro-batches."""
    return int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    ) <= _get_broadcast_threshold(df)


def project_dimension(dimension: DataFrame, *columns: str) -> DataFrame:
    """Select columns from a dimension, materializing them if its input files are too large to broadcast.

    The input files also contain other columns and old snapshots. Materializing gives an accurate lookup size,
    so the fact table is shuffled only if the lookup itself exceeds the threshold.
    """
    lookup = dimension.select(*columns)
    exceeds_threshold = (
        0 < _get_broadcast_threshold(lookup) < estimate_input_bytes(lookup)
    )
    return (
        materialize(lookup)
        if exceeds_threshold and has_scratch_dir(lookup.sparkSession)
        else lookup
    )


def broadcast_if_small(dimension: DataFrame) -> DataFrame:
    """Add a broadcast hint if the dimension passes :func:`fits_broadcast_threshold`.

    Intended for dimensions, which never have more rows than their input. Spark estimates a join's size as the
    product of its sides, so it would otherwise shuffle a fact table for a tiny dimension built from a join.
    """
    return F.broadcast(dimension) if fits_broadcast_threshold(dimension) else dimension


def repartition_small_input(df: DataFrame, *columns: str) -> DataFrame:
    """Repartition a small input that Spark would otherwise parse in fewer tasks than there are cores.

    Larger inputs already have enough splits and are returned unchanged.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    too_few_splits = (
        MIN_REPARTITION_BYTES
        <= estimate_input_bytes(df)
        <= MIN_SPLIT_BYTES * num_cores // 2
    )
    return df.repartition(num_cores, *columns) if too_few_splits else df


@contextmanager
def small_tasks(spark: SparkSession) -> Iterator[None]:
    """Temporarily use smaller partitions, since Spark's default splits hold too many narrow rows to sort in memory."""
    with (
        preferring(spark, "spark.sql.files.maxPartitionBytes", str(TASK_BYTES)),
        preferring(
            spark,
            "spark.sql.adaptive.advisoryPartitionSizeInBytes",
            str(2 * TASK_BYTES),
        ),
        preferring(
            spark,
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes",
            str(4 * TASK_BYTES),
        ),
    ):
        yield


def repartition_for_distinct(df: DataFrame, *columns: str) -> DataFrame:
    """Hash-partition by ``columns`` before a distinct count, scaling the partition count with the input size.

    For high-cardinality columns, Spark's map-side partial aggregation would hold nearly all rows in memory.
    """
    input_bytes = estimate_input_bytes(df)
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    num_partitions = (
        get_shuffle_partition_count(df)
        if input_bytes == UNKNOWN_BYTES
        else max(math.ceil(input_bytes / TASK_BYTES), num_cores)
    )
    return df.repartition(num_partitions, *columns)


def cluster_by_range(
    df: DataFrame, columns: Sequence[str], unique_key: Sequence[str] = ()
) -> DataFrame:
    """Range-partition and sort by ``columns`` to enable data skipping based on file statistics.

    ``unique_key`` extends the range key, which lets one hot value span several tasks and files.
    """
    return partition_by_range(df, columns, unique_key).sortWithinPartitions(*columns)


def partition_by_range(
    df: DataFrame,
    columns: Sequence[str],
    unique_key: Sequence[str] = (),
    value_of: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Range-partition like :func:`cluster_by_range` without sorting, for steps that can reuse the partitioning.

    ``value_of`` maps each name in ``columns`` to its expression in ``df``, for columns stored in a different form.
    """
    range_cols = [
        *map(value_of, columns),
        *(name for name in unique_key if name not in columns),
    ]
    input_bytes = estimate_input_bytes(df)
    if input_bytes == UNKNOWN_BYTES:
        num_files = get_shuffle_partition_count(df)
    else:
        # Go below the target file size only as far as needed to use all cores.
        num_cores = df.sparkSession.sparkContext.defaultParallelism
        num_files = max(
            math.ceil(input_bytes / FILE_BYTES),
            min(num_cores, input_bytes // MIN_SPLIT_BYTES),
        )
    return df.repartitionByRange(max(num_files, MIN_CLUSTERED_FILES), *range_cols)
