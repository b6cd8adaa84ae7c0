"""Spark session configuration and session-level helpers shared across jobs."""

from __future__ import annotations

import json
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

T = TypeVar("T")

SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Rows sharing a hot join key compress well, so partition size understates the skew.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    # Split skewed join partitions even if that adds a downstream shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The default timestamp encoding has no statistics, which prevents data skipping on time filters.
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    # Recording a Python call site for every column expression dominates the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # A refresh runs hundreds of plans, and each stream has its own session. Share the codegen cache across them.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Jobs receive row counts through listener events, which must not be dropped under load.
    "spark.scheduler.listenerbus.eventqueue.shared.capacity": "200000",
    "spark.ui.enabled": "false",
}

MAX_THREADS = 16
_SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def build_session(
    master: str | None = None, overrides: Mapping[str, Any] | None = None
) -> SparkSession:
    """Return a session with ``overrides`` applied to the defaults. Leave ``master`` unset under spark-submit."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={**SETTINGS, **(overrides or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


def _get_checkpoint_dir(spark: SparkSession) -> str | None:
    return (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )


def has_scratch_dir(spark: SparkSession) -> bool:
    """Return whether the session has, or can create, a scratch directory accessible to all executors."""
    return bool(_get_checkpoint_dir(spark)) or spark.sparkContext.master.startswith(
        "local"
    )


def new_scratch_path(spark: SparkSession) -> str:
    """Name a new folder that every executor can reach, below the session's ``spark.checkpoint.dir``."""
    checkpoint_dir = _get_checkpoint_dir(spark)
    if not checkpoint_dir:
        if not has_scratch_dir(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillhouse-")
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    return f"{checkpoint_dir.rstrip('/')}/tillhouse-{uuid.uuid4().hex}"


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared scratch storage and read it back.

    This truncates the lineage in a way that survives executor loss, and gives the optimizer
    accurate size statistics for planning downstream joins. Spark cleans up the step's shuffle
    files immediately, so a long job only needs enough disk for its largest step.
    """
    spark = df.sparkSession
    scratch_path = new_scratch_path(spark)
    with preferring(spark, _SHUFFLE_CLEANUP_KEY, "true"):
        df.write.parquet(scratch_path, compression="zstd")
    return spark.read.schema(df.schema).parquet(scratch_path)


@contextmanager
def preferring(spark: SparkSession, setting: str, value: str) -> Iterator[None]:
    """Temporarily apply a setting unless already set. Other threads see it, so it must only affect performance."""
    if spark.conf.get(setting, None) is not None:
        yield
        return
    spark.conf.set(setting, value)
    try:
        yield
    finally:
        spark.conf.unset(setting)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache ``df`` for reuse across actions and unpersist it on exit. Lost blocks are recomputed from its lineage."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()


def run_in_parallel(spark: SparkSession, tasks: Iterable[Callable[[], T]]) -> list[T]:
    """Run independent Spark actions concurrently. All of them finish before the first error is raised."""
    with ThreadPoolExecutor(MAX_THREADS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(task)) for task in tasks
        ]
    return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a single-partition DataFrame from a few literal rows, without starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    rows_json = json.dumps(
        [dict(zip(struct_type.names, row, strict=True)) for row in rows], default=str
    )
    return spark.range(0, 1, 1, 1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(struct_type)))
    )
