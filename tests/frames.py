"""Build small DataFrames and streams for tests."""

from __future__ import annotations

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType


def utc_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def _to_arrow(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(_to_arrow(schema, rows))


def make_message(offset: int, sent_at: str = "2024-03-01", **payload) -> tuple:
    """Build a message row in partition 0 with the given fields as its JSON payload."""
    return offset, 0, utc_timestamp(sent_at), b"key", json.dumps(payload).encode()


class ParquetStreamSource:
    """A streaming file source backed by a directory that tests add Parquet files to."""

    def __init__(self, spark: SparkSession, folder: Path, schema: str):
        folder.mkdir(parents=True, exist_ok=True)
        self.folder = folder
        self.schema = schema
        self.stream = spark.readStream.schema(schema).parquet(str(folder))

    def deliver(self, rows: Iterable[Sequence]) -> None:
        pq.write_table(
            _to_arrow(self.schema, rows),
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
        )
