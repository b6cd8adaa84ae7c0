"""Streaming file sources for incrementally ingesting a directory."""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType

# By default Spark ignores files modified more than a week before the newest one, such as restored files.
_MAX_FILE_AGE = "36500d"


def create_file_stream_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataStreamReader:
    """Create a stream reader that processes every file under its path exactly once, regardless of age or depth."""
    return (
        spark.readStream.format(file_format)
        .schema(schema)
        .options(recursiveFileLookup=True, maxFileAge=_MAX_FILE_AGE)
    )
