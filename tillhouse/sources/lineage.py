"""Lineage columns that record the ingestion time and source of each bronze row."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

INGESTED_AT = "_ingestion_timestamp"
SOURCE_FILE = "_source_file"
SOURCE_TOPIC = "_source"
SOURCE_SYSTEM = "_source_system"


def with_lineage(
    df: DataFrame, source_column: str, source: Column, at: datetime | None = None
) -> DataFrame:
    """Add source and ingestion timestamp columns. The timestamp is ``at`` if given, otherwise the current time."""
    return df.withColumns(
        {INGESTED_AT: F.lit(at) if at else F.current_timestamp(), source_column: source}
    )
