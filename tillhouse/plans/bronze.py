"""Bronze data sources for the model: stored bronze tables or a directory of extracts."""

from __future__ import annotations

from collections.abc import Set
from typing import NamedTuple, Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.config import Config
from tillhouse.sinks.exports import read_exports, list_exports
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.extracts import FEED_EXTRACTS, read_extract, read_for_parsing
from tillhouse.sources.lineage import INGESTED_AT
from tillhouse.sources.topics import decode_messages, read_topic_batch


class CollectionLoads(NamedTuple):
    """A collection's snapshots and its latest load number, if the source numbers its loads."""

    snapshots: list[DataFrame]
    last: int | None


class Bronze(Protocol):
    """Interface for reading raw feeds by their configured names."""

    feeds: Set[str]

    def read(self, feed: str) -> DataFrame:
        """Read all rows of a feed, with topic messages decoded."""

    def row_count(self, feed: str) -> DataFrame:
        """Return a single-row DataFrame with the ``row_count`` of the feed's bronze table."""

    def messages(self, feed: str) -> DataFrame:
        """Read a topic's raw messages, including their partitions and offsets."""

    def loads(self, feed: str, after_load: int | None = None) -> CollectionLoads:
        """Return a collection's loads after load number ``after_load``, or all loads by default."""

    def state(self, feed: str) -> str | None:
        """Return a version token that changes whenever the feed's rows may have changed, or ``None`` if unknown."""


class StoredBronze:
    """Bronze source backed by warehouse tables."""

    def __init__(self, warehouse: Warehouse, config: Config):
        self._warehouse = warehouse
        self._config = config
        self.feeds = config.feeds.keys()

    def read(self, feed: str) -> DataFrame:
        return self._warehouse.read(self._config.feeds[feed].bronze_table)

    def row_count(self, feed: str) -> DataFrame:
        return self.read(feed).agg(F.count("*").alias("row_count"))

    def messages(self, feed: str) -> DataFrame:
        return read_topic_batch(
            self._warehouse.spark, self._config.broker, self._config.topics[feed]
        )

    def loads(self, feed: str, after_load: int | None = None) -> CollectionLoads:
        table = self._config.collections[feed].bronze_table
        exports = list_exports(self._warehouse, table)
        return CollectionLoads(
            read_exports(self._warehouse, table, exports[after_load:]), len(exports)
        )

    def state(self, feed: str) -> str | None:
        return self._warehouse.state(self._config.feeds[feed].bronze_table)


class ExtractBronze:
    """Bronze source backed by extracts. Decodes messages and uses the snapshot timestamp as the ingestion time."""

    feeds = FEED_EXTRACTS.keys()

    def __init__(self, spark: SparkSession, folder: str, config: Config):
        self._spark = spark
        self._folder = folder
        self._config = config

    def read(self, feed: str) -> DataFrame:
        df = read_for_parsing(self._spark, self._folder, FEED_EXTRACTS[feed])
        return (
            decode_messages(df, self._config.topics[feed].schema)
            if feed in self._config.topics
            else df
        )

    def row_count(self, feed: str) -> DataFrame:
        """Count a feed's rows. For collections, count only the latest snapshot, since each load is a full refresh."""
        df = read_extract(self._spark, self._folder, FEED_EXTRACTS[feed])
        if feed not in self._config.collections:
            return df.agg(F.count("*").alias("row_count"))
        snapshot_counts = df.groupBy("snapshot_ts").count()
        return snapshot_counts.agg(
            F.coalesce(F.max_by("count", "snapshot_ts"), F.lit(0)).alias("row_count")
        )

    def messages(self, feed: str) -> DataFrame:
        return read_for_parsing(self._spark, self._folder, FEED_EXTRACTS[feed])

    def loads(self, feed: str, after_load: int | None = None) -> CollectionLoads:
        return CollectionLoads([as_snapshot_rows(self.read(feed))], None)

    def state(self, feed: str) -> str | None:
        return None


def as_snapshot_rows(documents: DataFrame) -> DataFrame:
    """Convert a document extract to the bronze snapshot schema."""
    return documents.drop("doc_id").withColumnRenamed("snapshot_ts", INGESTED_AT)
