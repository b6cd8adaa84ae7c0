"""Read document collections, either live through a Spark connector or from JSON exports."""

from __future__ import annotations

from contextlib import suppress
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from tillhouse.config import CollectionFeed, Endpoint
from tillhouse.files import HadoopFileSystem
from tillhouse.sources.secrets import resolve_secret_options

EXPORT_FORMAT = "json"


class EmptyCollectionError(ValueError):
    """Raised when a collection returns no documents, which most likely indicates a source outage."""

    def __init__(self, feed: CollectionFeed):
        super().__init__(
            f"The collection '{feed.collection}' is empty; {feed.table} was left as it is."
        )


@dataclass(frozen=True, order=True)
class Snapshot:
    """A full point-in-time snapshot: the export at ``path``, or the live collection if ``path`` is ``None``."""

    taken_at: datetime
    path: str | None = None

    @property
    def label(self) -> str:
        return self.taken_at.isoformat()


def list_snapshots(
    fs: HadoopFileSystem, endpoint: Endpoint, feed: CollectionFeed
) -> list[Snapshot]:
    """List the available snapshots, oldest first. There is always at least one.

    Export directories are named by timestamp, e.g. ``20240301T021000Z``. If there are none, the feed's
    path is treated as a single export with the current timestamp.
    """
    if endpoint.format != EXPORT_FORMAT:
        return [Snapshot(datetime.now(UTC))]
    exports = []
    for name in fs.names(feed.path):
        with suppress(ValueError):
            taken_at = datetime.fromisoformat(name)
            exports.append(
                Snapshot(
                    taken_at.replace(tzinfo=taken_at.tzinfo or UTC),
                    f"{feed.path}/{name}",
                )
            )
    return sorted(exports) or [Snapshot(datetime.now(UTC), feed.path)]


def read_snapshot(
    spark: SparkSession, endpoint: Endpoint, feed: CollectionFeed, snapshot: Snapshot
) -> DataFrame:
    """Read a snapshot, inferring the schema from all documents and dropping the document store's internal ``_id``."""
    reader = spark.read.format(endpoint.format).options(
        samplingRatio="1.0", mode="FAILFAST", collection=feed.collection
    )
    try:
        documents_df = reader.options(**resolve_secret_options(endpoint.options)).load(
            snapshot.path
        )
    except AnalysisException as error:
        if error.getCondition() == "UNABLE_TO_INFER_SCHEMA":
            raise EmptyCollectionError(feed) from error
        raise
    # An export's schema is inferred from its documents, but a connector may report one for an empty collection.
    if not documents_df.columns or (
        endpoint.format != EXPORT_FORMAT and documents_df.isEmpty()
    ):
        raise EmptyCollectionError(feed)
    return documents_df.drop("_id")
