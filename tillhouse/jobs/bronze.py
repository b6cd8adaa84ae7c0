"""Ingest raw files, topics and collections into bronze tables. Every load writes an audit row."""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from contextlib import suppress
from dataclasses import astuple
from functools import partial

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.audit.log import AuditLog
from tillhouse.config import (
    CollectionFeed,
    Config,
    CsvFeed,
    ExternalFeed,
    FileFeed,
    TopicFeed,
)
from tillhouse.jobs.erasure import without_erased
from tillhouse.plans.silver import CUSTOMERS
from tillhouse.plans.tables import audit_table
from tillhouse.session import run_in_parallel, create_literal_df
from tillhouse.sinks.exports import Export, add_exports, list_exports, write_export
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources import csv_files, csv_types, documents, topics
from tillhouse.sources.csv_files import CsvFile
from tillhouse.sources.csv_rescue import read_with_rescued_data
from tillhouse.sources.lineage import (
    SOURCE_FILE,
    SOURCE_SYSTEM,
    SOURCE_TOPIC,
    with_lineage,
)
from tillhouse.streaming.runs import append_stream, for_each_batch
from tillhouse.streaming.updates import batch_load_name

FILES_JOB = "bronze_files"
TOPICS_JOB = "bronze_topics"
COLLECTIONS_JOB = "bronze_collections"

HEADER_DRIFT = audit_table(
    "csv_header_drift", "Loaded files whose header differs from the remembered columns"
)
COLUMN_PROFILES = audit_table(
    "csv_column_profiles", "The inferred type and empty cells of every landed column"
)
_DRIFT_SCHEMA = "source_file string, added_columns array<string>, missing_columns array<string>, reordered boolean"
_PROFILE_SCHEMA = "entity string, column_name string, ordinal int, inferred_type string, empty_cells bigint"


class HeaderDriftError(ValueError):
    """Raised when a header has none of the expected columns, or differs from them in a feed that disallows drift."""


class BronzeJob:
    """Loads the configured feeds into a warehouse, either all together or individually."""

    def __init__(self, warehouse: Warehouse, config: Config):
        self.warehouse = warehouse
        self.config = config
        self._spark = warehouse.spark
        self.log = AuditLog(warehouse)

    def run(self) -> None:
        """Load all configured feeds in parallel. A failed feed does not block the others, but fails the job."""
        loaders = [
            (self.load_files, self.config.files),
            (self.link_files, self.config.external),
            (self.load_topic, self.config.topics),
            (self.load_collection, self.config.collections),
        ]
        run_in_parallel(
            self._spark,
            [partial(load, feed) for load, feeds in loaders for feed in feeds.values()],
        )

    # Files

    def load_files(self, feed: FileFeed) -> int:
        """Append each new CSV file in the feed's folder exactly once, and return the row count.

        The stream contains only file paths, at most ``files_per_batch`` per micro-batch, so that each batch
        can be read with its files' actual headers. Rows with rescued data are still loaded, but are counted
        as failed in the audit row.
        """
        with self.log.task(FILES_JOB, feed.table) as metrics:

            def load_batch(paths_df: DataFrame, batch_id: int) -> None:
                paths = [file.path for file in paths_df.collect()]
                load_name = batch_load_name(batch_id)
                files = csv_files.read_headers(
                    self.warehouse.files,
                    paths,
                    "" if feed.on_drift == "rescue" else " ",
                )
                if files and not self.warehouse.has_load(feed.bronze_table, load_name):
                    typed_df = self._typed_lines(feed, files, load_name)
                    rescue_observation = Observation()
                    observed_df = typed_df.observe(
                        rescue_observation,
                        F.count(csv_files.RESCUED_COLUMN).alias("lines"),
                    )
                    bronze_df = with_lineage(
                        observed_df, SOURCE_FILE, F.col(SOURCE_FILE)
                    )
                    metrics.processed += self.warehouse.append(
                        feed.bronze_table, bronze_df, load_name
                    )
                    metrics.failed += rescue_observation.get["lines"]

            paths_stream = csv_files.stream_file_paths(
                self._spark, feed.path, feed.files_per_batch
            )
            for_each_batch(self.warehouse, feed.bronze_table, paths_stream, load_batch)
        return metrics.processed

    def _typed_lines(
        self, feed: FileFeed, files: Sequence[CsvFile], load_name: str
    ) -> DataFrame:
        """Read files with the stored schema, inferring types only for new columns (schema evolution)."""
        stored_schema = self.remembered_schema(feed)
        if feed.on_drift == "rescue":
            if not stored_schema and not feed.types:
                raise LookupError(
                    f"{feed.name} has neither a remembered schema nor declared types to keep to."
                )
            return read_with_rescued_data(
                self._spark, files, stored_schema or StructType.fromDDL(feed.types)
            )
        self._check_headers(
            feed, files, stored_schema.names or list(files[0].header), load_name
        )
        raw_df = csv_files.read_raw_csv(self._spark, files, feed.multiline)
        new_fields = csv_types.infer_schema(
            [raw_df.drop(*stored_schema.names)], feed.types
        )
        return csv_types.apply_schema(raw_df, StructType([*stored_schema, *new_fields]))

    def _check_headers(
        self,
        feed: FileFeed,
        files: Sequence[CsvFile],
        expected: list[str],
        load_name: str,
    ) -> None:
        drifts = [
            drift
            for file in files
            if (drift := csv_files.detect_header_drift(file, expected))
        ]
        # A file with none of the expected columns is missing its header or belongs to another feed.
        rejected = [
            drift
            for drift in drifts
            if feed.on_drift == "fail" or drift.missing_columns == expected
        ]
        if rejected:
            raise HeaderDriftError(
                f"{len(rejected)} files of {feed.name} have another header, such as {rejected[0]}"
            )
        if drifts:
            drift_df = create_literal_df(
                self._spark, map(astuple, drifts), _DRIFT_SCHEMA
            )
            self.warehouse.append(HEADER_DRIFT, drift_df, f"{feed.name}-{load_name}")

    def remembered_schema(self, feed: CsvFeed) -> StructType:
        """Return the data schema stored by earlier loads or by :meth:`infer_schemas`."""
        version = self.warehouse.version(feed.bronze_table)
        names = csv_files.get_data_columns(version.schema.names) if version else []
        return StructType([version.schema[name] for name in names])

    def rows_with_drift(self, feed: FileFeed) -> DataFrame:
        """Return a feed's bronze rows joined to their source file's header drift, which is null if there was none."""
        self.warehouse.declare(HEADER_DRIFT, StructType.fromDDL(_DRIFT_SCHEMA))
        drift_df = self.warehouse.read(HEADER_DRIFT).withColumnRenamed(
            "source_file", SOURCE_FILE
        )
        return self.warehouse.read(feed.bronze_table).join(
            drift_df, SOURCE_FILE, "left"
        )

    def infer_schemas(self) -> DataFrame:
        """Profile every column of every CSV feed across all its files, then store and return the profiles.

        If a feed has no schema yet, the inferred schema is saved for later loads.
        """
        feeds = {
            feed.name: feed
            for feed in (*self.config.files.values(), *self.config.external.values())
        }
        profiles = dict(
            zip(
                feeds,
                run_in_parallel(
                    self._spark,
                    [partial(self._profile, feed) for feed in feeds.values()],
                ),
            )
        )
        rows = [
            (entity, name, ordinal, *profile)
            for entity, columns in profiles.items()
            for ordinal, (name, profile) in enumerate(columns.items(), start=1)
        ]
        return self.warehouse.store(
            COLUMN_PROFILES, create_literal_df(self._spark, rows, _PROFILE_SCHEMA)
        )

    def _profile(self, feed: CsvFeed) -> dict[str, csv_types.ColumnProfile]:
        profiles = csv_types.profile_columns(self._landed_cells(feed))
        if not self.remembered_schema(feed):
            self.warehouse.declare(
                feed.bronze_table, csv_types.build_schema(profiles, feed.types)
            )
        return profiles

    def _landed_cells(self, feed: CsvFeed) -> Iterator[DataFrame]:
        """Yield a raw DataFrame for each bounded batch of the feed's files."""
        has_files = False
        for paths in csv_files.list_file_batches(
            self._spark, feed.path, feed.files_per_batch
        ):
            if files := csv_files.read_headers(self.warehouse.files, paths):
                has_files = True
                yield csv_files.read_raw_csv(self._spark, files, feed.multiline)
        if not has_files:
            raise FileNotFoundError(f"There is no CSV file below {feed.path}.")

    def link_files(self, feed: ExternalFeed) -> str:
        """Register an external table over CSV files without copying them, and return its SQL name.

        If a file's header no longer matches the schema, reads fail instead of misaligning columns.
        """
        with self.log.task(FILES_JOB, feed.table):
            schema = self.remembered_schema(feed) or csv_types.infer_schema(
                self._landed_cells(feed), feed.types
            )
            options = {
                **csv_files.CSV_OPTIONS,
                "multiLine": str(feed.multiline).lower(),
                "enforceSchema": "false",
            }
            self.warehouse.link(feed.bronze_table, schema, feed.path, "csv", options)
        return self.warehouse.sql_name(feed.bronze_table)

    # Topics

    def load_topic(self, feed: TopicFeed) -> int:
        """Append each new message in the topic exactly once, and return the message count."""
        with self.log.task(TOPICS_JOB, feed.table) as metrics:
            messages_df = topics.read_topic_stream(
                self._spark, self.config.broker, feed
            )
            decoded_df = topics.decode_messages(messages_df, feed.schema)
            bronze_df = with_lineage(
                decoded_df, SOURCE_TOPIC, F.lit(f"topic: {feed.topic}")
            )
            metrics.processed = append_stream(
                self.warehouse, feed.bronze_table, bronze_df
            )
        return metrics.processed

    # Collections

    def load_collection(self, feed: CollectionFeed, reload: bool = False) -> int:
        """Overwrite the feed's table and schema with the latest snapshot, and return its document count.

        Nothing is written if the latest snapshot is empty or corrupt. Older snapshots that were never loaded (or all
        of them, with ``reload``) are backfilled as history and never become the current version. An empty older
        snapshot is logged as failed, but does not block the feed.
        """
        table = feed.bronze_table

        def backfill_snapshot(snapshot: documents.Snapshot) -> Export | None:
            with suppress(documents.EmptyCollectionError), self.log.task(
                COLLECTIONS_JOB, feed.table
            ) as backfill_metrics:
                export = write_export(
                    self.warehouse,
                    table,
                    snapshot.label,
                    self._documents(feed, snapshot),
                )
                backfill_metrics.processed = export.rows
                return export
            return None

        with self.log.task(COLLECTIONS_JOB, feed.table) as metrics:
            *older, latest = documents.list_snapshots(
                self.warehouse.files, self.config.document_store, feed
            )
            loaded_labels = {
                export.taken_at for export in list_exports(self.warehouse, table)
            }
            writes = [
                partial(
                    write_export,
                    self.warehouse,
                    table,
                    latest.label,
                    self._documents(feed, latest),
                )
            ]
            writes += [
                partial(backfill_snapshot, snapshot)
                for snapshot in older
                if reload or snapshot.label not in loaded_labels
            ]
            current_export, *backfilled_exports = run_in_parallel(self._spark, writes)
            add_exports(
                self.warehouse, table, current_export, filter(None, backfilled_exports)
            )
            metrics.processed = current_export.rows
        return metrics.processed

    def _documents(
        self, feed: CollectionFeed, snapshot: documents.Snapshot
    ) -> DataFrame:
        snapshot_df = documents.read_snapshot(
            self._spark, self.config.document_store, feed, snapshot
        )
        filtered_df = (
            without_erased(self.warehouse, snapshot_df)
            if feed.name == CUSTOMERS.feed
            else snapshot_df
        )
        return with_lineage(
            filtered_df, SOURCE_SYSTEM, F.lit(feed.label), at=snapshot.taken_at
        )
