"""Versioned Parquet tables under one root folder, committed atomically so an interrupted job never corrupts a table.

Spark's overwrite mode deletes existing data before writing the new data. Here every write goes to a new
folder instead, and a single rename commits it::

    <root>/<area>/<table>/data/<folder>/     data files
                          versions/<n>.json  the schema and folder of version n; the highest is current
                          staging/           uncommitted appends
                          checkpoint/        tracks which input has already been processed

Earlier versions stay readable until the storage owner deletes them. Only one job at a time may overwrite
a table, but concurrent appends are supported.
"""

from __future__ import annotations

import threading
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Mapping
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from tillhouse.files import HadoopFileSystem, escape_glob
from tillhouse.functions.columns import sql_text
from tillhouse.operators.layout import (
    TASK_BYTES,
    cluster_by_range,
    estimate_input_bytes,
    small_tasks,
)
from tillhouse.session import (
    run_in_parallel,
    create_literal_df,
    preferring,
    new_scratch_path,
)
from tillhouse.sinks.catalog import (
    invalidate_file_cache,
    register_external_table,
    register_view,
    set_table_location,
)
from tillhouse.sinks.table import LAYERS, Table, TableVersion
from tillhouse.sources.file_streams import create_file_stream_reader

CommitMetadata = Mapping[str, Any] | None

ROW_COUNT_KEY = "rows"
_LINK, _VIEW = "link", "view"
_PARTITION = "part"
_RECURSIVE_READ_OPTIONS = {"recursiveFileLookup": "true"}
# Each load is a separate partitioned folder. This option lets Spark read several of them as one table.
_PARTITIONED_READ_OPTIONS = {"ignoreInvalidPartitionPaths": "true"}
# Tasks read whole row groups, so larger row groups would make small tasks spill when sorting.
_SPLITTABLE_WRITE_OPTIONS = {"parquet.block.size": str(TASK_BYTES)}
_LISTING_PARALLELISM_CONF = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_MIN_PARTITION_SIZE_CONF = "spark.sql.adaptive.coalescePartitions.minPartitionSize"


class Warehouse:
    """The stored tables of a deployment, registered for SQL as ``<catalog>_<area>.<table>``."""

    def __init__(self, spark: SparkSession, root: str, catalog: str):
        self.spark = spark
        self.files = HadoopFileSystem(spark)
        self.root = self.files.qualified(root)
        self.catalog = catalog
        self._databases: set[str] = set()
        self._written: set[str] = set()
        self._locks: dict[Table | str, threading.RLock] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared scratch storage."""
        return cls(spark, new_scratch_path(spark), f"scratch_{uuid.uuid4().hex[:12]}")

    # Catalog names and paths

    def database(self, layer: str) -> str:
        """Return the database name for a layer, creating the database on first use."""
        name = f"{self.catalog}_{layer}"
        with self._lock_for(layer):
            if name not in self._databases:
                self.spark.sql(
                    f"CREATE DATABASE IF NOT EXISTS {name} LOCATION {sql_text(f'{self.root}/{layer}')}"
                )
                self._databases.add(name)
        return name

    def sql_name(self, table: Table) -> str:
        return f"{self.database(table.area)}.{table.name}"

    def path(self, table: Table, *segments: str) -> str:
        return "/".join((self.root, table.area, table.name, *segments))

    def tables(self) -> list[Table]:
        """List all stored tables, with only their layer and name populated."""
        candidates = (
            Table(layer, name)
            for layer in LAYERS
            for name in self.files.names(f"{self.root}/{layer}")
        )
        return [table for table in candidates if self.exists(table)]

    def attach(self) -> None:
        """Create a database for each layer and register the stored tables in this session's catalog."""
        for layer in LAYERS:
            self.database(layer)
        unregistered = [
            table
            for table in self.tables()
            if not self.spark.catalog.tableExists(self.sql_name(table))
        ]
        for table in sorted(
            unregistered, key=lambda table: _VIEW in self.current(table).notes
        ):
            self._register(table, self.current(table))

    # Reading

    def version(self, table: Table, number: int | None = None) -> TableVersion | None:
        """Return metadata for a table version (current by default), or ``None`` if the table was never written."""
        number = number or self._newest_number(table)
        return (
            TableVersion.from_json(
                self.files.read_text(self._version_file(table, number))
            )
            if number
            else None
        )

    def exists(self, table: Table) -> bool:
        return self.files.exists(self._version_file(table, 1))

    def current(self, table: Table) -> TableVersion:
        """Return metadata for the current version, raising ``LookupError`` if the table does not exist."""
        version = self.version(table)
        if version is None:
            raise LookupError(
                f"{table.area}.{table.name} has not been written below {self.root}."
            )
        return version

    def row_count(self, table: Table) -> int:
        """Return the current version's row count, from the commit metadata if available."""
        metadata = self.current(table).notes
        return (
            metadata[ROW_COUNT_KEY]
            if ROW_COUNT_KEY in metadata
            else self.read(table).count()
        )

    def state(self, table: Table) -> str:
        """Return a fingerprint that changes whenever the table's data may have changed, without scanning rows."""
        version = self.current(table)
        if link := version.notes.get(_LINK):
            listing = self.spark.read.load(
                link["location"], "binaryFile", **_RECURSIVE_READ_OPTIONS
            )
            fingerprint = listing.agg(
                F.bit_xor(F.xxhash64("path", "length", "modificationTime"))
            ).first()[0]
        else:
            fingerprint = estimate_input_bytes(self.read(table))
        return f"{version.number}:{fingerprint}"

    def read(self, table: Table, number: int | None = None) -> DataFrame:
        """Read the given version of a table, defaulting to the current one."""
        version = self.version(table, number) if number else self.current(table)
        if link := version.notes.get(_LINK):
            return self.spark.read.load(
                link["location"], link["file_format"], version.schema, **link["options"]
            )
        if view := version.notes.get(_VIEW):
            return self.spark.sql(
                view["query"], source=self.read(Table(*view["source"]))
            )
        return self.read_folders(table, version.schema, version.folder)

    def read_folders(
        self, table: Table, schema: StructType | str, *folders: str
    ) -> DataFrame:
        return self._scan(schema, [self.path(table, folder) for folder in folders])

    def read_near(self, table: Table, df: DataFrame) -> DataFrame:
        """Read only the partitions of an append-only table that the rows of ``df`` map to, using partition pruning."""
        if not table.partition_by:
            return self.read(table)
        version = self.current(table)
        paths = [
            escape_glob(self.path(table, version.folder, load_id))
            for load_id in self.loads(table)
        ]
        table_df = self._scan(
            StructType([*version.schema]).add(_PARTITION, "long"),
            paths,
            _PARTITIONED_READ_OPTIONS,
        )
        partition_values = df.agg(
            F.collect_set(F.expr(table.partition_by).cast("long"))
        ).scalar()
        return table_df.filter(
            F.array_contains(partition_values, F.col(_PARTITION))
        ).drop(_PARTITION)

    def _scan(
        self,
        schema: StructType | str,
        paths: list[str],
        options: Mapping[str, str] = _RECURSIVE_READ_OPTIONS,
    ) -> DataFrame:
        if not paths:
            return create_literal_df(self.spark, [], schema).limit(0)
        # By default Spark starts one listing task per folder, and that overhead exceeds the cost of the listing.
        with preferring(
            self.spark,
            _LISTING_PARALLELISM_CONF,
            str(self.spark.sparkContext.defaultParallelism),
        ):
            return self.spark.read.schema(schema).options(**options).parquet(*paths)

    def read_stream(self, table: Table) -> DataFrame:
        """Read an append-only table as a stream of its new rows."""
        version = self.current(table)
        return create_file_stream_reader(self.spark, "parquet", version.schema).load(
            self.path(table, version.folder)
        )

    def superseded_folders(
        self, table: Table, keep_versions: int = 2, also_keep: Collection[str] = ()
    ) -> list[str]:
        """List data and staging folders not referenced by the last ``keep_versions`` versions or ``also_keep``."""
        latest = self.current(table).number
        retained = [
            self.version(table, number).folder
            for number in range(max(latest - keep_versions, 0) + 1, latest + 1)
        ]
        referenced = {
            "/".join(folder.split("/")[:2])
            for folder in (*retained, *also_keep)
            if folder
        }
        existing = [
            f"{parent}/{name}"
            for parent in ("data", "staging")
            for name in self.files.names(self.path(table, parent))
        ]
        return [
            self.path(table, folder) for folder in existing if folder not in referenced
        ]

    def discard_own(self, folders: Collection[str]) -> list[str]:
        """Delete any of ``folders`` written by this run, and return the rest without deleting them."""
        remaining = [folder for folder in folders if folder not in self._written]
        for folder in self._written.intersection(folders):
            self.files.remove(folder)
            self._written.remove(folder)
        return remaining

    # Overwriting

    def publish(
        self,
        table: Table,
        df: DataFrame,
        metadata: CommitMetadata = None,
        metrics: Observation | None = None,
    ) -> TableVersion:
        """Overwrite a table's data and schema, adding the row count and ``metrics`` to the commit metadata."""
        if table.cluster_by:
            with small_tasks(self.spark):
                folder, row_count = self.write_folder(
                    table, cluster_by_range(df, table.cluster_by, table.key)
                )
        else:
            folder, row_count = self.write_folder(table, df)
        return self.commit(
            table,
            df.schema,
            folder,
            {
                **(metadata or {}),
                **(metrics.get if metrics else {}),
                ROW_COUNT_KEY: row_count,
            },
        )

    def write_folder(self, table: Table, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` to a new folder, invisible to readers until committed. Return the folder and row count."""
        folder = self._new_folder(table)
        return folder, _write_and_count(df, self.path(table, folder))

    def _new_folder(self, table: Table) -> str:
        folder = new_data_folder()
        self._written.add(self.path(table, folder))
        return folder

    def store(self, table: Table, df: DataFrame) -> DataFrame:
        """Publish a table and read it back."""
        return self.read(table, self.publish(table, df).number)

    def link(
        self,
        table: Table,
        schema: StructType,
        location: str,
        file_format: str,
        options: Mapping[str, str],
    ) -> TableVersion:
        """Register externally owned files as a table without copying or moving them."""
        location = self.files.qualified(location)
        link = {
            "location": location,
            "file_format": file_format,
            "options": {**_RECURSIVE_READ_OPTIONS, **options},
        }
        version = self.version(table)
        if (
            version
            and version.notes.get(_LINK) == link
            and version.schema == schema.toNullable()
        ):
            self._register(table, version)
            return version
        return self.commit(table, schema, None, {_LINK: link})

    def define_view(self, table: Table, source: Table, query: str) -> None:
        """Define a view from a ``query`` over ``{source}``. No-op if the definition and source version are the same."""
        view = {
            "source": [source.area, source.name],
            "source_version": self.current(source).number,
            "query": query,
        }
        version = self.version(table)
        if not version or version.notes.get(_VIEW) != view:
            self.commit(
                table,
                self.spark.sql(query, source=self.read(source)).schema,
                None,
                {_VIEW: view},
            )

    # Appending

    def declare(self, table: Table, schema: StructType) -> TableVersion:
        """Create an append-only table, or evolve its schema by adding missing columns (null for existing rows)."""
        with self._lock_for(table):
            version = self.version(table)
            fields_by_name = (
                {field.name: field for field in version.schema} if version else {}
            )
            for field in schema.toNullable():
                stored_type = fields_by_name.setdefault(field.name, field).dataType
                if stored_type != field.dataType:
                    raise ValueError(
                        f"{table.name}.{field.name} is stored as {stored_type}, not {field.dataType}."
                    )
            if version and len(fields_by_name) == len(version.schema):
                return version
            folder = (
                version.folder
                if version and version.folder
                else self._new_folder(table)
            )
            self.files.make_folder(self.path(table, folder))
            return self.commit(
                table, StructType(list(fields_by_name.values())), folder, {}
            )

    def loads(self, table: Table) -> list[str]:
        """List the load IDs of a table's committed appends."""
        return self.files.names(self.path(table, self.current(table).folder))

    def has_load(self, table: Table, load_id: str) -> bool:
        """Return whether an append with this load ID has been committed."""
        version = self.version(table)
        return version is not None and self.files.exists(
            self.path(table, version.folder, load_id)
        )

    def read_load(self, table: Table, load_id: str) -> DataFrame:
        """Read the rows appended by a single load."""
        version = self.current(table)
        return self.read_folders(table, version.schema, f"{version.folder}/{load_id}")

    def append(self, table: Table, df: DataFrame, load_id: str | None = None) -> int:
        """Atomically append ``df`` and return the row count. An already committed ``load_id`` is skipped."""
        if load_id and self.has_load(table, load_id):
            return 0
        folder = self.declare(table, df.schema).folder
        staging_id = uuid.uuid4().hex
        row_count = _write_and_count(
            df,
            self.path(table, "staging", staging_id),
            table.partition_by,
            **_SPLITTABLE_WRITE_OPTIONS,
        )
        self.files.rename(
            self.path(table, "staging", staging_id),
            self.path(table, folder, load_id or staging_id),
        )
        self.refresh(table)
        return row_count

    def rewrite_loads(
        self, table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite an append-only table by applying ``transform`` to each load, preserving load IDs."""
        self.replace_loads(
            table,
            {
                load_id: transform(self.read_load(table, load_id))
                for load_id in self.loads(table)
            },
        )

    def replace_loads(self, table: Table, loads: Mapping[str, DataFrame]) -> int:
        """Atomically replace all of a table's loads with ``loads`` and return the total row count."""
        version = self.current(table)
        folder = self._new_folder(table)

        def write_load(load_id: str) -> int:
            return _write_and_count(
                loads[load_id],
                self.path(table, folder, load_id),
                table.partition_by,
                **_SPLITTABLE_WRITE_OPTIONS,
            )

        self.files.make_folder(self.path(table, folder))
        row_count = sum(
            run_in_parallel(
                self.spark, [partial(write_load, load_id) for load_id in loads]
            )
        )
        self.commit(table, version.schema, folder, version.notes)
        return row_count

    def stream_writer(self, table: Table, stream: DataFrame) -> DataStreamWriter:
        """Return a stream writer for an append-only table. Spark's file sink commits each batch exactly once."""
        folder = self.declare(table, stream.schema).folder
        return stream.writeStream.format("parquet").options(
            path=self.path(table, folder), compression=get_compression_codec(stream)
        )

    def refresh(self, table: Table) -> None:
        """Invalidate the table's cached file listing so SQL queries see newly appended files."""
        with self._lock_for(table):
            invalidate_file_cache(self.spark, self.sql_name(table))

    # Versioning

    def commit(
        self,
        table: Table,
        schema: StructType,
        folder: str | None,
        metadata: Mapping[str, Any],
    ) -> TableVersion:
        """Commit a fully written ``folder`` as the table's next version and update its catalog entry."""
        schema = schema.toNullable()
        name = self.sql_name(table)
        with self._lock_for(table):
            previous = self.version(table)
            number = previous.number + 1 if previous else 1
            version = TableVersion(
                number, schema, folder, table.comment, table.properties, metadata
            )
            self.files.write_text(self._version_file(table, number), version.to_json())
            if (
                previous
                and version.only_moved_from(previous)
                and self.spark.catalog.tableExists(name)
            ):
                set_table_location(self.spark, name, self.path(table, folder))
            else:
                self._register(table, version)
        return version

    def _lock_for(self, target: Table | str) -> threading.RLock:
        """Return the lock that serializes metadata changes to a table or layer across a job's threads."""
        return self._locks.setdefault(target, threading.RLock())

    def _version_file(self, table: Table, number: int) -> str:
        return self.path(table, "versions", f"{number:010d}.json")

    def _newest_number(self, table: Table) -> int:
        """Find the latest version by exponential search. Versions are contiguous from 1 and can be too many to list."""

        def is_missing(number: int) -> bool:
            return not self.files.exists(self._version_file(table, number))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(
                range(upper_bound), True, lo=upper_bound // 2 + 1, key=is_missing
            )
            - 1
        )

    def _register(self, table: Table, version: TableVersion) -> None:
        name = self.sql_name(table)
        catalog_metadata = {
            "comment": version.comment,
            "properties": version.properties,
        }
        if view := version.notes.get(_VIEW):
            query = view["query"].format(source=self.sql_name(Table(*view["source"])))
            register_view(self.spark, name, query, **catalog_metadata)
        else:
            storage = version.notes.get(_LINK) or {
                "location": self.path(table, version.folder),
                "options": _RECURSIVE_READ_OPTIONS,
            }
            register_external_table(
                self.spark, name, version.schema, **storage, **catalog_metadata
            )


def new_data_folder() -> str:
    """Return a unique data folder path, relative to the table path."""
    return f"data/{uuid.uuid4().hex}"


def get_compression_codec(df: DataFrame) -> str:
    """Return the session's Parquet codec, defaulting to Zstandard, which compresses string IDs well."""
    return df.sparkSession.conf.get("spark.sql.parquet.compression.codec", "zstd")


def _write_and_count(
    df: DataFrame, folder: str, partition_by: str | None = None, **options: str
) -> int:
    """Write ``df`` as Parquet and return the row count.

    Rebalancing keeps the file count per partition low while splitting skewed partitions across tasks.
    Each partition needs a file regardless of size, so small partitions are not all coalesced into one task.
    """
    observation = Observation()
    count_expr = F.count("*").alias(ROW_COUNT_KEY)
    options["compression"] = get_compression_codec(df)
    if partition_by:
        rebalanced = df.withColumn(_PARTITION, F.expr(partition_by)).hint(
            "rebalance", _PARTITION
        )
        with preferring(df.sparkSession, _MIN_PARTITION_SIZE_CONF, "32k"):
            rebalanced.observe(observation, count_expr).write.options(
                **options
            ).partitionBy(_PARTITION).parquet(folder)
    else:
        df.observe(observation, count_expr).write.options(**options).parquet(folder)
    return observation.get[ROW_COUNT_KEY]
