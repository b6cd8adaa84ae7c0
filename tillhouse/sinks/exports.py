"""Track a collection's loaded exports. Its bronze table exposes the latest and records all of them as history."""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import ROW_COUNT_KEY, Warehouse

_EXPORTS_KEY = "exports"


class Export(NamedTuple):
    """Metadata for a stored export: snapshot time, DDL schema, document count and data folder."""

    taken_at: str
    schema: str
    rows: int
    folder: str


def write_export(
    warehouse: Warehouse, table: Table, taken_at: str, documents: DataFrame
) -> Export:
    """Write documents to a new data folder without committing them to the table."""
    folder, row_count = warehouse.write_folder(table, documents)
    return Export(taken_at, documents.schema.toNullable().toDDL(), row_count, folder)


def commit_exports(
    warehouse: Warehouse, table: Table, current: Export, exports: Sequence[Export]
) -> None:
    """Atomically point the table at ``current`` and record ``exports`` in the commit metadata."""
    warehouse.commit(
        table,
        StructType.fromDDL(current.schema),
        current.folder,
        {ROW_COUNT_KEY: current.rows, _EXPORTS_KEY: exports},
    )


def add_exports(
    warehouse: Warehouse, table: Table, latest: Export, older: Iterable[Export]
) -> None:
    """Upsert exports into the history and make ``latest`` current. A reloaded export keeps its position."""
    exports = list_exports(warehouse, table)
    for export in (*older, latest):
        matches = (
            index
            for index, existing in enumerate(exports)
            if existing._replace(folder=export.folder) == export
        )
        index = next(matches, len(exports))
        exports[index : index + 1] = [export]
    commit_exports(warehouse, table, latest, exports)


def list_exports(warehouse: Warehouse, table: Table) -> list[Export]:
    """Return all exports in the order they were first loaded."""
    version = warehouse.version(table)
    return (
        [Export(*entry) for entry in version.notes.get(_EXPORTS_KEY, [])]
        if version
        else []
    )


def read_exports(
    warehouse: Warehouse, table: Table, exports: Iterable[Export]
) -> list[DataFrame]:
    """Read exports into one DataFrame per distinct schema."""
    folders_by_schema = defaultdict(list)
    for export in exports:
        folders_by_schema[export.schema].append(export.folder)
    return [
        warehouse.read_folders(table, schema, *folders)
        for schema, folders in folders_by_schema.items()
    ]
