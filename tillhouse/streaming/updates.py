"""Live tables on plain Parquet: each batch appends its changed rows, and a view exposes the latest row per key."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import quoted
from tillhouse.operators.dedup import (
    SIGN_COLUMN,
    deduplicate_by_key,
    compute_dedup_changes,
)
from tillhouse.operators.joins import attach
from tillhouse.session import cached
from tillhouse.sinks.table import UPDATES, Table
from tillhouse.sinks.warehouse import Warehouse

BATCH_ID, REMOVED = "batch_id", "removed"
_LOAD_PREFIX = "batch-"


def updates_table(table: Table) -> Table:
    """Return the changelog table that backs a live table."""
    comment = f"The rows of {table.name} that each batch changed"
    return table.companion(UPDATES, comment, partition_by=table.partition_by)


def batch_load_name(batch_id: int) -> str:
    """Return a batch's load name, used as an idempotency key to skip replays."""
    return f"{_LOAD_PREFIX}{batch_id}"


def append_updates(
    warehouse: Warehouse, table: Table, changed: DataFrame, batch_id: int
) -> None:
    """Atomically append a batch with one row per changed key. Rows where ``removed`` is true are tombstones."""
    updates_df = (
        changed
        if REMOVED in changed.columns
        else changed.withColumn(REMOVED, F.lit(False))
    )
    batch_df = updates_df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
    warehouse.append(updates_table(table), batch_df, batch_load_name(batch_id))
    warehouse.define_view(table, updates_table(table), _build_latest_per_key_sql(table))


def append_groups(
    warehouse: Warehouse, table: Table, changed: DataFrame, batch_id: int
) -> None:
    """Append a streaming aggregation's updated groups. Replayed batches still run to rebuild Spark's state store."""
    if warehouse.has_load(updates_table(table), batch_load_name(batch_id)):
        changed.write.save(format="noop", mode="append")
    append_updates(warehouse, table, changed, batch_id)


def get_latest_rows(
    table: Table, updates_df: DataFrame, keys_df: DataFrame
) -> DataFrame:
    """Return the latest row in ``updates_df`` for each key matching ``keys_df``, excluding deleted keys."""
    matched_df = attach(updates_df, keys_df.distinct(), keys_df.columns, "left_semi")
    return updates_df.sparkSession.sql(
        _build_latest_per_key_sql(table), source=matched_df
    )


def upsert(
    warehouse: Warehouse,
    table: Table,
    df: DataFrame,
    batch_id: int,
    highest: Sequence[str],
) -> None:
    """Upsert a batch, keeping the top row per key ranked by ``highest``. Only affected partitions are read."""
    changelog = updates_table(table)
    if not warehouse.exists(changelog):
        append_updates(
            warehouse, table, deduplicate_by_key(df, table.key, highest), batch_id
        )
        return
    with cached(df):
        changes_df = compute_dedup_changes(
            warehouse.read_near(changelog, df).drop(BATCH_ID, REMOVED),
            df,
            *table.key,
            highest,
        )
        append_updates(
            warehouse,
            table,
            changes_df.filter(F.col(SIGN_COLUMN) == 1).drop(SIGN_COLUMN),
            batch_id,
        )


def compact(warehouse: Warehouse, table: Table) -> int:
    """Compact a live table's older batches to one row per key and return the number of changelog rows removed.

    Readers see the same rows before, during and after compaction. The last batch is preserved because a restarted
    stream may replay it, which requires both that batch and the preceding state. The stream must not be running.
    """
    changelog = updates_table(table)
    batch_ids = sorted(
        int(load.removeprefix(_LOAD_PREFIX)) for load in warehouse.loads(changelog)
    )
    if len(batch_ids) <= 2:
        return 0
    *_, previous_id, last_id = batch_ids
    updates_df = warehouse.read(changelog)
    compacted_df = warehouse.spark.sql(
        _build_latest_per_key_sql(table, hidden=()),
        source=updates_df.filter(F.col(BATCH_ID) < last_id),
    )
    loads = {
        batch_load_name(previous_id): compacted_df,
        batch_load_name(last_id): warehouse.read_load(
            changelog, batch_load_name(last_id)
        ),
    }
    return updates_df.count() - warehouse.replace_loads(changelog, loads)


def _build_latest_per_key_sql(
    table: Table, hidden: Sequence[str] = (BATCH_ID, REMOVED)
) -> str:
    row_number_sql = f"row_number() OVER (PARTITION BY {', '.join(map(quoted, table.key))} ORDER BY {BATCH_ID} DESC)"
    ranked_sql = f"SELECT *, {row_number_sql} AS _recency FROM {{source}}"
    return f"SELECT * EXCEPT ({', '.join(['_recency', *hidden])}) FROM ({ranked_sql}) WHERE _recency = 1 AND NOT {REMOVED}"
