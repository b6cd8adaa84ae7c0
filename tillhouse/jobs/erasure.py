"""Erase customers from every table that holds their personal data, and keep them out of later loads.

Sales keep their customer id, which then leads to nobody.
"""

from __future__ import annotations

from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.audit.log import AuditLog
from tillhouse.audit.quality import valid_table, rejected_table
from tillhouse.config import Config
from tillhouse.functions.columns import total
from tillhouse.jobs.gold import record_gold_changes
from tillhouse.operators.conform import conform
from tillhouse.operators.unions import union_with_label, union_by_name
from tillhouse.plans.silver import CUSTOMERS
from tillhouse.plans.tables import DIM_CUSTOMERS, SILVER_CUSTOMERS, audit_table
from tillhouse.session import run_in_parallel
from tillhouse.sinks.change_feed import SILENT, changes_table
from tillhouse.sinks.exports import (
    Export,
    commit_exports,
    read_exports,
    list_exports,
    write_export,
)
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.streaming.history import observations_table
from tillhouse.streaming.updates import updates_table

JOB_NAME = "erasure"
ERASED_CUSTOMERS = audit_table(
    "erased_customers", "The customer ids that no load may bring back"
)
ERASURES = audit_table(
    "erasures", "How many rows and customers each request removed from each table"
)

_OVERWRITE_TABLES = (
    SILVER_CUSTOMERS,
    DIM_CUSTOMERS,
    valid_table(CUSTOMERS.feed),
    rejected_table(CUSTOMERS.feed),
)
_APPEND_TABLES = (
    observations_table(SILVER_CUSTOMERS),
    updates_table(SILVER_CUSTOMERS),
    changes_table(DIM_CUSTOMERS),
)


class ErasureResult(NamedTuple):
    """The ``erased_rows`` and ``erased_customers`` counts per ``table_name``, and the folders still to be deleted."""

    counts: DataFrame
    leftovers: list[str]


def erase_customers(
    warehouse: Warehouse, config: Config, ids: DataFrame
) -> ErasureResult:
    """Delete the given ``customer_id`` values from every customer table, including their closed SCD versions.

    Afterwards, no table references its earlier folders. The library deletes only those that this run wrote,
    so the erasure is not complete until the storage owner has deleted the ``leftovers``.

    Null, duplicate and unknown ids have no effect. An interrupted request can be retried and reports the same counts.
    """
    with AuditLog(warehouse).task(JOB_NAME, CUSTOMERS.feed) as metrics:
        request_id = _record_erased_ids(warehouse, ids)
        _flush_change_feed(warehouse, config)
        ids_by_table = read_customer_ids(warehouse, config)
        aggregations = F.count("*").alias("erased_rows"), F.count_distinct(
            "customer_id"
        ).alias("erased_customers")
        counts = {
            table.name: _join_erased_ids(warehouse, df, "left_semi").agg(*aggregations)
            for table, df in ids_by_table.items()
        }
        warehouse.append(
            ERASURES,
            union_with_label("table_name", counts).withColumn(
                "request", F.lit(request_id)
            ),
            request_id,
        )
        run_in_parallel(
            warehouse.spark,
            [
                partial(_erase_from_table, warehouse, *table_and_ids)
                for table_and_ids in ids_by_table.items()
            ],
        )
        _flush_change_feed(warehouse, config)
        remaining_folders = warehouse.discard_own(
            [
                folder
                for table in ids_by_table
                for folder in _find_unused_folders(warehouse, table)
            ]
        )
        counts_df = warehouse.read_load(ERASURES, request_id).drop("request")
        metrics.processed = counts_df.agg(total("erased_rows")).first()[0]
    return ErasureResult(counts_df, remaining_folders)


def without_erased(warehouse: Warehouse, customers: DataFrame) -> DataFrame:
    """Filter out the rows of all previously erased customers."""
    if "customer_id" not in customers.columns or not warehouse.exists(ERASED_CUSTOMERS):
        return customers
    return _join_erased_ids(warehouse, customers, "left_anti")


def propagate_erasures(source: Warehouse, target: Warehouse) -> None:
    """Delete customers erased in ``source`` from a replica of its dimension, since the change feed omits erasures."""
    if source.exists(ERASED_CUSTOMERS) and target.exists(DIM_CUSTOMERS):
        replica_df = target.read(DIM_CUSTOMERS)
        if not _join_erased_ids(source, replica_df, "left_semi").isEmpty():
            target.publish(
                DIM_CUSTOMERS,
                without_erased(source, replica_df),
                target.current(DIM_CUSTOMERS).notes,
            )


def read_customer_ids(warehouse: Warehouse, config: Config) -> dict[Table, DataFrame]:
    """Return the ``customer_id`` of every stored row, keyed by customer table. For bronze, this covers all exports."""
    bronze = config.collections[CUSTOMERS.feed].bronze_table
    dfs_by_table = {
        table: [warehouse.read(table)]
        for table in (*_OVERWRITE_TABLES, *_APPEND_TABLES)
        if warehouse.exists(table)
    }
    dfs_by_table[bronze] = read_exports(
        warehouse, bronze, list_exports(warehouse, bronze)
    ) or [warehouse.read(bronze)]
    return {
        table: union_by_name(conform(df, "customer_id bigint") for df in dfs)
        for table, dfs in dfs_by_table.items()
    }


def _record_erased_ids(warehouse: Warehouse, ids: DataFrame) -> str:
    """Store the ids up front so that concurrent loads cannot restore them. Return a request id hashed from the ids."""
    distinct_ids_df = conform(ids, "customer_id bigint").dropna().distinct()
    request_id = f"request-{distinct_ids_df.agg(F.hex(F.bit_xor(F.xxhash64('customer_id')))).first()[0] or 0}"
    warehouse.append(ERASED_CUSTOMERS, distinct_ids_df, request_id)
    return request_id


def _join_erased_ids(warehouse: Warehouse, df: DataFrame, how: str) -> DataFrame:
    """Join to the erased ids, casting the join key to bigint since its type varies across tables and exports."""
    keyed_df = conform(
        df.withColumn("_erased_id", F.col("customer_id")),
        "_erased_id bigint",
        keep_others=True,
    )
    return keyed_df.join(
        warehouse.read(ERASED_CUSTOMERS).toDF("_erased_id"), "_erased_id", how
    ).drop("_erased_id")


def _flush_change_feed(warehouse: Warehouse, config: Config) -> None:
    """Record all pending changes, so that the change feed no longer depends on earlier versions of the dimension."""
    if warehouse.exists(DIM_CUSTOMERS):
        record_gold_changes(warehouse, DIM_CUSTOMERS, config.feed_first_load)


def _erase_from_table(warehouse: Warehouse, table: Table, ids: DataFrame) -> None:
    if _join_erased_ids(warehouse, ids, "left_semi").isEmpty():
        return
    version = warehouse.current(table)
    drop_erased = partial(without_erased, warehouse)

    def rewrite_export(export: Export) -> Export:
        return write_export(
            warehouse,
            table,
            export.taken_at,
            drop_erased(*read_exports(warehouse, table, [export])),
        )

    if exports := list_exports(warehouse, table):
        rewritten_exports = run_in_parallel(
            warehouse.spark, [partial(rewrite_export, export) for export in exports]
        )
        current_export = rewritten_exports[
            [export.folder for export in exports].index(version.folder)
        ]
        commit_exports(warehouse, table, current_export, rewritten_exports)
    elif table in _APPEND_TABLES:
        warehouse.rewrite_loads(table, drop_erased)
    elif version.folder:
        # Recording these rows as deletes would write them back into the change feed.
        warehouse.publish(
            table, drop_erased(warehouse.read(table)), {**version.notes, SILENT: True}
        )


def _find_unused_folders(warehouse: Warehouse, table: Table) -> list[str]:
    export_folders = [export.folder for export in list_exports(warehouse, table)]
    return warehouse.superseded_folders(
        table, keep_versions=1, also_keep=export_folders
    )
