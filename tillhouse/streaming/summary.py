"""Incrementally maintain monthly sales per product as POS lines and price snapshots arrive.

A line can be corrected at any later time, so the deduplicated lines must be persisted. They are stored in an
append-only ledger: each batch appends the lines kept by deduplication and reversals for those they supersede.
Only the months and products in those entries, and the products whose price changed, are then recomputed.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import Config
from tillhouse.functions import measures
from tillhouse.functions.times import utc_month
from tillhouse.operators.dedup import (
    SIGN_COLUMN,
    deduplicate_by_key,
    compute_dedup_changes,
)
from tillhouse.operators.joins import enrich
from tillhouse.operators.quality import keep_valid
from tillhouse.plans.silver import PRODUCTS, conform_pos_lines
from tillhouse.plans.tables import gold_table, silver_table
from tillhouse.session import cached, run_in_parallel, materialize
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.lineage import INGESTED_AT
from tillhouse.streaming.orders import WEEK_FROM_ID_SQL
from tillhouse.streaming.runs import maintain_table
from tillhouse.streaming.updates import (
    BATCH_ID,
    REMOVED,
    append_updates,
    batch_load_name,
    get_latest_rows,
    updates_table,
    upsert,
)

LEDGER = silver_table(
    "till_line_ledger",
    "Till lines as they became, and ceased to be, the survivor of their id",
    partition_by=WEEK_FROM_ID_SQL,
)
PRICES = silver_table(
    "live_products", "The newest document per product", key=("product_id",)
)
SUMMARY = gold_table(
    "monthly_product_sales",
    "Till sales per product and month; rows count once product_known is true",
    "medium",
    key=("product_id", "sale_month"),
    partition_by="coalesce(year(sale_month) * 100 + month(sale_month), 0)",
)


def maintain_sales_summary(
    warehouse: Warehouse,
    transactions: DataFrame,
    product_snapshots_df: DataFrame,
    config: Config,
) -> DataFrame:
    """Merge new POS lines and product snapshot rows, and return the sales summary for known products."""
    lines_df = transactions.select(F.struct("*").alias("line"))
    combined_df = lines_df.unionByName(
        product_snapshots_df.select(F.struct("*").alias("product")),
        allowMissingColumns=True,
    )
    maintain_table(
        warehouse, SUMMARY, combined_df, partial(_merge_batch, warehouse, config)
    )
    return read_sales_summary(warehouse)


def read_sales_summary(warehouse: Warehouse) -> DataFrame:
    """Return the sales summary. Sales of an unknown product are stored but filtered out until its document arrives."""
    return warehouse.read(SUMMARY).filter("product_known").drop("product_known")


def _merge_batch(
    warehouse: Warehouse, config: Config, batch: DataFrame, batch_id: int
) -> None:
    """Write lines and prices, then apply the resulting deltas to the summary. Replays skip completed steps."""
    lines_df = conform_pos_lines(
        batch.filter("line IS NOT NULL").select("line.*"), config.day_formats
    )
    documents_df = PRODUCTS.conform(
        batch.filter("product IS NOT NULL").select("product.*")
    )
    products_df = keep_valid(documents_df, config.rules["products"])
    append_entries = partial(
        _append_ledger_entries, warehouse, lines_df, batch_load_name(batch_id)
    )
    entries_df, repriced_df = run_in_parallel(
        warehouse.spark,
        [append_entries, partial(_upsert_prices, warehouse, products_df, batch_id)],
    )
    deltas_df = keep_valid(
        entries_df.filter("product_id IS NOT NULL"), config.rules["transactions"]
    ).select(
        "product_id",
        utc_month("transaction_date").alias("sale_month"),
        F.col(SIGN_COLUMN).alias("sales_rows"),
        (F.col(SIGN_COLUMN) * F.col("quantity").cast("bigint")).alias("units"),
    )
    totals_df = materialize(_aggregate_sales(deltas_df))
    if warehouse.exists(SUMMARY):
        totals_df = _aggregate_sales(
            totals_df.union(
                _read_affected_rows(warehouse, totals_df, repriced_df).select(
                    *totals_df.columns
                )
            )
        )
    prices_df = warehouse.read(PRICES).selectExpr(
        "string(product_id)", "product_retail_price", "true AS product_known"
    )
    updates_df = enrich(
        totals_df, prices_df, "product_id", "product_retail_price", "product_known"
    ).select(
        *totals_df.columns,
        measures.revenue("units").alias("total_revenue"),
        "product_known",
        (F.col("sales_rows") == 0).alias(REMOVED),
    )
    append_updates(warehouse, SUMMARY, updates_df, batch_id)


def _append_ledger_entries(
    warehouse: Warehouse, lines: DataFrame, load: str
) -> DataFrame:
    """Append and return a batch's ledger entries. Only its own week partitions can change, so only those are read."""
    with cached(lines):
        if warehouse.exists(LEDGER):
            existing_df = (
                warehouse.read_near(LEDGER, lines)
                .filter(F.col(SIGN_COLUMN) == 1)
                .drop(SIGN_COLUMN)
            )
            entries_df = compute_dedup_changes(
                existing_df, lines, "transaction_id", ["quantity"]
            )
        else:
            entries_df = deduplicate_by_key(
                lines, ["transaction_id"], ["quantity"]
            ).withColumn(SIGN_COLUMN, F.lit(1))
        warehouse.append(LEDGER, entries_df, load)
    return warehouse.read_load(LEDGER, load)


def _upsert_prices(
    warehouse: Warehouse, products: DataFrame, batch_id: int
) -> DataFrame:
    """Upsert the latest product documents and return the IDs of new or repriced products."""
    upsert(warehouse, PRICES, products, batch_id, highest=[INGESTED_AT])
    changelog_df = warehouse.read(updates_table(PRICES))
    price_columns = ["product_id", "product_retail_price"]
    current_df = changelog_df.filter(F.col(BATCH_ID) == batch_id)
    previous_df = get_latest_rows(
        PRICES,
        changelog_df.filter(F.col(BATCH_ID) < batch_id),
        current_df.select("product_id"),
    )
    return materialize(
        current_df.select(*price_columns)
        .subtract(previous_df.select(*price_columns))
        .selectExpr("string(product_id)")
    )


def _read_affected_rows(
    warehouse: Warehouse, deltas_df: DataFrame, repriced_df: DataFrame
) -> DataFrame:
    """Return the stored summary rows to recompute. If no price changed, only the months in ``deltas_df`` are read."""
    changelog_table = updates_table(SUMMARY)
    keys_df = deltas_df.select(*SUMMARY.key)
    if repriced_df.isEmpty():
        return get_latest_rows(
            SUMMARY, warehouse.read_near(changelog_table, deltas_df), keys_df
        )
    changelog_df = warehouse.read(changelog_table)
    return get_latest_rows(
        SUMMARY,
        changelog_df,
        keys_df.union(
            changelog_df.join(repriced_df, "product_id").select(*SUMMARY.key)
        ),
    )


def _aggregate_sales(rows: DataFrame) -> DataFrame:
    return rows.groupBy(*SUMMARY.key).agg(
        F.sum("sales_rows").alias("sales_rows"), F.sum("units").alias("units")
    )
