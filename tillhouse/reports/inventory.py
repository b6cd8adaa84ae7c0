"""Inventory reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.times import SECONDS_PER_DAY, period_number, seconds_between
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.joins import attach
from tillhouse.operators.running import with_running_aggregates
from tillhouse.operators.unions import union_by_name
from tillhouse.plans.tables import SHELF_KEY
from tillhouse.session import materialize

COVER_DAYS = 28
# Stock is counted every few days, so each block holds many readings while still splitting a year of data for a skewed key.
BLOCK_DAYS = 45


def get_reading_time_block(timestamp_column: str = "inventory_date") -> Column:
    """Return the time block used to partition running aggregates for each store and product."""
    return period_number(timestamp_column, BLOCK_DAYS * SECONDS_PER_DAY)


def filter_complete_readings(inventory: DataFrame, *extra_columns: str) -> DataFrame:
    """Select readings with a non-null store, product, date and stock level, passing through ``extra_columns``."""
    required_columns = [*SHELF_KEY, "inventory_date", "stock_on_hand"]
    return inventory.select(*required_columns, *extra_columns).dropna(
        subset=required_columns
    )


def find_shelves_to_reorder(inventory: DataFrame, sales: DataFrame) -> DataFrame:
    """Return store-product pairs whose latest reading is flagged for reorder, with days of cover based on recent sales."""
    readings = inventory.dropna(subset=["store_id", "inventory_date"]).drop(
        "store_country"
    )
    alerts = materialize(
        deduplicate_by_key(readings, SHELF_KEY, highest=["inventory_date"]).filter(
            "reorder_flag = 1"
        )
    )
    sale_age_seconds = seconds_between("transaction_date", "inventory_date")
    recent_sales = (
        attach(sales, alerts.select(*SHELF_KEY, "inventory_date"), SHELF_KEY)
        .filter(
            (sale_age_seconds > 0) & (sale_age_seconds <= COVER_DAYS * SECONDS_PER_DAY)
        )
        .groupBy(*SHELF_KEY)
        .agg(F.sum("quantity").alias("sold"))
    )
    available_stock = F.expr("double(if(stock_on_hand < 0, 0, stock_on_hand))")
    return alerts.join(recent_sales, list(SHELF_KEY), "left").select(
        *SHELF_KEY,
        "product_name",
        "data_region",
        "inventory_date",
        "stock_on_hand",
        F.coalesce("sold", F.lit(0)).alias(f"units_{COVER_DAYS}_days"),
        F.try_divide(COVER_DAYS * available_stock, "sold").alias("days_of_cover"),
    )


def find_stockout_periods(inventory: DataFrame) -> DataFrame:
    """Find runs of consecutive out-of-stock readings per store and product by grouping on the next restock time."""
    readings_with_restock = with_running_aggregates(
        filter_complete_readings(inventory),
        {
            "restocked_at": (
                F.min,
                F.when(F.col("stock_on_hand") > 0, F.col("inventory_date")),
            )
        },
        keys=SHELF_KEY,
        order=["inventory_date"],
        block=get_reading_time_block(),
        backwards=True,
    )
    stockouts = (
        readings_with_restock.filter("stock_on_hand <= 0")
        .groupBy(*SHELF_KEY, "restocked_at")
        .agg(
            F.min("inventory_date").alias("started_at"),
            F.max("inventory_date").alias("last_empty_at"),
            F.count("*").alias("readings"),
        )
    )
    days_out = (seconds_between("started_at", "restocked_at") / SECONDS_PER_DAY).alias(
        "days_out"
    )
    return stockouts.select(
        *SHELF_KEY, "started_at", "last_empty_at", "restocked_at", "readings", days_out
    )


def reconcile_stock(
    inventory: DataFrame, sales: DataFrame, returns: DataFrame
) -> DataFrame:
    """Reconcile stock changes between consecutive readings against sales and returns in ``[opened_at, closed_at)``.

    Negative ``unexplained_units`` indicate shrinkage; positive values indicate received stock. Sales and returns are
    summed per timestamp and then accumulated per store and product, so each interval is the difference between two
    running totals, which avoids a range join.
    """
    readings = materialize(filter_complete_readings(inventory, "data_region"))
    movements = union_by_name(
        [
            sales.selectExpr(
                *SHELF_KEY,
                "transaction_date AS at",
                "quantity AS sold",
                "0 AS returned",
            ),
            returns.selectExpr(
                *SHELF_KEY,
                "return_date AS at",
                "0 AS sold",
                "returned_quantity AS returned",
            ),
        ]
    )
    movements_by_timestamp = (
        attach(
            movements.dropna(),
            readings.select(*SHELF_KEY).distinct(),
            SHELF_KEY,
            "left_semi",
        )
        .groupBy(*SHELF_KEY, "at")
        .agg(F.sum("sold").alias("sold"), F.sum("returned").alias("returned"))
    )
    window_options = {
        "keys": SHELF_KEY,
        "order": ["at", "is_trade"],
        "block": get_reading_time_block("at"),
    }
    events = union_by_name(
        [
            readings.withColumnRenamed("inventory_date", "at"),
            materialize(movements_by_timestamp),
        ]
    )
    events = events.fillna(0, ["sold", "returned"]).withColumn(
        "is_trade", F.isnull("stock_on_hand")
    )
    running_totals = with_running_aggregates(
        events,
        {name: (F.sum, F.col(name)) for name in ("sold", "returned")},
        **window_options,
    )
    previous_reading_agg = {
        "opening": (F.max, F.struct("at", "stock_on_hand", "sold", "returned"))
    }
    intervals = with_running_aggregates(
        materialize(running_totals.filter("NOT is_trade")),
        previous_reading_agg,
        include_current=False,
        **window_options,
    )
    return intervals.filter("opening IS NOT NULL").selectExpr(
        *SHELF_KEY,
        "data_region",
        "opening.at AS opened_at",
        "at AS closed_at",
        "opening.stock_on_hand AS opening_stock",
        "stock_on_hand AS closing_stock",
        "sold - opening.sold AS units_sold",
        "returned - opening.returned AS units_returned",
        "units_sold - units_returned + closing_stock - opening_stock AS unexplained_units",
    )
