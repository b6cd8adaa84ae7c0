"""Streaming aggregation of order volume and revenue by hour and country."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import Config
from tillhouse.functions import measures
from tillhouse.functions.times import SECONDS_PER_HOUR, period_number
from tillhouse.plans.gold import with_dimensions
from tillhouse.plans.tables import gold_table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.topics import SENT_AT, decode_messages
from tillhouse.streaming.runs import maintain_table
from tillhouse.streaming.updates import append_groups

HOURLY_REVENUE = gold_table(
    "hourly_order_revenue",
    "Live orders per hour and country, before deduplication",
    "medium",
    key=("hour_start", "store_country"),
)


def maintain_hourly_revenue(
    warehouse: Warehouse,
    messages_df: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    config: Config,
) -> DataFrame:
    """Add new orders with a positive quantity and a known product to the hourly totals, by message timestamp.

    Spark's state store holds one row per hour and country and emits only the rows updated by each batch. There is
    no watermark because late messages must always be counted.
    """
    orders_df = decode_messages(messages_df, config.topics["orders"].schema).filter(
        "quantity > 0"
    )
    lines_df = orders_df.select(
        F.timestamp_seconds(
            period_number(SENT_AT, SECONDS_PER_HOUR) * SECONDS_PER_HOUR
        ).alias("hour_start"),
        F.col("store_id").cast("string"),
        F.col("product_id").cast("string"),
        "quantity",
    )
    grouped = with_dimensions(
        lines_df, products, stores, "product_retail_price"
    ).groupBy(*HOURLY_REVENUE.key)
    totals_df = grouped.agg(
        F.count("*").alias("messages"),
        F.sum("quantity").alias("units"),
        F.sum(measures.revenue()).alias("revenue"),
    )
    return maintain_table(
        warehouse,
        HOURLY_REVENUE,
        totals_df,
        partial(append_groups, warehouse, HOURLY_REVENUE),
    )
