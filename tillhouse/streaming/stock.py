"""Maintain the latest stock level for each shelf."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import Config
from tillhouse.plans.silver import conform_stock_readings
from tillhouse.plans.tables import SHELF_KEY, silver_table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.topics import SENT_AT, decode_messages
from tillhouse.streaming.runs import maintain_table
from tillhouse.streaming.updates import append_groups

CURRENT_STOCK = silver_table(
    "current_stock", "The latest reading of every shelf", key=SHELF_KEY
)

# Ordering key for max_by: latest date, then latest message, then lowest stock and reorder flag, with nulls last.
_PRECEDENCE_SQL = (
    "struct(inventory_date, reported_at, -bigint(stock_on_hand), -bigint(reorder_flag))"
)


def maintain_current_stock(
    warehouse: Warehouse, messages_df: DataFrame, config: Config
) -> DataFrame:
    """Upsert new inventory messages by shelf. Late messages for an older date only increase the message count.

    Spark's state store holds one row per shelf and emits only the rows updated by each batch.
    """
    readings_df = conform_stock_readings(
        decode_messages(messages_df, config.topics["inventory"].schema),
        config.day_formats,
    )
    valid_df = readings_df.dropna(
        subset=[*SHELF_KEY, "inventory_date"]
    ).withColumnRenamed(SENT_AT, "reported_at")
    reading = F.struct("inventory_date", "stock_on_hand", "reorder_flag", "reported_at")
    latest_df = (
        valid_df.groupBy(*SHELF_KEY)
        .agg(
            F.max_by(reading, F.expr(_PRECEDENCE_SQL)).alias("latest"),
            F.count("*").alias("messages"),
        )
        .select(*SHELF_KEY, "latest.*", "messages")
    )
    return maintain_table(
        warehouse,
        CURRENT_STOCK,
        latest_df,
        partial(append_groups, warehouse, CURRENT_STOCK),
    )
