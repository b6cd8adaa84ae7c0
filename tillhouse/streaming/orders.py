"""Maintain one current row per live order, deduplicating replays and applying corrections."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import Config
from tillhouse.operators.quality import failure_reasons, passes_all_rules
from tillhouse.plans.silver import conform_order_lines
from tillhouse.plans.tables import silver_table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.topics import decode_messages
from tillhouse.streaming.runs import maintain_table
from tillhouse.streaming.updates import upsert

CLEAN = "clean"
QUARANTINED = "quarantined"
DROPPED = "dropped"

# Derived IDs end with the business date, and a batch usually spans only a few days. IDs without a date map to week 0.
_DATE_FROM_ID_SQL = (
    r"try_cast(regexp_substr(transaction_id, r'\d{4}-\d\d-\d\d(?![-\d])') AS date)"
)
WEEK_FROM_ID_SQL = f"coalesce(unix_date({_DATE_FROM_ID_SQL}) DIV 7, 0)"

LIVE_ORDERS = silver_table(
    "live_orders",
    "The current state of every live order",
    key=("transaction_id",),
    partition_by=WEEK_FROM_ID_SQL,
)


def maintain_orders(
    warehouse: Warehouse, messages_df: DataFrame, config: Config
) -> DataFrame:
    """Upsert new order messages by their derived ID, which is never null, and return all stored orders.

    Deduplication keeps the same row as the batch model. Its ``status`` is clean if it passes all transaction
    rules, quarantined if any rule is false, and dropped if none is false but at least one evaluates to null.
    """
    rules = config.rules["transactions"]
    has_violation = failure_reasons(rules, unknown_fails=False).isNotNull()
    status = (
        F.when(passes_all_rules(rules), CLEAN)
        .when(has_violation, QUARANTINED)
        .otherwise(DROPPED)
    )
    lines_df = conform_order_lines(
        decode_messages(messages_df, config.topics["orders"].schema).drop("order_id"),
        config.day_formats,
    )

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        upsert(warehouse, LIVE_ORDERS, batch_df, batch_id, highest=["quantity"])
        table_name = warehouse.sql_name(LIVE_ORDERS)
        for view_status in (CLEAN, QUARANTINED):
            query = f"SELECT {', '.join(lines_df.columns)} FROM {table_name} WHERE status = '{view_status}'"
            warehouse.spark.sql(
                f"CREATE VIEW IF NOT EXISTS {table_name}_{view_status} AS {query}"
            )

    return maintain_table(
        warehouse, LIVE_ORDERS, lines_df.withColumn("status", status), merge_batch
    )


def read_clean_orders(warehouse: Warehouse) -> DataFrame:
    """Return the stored orders that pass every rule. Also available as the SQL view ``live_orders_clean``."""
    return warehouse.read(LIVE_ORDERS).filter(F.col("status") == CLEAN)


def read_quarantined_orders(warehouse: Warehouse) -> DataFrame:
    """Return the stored orders that violate a rule. Also available as the SQL view ``live_orders_quarantined``."""
    return warehouse.read(LIVE_ORDERS).filter(F.col("status") == QUARANTINED)
