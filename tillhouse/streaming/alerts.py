"""Join the order and inventory streams to find orders placed soon after a reorder alert for the same shelf."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.config import Config
from tillhouse.functions.times import SECONDS_PER_HOUR, period_number, seconds_between
from tillhouse.operators.joins import attach, salted_join
from tillhouse.plans.tables import SHELF_KEY, gold_table
from tillhouse.session import materialize
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.topics import SENT_AT, decode_messages
from tillhouse.streaming.runs import maintain_table
from tillhouse.streaming.updates import BATCH_ID, batch_load_name

WINDOW_SECONDS = 72 * SECONDS_PER_HOUR

ORDERS_AFTER_ALERT = gold_table(
    "orders_after_stock_alert", "Orders sent soon after a reorder alert", "medium"
)
JOIN_STATE = ORDERS_AFTER_ALERT.companion(
    "inputs",
    "The orders and alerts seen so far, waiting for late partners",
    partition_by="period",
)


def maintain_orders_after_alerts(
    warehouse: Warehouse,
    order_messages_df: DataFrame,
    inventory_messages_df: DataFrame,
    config: Config,
) -> DataFrame:
    """Append each new match between an alert and an order for the same shelf sent less than 72 hours later.

    Messages may arrive out of order and arbitrarily late. A stream-stream join would need unbounded state for
    both topics, so the join state is kept in a table, and each batch reads only its own and adjacent periods.
    A match is written by the batch in which its second message arrives.
    """
    orders_df = _extract_events(
        order_messages_df,
        config.topics["orders"].schema,
        "order",
        "quantity > 0",
        "quantity",
    )
    alerts_df = _extract_events(
        inventory_messages_df,
        config.topics["inventory"].schema,
        "alert",
        "reorder_flag = 1",
        "stock_on_hand",
    )

    def join_batch(batch_df: DataFrame, batch_id: int) -> None:
        load_name = batch_load_name(batch_id)
        new_df = materialize(
            batch_df.withColumn(BATCH_ID, F.lit(batch_id).cast("bigint"))
        )
        warehouse.append(JOIN_STATE, new_df, load_name)
        join_keys_df = new_df.selectExpr(
            *SHELF_KEY, "explode(array(period - 1, period, period + 1)) AS period"
        )
        state_df = warehouse.read_near(JOIN_STATE, join_keys_df).filter(
            F.col(BATCH_ID) < batch_id
        )
        state_df = materialize(
            attach(state_df, join_keys_df.distinct(), join_keys_df.columns, "left_semi")
        )
        warehouse.append(
            ORDERS_AFTER_ALERT,
            _join_orders_to_alerts(new_df, state_df.union(new_df)).union(
                _join_orders_to_alerts(state_df, new_df)
            ),
            load_name,
        )

    return maintain_table(
        warehouse, ORDERS_AFTER_ALERT, orders_df.union(alerts_df), join_batch
    )


def _extract_events(
    messages_df: DataFrame,
    schema: str,
    event_type: str,
    condition: str,
    units_column: str,
) -> DataFrame:
    decoded_df = (
        decode_messages(messages_df, schema, "msg_partition", "msg_offset")
        .filter(condition)
        .dropna(subset=SHELF_KEY)
    )
    return decoded_df.select(
        F.lit(event_type).alias("kind"),
        *SHELF_KEY,
        period_number(SENT_AT, WINDOW_SECONDS).alias("period"),
        "msg_partition",
        "msg_offset",
        SENT_AT,
        F.col(units_column).alias("units"),
    )


def _join_orders_to_alerts(
    order_source_df: DataFrame, alert_source_df: DataFrame
) -> DataFrame:
    """Range join orders to alerts. A period is one window long, so matches fall in the alert's period or the next."""
    orders_df = order_source_df.filter("kind = 'order'").withColumnsRenamed(
        {
            "msg_partition": "order_partition",
            "msg_offset": "order_offset",
            SENT_AT: "ordered_at",
            "units": "quantity",
        }
    )
    alerts_df = alert_source_df.filter("kind = 'alert'").selectExpr(
        *SHELF_KEY,
        "explode(array(period, period + 1)) AS period",
        "msg_partition AS alert_partition",
        "msg_offset AS alert_offset",
        f"{SENT_AT} AS alerted_at",
        "units AS stock_on_hand",
    )
    delay = seconds_between("alerted_at", "ordered_at")
    joined_df = salted_join(
        orders_df,
        alerts_df,
        [*SHELF_KEY, "period"],
        spread_by=["order_partition", "order_offset"],
    )
    matched_df = joined_df.filter((delay >= 0) & (delay < WINDOW_SECONDS))
    offset_columns = [
        "order_partition",
        "order_offset",
        "alert_partition",
        "alert_offset",
    ]
    return matched_df.select(
        *offset_columns,
        *SHELF_KEY,
        "ordered_at",
        "alerted_at",
        "quantity",
        "stock_on_hand",
    )
