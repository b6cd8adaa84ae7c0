"""Incrementally update live tables between full refreshes, from topics or from new bronze rows."""

from __future__ import annotations

from pyspark.sql import DataFrame

from tillhouse.audit.log import AuditLog
from tillhouse.config import Config
from tillhouse.plans.tables import DIM_PRODUCTS, DIM_STORES, SILVER_PRODUCTS
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.topics import read_topic_stream
from tillhouse.streaming.alerts import ORDERS_AFTER_ALERT, maintain_orders_after_alerts
from tillhouse.streaming.history import observations_table
from tillhouse.streaming.orders import LIVE_ORDERS, maintain_orders
from tillhouse.streaming.revenue import HOURLY_REVENUE, maintain_hourly_revenue
from tillhouse.streaming.stock import CURRENT_STOCK, maintain_current_stock
from tillhouse.streaming.summary import PRICES, SUMMARY, maintain_sales_summary
from tillhouse.streaming.updates import compact

JOB_NAME = "live"
LIVE_TABLES = (
    LIVE_ORDERS.name,
    CURRENT_STOCK.name,
    HOURLY_REVENUE.name,
    ORDERS_AFTER_ALERT.name,
    SUMMARY.name,
)


def update_live_table(warehouse: Warehouse, config: Config, name: str) -> DataFrame:
    """Merge all unprocessed input into one of ``LIVE_TABLES`` and return it. The audit row records its row count."""

    def read_topic(feed_name: str) -> DataFrame:
        return read_topic_stream(
            warehouse.spark, config.broker, config.topics[feed_name]
        )

    updaters = {
        LIVE_ORDERS.name: lambda: maintain_orders(
            warehouse, read_topic("orders"), config
        ),
        CURRENT_STOCK.name: lambda: maintain_current_stock(
            warehouse, read_topic("inventory"), config
        ),
        HOURLY_REVENUE.name: lambda: maintain_hourly_revenue(
            warehouse,
            read_topic("orders"),
            warehouse.read(DIM_PRODUCTS),
            warehouse.read(DIM_STORES),
            config,
        ),
        ORDERS_AFTER_ALERT.name: lambda: maintain_orders_after_alerts(
            warehouse, read_topic("orders"), read_topic("inventory"), config
        ),
        SUMMARY.name: lambda: maintain_sales_summary(
            warehouse,
            warehouse.read_stream(config.files["transactions"].bronze_table),
            warehouse.read_stream(observations_table(SILVER_PRODUCTS)),
            config,
        ),
    }
    with AuditLog(warehouse).task(JOB_NAME, name) as metrics:
        updated_df = updaters[name]()
        metrics.processed = updated_df.count()
    return updated_df


def compact_live_tables(warehouse: Warehouse) -> dict[str, int]:
    """Drop superseded updates from every existing live table. Log and return the number of rows removed per table."""
    removed_counts = {}
    for table in filter(
        warehouse.exists, (LIVE_ORDERS, CURRENT_STOCK, HOURLY_REVENUE, SUMMARY, PRICES)
    ):
        with AuditLog(warehouse).task("compact", table.name) as metrics:
            removed_counts[table.name] = metrics.processed = compact(warehouse, table)
    return removed_counts
