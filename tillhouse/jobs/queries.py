"""Run a job on a folder of extracts in a new scratch warehouse, and return its output."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.audit.events import RUN_EVENTS
from tillhouse.audit.telemetry import count_rows_by_flow
from tillhouse.config import load_config
from tillhouse.governance.lineage import extract_lineage_edges
from tillhouse.jobs.bronze import BronzeJob
from tillhouse.jobs.refresh import run_layer
from tillhouse.plans.silver import conform_order_lines
from tillhouse.plans.tables import silver_table
from tillhouse.sinks.table import Table
from tillhouse.sinks.warehouse import Warehouse
from tillhouse.sources.extracts import FEED_EXTRACTS, extract_path
from tillhouse.streaming.runs import append_stream
from tillhouse.workspace import ExtractWorkspace

ORDER_LINES = silver_table(
    "order_lines", "Every order message as a conformed line, before deduplication"
)


def _load_topic(
    spark: SparkSession, data_dir: str, name: str
) -> tuple[Warehouse, Table]:
    config = load_config(
        topics={name: {"path": extract_path(data_dir, FEED_EXTRACTS[name])}}
    )
    warehouse = Warehouse.scratch(spark)
    feed = config.topics[name]
    BronzeJob(warehouse, config).load_topic(feed)
    return warehouse, feed.bronze_table


def bronze_orders_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived order topic into bronze: one decoded row per message, including malformed ones."""
    warehouse, table = _load_topic(spark, data_dir, "orders")
    return warehouse.read(table)


def bronze_inventory_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the archived inventory topic into bronze: one decoded row per message, including malformed ones."""
    warehouse, table = _load_topic(spark, data_dir, "inventory")
    return warehouse.read(table)


def table_stream_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the bronze order table as a stream, conform its new rows and append them to a log of order lines.

    Unlike the silver transactions, this log keeps every replay and correction.
    """
    warehouse, orders_table = _load_topic(spark, data_dir, "orders")
    append_stream(
        warehouse, ORDER_LINES, conform_order_lines(warehouse.read_stream(orders_table))
    )
    return warehouse.read(ORDER_LINES)
