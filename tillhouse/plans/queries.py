"""Build a single silver or gold table from a directory of extracts.

Each function writes its table, with comment, properties and layout, to a new temporary warehouse and
returns the stored rows. The jobs in :mod:`tillhouse.jobs` build entire layers in a persistent warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.config import Config, load_config
from tillhouse.operators.quality import QUARANTINED_AT_COLUMN, quarantine
from tillhouse.plans import silver, tables
from tillhouse.workspace import ExtractWorkspace

SILVER_ORDERS = tables.silver_table(
    "silver_orders", "Orders that meet every rule, keyed by the producer's id"
)
QUARANTINE_ORDERS = tables.audit_table(
    "quarantine_orders", "Orders that do not pass a rule, with the reasons"
)


def staged_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return conformed POS lines and streaming orders, deduplicated by derived ID. Not validated or stored."""
    return ExtractWorkspace(spark, data_dir).staged_transactions


def quarantine_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine staged transactions for which a data quality rule evaluates to false, with the failure reasons."""
    workspace = ExtractWorkspace(spark, data_dir)
    rejected_df = quarantine(
        workspace.staged_transactions,
        workspace.config.rules["transactions"],
        unknown_fails=False,
    )
    return workspace.warehouse.store(tables.QUARANTINE_TRANSACTIONS, rejected_df)


def silver_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the stores table: one row per store, with its sales region and district."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(tables.SILVER_STORES, workspace.silver_stores)


def silver_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory table from the most recently sent reading per store, product and date."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(
        tables.SILVER_INVENTORY, workspace.silver_inventory
    )


def silver_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 customer history from all snapshots."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(
        tables.SILVER_CUSTOMERS, workspace.silver_customers
    )


def silver_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the SCD Type 2 history of product prices and costs from all snapshots."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(tables.SILVER_PRODUCTS, workspace.silver_products)


def dim_customers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the customer dimension from the current version of each customer."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(tables.DIM_CUSTOMERS, workspace.dim_customers)


def dim_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the product dimension from the current version of each product."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(tables.DIM_PRODUCTS, workspace.dim_products)


def dim_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the silver stores table and publish it as the store dimension."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(
        tables.DIM_STORES,
        workspace.warehouse.store(tables.SILVER_STORES, workspace.silver_stores),
    )


def dim_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the ingested calendar as the date dimension."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(tables.DIM_CALENDAR, workspace.dim_calendar)


def fact_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the sales fact: revenue and profit per valid transaction at current prices, with store country and region."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(tables.FACT_SALES, workspace.fact_sales)


def fact_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the returns fact: returned units and their current cost, with store country and region."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(tables.FACT_RETURNS, workspace.fact_returns)


def fact_inventory_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the inventory fact: all stock readings, with product name and store country and region."""
    workspace = ExtractWorkspace(spark, data_dir)
    return workspace.warehouse.store(
        tables.FACT_INVENTORY, workspace.fact_inventory_snapshot
    )


def fact_sales_clustered_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored sale's data file name, to show that files cover disjoint store and product ranges."""
    return fact_sales(spark, data_dir).select(
        "transaction_id", *tables.SHELF_KEY, "_metadata.file_name"
    )


def inventory_date_fallback(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest reading per store, product and date, falling back to ``stock_date`` for legacy devices."""
    readings = _materialize_bronze_topic(
        ExtractWorkspace(
            spark, data_dir, _config_with_topic_field("inventory", "stock_date string")
        ),
        "inventory",
    )
    is_legacy_device = F.isnull("inventory_date") & F.isnotnull("stock_date")
    return silver.get_latest_stock_readings(
        readings.filter(~is_legacy_device).drop("stock_date"),
        readings.filter(is_legacy_device).drop("inventory_date"),
    )


def _config_with_topic_field(topic: str, field_ddl: str) -> Config:
    """Return the default configuration with a field appended to the topic's schema."""
    return load_config(
        topics={topic: {"schema": f"{load_config().topics[topic].schema}, {field_ddl}"}}
    )


def _materialize_bronze_topic(workspace: ExtractWorkspace, topic: str) -> DataFrame:
    """Write a topic's decoded messages to its bronze table to avoid parsing them again on every read."""
    return workspace.warehouse.store(
        workspace.config.topics[topic].bronze_table, workspace.bronze.read(topic)
    )
