"""Business reports. Each takes a ``source``: a directory of extracts or a deployment's TOML config file."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.plans.silver import CUSTOMERS
from tillhouse.reports import customers, inventory, sales
from tillhouse.sources.lineage import INGESTED_AT
from tillhouse.workspace import open_workspace


def revenue_by_country_region(spark: SparkSession, source: str) -> DataFrame:
    """Return revenue and profit by store country and sales region, with country subtotals and a grand total."""
    return sales.revenue_by_territory(open_workspace(spark, source).fact_sales)


def daily_sales_calendar(spark: SparkSession, source: str) -> DataFrame:
    """Return sales per region for every calendar day, with rolling 7-day and month-to-date revenue."""
    workspace = open_workspace(spark, source)
    return sales.daily_sales(workspace.fact_sales, workspace.dim_calendar)


def top_products_by_region(spark: SparkSession, source: str) -> DataFrame:
    """Return the ten best-selling products per region and month."""
    workspace = open_workspace(spark, source)
    return sales.best_sellers(workspace.fact_sales, workspace.current_products)


def product_return_rates(spark: SparkSession, source: str) -> DataFrame:
    """Compute the ratio of units returned to units sold per product and country."""
    workspace = open_workspace(spark, source)
    return sales.return_rates(
        workspace.fact_sales, workspace.fact_returns, workspace.current_products
    )


def store_monthly_scorecard(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's monthly revenue, profit, return cost, customer count and revenue per square foot."""
    workspace = open_workspace(spark, source)
    return sales.store_scorecard(
        workspace.fact_sales, workspace.fact_returns, workspace.dim_stores
    )


def sales_at_historical_price(spark: SparkSession, source: str) -> DataFrame:
    """Return each sale at its point-in-time price, alongside the current-price revenue reported by the sales fact."""
    workspace = open_workspace(spark, source)
    return sales.apply_historical_prices(
        workspace.silver_transactions, workspace.silver_products
    )


def basket_product_pairs(spark: SparkSession, source: str) -> DataFrame:
    """Return product pairs that co-occur in at least three baskets, with support and lift."""
    return sales.find_copurchased_products(
        open_workspace(spark, source).silver_transactions
    )


def reorder_alerts(spark: SparkSession, source: str) -> DataFrame:
    """Return the store-product pairs that currently need reordering, with recent sales and days of cover."""
    workspace = open_workspace(spark, source)
    return inventory.find_shelves_to_reorder(
        workspace.fact_inventory_snapshot, workspace.fact_sales
    )


def stockout_episodes(spark: SparkSession, source: str) -> DataFrame:
    """Return the stockout periods per store and product, with their restock times."""
    return inventory.find_stockout_periods(
        open_workspace(spark, source).silver_inventory
    )


def stock_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Reconcile changes between stock counts against sales and returns to identify shrinkage and deliveries."""
    workspace = open_workspace(spark, source)
    return inventory.reconcile_stock(
        workspace.fact_inventory_snapshot, workspace.fact_sales, workspace.fact_returns
    )


def revenue_by_member_card(spark: SparkSession, source: str) -> DataFrame:
    """Return monthly sales by customer loyalty tier and income band as of the time of sale."""
    workspace = open_workspace(spark, source)
    return customers.revenue_by_tier(workspace.fact_sales, workspace.silver_customers)


def approx_distinct_customers(spark: SparkSession, source: str) -> DataFrame:
    """Store a buyer sketch per store and month, then use the sketches to estimate distinct customers at every level."""
    workspace = open_workspace(spark, source)
    sketches = workspace.warehouse.store(
        customers.BUYER_SKETCHES,
        customers.build_buyer_sketches(workspace.silver_transactions),
    )
    return customers.estimate_distinct_buyers(sketches)


def linked_customer_accounts(spark: SparkSession, source: str) -> DataFrame:
    """Assign each customer to a group of accounts linked by shared addresses."""
    return customers.find_linked_accounts(
        open_workspace(spark, source).snapshot_rows(CUSTOMERS), INGESTED_AT
    )
