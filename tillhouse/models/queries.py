"""Fit and save each model, and return its predictions. The ``[models]`` settings define the holdout periods.

Each function takes a ``source``: a directory of extracts or a deployment's TOML config file.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.models import demand, segments, stockout
from tillhouse.workspace import open_workspace


def store_demand_forecast(spark: SparkSession, source: str) -> DataFrame:
    """Return each store's four-week demand forecast, with actual units and a simple average baseline."""
    workspace = open_workspace(spark, source)
    return demand.forecast_demand(
        workspace.warehouse,
        workspace.silver_transactions,
        workspace.config.models.forecast_from,
    )


def stockout_risk_model(spark: SparkSession, source: str) -> DataFrame:
    """Return the risk of a stockout at the next count, and the outcome, for each held-out in-stock inventory count."""
    workspace = open_workspace(spark, source)
    return stockout.score_stockout_risk(
        workspace.warehouse,
        workspace.silver_inventory,
        workspace.config.models.score_from,
    )


def customer_segments(spark: SparkSession, source: str) -> DataFrame:
    """Return each customer's recency, visits and revenue (RFM) for the trading year, and one of five segments."""
    workspace = open_workspace(spark, source)
    return segments.segment_customers(
        workspace.warehouse, workspace.fact_sales, workspace.config.models.trading_year
    )
