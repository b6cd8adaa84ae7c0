"""Forecast each store's daily units as its demand level times a chain-wide weekday factor.

Daily sales for a single store are too noisy to estimate weekly seasonality or recent growth. The weekday factors
and current level are therefore estimated across the chain, and only the share of that level is estimated per store.
"""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import total
from tillhouse.functions.times import utc_day
from tillhouse.plans.tables import audit_table, gold_table
from tillhouse.session import materialize
from tillhouse.sinks.warehouse import Warehouse

HORIZON_DAYS = 28
# Lookback windows for each model component. All are whole weeks, so weekdays are equally represented.
LEVEL_DAYS = 28
BASELINE_DAYS = 56
WEEKDAY_DAYS = 364
# The daily weights used for a store's share decay linearly to zero after this many days.
SHARE_DAYS = 252

DEMAND_MODEL = gold_table(
    "demand_model",
    "Each store's daily level and the weekday factors",
    "low",
    key=("store_id",),
)
DEMAND_FORECAST = gold_table(
    "demand_forecast",
    "Forecast and actual units per store and day",
    "medium",
    key=("store_id", "forecast_date"),
)
DEMAND_ERRORS = audit_table(
    "demand_forecast_errors", "The forecast's held-out error beside the baseline's"
)


def aggregate_daily_units(transactions: DataFrame) -> DataFrame:
    """Sum the units sold per store and UTC day. Days without sales are omitted."""
    valid = transactions.dropna(subset=["store_id", "transaction_date"])
    return valid.groupBy("store_id", utc_day("transaction_date").alias("day")).agg(
        F.sum("quantity").alias("units")
    )


def _sum_recent_units(days: int, condition: Column | None = None) -> Column:
    is_recent = F.col("age") <= days
    return total(
        F.when(
            is_recent if condition is None else is_recent & condition, F.col("units")
        )
    )


def fit(daily: DataFrame, cutoff: date) -> DataFrame:
    """Fit one row of parameters per store on the days before ``cutoff``. Integer-only sums keep it deterministic."""
    history = daily.filter(F.col("day") < cutoff).withColumn(
        "age", F.datediff(F.lit(cutoff), "day")
    )
    weighted = total(
        F.col("units") * F.greatest(SHARE_DAYS + 1 - F.col("age"), F.lit(0))
    )
    by_weekday = [
        _sum_recent_units(WEEKDAY_DAYS, F.weekday("day") == weekday)
        for weekday in range(7)
    ]
    chain_weighted, chain_recent, *weekday_units = history.agg(
        weighted, _sum_recent_units(LEVEL_DAYS), *by_weekday
    ).first()

    # Add-one smoothing keeps the factors defined when the chain has no recent sales.
    factors = [7 * (units + 1) / (sum(weekday_units) + 7) for units in weekday_units]
    return history.groupBy("store_id").agg(
        (weighted / max(chain_weighted, 1) * (chain_recent / LEVEL_DAYS)).alias(
            "daily_level"
        ),
        F.lit(factors).alias("weekday_factors"),
        (_sum_recent_units(BASELINE_DAYS) / BASELINE_DAYS).alias("baseline_units"),
    )


def predict(model: DataFrame, start_date: date, days: int = HORIZON_DAYS) -> DataFrame:
    """Return the forecast and baseline for each store in a fitted model, for ``days`` days from ``start_date``."""
    dates = F.sequence(F.lit(start_date), F.lit(start_date + timedelta(days - 1)))
    return model.withColumn("forecast_date", F.explode(dates)).selectExpr(
        "store_id",
        "forecast_date",
        "baseline_units",
        "daily_level * weekday_factors[weekday(forecast_date)] AS forecast_units",
    )


def compute_forecast_errors(forecast: DataFrame) -> DataFrame:
    """Compute the RMSE of the forecast and of the baseline, a simple eight-week average."""
    return forecast.selectExpr(
        "count(*) AS store_days",
        "sqrt(avg(pow(forecast_units - actual_units, 2))) AS forecast_rmse",
        "sqrt(avg(pow(baseline_units - actual_units, 2))) AS baseline_rmse",
    )


def forecast_demand(
    warehouse: Warehouse, transactions: DataFrame, cutoff: date
) -> DataFrame:
    """Fit on the days before ``cutoff``, forecast the next four weeks, and save the model, forecast and errors."""
    daily = materialize(aggregate_daily_units(transactions))
    model = warehouse.store(DEMAND_MODEL, fit(daily, cutoff))
    forecast_with_actuals = (
        predict(model, cutoff)
        .join(
            daily.withColumnRenamed("day", "forecast_date"),
            ["store_id", "forecast_date"],
            "left",
        )
        .selectExpr(
            "store_id",
            "forecast_date",
            "nvl(units, 0) AS actual_units",
            "baseline_units",
            "forecast_units",
        )
    )
    forecast = warehouse.store(DEMAND_FORECAST, forecast_with_actuals)
    warehouse.publish(DEMAND_ERRORS, compute_forecast_errors(forecast))
    return forecast
