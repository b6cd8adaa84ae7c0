"""Predict whether an in-stock shelf will be out of stock at its next reading, from stock level and depletion rate."""

from __future__ import annotations

from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.operators.running import with_running_aggregates
from tillhouse.plans.tables import SHELF_KEY, audit_table, gold_table
from tillhouse.reports.inventory import filter_complete_readings, get_reading_time_block
from tillhouse.session import create_literal_df, materialize
from tillhouse.sinks.warehouse import Warehouse

FEATURES = ("log_stock", "log_drain")
# Features are logarithms of 32-bit numbers quantized to 1/16, so there are at most 345 * 345 combinations.
STEPS_PER_UNIT = 16
# Smoothing prior: each shelf gets one pseudo-observation in which this fraction of its stock was depleted.
PRIOR_DRAIN_SHARE = 0.25
RISK_STEPS = 10_000

RISK_MODEL = gold_table(
    "stockout_risk_model", "The coefficients of the stock-out regression", "low"
)
RISK_SCORES = gold_table(
    "stockout_risk",
    "The risk that a shelf is empty at its next count",
    "medium",
    key=(*SHELF_KEY, "inventory_date"),
)
RISK_QUALITY = audit_table(
    "stockout_risk_quality", "How well the risks fit the held-out readings"
)


def build_labelled_examples(inventory: DataFrame) -> DataFrame:
    """Build a labelled example for each in-stock reading that has a subsequent reading.

    Features use no later readings, which avoids data leakage.
    """
    window_kwargs = {
        "keys": SHELF_KEY,
        "order": ["inventory_date"],
        "block": get_reading_time_block(),
        "include_current": False,
    }
    lead_aggs = {"next": (F.min, F.struct("inventory_date", "stock_on_hand"))}
    readings = with_running_aggregates(
        filter_complete_readings(inventory), lead_aggs, backwards=True, **window_kwargs
    )
    readings = materialize(readings.filter("stock_on_hand > 0 AND next IS NOT NULL"))

    # Depletion between two readings is known only if the shelf was not restocked in between.
    depletion = F.expr(
        "if(next.stock_on_hand <= stock_on_hand, stock_on_hand - greatest(next.stock_on_hand, 0), null)"
    )
    depletion_aggs = {
        "units_gone": (F.sum, depletion),
        "counts": (F.sum, depletion.isNotNull().cast("int")),
    }
    depletion_rate = F.expr(
        f"(nvl(units_gone, 0) + {PRIOR_DRAIN_SHARE}D * stock_on_hand) / (nvl(counts, 0) + 1)"
    )
    return with_running_aggregates(readings, depletion_aggs, **window_kwargs).select(
        *SHELF_KEY,
        "inventory_date",
        "stock_on_hand",
        F.col("next.inventory_date").alias("known_at"),
        (F.col("next.stock_on_hand") <= 0).alias("ran_out"),
        _quantize_log1p(F.col("stock_on_hand")).alias("log_stock"),
        _quantize_log1p(depletion_rate).alias("log_drain"),
    )


def _quantize_log1p(value: Column) -> Column:
    return F.rint(F.log1p(value) * STEPS_PER_UNIT) / STEPS_PER_UNIT


def fit(training_df: DataFrame) -> DataFrame:
    """Fit a logistic regression, and return its intercept and coefficients as one row.

    Examples are first aggregated into counts per combination of features and label. The optimizer then
    iterates over this bounded set of weighted rows in a fixed order, so the fit is deterministic.
    One pseudo-observation per class keeps the fit defined when the data has a single class or is empty.
    """
    spark = training_df.sparkSession
    counts = training_df.groupBy(
        *FEATURES, F.col("ran_out").cast("double").alias("label")
    ).count()
    pseudocounts = create_literal_df(
        spark, [(1.0, 1.0, 0.0, 1), (1.0, 1.0, 1.0, 1)], counts.schema
    )
    weighted_df = (
        counts.union(pseudocounts).repartition(1).sortWithinPartitions(*counts.columns)
    )
    regression = LogisticRegression(weightCol="count", regParam=1e-5, tol=1e-5)
    model = regression.fit(
        weighted_df.withColumn("features", array_to_vector(F.array(*FEATURES)))
    )
    weights = [
        float(weight) for weight in (model.intercept, *model.coefficients.toArray())
    ]
    return create_literal_df(
        spark,
        [weights],
        ", ".join(f"{name} double" for name in ("intercept", *FEATURES)),
    )


def risk(model_df: DataFrame) -> Column:
    """Return a fitted model's stockout probability as an expression over the feature columns."""
    weights = model_df.first()
    log_odds = sum(
        (F.col(name) * weights[name] for name in FEATURES), F.lit(weights.intercept)
    )
    return 1 / (1 + F.exp(-log_odds))


def evaluate_risk_scores(scores: DataFrame) -> DataFrame:
    """Compute ROC AUC over risk bins of width 0.0001, the mean predicted risk and the observed stockout rate."""
    bins = scores.groupBy(F.floor(F.col("risk") * RISK_STEPS).alias("step")).agg(
        F.count_if("ran_out").cast("double").alias("empty"),
        F.count_if(~F.col("ran_out")).cast("double").alias("stocked"),
        F.sum("risk").alias("risk"),
    )
    cumulative_negatives = F.sum("stocked").over(
        Window.partitionBy(F.isnull("step")).orderBy("step")
    )
    return bins.withColumn(
        "outranked", cumulative_negatives - F.col("stocked") / 2
    ).selectExpr(
        "bigint(sum(empty + stocked)) AS examples",
        "try_divide(sum(empty * outranked), sum(empty) * sum(stocked)) AS area_under_roc",
        "sum(risk) / sum(empty + stocked) AS mean_risk",
        "sum(empty) / sum(empty + stocked) AS share_ran_out",
    )


def score_stockout_risk(
    warehouse: Warehouse, inventory: DataFrame, cutoff: datetime
) -> DataFrame:
    """Train on labels known before ``cutoff`` and score the examples dated at or after it.

    Stores the model, the scores and the evaluation metrics.
    """
    examples = materialize(build_labelled_examples(inventory))
    model_df = warehouse.store(
        RISK_MODEL, fit(examples.filter(F.col("known_at") < cutoff))
    )
    holdout_df = examples.filter(F.col("inventory_date") >= cutoff)
    scores = holdout_df.select(
        *SHELF_KEY,
        "inventory_date",
        "stock_on_hand",
        "ran_out",
        risk(model_df).alias("risk"),
    )
    stored_scores = warehouse.store(RISK_SCORES, scores)
    warehouse.publish(RISK_QUALITY, evaluate_risk_scores(stored_scores))
    return stored_scores
