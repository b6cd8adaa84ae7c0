"""Segment customers with k-means on recency, frequency and monetary (RFM) features."""

from __future__ import annotations

import math
from collections.abc import Sequence
from datetime import date

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import total
from tillhouse.functions.times import utc_day
from tillhouse.operators.layout import repartition_for_distinct, small_tasks
from tillhouse.plans.tables import gold_table
from tillhouse.session import cached, create_literal_df, materialize
from tillhouse.sinks.warehouse import Warehouse

RFM_FEATURES = ("recency_days", "visit_days", "revenue")
NUM_SEGMENTS = 5
SEED = 1
MAX_ITERATIONS = 100
# Convergence threshold for centroid movement, in standard deviations.
TOLERANCE = 0.01
CUSTOMERS_PER_TASK = 250_000
# Floating-point sums vary slightly between runs. Rounding to this many decimals keeps the fit reproducible.
STABLE_DECIMALS = 6

SEGMENT_MODEL = gold_table(
    "customer_segment_model",
    "The scaling of the measures and the segment centres",
    "low",
)
_MODEL_SCHEMA = (
    "means array<double>, deviations array<double>, centres array<array<double>>"
)


def compute_rfm_features(sales: DataFrame, year: int) -> DataFrame:
    """Compute recency, distinct purchase days and revenue for each customer with a sale in ``year``.

    Recency is the number of days from the last purchase to 1 January of the following year.
    """
    dated_sales = sales.select(
        "customer_id", utc_day("transaction_date").alias("day"), "total_revenue"
    )
    return (
        repartition_for_distinct(
            dated_sales.filter(F.isnotnull("customer_id") & (F.year("day") == year)),
            "customer_id",
            "day",
        )
        .groupBy("customer_id")
        .agg(
            F.datediff(F.lit(date(year + 1, 1, 1)), F.max("day")).alias("recency_days"),
            F.count_distinct("day").cast("int").alias("visit_days"),
            total("total_revenue").alias("revenue"),
        )
    )


def _log_transform_features() -> list[Column]:
    """Apply ``log1p`` to each RFM feature, treating negative, null and NaN values as 0."""
    return [
        F.expr(
            f"log1p(least(greatest(nanvl(bround(double({name}), {STABLE_DECIMALS}), 0), 0), 1e308))"
        )
        for name in RFM_FEATURES
    ]


def _standardize_features(means: Sequence[float], stddevs: Sequence[float]) -> Column:
    feature_stats = zip(_log_transform_features(), means, stddevs, strict=True)
    return F.array(
        *(
            (value - mean) / stddev if stddev else F.lit(0.0)
            for value, mean, stddev in feature_stats
        )
    )


def fit(rfm_df: DataFrame, num_segments: int = NUM_SEGMENTS) -> DataFrame:
    """Fit the scaling parameters and centroids and return them as one row, with centroids in ascending revenue order.

    Seeded initialization depends on row partitioning and order, so rows are partitioned and sorted by customer id.
    """
    stat_exprs = [
        F.array(
            *(
                F.bround(agg_func(value), STABLE_DECIMALS)
                for value in _log_transform_features()
            )
        )
        for agg_func in (F.avg, F.stddev_pop)
    ]
    num_customers, means, stddevs = rfm_df.agg(F.count("*"), *stat_exprs).first()
    # Fall back to a single segment when every feature has zero variance, since k-means would fail.
    centroids = [[0.0] * len(RFM_FEATURES)]
    if any(stddevs):
        num_partitions = math.ceil(num_customers / CUSTOMERS_PER_TASK)
        sorted_df = rfm_df.repartition(
            num_partitions, "customer_id"
        ).sortWithinPartitions("customer_id")
        with cached(
            sorted_df.select(
                array_to_vector(_standardize_features(means, stddevs)).alias("features")
            )
        ) as features_df:
            model = KMeans(
                k=num_segments, seed=SEED, maxIter=MAX_ITERATIONS, tol=TOLERANCE
            ).fit(features_df)
        centroids = sorted(
            (centroid.tolist() for centroid in model.clusterCenters()),
            key=lambda c: c[::-1],
        )
    return create_literal_df(
        rfm_df.sparkSession, [(means, stddevs, centroids)], _MODEL_SCHEMA
    )


def assign_segments(rfm_df: DataFrame, model_df: DataFrame) -> DataFrame:
    """Add a ``segment`` column with the index of the nearest centroid."""
    means, stddevs, centroids = model_df.first()
    squared_distances = [
        sum((F.col("_point")[axis] - coord) ** 2 for axis, coord in enumerate(centroid))
        for centroid in centroids
    ]
    return (
        rfm_df.withColumn("_point", _standardize_features(means, stddevs))
        .withColumn("_distances", F.array(*squared_distances))
        .selectExpr(
            *rfm_df.columns,
            "int(array_position(_distances, array_min(_distances)) - 1) AS segment",
        )
    )


def segment_customers(warehouse: Warehouse, sales: DataFrame, year: int) -> DataFrame:
    """Fit and store a model on one year of sales, and return each customer's RFM features and segment."""
    with small_tasks(warehouse.spark):
        rfm_df = materialize(compute_rfm_features(sales, year))
    return assign_segments(rfm_df, warehouse.store(SEGMENT_MODEL, fit(rfm_df)))
