"""Tests that compare approximate aggregates with exact results and evaluate models on held-out data."""

from datetime import timedelta

import numpy as np
import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of, run_sql
from tillhouse.audit.feeds import LAG_QUANTILES, find_hot_keys
from tillhouse.audit.queries import approx_delivery_lag
from tillhouse.config import load_config
from tillhouse.models import demand, queries, segments, stockout
from tillhouse.reports.queries import approx_distinct_customers
from tillhouse.statements import build_standalone_sql
from tillhouse.workspace import ExtractWorkspace

MODEL_SETTINGS = load_config().models


def test_approx_distinct_customers_is_within_tolerance_at_every_level(spark, data_dir):
    exact = rows_of(run_sql(data_dir, build_standalone_sql("exact_distinct_customers")))
    estimated = rows_of(approx_distinct_customers(spark, data_dir))
    assert [row[:3] for row in estimated] == [row[:3] for row in exact]
    assert all(
        abs(estimate[3] - expected[3]) <= max(0.05 * expected[3], 2)
        for estimate, expected in zip(estimated, exact)
    )


def test_approx_lag_quantiles_are_observed_values_within_rank_tolerance(
    spark, data_dir
):
    lags = {}
    for topic, month, lag in rows_of(
        run_sql(data_dir, build_standalone_sql("delivery_lags"))
    ):
        lags.setdefault((topic, month), []).append(lag)
    estimated = rows_of(approx_delivery_lag(spark, data_dir))
    assert [row[:3] for row in estimated] == [
        (*group, len(values)) for group, values in lags.items()
    ]
    for topic, month, count, *quantiles in estimated:
        values = np.array(lags[topic, month])
        for probability, estimate in zip(
            LAG_QUANTILES.values(), quantiles, strict=True
        ):
            assert estimate in values
            assert (values < estimate).sum() <= (probability + 0.002) * count + 1
            assert (values <= estimate).sum() >= (probability - 0.002) * count - 1


def test_detects_hot_key_that_appears_after_many_rare_keys(spark):
    df = spark.range(0, 100_000, 1, 5).selectExpr(
        "CASE WHEN id >= 99000 THEN -7 WHEN id >= 999 THEN id END AS key"
    )
    assert rows_of(find_hot_keys(df, ["key"])) == [("key", -7, 1000, 100_000)]


def test_forecast_beats_baseline_without_data_leakage(spark, warehouse, medium_dir):
    transactions_df = ExtractWorkspace(spark, medium_dir).silver_transactions
    forecast_pdf = demand.forecast_demand(
        warehouse, transactions_df, MODEL_SETTINGS.forecast_from
    ).toPandas()
    metrics = warehouse.read(demand.DEMAND_ERRORS).first()
    errors = forecast_pdf.forecast_units - forecast_pdf.actual_units
    assert metrics.forecast_rmse == pytest.approx(np.sqrt((errors**2).mean()))
    assert metrics.forecast_rmse < metrics.baseline_rmse
    assert (forecast_pdf.forecast_units >= 0).all()

    train_df = (
        demand.aggregate_daily_units(transactions_df)
        .where(F.col("day") < MODEL_SETTINGS.forecast_from)
        .repartition(3)
    )
    assert rows_of(demand.fit(train_df, MODEL_SETTINGS.forecast_from)) == rows_of(
        warehouse.read(demand.DEMAND_MODEL)
    )


def area_under_roc(scores, labels):
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].sum() - positives * (positives + 1) / 2) / (
        positives * negatives
    )


def test_stockout_risk_beats_baseline_auc_and_is_calibrated_without_data_leakage(
    spark, warehouse, medium_dir
):
    inventory_df = ExtractWorkspace(spark, medium_dir).silver_inventory
    scores_df = stockout.score_stockout_risk(
        warehouse, inventory_df, MODEL_SETTINGS.score_from
    )
    scores_pdf = scores_df.toPandas()
    auc = area_under_roc(scores_pdf.risk, scores_pdf.ran_out)
    assert auc > area_under_roc(-scores_pdf.stock_on_hand, scores_pdf.ran_out)
    assert warehouse.read(
        stockout.RISK_QUALITY
    ).first().area_under_roc == pytest.approx(auc, abs=0.002)
    assert scores_pdf.risk.between(
        0, 1
    ).all() and scores_pdf.risk.mean() == pytest.approx(
        scores_pdf.ran_out.mean(), abs=0.03
    )

    before_cutoff_df = inventory_df.where(
        F.col("inventory_date") < MODEL_SETTINGS.score_from + timedelta(15)
    )
    scores_at_cutoff = rows_of(
        stockout.score_stockout_risk(
            warehouse, before_cutoff_df, MODEL_SETTINGS.score_from
        )
    )
    assert scores_at_cutoff and set(scores_at_cutoff) < set(rows_of(scores_df))


@pytest.mark.parametrize("extracts", ["small_dir", "medium_dir"])
def test_segments_are_compact_and_deterministic(
    spark, request, extracts, session_settings
):
    data_dir = request.getfixturevalue(extracts)
    customers_pdf = queries.customer_segments(spark, data_dir).toPandas()
    features = np.log1p(
        customers_pdf[list(segments.RFM_FEATURES)].clip(lower=0).to_numpy(float)
    )
    features = (features - features.mean(0)) / features.std(0)
    assert set(customers_pdf.segment) == set(range(5))
    centroids = np.array(
        [features[customers_pdf.segment == segment].mean(0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(2)
    assert (distances.argmin(1) == customers_pdf.segment).mean() >= 0.95
    assert (
        distances[np.arange(len(features)), customers_pdf.segment].sum()
        <= (features**2).sum() / 2
    )

    with session_settings(
        {"spark.sql.shuffle.partitions": "3", "spark.sql.adaptive.enabled": "false"}
    ):
        rerun_df = queries.customer_segments(spark, data_dir).select(
            "customer_id", "segment"
        )
        assert rows_of(rerun_df) == sorted(
            zip(customers_pdf.customer_id, customers_pdf.segment)
        )


@pytest.mark.parametrize("kinds", [1, 2])
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, kinds):
    rfm_df = spark.range(6).selectExpr(
        "id AS customer_id",
        *(f"id % {kinds} AS {name}" for name in segments.RFM_FEATURES),
    )
    assignments_df = segments.assign_segments(rfm_df, segments.fit(rfm_df)).select(
        "customer_id", "segment"
    )
    assert rows_of(assignments_df) == [
        (customer_id, customer_id % kinds) for customer_id in range(6)
    ]
