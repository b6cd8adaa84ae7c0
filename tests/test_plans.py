"""Tests for the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.compare import assert_same_rows
from tests.frames import create_df
from tillhouse.audit import queries as audit
from tillhouse.governance import queries as governance
from tillhouse.models.segments import compute_rfm_features
from tillhouse.operators import layout
from tillhouse.operators.dedup import compute_dedup_changes
from tillhouse.operators.joins import attach, enrich
from tillhouse.operators.layout import (
    broadcast_if_small,
    fits_broadcast_threshold,
    project_dimension,
    repartition_small_input,
)
from tillhouse.reports import queries as reports
from tillhouse.reports.sales import store_scorecard
from tillhouse.session import materialize, new_scratch_path
from tillhouse.workspace import ExtractWorkspace

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": "-1"}
TINY_PARTITIONS = {
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10KB",
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10KB",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
}


def get_executed_plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize(
    "query",
    [
        audit.orphan_dimension_keys,
        audit.payload_field_drift,
        audit.run_history,
        audit.sales_row_reconciliation,
        audit.snapshot_vanished_keys,
        governance.access_matrix,
        governance.governed_sales_by_reader,
        governance.mask_leak_check,
        governance.row_filter_by_tag,
        governance.visible_rows_by_country,
        reports.basket_product_pairs,
        reports.daily_sales_calendar,
        reports.reorder_alerts,
        reports.revenue_by_member_card,
        reports.sales_at_historical_price,
        reports.store_monthly_scorecard,
    ],
)
def test_plan_has_no_python_udfs_cross_joins_or_forced_broadcasts(
    spark, small_dir, session_settings, query
):
    with session_settings(NO_BROADCAST):
        assert not re.findall(
            "Python|Pandas|Cartesian|NestedLoop|BroadcastExchange",
            get_executed_plan(query(spark, small_dir)),
        )


def test_sales_are_shuffled_once_after_map_side_deduplication(spark, small_dir):
    plan = get_executed_plan(ExtractWorkspace(spark, small_dir).fact_sales)
    assert len(re.findall(r"Exchange hashpartitioning\(transaction_id", plan)) == 1
    assert re.search(r"WindowGroupLimit \[transaction_id.*Partial", plan)
    assert "SortMergeJoin" not in plan and "source_file" not in plan


def test_payload_is_parsed_once_with_multiple_filters(spark, small_dir):
    readings_df = ExtractWorkspace(spark, small_dir).silver_inventory
    assert get_executed_plan(readings_df.dropna()).count("from_json") == 1


@pytest.mark.parametrize("join", ["attach", "enrich"])
@pytest.mark.parametrize("grouped_afterwards", [False, True])
def test_skewed_join_key_is_split_across_tasks(
    spark, session_settings, join, grouped_afterwards
):
    skewed_df = spark.range(0, 90_000, 1, 9).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "xxhash64(id) AS value"
    )
    counts_df = skewed_df.groupBy("key").count()
    with session_settings(NO_BROADCAST | TINY_PARTITIONS):
        if join == "attach":
            joined_df = attach(skewed_df, counts_df, ["key"])
        else:
            joined_df = enrich(skewed_df, materialize(counts_df), "key", "count")
        joined_df = joined_df.distinct() if grouped_afterwards else joined_df
        assert joined_df.toArrow().num_rows == 90_000
        assert "skew=true" in get_executed_plan(joined_df)


def test_historical_and_current_prices_use_single_join(spark, small_dir):
    assert (
        get_executed_plan(reports.sales_at_historical_price(spark, small_dir)).count(
            "Join"
        )
        == 1
    )


def test_only_known_small_inputs_are_broadcast_or_repartitioned(spark):
    small_df = spark.range(100_000)
    large_df = spark.range(10**10)
    unknown_size_df = spark.sparkContext.parallelize([(1,)]).toDF("id bigint")
    assert (
        broadcast_if_small(small_df) is not small_df
        and repartition_small_input(small_df, "id") is not small_df
    )
    assert all(
        broadcast_if_small(df) is df and repartition_small_input(df, "id") is df
        for df in (large_df, unknown_size_df)
    )


def test_scratch_path_is_under_session_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(
        spark.conf.get("spark.checkpoint.dir") + "/"
    )


def test_lookup_size_estimate_uses_only_projected_columns(spark, session_settings):
    wide_df = materialize(
        spark.range(0, 5000, 1, 1).selectExpr(
            "id", "id % 7 AS price", "sha2(string(id), 512) AS note"
        )
    )
    with session_settings({"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        prices_df = project_dimension(wide_df, "id", "price")
        assert (
            fits_broadcast_threshold(prices_df)
            and not fits_broadcast_threshold(wide_df)
            and not fits_broadcast_threshold(project_dimension(wide_df, "id", "note"))
        )
    assert_same_rows(prices_df, wide_df.drop("note"))


def test_scorecard_customer_count_partitions_scale_with_input_size(spark):
    key_exprs = [
        "string(id % 9) AS store_id",
        "string(id) AS customer_id",
        "timestamp_seconds(id) AS transaction_date",
    ]
    sales_df = spark.range(10**9).selectExpr(
        *key_exprs, "1d AS total_revenue", "1d AS total_profit"
    )
    returns_df = create_df(
        spark, "store_id string, return_date timestamp, total_return_cost double", []
    )
    stores_df = create_df(
        spark,
        "store_id string, store_type string, total_sqft int",
        [("1", "Kiosk", 10)],
    )
    plan = get_executed_plan(
        store_scorecard(sales_df, materialize(returns_df), stores_df)
    )
    num_partitions = re.search(
        r"hashpartitioning\(store_id.*customer_id#\d+, (\d+)\)", plan
    )[1]
    assert (
        int(num_partitions) >= layout.estimate_input_bytes(sales_df) / layout.TASK_BYTES
    )


def test_dedup_changes_shuffle_each_input_once(spark, session_settings):
    schema = "id int, n int, note string"
    existing_rows = [
        (1, 1, "a"),
        (1, 2, "a"),
        (2, None, "a"),
        (3, 3, None),
        (4, 4, "a"),
        (5, 5, "a"),
    ]
    incoming_rows = [
        (1, 3, "z"),
        (2, 0, "z"),
        (3, 3, "z"),
        (4, 4, "a"),
        (5, None, "a"),
        (6, None, None),
    ]
    with session_settings(NO_BROADCAST):
        changes_df = compute_dedup_changes(
            create_df(spark, schema, existing_rows),
            create_df(spark, schema, incoming_rows),
            "id",
            ["n"],
        )
        assert get_executed_plan(changes_df).count("Exchange") == 2
        inserted_rows = [*incoming_rows[:3], incoming_rows[5]]
        retracted_rows = existing_rows[1:4]
        assert_same_rows(
            changes_df,
            [(*row, 1) for row in inserted_rows]
            + [(*row, -1) for row in retracted_rows],
        )


def test_old_snapshots_do_not_prevent_broadcast_price_join(
    spark, medium_dir, session_settings
):
    workspace = ExtractWorkspace(spark, medium_dir)
    with session_settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": str(
                layout.estimate_input_bytes(workspace.current_products) - 1
            )
        }
    ):
        assert fits_broadcast_threshold(workspace.current_prices)
        assert not re.search(
            r"SortMergeJoin.*product_id", get_executed_plan(workspace.fact_sales)
        )


def test_rfm_visit_count_partitions_scale_with_input_size(spark):
    column_exprs = [
        "string(id) AS customer_id",
        "timestamp_seconds(id) AS transaction_date",
        "1d AS total_revenue",
    ]
    sales_df = spark.range(10**9).selectExpr(*column_exprs)
    num_partitions = re.search(
        r"hashpartitioning\(customer_id#\d+, day#\d+, (\d+)\)",
        get_executed_plan(compute_rfm_features(sales_df, 1999)),
    )[1]
    assert (
        int(num_partitions) >= layout.estimate_input_bytes(sales_df) / layout.TASK_BYTES
    )


def test_range_clustering_limits_rows_per_partition(spark):
    plan = get_executed_plan(
        layout.cluster_by_range(
            spark.range(10**9).selectExpr("id % 240 AS store"), ["store"]
        )
    )
    num_partitions = re.search(r"rangepartitioning\(.*, (\d+)\)", plan)[1]
    assert 10**9 / int(num_partitions) < 3_000_000
