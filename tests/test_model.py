"""Tests for the retail model's business rules, using synthetic rows and hand-computed results."""

import pytest

from tests.compare import assert_same_rows
from tests.frames import utc_timestamp, create_df
from tillhouse.governance.tags import ALLOWED_VALUES, REQUIRED_TAGS
from tillhouse.plans import gold, silver, tables

DAY = "2024-03-07"
KEY_SCHEMA = (
    "store_id bigint, customer_id bigint, product_id bigint, transaction_date string"
)


def stage_transactions(spark, pos_rows=(), order_rows=()):
    feed_dfs = create_df(spark, f"{KEY_SCHEMA}, quantity string", pos_rows), create_df(
        spark, f"{KEY_SCHEMA}, quantity int", order_rows
    )
    return silver.deduplicate_transactions(silver.sales_lines(*feed_dfs))


def test_deduplicates_within_feed_but_not_across_feeds(spark):
    pos_rows = [
        (1, 2, 3, DAY, "2"),
        (1, 2, 3, DAY, "05"),
        (1, 2, 3, DAY, "many"),
        (1, 2, 3, f" {DAY}", "1"),
    ]
    assert_same_rows(
        stage_transactions(spark, pos_rows, [(1, 2, 3, DAY, 5)] * 2),
        [
            (f"batch-1-2-3-{DAY}", "2", "3", "1", 5, utc_timestamp(DAY), "BATCH_CSV"),
            (f"batch-1-2-3- {DAY}", "2", "3", "1", 1, utc_timestamp(DAY), "BATCH_CSV"),
            (f"stream-2-3-{DAY}", "2", "3", "1", 5, utc_timestamp(DAY), "KAFKA_STREAM"),
        ],
    )


def test_transaction_id_collision_keeps_lexicographically_first_row(spark):
    pos_rows = [
        (1, None, 2, DAY, "1"),
        (1, 2, None, DAY, "1"),
        (1, 2, 2024, "03-07", "1"),
    ]
    deduplicated_df = stage_transactions(
        spark, pos_rows, [(9, 2, 3, DAY, 1), (10, 2, 3, DAY, 1)]
    )
    assert_same_rows(
        deduplicated_df.select("transaction_id", "store_id", "product_id"),
        [(f"batch-1-2-{DAY}", "1", "2024"), (f"stream-2-3-{DAY}", "10", "3")],
    )


def test_deduplicates_by_order_id_and_keeps_all_rows_with_null_id(spark):
    orders_df = create_df(
        spark,
        "order_id string, quantity int",
        [("A", 1), ("A", 2), ("a", 1), (None, 1), (None, 1)],
    )
    deduplicated_df = silver.deduplicate_transactions(
        silver.conform_order_lines(orders_df)
    ).select("transaction_id", "quantity")
    assert_same_rows(deduplicated_df, [("A", 2), ("a", 1), (None, 1), (None, 1)])


def test_duplicate_regions_do_not_fan_out_store_join(spark):
    stores_df = create_df(
        spark, "store_id int, region_id int", [(1, 10), (1, 9), (2, 77), (None, None)]
    )
    regions_df = create_df(
        spark,
        "region_id int, sales_region string",
        [(9, "West"), (9, "East"), (9, None), (None, "Lost")],
    )
    joined_df = silver.join_stores_with_regions(stores_df, regions_df).select(
        "store_id", "region_id", "sales_region"
    )
    assert_same_rows(
        joined_df, [("1", "9", "East"), ("2", "77", None), (None, None, None)]
    )


def test_returns_are_deduplicated_after_conforming(spark):
    schema = "return_date string, product_id int, store_id int, quantity string"
    returns_df = create_df(
        spark, schema, [(DAY, 1, 2, "4"), (f"{DAY}T01:00:00+01:00", 1, 2, "04")]
    )
    assert_same_rows(
        silver.deduplicate_returns(returns_df), [(utc_timestamp(DAY), "1", "2", 4)]
    )


def test_keeps_latest_stock_reading_with_either_date_column(spark):
    common_schema = (
        "store_id int, product_id int, stock_on_hand int, kafka_timestamp timestamp"
    )
    new_format_df = create_df(
        spark,
        f"inventory_date string, {common_schema}",
        [(DAY, 1, 2, 3, utc_timestamp(DAY))],
    )
    old_format_df = create_df(
        spark,
        f"stock_date string, {common_schema}",
        [(DAY, 1, 2, 8, utc_timestamp("2024-03-08"))],
    )
    assert_same_rows(
        silver.get_latest_stock_readings(new_format_df, old_format_df),
        [(utc_timestamp(DAY), "1", "2", 8, None)],
    )
    with pytest.raises(ValueError, match="stock_date"):
        silver.get_latest_stock_readings(old_format_df.drop("stock_date"))


def test_sales_fact_requires_matching_product_but_not_store(spark):
    sales_rows = [
        ("a", "1", "1", 4),
        ("b", "1", "9", 1),
        ("c", "1", None, 1),
        ("d", "9", "1", 1),
        ("e", None, "1", 1),
    ]
    store_rows = [("1", "USA", "N"), (None, "X", "X")]
    fact_df = gold.build_sales_fact(
        create_df(
            spark,
            "transaction_id string, product_id string, store_id string, quantity int",
            sales_rows,
        ),
        create_df(
            spark,
            "product_id string, product_retail_price double, product_cost double",
            [("1", 2.5, 1.0)],
        ),
        create_df(
            spark,
            "store_id string, store_country string, sales_region string",
            store_rows,
        ),
    )
    assert_same_rows(
        fact_df.drop("product_id", "store_id", "quantity"),
        [
            ("a", "USA", "N", 10.0, 6.0),
            ("b", None, None, 2.5, 1.5),
            ("c", None, None, 2.5, 1.5),
        ],
    )


@pytest.mark.parametrize("table", tables.GOLD_FEEDS, ids=lambda table: table.name)
def test_gold_table_has_comment_and_valid_required_tags(table):
    assert table.comment and all(
        table.properties[tag] in ALLOWED_VALUES[tag] for tag in REQUIRED_TAGS
    )
