"""Tests that the compact encoding used to shuffle sales is lossless and does not change results."""

import itertools
import re

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.frames import utc_timestamp, create_df
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.plans import gold, short_sales, silver
from tillhouse.session import materialize

# Synthetic transaction IDs, most of them deliberately malformed.
ENCODABLE_IDS = [
    "batch-1-2-3-2024-03-07",
    "stream-2-3-2024-03-07",
    f"batch-999999-{'9' * 13}-{'9' * 13}-2099-12-31",
]
ENCODABLE_IDS += [
    f"batch-1-{2**24 + 2}-3-2024-03-07",
    f"batch-1-2-{2**24 + 3}-2024-03-07",
]
UNENCODABLE_IDS = [
    "batch-1-2-3-2024-03-07 10:00:00",
    " 10:00:00",
    "batch-1-2-3-2024-03-07\n",
    "batch-1-2-3-2024-02-30",
]
UNENCODABLE_IDS += [
    "batch-0-2-3-2024-03-07",
    "batch-01-2-3-2024-03-07",
    "batch--1-2-3-2024-03-07",
    "batch-1-2-2024-03-07",
]
UNENCODABLE_IDS += [
    "batch-1048577-2-3-2024-03-07",
    f"stream-{'9' * 20}-3-2024-03-07",
    "stream-2-3-3/7/2024",
    "é",
    "=",
    "",
    None,
]


@pytest.fixture(scope="module")
def sales(spark):
    timestamps = [utc_timestamp("2024-03-07"), utc_timestamp("1999-01-01"), None]
    column_values = [
        ENCODABLE_IDS + UNENCODABLE_IDS,
        ["2", "10", "=", None],
        ["3", "30", ""],
        ["1", "0", "9", None],
        [1],
        timestamps,
        ["till"],
    ]
    df = create_df(
        spark, silver.TRANSACTION_SCHEMA, list(itertools.product(*column_values))
    )
    return materialize(df.filter(F.xxhash64(*df.columns) % 4 == 0))


def test_encoding_round_trips_without_key_collisions(sales):
    encoded_df = short_sales.encode_sales(sales)
    assert_same_rows(short_sales.decode_sales(encoded_df), sales)
    keys = encoded_df.select(*short_sales.ENCODED_KEY).distinct().collect()
    assert len(keys) == len(ENCODABLE_IDS + UNENCODABLE_IDS)
    assert sum(
        None not in tuple(key) and key.transaction_id == "" for key in keys
    ) == len(ENCODABLE_IDS)


def test_dedup_by_encoded_key_matches_dedup_by_string_id(sales):
    input_df = sales.fillna({"transaction_id": "none"})
    deduplicated_df = silver.deduplicate_transactions(input_df)
    assert re.search(
        r"hashpartitioning\(transaction_id_low",
        deduplicated_df._jdf.queryExecution().executedPlan().toString(),
    )
    assert deduplicated_df.schema == input_df.schema
    assert_same_rows(
        deduplicated_df,
        deduplicate_by_key(input_df, ["transaction_id"], highest=["quantity"]),
    )


@pytest.mark.parametrize("threshold", ["10m", "-1"])
def test_clustered_fact_has_same_rows_in_lexicographic_order(
    spark, sales, session_settings, threshold
):
    price_schema = "product_id string, product_retail_price double, product_cost double"
    products_df = materialize(
        create_df(
            spark, price_schema, [("3", 2.5, 1.0), ("", 4.0, None), (None, 9.0, 9.0)]
        )
    )
    stores_df = materialize(
        create_df(
            spark,
            "store_id string, store_country string, sales_region string",
            [("1", "US", "N")],
        )
    )
    with session_settings({"spark.sql.autoBroadcastJoinThreshold": threshold}):
        fact_df = gold.build_clustered_sales_fact(sales, products_df, stores_df)
        assert_same_rows(fact_df, gold.build_sales_fact(sales, products_df, stores_df))
        cluster_keys = [
            (row.store_id or "", row.product_id) for row in fact_df.collect()
        ]
    assert cluster_keys == sorted(cluster_keys)
