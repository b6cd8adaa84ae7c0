"""Customer reports."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import total
from tillhouse.functions.times import utc_month
from tillhouse.operators.graph import connected_components
from tillhouse.operators.history import join_as_of
from tillhouse.operators.joins import attach
from tillhouse.plans.tables import gold_table

# 2^14 registers: at most 8 KB per sketch, with a standard error of 0.8%.
SKETCH_PRECISION = 14

BUYER_SKETCHES = gold_table(
    "monthly_buyer_sketches",
    "A sketch of each store's buyers per month",
    "low",
    key=("store_id", "sale_month"),
)
ADDRESS_COLUMNS = ("customer_address", "customer_city", "customer_state_province")


def revenue_by_tier(sales: DataFrame, customer_history: DataFrame) -> DataFrame:
    """Aggregate monthly sales by the customer's loyalty tier and income band as of the sale (null if unknown)."""
    enriched_df = join_as_of(
        sales,
        customer_history,
        "customer_id",
        "transaction_date",
        "member_card",
        "yearly_income",
    )
    return enriched_df.groupBy(
        utc_month("transaction_date").alias("sale_month"),
        "member_card",
        "yearly_income",
    ).agg(
        F.count("*").alias("sales_rows"),
        F.count_distinct("customer_id").alias("customers"),
        F.sum("total_revenue").alias("total_revenue"),
    )


def build_buyer_sketches(transactions: DataFrame) -> DataFrame:
    """Compute an exact row count and a HyperLogLog sketch of customer IDs per store and month."""
    complete_df = transactions.dropna(
        subset=["store_id", "customer_id", "transaction_date"]
    )
    return complete_df.groupBy(
        "store_id", utc_month("transaction_date").alias("sale_month")
    ).agg(
        F.count("*").alias("sales_rows"),
        F.hll_sketch_agg("customer_id", SKETCH_PRECISION).alias("buyers"),
    )


def estimate_distinct_buyers(sketches: DataFrame) -> DataFrame:
    """Merge sketches to estimate distinct customers per store and month, per store, per month and overall.

    A null grouping column marks a total across all of its values.
    """
    aggregations = [
        total("sales_rows").alias("sales_rows"),
        F.hll_sketch_estimate(F.hll_union_agg("buyers")).alias("customers"),
    ]
    grouping_sets = [["store_id", "sale_month"], ["store_id"], ["sale_month"]]
    grouped_df = sketches.groupingSets(grouping_sets, "store_id", "sale_month").agg(
        *aggregations
    )
    return grouped_df.unionByName(sketches.agg(*aggregations), allowMissingColumns=True)


def find_linked_accounts(snapshots: DataFrame, snapshot_time_column: str) -> DataFrame:
    """Group customers linked, directly or transitively, by sharing an address within a snapshot.

    Customers are linked only to the lowest ID at each address, so even a widely shared address adds just one
    edge per customer.
    """
    valid_df = snapshots.filter("customer_id IS NOT NULL")
    addresses = valid_df.select(
        "customer_id",
        snapshot_time_column,
        *(_normalize_text(name).alias(name) for name in ADDRESS_COLUMNS),
    ).dropna()
    address_key = [snapshot_time_column, *ADDRESS_COLUMNS]
    shared_addresses = (
        addresses.groupBy(*address_key)
        .agg(
            F.min("customer_id").alias("first_id"),
            F.max("customer_id").alias("last_id"),
        )
        .filter("first_id < last_id")
    )
    components = connected_components(
        attach(addresses, shared_addresses, address_key).select(
            "customer_id", "first_id"
        )
    )

    component_sizes = components.groupBy("component").agg(
        (F.count("*") + 1).alias("size")
    )
    members = attach(components, component_sizes, ["component"]).union(
        component_sizes.select("component", "component", "size")
    )
    customers = valid_df.select("customer_id").distinct()
    return customers.join(
        members, F.col("customer_id") == F.col("node"), "left"
    ).selectExpr(
        "customer_id",
        "nvl(component, customer_id) AS group_id",
        "nvl(size, 1) AS group_size",
    )


def _normalize_text(column: str) -> Column:
    """Trim spaces and lowercase ASCII letters only. Return null if the result is empty."""
    trimmed = F.trim(column)
    ascii_lowercased = F.translate(
        trimmed, string.ascii_uppercase, string.ascii_lowercase
    )
    is_ascii = F.octet_length(trimmed) == F.length(trimmed)
    return F.when(
        trimmed != "", F.when(is_ascii, F.lower(trimmed)).otherwise(ascii_lowercased)
    )
