"""Reconcile rows that the model silently deduplicates, drops or double-counts."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import total
from tillhouse.functions.times import utc_day
from tillhouse.operators.joins import enrich
from tillhouse.operators.quality import Rules, failure_reasons, passes_all_rules
from tillhouse.operators.unions import union_with_label
from tillhouse.plans.silver import BATCH_SOURCE_TYPE, STREAM_SOURCE_TYPE


def reconcile_sales_row_counts(
    raw_counts: Mapping[str, DataFrame],
    staged_df: DataFrame,
    products_df: DataFrame,
    stores_df: DataFrame,
    rules: Rules,
) -> DataFrame:
    """Break down each source type's ``row_count`` in ``raw_counts`` by processing outcome.

    All outcome counts except ``unknown_store_rows`` sum to ``raw_rows``.
    """
    enriched_df = enrich(
        staged_df,
        products_df.withColumn("has_product", F.lit(True)),
        "product_id",
        "has_product",
    )
    enriched_df = enrich(
        enriched_df,
        stores_df.withColumn("has_store", F.lit(True)),
        "store_id",
        "has_store",
    )
    is_quarantined = failure_reasons(rules, unknown_fails=False).isNotNull()
    is_loaded = passes_all_rules(rules) & F.isnotnull("has_product")
    outcome_conditions = {
        "quarantined_rows": is_quarantined,
        "null_quantity_rows": ~passes_all_rules(rules) & ~is_quarantined,
        "unknown_product_rows": passes_all_rules(rules) & F.isnull("has_product"),
        "fact_rows": is_loaded,
        "unknown_store_rows": is_loaded & F.isnull("has_store"),
    }
    counts_df = enriched_df.groupBy("source_type").agg(
        F.count("*").alias("staged_rows"),
        *(
            F.count_if(condition).alias(name)
            for name, condition in outcome_conditions.items()
        ),
    )
    return (
        union_with_label("source_type", raw_counts)
        .join(counts_df, "source_type", "left")
        .fillna(0)
        .selectExpr(
            "source_type",
            "row_count AS raw_rows",
            "row_count - staged_rows AS merged_rows",
            *outcome_conditions,
        )
    )


def key_usage(rows: DataFrame, date_column: str, *dimensions: str) -> DataFrame:
    """Compute the row count and first and last seen dates for each ``<dimension>_id`` value in a single pass."""
    renamed_df = rows.withColumnsRenamed({f"{name}_id": name for name in dimensions})
    return (
        renamed_df.unpivot(date_column, list(dimensions), "dimension", "id")
        .groupBy("dimension", "id")
        .agg(
            F.count("*").alias("row_count"),
            F.min(date_column).alias("first_seen"),
            F.max(date_column).alias("last_seen"),
        )
    )


def find_orphan_keys(
    usage_df: DataFrame, dimensions: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the :func:`key_usage` rows whose ID is missing from its dimension. Null IDs are always orphans."""
    dimension_keys_df = union_with_label(
        "dimension",
        {name: df.selectExpr(f"{name}_id AS id") for name, df in dimensions.items()},
    )
    orphans_df = usage_df.join(dimension_keys_df, ["dimension", "id"], "left_anti")
    return orphans_df.select(*usage_df.columns).withColumnRenamed("id", "missing_id")


def find_id_collisions(lines_df: DataFrame) -> DataFrame:
    """Find derived IDs shared by distinct line items, and the units lost by keeping only the largest quantity."""
    variants_df = lines_df.groupBy(*lines_df.columns).agg(F.count("*").alias("copies"))
    units_sold = F.greatest("quantity", F.lit(0))
    collisions_df = variants_df.groupBy("transaction_id", "source_type").agg(
        F.sum("copies").alias("input_rows"),
        F.count("*").alias("variants"),
        F.count_distinct("store_id").alias("store_count"),
        F.max("quantity").alias("kept_quantity"),
        (F.sum(units_sold) - F.max(units_sold)).alias("lost_units"),
    )
    return collisions_df.filter("variants > 1")


def find_cross_feed_duplicates(transactions_df: DataFrame) -> DataFrame:
    """Find purchases present in both the batch POS files and the topic, matched on store, customer, product and day."""
    purchase_keys = ["store_id", "customer_id", "product_id", "sale_day"]
    agg_exprs = []
    for prefix, source_type in (
        ("batch", BATCH_SOURCE_TYPE),
        ("stream", STREAM_SOURCE_TYPE),
    ):
        is_from_source = F.col("source_type") == source_type
        agg_exprs.append(F.count_if(is_from_source).alias(f"{prefix}_rows"))
        agg_exprs.append(
            total(F.when(is_from_source, F.col("quantity"))).alias(f"{prefix}_units")
        )
    purchases_df = transactions_df.withColumn(
        "sale_day", utc_day("transaction_date")
    ).dropna(subset=purchase_keys)
    return (
        purchases_df.groupBy(*purchase_keys)
        .agg(*agg_exprs)
        .filter("batch_rows > 0 AND stream_rows > 0")
    )
