"""Gold layer star schema. Facts require a matching product, allow unmatched stores and use current prices."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions import measures
from tillhouse.operators.history import current
from tillhouse.operators.joins import enrich
from tillhouse.operators.layout import fits_broadcast_threshold, partition_by_range
from tillhouse.plans import short_sales
from tillhouse.plans.tables import SHELF_KEY
from tillhouse.sources.csv_files import RESCUED_COLUMN
from tillhouse.sources.lineage import INGESTED_AT, SOURCE_FILE

TERRITORY_COLUMNS = ("store_country", "data_region")
PRICE_COLUMNS = ("product_retail_price", "product_cost")


def build_current_dimension(history: DataFrame, key: str) -> DataFrame:
    """Return the current records of an SCD Type 2 history, with the key cast to string."""
    return with_string_key(current(history), key)


def with_string_key(dimension: DataFrame, key: str) -> DataFrame:
    """Cast a dimension's key to string to match the join keys in the fact tables."""
    return dimension.withColumn(key, F.col(key).cast("string"))


def build_calendar_dimension(calendar: DataFrame) -> DataFrame:
    """Return all calendar rows, dropping ingestion metadata except for the source file name."""
    if SOURCE_FILE in calendar.columns:
        calendar = calendar.withColumn(
            "source_file", F.substring_index(SOURCE_FILE, "/", -1)
        )
    return calendar.drop(SOURCE_FILE, INGESTED_AT, RESCUED_COLUMN)


def build_sales_fact(
    transactions: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich transactions with store territory, and compute revenue and profit at current price and cost."""
    return _with_measures(
        with_dimensions(transactions, products, stores, *PRICE_COLUMNS), transactions
    )


def build_clustered_sales_fact(
    transactions: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return the rows of :func:`build_sales_fact`, range-partitioned and sorted by store and product.

    Rows are encoded first to reduce shuffle size.
    """

    def repartition_and_decode(encoded_df: DataFrame) -> DataFrame:
        return short_sales.decode_sales(
            partition_by_range(
                encoded_df, SHELF_KEY, short_sales.ENCODED_KEY, short_sales.original
            )
        )

    encoded_df = short_sales.encode_sales(transactions)
    if fits_broadcast_threshold(products) and fits_broadcast_threshold(stores):
        enriched_df = with_dimensions(
            repartition_and_decode(encoded_df), products, stores, *PRICE_COLUMNS
        )
    else:
        enriched_df = repartition_and_decode(
            with_dimensions(
                encoded_df,
                products,
                stores,
                *PRICE_COLUMNS,
                value_of=short_sales.original,
            )
        )
    return _with_measures(enriched_df, transactions).sortWithinPartitions(*SHELF_KEY)


def _with_measures(enriched_df: DataFrame, transactions: DataFrame) -> DataFrame:
    return enriched_df.select(
        *transactions.drop("source_type").columns,
        *TERRITORY_COLUMNS,
        measures.revenue().alias("total_revenue"),
        measures.profit().alias("total_profit"),
    )


def build_returns_fact(
    returns: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich returns with store territory and the current cost of the returned units. No matching sale is required."""
    return with_dimensions(returns, products, stores, "product_cost").select(
        "return_date",
        "store_id",
        "product_id",
        F.col("quantity").alias("returned_quantity"),
        measures.cost().alias("total_return_cost"),
        *TERRITORY_COLUMNS,
    )


def build_inventory_fact(
    readings: DataFrame, products: DataFrame, stores: DataFrame
) -> DataFrame:
    """Enrich all stock readings, including historical ones, with product name and store territory."""
    enriched_df = with_dimensions(readings, products, stores, "product_name")
    return enriched_df.select(*readings.columns, "product_name", *TERRITORY_COLUMNS)


def with_dimensions(
    df: DataFrame,
    products: DataFrame,
    stores: DataFrame,
    *product_attributes: str,
    value_of: Callable[[str], Column] = F.col,
) -> DataFrame:
    """Join product attributes and store territory, dropping rows with no matching product."""
    matched_df = enrich(
        df,
        products,
        "product_id",
        *product_attributes,
        required=True,
        value_of=value_of,
    )
    territories = stores.withColumnRenamed("sales_region", "data_region")
    return enrich(
        matched_df, territories, "store_id", *TERRITORY_COLUMNS, value_of=value_of
    )
