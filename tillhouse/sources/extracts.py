"""Parquet extracts: a directory with one ``<name>.parquet`` per raw feed, for analysis outside a deployment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.layout import repartition_small_input
from tillhouse.sources.topics import MESSAGE_SCHEMA

SCHEMAS = {
    "pos_transactions": """transaction_date string, store_id bigint, customer_id bigint, product_id bigint,
        quantity string, source_file string""",
    "product_returns": "return_date string, product_id bigint, store_id bigint, quantity string",
    "stores": """store_id bigint, region_id bigint, store_type string, store_name string, store_city string,
        store_state string, store_country string, total_sqft int, grocery_sqft int, source_file string""",
    "sales_regions": "region_id bigint, sales_region string, sales_district string, source_file string",
    "calendar_days": "calendar_date date, source_file string",
    "order_messages": MESSAGE_SCHEMA,
    "inventory_messages": MESSAGE_SCHEMA,
    "customer_docs": """doc_id string, snapshot_ts timestamp, customer_id bigint, first_name string, last_name string,
        customer_address string, customer_city string, customer_state_province string, customer_country string,
        marital_status string, yearly_income string, member_card string, service_note string""",
    "product_docs": """doc_id string, snapshot_ts timestamp, product_id bigint, product_name string,
        product_retail_price double, product_cost double, product_description string""",
    "reader_grants": "user_email string, grant_kind string, grant_value string",
    "catalog_tags": """catalog_name string, schema_name string, table_name string, column_name string,
        tag_name string, tag_value string""",
    "run_events": "event_id bigint, job_id string, event_ts timestamp, event_type string, details string",
}

FEED_EXTRACTS = {
    "transactions": "pos_transactions",
    "regions": "sales_regions",
    "stores": "stores",
    "calendar": "calendar_days",
    "returns": "product_returns",
    "orders": "order_messages",
    "inventory": "inventory_messages",
    "products": "product_docs",
    "customers": "customer_docs",
}

# Evenly distributed repartition keys for the extracts that are much more expensive to parse than to scan.
_REPARTITION_KEYS = {
    "pos_transactions": ("customer_id", "product_id"),
    "order_messages": ("msg_offset",),
    "inventory_messages": ("msg_offset",),
}


def extract_path(directory: str, name: str) -> str:
    return f"{directory.rstrip('/')}/{name}.parquet"


def read_extract(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read an extract with its declared schema to avoid a schema inference job."""
    return spark.read.schema(SCHEMAS[name]).parquet(extract_path(directory, name))


def read_for_parsing(spark: SparkSession, directory: str, name: str) -> DataFrame:
    """Read an extract, repartitioning it if needed so that expensive parsing uses all cores."""
    extract_df = read_extract(spark, directory, name)
    return (
        repartition_small_input(extract_df, *_REPARTITION_KEYS[name])
        if name in _REPARTITION_KEYS
        else extract_df
    )
