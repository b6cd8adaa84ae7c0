"""Silver layer transformations that conform and deduplicate rows before data quality rules are applied."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType, StructType

from tillhouse.functions.columns import composite_key, find_first_column, quoted
from tillhouse.operators.conform import conform
from tillhouse.operators.dedup import deduplicate_by_key
from tillhouse.operators.history import HistorySpec
from tillhouse.operators.joins import enrich
from tillhouse.operators.unions import union_by_name
from tillhouse.plans import short_sales
from tillhouse.plans.tables import SHELF_KEY, SILVER_CUSTOMERS, SILVER_PRODUCTS
from tillhouse.sinks.table import Table
from tillhouse.sources.lineage import INGESTED_AT, SOURCE_SYSTEM
from tillhouse.sources.topics import SENT_AT

BATCH_SOURCE_TYPE = "BATCH_CSV"
STREAM_SOURCE_TYPE = "KAFKA_STREAM"

TRANSACTION_SCHEMA = """transaction_id string, customer_id string, product_id string, store_id string, quantity int,
    transaction_date timestamp, source_type string"""
RETURN_SCHEMA = (
    "return_date timestamp, product_id string, store_id string, quantity int"
)
STOCK_READING_SCHEMA = f"""inventory_date timestamp, store_id string, product_id string, stock_on_hand int, reorder_flag int,
    {SENT_AT} timestamp"""
_STORE_STRING_FIELDS = "store_type string, store_name string, store_city string, store_state string, store_country string"
_STORE_AREA_FIELDS = "total_sqft int, grocery_sqft int"
_REGION_FIELDS = "sales_region string, sales_district string"


def _normalize_ids(df: DataFrame) -> DataFrame:
    """Cast IDs to bigint before they become strings, as the dimensions do, so ``1.0`` and ``001`` match ``1``."""
    fields_to_cast = [
        f"{name} bigint"
        for name, dtype in df.dtypes
        if name in (*SHELF_KEY, "customer_id") and dtype != "bigint"
    ]
    return (
        conform(df, ", ".join(fields_to_cast), keep_others=True)
        if fields_to_cast
        else df
    )


def conform_pos_lines(
    transactions: DataFrame, day_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform point-of-sale (POS) lines. The source files have no transaction ID, so derive one from the raw values."""
    transaction_id = composite_key(
        "batch", "store_id", "customer_id", "product_id", "transaction_date"
    )
    keyed_df = _normalize_ids(transactions).withColumns(
        {"transaction_id": transaction_id, "source_type": F.lit(BATCH_SOURCE_TYPE)}
    )
    return conform(keyed_df, TRANSACTION_SCHEMA, day_formats=day_formats)


def conform_order_lines(
    orders: DataFrame, day_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform streaming orders. Use ``order_id`` as the ID if the topic schema has it, otherwise derive one."""
    if "order_id" in orders.columns:
        transaction_id = F.col("order_id")
    else:
        transaction_id = composite_key(
            "stream", "customer_id", "product_id", "transaction_date"
        )
    keyed_df = _normalize_ids(orders).withColumns(
        {"transaction_id": transaction_id, "source_type": F.lit(STREAM_SOURCE_TYPE)}
    )
    return conform(keyed_df, TRANSACTION_SCHEMA, day_formats=day_formats)


def sales_lines(
    transactions: DataFrame, orders: DataFrame, day_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform and union both sales feeds without deduplicating."""
    return conform_pos_lines(transactions, day_formats).unionByName(
        conform_order_lines(orders, day_formats)
    )


def deduplicate_transactions(df: DataFrame) -> DataFrame:
    """Keep the row with the highest quantity per ID, so a corrupt duplicate never replaces a valid row.

    Rows with a null ID are distinct sales and are all retained. When the schema marks the ID as non-nullable,
    as it does for derived IDs, the input is scanned only once and, where possible, encoded to reduce shuffle size.
    """
    if not df.schema["transaction_id"].nullable:
        if not short_sales.can_encode(df):
            return deduplicate_by_key(df, ["transaction_id"], highest=["quantity"])
        deduplicated_df = short_sales.decode_sales(
            deduplicate_by_key(
                short_sales.encode_sales(df),
                short_sales.ENCODED_KEY,
                highest=["quantity"],
            )
        )
        # There are no null IDs. fillna only marks the column as non-nullable again after decoding.
        return deduplicated_df.fillna({"transaction_id": ""})
    has_id = F.isnotnull("transaction_id")
    return deduplicate_by_key(
        df.filter(has_id), ["transaction_id"], highest=["quantity"]
    ).union(df.filter(~has_id))


def join_stores_with_regions(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Return one row per store, joined with its region. Regions are deduplicated first to prevent join fan-out."""
    stores = conform(
        stores,
        f"store_id bigint, region_id bigint, {_STORE_STRING_FIELDS}, {_STORE_AREA_FIELDS}",
    )
    regions = conform(regions, f"region_id bigint, {_REGION_FIELDS}")
    enriched_df = enrich(
        deduplicate_by_key(stores, ["store_id"]),
        deduplicate_by_key(regions, ["region_id"]),
        "region_id",
        "sales_region",
        "sales_district",
    )
    return conform(
        enriched_df,
        f"store_id string, region_id string, {_STORE_STRING_FIELDS}, {_REGION_FIELDS}, {_STORE_AREA_FIELDS}",
    )


def deduplicate_returns(
    returns: DataFrame, day_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform returns and deduplicate on all columns, since returns have no ID."""
    return conform(
        _normalize_ids(returns), RETURN_SCHEMA, day_formats=day_formats
    ).distinct()


def conform_stock_readings(
    inventory: DataFrame, day_formats: Sequence[str] = ()
) -> DataFrame:
    """Conform stock readings, accepting ``stock_date`` as the date column for legacy device feeds."""
    date_column = find_first_column(inventory.columns, "inventory_date", "stock_date")
    if date_column is None:
        raise ValueError(
            "An inventory feed needs an inventory_date or a stock_date column."
        )
    normalized_df = _normalize_ids(inventory).withColumnRenamed(
        date_column, "inventory_date"
    )
    return conform(normalized_df, STOCK_READING_SCHEMA, day_formats=day_formats)


def get_latest_stock_readings(
    *inventory_feeds: DataFrame, day_formats: Sequence[str] = ()
) -> DataFrame:
    """Return the most recently sent reading per store, product and date across the given feeds."""
    readings = union_by_name(
        conform_stock_readings(inventory, day_formats) for inventory in inventory_feeds
    )
    return deduplicate_by_key(
        readings, [*SHELF_KEY, "inventory_date"], highest=[SENT_AT]
    ).drop(SENT_AT)


@dataclass(frozen=True)
class MasterData:
    """A document collection with SCD Type 2 history. The order of ``fields`` also breaks ties between duplicates."""

    feed: str
    table: Table
    fields: str
    tracking: HistorySpec

    def conform(self, *snapshots: DataFrame) -> DataFrame:
        """Conform snapshots to the declared schema and union them. Extra fields follow as strings to tolerate schema drift."""
        declared_schema = StructType.fromDDL(f"{self.fields}, {INGESTED_AT} timestamp")
        conformed_snapshots = []
        for snapshot in snapshots:
            df = conform(
                snapshot.drop(SOURCE_SYSTEM), declared_schema, keep_others=True
            )
            for field in df.schema.fields[len(declared_schema) :]:
                value = F.col(quoted(field.name))
                is_atomic = isinstance(field.dataType, AtomicType)
                df = df.withColumn(
                    field.name, value.cast("string") if is_atomic else F.to_json(value)
                )
            conformed_snapshots.append(df)
        return union_by_name(conformed_snapshots)


CUSTOMERS = MasterData(
    "customers",
    SILVER_CUSTOMERS,
    """customer_id bigint, first_name string, last_name string, customer_address string, customer_city string,
    customer_state_province string, customer_country string, marital_status string, yearly_income string,
    member_card string, service_note string""",
    HistorySpec(
        keys=("customer_id",),
        sequence=INGESTED_AT,
        # A change to any of these attributes creates a new customer version.
        tracked=(
            "customer_address",
            "customer_city",
            "customer_state_province",
            "marital_status",
            "yearly_income",
            "member_card",
        ),
    ),
)
PRODUCTS = MasterData(
    "products",
    SILVER_PRODUCTS,
    """product_id bigint, product_name string, product_retail_price double, product_cost double,
    product_description string""",
    HistorySpec(
        keys=("product_id",),
        sequence=INGESTED_AT,
        tracked=("product_retail_price", "product_cost"),
    ),
)
