"""Sales reports. Windows run only over aggregated rows, which limits skew from a dominant store or region."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.functions import measures
from tillhouse.functions.columns import total
from tillhouse.functions.times import utc_day, utc_month
from tillhouse.operators.dedup import top_per_key
from tillhouse.operators.history import END_AT_COLUMN, START_AT_COLUMN, valid_at
from tillhouse.operators.joins import enrich
from tillhouse.operators.layout import repartition_for_distinct
from tillhouse.operators.pairs import find_frequent_pairs
from tillhouse.operators.unions import union_with_label
from tillhouse.plans.gold import TERRITORY_COLUMNS


def revenue_by_territory(sales: DataFrame) -> DataFrame:
    """Roll up sales by country and region. ``total_level`` distinguishes subtotals from null grouping keys."""
    sum_exprs = [F.sum(name).alias(name) for name in ("total_revenue", "total_profit")]
    # The rollup duplicates each row per level, so pre-aggregate to the grain that the distinct count needs.
    per_customer = sales.groupBy(*TERRITORY_COLUMNS, "customer_id").agg(
        F.count("*").alias("sales_rows"), F.sum("quantity").alias("units"), *sum_exprs
    )
    # A rollup over empty input returns no rows; this zero-count placeholder guarantees a grand total.
    placeholder_row = sales.sparkSession.range(0, 1, 1, 1).select(
        F.lit(0).alias("sales_rows")
    )
    rollup_level = F.when(F.grouping("store_country") == 1, "all").when(
        F.grouping("data_region") == 1, "country"
    )
    totals = (
        per_customer.unionByName(placeholder_row, allowMissingColumns=True)
        .rollup(*TERRITORY_COLUMNS)
        .agg(
            rollup_level.otherwise("region").alias("total_level"),
            total("sales_rows").alias("sales_rows"),
            total("units").alias("units"),
            F.count_distinct("customer_id").alias("customers"),
            *sum_exprs,
        )
    )
    return totals.filter("sales_rows > 0 OR total_level = 'all'").select(
        "total_level",
        *TERRITORY_COLUMNS,
        "sales_rows",
        "units",
        "customers",
        "total_revenue",
        "total_profit",
    )


def territory_overview(
    sales: DataFrame, returns: DataFrame, inventory: DataFrame
) -> DataFrame:
    """Return row counts and monetary totals for the three fact tables by country and region."""
    facts = {"sales": sales, "return": returns, "inventory": inventory}
    count_exprs = [
        F.count_if(F.col("fact") == name).alias(f"{name}_rows") for name in facts
    ]
    sum_exprs = [
        F.sum(name).alias(name)
        for name in ("total_revenue", "total_profit", "total_return_cost")
    ]
    return (
        union_with_label("fact", facts)
        .groupBy(*TERRITORY_COLUMNS)
        .agg(*count_exprs, *sum_exprs)
    )


def daily_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return zero-filled sales per region and calendar date, with rolling 7-day and month-to-date revenue.

    Each region's daily totals are collected into a map keyed by date, and each calendar date is looked up in it.
    """
    by_day = sales.groupBy("data_region", utc_day("transaction_date").alias("day")).agg(
        F.struct(
            F.sum("quantity").alias("units"), F.sum("total_revenue").alias("revenue")
        ).alias("sold")
    )
    by_region = by_day.groupBy("data_region").agg(
        F.map_from_entries(
            F.collect_list(F.when(F.isnotnull("day"), F.struct("day", "sold")))
        ).alias("sold")
    )
    daily_series = (
        by_region.withColumn(
            "days", calendar.agg(F.collect_set("calendar_date")).scalar()
        )
        .withColumn("calendar_date", F.explode("days"))
        .selectExpr(
            "calendar_date",
            "data_region",
            "try_element_at(sold, calendar_date) AS sold",
        )
        .selectExpr(
            "calendar_date",
            "data_region",
            "nvl(sold.units, 0) AS units",
            "nvl(sold.revenue, 0) AS revenue",
        )
    )
    epoch_day = F.unix_date("calendar_date")
    week_window = (
        Window.partitionBy("data_region")
        .orderBy(epoch_day)
        .rangeBetween(-6, Window.currentRow)
    )
    mtd_window = Window.partitionBy(
        "data_region", F.trunc("calendar_date", "month")
    ).orderBy(epoch_day)
    return daily_series.withColumns(
        {
            "revenue_7_days": F.sum("revenue").over(week_window),
            "revenue_month_to_date": F.sum("revenue").over(mtd_window),
        }
    )


def best_sellers(sales: DataFrame, products: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by units sold per region and month, breaking ties by lowest product ID."""
    monthly_sales = (
        sales.filter("transaction_date IS NOT NULL")
        .groupBy(
            "data_region",
            utc_month("transaction_date").alias("sale_month"),
            "product_id",
        )
        .agg(
            F.sum("quantity").alias("units"),
            F.sum("total_revenue").alias("total_revenue"),
        )
    )
    ranked = top_per_key(
        monthly_sales, ["data_region", "sale_month"], ["units"], limit, "sales_rank"
    )
    return enrich(ranked, products, "product_id", "product_name", required=True).select(
        "data_region",
        "sale_month",
        "sales_rank",
        "product_id",
        "product_name",
        "units",
        "total_revenue",
    )


def return_rates(
    sales: DataFrame, returns: DataFrame, products: DataFrame
) -> DataFrame:
    """Compute return rates per product and country. The fact tables are unioned to avoid join fan-out."""
    totals = (
        sales.unionByName(returns, allowMissingColumns=True)
        .groupBy("product_id", "store_country")
        .agg(
            total("quantity").alias("sold_units"),
            total("returned_quantity").alias("returned_units"),
            total("total_return_cost").alias("total_return_cost"),
        )
    )
    return enrich(
        totals, products, "product_id", "product_name", required=True
    ).selectExpr(
        "product_id",
        "store_country",
        "product_name",
        "sold_units",
        "returned_units",
        "try_divide(returned_units, sold_units) AS return_rate",
        "total_return_cost",
    )


def store_scorecard(
    sales: DataFrame, returns: DataFrame, stores: DataFrame
) -> DataFrame:
    """Return each store's monthly totals, customer count, revenue per square foot and prior-month revenue."""
    amount_columns = ["total_revenue", "total_profit", "total_return_cost"]
    line_items = (
        sales.unionByName(
            returns.withColumnRenamed("return_date", "transaction_date"),
            allowMissingColumns=True,
        )
        .dropna(subset=["store_id", "transaction_date"])
        .select(
            "store_id",
            utc_month("transaction_date").alias("report_month"),
            "customer_id",
            *amount_columns,
        )
    )
    monthly_totals = (
        repartition_for_distinct(line_items, "store_id", "report_month", "customer_id")
        .groupBy("store_id", "report_month")
        .agg(
            *(total(name).alias(name) for name in amount_columns),
            F.count_distinct("customer_id").alias("customers"),
        )
    )
    month_index = F.expr("year(report_month) * 12 + month(report_month)")
    prior_month_window = (
        Window.partitionBy("store_id").orderBy(month_index).rangeBetween(-1, -1)
    )
    return enrich(
        monthly_totals, stores, "store_id", "store_type", "total_sqft"
    ).select(
        "store_id",
        "report_month",
        "store_type",
        *amount_columns,
        "customers",
        F.expr("if(total_sqft > 0, total_revenue / total_sqft, null)").alias(
            "revenue_per_sqft"
        ),
        F.max("total_revenue").over(prior_month_window).alias("previous_revenue"),
    )


def apply_historical_prices(
    transactions: DataFrame, product_history: DataFrame
) -> DataFrame:
    """Price each sale at both its point-in-time and current price. Sales of unknown products are dropped."""
    product_window = Window.partitionBy("product_id")
    versions = product_history.select(
        "product_id",
        START_AT_COLUMN,
        END_AT_COLUMN,
        "product_retail_price",
        "product_cost",
        F.min(START_AT_COLUMN).over(product_window).alias("first_start"),
        F.max_by("product_retail_price", START_AT_COLUMN)
        .over(product_window)
        .alias("current_price"),
    )
    # Sales outside every validity interval fall back to the current version, so a single join finds both prices.
    is_valid = valid_at("transaction_date")
    is_fallback = F.isnull(END_AT_COLUMN) & F.expr(
        "transaction_date IS NULL OR transaction_date < first_start"
    )
    return enrich(
        transactions,
        versions,
        *versions.columns,
        required=True,
        only_if=is_valid | is_fallback,
    ).select(
        "transaction_id",
        "product_id",
        "transaction_date",
        "quantity",
        F.when(is_valid, F.col(START_AT_COLUMN)).alias("version_start"),
        F.when(is_valid, measures.revenue()).alias("historical_revenue"),
        F.when(is_valid, measures.profit()).alias("historical_profit"),
        measures.revenue(price="current_price").alias("current_revenue"),
    )


def find_copurchased_products(
    transactions: DataFrame, min_baskets: int = 3
) -> DataFrame:
    """Return product pairs with support and lift. A basket is one customer's purchases in one store on one day."""
    valid_df = transactions.dropna(
        subset=["store_id", "customer_id", "product_id", "transaction_date"]
    )
    basket = F.concat_ws(
        "/", "store_id", "customer_id", F.unix_date(utc_day("transaction_date"))
    )
    pairs = find_frequent_pairs(
        valid_df.select(basket.alias("basket"), F.col("product_id").alias("item")),
        min_baskets,
    )
    return pairs.withColumnsRenamed({"item_a": "product_a", "item_b": "product_b"})
