"""Per-reader access reports. Each scans the governed table once, regardless of the number of readers."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import total
from tillhouse.functions.times import utc_month
from tillhouse.governance.enforcement import apply_masks, expand_by_authorized_reader
from tillhouse.governance.policies import (
    COUNTRY_FILTER,
    NAME_MASK,
    PII_MASK,
    Binding,
    RowFilter,
)
from tillhouse.governance.readers import is_exempt_from, is_grant
from tillhouse.governance.tags import ALLOWED_VALUES
from tillhouse.operators.unions import union_by_name

# Substring present in every mask's replacement text.
MASK_MARKER = "MASKED"
_GRANT_KEY = ("grant_kind", "grant_value")


def access_by_country(
    grants_df: DataFrame, countries: Sequence[str] = ALLOWED_VALUES["data_country"]
) -> DataFrame:
    """Per reader and country: whether it is granted, and whether its rows, personal data and names are visible."""
    grant_flags = [
        F.bool_or(is_grant(COUNTRY_FILTER.grant_kind, country)) for country in countries
    ]
    reader_access_df = grants_df.groupBy("user_email").agg(
        F.map_from_arrays(F.lit(list(countries)), F.array(*grant_flags)).alias(
            "countries"
        ),
        is_exempt_from(COUNTRY_FILTER).alias("all_rows"),
        is_exempt_from(PII_MASK).alias("pii_visible"),
        is_exempt_from(NAME_MASK).alias("names_visible"),
    )
    return reader_access_df.selectExpr(
        "*", "explode(countries) AS (country, mapped)"
    ).selectExpr(
        "user_email",
        "country",
        "mapped",
        "mapped OR all_rows AS rows_visible",
        "pii_visible",
        "names_visible",
    )


def count_visible_rows(
    df: DataFrame, group_column: str, bindings: Sequence[Binding], grants_df: DataFrame
) -> DataFrame:
    """Count the rows visible to each reader, grouped by ``group_column``."""
    row_filters = [
        binding for binding in bindings if isinstance(binding.policy, RowFilter)
    ]
    counts_df = df.groupBy(
        *sorted({group_column, *(binding.column for binding in row_filters)})
    ).agg(F.count("*").alias("row_count"))
    return (
        expand_by_authorized_reader(counts_df, row_filters, grants_df)
        .groupBy("user_email", group_column)
        .agg(F.sum("row_count").alias("row_count"))
    )


def monthly_sales_by_reader(sales_df: DataFrame, grants_df: DataFrame) -> DataFrame:
    """Aggregate monthly sales for each reader over the countries they are authorized to access."""
    agg_exprs = [
        F.sum(name).alias(name) for name in ("sales_rows", "units", "total_revenue")
    ]
    totals_df = (
        sales_df.withColumns({"sales_rows": F.lit(1), "units": F.col("quantity")})
        .groupBy("store_country", utc_month("transaction_date").alias("sale_month"))
        .agg(*agg_exprs)
    )
    authorized_df = expand_by_authorized_reader(
        totals_df, [Binding("store_country", COUNTRY_FILTER)], grants_df
    )
    return authorized_df.groupBy("user_email", "sale_month").agg(*agg_exprs)


def count_mask_violations(
    visible_df: DataFrame, column: str, exempt: bool
) -> DataFrame:
    """Count masking violations: masked values for an exempt reader, unmasked otherwise. Nulls count as masked."""
    is_masked = F.isnull(column) | F.col(column).contains(MASK_MARKER)
    return visible_df.agg(
        F.count("*").alias("rows_checked"),
        F.count_if(is_masked if exempt else ~is_masked).alias("violations"),
    )


def find_mask_leaks(
    df: DataFrame, column: str, bindings: Sequence[Binding], grants_df: DataFrame
) -> DataFrame:
    """Validate a column's masking on all rows for every reader. Only two cases need checking: exempt and masked."""
    exempt_counts_df = count_mask_violations(df, column, exempt=True).withColumn(
        "exempt", F.lit(True)
    )
    masked_counts_df = count_mask_violations(
        apply_masks(df, bindings), column, exempt=False
    ).withColumn("exempt", F.lit(False))
    readers_df = grants_df.groupBy("user_email").agg(
        is_exempt_from(PII_MASK).alias("exempt")
    )
    return readers_df.join(
        exempt_counts_df.union(masked_counts_df), "exempt"
    ).selectExpr(
        "user_email", "exempt", "rows_checked", "violations", "violations = 0 AS passed"
    )


def grant_coverage(
    table_filters: Iterable[tuple[DataFrame, Binding]], grants_df: DataFrame
) -> DataFrame:
    """Compare the values in row filter columns with the values granted to readers.

    Strings must match exactly, so a typo on either side silently hides rows. ``status`` is ``unreachable``
    for rows visible only to exempt readers, ``unused`` for a grant that matches no rows, and ``granted`` otherwise.
    """
    row_count_dfs, grant_kinds = [], set()
    for df, (column, policy) in table_filters:
        grant_kinds.add(policy.grant_kind)
        values_df = df.select(
            F.lit(policy.grant_kind).alias("grant_kind"),
            F.col(column).alias("grant_value"),
        )
        row_count_dfs.append(
            values_df.groupBy(*_GRANT_KEY).agg(F.count("*").alias("row_count"))
        )
    relevant_grants_df = grants_df.filter(F.col("grant_kind").isin(*grant_kinds))
    reader_counts_df = relevant_grants_df.groupBy(*_GRANT_KEY).agg(
        F.count_distinct("user_email").alias("readers")
    )
    status = (
        F.when(F.col("readers") == 0, "unreachable")
        .when(F.col("row_count") == 0, "unused")
        .otherwise("granted")
    )
    return (
        union_by_name([reader_counts_df, *row_count_dfs])
        .groupBy(*_GRANT_KEY)
        .agg(total("readers").alias("readers"), total("row_count").alias("row_count"))
        .withColumn("status", status)
    )
