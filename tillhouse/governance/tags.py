"""Queries over a catalog export with one row per table or column and tag. Table rows have a null ``column_name``."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.columns import all_of
from tillhouse.operators.joins import attach

TABLE_KEY = ("catalog_name", "schema_name", "table_name")
COLUMN_KEY = (*TABLE_KEY, "column_name")
SCHEMA = ", ".join(f"{name} string" for name in (*COLUMN_KEY, "tag_name", "tag_value"))

# Allowed values for each governed tag.
ALLOWED_VALUES = {
    "classification": ("PII", "Financial", "Public"),
    "data_country": ("USA", "Canada", "Mexico"),
    "owner_team": ("Analytics", "DataEngineering"),
    "data_sensitivity": ("low", "medium", "high", "critical"),
}
# Tags required on every gold table, and LIKE patterns for the helper tables that are exempt.
REQUIRED_TAGS = ("owner_team", "data_sensitivity")
HELPER_TABLE_PATTERNS = ("__materialization%", "event_log%")


def has_tag(name: str, value: str | None = None) -> Column:
    """Return a null-safe predicate matching the tag name and, if given, its value."""
    name_matches = F.col("tag_name").eqNullSafe(name)
    return (
        name_matches
        if value is None
        else name_matches & F.col("tag_value").eqNullSafe(value)
    )


def find_tagged_objects(
    tags_df: DataFrame, name: str, value: str | None = None
) -> DataFrame:
    """Return the distinct tables and columns with the given tag."""
    return tags_df.filter(has_tag(name, value)).select(*COLUMN_KEY).distinct()


def find_invalid_assignments(
    tags_df: DataFrame, allowed_values: Mapping[str, Sequence[str]] = ALLOWED_VALUES
) -> DataFrame:
    """Return the distinct governed tag assignments whose value is null or not allowed."""
    valid_conditions = (
        ~has_tag(name) | F.col("tag_value").isin(*values).eqNullSafe(True)
        for name, values in allowed_values.items()
    )
    return tags_df.filter(
        F.col("tag_name").isin(*allowed_values) & ~all_of(valid_conditions)
    ).distinct()


def count_tag_usage(tags_df: DataFrame) -> DataFrame:
    """Count tagged tables and columns per catalog, tag and value."""
    assignments_df = (
        tags_df.filter("tag_name IS NOT NULL")
        .select(*COLUMN_KEY, "tag_name", "tag_value")
        .distinct()
    )
    per_table_df = assignments_df.groupBy(*TABLE_KEY, "tag_name", "tag_value").agg(
        F.count_if(F.isnull("column_name")).alias("on_table"),
        F.count("column_name").alias("on_columns"),
    )
    return per_table_df.groupBy("catalog_name", "tag_name", "tag_value").agg(
        F.sum("on_table").alias("tagged_tables"),
        F.sum("on_columns").alias("tagged_columns"),
        F.count_if(F.col("on_columns") > 0).alias("tables_with_tagged_columns"),
    )


def find_missing_required_tags(
    tags_df: DataFrame,
    schema_name: str = "gold",
    required_tags: Sequence[str] = REQUIRED_TAGS,
    exclude_patterns: Sequence[str] = HELPER_TABLE_PATTERNS,
) -> DataFrame:
    """Return tables in a schema that lack a required tag value, showing each tag's minimum value or MISSING."""
    in_scope_df = tags_df.filter(
        (F.col("schema_name") == schema_name)
        & all_of(~F.col("table_name").like(pattern) for pattern in exclude_patterns)
    )
    status_exprs = {
        f"{name}_status": F.min(
            F.when(has_tag(name) & F.isnull("column_name"), F.col("tag_value"))
        )
        for name in required_tags
    }
    per_table_df = in_scope_df.groupBy("catalog_name", "table_name").agg(
        *(expr.alias(name) for name, expr in status_exprs.items())
    )
    return per_table_df.filter(~all_of(map(F.isnotnull, status_exprs))).fillna(
        "MISSING", list(status_exprs)
    )


def find_untagged_matching_columns(
    tags_df: DataFrame, name: str, value: str
) -> DataFrame:
    """Return columns that lack the tag but share a name with a column in the same catalog that has it."""
    columns_df = (
        tags_df.filter("column_name IS NOT NULL")
        .groupBy(*COLUMN_KEY)
        .agg(F.bool_or(has_tag(name, value)).alias("protected"))
    )
    join_keys = ["catalog_name", "column_name"]
    tagged_counts_df = (
        columns_df.filter("protected")
        .groupBy(*join_keys)
        .agg(F.count("*").alias("protected_namesakes"))
    )
    return attach(
        columns_df.filter("NOT protected").drop("protected"),
        tagged_counts_df,
        join_keys,
    )
