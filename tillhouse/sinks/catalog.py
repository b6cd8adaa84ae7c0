"""Register external tables and views in the Spark catalog so they can be queried with SQL."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType

from tillhouse.functions.columns import sql_text


def register_external_table(
    spark: SparkSession,
    name: str,
    schema: StructType,
    location: str,
    *,
    file_format: str = "parquet",
    options: Mapping[str, str] | None = None,
    comment: str = "",
    properties: Mapping[str, str] | None = None,
) -> None:
    """Create or replace an external table over existing files without moving them."""
    if spark.catalog.tableExists(name):
        _require_external_table(spark, name)
        spark.sql(f"DROP TABLE {name}")
    clauses = [f"LOCATION {sql_text(location)}", f"COMMENT {sql_text(comment)}"]
    if options:
        clauses.append(f"OPTIONS ({_format_sql_properties(options)})")
    if properties:
        clauses.append(f"TBLPROPERTIES ({_format_sql_properties(properties)})")
    spark.sql(
        f"CREATE TABLE {name} ({schema.toDDL()}) USING {file_format} {' '.join(clauses)}"
    )


def register_view(
    spark: SparkSession,
    name: str,
    query: str,
    comment: str,
    properties: Mapping[str, str],
) -> None:
    """Create or replace a view."""
    properties_clause = (
        f"TBLPROPERTIES ({_format_sql_properties(properties)})" if properties else ""
    )
    spark.sql(
        f"CREATE OR REPLACE VIEW {name} COMMENT {sql_text(comment)} {properties_clause} AS {query}"
    )


def set_table_location(spark: SparkSession, name: str, location: str) -> None:
    """Atomically change an external table's location, so concurrent queries never find the table missing."""
    _require_external_table(spark, name)
    spark.sql(f"ALTER TABLE {name} SET LOCATION {sql_text(location)}")


def invalidate_file_cache(spark: SparkSession, name: str) -> None:
    """Invalidate a table's cached file listing. ``REFRESH TABLE`` would eagerly relist all files on every append."""
    session_state = spark._jsparkSession.sessionState()
    session_state.catalog().invalidateCachedTable(
        session_state.sqlParser().parseTableIdentifier(name)
    )


def _require_external_table(spark: SparkSession, name: str) -> None:
    if spark.catalog.getTable(name).tableType != "EXTERNAL":
        raise ValueError(
            f"{name} is not an external table; redefining it would lose its data."
        )


def _format_sql_properties(properties: Mapping[str, str]) -> str:
    return ", ".join(
        f"{sql_text(key)} = {sql_text(value)}" for key, value in properties.items()
    )
