"""Infer CSV column types from a full scan and apply them without data loss."""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Mapping
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    IntegralType,
    StringType,
    StructField,
    StructType,
)

from tillhouse.functions.columns import quoted
from tillhouse.functions.parsing import DATE_PATTERN, INTEGER_PATTERN
from tillhouse.operators.conform import conform
from tillhouse.sources.csv_files import (
    RAGGED_LINE_COLUMN,
    RESCUED_COLUMN,
    get_data_columns,
)
from tillhouse.sources.lineage import SOURCE_FILE

# Reason codes for rescued data.
RAGGED = "ragged_line"
TYPE_MISMATCH = "type_mismatch"
UNKNOWN_COLUMN = "unknown_column"
_RESCUED_ENTRY_SCHEMA = "struct<reason: string, column_name: string, raw_text: string>"

# Inferable types, narrowest first. Each has a regex and a bit flag that marks a value as compatible with it.
_TYPE_PATTERNS = {
    "bigint": INTEGER_PATTERN,
    "double": rf"{INTEGER_PATTERN}(?:\.\d+)?(?:[eE][+-]?\d+)?",
    "date": DATE_PATTERN,
}
_TYPE_BITS = {"bigint": 1, "double": 2, "date": 4}


class ColumnProfile(NamedTuple):
    """A column's narrowest compatible type and its count of empty values. All-null columns are typed as string."""

    inferred_type: str
    empty_cells: int


def profile_columns(
    batches: Iterable[DataFrame], as_text: Iterable[str] = ()
) -> dict[str, ColumnProfile]:
    """Profile all values in a single pass over each batch of files. Columns in ``as_text`` are not scanned."""
    total_rows, non_null_counts, type_masks, skipped_columns = (
        0,
        Counter(),
        {},
        set(as_text),
    )
    for batch_df in batches:
        type_masks |= {
            name: type_masks.get(name, -1)
            for name in get_data_columns(batch_df.columns)
        }
        if names := [
            name
            for name in get_data_columns(batch_df.columns)
            if name not in skipped_columns
        ]:
            agg_exprs = [
                F.struct(
                    F.count(quoted(name)),
                    F.bit_and(_compatible_type_mask(quoted(name))),
                )
                for name in names
            ]
            row_count, *column_stats = batch_df.agg(F.count("*"), *agg_exprs).first()
            total_rows += row_count
            for name, (non_null_count, mask) in zip(names, column_stats, strict=True):
                non_null_counts[name] += non_null_count
                type_masks[name] &= mask if non_null_count else -1

    def infer_type(name: str) -> str:
        return next(
            (
                dtype
                for dtype, bit in _TYPE_BITS.items()
                if non_null_counts[name] and type_masks[name] & bit
            ),
            "string",
        )

    return {
        name: ColumnProfile(infer_type(name), total_rows - non_null_counts[name])
        for name in type_masks
    }


def _compatible_type_mask(column: str) -> Column:
    """Return a bitmask of the types a value is compatible with, or null for a null value."""

    def matches_type(dtype: str) -> str:
        return rf"{column} RLIKE r'\A{_TYPE_PATTERNS[dtype]}\z' AND try_cast({column} AS {dtype}) IS NOT NULL"

    return F.expr(
        f"""CASE WHEN {matches_type("bigint")} THEN {_TYPE_BITS["bigint"] | _TYPE_BITS["double"]}
                 WHEN {matches_type("date")} THEN {_TYPE_BITS["date"]}
                 WHEN {matches_type("double")} THEN {_TYPE_BITS["double"]}
                 WHEN {column} IS NOT NULL THEN 0 END"""
    )


def strict_cast(column: Column, data_type: DataType) -> Column:
    """Cast a value, returning null if the cast fails or the untrimmed text violates the type's inference pattern."""
    pattern = (
        INTEGER_PATTERN
        if isinstance(data_type, IntegralType)
        else _TYPE_PATTERNS.get(data_type.simpleString())
    )
    return (
        F.when(column.rlike(rf"\A{pattern}\z"), column.try_cast(data_type))
        if pattern
        else column.try_cast(data_type)
    )


def build_schema(
    profiles: Mapping[str, ColumnProfile], declared_ddl: str = ""
) -> StructType:
    """Build a schema from inferred types. Types in ``declared_ddl`` take precedence."""
    overrides = _parse_declared_fields(declared_ddl)
    return StructType(
        [
            overrides.get(name) or StructField(name, DataType.fromDDL(dtype))
            for name, (dtype, _) in profiles.items()
        ]
    )


def infer_schema(batches: Iterable[DataFrame], declared_ddl: str = "") -> StructType:
    """Infer a schema from all values. No data is scanned if every column is declared."""
    return build_schema(
        profile_columns(batches, as_text=_parse_declared_fields(declared_ddl)),
        declared_ddl,
    )


def _parse_declared_fields(declared_ddl: str) -> dict[str, StructField]:
    return (
        {field.name: field for field in StructType.fromDDL(declared_ddl)}
        if declared_ddl
        else {}
    )


def apply_schema(raw_df: DataFrame, schema: StructType) -> DataFrame:
    """Cast columns to ``schema``, saving data that would otherwise be lost in ``_rescued``.

    This covers values that cannot be cast to their column's type and entire lines with too few or too many fields.
    """
    cast_columns = [
        field.name
        for field in schema
        if field.dataType != StringType() and field.name in raw_df.columns
    ]
    with_text_df = raw_df.withColumn(
        "_text", F.struct(*map(quoted, cast_columns), RAGGED_LINE_COLUMN)
    )
    failed_casts = {
        name: F.when(F.isnull(quoted(name)), F.col("_text")[name])
        for name in cast_columns
    }
    mismatches = [
        build_rescued_entry(TYPE_MISMATCH, F.lit(name), text)
        for name, text in failed_casts.items()
    ]
    rescued = build_rescued_column(
        F.array(
            *mismatches,
            build_rescued_entry(RAGGED, F.lit(None), F.col(RAGGED_LINE_COLUMN)),
        )
    )
    conformed_df = conform(with_text_df, schema, keep_others=True)
    is_malformed = F.coalesce(*failed_casts.values(), RAGGED_LINE_COLUMN).isNotNull()
    return conformed_df.withColumn(RESCUED_COLUMN, F.when(is_malformed, rescued)).drop(
        "_text", RAGGED_LINE_COLUMN
    )


def build_rescued_entry(reason: str, column_name: Column, raw_text: Column) -> Column:
    """Build one struct of the ``_rescued`` array."""
    return F.struct(
        F.lit(reason).alias("reason"),
        column_name.cast("string").alias("column_name"),
        raw_text.alias("raw_text"),
    )


def build_rescued_column(entries: Column) -> Column:
    """Return the entries with a non-null ``raw_text``, or null if there are none."""
    return F.nullif(
        F.filter(entries, lambda entry: entry["raw_text"].isNotNull()), F.array()
    )


def explode_rescued_data(df: DataFrame) -> DataFrame:
    """Return one row per rescued entry, along with the values successfully parsed from its line."""
    conformed_df = conform(
        df,
        f"{RESCUED_COLUMN} array<{_RESCUED_ENTRY_SCHEMA}>, {SOURCE_FILE} string",
        keep_others=True,
    )
    return conformed_df.select(F.inline(RESCUED_COLUMN), "*").drop(RESCUED_COLUMN)
