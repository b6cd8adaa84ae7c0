"""Conform a DataFrame to a target schema."""

from __future__ import annotations

from collections.abc import Sequence
from functools import lru_cache

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    FractionalType,
    IntegralType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from tillhouse.functions.columns import quoted
from tillhouse.functions.parsing import business_time, whole_number


def conform(
    df: DataFrame,
    schema: StructType | str,
    *,
    keep_others: bool = False,
    day_formats: Sequence[str] = (),
) -> DataFrame:
    """Select, order and cast columns to match ``schema`` in a single projection.

    Values that cannot be cast and columns missing from ``df`` become null, so typed and all-string
    inputs produce the same rows. ``keep_others`` appends the remaining columns unchanged.
    """
    target_fields = _parse_ddl_fields(schema) if isinstance(schema, str) else schema
    source_fields = {field.name.lower(): field for field in df.schema}
    columns: list[Column | str] = []
    for field in target_fields:
        source_field = source_fields.pop(field.name.lower(), None)
        if source_field is None:
            columns.append(F.lit(None).cast(field.dataType).alias(field.name))
        elif source_field.dataType == field.dataType:
            columns.append(quoted(field.name))
        else:
            columns.append(
                _cast_column(
                    field.name,
                    source_field.dataType,
                    field.dataType,
                    tuple(day_formats),
                )
            )
    if keep_others:
        columns += [quoted(field.name) for field in source_fields.values()]
    return df.select(*columns)


# Cached because every micro-batch casts the same columns, and building an expression takes many JVM calls.
@lru_cache(maxsize=1024)
def _cast_column(
    name: str, source: DataType, target: DataType, day_formats: tuple[str, ...]
) -> Column:
    value = F.col(quoted(name))
    if isinstance(target, TimestampType):
        converted = business_time(value.cast("string"), day_formats)
    elif isinstance(target, IntegralType) and isinstance(source, StringType):
        converted = whole_number(value, target)
    elif isinstance(target, IntegralType) and isinstance(source, FractionalType):
        converted = F.when(value.try_cast(target) == value, value.try_cast(target))
    else:
        converted = value.try_cast(target)
    return converted.alias(name)


@lru_cache(maxsize=1024)
def _parse_ddl_fields(ddl: str) -> tuple[StructField, ...]:
    return tuple(StructType.fromDDL(ddl))
