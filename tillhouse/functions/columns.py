"""Helpers for quoting, combining and aggregating columns."""

from __future__ import annotations

import operator
from collections.abc import Iterable
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Backtick-quote an identifier from source data so dots and spaces are treated as part of the name."""
    return "`" + name.replace("`", "``") + "`"


def sql_text(value: str) -> str:
    """Format a value as an escaped Spark SQL string literal."""
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND. Return true if there are none."""
    return reduce(operator.and_, conditions, F.lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR. Return false if there are none."""
    return reduce(operator.or_, conditions, F.lit(False))


def is_in(column: str, values: Iterable[int] | Iterable[str]) -> Column:
    """Build an IN predicate over 64-bit integers or strings. Unlike ``isin``, this makes a single JVM call."""
    literals = ", ".join(
        sql_text(value) if isinstance(value, str) else f"{value:d}L"
        for value in sorted(set(values))
    )
    return F.expr(f"{quoted(column)} IN ({literals})") if literals else F.lit(False)


def composite_key(prefix: str, *parts: Column | str) -> Column:
    """Concatenate a prefix and key parts with dashes. Null parts are skipped, so the key is never null."""
    return F.concat_ws("-", F.lit(prefix), *parts)


def find_first_column(columns: Iterable[str], *candidates: str) -> str | None:
    """Return the first candidate present in ``columns``, or None. This checks column names, not row values."""
    available = set(columns)
    return next((name for name in candidates if name in available), None)


def total(column: Column | str) -> Column:
    """Sum the non-null values, returning 0 if there are none."""
    return F.coalesce(F.sum(column), F.lit(0))
