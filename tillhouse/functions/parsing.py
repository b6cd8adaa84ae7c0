"""Strict parsers for date and number strings. Invalid input returns null instead of raising an error.

Spark's casts are too permissive for the feed formats (``2024`` casts to a timestamp), so values
are validated against a regex and the cast only performs the conversion.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType

from tillhouse.functions.times import day_start

INTEGER_PATTERN = r"[+-]?\d+"
DATE_PATTERN = r"(?!0000)\d{4}-\d{2}-\d{2}"
_TIME_PATTERN = r"[ T]\d{2}:\d{2}:\d{2}(?:\.\d{1,6})?"
_TIMEZONE_PATTERN = r"(?:Z|[+-]\d{2}:\d{2})"


def _matches_pattern(text: Column, pattern: str) -> Column:
    return text.rlike(rf"\A\s*{pattern}\s*\z")


def whole_number(text: Column, to: DataType | str = "int") -> Column:
    """Parse an optionally signed ASCII integer, ignoring surrounding whitespace. Return null on overflow."""
    return F.when(_matches_pattern(text, INTEGER_PATTERN), text.try_cast(to))


def business_time(text: Column, day_formats: Sequence[str] = ()) -> Column:
    """Parse an ISO date with optional time (default midnight), fractional seconds and time zone (default UTC).

    ``day_formats`` lists fallback date formats, such as ``M/d/yyyy``. It is empty by default
    because day and month order depends on the source: 3/7 could be in March or July.
    """
    iso_timestamp = (
        F.when(_matches_pattern(text, DATE_PATTERN), day_start(text.try_cast("date")))
        .when(
            _matches_pattern(text, DATE_PATTERN + _TIME_PATTERN),
            F.concat(text, F.lit("Z")).try_cast("timestamp"),
        )
        .when(
            _matches_pattern(text, DATE_PATTERN + _TIME_PATTERN + _TIMEZONE_PATTERN),
            text.try_cast("timestamp"),
        )
    )
    fallbacks = [
        day_start(F.try_to_date(F.trim(text), day_format)) for day_format in day_formats
    ]
    return F.coalesce(iso_timestamp, *fallbacks)
