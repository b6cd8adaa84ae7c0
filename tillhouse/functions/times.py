"""Date and timestamp arithmetic in UTC."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 24 * SECONDS_PER_HOUR


def floor_divide(dividend: Column, divisor: int) -> Column:
    """Divide integers, rounding toward negative infinity. The result is exact over the full 64-bit range."""
    return F.call_function("div", dividend - F.pmod(dividend, divisor), F.lit(divisor))


def period_number(instant: Column | str, period_seconds: int) -> Column:
    """Return the index of the fixed-length period containing ``instant``, counted from the Unix epoch."""
    return floor_divide(F.unix_micros(instant), period_seconds * MICROS_PER_SECOND)


def utc_day(instant: Column | str) -> Column:
    return F.date_from_unix_date(period_number(instant, SECONDS_PER_DAY).cast("int"))


def utc_month(instant: Column | str) -> Column:
    """Return the first day of the timestamp's month in UTC."""
    return F.trunc(utc_day(instant), "month")


def day_start(day: Column | str) -> Column:
    """Convert a date to a timestamp at midnight UTC."""
    return F.timestamp_seconds(F.unix_date(day).cast("bigint") * SECONDS_PER_DAY)


def micros_between(start: Column | str, end: Column | str) -> Column:
    return F.unix_micros(end) - F.unix_micros(start)


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the elapsed time in fractional seconds."""
    return micros_between(start, end) / MICROS_PER_SECOND
