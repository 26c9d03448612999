"""Date and time helpers: UTC literals, elapsed days, exact rounding."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000
MICROS_PER_SECOND = 1_000_000


def as_date(value: dt.date | str) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def timestamp_literal(value: dt.date | dt.datetime | str) -> Column:
    """A timestamp literal read in the session zone (UTC for the jobs).

    Built from text, not from a Python datetime, whose conversion would use
    the Python process's local zone.
    """
    if isinstance(value, dt.datetime):
        text = value.isoformat(sep=" ")
    elif isinstance(value, dt.date):
        text = value.isoformat() + " 00:00:00"
    else:
        text = str(value)
    return F.lit(text).cast("timestamp")


def date_literal(value: dt.date | str) -> Column:
    return F.lit(as_date(value).isoformat()).cast("date")


def _micros(c: Column) -> Column:
    return F.unix_micros(c.cast("timestamp"))


def elapsed_days(start: Column, end: Column) -> Column:
    """Whole 24-hour periods from start to end, truncated toward zero."""
    return ((_micros(end) - _micros(start)) / F.lit(MICROS_PER_DAY)).cast("long").cast("int")


def elapsed_seconds(start: Column, end: Column) -> Column:
    """Whole seconds from start to end, truncated toward zero."""
    return ((_micros(end) - _micros(start)) / F.lit(MICROS_PER_SECOND)).cast("long")


def utc_day(ts: Column) -> Column:
    """Calendar date of a timestamp in the session zone (UTC for the jobs)."""
    return F.to_date(ts)


def mean_half_up_2dp(total: Column, count: Column) -> Column:
    """total / count rounded half up to two decimals, exactly, for total >= 0.

    Integer arithmetic avoids the binary rounding of doubles: 201/200 is 1.01.
    """
    return F.when(count > 0, F.floor((total * 200 + count) / (count * 2)).cast("double") / 100.0)
