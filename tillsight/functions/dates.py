"""Date arithmetic on `timestamp_ntz` values, independent of the session time zone."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    datediff,
    extract,
    floor,
    lit,
    pmod,
    when,
    year,
)

from tillsight.config import Period

UNDATED_MONTH = 0


def timestamp_ntz_lit(value: datetime | None) -> Column:
    """Create a `timestamp_ntz` literal. `F.lit` alone would apply the system time zone."""
    return lit(None if value is None else value.isoformat()).cast("timestamp_ntz")


def in_period(period: Period, ts_col: str = "invoice_ts") -> Column:
    """Return whether the timestamp is within the period, or null for a null timestamp."""
    before_end = col(ts_col) < timestamp_ntz_lit(period.end)
    if period.start is None:
        return before_end
    return (col(ts_col) >= timestamp_ntz_lit(period.start)) & before_end


def time_bucket_index(bounds: Sequence[datetime], ts_col: str = "invoice_ts") -> Column:
    """Count the ascending `bounds` at or before the timestamp, using binary search."""

    def search(low: int, high: int) -> Column:
        if low == high:
            return lit(low)
        middle = (low + high) // 2
        is_earlier = col(ts_col) < timestamp_ntz_lit(bounds[middle])
        return when(is_earlier, search(low, middle)).otherwise(search(middle + 1, high))

    return search(0, len(bounds))


def year_month(ts_col: str = "invoice_ts") -> Column:
    """Return the month as a `yyyyMM` integer, such as 201103."""
    return (year(ts_col) * 100 + F.month(ts_col)).alias("year_month")


def partition_month(ts_col: str = "invoice_ts") -> Column:
    """Return the `year_month` partition value, or 0 for a null timestamp."""
    return coalesce(year_month(ts_col), lit(UNDATED_MONTH)).alias("year_month")


def month_number(month: Column) -> Column:
    """Convert a `year_month` to a sequential index, so subtraction gives a number of months."""
    return (floor(month / 100) * 12 + pmod(month, 100)).cast("int")


def invoice_day(ts_col: str = "invoice_ts") -> Column:
    """Return the date part of a timestamp."""
    return col(ts_col).cast("date").alias("invoice_day")


def elapsed_days(start: Column, end: Column) -> Column:
    """Count full 24-hour periods between timestamps: 23:00 to 01:00 the next day is 0.

    Uses subtraction because `timestamp_diff` converts through the session time zone, which
    shifts local times that fall in a daylight saving gap.
    """
    return extract(lit("DAY"), end - start).cast("bigint")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Count calendar days from `start` to `end`."""
    return datediff(end, start).cast("bigint")
