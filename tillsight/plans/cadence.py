"""Purchase cadence: each customer's purchase days and the gaps between them.

Any invoice line makes its date a purchase day, regardless of quantity or price. Lines are
deduplicated by day before the shuffle, so per-customer state is bounded by the number of calendar
days rather than the number of lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_max,
    array_min,
    array_repeat,
    bit_count,
    bit_or,
    call_function,
    col,
    collect_set,
    concat,
    date_add,
    datediff,
    get,
    lit,
    octet_length,
    reverse,
    rpad,
    size,
    sort_array,
    sqrt,
    transform,
    try_element_at,
    when,
    zeroifnull,
)

from tillsight.config import REPEAT_PURCHASE_DAYS, Period
from tillsight.functions.dates import calendar_days, timestamp_ntz_lit, invoice_day
from tillsight.functions.money import ratio
from tillsight.operators.filters import filter_dated
from tillsight.plans.customers import customer_totals, get_latest_purchase_ts
from tillsight.session import checkpoint

LAGS = (1, 2, 3)
CADENCE_COLUMNS = (
    *(f"day_diff_{lag}" for lag in LAGS),
    "day_diff_mean",
    "day_diff_std",
)

DAYS_PER_MASK = 64
MAX_MASKS = 16


def purchase_days(lines: DataFrame) -> DataFrame:
    """Return one row per customer and `invoice_day`, with its earliest timestamp as `first_ts`."""
    daily_totals = customer_totals(filter_dated(lines), [invoice_day()])
    return daily_totals.select("customer_id", "invoice_day", "first_ts")


def purchase_day_gaps(lines: DataFrame) -> DataFrame:
    """Return purchase days with three lags (`prev_day_n`) and days since each (`day_diff_n`)."""
    window = Window.partitionBy("customer_id").orderBy("invoice_day")
    prev_days = {
        f"prev_day_{lag}": F.lag("invoice_day", lag).over(window) for lag in LAGS
    }
    day_diffs = {
        f"day_diff_{lag}": calendar_days(f"prev_day_{lag}", "invoice_day")
        for lag in LAGS
    }
    return purchase_days(lines).withColumns(prev_days).withColumns(day_diffs)


def collect_purchase_days(day: Column, period: Period | None = None) -> Column:
    """Build an aggregate that collects a customer's sorted, distinct purchase days as `days`.

    With many customers, `collect_set` falls back to sort-based aggregation. Pass a `period` that
    covers all days to avoid this: if it fits in MAX_MASKS bitmasks, each day is stored as one bit.
    """
    num_masks = 0
    if period and period.start:
        num_masks = (period.end.date() - period.start.date()).days // DAYS_PER_MASK + 1
    if not 0 < num_masks <= MAX_MASKS:
        return sort_array(collect_set(day)).alias("days")

    start_date = timestamp_ntz_lit(period.start).cast("date")
    day_offset = datediff(day, start_date)
    bit = call_function("shiftleft", lit(1).cast("bigint"), day_offset % DAYS_PER_MASK)
    masks = [
        bit_or(when(day_offset.between(low, low + DAYS_PER_MASK - 1), bit).otherwise(0))
        for low in range(0, num_masks * DAYS_PER_MASK, DAYS_PER_MASK)
    ]

    def decode_day(bits: Column, index: Column) -> Column:
        prefix = call_function("substring_index", bits, lit("1"), index + 1)
        return date_add(start_date, octet_length(prefix))

    bitmap = concat(*(rpad(reverse(F.bin(mask)), DAYS_PER_MASK, "0") for mask in masks))
    repeated_bitmaps = array_repeat(bitmap, sum(map(bit_count, masks)))
    return transform(repeated_bitmaps, decode_day).alias("days")


def purchase_histories(lines: DataFrame) -> DataFrame:
    """Compute each customer's totals and `days` from their dated lines in one aggregation."""
    return customer_totals(
        filter_dated(lines), also=[collect_purchase_days(invoice_day())]
    ).drop("first_ts")


def with_cadence(customers: DataFrame) -> DataFrame:
    """Replace `days` with `purchase_days`, `last_day` and CADENCE_COLUMNS (null if too few days).

    The three `day_diff_n` intervals all end at the latest purchase day. The mean and sample
    standard deviation cover all gaps between consecutive purchase days. Both use integer sums, so
    identical histories give identical values.
    """
    days = col("days")
    num_gaps = (size(days) - 1).cast("bigint")
    last_day = array_max(days)
    gap_sum = calendar_days(array_min(days), last_day)
    gaps = transform(
        days, lambda day, i: zeroifnull(calendar_days(get(days, i - 1), day))
    )
    sum_squares = aggregate(
        gaps, lit(0).cast("bigint"), lambda acc, gap: acc + gap * gap
    )
    day_diffs = {
        f"day_diff_{lag}": calendar_days(try_element_at(days, lit(-1 - lag)), last_day)
        for lag in LAGS
    }
    return customers.withColumns(
        {
            "purchase_days": num_gaps + 1,
            "last_day": last_day,
            **day_diffs,
            "day_diff_mean": ratio(gap_sum, num_gaps),
            "day_diff_std": sqrt(
                ratio(
                    num_gaps * sum_squares - gap_sum * gap_sum,
                    num_gaps * (num_gaps - 1),
                )
            ),
        }
    ).drop("days")


def filter_repeat_buyers(customers: DataFrame) -> DataFrame:
    """Keep customers with enough purchase days for all CADENCE_COLUMNS to be non-null."""
    return customers.filter(col("purchase_days") >= REPEAT_PURCHASE_DAYS)


def all_customer_cadence(lines: DataFrame) -> DataFrame:
    """Compute cadence metrics for every customer with a dated line, null where undefined."""
    return with_cadence(purchase_histories(lines).select("customer_id", "days"))


def purchase_cadence(lines: DataFrame) -> DataFrame:
    """Compute cadence metrics for repeat buyers only."""
    return filter_repeat_buyers(all_customer_cadence(lines))


def overdue_customers(lines: DataFrame, gap_multiplier: float = 2) -> DataFrame:
    """Return repeat buyers inactive for more than `gap_multiplier` times their mean gap.

    Inactivity is measured as of the latest invoice line in the input.
    """
    columns = [
        "customer_id",
        "last_ts",
        "purchase_days",
        "last_day",
        "day_diff_mean",
        "revenue",
    ]
    customers = checkpoint(with_cadence(purchase_histories(lines)).select(columns))
    as_of_date = lit(get_latest_purchase_ts(customers)).cast("date")
    return (
        filter_repeat_buyers(customers)
        .withColumn("silent_days", calendar_days("last_day", as_of_date))
        .filter(col("silent_days") > gap_multiplier * col("day_diff_mean"))
        .select("customer_id", "last_day", "day_diff_mean", "silent_days", "revenue")
    )
