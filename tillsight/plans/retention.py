"""Customer retention: new and returning buyers, cohorts, rolling counts and time to repurchase.

Lines are aggregated to one row per customer and month, or day, before any window function.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_if,
    desc,
    first,
    inline,
    lag,
    lead,
    least,
    lit,
    product,
    struct,
    when,
)

from tillsight.functions.dates import calendar_days, month_number, year_month
from tillsight.functions.money import mean_amount, ratio
from tillsight.operators.filters import filter_dated
from tillsight.plans.cadence import purchase_days
from tillsight.plans.customers import customer_totals
from tillsight.session import checkpoint


def new_and_returning(lines: DataFrame) -> DataFrame:
    """Compute customer counts and revenue per month and `customer_type`.

    A buyer is `new` in their first month, `retained` if they also bought in the calendar month
    before, and otherwise `reactivated`.
    """
    month = month_number(col("year_month"))
    month_gap = month - lag(month).over(
        Window.partitionBy("customer_id").orderBy("year_month")
    )
    customer_type = (
        when(month_gap.isNull(), "new")
        .when(month_gap == 1, "retained")
        .otherwise("reactivated")
    )
    return (
        _monthly_customer_totals(lines)
        .withColumn("customer_type", customer_type)
        .groupBy("year_month", "customer_type")
        .agg(count("*").alias("customers"), F.sum("revenue").alias("revenue"))
    )


def cohort_retention(lines: DataFrame) -> DataFrame:
    """Compute retention and cumulative revenue per customer for each monthly acquisition cohort."""
    first_month = F.min("year_month").over(Window.partitionBy("customer_id"))
    cohort_age = month_number(col("year_month")) - month_number(col("cohort_month"))
    cohorts = (
        _monthly_customer_totals(lines)
        .withColumn("cohort_month", first_month)
        .groupBy("cohort_month", cohort_age.alias("months_since"))
        .agg(count("*").alias("active_customers"), F.sum("revenue").alias("revenue"))
    )
    cumulative_window = Window.partitionBy("cohort_month").orderBy("months_since")
    cohort_size = first("active_customers").over(cumulative_window)
    return cohorts.select(
        "cohort_month",
        "months_since",
        cohort_size.alias("cohort_size"),
        "active_customers",
        ratio(col("active_customers"), cohort_size).alias("retention"),
        "revenue",
        mean_amount(F.sum("revenue").over(cumulative_window), cohort_size).alias(
            "cumulative_value"
        ),
    )


def rolling_active_customers(
    lines: DataFrame, window_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Count distinct customers in the last n days, as `active_<n>d`, for each day with lines.

    Each purchase day emits an entry event for its customer, and an exit event n days later or on
    their next purchase day, whichever is first. A running sum over these events gives exact
    distinct counts without exploding a purchase into every day it covers.
    """
    day = col("invoice_day")
    entry_event = struct(day, lit(0).alias("span"))
    exit_events = [
        struct(least(day + n, "next_day").alias("invoice_day"), lit(n).alias("span"))
        for n in window_days
    ]
    entry_count = count_if(col("span") == 0)
    daily_deltas = (
        _with_next_day(lines)
        .select(inline(array(entry_event, *exit_events)))
        .groupBy(day)
        .agg(
            entry_count.alias("entered"),
            *(
                (entry_count - count_if(col("span") == n)).alias(f"active_{n}d")
                for n in window_days
            ),
        )
    )
    running_counts = {
        f"active_{n}d": F.sum(f"active_{n}d").over(Window.orderBy(day))
        for n in window_days
    }
    return (
        daily_deltas.withColumns(running_counts)
        .filter(col("entered") > 0)
        .drop("entered")
    )


def repurchase_curve(lines: DataFrame) -> DataFrame:
    """Estimate the time to repurchase after a purchase day (Kaplan and Meier, 1958).

    For each duration in `days`, counts the intervals that are at risk (`waiting`), end in a
    repurchase (`returned`), or are right-censored at the latest purchase day (`unfinished`).
    `share_returned` is the cumulative repurchase probability. Censored intervals count for as long
    as they were observed; treating them as churn would understate repurchase by recent customers.
    """
    intervals = checkpoint(
        _with_next_day(lines).groupBy("invoice_day", "next_day").count()
    )
    censoring_date = lit(intervals.agg(F.max("invoice_day")).first()[0]).cast("date")
    duration = calendar_days("invoice_day", coalesce("next_day", censoring_date)).alias(
        "days"
    )
    has_repurchased = col("next_day").isNotNull()
    duration_counts = intervals.groupBy(duration).agg(
        F.sum(when(has_repurchased, col("count")).otherwise(0)).alias("returned"),
        F.sum(when(has_repurchased, 0).otherwise(col("count"))).alias("unfinished"),
    )
    at_risk = F.sum(col("returned") + col("unfinished")).over(
        Window.orderBy(desc("days"))
    )
    curve = duration_counts.select(
        "days", at_risk.alias("waiting"), "returned", "unfinished"
    )
    survival_probability = product(1 - col("returned") / col("waiting")).over(
        Window.orderBy("days")
    )
    return curve.withColumn("share_returned", 1 - survival_probability)


def _with_next_day(lines: DataFrame) -> DataFrame:
    customer_window = Window.partitionBy("customer_id").orderBy("invoice_day")
    return purchase_days(lines).withColumn(
        "next_day", lead("invoice_day").over(customer_window)
    )


def _monthly_customer_totals(lines: DataFrame) -> DataFrame:
    return customer_totals(filter_dated(lines), [year_month()])
