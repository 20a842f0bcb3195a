"""Forecast each customer's revenue over the coming months.

A customer's *run rate* is their exponentially weighted daily revenue since their first purchase.
Customers are bucketed by how overdue they are: days since the last purchase divided by their
average purchase interval. The model is one adjustment factor per bucket, the ratio of actual to
run-rate revenue after an earlier cutoff. Each factor is a median weighted by run rate, which
minimises total absolute error. Unlike tree models, this extrapolates to accounts larger than any
in the training data.
"""

from __future__ import annotations

from calendar import monthrange
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    log,
    struct,
    try_divide,
    when,
)

from tillsight.config import Period, month_start
from tillsight.functions.dates import calendar_days, invoice_day, in_period
from tillsight.functions.money import MONEY, net_sum
from tillsight.plans.customers import slice_totals
from tillsight.session import checkpoint

HORIZON_MONTHS = 6
HALF_LIFE_DAYS = 365
# Prior for the purchase interval. Tenure starts half of this interval before the first purchase.
TYPICAL_GAP_DAYS = 30
# Overdue bucket boundaries, in multiples of the customer's average purchase interval.
OVERDUE_LIMITS = (1, 2, 3, 5, 8)
# Factors are fitted in whole percent; this cap bounds the size of their histogram.
MAX_PERCENT = 1_000


def value_forecast(
    lines: DataFrame, cutoff: datetime, months: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast revenue for the `months` from `cutoff` for every customer with an earlier line.

    Returns the `forecast`, the `previous_revenue` over the same number of months, and the
    `future_revenue` known so far. Lines on or after the cutoff never affect a forecast. If the
    history is too short to fit a factor, the unadjusted run rate is used.
    """
    training_cutoff = _add_months(cutoff, -months)
    previous = Period(training_cutoff, cutoff)
    horizon = Period(cutoff, _add_months(cutoff, months))
    daily_totals = slice_totals(
        lines, [Period(None, training_cutoff), previous, horizon], [invoice_day()]
    )

    def sum_revenue(period: Period) -> Column:
        return net_sum(when(in_period(period, "last_ts"), col("revenue")))

    customers = checkpoint(
        daily_totals.groupBy("customer_id").agg(
            sum_revenue(previous).alias("previous_revenue"),
            sum_revenue(horizon).alias("future_revenue"),
            _forecast_features(previous).alias("then"),
            _forecast_features(horizon).alias("now"),
        )
    )
    factors = _fit_adjustment_factors(
        customers.select("then.*", col("previous_revenue").alias("spent"))
    )
    existing_customers = customers.filter(col("now").isNotNull()).select("*", "now.*")
    forecast = col("at_pace") * coalesce("factor", lit(1.0))
    return existing_customers.join(broadcast(factors), "overdue", "left").select(
        "customer_id", "previous_revenue", "future_revenue", forecast.alias("forecast")
    )


def forecast_errors(forecasts: DataFrame) -> DataFrame:
    """Compute the `total` and `absolute_error` of the forecast and a previous-revenue baseline."""
    estimate_columns = ("forecast", "previous_revenue")
    amounts = forecasts.select(
        *(col(name).cast("double") for name in ("future_revenue", *estimate_columns))
    )
    estimates = amounts.unpivot(
        "future_revenue", list(estimate_columns), "estimate", "amount"
    )
    return estimates.groupBy("estimate").agg(
        F.sum("amount").alias("total"),
        F.sum("future_revenue").alias("actual_total"),
        F.sum(F.abs(col("amount") - col("future_revenue"))).alias("absolute_error"),
    )


def _forecast_features(period: Period) -> Column:
    """Aggregate the `overdue` bucket at the period's start and its run-rate revenue (`at_pace`)."""
    is_before_period = in_period(Period(None, period.start), "last_ts")
    age_days = when(
        is_before_period, calendar_days("invoice_day", lit(period.start.date()))
    )
    # Sum as decimals so that the forecast does not depend on row order.
    weighted_revenue = F.sum(
        (col("revenue") * F.pow(0.5, age_days / HALF_LIFE_DAYS)).cast(MONEY)
    )
    tenure_days = F.max(age_days) + TYPICAL_GAP_DAYS / 2
    weighted_days = (
        (1 - F.pow(0.5, tenure_days / HALF_LIFE_DAYS)) * HALF_LIFE_DAYS / log(lit(2))
    )
    run_rate = greatest(weighted_revenue.cast("double"), lit(0.0)) / weighted_days

    avg_interval = try_divide(
        F.max(age_days) - F.min(age_days) + TYPICAL_GAP_DAYS, count(age_days)
    )
    overdue_bucket = sum(
        (F.min(age_days) >= avg_interval * limit).cast("int")
        for limit in OVERDUE_LIMITS
    )
    projected_revenue = run_rate * (period.end - period.start).days
    return when(
        count(age_days) > 0,
        struct(overdue_bucket.alias("overdue"), projected_revenue.alias("at_pace")),
    )


def _fit_adjustment_factors(history: DataFrame) -> DataFrame:
    """Compute the weighted median of `spent / at_pace` for each overdue bucket."""
    spend_ratio = col("spent") / col("at_pace")
    percent = F.round(least(greatest(100 * spend_ratio, lit(0)), lit(MAX_PERCENT)))
    bins = history.filter(col("at_pace") > 0).groupBy(
        "overdue", percent.alias("percent")
    )
    bins = bins.agg(F.sum(col("at_pace").cast(MONEY)).alias("weight"))
    bucket_window = Window.partitionBy("overdue")
    reaches_median = (
        F.sum("weight").over(bucket_window.orderBy("percent"))
        >= F.sum("weight").over(bucket_window) / 2
    )
    bins = bins.withColumn("factor", when(reaches_median, col("percent") / 100))
    return bins.groupBy("overdue").agg(F.min("factor").alias("factor"))


def _add_months(timestamp: datetime, months: int) -> datetime:
    target_month = month_start(timestamp, months)
    day = min(timestamp.day, monthrange(target_month.year, target_month.month)[1])
    return timestamp.replace(target_month.year, target_month.month, day)
