"""Recency, frequency and revenue (RFM) per customer.

Input lines must have a non-null `customer_id`, and usually come from `filters.customer_lines`.

* Frequency counts dated lines, not invoices.
* Revenue is net of returns and includes undated lines.
* Recency counts whole days from the customer's last purchase to the latest purchase
  in the same input, so it does not depend on when the job runs.

Lines are partially aggregated before any shuffle, so even a customer with a third of all lines
does not cause skew.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    coalesce,
    col,
    desc,
    explode,
    lit,
    struct,
    when,
    zeroifnull,
)

from tillsight.config import MEASURES, Period, midnight
from tillsight.functions.dates import (
    elapsed_days,
    invoice_day,
    time_bucket_index,
    in_period,
)
from tillsight.functions.money import line_revenue, net_sum, ratio
from tillsight.operators.filters import filter_by_period
from tillsight.operators.joins import lookup_join
from tillsight.operators.ranking import with_running_total
from tillsight.session import checkpoint

TOTAL_COLUMNS = ("last_ts", "frequency", "revenue")

_PREAGGREGATED_COLUMN = "condensed_lines"


def distinct_customers(lines: DataFrame) -> DataFrame:
    """Return the distinct `customer_id` values."""
    return lines.select("customer_id").distinct()


def customer_totals(
    lines: DataFrame, by: Sequence[Column | str] = (), also: Sequence[Column] = ()
) -> DataFrame:
    """Compute `first_ts`, `TOTAL_COLUMNS` and the `also` aggregates per `by` group and customer."""
    first_ts, frequency, revenue = sale_measure_columns(lines)
    return lines.groupBy(*by, "customer_id").agg(
        F.min(first_ts).alias("first_ts"),
        F.max("invoice_ts").alias("last_ts"),
        zeroifnull(F.sum(frequency)).alias("frequency"),
        net_sum(revenue).alias("revenue"),
        *also,
    )


def preaggregate_lines(lines: DataFrame, periods: Sequence[Period]) -> DataFrame:
    """Pre-aggregate invoice lines for a job that analyses several of the given periods.

    The result has one row per country, customer and day, with days split at period boundaries.
    Every per-customer analysis accepts these rows in place of raw lines.
    """
    by = [
        "country",
        invoice_day(),
        time_bucket_index(_period_bounds(periods)).alias("slice"),
    ]
    totals = customer_totals(lines, by).withColumnRenamed("last_ts", "invoice_ts")
    totals_struct = struct("first_ts", "frequency", "revenue").alias(
        _PREAGGREGATED_COLUMN
    )
    return checkpoint(
        totals.select("country", "customer_id", "invoice_ts", totals_struct)
    )


def sale_measure_columns(lines: DataFrame) -> tuple[Column, Column, Column]:
    """Return the first timestamp, frequency and revenue columns for raw or pre-aggregated lines."""
    if _PREAGGREGATED_COLUMN in lines.columns:
        return tuple(
            col(_PREAGGREGATED_COLUMN)[name]
            for name in ("first_ts", "frequency", "revenue")
        )
    return col("invoice_ts"), col("invoice_ts").isNotNull().cast("int"), line_revenue()


def merge_totals(
    condition: Column | None = None, money_sum: Callable[[Column], Column] = net_sum
) -> list[Column]:
    """Build aggregates that merge partial `TOTAL_COLUMNS`, optionally filtered by `condition`.

    When each row is a single invoice line, passing `bulk_net_sum` as `money_sum` is faster.
    """

    def apply_condition(column: str) -> Column:
        return col(column) if condition is None else when(condition, col(column))

    return [
        F.max(apply_condition("last_ts")).alias("last_ts"),
        coalesce(F.sum(apply_condition("frequency")), lit(0)).alias("frequency"),
        money_sum(apply_condition("revenue")).alias("revenue"),
    ]


def slice_totals(
    lines: DataFrame, periods: Sequence[Period], by: Sequence[Column] = ()
) -> DataFrame:
    """Compute `customer_totals` for each time slice defined by the period boundaries.

    A slice is entirely inside or outside each period, so period totals can be rolled up from
    slices. The result is partitioned by customer, so the rollup needs no further shuffle.
    """
    starts = [period.start for period in periods]
    bounds = _period_bounds(periods)
    if bounds:
        filtered = filter_by_period(
            lines, Period(None if None in starts else bounds[0], bounds[-1])
        )
    else:
        filtered = lines.filter(lit(False))
    totals = customer_totals(filtered, [time_bucket_index(bounds).alias("slice"), *by])
    return totals.drop("slice").repartition("customer_id")


def get_latest_purchase_ts(totals: DataFrame) -> str | None:
    """Return the latest `last_ts` as a string, used as the reference timestamp for recency."""
    return totals.agg(F.max("last_ts").cast("string")).first()[0]


def recency_at(reference_ts: str | None) -> Column:
    """Return whole days from `last_ts` to `reference_ts` (see `get_latest_purchase_ts`)."""
    return elapsed_days(col("last_ts"), lit(reference_ts).cast("timestamp_ntz"))


def with_recency(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `recency`, relative to the latest `last_ts` overall or within each `by` group.

    The totals are checkpointed, so neither this step nor later ones rescan the lines.
    """
    totals = checkpoint(totals)
    if not by:
        return totals.withColumn("recency", recency_at(get_latest_purchase_ts(totals)))
    latest = totals.groupBy(*by).agg(F.max("last_ts").alias("latest_ts"))
    recency = elapsed_days(col("last_ts"), col("latest_ts"))
    return (
        lookup_join(totals, latest, by).withColumn("recency", recency).drop("latest_ts")
    )


def purchase_summary(lines: DataFrame) -> DataFrame:
    """Return first and last purchase and RFM values per customer, even without dated lines."""
    customers = with_recency(customer_totals(lines))
    return customers.select("customer_id", "first_ts", "last_ts", *MEASURES)


def rfm_values(lines: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute RFM values for customers with at least one dated line, which scoring requires."""
    totals = customer_totals(lines, by).drop("first_ts").filter(col("frequency") > 0)
    return with_recency(totals, by).select(*by, "customer_id", *MEASURES)


def rfm_by_period(lines: DataFrame, periods: Mapping[date, Period]) -> DataFrame:
    """Compute `rfm_values` for possibly overlapping periods in one scan, keyed by `as_of`."""
    period_keys = [
        when(in_period(period, "last_ts"), as_of) for as_of, period in periods.items()
    ]
    totals = (
        slice_totals(lines, list(periods.values()))
        .withColumn("as_of", explode(array(*period_keys).cast("array<date>")))
        .dropna(subset="as_of")
        .groupBy("as_of", "customer_id")
        .agg(*merge_totals())
    )
    return with_recency(totals, ["as_of"]).select("as_of", "customer_id", *MEASURES)


def rfm_snapshots(lines: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Compute point-in-time RFM values as of the start of each date, from all earlier lines."""
    return rfm_by_period(lines, {day: Period(None, midnight(day)) for day in dates})


def revenue_concentration(lines: DataFrame) -> DataFrame:
    """Rank customers by descending revenue, with cumulative revenue and its share of the total."""
    revenue = customer_totals(lines).select("customer_id", "revenue")
    ranked = with_running_total(
        revenue, [desc("revenue"), asc("customer_id")], "revenue"
    )
    return ranked.select(
        "customer_id",
        "revenue",
        "position",
        col("running_total").alias("cumulative_revenue"),
        ratio(col("running_total"), col("grand_total")).alias("cumulative_share"),
    )


def _period_bounds(periods: Sequence[Period]) -> list[datetime]:
    return sorted(
        {bound for period in periods for bound in (period.start, period.end) if bound}
    )
