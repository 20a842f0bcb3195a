"""Flag sales for a prediction study: `observed` before the cutoff, target from the cutoff onwards.

Keeping both periods in one table allows features and labels to be computed with a single scan and
aggregation, without a join. Each row represents one or more of a customer's invoice lines and
holds their `first_ts`, `last_ts`, `frequency` and `revenue`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asc,
    bool_or,
    col,
    collect_list,
    explode,
    greatest,
    least,
    lit,
    sequence,
    sort_array,
    when,
)

from tillsight.config import Period, Study
from tillsight.functions.dates import timestamp_ntz_lit, invoice_day
from tillsight.operators.filters import filter_by_period
from tillsight.operators.joins import lookup_join
from tillsight.operators.ranking import with_position
from tillsight.plans.customers import customer_totals, sale_measure_columns
from tillsight.session import checkpoint, get_shuffle_partitions


def filter_study_lines(lines: DataFrame, study: Study) -> DataFrame:
    """Return one row per invoice line in the study period, with an `observed` flag."""
    first_ts, frequency, revenue = sale_measure_columns(lines)
    return filter_by_period(lines, study.whole).select(
        "customer_id",
        first_ts.alias("first_ts"),
        col("invoice_ts").alias("last_ts"),
        frequency.alias("frequency"),
        revenue.alias("revenue"),
        (col("invoice_ts") < timestamp_ntz_lit(study.cutoff)).alias("observed"),
    )


def assign_study_windows(
    lines: DataFrame, windows: DataFrame, daily: bool = False
) -> DataFrame:
    """Assign sales to any number of possibly overlapping study windows, keyed by `window_id`.

    Each window has a `start_ts`, `cutoff_ts` and `end_ts`; a start after the cutoff or an end
    before it leaves that period empty. The combined window bounds split the timeline into slices.
    Lines are pre-aggregated per slice (and per day if `daily` is set) before being joined to the
    windows that contain them, so extra windows add little per-line work and do not grow the
    query plan.

    With `daily`, `last_ts` is only reliable in observed rows and `first_ts` only in target rows.
    """
    start = least("start_ts", "cutoff_ts")
    end = greatest("cutoff_ts", "end_ts")
    window_bounds = windows.select(
        "window_id", explode(array(start, "cutoff_ts", end)).alias("bound")
    )
    slice_bounds = with_position(
        window_bounds.select("bound").distinct(), [asc("bound")], "slice"
    )
    bound_indices = window_bounds.join(slice_bounds, "bound").groupBy("window_id")
    bound_indices = checkpoint(
        bound_indices.agg(sort_array(collect_list("slice")).alias("places"))
    )
    start_slice, cutoff_slice, end_slice = (col("places")[index] for index in range(3))
    window_slices = (
        bound_indices.withColumn("slice", explode(sequence(start_slice, end_slice)))
        .filter(col("slice") < end_slice)
        .select("slice", "window_id", (col("slice") < cutoff_slice).alias("observed"))
    )
    slice_flags = window_slices.groupBy("slice").agg(
        bool_or("observed").alias("ever_observed"),
        bool_or(~col("observed")).alias("ever_target"),
    )
    slice_days = checkpoint(
        _explode_slice_days(slice_bounds).join(slice_flags, "slice")
    )

    min_ts, max_ts = windows.agg(F.min(start), F.max(end)).first()
    lines_in_range = (
        filter_by_period(lines, Period(min_ts, max_ts))
        if min_ts
        else lines.filter(lit(False))
    )
    ts = col("invoice_ts")
    sliced_lines = lookup_join(
        lines_in_range.select("*", invoice_day()), slice_days, ["invoice_day"]
    )
    sliced_lines = sliced_lines.filter((ts >= col("bound")) & (ts < col("next_bound")))
    if daily:
        return _aggregate_daily_sales(sliced_lines, slice_days, window_slices)
    totals = customer_totals(sliced_lines, ["slice"])
    return lookup_join(totals.repartition("customer_id"), window_slices, ["slice"])


def _aggregate_daily_sales(
    sliced_lines: DataFrame, slice_days: DataFrame, window_slices: DataFrame
) -> DataFrame:
    """Aggregate each window's sales by customer and time bucket (`piece`).

    A slice in any window's observation period is bucketed by day; other slices are one bucket each.
    Timestamps account for much of the shuffle size, so those that no window needs are left null.
    """
    is_observed = col("ever_observed")
    is_target = col("ever_target")
    day_start = when(is_observed, col("invoice_day").cast("timestamp_ntz"))
    bucket_start = greatest("bound", day_start).alias("piece")
    first_ts, _, _ = sale_measure_columns(sliced_lines)
    timestamp_aggs = [
        F.min(when(is_target, first_ts)).alias("target_ts"),
        F.max(when(is_observed, col("invoice_ts"))).alias("observed_ts"),
    ]
    totals = customer_totals(sliced_lines, [bucket_start], timestamp_aggs).drop(
        "first_ts", "last_ts"
    )
    totals = totals.withColumnsRenamed(
        {"target_ts": "first_ts", "observed_ts": "last_ts"}
    )

    # These rows compress well, so size-based partition coalescing would overload each task.
    repartitioned = totals.repartition(
        get_shuffle_partitions(totals.sparkSession), "customer_id"
    )
    # A slice ending at midnight has a row for the next day; drop that empty bucket.
    buckets = (
        slice_days.filter(bucket_start < col("next_bound"))
        .select("slice", bucket_start)
        .distinct()
    )
    return lookup_join(repartitioned, window_slices.join(buckets, "slice"), ["piece"])


def _explode_slice_days(slice_bounds: DataFrame) -> DataFrame:
    """Explode each slice into one row per day, end date included, to allow an equi-join on day."""
    slice_ends = slice_bounds.select(
        (col("slice") - 1).alias("slice"), col("bound").alias("next_bound")
    )
    days = sequence(col("bound").cast("date"), col("next_bound").cast("date"))
    return slice_bounds.join(slice_ends, "slice").withColumn(
        "invoice_day", explode(days)
    )
