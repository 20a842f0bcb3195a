"""Customer segment history, stored as a type 2 slowly changing dimension (SCD2).

Each row covers consecutive scoring dates with the same segment, from `valid_from` up to
`valid_to`, which is null for the current row. Previously scored customers with no lines in the
lookback window are marked `Inactive`.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    inline,
    lag,
    lead,
    lit,
    struct,
    when,
)

from tillsight.config import (
    HOME_MARKET,
    QUARTERLY_CENTRES,
    Centres,
    Period,
    midnight,
    month_start,
)
from tillsight.functions.scoring import INACTIVE
from tillsight.operators.filters import customer_lines
from tillsight.plans.customers import rfm_by_period
from tillsight.plans.segments import with_segments
from tillsight.sources.store import Store


def merge(
    store: Store,
    lines: DataFrame,
    dates: Sequence[date],
    centres: Centres = QUARTERLY_CENTRES,
    months: int = 3,
    country: str = HOME_MARKET,
) -> None:
    """Score customers on each date over the preceding calendar `months` and merge the results.

    Previously merged dates are skipped, and new dates must come after them. Pass several dates to
    backfill. Only newly opened or closed rows are upserted. The country, centres and months are
    fixed on the first run, and later runs with different values are rejected.
    """
    sorted_centres = {
        measure: list(map(float, values)) for measure, values in sorted(centres.items())
    }
    store.fix_settings(country=country, centres=str(sorted_centres), months=months)
    lines = customer_lines(lines, country)
    merged_dates = [
        date.fromisoformat(day) for day in store.notes.get("merged_dates", [])
    ]
    dates = sorted(set(dates) - set(merged_dates))
    if not dates:
        return
    if merged_dates and dates[0] < merged_dates[-1]:
        raise ValueError(
            f"cannot merge {dates[0]}: the history already runs to {merged_dates[-1]}"
        )

    periods = {
        day: Period(midnight(month_start(day, -months)), midnight(day)) for day in dates
    }
    snapshots = with_segments(rfm_by_period(lines, periods), centres).select(
        "customer_id", col("as_of").alias("valid_from"), "segment"
    )
    if merged_dates:
        current = read(store).filter(col("valid_to").isNull())
        snapshots = snapshots.unionByName(current.drop("valid_to"))
    intervals = _build_segment_intervals(snapshots, dates)
    changed = intervals.filter(
        (col("valid_from") >= dates[0]) | col("valid_to").isNotNull()
    )
    with store.commit(
        merged_dates=[day.isoformat() for day in merged_dates + dates]
    ) as commit:
        commit.upsert("segment_history", changed, ["customer_id", "valid_from"])


def read(store: Store) -> DataFrame:
    """Return the full segment history."""
    return store.read("segment_history")


def _build_segment_intervals(snapshots: DataFrame, dates: Sequence[date]) -> DataFrame:
    """Collapse snapshots into validity intervals, adding `Inactive` for missed scoring dates."""
    customer_window = Window.partitionBy("customer_id").orderBy("valid_from")
    next_date = coalesce(*(when(col("valid_from") < day, day) for day in dates))
    missed_date = when(
        ~lead("valid_from").over(customer_window).eqNullSafe(next_date), next_date
    )
    inactive_row = struct(
        col("missed").alias("valid_from"), lit(INACTIVE).alias("segment")
    )
    return (
        snapshots.withColumn("missed", missed_date)
        .select(
            "customer_id", inline(array(struct("valid_from", "segment"), inactive_row))
        )
        .dropna(subset="valid_from")
        .withColumn("before", lag("segment").over(customer_window))
        .filter(~col("segment").eqNullSafe(col("before")))
        .withColumn("valid_to", lead("valid_from").over(customer_window))
        .select("customer_id", "valid_from", "valid_to", "segment")
    )
