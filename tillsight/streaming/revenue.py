"""Streaming revenue aggregations over the point-of-sale feed.

Lines are deduplicated by `line_id`, regardless of how late they arrive.
"""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillsight.config import CALENDAR, HOME_MARKET, QUARTERLY_CENTRES, Centres, Period
from tillsight.functions.dates import invoice_day
from tillsight.functions.money import line_revenue, net_sum
from tillsight.functions.scoring import ANONYMOUS, UNSCORED
from tillsight.incremental.monthly_kpis import add_lines
from tillsight.operators.filters import (
    customer_lines,
    filter_dated,
    filter_by_period,
    filter_by_country,
)
from tillsight.plans import kpis
from tillsight.plans.customers import customer_totals, rfm_values
from tillsight.plans.segments import with_segments
from tillsight.sources.store import Commit, Store
from tillsight.sources.tables import PURCHASE_COLUMNS, SALE_COLUMNS
from tillsight.streaming.job import StreamJob, create_deduplicated_job


def monthly_kpis_job(
    feed: DataFrame, store: Store, country: str = HOME_MARKET
) -> StreamJob:
    """Create a job that updates `monthly_kpis` from each month's stored totals and customers."""
    store.fix_settings(job="monthly KPI stream", country=country)

    def process_batch(commit: Commit, lines: DataFrame) -> None:
        add_lines(commit, lines)
        commit.replace("monthly_kpis", kpis.kpis_from_totals(commit.read("totals")))

    return create_deduplicated_job(
        store, filter_dated(feed).select("line_id", *SALE_COLUMNS), process_batch
    )


def daily_revenue_job(
    feed: DataFrame, store: Store, late_after: timedelta = timedelta(hours=48)
) -> StreamJob:
    """Create a job that incrementally updates `daily_revenue`.

    Late lines are aggregated separately so that on-time totals stay stable. Lateness is based on
    `sent_at` rather than arrival time, so a replay produces the same totals. Late lines and lines
    with a null `invoice_ts` are also appended to `late_and_undated_lines`.
    """
    store.fix_settings(job="daily revenue stream", late_after=str(late_after))
    is_late = col("sent_at") - col("invoice_ts") > lit(late_after)

    def process_batch(commit: Commit, lines: DataFrame) -> None:
        batch_totals = filter_dated(lines).groupBy(invoice_day())
        batch_totals = batch_totals.agg(
            count_if(~is_late).alias("lines"),
            net_sum(when(~is_late, line_revenue())).alias("revenue"),
            count_if(is_late).alias("late_lines"),
            net_sum(when(is_late, line_revenue())).alias("late_revenue"),
        )
        _increment_totals(commit, "daily_revenue", batch_totals, ["invoice_day"])
        late_and_undated_lines = lines.filter(
            is_late | col("invoice_ts").isNull()
        ).drop("year_month")
        commit.append("late_and_undated_lines", late_and_undated_lines)

    return create_deduplicated_job(store, feed, process_batch)


def segment_revenue_job(
    feed: DataFrame,
    store: Store,
    ledger: DataFrame,
    country: str = HOME_MARKET,
    scored_on: Period = CALENDAR.latest_quarter,
    centres: Centres = QUARTERLY_CENTRES,
) -> StreamJob:
    """Create a job that incrementally updates `segment_revenue` for one country.

    Line counts and revenue are aggregated by day and customer segment. The `segments` table is
    computed once from ledger lines in `scored_on` and is never updated from the feed. Customers
    missing from it are labelled `Unscored`, and lines with no customer ID `Anonymous`.
    """
    store.fix_settings(
        job="segment revenue stream", country=country, scored_on=str(scored_on)
    )
    if "segments" not in store:
        customer_rfm = rfm_values(
            filter_by_period(customer_lines(ledger, country), scored_on)
        )
        segments = with_segments(customer_rfm, centres).select("customer_id", "segment")
        with store.commit() as init_commit:
            init_commit.replace("segments", segments)

    def process_batch(commit: Commit, lines: DataFrame) -> None:
        # Pre-aggregate by customer and day so that high-volume customers do not skew the join.
        daily_customer_totals = customer_totals(lines, [invoice_day()])
        segmented_totals = daily_customer_totals.join(
            store.read("segments"), "customer_id", "left"
        )
        fallback_segment = when(col("customer_id").isNull(), ANONYMOUS).otherwise(
            UNSCORED
        )
        batch_totals = segmented_totals.select(
            "invoice_day",
            coalesce("segment", fallback_segment).alias("segment"),
            col("frequency").alias("lines"),
            "revenue",
        )
        _increment_totals(
            commit, "segment_revenue", batch_totals, ["invoice_day", "segment"]
        )

    sales = filter_dated(filter_by_country(feed, country)).select(
        "line_id", *PURCHASE_COLUMNS
    )
    return create_deduplicated_job(store, sales, process_batch)


def _increment_totals(
    commit: Commit, table_name: str, batch_totals: DataFrame, keys: Sequence[str]
) -> None:
    """Add `batch_totals` to an aggregate table, summing by `keys`.

    Overwrites the whole table, which is expected to have only a few rows per calendar day.
    """
    combined_totals = (
        batch_totals.unionByName(commit.read(table_name))
        if table_name in commit.tables
        else batch_totals
    )
    commit.replace(
        table_name,
        combined_totals.groupBy(*keys).agg(
            *kpis.sum_columns(batch_totals.drop(*keys).columns)
        ),
    )
