"""Streaming jobs that maintain customer tables from the out-of-order point-of-sale feed.

Each batch writes only the customers it changes, and customers never expire. Totals accumulate in
the stored table. Purchase days, which duplicate lines cannot affect, are kept in the state store.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    coalesce,
    col,
    get,
    greatest,
    inline,
    lit,
    struct,
    transform,
)

from tillsight.config import (
    HOME_MARKET,
    MEASURES,
    QUARTERLY_CENTRES,
    WAIT_CLASSES,
    Centres,
)
from tillsight.functions.dates import calendar_days, invoice_day
from tillsight.incremental import histograms
from tillsight.operators.filters import customer_lines, filter_dated
from tillsight.plans import cadence, segments
from tillsight.plans.customers import (
    TOTAL_COLUMNS,
    merge_totals,
    customer_totals,
    with_recency,
)
from tillsight.sources.store import Commit, Store
from tillsight.sources.tables import PURCHASE_COLUMNS
from tillsight.streaming.job import StreamJob, create_deduplicated_job

_KEY_COLUMNS = ["customer_id"]


def customer_rfm_job(
    feed: DataFrame, store: Store, country: str = HOME_MARKET
) -> StreamJob:
    """Build a job that maintains the totals in `customers`; `read_customer_rfm` adds recency."""
    store.fix_settings(job="customer stream", country=country)
    return create_deduplicated_job(
        store, _select_purchases(feed, country), _update_customer_totals
    )


def read_customer_rfm(store: Store) -> DataFrame:
    """Read stored customers and compute recency, which any new purchase can change for everyone."""
    return with_recency(store.read("customers")).select(
        "customer_id", "last_ts", *MEASURES
    )


def purchase_cadence_job(
    feed: DataFrame, store: Store, country: str = HOME_MARKET
) -> StreamJob:
    """Build a job that maintains repeat buyers' `cadence`. Late data may split a purchase gap."""
    store.fix_settings(job="cadence stream", country=country)

    def apply_batch(commit: Commit, updates: DataFrame) -> None:
        commit.upsert(
            "cadence",
            cadence.filter_repeat_buyers(cadence.with_cadence(updates)),
            _KEY_COLUMNS,
        )

    return StreamJob(
        store, _aggregate_purchase_days(feed, country), "update", apply_batch
    )


def lapse_alerts_job(
    feed: DataFrame,
    store: Store,
    country: str = HOME_MARKET,
    patience: int = WAIT_CLASSES.late,
) -> StreamJob:
    """Build a job that maintains `alerts` for every inactive period longer than `patience` days.

    The as-of date is the latest purchase day seen. Each batch rewrites the alerts of customers with
    new purchases, which may close or retract alerts, and of customers who have newly lapsed.
    """
    store.fix_settings(job="alert stream", country=country, patience=patience)

    def is_lapsed(start: Column | str, end: Column) -> Column:
        return calendar_days(start, end) > patience

    def apply_batch(commit: Commit, updates: DataFrame) -> None:
        tracking_columns = {
            "last_day": array_max("days"),
            "changed_in": lit(commit.version),
        }
        updates = commit.upsert(
            "purchase_days", updates.withColumns(tracking_columns), _KEY_COLUMNS
        )
        previous_as_of = _as_of_date(commit.notes)
        latest_day = greatest(F.max("last_day"), previous_as_of).cast("string")
        commit.notes["today"] = updates.agg(latest_day).first()[0]
        as_of = _as_of_date(commit.notes)

        newly_lapsed = is_lapsed("last_day", as_of) & ~is_lapsed(
            "last_day", previous_as_of
        )
        affected = commit.read("purchase_days").filter(
            (col("changed_in") == commit.version) | newly_lapsed
        )
        alerts = F.filter(
            _purchase_gaps(col("days")),
            lambda gap: is_lapsed(gap.last_day, coalesce(gap.returned_day, as_of)),
        )
        commit.upsert(
            "alerts",
            affected.select("customer_id", alerts.alias("alerts")),
            _KEY_COLUMNS,
        )

    return StreamJob(
        store, _aggregate_purchase_days(feed, country), "update", apply_batch
    )


def read_lapse_alerts(store: Store) -> DataFrame:
    """Return one row per alert: `last_day`, `returned_day` (null while open) and `silent_days`."""
    alerts = store.read("alerts").select("customer_id", inline("alerts"))
    end = coalesce("returned_day", _as_of_date(store.notes))
    return alerts.withColumn("silent_days", calendar_days("last_day", end))


def adaptive_segments_job(
    feed: DataFrame,
    store: Store,
    country: str = HOME_MARKET,
    start: Centres = QUARTERLY_CENTRES,
) -> StreamJob:
    """Build a job that maintains `customers` and cluster `centres`; `read_segments` combines them.

    Each batch updates the stored `histograms` for its own customers only, then runs Lloyd's
    algorithm on them to convergence, warm-started from the previous centres. Cluster IDs stay
    stable and the centres drift gradually, as recorded in `centre_history`.
    """
    store.fix_settings(job="segment stream", country=country)

    def apply_batch(commit: Commit, lines: DataFrame) -> None:
        updates = _update_customer_totals(commit, lines)
        counts = histograms.build_histograms(updates)
        centres = start
        if "customers" in store:
            previous_counts = histograms.build_histograms(
                store.read("customers", only=updates)
            )
            counts = histograms.update_histograms(
                store.read("histograms"), previous_counts, counts
            )
            centres = segments.centres_from_table(store.read("centres"))
        new_centres = histograms.refit(commit.replace("histograms", counts), centres)
        centres_df = segments.centres_to_table(
            store.spark, segments.sort_centres_for_scoring(new_centres)
        )
        commit.replace("centres", centres_df)
        commit.append(
            "centre_history", centres_df.withColumn("step", lit(commit.version))
        )

    return create_deduplicated_job(store, _select_purchases(feed, country), apply_batch)


def read_segments(store: Store) -> DataFrame:
    """Read stored customers with at least one dated line, segmented by the latest centres."""
    customers = with_recency(store.read("customers").filter(col("frequency") > 0))
    centres = segments.centres_from_table(store.read("centres"))
    return segments.with_segments(customers.select("customer_id", *MEASURES), centres)


def _select_purchases(feed: DataFrame, country: str) -> DataFrame:
    return customer_lines(feed, country).select("line_id", *PURCHASE_COLUMNS)


def _update_customer_totals(commit: Commit, lines: DataFrame) -> DataFrame:
    """Merge new lines into the totals in `customers` and return the upserted rows."""
    totals = customer_totals(lines).select("customer_id", *TOTAL_COLUMNS)
    if "customers" in commit.tables:
        previous_totals = commit.read("customers", only=totals)
        totals = (
            previous_totals.unionByName(totals)
            .groupBy(_KEY_COLUMNS)
            .agg(*merge_totals())
        )
    return commit.upsert("customers", totals, _KEY_COLUMNS)


def _aggregate_purchase_days(feed: DataFrame, country: str) -> DataFrame:
    """Collect purchase days per customer. Duplicates add no days, so no deduplication is needed."""
    by_customer = filter_dated(customer_lines(feed, country)).groupBy(_KEY_COLUMNS)
    return by_customer.agg(cadence.collect_purchase_days(invoice_day()))


def _purchase_gaps(days: Column) -> Column:
    """Pair each purchase day (`last_day`) with the next one (`returned_day`, null if none)."""

    def build_gap(day: Column, index: Column) -> Column:
        return struct(day.alias("last_day"), get(days, index + 1).alias("returned_day"))

    return transform(days, build_gap)


def _as_of_date(notes: dict) -> Column:
    return lit(notes.get("today")).cast("date")
