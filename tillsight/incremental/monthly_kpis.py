"""Monthly KPIs that are restated as new and late-arriving lines are merged.

Alongside the KPIs, the store keeps each month's additive `totals` and distinct `buyers`. Batches
are merged into these tables, which avoids rescanning the ledger or unaffected months and keeps
the active customer count exact.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, when

from tillsight.config import HOME_MARKET
from tillsight.incremental.feed import (
    append_by_month,
    filter_new_lines,
    record_seen_ids,
)
from tillsight.operators.filters import filter_dated
from tillsight.plans import kpis
from tillsight.session import checkpoint, run_concurrently
from tillsight.sources.store import Commit, Store
from tillsight.sources.tables import SALE_COLUMNS

_BUYER = ["year_month", "customer_id"]
_RESTATEMENT = ("previous_revenue", "added_lines")


def initialise(store: Store, lines: DataFrame, country: str = HOME_MARKET) -> None:
    """Publish the initial KPIs from the ledger, unless they already exist."""
    store.fix_settings(job="monthly KPI merge", country=country)
    if "totals" in store:
        return
    buyers = checkpoint(_buyer_totals(lines, country))
    totals = kpis.monthly_totals(buyers).withColumns(
        {"previous_revenue": col("revenue"), "added_lines": lit(0).cast("bigint")}
    )
    with store.commit() as commit:
        append_by_month(commit, "buyers", buyers.select(_BUYER).dropna())
        kpis_df = kpis.kpis_from_totals(commit.replace("totals", totals), _RESTATEMENT)
        commit.upsert("monthly_kpis", kpis_df, ["year_month"])


def merge(store: Store, batch: DataFrame) -> None:
    """Restate the KPIs of months with new lines, along with any dependent growth rates."""
    lines = filter_new_lines(
        filter_dated(batch).select("line_id", *SALE_COLUMNS), store
    )
    if lines.isEmpty():
        return
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            [lambda: add_lines(commit, lines), lambda: record_seen_ids(commit, lines)],
        )
        kpis_df = kpis.kpis_from_totals(commit.read("totals"), _RESTATEMENT)
        commit.upsert("monthly_kpis", kpis_df.subtract(read(store)), ["year_month"])


def add_lines(commit: Commit, lines: DataFrame) -> None:
    """Merge lines into `totals` and `buyers`. Lines must have a timestamp and `year_month`."""
    buyers = _buyer_totals(lines, commit.notes["country"])
    if "buyers" in commit.tables:
        months = [month for (month,) in lines.select("year_month").distinct().collect()]
        existing_buyers = commit.read("buyers").filter(col("year_month").isin(months))
        buyers = buyers.join(
            existing_buyers.withColumn("known", lit(True)), _BUYER, "left"
        )
        # Null out IDs already seen that month to add their amounts without double-counting buyers.
        new_buyer_id = when(col("known").isNull(), col("customer_id"))
        buyers = buyers.withColumn("customer_id", new_buyer_id)
    buyers = checkpoint(buyers)

    totals = kpis.monthly_totals(buyers).withColumn("added_lines", col("lines"))
    if "totals" in commit.tables:
        totals = commit.read("totals").unionByName(totals, allowMissingColumns=True)
    totals = totals.groupBy("year_month").agg(
        *kpis.sum_columns(totals.drop("year_month").columns)
    )
    writes = [
        lambda: commit.replace("totals", totals),
        lambda: append_by_month(commit, "buyers", buyers.select(_BUYER).dropna()),
    ]
    run_concurrently(lines.sparkSession, writes)


def read(store: Store) -> DataFrame:
    """Return the current KPIs, with `added_lines` and `previous_revenue` (as first published)."""
    return store.read("monthly_kpis")


def _buyer_totals(lines: DataFrame, country: str) -> DataFrame:
    contributions = kpis.line_contributions(lines, country)
    return contributions.groupBy(_BUYER).agg(*kpis.sum_columns(kpis.ADDITIVE_TOTALS))
