"""A customer table that is updated incrementally without rescanning the ledger.

The table stores mergeable aggregates. Any new purchase can change every customer's recency, so
recency is computed on read and a merge only upserts customers with new lines.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, lit, when

from tillsight.config import HOME_MARKET, MEASURES
from tillsight.incremental.feed import filter_new_lines, record_seen_ids
from tillsight.operators.filters import customer_lines
from tillsight.plans.customers import (
    TOTAL_COLUMNS,
    merge_totals,
    customer_totals,
    with_recency,
)
from tillsight.session import run_concurrently
from tillsight.sources.store import Store
from tillsight.sources.tables import PURCHASE_COLUMNS

_KEY = ["customer_id"]


def initialise(store: Store, lines: DataFrame, country: str = HOME_MARKET) -> None:
    """Build the customer table for one country from the ledger, unless it already exists."""
    store.fix_settings(job="customer merge", country=country)
    if "customers" in store:
        return
    totals = _aggregate_totals(customer_lines(lines, country), from_feed=False)
    with store.commit() as commit:
        commit.upsert("customers", totals, _KEY)


def merge(store: Store, batch: DataFrame) -> None:
    """Merge a batch's unprocessed lines into the customer totals."""
    purchases = customer_lines(batch, store.notes["country"]).select(
        "line_id", *PURCHASE_COLUMNS
    )
    lines = filter_new_lines(purchases, store)
    if lines.isEmpty():
        return
    batch_totals = _aggregate_totals(lines, from_feed=True)
    existing = store.read("customers", only=batch_totals)
    source_flags = [bool_or(flag).alias(flag) for flag in ("in_ledger", "in_feed")]
    merged = (
        existing.unionByName(batch_totals)
        .groupBy(_KEY)
        .agg(*merge_totals(), *source_flags)
    )
    with store.commit() as commit:
        run_concurrently(
            store.spark,
            [
                lambda: commit.upsert("customers", merged, _KEY),
                lambda: record_seen_ids(commit, lines),
            ],
        )


def read(store: Store) -> DataFrame:
    """Return each customer's RFM measures and merge `status`: inserted, updated or unchanged."""
    status = when(~col("in_feed"), "unchanged").when(col("in_ledger"), "updated")
    return with_recency(store.read("customers")).select(
        "customer_id",
        "last_ts",
        *MEASURES,
        status.otherwise("inserted").alias("status"),
    )


def _aggregate_totals(lines: DataFrame, from_feed: bool) -> DataFrame:
    totals = customer_totals(lines).select("customer_id", *TOTAL_COLUMNS)
    return totals.withColumns(
        {"in_ledger": lit(not from_feed), "in_feed": lit(from_feed)}
    )
