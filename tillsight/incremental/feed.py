"""Deduplicate the at-least-once point-of-sale feed so each line is processed exactly once."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list

from tillsight.functions.dates import partition_month
from tillsight.session import checkpoint
from tillsight.sources.store import Commit, Store

SEEN_IDS_TABLE = "line_ids"


def deduplicate_lines(feed: DataFrame, compared: Sequence[str] = ()) -> DataFrame:
    """Deduplicate by `line_id`. Redelivered rows are identical, so any one can be kept.

    Adding the `compared` columns to the key therefore does not change the result. It enables
    predicate pushdown on them and avoids the sort Spark uses to aggregate non-key string columns.
    """
    return feed.dropDuplicates(["line_id", *compared])


def filter_new_lines(
    batch: DataFrame, store: Store, seen: str = SEEN_IDS_TABLE
) -> DataFrame:
    """Return deduplicated lines whose `line_id` is not in the `seen` table, adding `year_month`.

    A duplicate has the same month as its original, so the lookup is pruned to the batch's month
    partitions and `line_id` range.
    """
    lines = deduplicate_lines(batch)
    if seen in store:
        id_bounds = F.min("line_id").alias("lowest"), F.max("line_id").alias("highest")
        by_month = batch.groupBy(partition_month()).agg(*id_bounds)
        batch_stats = by_month.agg(
            collect_list("year_month"), F.min("lowest"), F.max("highest")
        )
        months, min_id, max_id = batch_stats.first()
        scan_filter = col("year_month").isin(months) & col("line_id").between(
            min_id, max_id
        )
        lines = lines.join(store.read(seen).filter(scan_filter), "line_id", "left_anti")
    return checkpoint(lines.select("*", partition_month()))


def append_by_month(commit: Commit, table_name: str, df: DataFrame) -> None:
    """Append to a month-partitioned table, rebalancing to limit small files and task skew."""
    commit.append(table_name, df.hint("rebalance", "year_month"), ["year_month"])


def record_seen_ids(commit: Commit, lines: DataFrame) -> None:
    """Record processed line IDs in the same commit as the aggregates they updated."""
    append_by_month(commit, SEEN_IDS_TABLE, lines.select("line_id", "year_month"))
    commit.compact_when_due(SEEN_IDS_TABLE)
