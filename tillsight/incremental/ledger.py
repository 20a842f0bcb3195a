"""A month-partitioned ledger with exactly-once appends from the point-of-sale feed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from tillsight.functions.dates import partition_month
from tillsight.incremental.feed import append_by_month, filter_new_lines
from tillsight.sources.store import Store
from tillsight.sources.tables import LINE_COLUMNS


def initialise(store: Store, lines: DataFrame) -> None:
    """Create the ledger from historical lines with a null `line_id`, unless it already exists."""
    if "ledger" in store:
        return
    rows = lines.select(
        lit(None).cast("bigint").alias("line_id"), *LINE_COLUMNS, partition_month()
    )
    with store.commit() as commit:
        append_by_month(commit, "ledger", rows)


def merge(store: Store, batch: DataFrame) -> None:
    """Append a batch's unprocessed lines without rewriting existing files."""
    lines = filter_new_lines(
        batch.select("line_id", *LINE_COLUMNS), store, seen="ledger"
    )
    if not lines.isEmpty():
        with store.commit() as commit:
            append_by_month(commit, "ledger", lines)


def read(store: Store) -> DataFrame:
    """Return all ledger lines, including `line_id` and `year_month`."""
    return store.read("ledger")
