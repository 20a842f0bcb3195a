"""Streaming ingestion of delivered CSV exports.

Records use the same layout as the batch load, and the `files` table tracks the latest delivery
for each file name. A resent file's records replace those of the previous version in one commit,
which rewrites only the affected folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lit, when

from tillsight.functions.money import line_revenue, coalesce_zero
from tillsight.jobs.load import ACCEPTED, RECORD_PARTITIONS, build_records_table
from tillsight.sources.exports import DeliveredExports
from tillsight.sources.store import Commit, Store
from tillsight.streaming.job import StreamJob


def csv_intake_job(deliveries: DataFrame, store: Store) -> StreamJob:
    """Build a job that loads each delivery whose `file_id` exceeds all others seen for its name."""
    store.fix_settings(job="CSV intake stream")

    def apply_batch(commit: Commit, batch: DataFrame) -> None:
        latest = batch.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
        if "files" in store:
            loaded = store.read("files", only=latest).withColumnRenamed(
                "file_id", "loaded_id"
            )
            is_newer = coalesce(col("file_id") > col("loaded_id"), lit(True))
            latest = (
                latest.join(loaded, "file_name", "left")
                .filter(is_newer)
                .drop("loaded_id")
            )
        latest = commit.upsert("files", latest, ["file_name"])
        if "files" in store:
            superseded_ids = store.read("files", only=latest).select("file_id")
            if not superseded_ids.isEmpty():
                commit.remove("records", superseded_ids)
        lines = DeliveredExports(batch).text_of(latest)
        commit.append("records", build_records_table(lines), RECORD_PARTITIONS)

    return StreamJob(store, deliveries, "append", apply_batch, stateful=False)


def file_summary(store: Store) -> DataFrame:
    """Return the `file_id`, `accepted` and `rejected` counts, and `revenue` for each file name."""
    is_accepted = col("outcome") == ACCEPTED
    counts = store.read("records").groupBy("file_id")
    counts = counts.agg(
        count_if(is_accepted).alias("accepted"),
        count_if(~is_accepted).alias("rejected"),
        F.sum(when(is_accepted, line_revenue())).alias("revenue"),
    )
    summary = (
        store.read("files")
        .join(counts, "file_id", "left")
        .fillna(0, ["accepted", "rejected"])
    )
    revenue = coalesce_zero("revenue").alias("revenue")
    return summary.select("file_name", "file_id", "accepted", "rejected", revenue)
