"""Write a stream to a `Store` with exactly-once semantics.

On restart, Spark replays the last unfinished micro-batch. The batch ID is committed atomically
with the tables it changed, so an already committed batch is detected and skipped.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping
from dataclasses import dataclass
from threading import Lock

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from tillsight.incremental.feed import filter_new_lines, record_seen_ids
from tillsight.session import run_concurrently, overridden
from tillsight.sources import files
from tillsight.sources.store import Commit, Store

# Lines can arrive arbitrarily late, so customer state never expires. RocksDB keeps it off-heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_START_LOCK = Lock()


@dataclass(frozen=True)
class StreamJob:
    """A stream of `updates` and an `apply` callback that writes each micro-batch to a `store`.

    A stream is `stateful` if it aggregates. Each of its batches is then computed once and cached
    while it is applied. Stateless batches are reread from their source files on each use.
    """

    store: Store
    updates: DataFrame
    output_mode: str
    apply: Callable[[Commit, DataFrame], object]
    stateful: bool = True

    def start(
        self, settings: Mapping[str, str] | None = None, **trigger
    ) -> StreamingQuery:
        """Start or resume the stream, with a trigger such as `processingTime="1 minute"`.

        Any Spark `settings` apply to this stream only.
        """
        spark = self.updates.sparkSession
        checkpoint_path = f"{self.store.folder}/_stream"
        if "batch_id" in self.store.notes and not files.list_names(
            spark, checkpoint_path
        ):
            raise RuntimeError(
                f"{checkpoint_path} is missing, so lines would be counted a second time"
            )
        writer = self.updates.writeStream.outputMode(self.output_mode)
        writer = writer.option("checkpointLocation", checkpoint_path).foreachBatch(
            self._write_batch
        )
        if trigger:
            writer = writer.trigger(**trigger)

        # A stream copies the session's settings on start. User settings override our defaults.
        with _START_LOCK:
            defaults = {
                k: v
                for k, v in _STATE_SETTINGS.items()
                if spark.conf.get(k, None) is None
            }
            with overridden(spark, {**defaults, **(settings or {})}):
                return writer.start()

    def catch_up(self, settings: Mapping[str, str] | None = None) -> Store:
        """Process all available data in micro-batches, then stop."""
        self.start(settings, availableNow=True).awaitTermination()
        return self.store

    def _write_batch(self, batch: DataFrame, batch_id: int) -> None:
        try:
            # Even a skipped batch must be fully materialised, or Spark would not save its state.
            has_rows = (
                batch.persist().count() > 0 if self.stateful else not batch.isEmpty()
            )
            # The first batch is applied even if it is empty, so that the tables exist.
            if (has_rows or batch_id == 0) and batch_id > self.store.notes.get(
                "batch_id", -1
            ):
                with self.store.commit(batch_id=batch_id) as commit:
                    self.apply(commit, batch)
                    for name in commit.tables:
                        commit.compact_when_due(name)
        finally:
            batch.unpersist()


def create_deduplicated_job(
    store: Store, feed: DataFrame, apply_batch: Callable[[Commit, DataFrame], object]
) -> StreamJob:
    """Build a job that deduplicates the feed by `line_id`, however often or late duplicates arrive.

    Seen IDs are committed with the tables they changed. Unlike Spark's streaming deduplication,
    this drops duplicates before the shuffle, so a till repeatedly resending a line causes no skew.
    """

    def apply_new_lines(commit: Commit, batch: DataFrame) -> None:
        lines = filter_new_lines(batch, store)
        run_concurrently(
            store.spark,
            [
                lambda: apply_batch(commit, lines),
                lambda: record_seen_ids(commit, lines),
            ],
        )

    return StreamJob(store, feed, "append", apply_new_lines, stateful=False)
