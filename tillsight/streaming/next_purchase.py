"""The next-purchase task on the till feed: actual outcomes, and refreshed predictions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    col,
    collect_list,
    flatten,
    lit,
    sort_array,
)

from tillsight.config import (
    FEED_CALENDAR,
    HOME_MARKET,
    WAIT_CLASSES,
    Period,
    WaitClasses,
)
from tillsight.jobs.models import load_or_train
from tillsight.operators.filters import customer_lines, filter_dated, filter_by_period
from tillsight.operators.joins import lookup_join
from tillsight.plans import cadence, next_purchase
from tillsight.plans.customers import (
    merge_totals,
    customer_totals,
    get_latest_purchase_ts,
    recency_at,
)
from tillsight.plans.prediction import CustomerModel, Task
from tillsight.sources.store import Commit, Store
from tillsight.sources.tables import PURCHASE_COLUMNS
from tillsight.streaming.job import StreamJob, create_deduplicated_job

_KEY_COLUMNS = ["customer_id"]


def outcomes_job(
    feed: DataFrame,
    store: Store,
    ledger: DataFrame,
    country: str = HOME_MARKET,
    classes: WaitClasses = WAIT_CLASSES,
) -> StreamJob:
    """Create a job that upserts each ledger customer's next purchase into `outcomes`.

    The next purchase is the first one after the customer's last purchase in the ledger. A stored
    outcome is corrected when an earlier purchase arrives late. Duplicates cannot change the
    minimum timestamp, so the stream needs no deduplication state.
    """
    store.fix_settings(job="outcome stream", country=country, classes=str(classes))
    if "outcomes" not in store:
        pending_outcomes = customer_totals(
            filter_dated(customer_lines(ledger, country))
        ).select(
            "customer_id", "last_ts", lit(None).cast("timestamp_ntz").alias("next_ts")
        )
        with store.commit() as init_commit:
            init_commit.upsert(
                "outcomes",
                next_purchase.with_next_purchase_label(pending_outcomes, classes),
                _KEY_COLUMNS,
            )

    def process_batch(commit: Commit, purchases: DataFrame) -> None:
        stored_outcomes = store.read(
            "outcomes", only=purchases.select(_KEY_COLUMNS).distinct()
        )
        stored_outcomes = stored_outcomes.select("customer_id", "last_ts", "next_ts")
        invoice_ts = col("invoice_ts")
        next_ts = col("next_ts")
        updated_outcomes = (
            lookup_join(purchases, stored_outcomes, _KEY_COLUMNS)
            .filter(
                (invoice_ts > col("last_ts"))
                & (next_ts.isNull() | (invoice_ts < next_ts))
            )
            .groupBy("customer_id", "last_ts")
            .agg(F.min(invoice_ts).alias("next_ts"))
        )
        commit.upsert(
            "outcomes",
            next_purchase.with_next_purchase_label(updated_outcomes, classes),
            _KEY_COLUMNS,
        )

    purchases = filter_dated(customer_lines(feed, country)).select(
        "customer_id", "invoice_ts"
    )
    return StreamJob(store, purchases, "append", process_batch, stateful=False)


def scoring_job(
    feed: DataFrame,
    store: Store,
    ledger: DataFrame,
    model_folder: str,
    country: str = HOME_MARKET,
    period: Period = FEED_CALENDAR.latest_half_year,
    task: Task = next_purchase.TASK,
) -> StreamJob:
    """Create a job that incrementally updates `predictions` using the saved model.

    The result matches batch scoring on all lines received so far for `period`. The `histories`
    table is initialised from the ledger and updated from the feed. If `model_folder` contains no
    model, one is trained on the ledger.
    """
    store.fix_settings(job="scoring stream", country=country, period=str(period))
    ledger = customer_lines(ledger, country)
    model = load_or_train(ledger, task, model_folder)
    (model_path,) = Store(store.spark, model_folder).paths("trees")
    if store.notes.get("scored_by") != model_path:
        with store.commit(scored_by=model_path) as init_commit:
            if "histories" not in store:
                _write_histories(
                    init_commit,
                    cadence.purchase_histories(filter_by_period(ledger, period)),
                )
            _write_predictions(init_commit, init_commit.read("histories"), model)

    def process_batch(commit: Commit, lines: DataFrame) -> None:
        batch_histories = cadence.purchase_histories(lines)
        stored_histories = store.read("histories", only=batch_histories).drop(
            "changed_in"
        )
        purchase_days = sort_array(array_distinct(flatten(collect_list("days")))).alias(
            "days"
        )
        merged_histories = (
            stored_histories.unionByName(batch_histories)
            .groupBy(_KEY_COLUMNS)
            .agg(*merge_totals(), purchase_days)
        )
        previous_recency = recency_at(commit.notes["latest_ts"])
        _write_histories(commit, merged_histories)

        # Customers with no purchases in this batch also need rescoring if their recency changed.
        recency_changed = previous_recency != recency_at(commit.notes["latest_ts"])
        histories_to_score = commit.read("histories").filter(
            (col("changed_in") == commit.version) | recency_changed
        )
        _write_predictions(commit, histories_to_score, model)

    sales = filter_by_period(customer_lines(feed, country), period).select(
        "line_id", *PURCHASE_COLUMNS
    )
    return create_deduplicated_job(store, sales, process_batch)


def _write_histories(commit: Commit, updates: DataFrame) -> None:
    updates = updates.withColumn("changed_in", lit(commit.version))
    updates = commit.upsert("histories", updates, _KEY_COLUMNS)
    timestamps = filter(
        None, [commit.notes.get("latest_ts"), get_latest_purchase_ts(updates)]
    )
    commit.notes["latest_ts"] = max(timestamps, default=None)


def _write_predictions(
    commit: Commit, histories: DataFrame, model: CustomerModel
) -> None:
    features = cadence.filter_repeat_buyers(
        cadence.with_cadence(histories.drop("changed_in"))
    )
    features = features.withColumn("recency", recency_at(commit.notes["latest_ts"]))
    commit.upsert("predictions", model.score(features), _KEY_COLUMNS)
