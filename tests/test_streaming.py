"""Tests for streaming jobs: stored state between micro-batches and recovery after failures."""

import os
from dataclasses import replace
from datetime import date, datetime

import pytest
from pyspark.errors import StreamingQueryException

from tests import shop
from tests.checks import assert_same_rows, parquet_file_mtimes, sorted_tuples
from tests.shop import make_line, make_message
from tillsight.config import FEED_CALENDAR
from tillsight.incremental.feed import deduplicate_lines
from tillsight.jobs.load import accepted_lines, quarantined_records
from tillsight.jobs.models import current_scores, train_model
from tillsight.operators.filters import customer_lines
from tillsight.plans.next_purchase import TASK
from tillsight.session import overridden
from tillsight.sources import files
from tillsight.sources.replay import read_as_stream, replay_settings, read_inbox_stream
from tillsight.sources.store import Store
from tillsight.sources.tables import (
    DELIVERY_SCHEMA,
    FEED_SCHEMA,
    read_feed,
    read_ledger,
)
from tillsight.streaming import customers, intake, next_purchase, revenue
from tillsight.streaming.job import create_deduplicated_job


class FileStreamHarness:
    """Writes one file per micro-batch and recreates the job on each run to simulate a restart."""

    def __init__(self, spark, folder, job, *job_args):
        self.spark = spark
        self.folder = folder
        self.job = job
        self.arguments = job_args
        is_intake = job is intake.csv_intake_job
        self.schemas = (
            (shop.DELIVERIES, DELIVERY_SCHEMA)
            if is_intake
            else (shop.FEED, FEED_SCHEMA)
        )
        self.delivered = 0

    def run(self, *batches: list[dict]) -> Store:
        inbox = self.folder / "in"
        for rows in batches:
            self.delivered += 1
            shop.write_table(inbox / f"{self.delivered}.parquet", rows, self.schemas[0])
        stream_df = read_inbox_stream(
            self.spark, str(inbox), self.schemas[1], files_per_batch=1
        )
        return self.job(
            stream_df, Store(self.spark, self.folder / "out"), *self.arguments
        ).catch_up()


@pytest.mark.parametrize(
    ("query", "job", "read"),
    [
        ("stream_csv_intake", intake.csv_intake_job, intake.file_summary),
        ("stream_monthly_kpis", revenue.monthly_kpis_job, "monthly_kpis"),
        ("stream_daily_revenue", revenue.daily_revenue_job, "daily_revenue"),
        ("stream_segment_revenue", revenue.segment_revenue_job, "segment_revenue"),
        (
            "stream_customer_rfm",
            customers.customer_rfm_job,
            customers.read_customer_rfm,
        ),
        ("stream_purchase_cadence", customers.purchase_cadence_job, "cadence"),
        (
            "stream_lapse_alerts",
            customers.lapse_alerts_job,
            customers.read_lapse_alerts,
        ),
        ("stream_next_purchase_outcomes", next_purchase.outcomes_job, "outcomes"),
    ],
)
def test_processes_lines_exactly_once_despite_failures_before_and_after_commit(
    spark, result, shop_folder, tmp_path, monkeypatch, query, job, read
):
    # Make the third commit also trigger compaction of the appended tables.
    monkeypatch.setattr("tillsight.sources.store.COMMITS_PER_MERGE", 3)
    needs_ledger = job in (revenue.segment_revenue_job, next_purchase.outcomes_job)
    harness = FileStreamHarness(
        spark, tmp_path, job, *[read_ledger(spark, shop_folder)] * needs_ledger
    )
    table = "invoice_files" if job is intake.csv_intake_job else "invoice_feed"
    rows = shop.read_table(shop_folder, table)
    original_create_text = files.create_text

    def fail_before_commit(*_):
        raise InterruptedError

    def fail_after_commit(*args):
        original_create_text(*args)
        raise InterruptedError

    harness.run(rows[2::3])
    for failing_write, batches in (
        (fail_before_commit, [rows[1::3]]),
        (fail_after_commit, []),
    ):
        with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
            patch.setattr(files, "create_text", failing_write)
            harness.run(*batches)
    store = harness.run(rows[::3] + rows[1:50:3])
    stored_df = read(store) if callable(read) else store.read(read)
    assert_same_rows(stored_df, result(query, shop_folder))


def collect_micro_batches(stream_df, checkpoint_dir) -> tuple[list[list[int]], list]:
    """Run the stream and return the line IDs in each micro-batch and Spark's progress reports."""
    batches = []

    def collect_line_ids(batch_df, _):
        batches.append([line_id for (line_id,) in sorted_tuples(batch_df, "line_id")])

    writer = stream_df.writeStream.foreachBatch(collect_line_ids).trigger(
        availableNow=True
    )
    query = writer.start(checkpointLocation=str(checkpoint_dir))
    query.awaitTermination()
    return batches, query.recentProgress


@pytest.mark.parametrize("parts", [1, 2, 6])
def test_replay_yields_three_batches_regardless_of_file_count(spark, tmp_path, parts):
    feed = [make_message(line_id, make_line(1, None)) for line_id in range(12)]
    for part in range(parts):
        shop.write_table(
            tmp_path / "feed" / f"{part}.parquet", feed[part::parts], shop.FEED
        )
    batches, _ = collect_micro_batches(
        read_as_stream(spark, str(tmp_path / "feed"), FEED_SCHEMA), tmp_path / "at"
    )
    assert [len(batch) for batch in batches] == [4, 4, 4]
    assert sorted(line_id for batch in batches for line_id in batch) == list(range(12))


def test_small_replay_limits_state_stores_and_preserves_session_config(spark, tmp_path):
    conf_key = "spark.sql.shuffle.partitions"
    path = shop.write_table(
        tmp_path / "feed.parquet", [make_message(1, make_line(1, None))], shop.FEED
    )
    feed_df = read_as_stream(spark, path, FEED_SCHEMA)
    job = customers.purchase_cadence_job(feed_df, Store(spark, tmp_path))
    with overridden(spark, {conf_key: "5000"}):
        job.catch_up(replay_settings(spark, path))
        assert spark.conf.get(conf_key) == "5000"
    state_store_dirs = list(tmp_path.glob("_stream/state/0/[0-9]*"))
    assert len(state_store_dirs) == spark.sparkContext.defaultParallelism


def test_hot_key_duplicates_are_dropped_before_shuffle(spark, tmp_path, monkeypatch):
    skewed_messages = [
        make_message(i % 3 and i, make_line(1, None)) for i in range(30_000)
    ]
    shop.write_table(tmp_path / "feed" / "1.parquet", skewed_messages, shop.FEED)
    dataframe_cls, plans = type(spark.range(1)), []
    original_checkpoint = dataframe_cls.checkpoint

    def capture_plan_and_checkpoint(df):
        plans.append(df._jdf.queryExecution().executedPlan().toString())
        return original_checkpoint(df)

    monkeypatch.setattr(dataframe_cls, "checkpoint", capture_plan_and_checkpoint)
    feed_df = read_inbox_stream(spark, str(tmp_path / "feed"), FEED_SCHEMA)
    job = create_deduplicated_job(
        Store(spark, tmp_path / "out"),
        feed_df,
        lambda commit, df: commit.append("seen", df),
    )
    output_ids = sorted_tuples(job.catch_up().read("seen"), "line_id")
    assert output_ids == sorted({(row["line_id"],) for row in skewed_messages})
    (plan,) = plans
    assert "partial_first" in plan.partition("Exchange")[2] and "Arrow" not in plan


def test_file_with_old_modification_time_is_not_skipped(spark, tmp_path):
    harness = FileStreamHarness(spark, tmp_path, customers.customer_rfm_job)
    harness.run([make_message(1, make_line(1, "2012-01-01"))])
    late_messages = [make_message(2, make_line(1, "2012-01-02"))]
    os.utime(
        shop.write_table(tmp_path / "in" / "old.parquet", late_messages, shop.FEED),
        (1, 1),
    )
    assert sorted_tuples(harness.run().read("customers"), "frequency") == [(2,)]


def test_stream_rejects_store_with_missing_checkpoint(spark, tmp_path):
    with Store(spark, tmp_path / "out").commit(batch_id=7):
        pass
    with pytest.raises(RuntimeError, match="second time"):
        FileStreamHarness(spark, tmp_path, revenue.daily_revenue_job).run(
            [make_message(1, make_line(1, "2012-01-01"))]
        )


def test_stream_cannot_resume_with_different_market_or_job(spark, tmp_path):
    FileStreamHarness(spark, tmp_path, customers.purchase_cadence_job).run(
        [make_message(1, make_line(1, "2012-01-01"))]
    )
    with pytest.raises(ValueError, match="not 'France'"):
        FileStreamHarness(
            spark, tmp_path, customers.purchase_cadence_job, "France"
        ).run()
    with pytest.raises(ValueError, match="job='cadence stream'"):
        FileStreamHarness(spark, tmp_path, customers.lapse_alerts_job).run()


def test_only_newer_delivery_replaces_lines_and_rejects(spark, tmp_path):
    def make_batch(file_id: int) -> list[dict]:
        # Each file ends with a synthetic malformed record.
        text = (
            shop.to_csv_text([make_line(file_id, "2011-03-01")]) + f"broken {file_id}"
        )
        return [shop.make_delivery(file_id, "a.csv", text)]

    harness = FileStreamHarness(spark, tmp_path, intake.csv_intake_job)
    for incoming_id, expected_id in ((2, 2), (3, 3), (1, 3)):
        records_df = harness.run(make_batch(incoming_id)).read("records")
        assert sorted_tuples(accepted_lines(records_df), "customer_id") == [
            (expected_id,)
        ]
        assert sorted_tuples(quarantined_records(records_df)) == [
            (expected_id, "a.csv", f"broken {expected_id}", "bad_shape")
        ]


def test_redelivery_recovers_from_failure_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def make_csv_delivery(file_id: int, file_name: str, *months: str) -> dict:
        sales = [make_line(file_id, f"2011-{month}-01") for month in months]
        return shop.make_delivery(file_id, file_name, shop.to_csv_text(sales))

    def fail_commit(*_):
        raise InterruptedError

    harness = FileStreamHarness(spark, tmp_path, intake.csv_intake_job)
    harness.run(
        [
            make_csv_delivery(1, "a.csv", "03"),
            make_csv_delivery(2, "b.csv", "03", "04"),
        ],
        [make_csv_delivery(3, "c.csv", "03")],
    )
    mtimes_before = parquet_file_mtimes(tmp_path / "out" / "records")
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(files, "create_text", fail_commit)
        harness.run([make_csv_delivery(4, "a.csv", "05")])
    store = harness.run()
    expected = [(2, 201103), (2, 201104), (3, 201103), (4, 201105)]
    assert sorted_tuples(store.read("records"), "file_id", "year_month") == expected
    new_files = (
        parquet_file_mtimes(tmp_path / "out" / "records").keys() - mtimes_before.keys()
    )
    assert {path.parent.name for path in new_files} == {
        "year_month=201103",
        "year_month=201105",
    }

    with store.commit() as commit:
        commit.compact("records")
    updated_store = harness.run([shop.make_delivery(5, "b.csv", "")])
    assert (
        sorted_tuples(updated_store.read("records"), "file_id", "year_month")
        == expected[2:]
    )


def test_lines_are_late_only_when_delay_exceeds_two_days(spark, tmp_path):
    sale = make_line(1, "2012-03-24 12:00")
    sent_times = ["2012-03-26 12:00:00", "2012-03-26 12:00:01", "2012-03-01"]
    batch = [
        *(make_message(n, sale, sent_at) for n, sent_at in enumerate(sent_times)),
        make_message(3, make_line(1, None)),
    ]
    store = FileStreamHarness(spark, tmp_path, revenue.daily_revenue_job).run(
        batch, batch
    )
    assert sorted_tuples(store.read("daily_revenue")) == [
        (date(2012, 3, 24), 2, 20, 1, 10)
    ]
    assert sorted_tuples(store.read("late_and_undated_lines"), "line_id") == [
        (1,),
        (3,),
    ]


def test_lapse_alert_is_raised_on_inactivity_then_closed_then_retracted(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, customers.lapse_alerts_job)
    first_purchase_date = date(2012, 1, 1)
    steps = [
        (make_line(1, "2012-01-01"), []),
        (make_line(2, "2012-02-20"), []),
        (make_line(2, "2012-02-21"), [(1, first_purchase_date, None, 51)]),
        (make_line(2, "2012-02-25"), [(1, first_purchase_date, None, 55)]),
        (make_line(1, "2012-03-01"), [(1, first_purchase_date, date(2012, 3, 1), 60)]),
        (make_line(1, "2012-01-30"), []),
    ]
    for line_id, (sale, expected) in enumerate(steps):
        assert (
            sorted_tuples(
                customers.read_lapse_alerts(harness.run([make_message(line_id, sale)]))
            )
            == expected
        )


def test_out_of_order_purchase_corrects_outcome(spark, tmp_path):
    ledger_df = shop.create_df(spark, [make_line(1, "2011-12-01")])
    harness = FileStreamHarness(spark, tmp_path, next_purchase.outcomes_job, ledger_df)
    steps = [
        ("2011-12-01", (None, 999, 0)),
        ("2012-01-10", (datetime(2012, 1, 10), 40, 1)),
        ("2011-12-05", (datetime(2011, 12, 5), 4, 2)),
    ]
    for line_id, (invoice_ts, expected) in enumerate(steps):
        store = harness.run([make_message(line_id, make_line(1, invoice_ts))])
        assert sorted_tuples(store.read("outcomes")) == [
            (1, datetime(2011, 12, 1), *expected)
        ]


def test_adaptive_centroids_track_revenue_and_reassign_inactive_customers(
    spark, tmp_path
):
    harness = FileStreamHarness(spark, tmp_path, customers.adaptive_segments_job)
    sales = [
        make_message(n, make_line(n, "2012-01-01", 1, price))
        for n, price in enumerate(["100", "350"])
    ]

    store = harness.run(sales)
    clusters = dict(
        sorted_tuples(customers.read_segments(store), "revenue", "revenue_cluster")
    )
    assert clusters == {100: 0, 350: 1}
    high_value_sales = [
        make_message(10 + n, make_line(10 + n, "2012-01-01", 1, "900"))
        for n in range(9)
    ]
    store = harness.run(high_value_sales + sales)
    clusters = dict(
        sorted_tuples(customers.read_segments(store), "revenue", "revenue_cluster")
    )
    assert clusters == {100: 0, 350: 0, 900: 1}
    assert spark.read.parquet(store.paths("customers")[-1]).count() == len(
        high_value_sales
    )
    history_df = store.read("centre_history").filter("measure = 'revenue'")
    centroids = [
        centroid
        for *_, centroid in sorted_tuples(history_df, "step", "cluster", "centre")
    ]
    assert centroids == [100, 350, 1500, 9000, 225, 900, 1500, 9000]


def test_streaming_predictions_match_batch_scoring(spark, shop_folder, tmp_path):
    ledger_df = read_ledger(spark, shop_folder)
    model_folder = tmp_path / "model"
    train_model(
        ledger_df,
        replace(TASK, boosting=TASK.boosting.with_trees(shop.NUM_TREES)),
        model_folder,
    )
    harness = FileStreamHarness(
        spark, tmp_path, next_purchase.scoring_job, ledger_df, model_folder
    )
    feed = sorted(
        shop.read_table(shop_folder, "invoice_feed"), key=lambda row: row["sent_at"]
    )
    harness.run(feed[:1000])
    store = harness.run(feed[900:])

    all_lines_df = ledger_df.union(
        deduplicate_lines(read_feed(spark, shop_folder)).select(ledger_df.columns)
    )
    period = FEED_CALENDAR.latest_half_year
    expected_df = current_scores(
        customer_lines(all_lines_df), TASK, model_folder, period
    )
    assert_same_rows(store.read("predictions"), expected_df)
