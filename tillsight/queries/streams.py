"""Queries that replay a recorded table through a streaming job and return its stored output.

Every replay starts from empty state. To keep a stream's tables, run its job from
`tillsight.streaming`.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import MEASURES
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace
from tillsight.session import new_work_folder
from tillsight.sources.replay import (
    UNLIMITED_FILES,
    read_as_stream,
    split_by_time,
    replay_settings,
    read_inbox_stream,
)
from tillsight.sources.store import Store
from tillsight.sources.tables import DELIVERIES, DELIVERY_SCHEMA, FEED, FEED_SCHEMA
from tillsight.streaming import customers, intake, next_purchase, revenue
from tillsight.streaming.job import StreamJob

_BOUGHT = sql.bought(table=sql.FEED)


def stream_csv_intake(spark: SparkSession, data_folder: str) -> DataFrame:
    """Ingest CSV exports as they arrive and return the final summary for each file name."""
    deliveries = read_as_stream(spark, f"{data_folder}/{DELIVERIES}", DELIVERY_SCHEMA)
    job = intake.csv_intake_job(
        deliveries, Store(spark, new_work_folder(spark, "stream"))
    )
    return intake.file_summary(job.catch_up())


STREAM_CSV_INTAKE_SQL = f"""
SELECT file_name, file_id, count(*) FILTER (outcome = 'accepted') AS accepted,
       count(*) FILTER (outcome != 'accepted') AS rejected,
       {sql.net_revenue("outcome = 'accepted'")} AS revenue
FROM {sql.CURRENT_FILES} LEFT JOIN {sql.PARSED_RECORDS} USING (file_id) GROUP BY ALL"""


def stream_monthly_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five monthly KPIs, updated incrementally from the feed."""
    workspace = Workspace(spark, data_folder)
    return _replay_feed(workspace, revenue.monthly_kpis_job, workspace.country).read(
        "monthly_kpis"
    )


STREAM_MONTHLY_KPIS_SQL = f"SELECT * FROM {sql.monthly_kpis(sql.FEED)}"


def stream_daily_revenue(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate daily line counts and revenue, reporting lines over two days late separately."""
    workspace = Workspace(spark, data_folder)
    return _replay_feed(workspace, revenue.daily_revenue_job).read("daily_revenue")


STREAM_DAILY_REVENUE_SQL = f"""
SELECT invoice_ts::DATE AS invoice_day,
       count(*) FILTER (NOT late) AS lines, {sql.net_revenue("NOT late")} AS revenue,
       count(*) FILTER (late) AS late_lines, {sql.net_revenue("late")} AS late_revenue
FROM (SELECT *, sent_at > invoice_ts + INTERVAL 48 HOUR AS late FROM {sql.FEED} WHERE {sql.HAS_INVOICE_TS})
GROUP BY 1"""


def stream_segment_revenue(spark: SparkSession, data_folder: str) -> DataFrame:
    """Aggregate home-market line counts and revenue by day and customer segment.

    Segments are assigned from the ledger's latest quarter.
    """
    workspace = Workspace(spark, data_folder)
    job_args = workspace.country, workspace.calendar.latest_quarter, workspace.centres()
    store = _replay_feed(
        workspace, revenue.segment_revenue_job, workspace.ledger(), *job_args
    )
    return store.read("segment_revenue")


STREAM_SEGMENT_REVENUE_SQL = f"""
SELECT invoice_ts::DATE AS invoice_day,
       coalesce(segment, if(customer_id IS NULL, 'Anonymous', 'Unscored')) AS segment,
       count(*) AS lines, {sql.net_revenue()} AS revenue
FROM {sql.FEED}
LEFT JOIN {sql.with_segments(sql.rfm(sql.bought(sql.between("2011-09", "2011-12"))))}
USING (customer_id) WHERE {sql.HOME_MARKET_FILTER} AND {sql.HAS_INVOICE_TS} GROUP BY ALL"""


def stream_customer_rfm(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each home-market customer's last purchase and RFM measures, updated from the feed."""
    workspace = Workspace(spark, data_folder)
    return customers.read_customer_rfm(
        _replay_feed(workspace, customers.customer_rfm_job, workspace.country)
    )


STREAM_CUSTOMER_RFM_SQL = f"SELECT * EXCLUDE (first_ts) FROM {sql.rfm(_BOUGHT)}"


def stream_purchase_cadence(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return repeat buyers' purchase cadence, accounting for out-of-order feed lines."""
    workspace = Workspace(spark, data_folder)
    return _replay_feed(
        workspace, customers.purchase_cadence_job, workspace.country
    ).read("cadence")


STREAM_PURCHASE_CADENCE_SQL = f"SELECT * FROM {sql.cadence(_BOUGHT)}"


def stream_lapse_alerts(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return open and closed inactivity gaps over 50 days, except those invalidated by late data."""
    workspace = Workspace(spark, data_folder)
    return customers.read_lapse_alerts(
        _replay_feed(workspace, customers.lapse_alerts_job, workspace.country)
    )


STREAM_LAPSE_ALERTS_SQL = f"""
SELECT customer_id, last_day,
       lead(last_day) OVER (PARTITION BY customer_id ORDER BY last_day) AS returned_day,
       coalesce(returned_day, max(last_day) OVER ()) - last_day AS silent_days
FROM (SELECT DISTINCT customer_id, invoice_ts::DATE AS last_day FROM {_BOUGHT} WHERE {sql.HAS_INVOICE_TS})
QUALIFY silent_days > 50"""


def stream_adaptive_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Segment the feed's customers, refitting the centres after every batch."""
    workspace = Workspace(spark, data_folder)
    folder = new_work_folder(spark, "stream")
    store = Store(spark, f"{folder}/tables")
    # Centres depend on batch order and boundaries, so write and process each period as one batch.
    for batch in split_by_time(workspace.feed(), "sent_at"):
        batch.write.parquet(f"{folder}/inbox", mode="append")
        feed = read_inbox_stream(spark, f"{folder}/inbox", FEED_SCHEMA, UNLIMITED_FILES)
        customers.adaptive_segments_job(
            feed, store, workspace.country, workspace.centres()
        ).catch_up()
    return customers.read_segments(store)


def stream_next_purchase_outcomes(spark: SparkSession, data_folder: str) -> DataFrame:
    """Label the ledger's customers with their next purchase as it arrives in the feed."""
    workspace = Workspace(spark, data_folder)
    store = _replay_feed(
        workspace, next_purchase.outcomes_job, workspace.ledger(), workspace.country
    )
    return store.read("outcomes")


_NEXT_PURCHASES = f"""(
    SELECT known.customer_id, last_ts, min(invoice_ts) AS next_ts
    FROM {sql.rfm(sql.bought(sql.HAS_INVOICE_TS))} known
    LEFT JOIN {_BOUGHT} feed ON feed.customer_id = known.customer_id AND invoice_ts > last_ts
    GROUP BY ALL)"""
STREAM_NEXT_PURCHASE_OUTCOMES_SQL = f"SELECT * FROM {sql.with_wait(_NEXT_PURCHASES)}"


def stream_next_purchase_scoring(spark: SparkSession, data_folder: str) -> DataFrame:
    """Predict next purchases from the feed's latest half-year, rescoring as lines arrive."""
    workspace = Workspace(spark, data_folder)
    job_args = (
        workspace.wait_model,
        workspace.country,
        workspace.feed_calendar.latest_half_year,
        workspace.wait_task,
    )
    store = _replay_feed(
        workspace, next_purchase.scoring_job, workspace.ledger(), *job_args
    )
    return store.read("predictions").select(
        "customer_id", *MEASURES, "day_diff_mean", "predicted"
    )


def _replay_feed(
    workspace: Workspace, job: Callable[..., StreamJob], *job_args
) -> Store:
    spark = workspace.spark
    path = f"{workspace.data_folder}/{FEED}"
    feed = read_as_stream(spark, path, FEED_SCHEMA)
    store = Store(spark, new_work_folder(spark, "stream"))
    return job(feed, store, *job_args).catch_up(replay_settings(spark, path))
