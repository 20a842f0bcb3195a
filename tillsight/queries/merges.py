"""Queries that store a table, merge batches into it sequentially, and return the result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.incremental import customers, ledger, monthly_kpis, segment_history
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace
from tillsight.sources.replay import split_by_position
from tillsight.sources.store import Store

FEED_BATCHES = 2
HISTORY_MONTHS = 10


def ledger_merge_feed(spark: SparkSession, data_folder: str) -> DataFrame:
    """Merge each feed line into the stored ledger exactly once and return the ledger."""
    workspace = Workspace(spark, data_folder)
    store = Store(spark, workspace.output("ledger"))
    ledger.initialise(store, workspace.ledger())
    for batch in split_by_position(workspace.feed(), FEED_BATCHES):
        ledger.merge(store, batch)
    return ledger.read(store).drop("year_month")


LEDGER_MERGE_FEED_SQL = f"SELECT * FROM {sql.LEDGER_AND_FEED}"


def customer_rfm_upsert(spark: SparkSession, data_folder: str) -> DataFrame:
    """Upsert home-market customer RFM from the feed, marking rows inserted, updated or unchanged."""
    workspace = Workspace(spark, data_folder)
    store = Store(spark, workspace.output("customers"))
    customers.initialise(store, workspace.ledger(), workspace.country)
    for batch in split_by_position(workspace.feed(), FEED_BATCHES):
        customers.merge(store, batch)
    return customers.read(store)


CUSTOMER_RFM_UPSERT_SQL = f"""
WITH lines AS {sql.bought(table=sql.LEDGER_AND_FEED)}
SELECT * EXCLUDE (first_ts) FROM {sql.rfm("lines")}
JOIN (SELECT customer_id, CASE count(line_id) WHEN 0 THEN 'unchanged' WHEN count(*) THEN 'inserted'
                          ELSE 'updated' END AS status
      FROM lines GROUP BY 1) USING (customer_id)"""


def monthly_kpis_restate(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly KPIs restated from the feed, alongside the originally published revenue."""
    workspace = Workspace(spark, data_folder)
    store = Store(spark, workspace.output("restated_kpis"))
    monthly_kpis.initialise(store, workspace.ledger(), workspace.country)
    for batch in split_by_position(workspace.feed(), FEED_BATCHES):
        monthly_kpis.merge(store, batch)
    return monthly_kpis.read(store)


MONTHLY_KPIS_RESTATE_SQL = f"""
SELECT * FROM {sql.monthly_kpis(sql.LEDGER_AND_FEED)}
JOIN (SELECT {sql.MONTH} AS year_month,
             if(count(line_id) < count(*), {sql.net_revenue("line_id IS NULL")}, NULL) AS previous_revenue,
             count(line_id) AS added_lines
      FROM {sql.LEDGER_AND_FEED} GROUP BY 1) USING (year_month)"""


def segment_history_merge(spark: SparkSession, data_folder: str) -> DataFrame:
    """Build SCD Type 2 segment history: backfill eight months, then merge two incrementally."""
    workspace = Workspace(spark, data_folder)
    store = Store(spark, workspace.output("segment_history"))
    *backfill_months, previous_month, current_month = workspace.calendar.month_starts(
        HISTORY_MONTHS
    )
    for as_of_dates in (backfill_months, [previous_month], [current_month]):
        segment_history.merge(
            store,
            workspace.ledger(),
            as_of_dates,
            workspace.centres(),
            country=workspace.country,
        )
    return segment_history.read(store)


_SCORED_LINES = f"""(
    SELECT * FROM {sql.bought()}
    JOIN dates ON invoice_ts >= as_of - INTERVAL 3 MONTH AND invoice_ts < as_of)"""
SEGMENT_HISTORY_MERGE_SQL = f"""
WITH dates AS (SELECT make_date(2011, m, 1) AS as_of FROM range(3, 13) t(m)),
scored AS {sql.with_segments(sql.rfm(_SCORED_LINES, "as_of"))},
changes AS (
    SELECT customer_id, as_of AS valid_from, coalesce(segment, 'Inactive') AS state
    FROM (SELECT customer_id, min(as_of) AS since FROM scored GROUP BY 1)
    JOIN dates ON as_of >= since LEFT JOIN scored USING (customer_id, as_of)
    QUALIFY state IS DISTINCT FROM lag(state) OVER (PARTITION BY customer_id ORDER BY as_of))
SELECT customer_id, valid_from,
       lead(valid_from) OVER (PARTITION BY customer_id ORDER BY valid_from) AS valid_to,
       state AS segment
FROM changes"""
