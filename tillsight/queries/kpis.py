"""Queries for revenue and customer activity KPIs over time."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs.extracts import publish_customer_sketches
from tillsight.plans import kpis, retention
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace

_CUSTOMER_MONTHS = f"""(
    SELECT customer_id, date_trunc('month', invoice_ts) AS month_start, {sql.MONTH} AS year_month,
           {sql.net_revenue()} AS revenue
    FROM {sql.bought(sql.HAS_INVOICE_TS)} GROUP BY ALL)"""


def monthly_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five monthly KPIs, covering overall revenue and growth and home-market activity."""
    workspace = Workspace(spark, data_folder)
    return kpis.monthly_kpis(workspace.ledger(), workspace.country)


MONTHLY_KPIS_SQL = f"SELECT * FROM {sql.monthly_kpis('invoice_lines')}"


def monthly_revenue_growth(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return net revenue and revenue growth across all markets for each complete month."""
    workspace = Workspace(spark, data_folder)
    return kpis.growth_series(
        kpis.monthly_revenue(workspace.ledger()), workspace.calendar.unfinished_month
    )


MONTHLY_REVENUE_GROWTH_SQL = f"""
SELECT year_month, revenue, monthly_growth FROM {sql.monthly_kpis("invoice_lines")}
WHERE year_month < 201112"""


def monthly_market_activity(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly active customers, net units and average line value in the home market."""
    return kpis.monthly_activity(Workspace(spark, data_folder).market_lines())


MONTHLY_MARKET_ACTIVITY_SQL = f"SELECT * FROM {sql.monthly_activity('invoice_lines')}"


def monthly_order_kpis(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly home-market orders, credit notes, average order value and refund rate."""
    return kpis.monthly_orders(Workspace(spark, data_folder).market_lines())


MONTHLY_ORDER_KPIS_SQL = f"""
SELECT year_month, count(*) FILTER (value >= 0) AS orders,
       count(*) FILTER (value < 0) AS credit_notes,
       avg(value) FILTER (value >= 0) AS avg_order_value,
       avg(lines) FILTER (value >= 0) AS lines_per_order,
       sum(greatest(-value, 0))::DOUBLE / nullif(sum(greatest(value, 0)), 0) AS refund_rate
FROM (SELECT {sql.MONTH} AS year_month, invoice_no, count(*) AS lines, {sql.net_revenue()} AS value
      FROM invoice_lines WHERE {sql.HOME_MARKET_FILTER} AND {sql.HAS_INVOICE_TS} AND invoice_no IS NOT NULL GROUP BY ALL)
GROUP BY ALL"""


def monthly_kpis_by_country(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the five monthly KPIs for each market, with its share of the month's revenue."""
    return kpis.kpis_by_country(Workspace(spark, data_folder).ledger())


MONTHLY_KPIS_BY_COUNTRY_SQL = f"""
SELECT country, year_month, revenue, {sql.revenue_growth("PARTITION BY country")},
       active_customers, units AS quantity, avg_line_revenue,
       revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY year_month), 0) AS revenue_share
FROM (SELECT country, {sql.MONTH} AS year_month, {sql.net_revenue()} AS revenue,
             count(DISTINCT customer_id) AS active_customers,
             coalesce(sum(quantity), 0)::BIGINT AS units, avg({sql.AMOUNT}) AS avg_line_revenue
      FROM invoice_lines WHERE {sql.HAS_INVOICE_TS} AND country IS NOT NULL GROUP BY ALL)"""


def new_and_returning_revenue(spark: SparkSession, data_folder: str) -> DataFrame:
    """Split monthly home-market customers and revenue into new, retained and reactivated."""
    return retention.new_and_returning(Workspace(spark, data_folder).customer_lines())


NEW_AND_RETURNING_REVENUE_SQL = f"""
SELECT year_month,
       CASE WHEN absence IS NULL THEN 'new' WHEN absence = 1 THEN 'retained'
            ELSE 'reactivated' END AS customer_type,
       count(*) AS customers, sum(revenue) AS revenue
FROM (SELECT *, date_diff('month', lag(month_start) OVER w, month_start) AS absence
      FROM {_CUSTOMER_MONTHS} WINDOW w AS (PARTITION BY customer_id ORDER BY month_start))
GROUP BY ALL"""


def cohort_retention(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return retention and cumulative revenue per customer for each monthly acquisition cohort."""
    return retention.cohort_retention(Workspace(spark, data_folder).customer_lines())


COHORT_RETENTION_SQL = f"""
WITH members AS (
    SELECT *, min(year_month) OVER w AS cohort_month,
           date_diff('month', min(month_start) OVER w, month_start)::INT AS months_since
    FROM {_CUSTOMER_MONTHS} WINDOW w AS (PARTITION BY customer_id))
SELECT cohort_month, months_since, cohort_size, active_customers,
       active_customers / cohort_size AS retention, revenue,
       (sum(revenue) OVER (PARTITION BY cohort_month ORDER BY months_since))::DOUBLE / cohort_size
           AS cumulative_value
FROM (SELECT cohort_month, months_since, count(*) AS active_customers, sum(revenue) AS revenue
      FROM members GROUP BY ALL)
JOIN (SELECT cohort_month, count(DISTINCT customer_id) AS cohort_size FROM members GROUP BY ALL)
USING (cohort_month)"""


def rolling_active_customers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return exact rolling 1-, 7- and 30-day active home-market customer counts per trading day."""
    return retention.rolling_active_customers(
        Workspace(spark, data_folder).customer_lines()
    )


ROLLING_ACTIVE_CUSTOMERS_SQL = f"""
WITH visits AS (SELECT DISTINCT customer_id, invoice_ts::DATE AS seen FROM {sql.bought(sql.HAS_INVOICE_TS)})
SELECT invoice_day, count(DISTINCT customer_id) FILTER (seen = invoice_day) AS active_1d,
       count(DISTINCT customer_id) FILTER (seen >= invoice_day - 6) AS active_7d,
       count(DISTINCT customer_id) AS active_30d
FROM (SELECT DISTINCT seen AS invoice_day FROM visits)
JOIN visits ON seen BETWEEN invoice_day - 29 AND invoice_day GROUP BY ALL"""


def repurchase_curve(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate the probability that a home-market customer repurchases within n days.

    Uses the Kaplan-Meier estimator to account for right-censored intervals.
    """
    return retention.repurchase_curve(Workspace(spark, data_folder).customer_lines())


REPURCHASE_CURVE_SQL = f"""
WITH visits AS (SELECT DISTINCT customer_id, invoice_ts::DATE AS seen FROM {sql.bought(sql.HAS_INVOICE_TS)}),
waits AS (
    SELECT lead(seen) OVER (PARTITION BY customer_id ORDER BY seen) AS back,
           coalesce(back, max(seen) OVER ()) - seen AS days
    FROM visits)
SELECT *, 1 - product(1 - returned / waiting) OVER (ORDER BY days) AS share_returned
FROM (SELECT days, (sum(count(*)) OVER (ORDER BY days DESC))::BIGINT AS waiting,
             count(back) AS returned, count(*) - count(back) AS unfinished
      FROM waits GROUP BY days)"""


def approx_active_customers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate buyers per market by month, quarter and overall from stored monthly sketches."""
    workspace = Workspace(spark, data_folder)
    sketches = publish_customer_sketches(
        workspace.ledger(), workspace.output("sketches")
    )
    return kpis.estimate_active_customers(sketches)
