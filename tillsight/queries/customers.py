"""Customer RFM and purchase cadence queries, limited to the home market unless stated otherwise."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight import config
from tillsight.jobs import extracts, models
from tillsight.operators import ranking
from tillsight.operators.filters import filter_attributed
from tillsight.operators.quantiles import estimate_percentiles
from tillsight.operators.splits import with_holdouts
from tillsight.operators.statistics import histograms
from tillsight.plans import cadence, customers
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace
from tillsight.session import checkpoint

SNAPSHOT_MONTHS = 12

_OBSERVED = sql.bought(sql.between("2011-03", "2011-09"))


def customer_rfm_values(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each customer's first and last purchase, recency, frequency and net revenue."""
    return customers.purchase_summary(Workspace(spark, data_folder).customer_lines())


CUSTOMER_RFM_VALUES_SQL = f"SELECT * FROM {sql.rfm(sql.bought())}"


def rfm_histograms(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count customers per bin of each RFM measure, excluding the frequency and revenue tails."""
    rfm = customers.rfm_values(Workspace(spark, data_folder).customer_lines())
    return histograms(rfm, config.RFM_BINS)


RFM_HISTOGRAMS_SQL = f"""
SELECT measure, (floor(x / width) * width)::BIGINT AS bin_start, count(*) AS customers
FROM {sql.unpivot_measures(sql.rfm(sql.bought()))}
JOIN (VALUES ('recency', 10, NULL), ('frequency', 10, 1000), ('revenue', 100, 10000))
     bins(measure, width, below) USING (measure)
WHERE below IS NULL OR x < below GROUP BY ALL"""


def approx_rfm_quantiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Estimate each measure's quartiles and 99th percentile in one pass with bounded memory."""
    rfm = customers.rfm_values(Workspace(spark, data_folder).customer_lines())
    return estimate_percentiles(rfm, config.MEASURES, (25, 50, 75, 99))


def rfm_monthly_snapshots(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish customer RFM snapshots as of the start of each of the last twelve months."""
    workspace = Workspace(spark, data_folder)
    snapshot_dates = workspace.calendar.month_starts(SNAPSHOT_MONTHS)
    return extracts.publish_snapshots(
        workspace.customer_lines(), snapshot_dates, workspace.output("snapshots")
    )


_SNAPSHOT_LINES = f"""(
    SELECT * FROM {sql.bought()}
    JOIN (SELECT make_date(2011, m, 1) AS as_of FROM range(1, 13) t(m)) ON invoice_ts < as_of)"""
RFM_MONTHLY_SNAPSHOTS_SQL = f"""
SELECT * EXCLUDE (first_ts, last_ts) FROM {sql.rfm(_SNAPSHOT_LINES, "as_of")}"""


def revenue_concentration(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank all customers by revenue with their cumulative share, for Pareto analysis."""
    return customers.revenue_concentration(
        Workspace(spark, data_folder).customer_lines()
    )


REVENUE_CONCENTRATION_SQL = f"""
SELECT customer_id, revenue, row_number() OVER w AS position,
       sum(revenue) OVER w AS cumulative_revenue,
       cumulative_revenue::DOUBLE / nullif(sum(revenue) OVER (), 0) AS cumulative_share
FROM {sql.rfm(sql.bought())} WINDOW w AS (ORDER BY revenue DESC, customer_id)"""


def rank_groups_by_mean(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return revenue per market and customer, across all markets.

    Markets are ranked by mean customer revenue in both ascending and descending order.
    """
    lines = filter_attributed(Workspace(spark, data_folder).ledger())
    totals = customers.customer_totals(lines, ["country"])
    revenue = totals.select("country", "customer_id", "revenue")
    return ranking.rank_groups_by_mean(revenue, "country", "revenue")


RANK_GROUPS_BY_MEAN_SQL = f"""
SELECT *, (dense_rank() OVER (ORDER BY group_mean, country) - 1)::INT AS rank_ascending,
       (dense_rank() OVER (ORDER BY group_mean DESC, country) - 1)::INT AS rank_descending
FROM (SELECT *, avg(revenue) OVER (PARTITION BY country) AS group_mean
      FROM (SELECT country, customer_id, {sql.net_revenue()} AS revenue FROM invoice_lines
            WHERE country IS NOT NULL AND customer_id IS NOT NULL GROUP BY ALL))"""


def purchase_day_gaps(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each customer's purchase days in the six-month observation period.

    Each row includes the three previous purchase days and the days elapsed since each.
    """
    workspace = Workspace(spark, data_folder)
    return cadence.purchase_day_gaps(
        workspace.customer_lines(workspace.wait_task.study.observed)
    )


PURCHASE_DAY_GAPS_SQL = f"SELECT * FROM {sql.day_gaps(_OBSERVED)}"


def purchase_gap_stats(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the mean and standard deviation of purchase day gaps, including infrequent buyers."""
    workspace = Workspace(spark, data_folder)
    cadence_stats = cadence.all_customer_cadence(
        workspace.customer_lines(workspace.wait_task.study.observed)
    )
    return cadence_stats.select(
        "customer_id", "purchase_days", "day_diff_mean", "day_diff_std"
    )


PURCHASE_GAP_STATS_SQL = f"""
SELECT customer_id, purchase_days, day_diff_mean, day_diff_std
FROM {sql.cadence(_OBSERVED, min_days=1)}"""


def purchase_cadence(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return cadence for customers with at least four purchase days in the six observed months."""
    workspace = Workspace(spark, data_folder)
    return cadence.purchase_cadence(
        workspace.customer_lines(workspace.wait_task.study.observed)
    )


PURCHASE_CADENCE_SQL = f"SELECT * FROM {sql.cadence(_OBSERVED)}"


def overdue_customers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a win-back list of repeat buyers inactive for over twice their mean purchase gap."""
    return cadence.overdue_customers(Workspace(spark, data_folder).customer_lines())


OVERDUE_CUSTOMERS_SQL = f"""
SELECT customer_id, last_day, day_diff_mean,
       (SELECT max(invoice_ts)::DATE FROM {sql.bought()}) - last_day AS silent_days, revenue
FROM {sql.cadence(sql.bought())} JOIN {sql.rfm(sql.bought(sql.HAS_INVOICE_TS))} USING (customer_id)
WHERE silent_days > 2 * day_diff_mean"""


def customer_holdout_split(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign each customer to train or test in two independent, reproducible splits."""
    customer_ids = checkpoint(
        customers.distinct_customers(Workspace(spark, data_folder).customer_lines())
    )
    holdouts = {
        "ltv_split": config.LTV_HOLDOUT,
        "next_purchase_split": config.NEXT_PURCHASE_HOLDOUT,
    }
    return with_holdouts(customer_ids, holdouts)


def customer_scorecard(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish each customer's RFM measures, segment, and value tier and next-purchase predictions."""
    workspace = Workspace(spark, data_folder)
    scoring_specs = [
        (workspace.ltv_task, workspace.ltv_model, workspace.calendar.latest_quarter),
        (
            workspace.wait_task,
            workspace.wait_model,
            workspace.calendar.latest_half_year,
        ),
    ]
    return models.publish_scorecard(
        workspace.customer_lines(), scoring_specs, workspace.output("scorecard")
    )
