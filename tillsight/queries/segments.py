"""Clustering and value segment queries, for the home market unless otherwise stated."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import Centres
from tillsight.incremental.feed import deduplicate_lines
from tillsight.jobs import extracts
from tillsight.operators.filters import (
    filter_attributed,
    customer_lines,
    filter_by_period,
)
from tillsight.plans import segments
from tillsight.plans.customers import rfm_values
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace


def rfm_segments(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each customer's RFM measures, ordered clusters, overall score and value segment."""
    return segments.rfm_segments(Workspace(spark, data_folder).customer_lines())


def rfm_segments_by_country(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute RFM segments for all countries, clustering each country separately."""
    return segments.rfm_segments_by_group(
        filter_attributed(Workspace(spark, data_folder).ledger()), "country"
    )


def rfm_cluster_profiles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return count, mean, stddev, min, max and exact quartiles for each `rfm_segments` cluster."""
    return segments.cluster_profiles(rfm_segments(spark, data_folder))


def rfm_score_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the customer count and mean RFM measures for each overall score in `rfm_segments`."""
    return segments.score_profile(rfm_segments(spark, data_folder))


def recency_elbow(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return recency clusters and squared error for k = 1 to 9, to choose k by the elbow method."""
    return segments.compute_elbow_curve(
        rfm_values(Workspace(spark, data_folder).customer_lines()), "recency"
    )


def approx_revenue_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster all customers, including outliers, into four near-optimal revenue bands."""
    return segments.revenue_bands(Workspace(spark, data_folder).customer_lines())


def rfm_joint_clusters(spark: SparkSession, data_folder: str) -> DataFrame:
    """Fit four clusters on all RFM measures jointly, as an alternative to summing three ranks."""
    return segments.fit_joint_clusters(
        rfm_values(Workspace(spark, data_folder).customer_lines())
    )


def rfm_reproducible_centres(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish centres any tool can reproduce: Lloyd's algorithm with rank-based initialisation."""
    workspace = Workspace(spark, data_folder)
    return extracts.publish_reproducible_centres(
        workspace.customer_lines(), workspace.output("centres")
    )


RFM_REPRODUCIBLE_CENTRES_SQL = f"""
WITH measured AS {sql.unpivot_measures(sql.rfm(sql.bought()))},
ranked AS (
    SELECT measure, row_number() OVER (PARTITION BY measure ORDER BY x) - 1 AS cluster, x AS centre,
           count(*) OVER (PARTITION BY measure) AS m
    FROM (SELECT DISTINCT * FROM measured)),
middles AS (SELECT * FROM ranked WHERE cluster IN (m // 8, 3 * m // 8, 5 * m // 8, 7 * m // 8))
SELECT measure, (row_number() OVER (PARTITION BY measure ORDER BY centre) - 1)::INT AS cluster,
       centre, customers
FROM {sql.lloyd_kmeans("measured", "middles", keep_empty=False)}"""


def rfm_centres_refresh(spark: SparkSession, data_folder: str) -> DataFrame:
    """Refit the saved centres on the feed's latest quarter and report their drift."""
    workspace = Workspace(spark, data_folder)
    feed_lines = filter_by_period(
        customer_lines(workspace.feed(), workspace.country),
        workspace.feed_calendar.latest_quarter,
    )
    folder = workspace.output("refreshed_centres")
    return extracts.refresh_centres(
        deduplicate_lines(feed_lines), workspace.centres(), folder
    )


RFM_CENTRES_REFRESH_SQL = f"""
WITH measured AS {sql.unpivot_measures(sql.rfm(sql.bought(sql.between("2012-01", "2012-04"), sql.FEED)))},
saved AS (
    SELECT measure, unnest([0, 1, 2, 3]) AS cluster, unnest(centres)::DOUBLE AS centre
    FROM (VALUES ('recency', [76, 50, 26, 6]), ('frequency', [5, 25, 65, 400]),
                 ('revenue', [100, 500, 1500, 9000])) t(measure, centres))
SELECT measure, cluster, saved.centre AS old_centre, moved.centre AS new_centre, customers
FROM saved JOIN {sql.lloyd_kmeans("measured", "saved", keep_empty=True)} moved USING (measure, cluster)"""


def rfm_assign_saved_centres(
    spark: SparkSession, data_folder: str, centres: Centres | None = None
) -> DataFrame:
    """Segment the latest quarter using saved centres, so segments are comparable over time."""
    workspace = Workspace(spark, data_folder)
    customers = rfm_values(workspace.customer_lines(workspace.calendar.latest_quarter))
    return segments.with_segments(customers, centres or workspace.centres())


def _quarter_segments_sql(start: str, end: str) -> str:
    return sql.with_segments(sql.rfm(sql.bought(sql.between(start, end))))


RFM_ASSIGN_SAVED_CENTRES_SQL = (
    f"SELECT * FROM {_quarter_segments_sql('2011-09', '2011-12')}"
)


def segment_migration(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count customers for each segment transition between the last two quarters."""
    workspace = Workspace(spark, data_folder)
    quarters = workspace.calendar.previous_quarter, workspace.calendar.latest_quarter
    return segments.segment_migration(
        workspace.customer_lines(), *quarters, workspace.centres()
    )


SEGMENT_MIGRATION_SQL = f"""
SELECT coalesce(summer.segment, 'Inactive') AS from_segment,
       coalesce(autumn.segment, 'Inactive') AS to_segment, count(*) AS customers
FROM {_quarter_segments_sql("2011-06", "2011-09")} summer
FULL JOIN {_quarter_segments_sql("2011-09", "2011-12")} autumn USING (customer_id) GROUP BY ALL"""


def monthly_kpis_by_segment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return monthly active customers and revenue for a quarter's segments over the next six months."""
    workspace = Workspace(spark, data_folder)
    lines = workspace.customer_lines()
    study = workspace.calendar.ltv_study
    return segments.monthly_kpis_by_segment(lines, study, workspace.centres())


MONTHLY_KPIS_BY_SEGMENT_SQL = f"""
SELECT coalesce(segment, 'Unscored') AS segment, {sql.MONTH} AS year_month,
       count(DISTINCT customer_id) AS active_customers, {sql.net_revenue()} AS month_revenue
FROM {sql.bought(sql.between("2011-06", "2011-12"))}
LEFT JOIN {_quarter_segments_sql("2011-03", "2011-06")} USING (customer_id) GROUP BY ALL"""
