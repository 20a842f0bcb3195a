"""Line-level queries over the invoice ledger."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.jobs import extracts
from tillsight.operators.filters import filter_by_period
from tillsight.operators.ranking import first_rows
from tillsight.plans.ledger import quality_report
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace
from tillsight.sources.tables import LINE_COLUMNS


def invoice_preview(spark: SparkSession, data_folder: str) -> DataFrame:
    """The ten earliest lines. All other columns break ties, so stored order does not matter."""
    tiebreaker_cols = [column for column in LINE_COLUMNS if column != "invoice_ts"]
    return first_rows(
        Workspace(spark, data_folder).ledger(), ["invoice_ts", *tiebreaker_cols]
    )


INVOICE_PREVIEW_SQL = """
SELECT (row_number() OVER (ORDER BY invoice_ts, invoice_no, stock_code, description, quantity,
                                    unit_price, customer_id, country))::INT AS position, *
FROM invoice_lines QUALIFY position <= 10"""


def invoice_quality_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count anonymous, returned, unpriced, duplicate and misspelt-country lines per month."""
    workspace = Workspace(spark, data_folder)
    return quality_report(workspace.ledger(), workspace.country)


INVOICE_QUALITY_REPORT_SQL = f"""
SELECT coalesce({sql.MONTH}, 0) AS year_month, count(*) AS lines,
       count(*) FILTER (customer_id IS NULL) AS anonymous_lines,
       count(*) FILTER (quantity < 0) AS return_lines,
       count(*) FILTER (quantity IS NULL OR unit_price IS NULL) AS unvalued_lines,
       count(*) FILTER (unit_price <= 0) AS nonpositive_price_lines,
       count(*) - count(DISTINCT line) AS repeated_lines,
       count(*) FILTER (NOT {sql.HOME_MARKET_FILTER}
                        AND lower(regexp_replace(country, '[^A-Za-z]', '', 'g')) = 'unitedkingdom')
           AS near_miss_country_lines
FROM invoice_lines line GROUP BY 1"""


def market_period_slices(spark: SparkSession, data_folder: str) -> DataFrame:
    """Publish home-market lines split by observation and target period for both studies."""
    workspace = Workspace(spark, data_folder)
    studies = {
        "ltv_slice": workspace.ltv_task.study,
        "next_purchase_slice": workspace.wait_task.study,
    }
    return extracts.publish_study_slices(
        workspace.market_lines(), studies, workspace.output("slices")
    )


MARKET_PERIOD_SLICES_SQL = f"""
SELECT customer_id, invoice_ts, quantity, unit_price, {sql.AMOUNT} AS line_revenue,
       {sql.MONTH} AS year_month, invoice_ts::DATE AS invoice_day,
       if(year_month < 201106, 'observed', 'target') AS ltv_slice,
       if(year_month < 201109, 'observed', 'target') AS next_purchase_slice
FROM invoice_lines WHERE {sql.HOME_MARKET_FILTER} AND {sql.between("2011-03", "2011-12")}"""


def purchase_history_export(spark: SparkSession, data_folder: str) -> DataFrame:
    """Export home-market lines in the observation period, numbered by customer, then timestamp."""
    workspace = Workspace(spark, data_folder)
    lines = filter_by_period(
        workspace.market_lines(), workspace.wait_task.study.observed
    )
    return extracts.publish_purchase_history(
        lines, workspace.output("purchase_history")
    )


PURCHASE_HISTORY_EXPORT_SQL = f"""
SELECT row_number() OVER (ORDER BY customer_id, invoice_ts) AS position, customer_id, invoice_ts
FROM invoice_lines WHERE {sql.HOME_MARKET_FILTER} AND {sql.between("2011-03", "2011-09")}"""
