"""Queries over the delivered CSV exports: ingestion, load audit and end-to-end jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import MEASURES
from tillsight.jobs import all_reports, load, reports
from tillsight.plans.cadence import CADENCE_COLUMNS
from tillsight.plans.next_purchase import OUTCOME_COLUMNS
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace


def invoice_csv_load(spark: SparkSession, data_folder: str) -> DataFrame:
    """Load typed lines from each export's latest delivery and quarantine malformed records."""
    workspace = Workspace(spark, data_folder)
    store = load.load_exports(spark, workspace.exports(), workspace.output("load"))
    return load.accepted_lines(store.read("records")).drop("year_month")


INVOICE_CSV_LOAD_SQL = f"SELECT * FROM {sql.LOADED_RECORDS}"


def invoice_csv_audit(spark: SparkSession, data_folder: str) -> DataFrame:
    """Count accepted records and rejects by reason for each delivery, including superseded ones."""
    workspace = Workspace(spark, data_folder)
    return load.audit_exports(
        spark, workspace.exports(), workspace.output("audit")
    ).read("audit")


INVOICE_CSV_AUDIT_SQL = f"""
SELECT file_id, file_name, file_id NOT IN (SELECT file_id FROM {sql.CURRENT_FILES}) AS superseded,
       count(outcome) AS records, count(*) FILTER (outcome = 'bad_shape') AS bad_shape,
       count(*) FILTER (outcome = 'bad_date') AS bad_date,
       count(*) FILTER (outcome = 'bad_number') AS bad_number,
       count(*) FILTER (outcome = 'accepted') AS accepted
FROM invoice_files LEFT JOIN {sql.PARSED_RECORDS} USING (file_id) GROUP BY file_id, file_name"""


def invoice_reject_replay(spark: SparkSession, data_folder: str) -> DataFrame:
    """Reprocess rejects with additional date formats and report whether each one was loaded."""
    workspace = Workspace(spark, data_folder)
    return load.replay_rejects(spark, workspace.exports(), workspace.output("load"))


def monthly_kpi_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute monthly revenue, growth and home-market activity from the exports."""
    workspace = Workspace(spark, data_folder)
    store = reports.run_monthly_kpis(
        spark,
        workspace.exports(),
        workspace.output("kpis"),
        workspace.country,
        workspace.calendar.unfinished_month,
    )
    return store.read("monthly_kpis")


MONTHLY_KPI_JOB_SQL = (
    f"WITH loaded AS {sql.LOADED_RECORDS} SELECT * FROM {sql.monthly_kpis('loaded')}"
)


def rfm_segmentation_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each home-market customer's RFM clusters and overall score from the exports."""
    workspace = Workspace(spark, data_folder)
    store = reports.run_segmentation(
        spark, workspace.exports(), workspace.output("segments"), workspace.country
    )
    return store.read("customers").drop("segment")


def ltv_prediction_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each observed customer's actual and predicted value tier from the exports."""
    workspace = Workspace(spark, data_folder)
    settings = workspace.country, workspace.ltv_task.study, workspace.ltv_task.boosting
    store = reports.run_ltv_prediction(
        spark, workspace.exports(), workspace.output("ltv"), *settings
    )
    outcome_cols = ("future_revenue", "ltv_cluster", "split", "predicted")
    return store.read("predictions").select(
        "customer_id", *MEASURES, "overall_score", *outcome_cols
    )


def next_purchase_prediction_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute each repeat buyer's actual and predicted time to next purchase from the exports."""
    workspace = Workspace(spark, data_folder)
    settings = (
        workspace.country,
        workspace.wait_task.study,
        workspace.wait_task.boosting,
    )
    store = reports.run_next_purchase_prediction(
        spark, workspace.exports(), workspace.output("next_purchase"), *settings
    )
    customer_cols = ("customer_id", *MEASURES, "overall_score", *CADENCE_COLUMNS)
    return store.read("predictions").select(
        *customer_cols, *OUTCOME_COLUMNS, "split", "predicted"
    )


def all_reports_resumable_run(spark: SparkSession, data_folder: str) -> DataFrame:
    """Run the load and all four analyses as resumable stages and return their control totals."""
    workspace = Workspace(spark, data_folder)
    return all_reports.run_all_reports(
        spark,
        workspace.exports(),
        workspace.output("all_reports"),
        workspace.country,
        workspace.calendar,
        workspace.trees,
    )
