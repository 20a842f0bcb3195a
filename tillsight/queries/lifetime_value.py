"""Lifetime value (LTV) queries: use three months of home-market behaviour to predict revenue over
the next six. The default periods are March to May and June to November 2011.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import MEASURES
from tillsight.jobs import forecasts, models
from tillsight.operators import statistics
from tillsight.plans import lifetime_value, prediction
from tillsight.plans.segments import fit_centres
from tillsight.plans.studies import filter_study_lines
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace
from tillsight.sources.store import overwrite_table


def future_revenue_labels(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each observed customer's RFM measures and future revenue (0 if they churned)."""
    workspace = Workspace(spark, data_folder)
    return lifetime_value.value_features(
        filter_study_lines(workspace.customer_lines(), workspace.ltv_task.study)
    )


FUTURE_REVENUE_LABELS_SQL = f"""
SELECT customer_id, o.recency, o.frequency, o.revenue, coalesce(t.revenue, 0) AS future_revenue
FROM {sql.rfm(sql.bought(sql.between("2011-03", "2011-06")))} o
LEFT JOIN {sql.rfm(sql.bought(sql.between("2011-06", "2011-12")))} t USING (customer_id)"""


def ltv_features_by_window(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compute RFM measures and future revenue for every LTV study window in a single scan."""
    workspace = Workspace(spark, data_folder)
    return lifetime_value.features_by_window(
        workspace.customer_lines(), workspace.windows("ltv")
    )


LTV_FEATURES_BY_WINDOW_SQL = f"""
SELECT window_id, customer_id, o.recency, o.frequency, o.revenue,
       coalesce(t.revenue, 0) AS future_revenue
FROM {sql.rfm(sql.join_study_windows("ltv", "start_ts", "cutoff_ts"), "window_id")} o
LEFT JOIN {sql.rfm(sql.join_study_windows("ltv", "cutoff_ts", "end_ts"), "window_id")} t
USING (window_id, customer_id)"""


def future_revenue_histogram(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return a histogram of six-month revenue for all customers active in the target period."""
    workspace = Workspace(spark, data_folder)
    totals = lifetime_value.study_totals(
        filter_study_lines(workspace.customer_lines(), workspace.ltv_task.study)
    )
    return lifetime_value.future_revenue_histogram(totals)


FUTURE_REVENUE_HISTOGRAM_SQL = f"""
SELECT (floor(revenue / 100) * 100)::BIGINT AS bin_start, count(*) AS customers
FROM {sql.rfm(sql.bought(sql.between("2011-06", "2011-12")))} WHERE revenue < 10000 GROUP BY ALL"""


def future_revenue_trimmed(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return customers strictly below `threshold`, the exact 0.99 quantile of future revenue."""
    trimmed = lifetime_value.trim_outliers(future_revenue_labels(spark, data_folder))
    return trimmed.select("customer_id", "future_revenue", "threshold")


FUTURE_REVENUE_TRIMMED_SQL = f"""
SELECT customer_id, future_revenue, quantile_cont(future_revenue::DOUBLE, 0.99) OVER () AS threshold
FROM ({FUTURE_REVENUE_LABELS_SQL}) QUALIFY future_revenue::DOUBLE < threshold"""


def approx_future_revenue_trim(spark: SparkSession, data_folder: str) -> DataFrame:
    """Trim the top 1% by an approximate threshold, write the remaining rows and return a summary."""
    features = future_revenue_labels(spark, data_folder)
    trimmed, summary = lifetime_value.trim_outliers_by_estimate(features)
    overwrite_table(
        trimmed, Workspace(spark, data_folder).output("trim"), "kept_customers"
    )
    return summary


def ltv_by_segment(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each customer's score and segment with future revenue, to assess predictive power."""
    features = future_revenue_labels(spark, data_folder)
    return lifetime_value.score_against_value(features, fit_centres(features))


def ltv_tier_profile(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return summary statistics of future revenue for each of the three value tiers."""
    tiered, _ = lifetime_value.find_tiers(future_revenue_labels(spark, data_folder))
    return lifetime_value.tier_profile(tiered)


def ltv_training_set(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the training set: scored RFM features labelled with the future value tier."""
    workspace = Workspace(spark, data_folder)
    return overwrite_table(
        _training_set(workspace).rows, workspace.output("ltv_training"), "training_set"
    )


def ltv_correlation_matrix(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return pairwise correlations between all columns of the training set."""
    training_data = _training_set(Workspace(spark, data_folder)).rows
    return statistics.correlation_matrix(training_data, training_data.columns).drop(
        "pairs"
    )


def ltv_label_correlations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank the training set's columns by their signed correlation with the value tier."""
    workspace = Workspace(spark, data_folder)
    training_data = _training_set(workspace).rows
    return statistics.label_correlations(
        training_data, training_data.columns, workspace.ltv_task.label
    )


def ltv_baseline_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate a naive baseline that assumes customers keep spending at the same daily rate."""
    workspace = Workspace(spark, data_folder)
    return lifetime_value.baseline_report(
        workspace.customer_lines(), workspace.ltv_task.study
    )


def ltv_tier_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save the value-tier model, and return each customer's split and predicted tier."""
    workspace = Workspace(spark, data_folder)
    store = models.train_model(
        workspace.customer_lines(), workspace.ltv_task, workspace.ltv_model
    )
    outcome_cols = ("future_revenue", "ltv_cluster", "split", "predicted")
    return store.read("predictions").select("customer_id", *MEASURES, *outcome_cols)


def ltv_classification_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the value-tier model's holdout precision, recall and F1, plus train/test accuracy."""
    workspace = Workspace(spark, data_folder)
    store = models.ensure_model_store(
        workspace.ledger(), workspace.ltv_task, workspace.ltv_model
    )
    return store.read("classification_report")


def ltv_feature_importance(spark: SparkSession, data_folder: str) -> DataFrame:
    """Rank the value-tier model's features by tree-based importance."""
    workspace = Workspace(spark, data_folder)
    model = models.load_or_train(
        workspace.ledger(), workspace.ltv_task, workspace.ltv_model
    )
    return prediction.feature_importance(spark, model)


def ltv_score_current_customers(spark: SparkSession, data_folder: str) -> DataFrame:
    """Use the saved model to predict six-month value tiers for the latest quarter's customers."""
    workspace = Workspace(spark, data_folder)
    lines = workspace.customer_lines()
    period = workspace.calendar.latest_quarter
    output_folder = workspace.output("ltv_scores")
    scores = models.score_customers(
        lines, workspace.ltv_task, workspace.ltv_model, period, output_folder
    )
    return scores.select("customer_id", *MEASURES, "overall_score", "predicted")


def ltv_predictor_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """Measure feature drift between the value-tier model's training data and the latest quarter."""
    workspace = Workspace(spark, data_folder)
    period = workspace.calendar.latest_quarter
    return prediction.predictor_drift(
        workspace.customer_lines(), workspace.ltv_task, period
    )


def ltv_backtest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train on an earlier period, test on a later one, and return actual and predicted tiers."""
    workspace = Workspace(spark, data_folder)
    settings = (
        workspace.output("ltv_backtest"),
        workspace.country,
        workspace.ltv_task.boosting,
    )
    train_study, test_study = workspace.calendar.ltv_backtest_studies
    return forecasts.run_ltv_backtest(
        workspace.all_lines(), train_study, test_study, *settings
    ).read("predictions")


def customer_value_forecast_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each known customer's forecast and actual spend for the feed's latest six months."""
    workspace = Workspace(spark, data_folder)
    cutoff = workspace.feed_calendar.latest_half_year.start
    output_folder = workspace.output("value_forecast")
    store = forecasts.run_value_forecast(
        workspace.all_lines(), cutoff, output_folder, workspace.country
    )
    return store.read("forecasts")


def _training_set(workspace: Workspace) -> prediction.TrainingSet:
    return lifetime_value.training_set(
        workspace.customer_lines(), workspace.ltv_task.study
    )
