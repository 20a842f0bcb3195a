"""Queries of the next-purchase study: six months of home-market behaviour against the first
purchase of the next three. By default these are March to August and September to November 2011.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import MEASURES, NEXT_PURCHASE_CANDIDATES
from tillsight.jobs import models, retraining
from tillsight.plans import next_purchase, prediction
from tillsight.plans.next_purchase import LABEL
from tillsight.plans.studies import filter_study_lines
from tillsight.queries import sql_parts as sql
from tillsight.queries.workspace import Workspace
from tillsight.sources.store import overwrite_table

_OBSERVED = sql.bought(sql.between("2011-03", "2011-09"))
_WAITS = sql.waits(_OBSERVED, sql.bought(sql.between("2011-09", "2011-12")))


def next_purchase_labels(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return the days between each observed customer's last and next purchase, and the class."""
    return next_purchase.wait_labels(_study_sales(Workspace(spark, data_folder)))


NEXT_PURCHASE_LABELS_SQL = f"SELECT * FROM {_WAITS}"


def next_purchase_features_by_window(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Repeat buyers' rhythm and wait for every next-purchase study window, from one scan."""
    workspace = Workspace(spark, data_folder)
    return next_purchase.features_by_window(
        workspace.customer_lines(), workspace.windows("next_purchase")
    )


_WINDOW_KEYS = "window_id, customer_id"
_WINDOW_OBSERVED = sql.join_study_windows("next_purchase", "start_ts", "cutoff_ts")
_WINDOW_TARGET = sql.join_study_windows("next_purchase", "cutoff_ts", "end_ts")
NEXT_PURCHASE_FEATURES_BY_WINDOW_SQL = f"""
SELECT * EXCLUDE (purchase_days, last_day, last_ts, next_ts)
FROM {sql.cadence(_WINDOW_OBSERVED, _WINDOW_KEYS)}
JOIN {sql.waits(_WINDOW_OBSERVED, _WINDOW_TARGET, _WINDOW_KEYS)} USING ({_WINDOW_KEYS})"""


def cadence_correlations(spark: SparkSession, data_folder: str) -> DataFrame:
    """Correlate RFM, cadence and days to next purchase using pairwise complete observations."""
    return next_purchase.next_purchase_correlations(
        _study_sales(Workspace(spark, data_folder))
    )


_CORRELATED = (*MEASURES, "day_diff_mean", "day_diff_std", "next_purchase_days")
CADENCE_CORRELATIONS_SQL = f"""
WITH facts AS (
    SELECT recency, frequency, revenue, day_diff_mean, day_diff_std,
           if(next_ts IS NULL, NULL, next_purchase_days) AS next_purchase_days
    FROM {sql.rfm(_OBSERVED)} JOIN {sql.cadence(_OBSERVED, min_days=1)} USING (customer_id)
    JOIN {_WAITS} USING (customer_id))
""" + "\nUNION ALL ".join(
    f"SELECT '{a}' AS col_a, '{b}' AS col_b, count({a} + {b}) AS pairs, "
    f"nullif(corr({a}, {b}), 'NaN') AS corr FROM facts"
    for a in _CORRELATED
    for b in _CORRELATED
)


def next_purchase_baseline_report(spark: SparkSession, data_folder: str) -> DataFrame:
    """Evaluate a naive baseline that predicts each customer's mean purchase interval."""
    return next_purchase.baseline_report(_study_sales(Workspace(spark, data_folder)))


NEXT_PURCHASE_BASELINE_REPORT_SQL = f"""
WITH guesses AS (
    SELECT next_purchase_class AS actual, {sql.wait_class("day_diff_mean")} AS predicted
    FROM {sql.cadence(_OBSERVED)} JOIN {_WAITS} USING (customer_id)),
classes AS (
    SELECT c::VARCHAR AS label,
           coalesce(avg((actual = c)::INT) FILTER (predicted = c), 0) AS p,
           coalesce(avg((predicted = c)::INT) FILTER (actual = c), 0) AS r,
           coalesce(2 * p * r / nullif(p + r, 0), 0) AS f, count(*) FILTER (actual = c) AS n
    FROM (SELECT *, unnest(list_distinct([actual, predicted])) AS c FROM guesses) GROUP BY c)
SELECT label, p AS precision, r AS recall, f AS f1, n::BIGINT AS support FROM (
    SELECT * FROM classes
    UNION ALL SELECT 'macro avg', avg(p), avg(r), avg(f), sum(n) FROM classes
    UNION ALL SELECT 'weighted avg', wavg(p, n), wavg(r, n), wavg(f, n), sum(n) FROM classes
    UNION ALL SELECT 'accuracy', avg((actual = predicted)::INT) AS a, a, a, count(*) FROM guesses)
WHERE p IS NOT NULL"""


def next_purchase_training_set(spark: SparkSession, data_folder: str) -> DataFrame:
    """Write and return the training set: RFM scores and cadence, labelled by next-purchase class."""
    workspace = Workspace(spark, data_folder)
    return overwrite_table(
        _training_set(workspace).rows,
        workspace.output("next_purchase_training"),
        "training_set",
    )


def next_purchase_model(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train and save the next-purchase model; gives each customer's split and predicted class."""
    workspace = Workspace(spark, data_folder)
    store = models.train_model(
        workspace.customer_lines(), workspace.wait_task, workspace.wait_model
    )
    columns = ("customer_id", "recency", "day_diff_mean", LABEL, "split", "predicted")
    return store.read("predictions").select(*columns)


def next_purchase_classification_report(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """The next-purchase model's precision, recall and F1 on the holdout, and both accuracies."""
    workspace = Workspace(spark, data_folder)
    store = models.ensure_model_store(
        workspace.ledger(), workspace.wait_task, workspace.wait_model
    )
    return store.read("classification_report")


def next_purchase_feature_importance(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """The predictors of the next-purchase model, ranked by how much its trees rely on them."""
    workspace = Workspace(spark, data_folder)
    model = models.load_or_train(
        workspace.ledger(), workspace.wait_task, workspace.wait_model
    )
    return prediction.feature_importance(spark, model)


def next_purchase_score_current_customers(
    spark: SparkSession, data_folder: str
) -> DataFrame:
    """Score repeat buyers from the latest half-year with the saved next-purchase model."""
    workspace = Workspace(spark, data_folder)
    lines = workspace.customer_lines()
    period = workspace.calendar.latest_half_year
    folder = workspace.output("next_purchase_scores")
    scores = models.score_customers(
        lines, workspace.wait_task, workspace.wait_model, period, folder
    )
    return scores.select("customer_id", "recency", "day_diff_mean", "predicted")


def next_purchase_model_selection(spark: SparkSession, data_folder: str) -> DataFrame:
    """Compare tree depth and learning rate settings using three-fold cross-validation."""
    workspace = Workspace(spark, data_folder)
    lines = workspace.customer_lines()
    folder = workspace.output("model_selection")
    candidates = [
        settings.with_trees(workspace.trees) for settings in NEXT_PURCHASE_CANDIDATES
    ]
    return models.select_settings(lines, workspace.wait_task, candidates, folder).read(
        "comparison"
    )


def next_purchase_backtest(spark: SparkSession, data_folder: str) -> DataFrame:
    """Train on the earliest window and return confusion matrix counts for the later windows."""
    workspace = Workspace(spark, data_folder)
    windows = workspace.windows("next_purchase")
    return next_purchase.backtest(
        workspace.customer_lines(), windows, workspace.wait_task.boosting
    )


def next_purchase_predictor_drift(spark: SparkSession, data_folder: str) -> DataFrame:
    """How far the latest half-year has moved from what the next-purchase model learnt on."""
    workspace = Workspace(spark, data_folder)
    period = workspace.calendar.latest_half_year
    return prediction.predictor_drift(
        workspace.customer_lines(), workspace.wait_task, period
    )


def next_purchase_retrain_job(spark: SparkSession, data_folder: str) -> DataFrame:
    """Retrain the next-purchase model on newer sales; gives both predictions and the decision."""
    workspace = Workspace(spark, data_folder)
    retraining_task = workspace.wait_task.adjusted(
        workspace.country, workspace.calendar.retraining_study
    )
    original_inputs = workspace.ledger(), workspace.wait_task
    predictions = retraining.retrain(
        workspace.all_lines(), retraining_task, workspace.wait_model, original_inputs
    )
    result_columns = ("split", "current_predicted", "candidate_predicted", "promoted")
    return predictions.select(
        "customer_id", "recency", "day_diff_mean", LABEL, *result_columns
    )


def _study_sales(workspace: Workspace) -> DataFrame:
    return filter_study_lines(workspace.customer_lines(), workspace.wait_task.study)


def _training_set(workspace: Workspace) -> prediction.TrainingSet:
    return next_purchase.training_set(
        workspace.customer_lines(), workspace.wait_task.study
    )
