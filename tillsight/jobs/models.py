"""Train, save, load and apply the two customer models.

A model folder is a `Store` that holds the `trees`, the `centres` they were trained with and the
order of their predictors, all from one commit. The functions take invoice lines and a task such as
`lifetime_value.TASK` or `next_purchase.TASK`, and filter to customers in the task's market.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.config import MEASURES, BoostingParams, Period
from tillsight.operators import metrics
from tillsight.operators.filters import customer_lines, filter_by_period
from tillsight.operators.learning import BoostedTrees
from tillsight.plans import prediction
from tillsight.plans.customers import preaggregate_lines
from tillsight.plans.prediction import CustomerModel, Task, TrainingSet
from tillsight.plans.segments import centres_from_table, centres_to_table, rfm_segments
from tillsight.session import run_concurrently
from tillsight.sources.store import Commit, Store, overwrite_table


def write_trained_model(
    commit: Commit, training_set: TrainingSet, task: Task
) -> CustomerModel:
    """Train a model and save it with its evaluation tables.

    These are `predictions` for all customers, their `confusion` counts, the `accuracy` of each
    split, and the `classification_report` of the test split.
    """
    spark = training_set.rows.sparkSession
    model, predictions = prediction.train(training_set, task)

    def save_model() -> None:
        model.trees.save(spark, commit.reserve("trees"))
        commit.replace("centres", centres_to_table(spark, model.centres))
        commit.notes["predictors"] = model.trees.predictors
        commit.notes["model_country"] = task.country
        commit.notes["trained_with"] = f"{task.study} {task.holdout} {task.boosting}"

    def evaluate_model() -> None:
        stored_predictions = commit.replace("predictions", predictions)
        confusion = metrics.confusion_counts(stored_predictions, task.label, ["split"])
        commit.replace_all(
            {
                "confusion": confusion,
                "accuracy": metrics.accuracy(confusion),
                "classification_report": metrics.holdout_report(confusion),
            }
        )

    run_concurrently(spark, [save_model, evaluate_model])
    return model


def train_model(lines: DataFrame, task: Task, model_folder: str) -> Store:
    """Train on the task's study, replacing any model in the folder."""
    store = Store(lines.sparkSession, model_folder)
    training_set = task.training_set(customer_lines(lines, task.country), task.study)
    with store.commit() as commit:
        write_trained_model(commit, training_set, task)
    return store


def load_model(store: Store) -> CustomerModel:
    """Load the model saved in a store."""
    (folder,) = store.paths("trees")
    trees = BoostedTrees.load(store.spark, folder, store.notes["predictors"])
    return CustomerModel(centres_from_table(store.read("centres")), trees)


def ensure_model_store(lines: DataFrame, task: Task, model_folder: str) -> Store:
    """Return the task's model store, first training a model on `lines` if none exists.

    Raises `ValueError` if the saved model belongs to a different task or market.
    """
    store = Store(lines.sparkSession, model_folder)
    if "trees" not in store:
        store = train_model(lines, task, model_folder)
    if tuple(store.notes["predictors"]) != task.predictors:
        raise ValueError(
            f"{model_folder} holds a model for another task than {task.label}"
        )
    if (country := store.notes.get("model_country")) != task.country:
        raise ValueError(
            f"{model_folder} holds a model of {country!r}, not {task.country!r}"
        )
    return store


def load_or_train(lines: DataFrame, task: Task, model_folder: str) -> CustomerModel:
    """Load the task's model, training it first if needed; see `ensure_model_store`."""
    return load_model(ensure_model_store(lines, task, model_folder))


def current_scores(
    lines: DataFrame, task: Task, model_folder: str, period: Period
) -> DataFrame:
    """Predict from behaviour in `period`, which should be as long as the training period."""
    model = load_or_train(lines, task, model_folder)
    return model.score(
        task.behaviour(filter_by_period(customer_lines(lines, task.country), period))
    )


def score_customers(
    lines: DataFrame, task: Task, model_folder: str, period: Period, output_folder: str
) -> DataFrame:
    """Publish `current_scores` as the `scores` table, overwriting any previous scores."""
    return overwrite_table(
        current_scores(lines, task, model_folder, period), output_folder, "scores"
    )


def publish_scorecard(
    lines: DataFrame,
    model_specs: Sequence[tuple[Task, str, Period]],
    output_folder: str,
) -> DataFrame:
    """Publish `scorecard`: each customer's measures and segment, and each model's prediction.

    Each model spec is a (task, model folder, scoring period) tuple. The prediction column is named
    `predicted_<label>`, and is null for customers the model cannot score in that period.
    All tasks must share one market. The lines are scanned once, even if models must be trained.
    """
    (country,) = {task.country for task, _, _ in model_specs}
    periods = [
        p
        for task, _, period in model_specs
        for p in (task.study.observed, task.study.target, period)
    ]
    lines = preaggregate_lines(customer_lines(lines, country), periods)
    score_fns = [partial(current_scores, lines, *spec) for spec in model_specs]
    segmented, *scores = run_concurrently(
        lines.sparkSession, [partial(rfm_segments, lines), *score_fns]
    )
    scorecard = segmented.select("customer_id", *MEASURES, "segment")
    for (task, _, _), scored in zip(model_specs, scores):
        predicted = col("predicted").alias(f"predicted_{task.label}")
        scorecard = scorecard.join(
            scored.select("customer_id", predicted), "customer_id", "left"
        )
    return overwrite_table(scorecard, output_folder, "scorecard")


def select_settings(
    lines: DataFrame,
    task: Task,
    candidates: Sequence[BoostingParams],
    output_folder: str,
    num_folds: int = 3,
) -> Store:
    """Cross-validate hyperparameters, and write `held_out_predictions` and their `comparison`."""
    training_set = task.training_set(customer_lines(lines, task.country), task.study)
    held_out = prediction.cross_validate(training_set, task, candidates, num_folds)
    store = Store(lines.sparkSession, output_folder)
    with store.commit() as commit:
        held_out = commit.replace("held_out_predictions", held_out)
        comparison = prediction.compare_candidates(
            held_out, task, candidates, num_folds
        )
        commit.replace("comparison", comparison)
    return store
