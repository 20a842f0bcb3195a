"""Retrain a model on newer sales, and promote it only if it outperforms the current model.

    model/                  the immutable `original` version
    model/versions/NAME/    one model folder per candidate
    model/registry/         the `decisions` table and the name of the promoted version

A candidate's version is derived from its settings and training data, and the model is committed
before the comparison. An interrupted or repeated run therefore reuses it without duplicating it.
"""

from __future__ import annotations

import hashlib
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_xor, col, count_if, lit, xxhash64

from tillsight.jobs.models import load_model, load_or_train, write_trained_model
from tillsight.operators.filters import customer_lines
from tillsight.operators.splits import TEST
from tillsight.plans.prediction import CustomerModel, Task
from tillsight.session import run_concurrently, create_small_dataframe
from tillsight.sources.store import Store

ORIGINAL_VERSION = "original"

_DECISION_SCHEMA = (
    "version string, compared_with string, test_customers bigint, current_accuracy double, "
    "candidate_accuracy double, promoted boolean"
)


def retrain(
    lines: DataFrame,
    task: Task,
    model_folder: str,
    original: tuple[DataFrame, Task],
    current: str = ORIGINAL_VERSION,
) -> DataFrame:
    """Train a candidate for `task` and compare it with `current` on the candidate's holdout set.

    `original` holds the lines and task used to train the initial model if the folder has none.
    Each model scores with its own centres, and a tie keeps the `current` version.

    Returns the customers with `split`, `current_predicted`, `candidate_predicted` and `promoted`.
    """
    spark, (original_lines, original_task) = lines.sparkSession, original
    if original_task.country != task.country:
        raise ValueError(
            f"a model of {original_task.country!r} is no match for {task.country!r}"
        )

    def get_current_model() -> CustomerModel:
        original_model = load_or_train(original_lines, original_task, model_folder)
        return (
            original_model
            if current == ORIGINAL_VERSION
            else load_version(spark, model_folder, current)
        )

    new_lines = customer_lines(lines, task.country)
    steps = [
        get_current_model,
        partial(_ensure_candidate_model, new_lines, task, model_folder),
    ]
    if current == ORIGINAL_VERSION and "trees" not in Store(spark, model_folder):
        current_model, (version, candidate_store) = run_concurrently(spark, steps)
    else:
        # Run sequentially: a saved model must pass validation before a candidate is written.
        current_model, (version, candidate_store) = (step() for step in steps)

    scored = candidate_store.read("predictions").withColumnRenamed(
        "predicted", "candidate_predicted"
    )
    scored = current_model.score(scored).withColumnRenamed(
        "predicted", "current_predicted"
    )
    correct_exprs = (
        count_if(scored[f"{m}_predicted"] == scored[task.label])
        for m in ("current", "candidate")
    )
    test_size, *correct_counts = (
        scored.filter(col("split") == TEST).agg(F.count("*"), *correct_exprs).first()
    )
    promoted = correct_counts[1] > correct_counts[0]

    accuracies = [count / test_size if test_size else None for count in correct_counts]
    decision = create_small_dataframe(
        spark, [(version, current, test_size, *accuracies, promoted)], _DECISION_SCHEMA
    )
    registry = Store(spark, f"{model_folder}/registry")
    if (
        "decisions" not in registry
        or registry.read("decisions", only=decision).isEmpty()
    ):
        with registry.commit(promoted=version if promoted else current) as commit:
            commit.upsert("decisions", decision, ["version", "compared_with"])
    return scored.withColumn("promoted", lit(promoted))


def read_promotion_decisions(spark: SparkSession, model_folder: str) -> DataFrame:
    """Return each candidate `version` with both models' test accuracy and its `promoted` flag."""
    return Store(spark, f"{model_folder}/registry").read("decisions")


def promoted_version(spark: SparkSession, model_folder: str) -> str:
    """Return the model version selected by the latest comparison."""
    return Store(spark, f"{model_folder}/registry").notes.get(
        "promoted", ORIGINAL_VERSION
    )


def version_folder(model_folder: str, version: str) -> str:
    """Return a version's path, which can be passed to any job that takes a model folder."""
    return (
        str(model_folder)
        if version == ORIGINAL_VERSION
        else f"{model_folder}/versions/{version}"
    )


def load_version(spark: SparkSession, model_folder: str, version: str) -> CustomerModel:
    """Load a saved model version, whether or not it was promoted."""
    return load_model(Store(spark, version_folder(model_folder, version)))


def _ensure_candidate_model(
    lines: DataFrame, task: Task, model_folder: str
) -> tuple[str, Store]:
    training_set = task.training_set(lines, task.study)
    data_hash = training_set.rows.agg(
        bit_xor(xxhash64(*training_set.rows.columns))
    ).first()[0]
    fingerprint = (
        f"{task.country} {task.study} {task.holdout} {task.boosting} {data_hash}"
    )
    version = f"{task.study.cutoff:%Y-%m-%d}-{hashlib.sha256(fingerprint.encode()).hexdigest()[:12]}"
    store = Store(lines.sparkSession, version_folder(model_folder, version))
    if "trees" not in store:
        with store.commit() as commit:
            write_trained_model(commit, training_set, task)
    return version, store
