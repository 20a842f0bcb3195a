"""Training, scoring and model selection, shared by the lifetime-value and next-purchase tasks.

Clusters and tiers are found on all of a study's customers before the holdout is drawn, so test
rows influence those boundaries, though never the trees.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace
from functools import partial, reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, desc, lit, rank, row_number, struct, when

from tillsight.config import (
    HOME_MARKET,
    BoostingParams,
    Centres,
    Holdout,
    Period,
    Study,
)
from tillsight.operators.filters import filter_by_period
from tillsight.operators.learning import BoostedTrees
from tillsight.operators.metrics import accuracy, confusion_counts
from tillsight.operators.splits import TRAIN, with_folds, with_holdouts
from tillsight.operators.statistics import distribution_drift
from tillsight.plans.segments import with_segment_indicators, with_segments
from tillsight.session import run_concurrently, create_small_dataframe


class TrainingSet(NamedTuple):
    """Labelled customers and the centres used to assign their clusters."""

    rows: DataFrame
    centres: Centres


@dataclass(frozen=True)
class Task:
    """A customer prediction task. Use `dataclasses.replace` to change a setting.

    `training_set` builds labelled customers from lines and a study. `behaviour` builds the
    features needed for scoring from the lines of an observation period alone. A model is trained
    on, and applied to, the customers of one `country`.
    """

    label: str
    predictors: tuple[str, ...]
    training_set: Callable[[DataFrame, Study], TrainingSet]
    behaviour: Callable[[DataFrame], DataFrame]
    study: Study
    holdout: Holdout
    boosting: BoostingParams
    country: str = HOME_MARKET

    def adjusted(
        self, country: str, study: Study, num_trees: int | None = None
    ) -> Task:
        """Return a copy with the given country, study and, optionally, number of trees."""
        return replace(
            self,
            country=country,
            study=study,
            boosting=self.boosting.with_trees(num_trees),
        )


@dataclass(frozen=True)
class CustomerModel:
    """Boosted trees and the cluster centres they were trained with, so scoring needs no refit."""

    centres: Centres
    trees: BoostedTrees

    @classmethod
    def fit(
        cls,
        training: TrainingSet,
        predictors: Sequence[str],
        label: str,
        boosting: BoostingParams,
    ) -> CustomerModel:
        """Fit on every row of the training set."""
        return cls(
            training.centres,
            BoostedTrees.fit(training.rows, predictors, label, boosting),
        )

    def score(self, features: DataFrame) -> DataFrame:
        """Add clusters, score and segment from the model's centres, and its `predicted` class."""
        return self.trees.predict(
            with_segment_indicators(with_segments(features, self.centres))
        )


def train(training: TrainingSet, task: Task) -> tuple[CustomerModel, DataFrame]:
    """Fit on the training split. Returns the model, and all rows with `split` and `predicted`."""
    rows = with_holdouts(training.rows, {"split": task.holdout})
    train_split = training._replace(rows=rows.filter(col("split") == TRAIN))
    model = CustomerModel.fit(train_split, task.predictors, task.label, task.boosting)
    return model, model.trees.predict(rows)


def feature_importance(spark: SparkSession, model: CustomerModel) -> DataFrame:
    """Rank predictors by their share of the trees' split gain, averaged over the classes.

    `top_class` is the class for which the predictor is most important. Importance is split between
    predictors that are derived from each other, such as revenue and its cluster.
    """
    by_feature = model.trees.importances(spark).groupBy("feature")
    top_class = when(
        F.max("importance") > 0, F.max(struct("importance", "class"))["class"]
    )
    mean_importances = by_feature.agg(
        avg("importance").alias("importance"), top_class.alias("top_class")
    )
    rank_window = Window.orderBy(desc("importance"), "feature")
    return mean_importances.withColumn("position", row_number().over(rank_window))


def predictor_drift(lines: DataFrame, task: Task, period: Period) -> DataFrame:
    """Compute `distribution_drift` of each raw predictor from the task's study to a later period.

    Labels take months to arrive, so this is the earliest sign that a model needs retraining.
    """
    periods = (task.study.observed, period)
    feature_jobs = [
        partial(task.behaviour, filter_by_period(lines, p)) for p in periods
    ]
    reference, current = run_concurrently(lines.sparkSession, feature_jobs)
    return distribution_drift(
        reference, current, [c for c in reference.columns if c in task.predictors]
    )


def cross_validate(
    training: TrainingSet,
    task: Task,
    candidates: Sequence[BoostingParams],
    num_folds: int,
) -> DataFrame:
    """Return out-of-fold predictions for every customer and `candidate` (index in `candidates`)."""
    rows = with_folds(training.rows, num_folds, task.holdout.seed)
    train_filters = [col("fold") != fold for fold in range(num_folds)]
    models = BoostedTrees.fit_each(
        rows, task.predictors, task.label, candidates, train_filters
    )
    fold_predictions = [
        model.predict(rows.filter(col("fold") == fold)).select(
            lit(candidate).alias("candidate"),
            "fold",
            "customer_id",
            task.label,
            "predicted",
        )
        for candidate, fold_models in enumerate(models)
        for fold, model in enumerate(fold_models)
    ]
    return reduce(DataFrame.unionByName, fold_predictions)


def compare_candidates(
    predictions: DataFrame,
    task: Task,
    candidates: Sequence[BoostingParams],
    num_folds: int,
) -> DataFrame:
    """Compute accuracy per candidate and fold.

    The candidate with the most `correct` predictions is marked `chosen`; ties go to the first.
    """
    keys = ["candidate", "fold"]
    grid = create_small_dataframe(
        predictions.sparkSession,
        [
            (index, params.max_depth, fold, params.learning_rate)
            for index, params in enumerate(candidates)
            for fold in range(num_folds)
        ],
        "candidate int, max_depth int, fold int, learning_rate double",
    )
    scores = accuracy(confusion_counts(predictions, task.label, keys), keys)
    scores = grid.join(scores, keys, "left").fillna(0, ["customers", "correct"])
    scores = scores.withColumn(
        "total", F.sum("correct").over(Window.partitionBy("candidate"))
    )
    is_best = rank().over(Window.orderBy(desc("total"), "candidate")) == 1
    return scores.select(
        *("max_depth", "fold", "learning_rate"),
        col("customers").alias("test_rows"),
        *("correct", "accuracy"),
        is_best.alias("chosen"),
    )
