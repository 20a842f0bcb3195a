"""Classification metrics, all derived from a small DataFrame of confusion matrix counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    inline,
    lit,
    stack,
    struct,
    when,
)

from tillsight.functions.money import ratio
from tillsight.operators.splits import TEST, TRAIN
from tillsight.session import checkpoint

_SCORES = ("precision", "recall", "f1")


def confusion_counts(
    predictions: DataFrame, label: str, by: Sequence[str] = ()
) -> DataFrame:
    """Count `customers` per `actual` and `predicted` class within each `by` group."""
    grouped = predictions.groupBy(*by, col(label).alias("actual"), "predicted")
    return checkpoint(grouped.agg(count("*").alias("customers")))


def accuracy(confusion: DataFrame, by: Sequence[str] = ("split",)) -> DataFrame:
    """Return total `customers`, `correct` predictions and `accuracy` for each `by` group."""
    totals = confusion.groupBy(*by).agg(
        F.sum("customers").alias("customers"), F.sum(_correct_count()).alias("correct")
    )
    return totals.withColumn("accuracy", ratio(col("correct"), col("customers")))


def classification_report(confusion: DataFrame) -> DataFrame:
    """Compute precision, recall, F1 and support per actual or predicted class, treating 0/0 as 0.

    Also includes three summary rows: `macro avg`, `weighted avg` and `accuracy`.
    """
    customer_count = col("customers")
    zero = lit(0).cast("bigint")
    stacked = stack(
        lit(2),
        *(col("actual"), customer_count, zero, _correct_count()),
        *(col("predicted"), zero, customer_count, zero),
    )
    stacked = confusion.select(stacked.alias("label", "actual", "predicted", "hits"))
    actual = F.sum("actual")
    predicted = F.sum("predicted")
    true_positives = F.sum("hits")
    class_metrics = stacked.groupBy(col("label").cast("string").alias("label")).agg(
        coalesce(ratio(true_positives, predicted), lit(0.0)).alias("precision"),
        coalesce(ratio(true_positives, actual), lit(0.0)).alias("recall"),
        ratio(2 * true_positives, actual + predicted).alias("f1"),
        actual.alias("support"),
        true_positives.alias("hits"),
    )

    support = F.sum("support")
    summaries = {
        "macro avg": [avg(score) for score in _SCORES],
        "weighted avg": [
            ratio(F.sum(col(s) * col("support")), support) for s in _SCORES
        ],
        "accuracy": [ratio(true_positives, support)] * len(_SCORES),
    }
    rows = [
        struct(*_report_row(label, scores, support))
        for label, scores in summaries.items()
    ]
    summary = class_metrics.agg(array(*rows).alias("rows")).select(inline("rows"))
    return class_metrics.drop("hits").unionByName(summary.filter(col("support") > 0))


def holdout_report(confusion: DataFrame) -> DataFrame:
    """The classification report of the test split, and a row for the `train accuracy`."""
    train_accuracy = accuracy(confusion.filter(col("split") == TRAIN)).select(
        *_report_row(
            "train accuracy", [col("accuracy")] * len(_SCORES), col("customers")
        )
    )
    return classification_report(confusion.filter(col("split") == TEST)).unionByName(
        train_accuracy
    )


def _correct_count() -> Column:
    return when(col("actual") == col("predicted"), col("customers")).otherwise(0)


def _report_row(label: str, scores: Sequence[Column], support: Column) -> list[Column]:
    score_cols = (score.alias(name) for name, score in zip(_SCORES, scores))
    return [lit(label).alias("label"), *score_cols, support.alias("support")]
