"""Next purchase: predict how soon a customer buys again from a few months of behaviour.

The time to next purchase, `next_purchase_days`, is measured in whole 24-hour periods from the
customer's last observed line (not from the cutoff) to their first line in the target period.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from tillsight import config
from tillsight.config import (
    MEASURES,
    WAIT_CLASSES,
    BoostingParams,
    Period,
    Study,
    WaitClasses,
)
from tillsight.functions.dates import timestamp_ntz_lit, elapsed_days, invoice_day
from tillsight.functions.money import bulk_net_sum
from tillsight.functions.scoring import wait_class
from tillsight.operators.metrics import classification_report, confusion_counts
from tillsight.operators.statistics import correlation_matrix
from tillsight.plans import cadence
from tillsight.plans.customers import merge_totals, with_recency
from tillsight.plans.prediction import CustomerModel, Task, TrainingSet
from tillsight.plans.segments import (
    SCORED_COLUMNS,
    fit_centres,
    with_segment_indicators,
    with_segments,
)
from tillsight.plans.studies import filter_study_lines, assign_study_windows

LABEL = "next_purchase_class"
CLASSES = (0, 1, 2)
PREDICTORS = (*SCORED_COLUMNS, *cadence.CADENCE_COLUMNS)
OUTCOME_COLUMNS = ("next_purchase_days", LABEL)


def with_next_purchase_label(
    customers: DataFrame, classes: WaitClasses = WAIT_CLASSES
) -> DataFrame:
    """Add the days from `last_ts` to `next_ts` (`classes.never` if null) and the class label."""
    days = coalesce(elapsed_days(col("last_ts"), col("next_ts")), lit(classes.never))
    customers = customers.withColumn("next_purchase_days", days)
    return customers.withColumn(LABEL, wait_class(col("next_purchase_days"), classes))


def aggregate_cadence_and_labels(
    sales: DataFrame,
    by: Sequence[str] = (),
    classes: WaitClasses = WAIT_CLASSES,
    period: Period | None = None,
) -> DataFrame:
    """Compute totals, purchase cadence and labels for each observed customer in one aggregation.

    Takes the output of `filter_study_lines`, or the daily rows of `assign_study_windows` with
    `by=["window_id"]`. Passing the observation `period` gives the same result faster (see
    `cadence.collect_purchase_days`).
    """
    is_observed = col("observed")
    # Precompute the day; inside the aggregates, Spark would re-evaluate it for each use.
    sales = sales.withColumn("observed_day", when(is_observed, invoice_day("last_ts")))
    customers = sales.groupBy(*by, "customer_id").agg(
        *merge_totals(is_observed, bulk_net_sum),
        cadence.collect_purchase_days(col("observed_day"), period),
        F.min(when(~is_observed, col("first_ts"))).alias("next_ts"),
    )
    return with_next_purchase_label(
        cadence.with_cadence(customers.filter(col("frequency") > 0)), classes
    )


def wait_labels(sales: DataFrame, classes: WaitClasses = WAIT_CLASSES) -> DataFrame:
    """Return next-purchase labels for observed customers in the output of `filter_study_lines`."""
    customers = aggregate_cadence_and_labels(sales, classes=classes)
    return customers.select("customer_id", "last_ts", "next_ts", *OUTCOME_COLUMNS)


def features_by_window(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute cadence features and labels for the repeat buyers in each study window."""
    customers = cadence.filter_repeat_buyers(
        _aggregate_by_window(lines, windows, count_lines=False)
    )
    return customers.select(
        "window_id", "customer_id", *cadence.CADENCE_COLUMNS, *OUTCOME_COLUMNS
    )


def behaviour(lines: DataFrame) -> DataFrame:
    """Compute RFM and cadence features for repeat buyers. Recency is relative to all customers."""
    all_customers = with_recency(
        cadence.with_cadence(cadence.purchase_histories(lines))
    )
    return cadence.filter_repeat_buyers(all_customers).select(
        "customer_id", *MEASURES, *cadence.CADENCE_COLUMNS
    )


def training_set(
    lines: DataFrame,
    study: Study = config.NEXT_PURCHASE_STUDY,
    classes: WaitClasses = WAIT_CLASSES,
) -> TrainingSet:
    """Build pre-cutoff scored RFM and cadence features, labelled with the next-purchase class."""
    customers = aggregate_cadence_and_labels(
        filter_study_lines(lines, study), classes=classes, period=study.observed
    )
    return _score_repeat_buyers(with_recency(customers))


def next_purchase_correlations(sales: DataFrame) -> DataFrame:
    """Correlate RFM, cadence and days to next purchase over all observed customers.

    Nulls are excluded pairwise. Days to next purchase is null for customers who did not return,
    since the sentinel value would distort the result.
    """
    customers = with_recency(aggregate_cadence_and_labels(sales))
    next_purchase_days = when(col("next_ts").isNotNull(), col("next_purchase_days"))
    columns = (*MEASURES, "day_diff_mean", "day_diff_std", "next_purchase_days")
    return correlation_matrix(
        customers.withColumn("next_purchase_days", next_purchase_days), columns
    )


def baseline_report(sales: DataFrame, classes: WaitClasses = WAIT_CLASSES) -> DataFrame:
    """Evaluate a naive baseline that assumes customers return after their mean purchase interval."""
    customers = cadence.filter_repeat_buyers(
        aggregate_cadence_and_labels(sales, classes=classes)
    )
    predictions = customers.withColumn(
        "predicted", wait_class(col("day_diff_mean"), classes)
    )
    return classification_report(confusion_counts(predictions, LABEL))


def backtest(
    lines: DataFrame,
    windows: DataFrame,
    boosting: BoostingParams = config.NEXT_PURCHASE_BOOSTING,
) -> DataFrame:
    """Train on the earliest window and test on those whose target period is entirely after it.

    A random holdout covers the same season as the training rows; out-of-time validation shows how
    the model degrades. Returns the `role` and prediction counts per window and actual class.
    """
    train_window = windows.orderBy("cutoff_ts", "window_id").first()
    is_train = col("window_id") == lit(train_window and train_window.window_id)
    backtest_windows = windows.filter(
        is_train
        | (col("cutoff_ts") >= timestamp_ntz_lit(train_window and train_window.end_ts))
    )

    customers = with_recency(
        _aggregate_by_window(lines, backtest_windows), ["window_id"]
    )
    training = _score_repeat_buyers(customers.filter(is_train))
    model = CustomerModel.fit(training, PREDICTORS, LABEL, boosting)
    role = when(is_train, "train").otherwise("test").alias("role")
    prediction_counts = [
        count_if(col("predicted") == c).alias(f"predicted_{c}") for c in CLASSES
    ]
    return (
        model.score(cadence.filter_repeat_buyers(customers))
        .groupBy("window_id", LABEL, role)
        .agg(count("*").alias("customers"), *prediction_counts)
    )


def _aggregate_by_window(
    lines: DataFrame, windows: DataFrame, count_lines: bool = True
) -> DataFrame:
    sales = assign_study_windows(lines, windows, daily=True)
    if not count_lines:
        # A constant still identifies customers with an observed line and avoids shuffling counts.
        sales = sales.withColumn("frequency", lit(1))
    return aggregate_cadence_and_labels(sales, ["window_id"])


def _score_repeat_buyers(customers: DataFrame) -> TrainingSet:
    """Fit clusters on all observed customers, then filter to repeat buyers and score them."""
    centres = fit_centres(customers)
    scored = with_segment_indicators(
        with_segments(cadence.filter_repeat_buyers(customers), centres)
    )
    return TrainingSet(
        scored.select("customer_id", *PREDICTORS, *OUTCOME_COLUMNS), centres
    )


TASK = Task(
    label=LABEL,
    predictors=PREDICTORS,
    training_set=training_set,
    behaviour=behaviour,
    study=config.NEXT_PURCHASE_STUDY,
    holdout=config.NEXT_PURCHASE_HOLDOUT,
    boosting=config.NEXT_PURCHASE_BOOSTING,
)
