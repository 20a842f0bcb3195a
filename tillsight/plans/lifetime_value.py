"""Lifetime value (LTV): predict a customer's revenue tier from a few months of behaviour.

A customer's lifetime value is simply their net revenue in the target period, `future_revenue`,
with no margin or discounting. It is 0 for churned customers.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, count, lit, percentile_approx, when

from tillsight import config
from tillsight.config import MEASURES, Bins, BoostingParams, Centres, Study
from tillsight.functions.money import MONEY, bulk_net_sum, net_sum
from tillsight.functions.scoring import nearest_centre
from tillsight.operators.kmeans import fit_kmeans
from tillsight.operators.metrics import classification_report, confusion_counts
from tillsight.operators.quantiles import SKETCH_ACCURACY, trim_top_quantile
from tillsight.operators.splits import TEST, TRAIN
from tillsight.operators.statistics import describe_clusters, histograms
from tillsight.plans.customers import merge_totals, rfm_values, with_recency
from tillsight.plans.prediction import CustomerModel, Task, TrainingSet
from tillsight.plans.segments import (
    SCORED_COLUMNS,
    fit_centres,
    with_segment_indicators,
    with_segments,
)
from tillsight.plans.studies import filter_study_lines, assign_study_windows
from tillsight.session import run_concurrently

VALUE_COLUMNS = (*MEASURES, "future_revenue")
TRAINING_COLUMNS = ("customer_id", *SCORED_COLUMNS, "future_revenue", "ltv_cluster")


def study_totals(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute each customer's RFM measures, `future_revenue` and `bought_later` flag in one scan.

    Takes the output of `filter_study_lines`, or of `assign_study_windows` with `by=["window_id"]`.
    Customers seen only in the target period have frequency 0.
    """
    is_observed = col("observed")
    totals = sales.groupBy(*by, "customer_id").agg(
        *merge_totals(is_observed, bulk_net_sum),
        bulk_net_sum(when(~is_observed, col("revenue"))).alias("future_revenue"),
        bool_or(~is_observed).alias("bought_later"),
    )
    return with_recency(totals, by)


def observed_customers(totals: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Select RFM and `future_revenue` from `study_totals` for customers with an observed line."""
    return totals.filter(col("frequency") > 0).select(
        *by, "customer_id", *VALUE_COLUMNS
    )


def value_features(sales: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Aggregate sales into RFM measures and `future_revenue` for each observed customer."""
    return observed_customers(study_totals(sales, by), by)


def features_by_window(lines: DataFrame, windows: DataFrame) -> DataFrame:
    """Compute `value_features` for each study window."""
    return value_features(assign_study_windows(lines, windows), ["window_id"])


def future_revenue_histogram(
    totals: DataFrame, bins: Bins = config.LTV_BINS
) -> DataFrame:
    """Count the target-period buyers in `study_totals` per bin of future revenue."""
    return histograms(totals.filter("bought_later"), {"future_revenue": bins}).drop(
        "measure"
    )


def score_against_value(
    features: DataFrame, centres: Centres, below: int = config.LTV_CHART_LIMIT
) -> DataFrame:
    """Return scatter plot data of overall score against future revenue, one series per segment."""
    points = with_segments(features, centres).filter(col("future_revenue") < below)
    return points.select(
        "customer_id", *MEASURES, "overall_score", "segment", "future_revenue"
    )


def trim_outliers(
    features: DataFrame, quantile: float = config.LTV_TRIM_QUANTILE
) -> DataFrame:
    """Drop the top customers by future revenue, who would otherwise form a tier of their own."""
    return trim_top_quantile(features, "future_revenue", quantile)


def trim_outliers_by_estimate(
    features: DataFrame, quantile: float = config.LTV_TRIM_QUANTILE
) -> tuple[DataFrame, DataFrame]:
    """Trim like `trim_outliers`, but with a single-pass approximate quantile.

    Returns the remaining customers and a one-row summary. The quantile is collected once so that
    both results use the same threshold.
    """
    approx_quantile = percentile_approx("future_revenue", quantile, SKETCH_ACCURACY)
    customer_count, threshold = features.agg(count("*"), approx_quantile).first()
    threshold = lit(threshold).cast(MONEY)
    trimmed = features.filter(col("future_revenue") < threshold)
    summary = trimmed.agg(
        lit(customer_count).cast("bigint").alias("customers"),
        threshold.alias("threshold"),
        count("*").alias("kept_customers"),
        net_sum("future_revenue").alias("kept_revenue"),
    )
    return trimmed, summary


def find_tiers(
    features: DataFrame, tiers: int = config.LTV_TIERS
) -> tuple[DataFrame, Centres]:
    """Trim outliers and add `ltv_cluster`, the k-means tier of future revenue (0 is the lowest).

    Also returns the cluster centres, keyed by `future_revenue`.
    """
    trimmed = trim_outliers(features).drop("threshold")
    centres = fit_kmeans(trimmed, ["future_revenue"], tiers)
    tier = nearest_centre(col("future_revenue"), centres["future_revenue"])
    return trimmed.withColumn("ltv_cluster", tier), centres


def tier_profile(tiered: DataFrame, tiers: int = config.LTV_TIERS) -> DataFrame:
    """Compute summary statistics of future revenue for each tier."""
    profile = describe_clusters(tiered, {"future_revenue": "ltv_cluster"}, tiers)
    return profile.drop("measure").withColumnRenamed("cluster", "ltv_cluster")


def label_features(features: DataFrame) -> TrainingSet:
    """Score `value_features` and label them with tiers. RFM clusters are fitted before trimming."""
    centres, (tiered, tier_centres) = run_concurrently(
        features.sparkSession,
        [partial(fit_centres, features), partial(find_tiers, features)],
    )
    scored = with_segment_indicators(with_segments(tiered, centres))
    return TrainingSet(scored.select(*TRAINING_COLUMNS), {**centres, **tier_centres})


def training_set(lines: DataFrame, study: Study = config.LTV_STUDY) -> TrainingSet:
    """Build scored RFM features from before the cutoff, labelled with the LTV tier after it."""
    return label_features(value_features(filter_study_lines(lines, study)))


def baseline_report(lines: DataFrame, study: Study = config.LTV_STUDY) -> DataFrame:
    """Evaluate a naive baseline that assumes customers keep spending at the same daily rate."""
    tiered, centres = find_tiers(value_features(filter_study_lines(lines, study)))
    projected_revenue = col("revenue") * (
        (study.end - study.cutoff) / (study.cutoff - study.start)
    )
    predictions = tiered.withColumn(
        "predicted", nearest_centre(projected_revenue, centres["future_revenue"])
    )
    return classification_report(confusion_counts(predictions, "ltv_cluster"))


def backtest(
    lines: DataFrame,
    train: Study,
    test: Study,
    boosting: BoostingParams = config.LTV_BOOSTING,
) -> DataFrame:
    """Return each customer's actual and `predicted` tier, with a `role` of train or test.

    Clusters, tiers and trees are all fitted on the training study. Test customers are not trimmed.
    """
    if test.cutoff < train.end:
        raise ValueError(
            f"test outcomes from {test.cutoff} overlap training up to {train.end}"
        )
    training, test_features = run_concurrently(
        lines.sparkSession,
        [
            partial(training_set, lines, train),
            partial(value_features, filter_study_lines(lines, test)),
        ],
    )
    model = CustomerModel.fit(training, SCORED_COLUMNS, "ltv_cluster", boosting)
    tier = nearest_centre(
        col("future_revenue"), training.centres["future_revenue"] or [0]
    )
    customers = (
        training.rows.select(lit(TRAIN).alias("role"), *test_features.columns)
        .unionByName(test_features.withColumn("role", lit(TEST)))
        .withColumn("ltv_cluster", tier)
    )
    return model.score(customers).select(*customers.columns, "predicted")


TASK = Task(
    label="ltv_cluster",
    predictors=SCORED_COLUMNS,
    training_set=training_set,
    behaviour=rfm_values,
    study=config.LTV_STUDY,
    holdout=config.LTV_HOLDOUT,
    boosting=config.LTV_BOOSTING,
)
