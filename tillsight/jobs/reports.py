"""The four end-to-end jobs, from CSV exports to each analysis's published tables.

Each `run_*` function loads the exports in `source`, a folder or an `Exports`, and publishes the
loaded data and results to `output_folder` in one commit, so a rerun replaces them atomically.
Each `write_*` function runs only the analysis, on lines that are already loaded.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from tillsight import config
from tillsight.config import HOME_MARKET, BoostingParams, Study
from tillsight.jobs.load import write_records
from tillsight.jobs.models import write_trained_model
from tillsight.operators.filters import customer_lines
from tillsight.operators.statistics import histograms, label_correlations
from tillsight.plans import kpis, lifetime_value, next_purchase, segments
from tillsight.plans.customers import rfm_values
from tillsight.plans.studies import filter_study_lines
from tillsight.session import checkpoint, run_concurrently
from tillsight.sources.exports import Exports, open_exports
from tillsight.sources.store import Commit, Store


def run_monthly_kpis(
    spark: SparkSession,
    source: str | Exports,
    output_folder: str,
    country: str = HOME_MARKET,
    unfinished_month: int = config.UNFINISHED_MONTH,
) -> Store:
    """Load the exports and compute monthly KPIs; see `write_monthly_kpis`."""
    return _load_and_analyse(
        spark, source, output_folder, write_monthly_kpis, country, unfinished_month
    )


def run_segmentation(
    spark: SparkSession,
    source: str | Exports,
    output_folder: str,
    country: str = HOME_MARKET,
) -> Store:
    """Load the exports and segment customers by RFM score; see `write_segmentation`."""
    return _load_and_analyse(spark, source, output_folder, write_segmentation, country)


def run_ltv_prediction(
    spark: SparkSession,
    source: str | Exports,
    output_folder: str,
    country: str = HOME_MARKET,
    study: Study = config.LTV_STUDY,
    boosting: BoostingParams = config.LTV_BOOSTING,
) -> Store:
    """Load the exports, then train and evaluate an LTV tier model; see `write_ltv_prediction`."""
    return _load_and_analyse(
        spark, source, output_folder, write_ltv_prediction, country, study, boosting
    )


def run_next_purchase_prediction(
    spark: SparkSession,
    source: str | Exports,
    output_folder: str,
    country: str = HOME_MARKET,
    study: Study = config.NEXT_PURCHASE_STUDY,
    boosting: BoostingParams = config.NEXT_PURCHASE_BOOSTING,
) -> Store:
    """Load the exports and model time to next purchase; see `write_next_purchase_prediction`."""
    settings = country, study, boosting
    return _load_and_analyse(
        spark, source, output_folder, write_next_purchase_prediction, *settings
    )


def write_monthly_kpis(
    commit: Commit,
    lines: DataFrame,
    country: str,
    unfinished_month: int = config.UNFINISHED_MONTH,
) -> DataFrame:
    """Write `monthly_kpis`, and `growth` for the months before `unfinished_month`.

    Returns each month's number of `lines` and their `revenue`, across all markets.
    """
    monthly_kpis = checkpoint(kpis.monthly_kpis(lines, country, keep=["lines"]))
    commit.replace("monthly_kpis", monthly_kpis.drop("lines"))
    commit.replace("growth", kpis.growth_series(monthly_kpis, unfinished_month))
    return monthly_kpis.select("lines", "revenue")


def write_segmentation(commit: Commit, lines: DataFrame, country: str) -> None:
    """Write the scored `customers`, their cluster `centres` and supporting reports.

    The reports are `histograms` of the measures, the recency `elbow` curve for choosing the number
    of clusters, `cluster_profiles` and the `score_profile`.
    """
    spark = lines.sparkSession
    customers = rfm_values(customer_lines(lines, country))
    centres = segments.fit_centres(customers)
    scored = segments.with_segments(customers, centres)
    commit.replace_all(
        {
            "customers": scored,
            "centres": segments.centres_to_table(spark, centres),
            "histograms": histograms(customers, config.RFM_BINS),
            "elbow": segments.compute_elbow_curve(customers, "recency"),
            "cluster_profiles": segments.cluster_profiles(scored),
            "score_profile": segments.score_profile(scored),
        }
    )


def write_ltv_prediction(
    commit: Commit,
    lines: DataFrame,
    country: str,
    study: Study = config.LTV_STUDY,
    boosting: BoostingParams = config.LTV_BOOSTING,
) -> None:
    """Write an LTV tier model (see `write_trained_model`) and the reports that explain its label.

    The reports are the `future_revenue_histogram`, the plot data `score_against_value`, the
    `tier_profile` and `label_correlations` (each column's correlation with the tier).
    """
    lines = customer_lines(lines, country)
    task = replace(lifetime_value.TASK, country=country, study=study, boosting=boosting)
    totals = lifetime_value.study_totals(filter_study_lines(lines, study))
    features = lifetime_value.observed_customers(totals)
    training_set = lifetime_value.label_features(features)
    labelled, centres = training_set

    def write_reports() -> None:
        commit.replace_all(
            {
                "future_revenue_histogram": lifetime_value.future_revenue_histogram(
                    totals
                ),
                "score_against_value": lifetime_value.score_against_value(
                    features, centres
                ),
                "tier_profile": lifetime_value.tier_profile(labelled),
                "label_correlations": label_correlations(
                    labelled, labelled.columns, task.label
                ),
            }
        )

    run_concurrently(
        lines.sparkSession,
        [write_reports, lambda: write_trained_model(commit, training_set, task)],
    )


def write_next_purchase_prediction(
    commit: Commit,
    lines: DataFrame,
    country: str,
    study: Study = config.NEXT_PURCHASE_STUDY,
    boosting: BoostingParams = config.NEXT_PURCHASE_BOOSTING,
) -> None:
    """Write the `training_set` and a time-to-next-purchase model (see `write_trained_model`)."""
    training_set = next_purchase.training_set(customer_lines(lines, country), study)
    stored_training_set = training_set._replace(
        rows=commit.replace("training_set", training_set.rows)
    )
    task = replace(next_purchase.TASK, country=country, study=study, boosting=boosting)
    write_trained_model(commit, stored_training_set, task)


def _load_and_analyse(
    spark: SparkSession,
    source: str | Exports,
    output_folder: str,
    analysis: Callable[..., object],
    *settings,
) -> Store:
    store = Store(spark, output_folder)
    with store.commit() as commit:
        analysis(commit, write_records(commit, open_exports(spark, source)), *settings)
    return store
