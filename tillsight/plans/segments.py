"""RFM segmentation based on ordered clusters of recency, frequency and revenue.

Each measure is clustered independently, without scaling. Clusters are numbered from worst to best,
which for recency means by descending centre. The three cluster indices sum to `overall_score`,
which determines `segment`. Fitting and scoring are separate so centres can be saved and reused.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    get,
    inline,
    lit,
    log1p,
    signum,
    size,
    struct,
    when,
)

from tillsight.config import CLUSTERS_PER_MEASURE, MEASURES, Centres, Period, Study
from tillsight.functions.dates import in_period, year_month
from tillsight.functions.money import mean_amount
from tillsight.functions.scoring import (
    HIGH_VALUE,
    INACTIVE,
    LOW_VALUE,
    MID_VALUE,
    UNSCORED,
    nearest_centre,
    value_segment,
)
from tillsight.operators import kmeans
from tillsight.operators.filters import filter_by_period
from tillsight.operators.joins import lookup_join
from tillsight.operators.learning import with_joint_clusters
from tillsight.operators.statistics import describe_clusters
from tillsight.plans.customers import (
    customer_totals,
    rfm_by_period,
    rfm_values,
    with_recency,
)
from tillsight.session import checkpoint, create_small_dataframe

CLUSTER_COLUMNS = {measure: f"{measure}_cluster" for measure in MEASURES}
INDICATOR_COLUMNS = {
    "segment_high_value": HIGH_VALUE,
    "segment_low_value": LOW_VALUE,
    "segment_mid_value": MID_VALUE,
}
SCORED_COLUMNS = (
    *MEASURES,
    *CLUSTER_COLUMNS.values(),
    "overall_score",
    *INDICATOR_COLUMNS,
)

_LOWER_IS_BETTER = ("recency",)


def fit_centres(customers: DataFrame, k: int = CLUSTERS_PER_MEASURE) -> Centres:
    """Fit k-means to convergence for each measure and return the near-optimal centres."""
    return sort_centres_for_scoring(kmeans.fit_kmeans(customers, MEASURES, k))


def sort_centres_for_scoring(centres: Centres) -> Centres:
    """Sort each measure's centres into scoring order, from worst to best."""
    return {
        m: sorted(values, reverse=m in _LOWER_IS_BETTER)
        for m, values in centres.items()
    }


def with_segments(customers: DataFrame, centres: Centres) -> DataFrame:
    """Add the three cluster columns, `overall_score` and `segment` without fitting or shuffling."""
    return _with_scores(
        customers, {m: nearest_centre(col(m), centres[m]) for m in MEASURES}
    )


def with_segment_indicators(customers: DataFrame) -> DataFrame:
    """One-hot encode `segment`. Always add all three columns to keep the feature schema stable."""
    return customers.withColumns(
        {
            name: (col("segment") == value).cast("int")
            for name, value in INDICATOR_COLUMNS.items()
        }
    )


def rfm_segments(lines: DataFrame) -> DataFrame:
    """Compute RFM measures from invoice lines, then cluster and segment the customers."""
    customers = rfm_values(lines)
    return with_segments(customers, fit_centres(customers))


def rfm_segments_by_group(
    lines: DataFrame, group_col: str, k: int = CLUSTERS_PER_MEASURE
) -> DataFrame:
    """Compute `rfm_segments` for all values of `group_col` at once, fitting each independently."""
    customers = rfm_values(lines, [group_col])
    group_centres = kmeans.fit_kmeans_by_group(customers, group_col, MEASURES, k)

    def assign_cluster(measure: str) -> Column:
        centres = col(f"{measure}_centres")
        midpoints = [(get(centres, i) + get(centres, i + 1)) / 2 for i in range(k - 1)]
        above_midpoint_flags = (
            when(col(measure).cast("double") > mid, 1).otherwise(0) for mid in midpoints
        )
        ascending_index = sum(above_midpoint_flags, lit(0))
        return (
            size(centres) - 1 - ascending_index
            if measure in _LOWER_IS_BETTER
            else ascending_index
        )

    with_centres = lookup_join(customers, group_centres, [group_col])
    scored = _with_scores(
        with_centres, {measure: assign_cluster(measure) for measure in MEASURES}
    )
    return scored.drop(*(f"{measure}_centres" for measure in MEASURES))


def fit_reproducible_centres(
    customers: DataFrame, k: int = CLUSTERS_PER_MEASURE
) -> DataFrame:
    """Fit centres with standard Lloyd's algorithm and return them with their `customers` counts.

    Initialisation is rank-based, so other tools can reproduce the result. Clusters are numbered
    by ascending centre for every measure.
    """
    initial_centres = kmeans.evenly_ranked_values(customers, MEASURES, k)
    return _centres_with_counts(
        customers, kmeans.refit_kmeans(customers, initial_centres, keep_empty=False)
    )


def refit_centres(customers: DataFrame, saved_centres: Centres) -> DataFrame:
    """Refit saved centres on new customers and return `old_centre` and `new_centre` per cluster.

    Empty clusters keep their previous centre, so cluster indices remain stable.
    """
    refitted_centres = kmeans.refit_kmeans(customers, saved_centres, keep_empty=True)
    # Lloyd's algorithm preserves the order of centres in one dimension, so match them by rank.
    aligned_centres = {
        m: [refitted_centres[m][sorted(values).index(c)] for c in values]
        for m, values in saved_centres.items()
    }
    old_centres = centres_to_table(
        customers.sparkSession, saved_centres
    ).withColumnRenamed("centre", "old_centre")
    new_centres = _centres_with_counts(customers, aligned_centres).withColumnRenamed(
        "centre", "new_centre"
    )
    return old_centres.join(new_centres, ["measure", "cluster"])


def centres_to_table(spark: SparkSession, centres: Centres) -> DataFrame:
    """Convert centres to a DataFrame of `measure`, `cluster` and `centre` for saving."""
    rows = [
        (m, i, float(c)) for m, values in centres.items() for i, c in enumerate(values)
    ]
    return create_small_dataframe(
        spark, rows, "measure string, cluster int, centre double"
    )


def centres_from_table(table: DataFrame) -> Centres:
    """Collect a small table of `measure` and `centre` and return the centres in scoring order."""
    rows = table.select("measure", "centre").collect()
    return sort_centres_for_scoring(
        {m: [row.centre for row in rows if row.measure == m] for m in MEASURES}
    )


def compute_elbow_curve(
    customers: DataFrame, measure: str, k_values: Sequence[int] = range(1, 10)
) -> DataFrame:
    """Return a measure's clusters for each k, with the total sum of squared errors `sse` per k."""
    ranges = kmeans.kmeans_ranges(customers, measure, k_values)
    ranges = ranges.withColumn("sse", F.sum("sse").over(Window.partitionBy("k")))
    return ranges.withColumnsRenamed(
        {"low": f"min_{measure}", "high": f"max_{measure}"}
    )


def revenue_bands(lines: DataFrame, k: int = CLUSTERS_PER_MEASURE) -> DataFrame:
    """Cluster all customers into `k` revenue ranges, within 5% of the minimum squared error."""
    customers = checkpoint(customer_totals(lines).select("revenue"))
    ranges = kmeans.kmeans_ranges(customers, "revenue", [k]).drop("k")
    return ranges.withColumnsRenamed({"low": "min_revenue", "high": "max_revenue"})


def cluster_profiles(segmented: DataFrame, k: int = CLUSTERS_PER_MEASURE) -> DataFrame:
    """Return per-cluster summary statistics for each measure."""
    return describe_clusters(segmented, CLUSTER_COLUMNS, k)


def score_profile(segmented: DataFrame) -> DataFrame:
    """Return the customer count and mean RFM measures for each overall score."""
    customer_count = count("*")
    means = [mean_amount(F.sum(m), customer_count).alias(f"avg_{m}") for m in MEASURES]
    return segmented.groupBy("overall_score").agg(
        customer_count.alias("customers"), *means
    )


def fit_joint_clusters(
    customers: DataFrame, k: int = CLUSTERS_PER_MEASURE
) -> DataFrame:
    """Cluster on all three measures jointly, numbering `cluster` by ascending mean revenue.

    A signed log transform reduces skew; otherwise each long tail would form its own cluster.
    """
    values = [col(measure).cast("double") for measure in MEASURES]
    features = [signum(value) * log1p(F.abs(value)) for value in values]
    return with_joint_clusters(customers, features, k, order_by="revenue")


def segment_migration(
    lines: DataFrame, from_period: Period, to_period: Period, centres: Centres
) -> DataFrame:
    """Count customers by `from_segment` and `to_segment`.

    Customers with no invoice lines in a period are `Inactive` for that period.
    """
    from_date = from_period.end.date()
    to_date = to_period.end.date()
    if from_date >= to_date:
        raise ValueError(
            "the later period must end on a later day than the earlier one"
        )
    segmented = with_segments(
        rfm_by_period(lines, {from_date: from_period, to_date: to_period}), centres
    )

    def get_segment(as_of) -> Column:
        score = F.max(when(col("as_of") == as_of, col("overall_score")))
        return coalesce(value_segment(score), lit(INACTIVE))

    transitions = segmented.groupBy("customer_id").agg(
        get_segment(from_date).alias("from_segment"),
        get_segment(to_date).alias("to_segment"),
    )
    return transitions.groupBy("from_segment", "to_segment").agg(
        count("*").alias("customers")
    )


def monthly_kpis_by_segment(
    lines: DataFrame, study: Study, centres: Centres
) -> DataFrame:
    """Segment customers on the observation period and compute KPIs per segment and target month.

    Customers with no lines in the observation period are assigned to the `Unscored` segment.
    """
    target_month = when(in_period(study.target), year_month()).alias("month")
    totals = customer_totals(filter_by_period(lines, study.whole), [target_month])
    totals = checkpoint(totals.drop("first_ts"))
    observed_rfm = with_recency(totals.filter(col("month").isNull()))
    segments = with_segments(observed_rfm, centres).select("customer_id", "segment")
    return (
        totals.filter(col("month").isNotNull())
        .join(segments, "customer_id", "left")
        .fillna(UNSCORED, ["segment"])
        .groupBy("segment", col("month").alias("year_month"))
        .agg(
            count("*").alias("active_customers"),
            F.sum("revenue").alias("month_revenue"),
        )
    )


def _with_scores(
    customers: DataFrame, cluster_exprs: Mapping[str, Column]
) -> DataFrame:
    score = sum((col(column) for column in CLUSTER_COLUMNS.values()), lit(0))
    return (
        customers.withColumns(
            {CLUSTER_COLUMNS[m]: expr for m, expr in cluster_exprs.items()}
        )
        .withColumn("overall_score", score)
        .withColumn("segment", value_segment(col("overall_score")))
    )


def _centres_with_counts(customers: DataFrame, centres: Centres) -> DataFrame:
    """Return the `centres_to_table` rows with the count of `customers` nearest to each centre."""
    assignments = [
        struct(lit(m).alias("measure"), nearest_centre(col(m), values).alias("cluster"))
        for m, values in centres.items()
    ]
    join_keys = ["measure", "cluster"]
    cluster_sizes = (
        customers.select(inline(array(*assignments))).groupBy(join_keys).count()
    )
    table = centres_to_table(customers.sparkSession, centres).join(
        cluster_sizes, join_keys, "left"
    )
    return table.select(
        *join_keys, "centre", coalesce("count", lit(0)).alias("customers")
    )
