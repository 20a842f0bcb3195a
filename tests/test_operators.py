"""Test the generic operators on small synthetic tables with ties, nulls and skewed keys."""

import random
from collections import Counter
from decimal import Decimal
from itertools import accumulate

import numpy as np
import pytest
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    spark_partition_id,
    sqrt,
    when,
)

from tests import brute_force
from tests.checks import assert_converged, assert_same_rows, collect_rows, sorted_tuples
from tillsight.config import Bins, Holdout
from tillsight.operators import joins, kmeans, metrics, ranking, splits, statistics
from tillsight.operators.distribution import answer_exactly
from tillsight.operators.learning import with_joint_clusters
from tillsight.operators.quantiles import quantile, trim_top_quantile
from tillsight.session import create_small_dataframe

pytestmark = pytest.mark.usefixtures("many_partitions")


@pytest.fixture
def column(spark):
    def create_decimal_df(values):
        rows = [(None if value is None else Decimal(value),) for value in values]
        return create_small_dataframe(spark, rows, "x decimal(38,4)")

    return create_decimal_df


def generate_long_tailed_amounts(count: int, seed: int) -> list[Decimal]:
    rng = random.Random(seed)
    amounts = [
        Decimal(round(rng.lognormvariate(14, 1) - 3e5)) / 10_000 for _ in range(count)
    ]
    return amounts + [Decimal(0)] * (count // 2)


@pytest.mark.parametrize("how", joins.JOIN_TYPES)
def test_all_join_strategies_match_plain_join(spark, how):
    keys = [1] * 300 + [None] * 100 + list(range(50))
    df = create_small_dataframe(
        spark, [(key, "same") for key in keys], "key bigint, note string"
    )
    lookup_df = create_small_dataframe(
        spark, [(1, "a"), (1, "b"), (2, "c"), (None, "d")], "key int, name string"
    )
    expected_df = df.join(lookup_df, "key", how)
    assert_same_rows(joins.lookup_join(df, lookup_df, ["key"], how), expected_df)
    assert_same_rows(
        joins.lookup_join(df, lookup_df, ["key"], how, broadcast_bytes=0), expected_df
    )
    assert_same_rows(
        joins.salted_join(df, lookup_df, ["key"], how, rows_per_salt=20), expected_df
    )


def test_with_position_distributes_tied_rows_across_partitions(spark):
    df = spark.range(0, 6000, 1, 8).select(
        when(col("id") % 4 == 0, col("id")).alias("x")
    )
    numbered_df = ranking.with_position(df, [asc_nulls_last("x")])
    rows = collect_rows(numbered_df.withColumn("partition", spark_partition_id()))
    assert [row["position"] for row in rows] == list(range(1, 6001))
    assert [row["x"] for row in rows] == [*range(0, 6000, 4), *[None] * 4500]
    assert max(Counter(row["partition"] for row in rows).values()) < 1500


def test_running_totals_accumulate_across_range_partitions(column):
    values = sorted(generate_long_tailed_amounts(500, seed=1), reverse=True)
    totals_df = ranking.with_running_total(
        column(values).repartition(5), [desc("x")], "x"
    )
    expected = [
        (n + 1, total, sum(values)) for n, total in enumerate(accumulate(values))
    ]
    assert (
        sorted_tuples(totals_df, "position", "running_total", "grand_total") == expected
    )


def test_rank_groups_by_mean_breaks_ties_by_label_in_both_directions(spark):
    amounts = {
        "b": ["0.1"] * 3,
        "a": ["0.1"],
        "": ["50"],
        "é": ["-5", "1"],
        None: ["7"],
    }
    rows = [(label, Decimal(x)) for label, values in amounts.items() for x in values]
    df = create_small_dataframe(spark, rows, "label string, x decimal(38,4)")
    ranked_df = ranking.rank_groups_by_mean(df, "label", "x")
    ranks = set(sorted_tuples(ranked_df, "label", "rank_ascending", "rank_descending"))
    assert ranks == {("é", 0, 3), ("a", 1, 1), ("b", 2, 2), ("", 3, 0)}


@pytest.mark.parametrize(
    ("values", "q", "kept"),
    [
        ([1, 2, 3, 10, None], 0.99, [(1, 9.79), (2, 9.79), (3, 9.79)]),
        ([1, 2, 2, 2, 3], 0.5, [(1, 2.0)]),
        ([5, 5, 5], 0.99, []),
        ([], 0.99, []),
    ],
)
def test_trim_keeps_only_values_strictly_below_quantile(column, values, q, kept):
    assert sorted_tuples(trim_top_quantile(column(values), "x", q)) == kept


def test_dense_column_quantile_is_exact_with_small_histogram(spark):
    df = spark.range(10**15, 10**15 + 1_000_001)

    def get_quantile_and_cell_count(_, histogram):
        return quantile(histogram, 0.37).ceiling, len(histogram.cells)

    value, cell_count = answer_exactly(
        df, {"id": col("id")}, get_quantile_and_cell_count
    )["id"]
    assert value == 10**15 + 370_000
    assert cell_count < 10_000


def test_rejects_column_types_that_would_lose_precision(spark):
    with pytest.raises(TypeError, match="double"):
        trim_top_quantile(spark.range(3).select(sqrt("id").alias("x")), "x", 0.5)


def test_kmeans_on_simple_inputs(column):
    pairs_df = column([1, 2, 11, 12, 21, 22, 31, 32, None])
    assert kmeans.fit_kmeans(pairs_df, ["x"], 4) == {"x": [1.5, 11.5, 21.5, 31.5]}
    assert kmeans.fit_kmeans(column([7, 7, 9]), ["x"], 4) == {"x": [7, 9]}
    assert kmeans.fit_kmeans(column([]), ["x"], 4) == {"x": []}
    sse_df = kmeans.kmeans_ranges(pairs_df, "x", [1, 4]).groupBy("k").sum("sse")
    assert sorted_tuples(sse_df) == [(1, pytest.approx(1002)), (4, pytest.approx(2))]


def test_kmeans_converges_and_is_independent_of_partitioning(column):
    values = generate_long_tailed_amounts(20_000, seed=2)
    centres = kmeans.fit_kmeans(column(values).coalesce(1), ["x"], 4)["x"]
    assert (
        kmeans.fit_kmeans(column(values[::-1]).repartition(7), ["x"], 4)["x"] == centres
    )
    assert brute_force.lloyd_kmeans(values, centres, iterations=1)[0] == centres


@pytest.mark.parametrize("keep_empty", [False, True])
def test_refit_kmeans_matches_lloyds_algorithm(column, keep_empty):
    values = generate_long_tailed_amounts(5_000, seed=3)
    initial_centres = [-9e6, 1.0, 2.0, 50.0]
    refitted_centres = kmeans.refit_kmeans(
        column(values), {"x": initial_centres}, keep_empty
    )
    assert (
        refitted_centres["x"]
        == brute_force.lloyd_kmeans(values, initial_centres, keep_empty)[0]
    )


def test_grouped_kmeans_matches_separate_fit_per_group(spark, column):
    groups = {
        "big": generate_long_tailed_amounts(30_000, seed=4),
        "": generate_long_tailed_amounts(40, seed=5),
        "one": [Decimal(3)],
    }
    rows = [(name, x) for name, values in groups.items() for x in values] + [
        (None, Decimal(1))
    ]
    df = create_small_dataframe(spark, rows, "name string, x decimal(38,4)")
    expected = {
        name: kmeans.fit_kmeans(column(values), ["x"], 4)["x"]
        for name, values in groups.items()
    }
    assert (
        dict(sorted_tuples(kmeans.fit_kmeans_by_group(df, "name", ["x"], 4)))
        == expected
    )


@pytest.mark.parametrize(
    "points",
    [
        [(1, 5)] * 9,
        [(1, 5)] * 200 + [(2, 5), (3, 5)],
        [(0, 0)] * 300 + [(1, 0), (2, 0), (10**6, 1)],
        [(x, x * x % 17) for x in range(200)],
    ],
)
def test_joint_clustering_populates_as_many_clusters_as_possible(spark, points):
    rows = [(customer_id, *point) for customer_id, point in enumerate(points)]
    df = create_small_dataframe(spark, rows, "customer_id int, x int, y int")
    clustered_rows = sorted_tuples(
        with_joint_clusters(df, [col("x"), col("y")], 4, order_by="x")
    )
    points = np.array(points, float)
    scaled_points = (points - points.mean(axis=0)) / np.where(
        points.std(axis=0), points.std(axis=0), 1
    )
    centres = assert_converged(
        scaled_points, [row[-1] for row in clustered_rows], 4, tolerance=0.01
    )
    assert list(centres[:, 0]) == sorted(centres[:, 0])


def test_histogram_bins_round_down_and_upper_limit_is_exclusive(column):
    df = column(["-0.0001", 0, "9.9999", 10, 20, None])
    histogram_df = statistics.histograms(df, {"x": Bins(10, below=20)})
    assert sorted_tuples(histogram_df) == [("x", -10, 1), ("x", 0, 2), ("x", 10, 1)]


def test_histogram_clamps_values_below_range_to_lowest_bin(column):
    histogram_df = statistics.histograms(
        column([-(10**25), 10**25, 5]), {"x": Bins(100, below=1000)}
    )
    assert sorted_tuples(histogram_df) == [
        ("x", -9_223_372_036_854_775_800, 1),
        ("x", 0, 1),
    ]


def test_drift_is_zero_for_equal_distributions_and_null_for_empty_baseline(column):
    def compute_drift(baseline, current):
        return sorted_tuples(
            statistics.distribution_drift(
                column(baseline), column(current), ["x"], bins=2
            )
        )

    assert compute_drift([1, 2, None], [1, 1, 2, 2]) == [("x", 1.5, 1.5, 0)]
    psi = (0.25 - 0.5) * np.log(0.5) + (1 - 0.5) * np.log(2)
    assert compute_drift([1, 2], [9, 9]) == [("x", 1.5, 9, pytest.approx(psi))]
    assert compute_drift([], [3]) == [("x", None, 3, None)]


def test_correlations_use_complete_pairs_and_skip_constants(spark):
    rows = [
        (1, 2.0, 0.1, None),
        (2, 1.0, 0.1, None),
        (3, None, 0.1, None),
        (7, -4.0, 0.1, None),
    ]
    df = create_small_dataframe(
        spark, rows * 3, "a int, b double, same double, none double"
    )
    matrix = {
        r[:2]: r[2:]
        for r in sorted_tuples(statistics.correlation_matrix(df, df.columns))
    }
    assert len(matrix) == 16
    assert matrix["a", "b"] == matrix["b", "a"] == (9, pytest.approx(-1))
    assert matrix["a", "b"][1] >= -1
    assert matrix["a", "a"] == (12, 1)
    assert matrix["a", "same"] == matrix["same", "same"] == (12, None)
    assert matrix["none", "b"] == (0, None)


def test_holdouts_are_exactly_sized_uniform_and_independent(spark):
    holdouts = {
        "few": Holdout(0.05, 56),
        "many": Holdout(0.2, 44),
        "none": Holdout(0, 1),
    }
    customers_df = spark.range(-100, 19_901).toDF("customer_id")
    rows = sorted_tuples(splits.with_holdouts(customers_df, holdouts))
    assert rows == sorted_tuples(
        splits.with_holdouts(customers_df.repartition(3), holdouts)
    )
    small_mask, large_mask, empty_mask = (
        np.array([row[n] == "test" for row in rows]) for n in (1, 2, 3)
    )
    assert (small_mask.sum(), large_mask.sum(), empty_mask.sum()) == (1001, 4001, 0)
    for subset in [*np.array_split(small_mask, 10), small_mask[large_mask]]:
        assert (
            abs(subset.sum() - 0.05 * len(subset))
            < 4 * (0.05 * 0.95 * len(subset)) ** 0.5
        )


@pytest.mark.parametrize("size", [1, 2, 3, 1000, 1001])
def test_fold_sizes_differ_by_at_most_one(spark, size):
    folds_df = splits.with_folds(spark.range(size).toDF("customer_id"), 3, seed=1)
    fold_sizes = np.bincount(
        [row["fold"] for row in collect_rows(folds_df)], minlength=3
    )
    assert len(fold_sizes) == 3 and fold_sizes.sum() == size and np.ptp(fold_sizes) <= 1


def test_classification_report_returns_zero_on_zero_division(spark):
    predictions_df = create_small_dataframe(
        spark, zip([0, 0, 1, 1, 2], [0, 1, 1, 1, 1]), "y int, predicted int"
    )
    report_df = metrics.classification_report(
        metrics.confusion_counts(predictions_df, "y")
    )
    assert {row[0]: row[1:] for row in sorted_tuples(report_df)} == {
        "0": pytest.approx((1, 0.5, 2 / 3, 2)),
        "1": pytest.approx((0.5, 1, 2 / 3, 2)),
        "2": (0, 0, 0, 1),
        "macro avg": pytest.approx((0.5, 0.5, 4 / 9, 5)),
        "weighted avg": pytest.approx((0.6, 0.6, 8 / 15, 5)),
        "accuracy": pytest.approx((0.6, 0.6, 0.6, 5)),
    }
