"""Test training sets against a brute-force reference, and models by holdout accuracy and save/load."""

from collections import Counter
from dataclasses import replace
from statistics import fmean

import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql.functions import array, col, lit, when

from tests import brute_force, checks, shop
from tests.brute_force import MEASURES, filter_purchases, group
from tests.checks import assert_same_rows, collect_rows, sorted_tuples
from tillsight.config import CALENDAR, BoostingParams
from tillsight.jobs import models
from tillsight.operators.filters import customer_lines
from tillsight.operators.learning import BoostedTrees, fill_empty_clusters
from tillsight.plans import lifetime_value, next_purchase, prediction
from tillsight.queries import catalogue
from tillsight.session import overridden
from tillsight.sources.store import Store
from tillsight.sources.tables import read_ledger

PURCHASE_INTERVAL_COLUMNS = (
    "day_diff_1",
    "day_diff_2",
    "day_diff_3",
    "day_diff_mean",
    "day_diff_std",
)
WAIT_LABEL = "next_purchase_class"
SMALL_TREES = BoostingParams(max_depth=3, learning_rate=0.1, trees=3)


@pytest.fixture(scope="module")
def ledger(folder):
    return shop.read_table(folder)


@pytest.fixture
def shop_lines(spark, shop_folder):
    return customer_lines(read_ledger(spark, shop_folder))


def by_customer(rows, column: str) -> dict:
    return {row["customer_id"]: row[column] for row in rows}


def assert_segment_one_hot(rows) -> None:
    for row in rows:
        segment = (
            checks.expected_segment(row["overall_score"]).lower().replace("-", "_")
        )
        indicators = {
            name: value for name, value in row.items() if name.startswith("segment_")
        }
        assert (
            Counter(indicators) == Counter([f"segment_{segment}"])
            and len(indicators) == 3
        )


def assert_plausible_waits(rows) -> None:
    rows_by_class = group(rows, "predicted")
    assert sorted(rows_by_class) == [0, 1, 2]
    assert (
        min(
            rows_by_class,
            key=lambda c: fmean(row["day_diff_mean"] for row in rows_by_class[c]),
        )
        == 2
    )
    assert (
        max(
            rows_by_class,
            key=lambda c: fmean(row["recency"] for row in rows_by_class[c]),
        )
        == 0
    )


def test_ltv_training_set_is_trimmed_and_tiered(result, folder, ledger):
    rows = result("ltv_training_set", folder)
    expected = brute_force.trimmed_ltv_customers(ledger)
    assert_same_rows(rows, expected, "customer_id", *MEASURES, "future_revenue")
    checks.assert_ordered_clusters(rows, "future_revenue", "ltv_cluster", 3)
    assert_segment_one_hot(rows)


def test_next_purchase_training_set_contains_repeat_buyers(result, folder, ledger):
    rows = result("next_purchase_training_set", folder)
    columns = (
        "customer_id",
        *MEASURES,
        *PURCHASE_INTERVAL_COLUMNS,
        "next_purchase_days",
        WAIT_LABEL,
    )
    assert_same_rows(rows, brute_force.next_purchase_customers(ledger), *columns)
    assert_segment_one_hot(rows)


@pytest.mark.parametrize(
    ("task", "cutoff"),
    [(lifetime_value.TASK, "2011-06"), (next_purchase.TASK, "2011-09")],
)
def test_clusters_are_fitted_before_customers_are_filtered(
    shop_folder, shop_lines, task, cutoff
):
    training_df, centres = task.training_set(shop_lines, task.study)
    all_customers = brute_force.customers(
        filter_purchases(shop.read_table(shop_folder), "2011-03", cutoff)
    )
    for measure in MEASURES:
        converged_centres, _ = brute_force.lloyd_kmeans(
            [row[measure] for row in all_customers], centres[measure]
        )
        assert converged_centres == centres[measure]
        for value, cluster in sorted_tuples(training_df, measure, f"{measure}_cluster"):
            assert cluster == brute_force.nearest_centre_index(value, centres[measure])


@pytest.mark.parametrize("task", [lifetime_value.TASK, next_purchase.TASK])
def test_lines_after_cutoff_do_not_leak_into_predictors(shop_lines, task):
    is_after_cutoff = col("invoice_ts").cast("date") >= task.study.cutoff.date()
    altered_lines_df = shop_lines.filter(
        ~is_after_cutoff | (col("customer_id") % 2 == 0)
    )
    original_df = task.training_set(shop_lines, task.study).rows
    altered_df = task.training_set(altered_lines_df, task.study).rows
    matched_dfs = original_df.join(altered_df, "customer_id", "semi"), altered_df.join(
        original_df, "customer_id", "semi"
    )
    assert matched_dfs[0].count() > 200
    assert_same_rows(*matched_dfs, "customer_id", *task.predictors)


def test_tier_profile_matches_training_set_statistics(result, folder):
    expected = [
        {
            "ltv_cluster": tier,
            **brute_force.describe([row["future_revenue"] for row in tier_rows]),
        }
        for tier, tier_rows in group(
            result("ltv_training_set", folder), "ltv_cluster"
        ).items()
    ]
    assert_same_rows(result("ltv_tier_profile", folder), expected)


def test_ltv_by_segment_applies_revenue_limit_without_quantile_trimming(
    result, folder, ledger
):
    rows = result("ltv_by_segment", folder)
    expected = [
        r for r in brute_force.ltv_customers(ledger) if r["future_revenue"] < 30_000
    ]
    assert_same_rows(rows, expected, "customer_id", *MEASURES, "future_revenue")
    scores = by_customer(result("ltv_training_set", folder), "overall_score")
    for row in rows:
        assert scores.get(row["customer_id"]) in (None, row["overall_score"])
        assert row["segment"] == checks.expected_segment(row["overall_score"])


def test_correlations_match_training_set(result, folder):
    rows = result("ltv_training_set", folder)
    expected_matrix = [
        {"col_a": a, "col_b": b, "corr": brute_force.correlation(rows, a, b)}
        for a in rows[0]
        for b in rows[0]
    ]
    assert_same_rows(result("ltv_correlation_matrix", folder), expected_matrix)

    ranked_rows = sorted(
        result("ltv_label_correlations", folder), key=lambda row: row["position"]
    )
    label_correlations = group(expected_matrix, "col_b")["ltv_cluster"]
    assert_same_rows(
        ranked_rows,
        [{"feature": row["col_a"], "corr": row["corr"]} for row in label_correlations],
    )
    assert [row["position"] for row in ranked_rows] == list(range(1, 14))
    sort_keys = [
        (row["corr"] is None, -(row["corr"] or 0), row["feature"])
        for row in ranked_rows
    ]
    assert sort_keys == sorted(sort_keys)


def test_ltv_model_beats_baseline(result, folder):
    rows = result("ltv_tier_model", folder)
    compared_columns = ("customer_id", *MEASURES, "future_revenue", "ltv_cluster")
    assert_same_rows(rows, result("ltv_training_set", folder), *compared_columns)
    checks.assert_model_beats_baseline(
        rows, "ltv_cluster", percent=5, margin=0.05, min_rows=200
    )


def test_next_purchase_model_beats_baseline(result, folder):
    rows = result("next_purchase_model", folder)
    compared_columns = ("customer_id", "recency", "day_diff_mean", WAIT_LABEL)
    assert_same_rows(
        rows, result("next_purchase_training_set", folder), *compared_columns
    )
    checks.assert_model_beats_baseline(
        rows, WAIT_LABEL, percent=20, margin=0.15, min_rows=50
    )


@pytest.mark.parametrize(
    ("name", "label"),
    [("ltv_tier_model", "ltv_cluster"), ("next_purchase_model", WAIT_LABEL)],
)
def test_models_reach_high_holdout_accuracy_on_synthetic_data(
    result, shop_folder, name, label
):
    assert (
        brute_force.accuracy(group(result(name, shop_folder), "split")["test"], label)
        >= 0.9
    )


@pytest.mark.parametrize(
    ("report", "model", "label"),
    [
        ("ltv_classification_report", "ltv_tier_model", "ltv_cluster"),
        ("next_purchase_classification_report", "next_purchase_model", WAIT_LABEL),
    ],
)
def test_classification_report_is_reproducible_across_training_runs(
    result, folder, report, model, label
):
    expected = brute_force.holdout_report(result(model, folder), label)
    assert_same_rows(result(report, folder), expected)


def test_ltv_baseline_extrapolates_92_day_revenue_to_183_days(result, folder):
    rows = result("ltv_training_set", folder)
    rows_by_tier = group(rows, "ltv_cluster")
    centres = [
        fmean(row["future_revenue"] for row in rows_by_tier[tier])
        for tier in sorted(rows_by_tier)
    ]
    baseline_predictions = [
        row
        | {
            "predicted": brute_force.nearest_centre_index(
                row["revenue"] * 183 / 92, centres
            )
        }
        for row in rows
    ]
    expected = brute_force.classification_report(baseline_predictions, "ltv_cluster")
    assert_same_rows(result("ltv_baseline_report", folder), expected)


@pytest.mark.parametrize(
    ("name", "cutoff", "since", "columns"),
    [
        ("ltv_predictor_drift", "2011-06", "2011-09", MEASURES),
        (
            "next_purchase_predictor_drift",
            "2011-09",
            "2011-06",
            (*MEASURES, *PURCHASE_INTERVAL_COLUMNS),
        ),
    ],
)
def test_drift_compares_latest_period_with_observation_period(
    result, folder, ledger, name, cutoff, since, columns
):
    period_samples = [
        [
            row
            for row in brute_force.customers(filter_purchases(ledger, *months))
            if columns[-1] in row
        ]
        for months in (("2011-03", cutoff), (since, "2011-12"))
    ]
    expected = [
        {
            "measure": column,
            **brute_force.drift_metrics(
                *([row[column] for row in rows] for rows in period_samples)
            ),
        }
        for column in columns
    ]
    assert_same_rows(result(name, folder), expected)


@pytest.mark.parametrize(
    ("name", "task", "leaders"),
    [
        ("ltv_feature_importance", lifetime_value.TASK, {"revenue"}),
        (
            "next_purchase_feature_importance",
            next_purchase.TASK,
            {"recency", "day_diff_mean"},
        ),
    ],
)
def test_importances_sum_to_one_and_rank_expected_features_first(
    result, sample_folder, name, task, leaders
):
    rows = sorted(result(name, sample_folder), key=lambda row: row["position"])
    importances = [row["importance"] for row in rows]
    assert {row["feature"] for row in rows} == set(task.predictors)
    assert sum(importances) == pytest.approx(1) and importances == sorted(
        importances, reverse=True
    )
    assert {row["feature"] for row in rows[: len(leaders)]} == leaders


def test_current_ltv_tiers_increase_with_revenue(result, sample_folder):
    rows = result("ltv_score_current_customers", sample_folder)
    recent_customers = brute_force.customers(
        filter_purchases(shop.read_table(sample_folder), "2011-09", "2011-12")
    )
    assert_same_rows(rows, recent_customers, "customer_id", *MEASURES)
    rows_by_tier = group(rows, "predicted")
    mean_revenues = [
        fmean(row["revenue"] for row in rows_by_tier[tier]) for tier in (0, 1, 2)
    ]
    assert mean_revenues == sorted(mean_revenues)


def test_current_next_purchase_scores_reflect_cadence_and_recency(
    result, sample_folder
):
    rows = result("next_purchase_score_current_customers", sample_folder)
    buyers = brute_force.customers(
        filter_purchases(shop.read_table(sample_folder), "2011-06", "2011-12")
    )
    expected = group(buyers, "repeats")[True]
    assert_same_rows(rows, expected, "customer_id", "recency", "day_diff_mean")
    assert_plausible_waits(rows)


def test_current_scores_match_synthetic_customer_profiles(result, shop_folder):
    """Depending on ID, synthetic repeat buyers purchase every 8 days, every 33 days, or spend very little."""
    ledger = shop.read_table(shop_folder)
    ltv_scores = result("ltv_score_current_customers", shop_folder)
    recent_customers = brute_force.customers(
        filter_purchases(ledger, "2011-09", "2011-12")
    )
    assert_same_rows(ltv_scores, recent_customers, "customer_id", *MEASURES)
    next_purchase_scores = result("next_purchase_score_current_customers", shop_folder)
    repeat_buyers = group(
        brute_force.customers(filter_purchases(ledger, "2011-06", "2011-12")), "repeats"
    )[True]
    assert_same_rows(
        next_purchase_scores, repeat_buyers, "customer_id", "recency", "day_diff_mean"
    )

    for rows in (ltv_scores, next_purchase_scores):
        predictions = by_customer(rows, "predicted")
        regular_buyer_ids = [
            n for n in range(1000, 1330) if n in predictions and n % 3 < 2
        ]
        assert fmean(predictions[n] == 2 - n % 3 for n in regular_buyer_ids) >= 0.9


def test_only_informative_predictor_gets_all_importance(spark):
    id_col = col("id")
    df = spark.range(300).select(id_col, id_col % 3, id_col % 7, lit(0), id_col % 3)
    df = df.toDF("customer_id", "signal", "noise", "constant", "y")
    trees = BoostedTrees.fit(
        df, ["customer_id", "noise", "signal", "constant"], "y", SMALL_TREES
    )
    importance_df = prediction.feature_importance(
        spark, prediction.CustomerModel({}, trees)
    )
    assert sorted_tuples(importance_df, "position", "feature", "importance")[0] == (
        1,
        "signal",
        pytest.approx(1),
    )


def test_streaming_next_purchase_scores_reflect_cadence_and_recency(
    result, sample_folder
):
    rows = result("stream_next_purchase_scoring", sample_folder)
    feed_by_line_id = {
        row["line_id"]: row for row in shop.read_table(sample_folder, "invoice_feed")
    }
    lines = filter_purchases(
        [*shop.read_table(sample_folder), *feed_by_line_id.values()],
        "2011-10",
        "2012-04",
    )
    expected = group(brute_force.customers(lines), "repeats")[True]
    assert_same_rows(rows, expected, "customer_id", *MEASURES, "day_diff_mean")
    assert_plausible_waits(rows)


def test_scorecard_joins_segments_and_both_predictions(result, folder):
    ltv_tiers = by_customer(result("ltv_score_current_customers", folder), "predicted")
    next_purchase_classes = by_customer(
        result("next_purchase_score_current_customers", folder), "predicted"
    )
    expected = [
        {column: row[column] for column in ("customer_id", *MEASURES, "segment")}
        | {"predicted_ltv_cluster": ltv_tiers.get(row["customer_id"])}
        | {
            "predicted_next_purchase_class": next_purchase_classes.get(
                row["customer_id"]
            )
        }
        for row in result("rfm_segments", folder)
    ]
    assert_same_rows(result("customer_scorecard", folder), expected)


def test_cross_validation_selects_most_accurate_max_depth(result, folder):
    folds_by_depth = group(result("next_purchase_model_selection", folder), "max_depth")
    class_counts = Counter(
        row[WAIT_LABEL] for row in result("next_purchase_training_set", folder)
    )
    correct_by_depth = {
        depth: sum(row["correct"] for row in folds_by_depth[depth]) for depth in (3, 6)
    }
    for depth, folds in folds_by_depth.items():
        sizes = [row["test_rows"] for row in folds]
        assert (
            len(sizes) == 3
            and sum(sizes) == class_counts.total()
            and max(sizes) - min(sizes) <= 1
        )
        assert (
            correct_by_depth[depth]
            >= max(class_counts.values()) + 0.15 * class_counts.total()
        )
        for row in folds:
            assert row["accuracy"] == row["correct"] / row["test_rows"]
            assert row["chosen"] == (
                depth == max(correct_by_depth, key=correct_by_depth.get)
            )


def test_backtest_evaluates_only_windows_after_training_label_period(result, folder):
    rows = result("next_purchase_backtest", folder)
    windows = group(shop.read_table(folder, "study_windows"), "task_name")[
        "next_purchase"
    ]
    train_window = min(windows, key=lambda w: (w["cutoff_ts"], w["window_id"]))
    roles = {
        w["window_id"]: "test"
        for w in windows
        if w["cutoff_ts"] >= train_window["end_ts"]
    }
    roles[train_window["window_id"]] = "train"
    class_counts = Counter(
        sorted_tuples(
            result("next_purchase_features_by_window", folder), "window_id", WAIT_LABEL
        )
    )
    expected = [
        (w, label, roles[w], n)
        for (w, label), n in sorted(class_counts.items())
        if w in roles
    ]
    assert sorted_tuples(rows, "window_id", WAIT_LABEL, "role", "customers") == expected
    for window_rows in group(rows, "window_id").values():
        class_counts = [row["customers"] for row in window_rows]
        assert class_counts == [
            sum(row[f"predicted_{c}"] for c in range(3)) for row in window_rows
        ]
        num_correct = sum(row[f"predicted_{row[WAIT_LABEL]}"] for row in window_rows)
        assert num_correct >= max(class_counts) + 0.15 * sum(class_counts)


def test_saved_model_is_reused_and_reproduces_predictions(spark, shop_lines, tmp_path):
    task = replace(next_purchase.TASK, boosting=SMALL_TREES)
    store = models.train_model(shop_lines, task, tmp_path / "model")
    rescored_df = models.current_scores(
        shop_lines, task, store.folder, task.study.observed
    )
    assert_same_rows(
        rescored_df,
        store.read("predictions"),
        "customer_id",
        *task.predictors,
        "predicted",
    )
    rows_by_split = group(collect_rows(store.read("predictions")), "split")
    accuracies = sorted(
        (name, brute_force.accuracy(rows, WAIT_LABEL))
        for name, rows in rows_by_split.items()
    )
    assert sorted_tuples(store.read("accuracy"), "split", "accuracy") == accuracies

    for period in (task.study.observed, CALENDAR.latest_half_year):
        scores_df = models.score_customers(
            shop_lines, task, store.folder, period, tmp_path / "out"
        )
    assert_same_rows(Store(spark, tmp_path / "out").read("scores"), scores_df)
    assert Store(spark, store.folder).version == 1
    with pytest.raises(ValueError, match="another task"):
        models.load_or_train(shop_lines, lifetime_value.TASK, store.folder)


def test_models_default_to_100_trees_and_reports_use_saved_model(
    spark, sample_folder, tmp_path, settings
):
    settings("spark.tillsight.output", str(tmp_path))
    with overridden(spark, {"spark.tillsight.trees": ""}):
        rows = collect_rows(catalogue()["ltv_tier_model"](spark, sample_folder))
    saved_model = models.load_model(Store(spark, tmp_path / "ltv_model"))
    assert [
        ensemble.getNumTrees for ensemble in saved_model.trees.ensembles.values()
    ] == [100] * 3
    checks.assert_model_beats_baseline(
        rows, "ltv_cluster", percent=5, margin=0.05, min_rows=200
    )

    report_df = catalogue()["ltv_classification_report"](spark, sample_folder)
    assert_same_rows(report_df, brute_force.holdout_report(rows, "ltv_cluster"))
    importance_df = catalogue()["ltv_feature_importance"](spark, sample_folder)
    assert_same_rows(importance_df, prediction.feature_importance(spark, saved_model))


def test_next_purchase_reports_use_saved_model_and_reject_country_mismatch(
    spark, shop_folder, shop_lines, tmp_path, settings
):
    settings("spark.tillsight.output", str(tmp_path))
    task = replace(
        next_purchase.TASK,
        boosting=BoostingParams(max_depth=1, learning_rate=0.1, trees=1),
    )
    store = models.train_model(shop_lines, task, tmp_path / "next_purchase_model")
    report_query, importance_query = (
        catalogue()[f"next_purchase_{name}"]
        for name in ("classification_report", "feature_importance")
    )
    expected = brute_force.holdout_report(
        collect_rows(store.read("predictions")), WAIT_LABEL
    )
    assert_same_rows(report_query(spark, shop_folder), expected)
    assert importance_query(spark, shop_folder).filter("importance > 0").count() <= 3
    settings("spark.tillsight.country", "France")
    with pytest.raises(ValueError, match="not 'France'"):
        report_query(spark, shop_folder)


def test_empty_cluster_is_seeded_at_farthest_point(spark):
    values_df = spark.createDataFrame(
        [(x,) for x in (0.0, 0.1, 5.0, 5.1, 99.0, 99.0)], "x double"
    )
    single_cluster_df = values_df.select(
        "x", array_to_vector(array("x")).alias("features")
    )
    single_cluster_df = single_cluster_df.withColumn("prediction", lit(0))
    for k, expected in (
        (3, [[0, 0.1], [5, 5.1], [99, 99]]),
        (7, [[0], [0.1], [5], [5.1], [99, 99]]),
    ):
        clusters = group(
            collect_rows(fill_empty_clusters(single_cluster_df, 1, k).drop("features")),
            "prediction",
        )
        assert (
            sorted(
                sorted(row["x"] for row in cluster_rows)
                for cluster_rows in clusters.values()
            )
            == expected
        )


def test_task_supports_custom_predictors(spark, shop_lines, tmp_path):
    task = replace(
        lifetime_value.TASK, predictors=("customer_id", "revenue"), boosting=SMALL_TREES
    )
    scores_df = models.current_scores(
        shop_lines, task, tmp_path, CALENDAR.latest_quarter
    )
    assert set(sorted_tuples(scores_df, "predicted")) == {(0,), (1,), (2,)}
    assert models.load_model(Store(spark, tmp_path)).trees.predictors == task.predictors


def test_training_is_independent_of_holdout_labels_and_partitioning(shop_lines):
    task = replace(next_purchase.TASK, boosting=SMALL_TREES)
    training_set = task.training_set(shop_lines, task.study)
    _, predictions_df = prediction.train(training_set, task)
    corrupted_label = when(col("split") == "test", (col(WAIT_LABEL) + 1) % 3).otherwise(
        col(WAIT_LABEL)
    )
    corrupted_df = (
        predictions_df.withColumn(WAIT_LABEL, corrupted_label)
        .select(training_set.rows.columns)
        .repartition(5)
    )
    _, retrained_predictions_df = prediction.train(
        training_set._replace(rows=corrupted_df), task
    )
    assert_same_rows(
        retrained_predictions_df, predictions_df, "customer_id", "split", "predicted"
    )


@pytest.mark.parametrize("classes", [[0, 2], [1]])
def test_trees_predict_only_classes_seen_in_training(spark, tmp_path, classes):
    x = (col("id") % len(classes)).cast("int")
    df = spark.range(60).select("id", x, lit(classes)[x]).toDF("customer_id", "x", "y")
    BoostedTrees.fit(df, ["x"], "y", SMALL_TREES).save(spark, str(tmp_path))
    predictions_df = BoostedTrees.load(spark, str(tmp_path), ["x"]).predict(df)
    assert set(sorted_tuples(predictions_df, "y", "predicted")) == {
        (c, c) for c in classes
    }
