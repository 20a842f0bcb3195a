"""Tests for jobs that combine the ledger and feed to evaluate models against later outcomes."""

from dataclasses import replace
from datetime import datetime
from functools import partial
from statistics import fmean

import pytest
from pyspark.sql.functions import col

from tests import brute_force, checks, shop
from tests.brute_force import MEASURES, filter_purchases, group
from tests.checks import (
    assert_same_rows,
    parquet_file_mtimes,
    collect_rows,
    sorted_tuples,
)
from tillsight.config import CALENDAR, BoostingParams
from tillsight.jobs import forecasts, retraining
from tillsight.plans import next_purchase
from tillsight.queries.workspace import Workspace
from tillsight.sources import files

WAIT_LABEL = "next_purchase_class"
STUMP = BoostingParams(max_depth=0, learning_rate=0.1, trees=1)
SMALL_TREES = BoostingParams(max_depth=3, learning_rate=0.1, trees=3)


def read_sales(folder: str) -> list[dict]:
    feed_by_line_id = {
        row["line_id"]: row for row in shop.read_table(folder, "invoice_feed")
    }
    return [*shop.read_table(folder), *feed_by_line_id.values()]


def revenue_by_customer(sales: list[dict], start: str, end: str) -> dict:
    sales_by_customer = group(filter_purchases(sales, start, end), "customer_id")
    return {
        customer_id: brute_force.net_revenue(rows)
        for customer_id, rows in sales_by_customer.items()
    }


@pytest.fixture
def lines(spark, shop_folder):
    return Workspace(spark, shop_folder).all_lines()


def test_forecasts_cover_all_customers_seen_before_cutoff(result, folder):
    sales = read_sales(folder)
    previous = revenue_by_customer(sales, "2011-04", "2011-10")
    future = revenue_by_customer(sales, "2011-10", "2012-04")
    expected = [
        (c, previous.get(c, 0), future.get(c, 0))
        for c in revenue_by_customer(sales, "1900-01", "2011-10")
    ]
    rows = result("customer_value_forecast_job", folder)
    assert sorted_tuples(
        rows, "customer_id", "previous_revenue", "future_revenue"
    ) == sorted(expected)


def test_forecasts_beat_previous_half_year_baseline(result, sample_folder):
    rows = result("customer_value_forecast_job", sample_folder)

    def total_absolute_error(column: str) -> float:
        return sum(
            abs(float(row[column]) - float(row["future_revenue"])) for row in rows
        )

    actual_revenue = float(sum(row["future_revenue"] for row in rows))
    assert sum(row["forecast"] for row in rows) == pytest.approx(
        actual_revenue, rel=0.2
    )
    assert total_absolute_error("forecast") < 0.97 * total_absolute_error(
        "previous_revenue"
    )


def test_forecast_does_not_leak_future_data(result, shop_folder, lines, tmp_path):
    cutoff = datetime(2011, 10, 1)
    forecasts.run_value_forecast(lines, datetime(2011, 8, 31), tmp_path)
    pre_cutoff_df = lines.filter(
        col("invoice_ts").cast("date") < cutoff.date()
    ).repartition(3)
    store = forecasts.run_value_forecast(pre_cutoff_df, cutoff, tmp_path)
    rows = result("customer_value_forecast_job", shop_folder)
    assert sorted_tuples(
        store.read("forecasts"), "customer_id", "forecast"
    ) == sorted_tuples(rows, "customer_id", "forecast")
    errors = dict(
        sorted_tuples(store.read("forecast_errors"), "estimate", "absolute_error")
    )
    assert errors == {
        name: pytest.approx(sum(abs(float(r[name])) for r in rows)) for name in errors
    }
    assert set(errors) == {"forecast", "previous_revenue"}


def test_backtest_assigns_test_customers_to_nearest_training_centre(result, folder):
    sales = read_sales(folder)
    rows_by_role = group(result("ltv_backtest", folder), "role")
    checks.assert_ordered_clusters(
        rows_by_role["train"], "future_revenue", "ltv_cluster", 3
    )
    tiers = group(rows_by_role["train"], "ltv_cluster")
    centres = [
        fmean(row["future_revenue"] for row in tiers[tier]) for tier in sorted(tiers)
    ]
    future_revenue = revenue_by_customer(sales, "2011-09", "2012-03")
    expected = [
        row
        | {
            "future_revenue": value,
            "ltv_cluster": brute_force.nearest_centre_index(value, centres),
        }
        for row in brute_force.customers(filter_purchases(sales, "2011-06", "2011-09"))
        for value in [future_revenue.get(row["customer_id"], 0)]
    ]
    columns = ("customer_id", *MEASURES, "future_revenue", "ltv_cluster")
    assert_same_rows(rows_by_role["test"], expected, *columns)
    assert (
        0.98
        < len(rows_by_role["train"])
        / len(revenue_by_customer(sales, "2010-12", "2011-03"))
        < 1
    )


def test_backtest_beats_majority_class_baseline_on_train_and_test(
    result, sample_folder
):
    for rows in group(result("ltv_backtest", sample_folder), "role").values():
        baseline_accuracy = max(map(len, group(rows, "ltv_cluster").values())) / len(
            rows
        )
        assert brute_force.accuracy(rows, "ltv_cluster") >= baseline_accuracy + 0.05


def test_backtest_rejects_overlapping_outcome_windows(lines, tmp_path):
    train_study, _ = CALENDAR.ltv_backtest_studies
    with pytest.raises(ValueError, match="overlap"):
        forecasts.run_ltv_backtest(lines, train_study, CALENDAR.ltv_study, tmp_path)


def test_retraining_compares_current_and_candidate_models_on_newer_data(
    result, sample_folder
):
    rows = result("next_purchase_retrain_job", sample_folder)
    customers = brute_force.customers(
        filter_purchases(read_sales(sample_folder), "2011-06", "2011-12")
    )
    assert_same_rows(
        rows,
        group(customers, "repeats")[True],
        "customer_id",
        "recency",
        "day_diff_mean",
    )
    accuracies = []
    for model in ("current", "candidate"):
        predictions = [row | {"predicted": row[f"{model}_predicted"]} for row in rows]
        checks.assert_model_beats_baseline(
            predictions, WAIT_LABEL, percent=20, margin=0.15, min_rows=300
        )
        accuracies.append(
            brute_force.accuracy(group(predictions, "split")["test"], WAIT_LABEL)
        )
    assert {row["promoted"] for row in rows} == {accuracies[1] > accuracies[0]}


def test_candidate_is_promoted_only_if_better_and_fully_committed(
    spark, lines, tmp_path, monkeypatch
):
    baseline_task = replace(next_purchase.TASK, boosting=STUMP)
    improved_task = replace(baseline_task, boosting=SMALL_TREES)
    original_create_text = files.create_text

    def retrain(task):
        return collect_rows(
            retraining.retrain(lines, task, tmp_path, (lines, baseline_task))
        )

    assert not retrain(baseline_task)[0]["promoted"]
    original_mtimes = parquet_file_mtimes(tmp_path / "trees")
    for folder in ("versions", "registry"):

        def interrupt_write(spark, path, text, folder=folder):
            if f"/{folder}/" in path:
                raise InterruptedError
            original_create_text(spark, path, text)

        with monkeypatch.context() as patch, pytest.raises(InterruptedError):
            patch.setattr(files, "create_text", interrupt_write)
            retrain(improved_task)
        assert (
            retraining.promoted_version(spark, tmp_path) == retraining.ORIGINAL_VERSION
        )

    assert_same_rows(retrain(improved_task), retrain(improved_task))
    decisions = dict(
        sorted_tuples(
            retraining.read_promotion_decisions(spark, tmp_path), "promoted", "version"
        )
    )
    assert retraining.promoted_version(spark, tmp_path) == decisions[True]
    assert sorted(path.name for path in (tmp_path / "versions").iterdir()) == sorted(
        decisions.values()
    )
    assert retraining.load_version(spark, tmp_path, decisions[False]).trees.ensembles
    assert parquet_file_mtimes(tmp_path / "trees") == original_mtimes

    france_task = replace(baseline_task, country="France")
    with pytest.raises(ValueError, match="not 'France'"):
        retraining.retrain(lines, france_task, tmp_path, (lines, france_task))


def test_retraining_on_large_input_makes_one_pass_per_tree_level(
    spark, lines, tmp_path, settings
):
    settings("spark.tillsight.trainingRowsPerTask", 100)
    baseline_task = replace(next_purchase.TASK, boosting=STUMP)

    def count_retrain_jobs(num_trees: int) -> int:
        task = replace(baseline_task, boosting=SMALL_TREES.with_trees(num_trees))
        retrain = partial(
            retraining.retrain,
            lines,
            task,
            tmp_path / str(num_trees),
            (lines, baseline_task),
        )
        comparison_df, num_jobs = checks.count_jobs(spark, retrain)
        assert comparison_df.first().promoted
        return num_jobs

    assert (
        count_retrain_jobs(6) - count_retrain_jobs(1) < 1.5 * 5 * SMALL_TREES.max_depth
    )


def test_backtest_on_large_input_makes_one_pass_per_tree_level(
    spark, lines, tmp_path, settings
):
    settings("spark.tillsight.trainingRowsPerTask", 100)
    backtest = partial(
        forecasts.run_ltv_backtest, lines, *CALENDAR.ltv_backtest_studies, tmp_path
    )

    def count_backtest_jobs(num_trees: int) -> int:
        boosting = SMALL_TREES.with_trees(num_trees)
        store, num_jobs = checks.count_jobs(spark, partial(backtest, boosting=boosting))
        assert (
            dict(sorted_tuples(store.read("accuracy"), "role", "accuracy"))["train"]
            >= 0.9
        )
        return num_jobs

    assert (
        count_backtest_jobs(6) - count_backtest_jobs(1)
        < 1.5 * 5 * SMALL_TREES.max_depth
    )
