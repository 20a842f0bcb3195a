"""Test the physical plan properties that determine whether a query scales on a large cluster."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import col, spark_partition_id, when

from tests import shop
from tests.checks import assert_same_rows, sorted_tuples
from tests.shop import make_line
from tillsight.operators import joins
from tillsight.queries import catalogue

# Default-country queries that scan the ledger only once, regardless of downstream passes.
SINGLE_SCAN_QUERIES = [
    "monthly_market_activity",
    "cohort_retention",
    "rolling_active_customers",
    "rfm_monthly_snapshots",
    "revenue_concentration",
    "overdue_customers",
    "rfm_cluster_profiles",
    "recency_elbow",
    "segment_migration",
    "monthly_kpis_by_segment",
    "ltv_features_by_window",
    "ltv_correlation_matrix",
    "next_purchase_features_by_window",
    "next_purchase_model",
    "next_purchase_backtest",
    "customer_scorecard",
    "customer_value_forecast_job",
]


@pytest.fixture
def plans(spark, shop_folder, monkeypatch, capsys):
    """Return a function that captures the plans of a query's checkpoints, writes and final result."""
    dataframe_cls = type(spark.range(1))
    checkpoint = dataframe_cls.checkpoint
    writer_init = DataFrameWriter.__init__

    def print_plan(df):
        df.explain("formatted")
        return df

    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: checkpoint(print_plan(df))
    )
    monkeypatch.setattr(
        DataFrameWriter,
        "__init__",
        lambda writer, df: writer_init(writer, print_plan(df)),
    )

    def capture_plans(name: str, folder: str = shop_folder) -> str:
        print_plan(catalogue()[name](spark, folder))
        return capsys.readouterr().out

    return capture_plans


def find_scans(plan_text: str, table: str) -> list[str]:
    return [node for node in plan_text.split("\n\n") if f"{table}.parquet" in node]


def count_shuffles(plan_text: str) -> int:
    return len(re.findall(r"^\(\d+\) Exchange", plan_text, re.MULTILINE))


@pytest.mark.parametrize("name", SINGLE_SCAN_QUERIES)
def test_ledger_is_scanned_once_with_predicate_pushdown_and_column_pruning(plans, name):
    plan_text = plans(name)
    (scan,) = find_scans(plan_text, "invoice_lines")
    assert "EqualTo(country,United Kingdom)" in scan
    assert "description" not in scan
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan_text)


@pytest.mark.parametrize("name", ["ltv_features_by_window", "future_revenue_labels"])
def test_study_bounds_are_pushed_down_to_scan(plans, name):
    (scan,) = find_scans(plans(name), "invoice_lines")
    assert "GreaterThanOrEqual(invoice_ts" in scan and "LessThan(invoice_ts" in scan


@pytest.mark.parametrize(
    "name",
    [
        "rfm_segments",
        "purchase_cadence",
        "ltv_training_set",
        "next_purchase_training_set",
    ],
)
def test_customer_tables_require_single_shuffle(plans, name):
    assert count_shuffles(plans(name)) == 1


@pytest.mark.parametrize(
    "name", ["invoice_csv_load", "invoice_csv_audit", "rfm_segmentation_job"]
)
def test_file_contents_are_scanned_once_each_for_regular_and_oversized_files(
    plans, name
):
    assert (
        sum("content" in scan for scan in find_scans(plans(name), "invoice_files")) == 2
    )


def test_ltv_job_scans_loaded_lines_once(plans):
    nodes = plans("ltv_prediction_job").split("\n\n")
    assert sum("EqualTo(country,United Kingdom)" in node for node in nodes) == 1


def test_correlation_of_non_null_columns_avoids_explode(plans):
    assert "Generate" not in plans("ltv_correlation_matrix")


def test_plan_size_does_not_grow_with_study_window_count(plans, tmp_path):
    def get_plan_size(num_windows: int) -> int:
        bounds = [f"2011-04-01 00:00:00.{n:06d}" for n in range(num_windows + 2)]
        windows = [
            shop.window(n, "ltv", *bounds[n : n + 3]) for n in range(num_windows)
        ]
        folder = shop.write_tables(
            tmp_path / str(num_windows), [make_line(1, "2011-04-01")], [], [], windows
        )
        return len(plans("ltv_features_by_window", folder))

    assert get_plan_size(1_500) < 1.2 * get_plan_size(3)


def test_salted_join_distributes_hot_key_from_single_partition(
    spark, many_partitions, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    skewed_df = spark.range(0, 64_000, 1, 1).withColumn("key", col("id") % 2)
    joined_df = joins.salted_join(
        skewed_df, spark.range(2).toDF("key"), ["key"], rows_per_salt=1_000
    )
    assert (
        max(
            size
            for _, size in sorted_tuples(
                joined_df.groupBy(spark_partition_id()).count()
            )
        )
        < 16_000
    )


def test_salted_join_distributes_dominant_key_across_partitions(
    spark, many_partitions, settings
):
    settings("spark.sql.autoBroadcastJoinThreshold", -1)
    join_key = when(col("id") % 10 == 0, col("id")).otherwise(0).alias("key")
    skewed_df = spark.range(0, 64_000, 1, 64).select(join_key)
    lookup_df = spark.range(64_000).toDF("key")
    joined_df = joins.salted_join(skewed_df, lookup_df, ["key"], rows_per_salt=1_000)
    partition_sizes = [
        size
        for _, size in sorted_tuples(joined_df.groupBy(spark_partition_id()).count())
    ]
    assert sum(partition_sizes) == 64_000 and max(partition_sizes) < 16_000


@pytest.mark.parametrize("name", ["rfm_segments_by_country", "revenue_concentration"])
def test_result_survives_loss_of_cached_blocks_and_shuffle_output(
    spark, result, shop_folder, name
):
    df = catalogue()[name](spark, shop_folder)
    jsc = spark.sparkContext._jsc
    for cached_rdd in jsc.getPersistentRDDs().values():
        cached_rdd.unpersist(True)
    jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor("driver")
    assert_same_rows(df, result(name, shop_folder))
