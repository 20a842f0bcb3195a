"""Test that duplicate lines are counted exactly while the data held per task stays bounded."""

from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, spark_partition_id

from tests import shop
from tests.checks import sorted_tuples
from tillsight.plans import ledger


def generate_lines(spark, num_distinct: int, num_duplicates: int):
    """Generate distinct lines with null timestamps and customer IDs, then duplicates of the first."""
    return spark.range(num_distinct + num_duplicates, numPartitions=6).selectExpr(
        f"if(id < {num_distinct}, id, 0) AS invoice_no",
        "'A1' AS stock_code",
        "repeat('x', 200) AS description",
        "-1L AS quantity",
        "CAST(NULL AS timestamp_ntz) AS invoice_ts",
        "CAST(2 AS decimal(18,4)) AS unit_price",
        "CAST(NULL AS bigint) AS customer_id",
        "CAST(NULL AS string) AS country",
    )


def test_lines_are_repartitioned_before_aggregation(spark, capsys):
    ledger.quality_report(generate_lines(spark, 100, 5)).explain()
    plan = capsys.readouterr().out
    assert "Aggregate" not in plan.rpartition("Exchange")[2]
    assert plan.count("Exchange hashpartitioning(key") == 1
    assert "Exchange hashpartitioning(invoice_no" not in plan


def test_partition_count_scales_with_input_and_frequent_line_is_distributed(
    spark, monkeypatch
):
    monkeypatch.setattr(ledger, "LINE_BYTES_PER_TASK", 300_000)
    monkeypatch.setattr(ledger, "FREQUENT_COPIES", 1_000)
    monkeypatch.setattr(ledger, "LAYOUT_SAMPLE_SHARE", 0.1)
    lines_df = generate_lines(spark, 20_000, 20_000)
    counts_df = ledger._count_duplicates(lines_df).withColumn(
        "task", spark_partition_id()
    )
    task_stats_df = counts_df.groupBy("task").agg(
        count("*").alias("held"), F.sum("copies").alias("read")
    )
    max_output_rows, max_input_rows = task_stats_df.agg(
        F.max("held"), F.max("read")
    ).first()
    assert max_output_rows <= 1_000 and max_input_rows < 15_000
    assert sorted_tuples(ledger.quality_report(lines_df)) == [
        (0, 40_000, 40_000, 40_000, 0, 0, 20_000, 0)
    ]


def test_shuffle_colocates_invoice_lines_and_omits_common_product_strings(spark):
    invoice_no = col("invoice_no")
    lines_df = generate_lines(spark, 5_000, 0).withColumns(
        {
            "invoice_no": invoice_no % 100,
            "quantity": invoice_no,
            "description": lit("MUG"),
        }
    )
    counts_df = ledger._count_duplicates(lines_df).withColumn(
        "task", spark_partition_id()
    )
    partition_assignments = set(
        sorted_tuples(counts_df, "invoice_no", "task", "stock_code", "description")
    )
    assert len(partition_assignments) == 100
    assert {assignment[2:] for assignment in partition_assignments} == {(None, None)}


@pytest.mark.parametrize("listed", [0, 1])
def test_long_invoice_is_distributed_across_partitions(spark, monkeypatch, listed):
    monkeypatch.setattr(ledger, "LINE_BYTES_PER_TASK", 300_000)
    monkeypatch.setattr(ledger, "MOST_LONG_INVOICES", listed)
    lines_df = generate_lines(spark, 20_000, 3).withColumns(
        {"invoice_no": lit(None).cast("bigint"), "quantity": col("invoice_no")}
    )
    partition_sizes_df = (
        ledger._count_duplicates(lines_df).groupBy(spark_partition_id()).count()
    )
    assert max(size for _, size in sorted_tuples(partition_sizes_df)) < 2_000
    assert sorted_tuples(ledger.quality_report(lines_df)) == [
        (0, 20_003, 20_003, 0, 0, 0, 3, 0)
    ]


@pytest.mark.parametrize("numbered", [0, 5, 100])
def test_edge_case_duplicate_counts_are_exact_for_any_product_dictionary_size(
    spark, monkeypatch, numbered
):
    monkeypatch.setattr(ledger, "NUMBERED_PRODUCTS", numbered)
    monkeypatch.setattr(ledger, "LAYOUT_SAMPLE_SHARE", 1.0)
    monkeypatch.setattr(ledger, "FREQUENT_COPIES", 3)
    # Synthetic strings that are null, empty, very long, or collide when trimmed or concatenated.
    edge_case_strings = [None, "", "A", "a", "A ", "AA", "x" * 300]
    base_line = shop.make_line(1, "2011-03-01")
    distinct_lines = [
        base_line | {"stock_code": a, "description": b}
        for a, b in product(edge_case_strings, repeat=2)
    ]
    distinct_lines += [
        base_line | {column: None} for column in base_line if column != "invoice_ts"
    ]
    march_lines = distinct_lines + distinct_lines[::2] + distinct_lines[::3]
    lines_df = shop.create_df(spark, march_lines + [dict.fromkeys(base_line)] * 2)

    report = sorted_tuples(
        ledger.quality_report(lines_df), "year_month", "lines", "repeated_lines"
    )
    assert report == [
        (0, 2, 1),
        (201103, len(march_lines), len(march_lines) - len(distinct_lines)),
    ]
    assert sorted_tuples(ledger.quality_report(lines_df.limit(0))) == []
