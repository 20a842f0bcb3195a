"""Tests that a full run's control totals are exact and need no extra full scan of the loaded lines."""

import re

import pytest

from tests import shop
from tests.checks import sorted_tuples
from tests.shop import make_line
from tillsight.jobs import all_reports, load, reports
from tillsight.plans import kpis
from tillsight.sources.exports import DeliveredExports
from tillsight.sources.store import Store

# Synthetic sales covering duplicates, foreign countries, and null customers, amounts and timestamps.
EDGE_CASE_SALES = [
    *[make_line(1, "2011-03-01")] * 2,
    make_line(None, "2011-03-02", -1, "2"),
    make_line(1, "2011-03-03", country="France"),
    make_line(2, "2011-04-01", country=None),
    make_line(3, "2011-05-01", None, None),
    make_line(4, "2011-05-02", country="France"),
    make_line(1, None, 3),
    make_line(None, None, price=None),
]


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """`run(csv_text)` returns the run summary for one export, with customer analyses stubbed out."""

    def write_empty_tables(commit, *_):
        empty_df = spark.range(0).toDF("revenue")
        commit.replace_all({"customers": empty_df, "predictions": empty_df})

    for name in ("segmentation", "ltv_prediction", "next_purchase_prediction"):
        monkeypatch.setattr(reports, f"write_{name}", write_empty_tables)

    def run_reports(csv_text: str):
        deliveries_df = shop.create_df(
            spark, [shop.make_delivery(1, "a.csv", csv_text)], shop.DELIVERIES
        )
        return all_reports.run_all_reports(
            spark, DeliveredExports(deliveries_df), tmp_path
        )

    return run_reports


def test_summary_rescans_only_undated_partition(spark, run, tmp_path, capsys):
    summary_df = run(shop.to_csv_text(EDGE_CASE_SALES) + "made-up broken record\n")
    summary_df.explain("formatted")
    (scan,) = [
        node for node in capsys.readouterr().out.split("\n\n") if "/records/" in node
    ]
    assert re.search(r"PartitionFilters: .*\(year_month#\d+ = 0\)", scan)
    assert {(all_reports.LOAD_STAGE, 9, 78), (all_reports.KPI_STAGE, 3, 48)} < set(
        sorted_tuples(summary_df)
    )
    assert (
        "lines"
        not in Store(spark, tmp_path / all_reports.KPI_STAGE)
        .read("monthly_kpis")
        .columns
    )


@pytest.mark.parametrize(
    "sales, totals", [([], (0, 0)), (EDGE_CASE_SALES[-2:], (2, 30))]
)
def test_load_without_dated_lines_has_totals(run, sales, totals):
    assert (all_reports.LOAD_STAGE, *totals) in sorted_tuples(
        run(shop.to_csv_text(sales))
    )


def test_rerun_summary_reflects_replayed_rejects(spark, run, tmp_path):
    # Add a synthetic record whose date format is only accepted on replay.
    csv_text = shop.to_csv_text(EDGE_CASE_SALES) + "1,A-1,MUG,1,2011-03-05,7,1,France\n"
    assert sorted_tuples(run(csv_text)) == sorted_tuples(run(csv_text))
    load.replay_rejects(spark, "already loaded", tmp_path / all_reports.LOAD_STAGE)
    assert (all_reports.LOAD_STAGE, 10, 85) in sorted_tuples(run(csv_text))


def test_monthly_kpis_aggregate_line_revenue_once(spark):
    monthly_df = kpis.monthly_kpis(shop.create_df(spark, EDGE_CASE_SALES))
    partial_agg_plan = (
        monthly_df._jdf.queryExecution()
        .sparkPlan()
        .toString()
        .rpartition("Aggregate")[2]
    )
    assert len(re.findall(r"partial_sum\(\w*revenue", partial_agg_plan)) == 1
    assert sorted_tuples(monthly_df.drop("monthly_growth")) == [
        (201103, 28, 1, 1, 6.0),
        (201104, 10, None, None, None),
        (201105, 10, 1, 0, None),
    ]
