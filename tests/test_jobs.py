"""End-to-end tests for job results, published tables, reruns and resumption."""

from datetime import date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests import brute_force, checks, shop
from tests.brute_force import MEASURES, filter_purchases
from tests.checks import assert_same_rows, parquet_file_mtimes, sorted_tuples
from tests.shop import make_line
from tillsight.config import LTV_STUDY, QUARTERLY_CENTRES
from tillsight.jobs import all_reports, extracts, reports
from tillsight.operators.filters import customer_lines
from tillsight.sources.store import Store
from tillsight.sources.tables import read_ledger

STAGES = (
    "invoice_csv_load",
    "monthly_kpi_job",
    "rfm_segmentation_job",
    "ltv_prediction_job",
    "next_purchase_prediction_job",
)


@pytest.fixture(scope="module")
def loaded(folder):
    return brute_force.accepted_lines(shop.read_table(folder, "invoice_files"))


def test_kpi_job_matches_kpis_of_accepted_lines(result, folder, loaded, tmp_path):
    ledger_folder = shop.write_tables(tmp_path, loaded)
    assert_same_rows(
        result("monthly_kpi_job", folder), result("monthly_kpis", ledger_folder)
    )


def test_segmentation_job_scores_accepted_lines(result, folder, loaded):
    rows = result("rfm_segmentation_job", folder)
    assert_same_rows(
        rows, brute_force.customers(filter_purchases(loaded)), "customer_id", *MEASURES
    )
    checks.assert_scored(rows)


def test_ltv_job_trains_on_accepted_lines(result, folder, loaded):
    rows = result("ltv_prediction_job", folder)
    expected = brute_force.trimmed_ltv_customers(loaded)
    assert_same_rows(rows, expected, "customer_id", *MEASURES, "future_revenue")
    checks.assert_ordered_clusters(rows, "future_revenue", "ltv_cluster", 3)
    checks.assert_model_beats_baseline(
        rows, "ltv_cluster", percent=5, margin=0.05, min_rows=200
    )


def test_next_purchase_job_trains_on_accepted_lines(result, folder, loaded):
    rows = result("next_purchase_prediction_job", folder)
    compared_columns = [
        column
        for column in rows[0]
        if column not in ("overall_score", "split", "predicted")
    ]
    assert_same_rows(
        rows, brute_force.next_purchase_customers(loaded), *compared_columns
    )
    checks.assert_model_beats_baseline(
        rows, "next_purchase_class", percent=20, margin=0.15, min_rows=50
    )


def test_interrupted_run_resumes_and_matches_uninterrupted_run(
    spark, result, shop_folder, tmp_path, monkeypatch
):
    input_dir = tmp_path / "in"
    output_dir = tmp_path / "out"
    input_dir.mkdir()
    for delivery in brute_force.latest_deliveries(
        shop.read_table(shop_folder, "invoice_files")
    ):
        (input_dir / f"{delivery['file_id']}.csv").write_bytes(delivery["content"])

    def get_stage_versions():
        return [Store(spark, output_dir / stage).version for stage in STAGES]

    def interrupt_mid_write(commit, lines_df, *_):
        commit.replace("predictions", lines_df)
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "write_ltv_prediction", interrupt_mid_write)
        all_reports.run_all_reports(spark, input_dir, output_dir)
    assert get_stage_versions() == [1, 1, 1, 0, 0]

    summary_df = all_reports.run_all_reports(
        spark, input_dir, output_dir, trees=shop.NUM_TREES
    )
    assert get_stage_versions() == [1, 1, 1, 1, 1]
    expected = []
    for stage in sorted(STAGES):
        rows = result(stage, shop_folder)
        revenues = (
            r["revenue"] if "revenue" in r else brute_force.net_revenue([r])
            for r in rows
        )
        expected.append((stage, len(rows), sum(revenues)))
    assert (
        sorted_tuples(summary_df)
        == sorted_tuples(result("all_reports_resumable_run", shop_folder))
        == expected
    )

    model_tables = {
        "trees",
        "centres",
        "predictions",
        "confusion",
        "accuracy",
        "classification_report",
    }
    chart_tables = {"future_revenue_histogram", "score_against_value"}
    assert [set(Store(spark, output_dir / stage).tables) for stage in STAGES] == [
        {"records"},
        {"monthly_kpis", "growth"},
        {
            "customers",
            "centres",
            "histograms",
            "elbow",
            "cluster_profiles",
            "score_profile",
        },
        model_tables | chart_tables | {"tier_profile", "label_correlations"},
        model_tables | {"training_set"},
    ]

    (input_dir / "late.csv").write_text(shop.to_csv_text([make_line(1, "2011-03-01")]))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(reports, "write_segmentation", interrupt_mid_write)
        all_reports.run_all_reports(spark, input_dir, output_dir)
    assert get_stage_versions() == [2, 2, 1, 1, 1]


def test_purchase_history_is_globally_sorted_in_filename_order(
    spark, shop_folder, tmp_path, many_partitions
):
    ledger_df = read_ledger(spark, shop_folder)
    extracts.publish_purchase_history(ledger_df, tmp_path)
    paths = sorted(parquet_file_mtimes(tmp_path))
    positions = [
        n for path in paths for n in pq.read_table(path)["position"].to_pylist()
    ]
    assert len(paths) > 1 and positions == list(range(1, ledger_df.count() + 1))


def test_study_slice_partition_can_be_read_independently(spark, tmp_path):
    lines_df = shop.create_df(
        spark,
        [
            make_line(1, "2011-05-31 23:59"),
            make_line(2, "2011-06-01"),
            make_line(3, None),
        ],
    )
    extracts.publish_study_slices(lines_df, {"ltv_slice": LTV_STUDY}, tmp_path)
    partition_path = Path(*Store(spark, tmp_path).paths("slices"), "ltv_slice=target")
    assert pq.read_table(partition_path)["invoice_ts"].to_pylist() == [
        datetime(2011, 6, 1)
    ]


def test_overwriting_one_snapshot_preserves_other_snapshots(spark, tmp_path):
    march, april = date(2011, 3, 1), date(2011, 4, 1)
    existing_line = make_line(1, "2011-01-05")
    late_line = make_line(1, "2011-02-05")
    extracts.publish_snapshots(
        shop.create_df(spark, [existing_line]), [march, april], tmp_path
    )
    snapshots_df = extracts.publish_snapshots(
        shop.create_df(spark, [existing_line, late_line]), [april], tmp_path
    )
    assert sorted_tuples(snapshots_df, "as_of", "frequency") == [(march, 1), (april, 2)]


def test_saved_centres_load_in_scoring_order(spark, shop_folder, tmp_path):
    lines_df = customer_lines(read_ledger(spark, shop_folder))
    fitted_centres = sorted_tuples(
        extracts.publish_reproducible_centres(lines_df, tmp_path)
    )
    ascending_centres = {
        m: [centre for measure, _, centre, _ in fitted_centres if measure == m]
        for m in MEASURES
    }
    saved_centres = extracts.load_centres(Store(spark, tmp_path))
    assert saved_centres == ascending_centres | {
        "recency": ascending_centres["recency"][::-1]
    }


def test_refresh_preserves_empty_cluster_centres_and_centre_history(spark, tmp_path):
    centres = QUARTERLY_CENTRES
    for price in ("120", "140"):
        lines_df = shop.create_df(spark, [make_line(1, "2012-01-05", 1, price)])
        extracts.refresh_centres(lines_df, centres, tmp_path)
        centres = extracts.load_centres(Store(spark, tmp_path))
    assert centres["revenue"] == [140, 500, 1500, 9000] and centres["recency"] == [
        76,
        50,
        26,
        0,
    ]
    history_df = Store(spark, tmp_path).read("centre_history")
    lowest_cluster_df = history_df.filter("measure = 'revenue' AND cluster = 0")
    assert sorted_tuples(lowest_cluster_df, "refresh", "old_centre", "new_centre") == [
        (1, 100, 120),
        (2, 120, 140),
    ]
