"""A worked example of fifteen synthetic invoice lines with results that can be checked by hand."""

from datetime import date, datetime

import pytest

from tests import shop
from tests.checks import sorted_tuples
from tests.shop import make_line

LINES = [
    make_line(1, "2011-03-01 00:00", 2, "5"),
    make_line(1, "2011-03-01 00:00", 1, "10"),
    make_line(1, "2011-04-10 09:00", 1, "20"),
    make_line(1, "2011-06-01 00:00", 3, "10"),
    make_line(1, "2011-08-25 23:00", 1, "40"),
    make_line(1, "2011-09-15 01:00", 1, "10"),
    make_line(2, "2011-03-15 12:00", 4, "2.5"),
    make_line(2, "2011-04-15 12:00", -4, "2.5"),
    make_line(2, "2011-05-31 23:59", 1, "15"),
    make_line(2, "2011-08-26 01:00", 2, "10"),
    make_line(2, "2011-12-01 00:00", 1, "50"),
    make_line(3, "2011-05-01 10:00", 1, "5"),
    make_line(4, "2011-03-20 08:00", 10, "3", "France"),
    make_line(5, "2011-09-01 00:00", 2, "4"),
    make_line(None, "2011-08-31 12:00", 1, "7"),
]


@pytest.fixture(scope="module")
def example(result, tmp_path_factory):
    folder = shop.write_tables(tmp_path_factory.mktemp("example"), LINES)
    return lambda name, *columns: sorted_tuples(result(name, folder), *columns)


def test_revenue_covers_all_markets_and_activity_covers_home_market(example):
    assert example("monthly_kpis") == [
        (201103, 60, None, 2, 7, 10),
        (201104, 10, pytest.approx(-5 / 6), 2, -3, 5),
        (201105, 20, 1, 2, 2, 10),
        (201106, 30, 0.5, 1, 3, 30),
        (201108, 67, pytest.approx(37 / 30), 2, 4, pytest.approx(67 / 3)),
        (201109, 18, pytest.approx(-49 / 67), 2, 3, 9),
        (201112, 50, pytest.approx(32 / 18), 1, 1, 50),
    ]


def test_frequency_counts_lines_and_revenue_is_net(example):
    rfm_values = example(
        "customer_rfm_values", "customer_id", "recency", "frequency", "revenue"
    )
    assert rfm_values == [(1, 76, 6, 120), (2, 0, 5, 85), (3, 213, 1, 5), (5, 91, 1, 8)]


def test_low_cardinality_input_gets_one_cluster_per_value(example):
    cluster_cols = ("recency_cluster", "frequency_cluster", "revenue_cluster")
    assert example("rfm_segments", "customer_id", *cluster_cols, "segment") == [
        (1, 2, 2, 3, "High-Value"),
        (2, 3, 1, 2, "High-Value"),
        (3, 0, 0, 0, "Low-Value"),
        (5, 1, 0, 1, "Low-Value"),
    ]


def test_target_period_includes_cutoff_and_excludes_end(example):
    labels = example("future_revenue_labels")
    assert labels == [(1, 51, 3, 40, 80), (2, 0, 3, 15, 20), (3, 30, 1, 5, 0)]


def test_outlier_trimming_uses_interpolated_threshold(example):
    assert example("future_revenue_trimmed") == [(2, 20, 78.8), (3, 0, 78.8)]


def test_days_to_next_purchase_counts_full_elapsed_days_not_calendar_days(example):
    assert example("next_purchase_labels") == [
        (1, datetime(2011, 8, 25, 23), datetime(2011, 9, 15, 1), 20, 2),
        (2, datetime(2011, 8, 26, 1), None, 999, 0),
        (3, datetime(2011, 5, 1, 10), None, 999, 0),
    ]


def test_day_diffs_end_at_latest_purchase_day_and_include_returns(example):
    cadence_cols = (
        "day_diff_1",
        "day_diff_2",
        "day_diff_3",
        "day_diff_mean",
        "day_diff_std",
    )
    assert example("purchase_cadence", "customer_id", *cadence_cols) == [
        (1, 85, 137, 177, 59, pytest.approx(23.302360)),
        (2, 87, 133, 164, pytest.approx(164 / 3), pytest.approx(28.988503)),
    ]


@pytest.mark.parametrize("name", ["ltv_tier_model", "next_purchase_model"])
def test_model_trained_on_one_customer_predicts_training_label(example, name):
    label_col = "ltv_cluster" if name == "ltv_tier_model" else "next_purchase_class"
    (_, _, test_prediction), (_, train_label, train_prediction) = example(
        name, "split", label_col, "predicted"
    )
    assert test_prediction == train_prediction == train_label


def test_growth_excludes_empty_months_and_incomplete_last_month(example):
    assert example("monthly_revenue_growth") == [
        (201103, 60, None),
        (201104, 10, pytest.approx(-5 / 6)),
        (201105, 20, 1),
        (201106, 30, 0.5),
        (201108, 67, pytest.approx(37 / 30)),
        (201109, 18, pytest.approx(-49 / 67)),
    ]


def test_growth_and_monthly_revenue_share_are_computed_per_country(example):
    assert example("monthly_kpis_by_country")[:3] == [
        ("France", 201103, 30, None, 1, 10, 30, 0.5),
        (shop.HOME_COUNTRY, 201103, 30, None, 2, 7, 10, 0.5),
        (shop.HOME_COUNTRY, 201104, 10, pytest.approx(-2 / 3), 2, -3, 5, 1),
    ]


def test_customer_returning_after_inactive_month_is_reactivated(example):
    assert example("new_and_returning_revenue") == [
        (201103, "new", 2, 30),
        (201104, "retained", 2, 10),
        (201105, "new", 1, 5),
        (201105, "retained", 1, 15),
        (201106, "reactivated", 1, 30),
        (201108, "reactivated", 2, 60),
        (201109, "new", 1, 8),
        (201109, "retained", 1, 10),
        (201112, "reactivated", 1, 50),
    ]


def test_cohort_retention_reports_cumulative_revenue_per_customer(example):
    assert example("cohort_retention") == [
        (201103, 0, 2, 2, 1, 30, 15),
        (201103, 1, 2, 2, 1, 10, 20),
        (201103, 2, 2, 1, 0.5, 15, 27.5),
        (201103, 3, 2, 1, 0.5, 30, 42.5),
        (201103, 5, 2, 2, 1, 60, 72.5),
        (201103, 6, 2, 1, 0.5, 10, 77.5),
        (201103, 9, 2, 1, 0.5, 50, 102.5),
        (201105, 0, 1, 1, 1, 5, 5),
        (201109, 0, 1, 1, 1, 8, 8),
    ]


def test_rolling_windows_include_6_and_29_preceding_days(example):
    active_by_day = {
        f"{day:%m-%d}": tuple(counts)
        for day, *counts in example("rolling_active_customers")
    }
    assert len(active_by_day) == 12
    expected = [(1, 2, 2), (1, 1, 3), (1, 1, 1), (1, 2, 3)]
    assert [
        active_by_day[day] for day in ("04-15", "05-01", "05-31", "09-01")
    ] == expected


def test_purchase_day_gaps_use_up_to_three_lags(example):
    gaps = example(
        "purchase_day_gaps", "customer_id", "invoice_day", "day_diff_1", "day_diff_3"
    )
    assert len(gaps) == 9
    assert gaps[:4] == [
        (1, date(2011, 3, 1), None, None),
        (1, date(2011, 4, 10), 40, None),
        (1, date(2011, 6, 1), 52, None),
        (1, date(2011, 8, 25), 85, 177),
    ]


def test_customers_are_inactive_in_a_quarter_without_lines(example):
    assert example("segment_migration") == [
        ("Inactive", "Mid-Value", 1),
        ("Mid-Value", "Inactive", 1),
        ("Mid-Value", "Mid-Value", 1),
    ]


def test_segment_kpis_use_baseline_segments_and_mark_new_customers_unscored(example):
    assert example("monthly_kpis_by_segment") == [
        ("Low-Value", 201106, 1, 30),
        ("Low-Value", 201108, 1, 40),
        ("Low-Value", 201109, 1, 10),
        ("Mid-Value", 201108, 1, 20),
        ("Unscored", 201109, 1, 8),
    ]


def test_mean_gap_baseline_predicts_one_of_two_labels_correctly(example):
    assert example("next_purchase_baseline_report") == [
        ("0", 0.5, 1, pytest.approx(2 / 3), 1),
        ("2", 0, 0, 0, 1),
        ("accuracy", 0.5, 0.5, 0.5, 2),
        ("macro avg", 0.25, 0.5, pytest.approx(1 / 3), 2),
        ("weighted avg", 0.25, 0.5, pytest.approx(1 / 3), 2),
    ]


def make_march_sales(days_by_customer: dict[int, list[int]]) -> list[dict]:
    return [
        make_line(c, f"2011-03-{day:02d}")
        for c, days in days_by_customer.items()
        for day in days
    ]


@pytest.mark.parametrize(
    ("name", "lines", "expected"),
    [
        (
            "monthly_order_kpis",
            [
                make_line(1, "2011-03-01", quantity, "1") | {"invoice_no": invoice}
                for invoice, quantity in ((1, 10), (1, 20), (2, 60), (3, -9))
            ],
            [(201103, 2, 1, 45, 1.5, 0.1)],
        ),
        (
            "repurchase_curve",
            make_march_sales({1: [1, 11, 21], 2: [1, 11], 3: [6]}),
            [(0, 6, 0, 1, 0), (10, 5, 3, 1, 0.6), (15, 1, 0, 1, 0.6)],
        ),
        (
            "overdue_customers",
            make_march_sales({1: [1, 3, 5, 7], 2: [2, 4, 6, 8], 3: [12]}),
            [(1, date(2011, 3, 7), 2, 5, 40)],
        ),
        (
            "invoice_quality_report",
            [
                *[make_line(None, "2011-03-01", -1)] * 3,
                make_line(1, "2011-03-01", 1, "0", " UNITED kingdom"),
                make_line(1, None, 1, None),
            ],
            [(0, 1, 0, 0, 1, 0, 0, 0), (201103, 4, 3, 3, 0, 1, 2, 1)],
        ),
    ],
)
def test_query_returns_expected_rows_for_minimal_input(
    result, tmp_path, name, lines, expected
):
    assert sorted_tuples(result(name, shop.write_tables(tmp_path, lines))) == expected
