"""Tests that study window features are exact and pre-aggregate only the data the windows need."""

from datetime import datetime

import pytest

from tests import shop
from tests.checks import assert_same_rows, sorted_tuples
from tests.shop import make_line
from tests.test_sql_statements import STATEMENTS, run_sql
from tillsight.plans import next_purchase
from tillsight.plans.studies import assign_study_windows

SPRING_WINDOW = shop.window(
    1, "next_purchase", "2011-03-01", "2011-04-01", "2011-05-01"
)
EDGE_CASE_WINDOWS = [
    SPRING_WINDOW,
    shop.window(2, "next_purchase", "2011-03-01", "2011-04-01", "2011-05-01"),
    shop.window(
        3, "next_purchase", "2011-03-02 12:00", "2011-04-03 12:00", "2011-05-02 12:00"
    ),
    shop.window(4, "next_purchase", "2011-07-01", "2011-07-20", "2011-07-10"),
    shop.window(5, "next_purchase", "2011-09-01", "2011-08-01", "2011-08-03"),
]


def make_sales(customer_id, months) -> list[dict]:
    """Create two synthetic sales for each of the first five days of each given month."""
    days = [(month, day) for month in months for day in range(1, 6)]
    return [
        make_line(customer_id, datetime(2011, *day, hour))
        for day in days
        for hour in (9, 17)
    ]


def test_totals_have_one_row_per_target_period_and_one_timestamp_per_row(spark):
    lines_df = shop.create_df(spark, make_sales(1, [3, 4]))
    windows_df = shop.create_df(spark, [SPRING_WINDOW], shop.WINDOW_SCHEMA)
    totals_df = assign_study_windows(lines_df, windows_df, daily=True)
    assert sorted_tuples(
        totals_df, "observed", "first_ts", "last_ts", "frequency", "revenue"
    ) == [
        (False, datetime(2011, 4, 1, 9), None, 10, 100),
        *((True, None, datetime(2011, 3, day, 17), 2, 20) for day in range(1, 6)),
    ]


def test_features_do_not_shuffle_line_counts_or_revenue(spark, capsys):
    lines_df = shop.create_df(spark, make_sales(1, [3, 4]))
    windows_df = shop.create_df(spark, [SPRING_WINDOW], shop.WINDOW_SCHEMA)
    next_purchase.features_by_window(lines_df, windows_df).explain()
    pre_shuffle_plan = capsys.readouterr().out.partition("Exchange hashpartitioning")[2]
    assert "partial_max(" in pre_shuffle_plan and "sum(" not in pre_shuffle_plan


@pytest.mark.parametrize("windows, size", [(EDGE_CASE_WINDOWS, 8), ([], 0)])
def test_features_match_sql_for_edge_case_lines_and_windows(
    result, tmp_path, windows, size
):
    lines = (
        make_sales(1, range(2, 10)) * 2
        + make_sales(3, [4])[:4]
        + make_sales(None, [3, 4])
        + [make_line(1, None)]
    )
    lines += [
        sale | {"quantity": None, "unit_price": None}
        for sale in make_sales(2, [3, 6, 7])
    ]
    lines += [make_line(2, "2011-04-01", country=None)]
    folder = shop.write_tables(tmp_path, lines, [], [], windows)
    name = "next_purchase_features_by_window"
    assert len(result(name, folder)) == size
    assert_same_rows(result(name, folder), run_sql(STATEMENTS[name], folder))
