"""Compare queries with their reference SQL on sample data, edge cases and empty tables."""

import random
import sys
from datetime import datetime, timedelta

import duckdb
import pytest

from tests import shop
from tests.checks import assert_same_rows
from tests.shop import TABLE_SCHEMAS
from tillsight.queries import catalogue

STATEMENTS = {
    name: statement
    for name, query in catalogue().items()
    if (
        statement := getattr(sys.modules[query.__module__], f"{name.upper()}_SQL", None)
    )
}


def run_sql(statement: str, folder: str) -> list[dict]:
    with duckdb.connect() as conn:
        for table in TABLE_SCHEMAS:
            conn.read_parquet(f"{folder}/{table}.parquet").create_view(table)
        return conn.sql(statement).to_arrow_table().to_pylist()


@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(result, folder, name):
    expected = run_sql(STATEMENTS[name], folder)
    assert list(result(name, folder)[0]) == list(expected[0])
    assert_same_rows(result(name, folder), expected)


@pytest.mark.parametrize("task", ["ltv", "next_purchase"])
def test_features_match_sql_for_many_random_windows(
    result, shop_folder, tmp_path, task
):
    rng = random.Random(3)

    def random_timestamp(min_offset_days: int) -> str:
        days = min_offset_days + rng.uniform(0, 200)
        return (datetime(2010, 12, 1) + timedelta(days=days)).isoformat()

    windows = [
        shop.window(2**40 - n, task, *map(random_timestamp, (0, 120, 240)))
        for n in range(1_500)
    ]
    sales = [
        sale
        for sale in shop.read_table(shop_folder)
        if (sale["customer_id"] or 0) % 10 == 0
    ]
    folder = shop.write_tables(tmp_path, sales, [], [], windows)
    name = f"{task}_features_by_window"
    assert_same_rows(result(name, folder), run_sql(STATEMENTS[name], folder))


@pytest.mark.parametrize("name", ["monthly_kpis", "monthly_market_activity"])
def test_large_offsetting_quantities_do_not_overflow(result, tmp_path, name):
    quantities = [2**63 - 1, 2**63 - 1, 7, 1 - 2**63, 1 - 2**63]
    folder = shop.write_tables(
        tmp_path, [shop.make_line(1, "2011-03-01", n) for n in quantities]
    )
    assert [row["quantity"] for row in result(name, folder)] == [7]
    assert_same_rows(result(name, folder), run_sql(STATEMENTS[name], folder))


@pytest.mark.parametrize("name", catalogue())
def test_query_handles_empty_tables(result, empty_folder, name):
    rows = result(name, empty_folder)
    if name in STATEMENTS:
        assert_same_rows(rows, run_sql(STATEMENTS[name], empty_folder))
    else:
        assert not any("customer_id" in row or row.get("customers") for row in rows)
