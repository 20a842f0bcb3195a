"""Tests that merge results are independent of batch boundaries, order, replays and interruptions."""

from datetime import date

import pytest
from pyspark.sql.functions import col

from tests import shop
from tests.checks import assert_same_rows, parquet_file_mtimes, sorted_tuples
from tests.shop import make_line, make_message
from tillsight.incremental import customers, ledger, monthly_kpis, segment_history
from tillsight.operators.filters import customer_lines
from tillsight.sources import files
from tillsight.sources.store import Store
from tillsight.sources.tables import read_feed, read_ledger


def stop(*_):
    raise InterruptedError


@pytest.mark.parametrize(
    ("table", "query"),
    [
        (ledger, "ledger_merge_feed"),
        (customers, "customer_rfm_upsert"),
        (monthly_kpis, "monthly_kpis_restate"),
    ],
)
def test_merge_is_idempotent_for_overlapping_interrupted_and_replayed_batches(
    spark, result, shop_folder, tmp_path, monkeypatch, table, query
):
    lines_df = read_ledger(spark, shop_folder)
    feed_df = read_feed(spark, shop_folder)
    table.initialise(Store(spark, tmp_path), lines_df)
    table.merge(Store(spark, tmp_path), feed_df.filter(col("line_id") % 3 > 0))
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(files, "create_text", stop)
        table.merge(Store(spark, tmp_path), feed_df)

    store = Store(spark, tmp_path)
    table.initialise(store, lines_df)
    table.merge(store, feed_df.filter(col("line_id") % 3 < 2))
    assert_same_rows(table.read(store), result(query, shop_folder))

    mtimes_before = parquet_file_mtimes(tmp_path)
    table.merge(store, feed_df)
    assert parquet_file_mtimes(tmp_path) == mtimes_before and store.version == 3


def test_initialise_rejects_store_built_for_different_country_or_job(spark, tmp_path):
    lines_df = shop.create_df(spark, [make_line(1, "2011-03-05")])
    customers.initialise(Store(spark, tmp_path), lines_df)
    with pytest.raises(ValueError, match="country='United Kingdom', not 'France'"):
        customers.initialise(Store(spark, tmp_path), lines_df, "France")
    with pytest.raises(ValueError, match="job='customer merge'"):
        monthly_kpis.initialise(Store(spark, tmp_path), lines_df)


def test_ledger_merge_writes_only_partitions_with_new_lines(spark, tmp_path):
    store = Store(spark, tmp_path)
    sale = make_line(1, "2011-03-05")
    ledger.initialise(store, shop.create_df(spark, [sale, make_line(1, "2011-04-05")]))
    mtimes_before = parquet_file_mtimes(tmp_path)
    batch = [
        make_message(1, sale),
        make_message(1, sale),
        make_message(2, sale),
        make_message(3, make_line(None, None)),
    ]
    ledger.merge(store, shop.create_df(spark, batch, shop.FEED))
    mtimes_after = parquet_file_mtimes(tmp_path)
    assert mtimes_before.items() <= mtimes_after.items()
    assert {p.parent.name for p in mtimes_after.keys() - mtimes_before} == {
        "year_month=201103",
        "year_month=0",
    }
    assert sorted_tuples(ledger.read(store), "line_id") == [
        (1,),
        (2,),
        (3,),
        (None,),
        (None,),
    ]


def test_late_line_restates_only_its_month_and_next_month_growth(spark, tmp_path):
    store = Store(spark, tmp_path)
    monthly_sales = [make_line(1, f"2011-0{month}-05") for month in (1, 2, 3, 4)]
    monthly_kpis.initialise(store, shop.create_df(spark, monthly_sales))
    batch = [
        make_message(1, make_line(1, "2011-02-09")),
        make_message(2, make_line(2, "2011-02-09", 2)),
    ]
    monthly_kpis.merge(store, shop.create_df(spark, batch, shop.FEED))
    assert sorted_tuples(spark.read.parquet(store.paths("monthly_kpis")[-1])) == [
        (201102, 40, 3.0, 2, 4, pytest.approx(40 / 3), 10, 2),
        (201103, 10, -0.75, 1, 1, 10.0, 10, 0),
    ]


def test_segment_history_opens_closes_and_reopens_rows(spark, tmp_path):
    sales = [
        make_line(1, "2011-02-20"),
        make_line(1, "2011-07-20"),
        make_line(2, "2011-07-21", 1, "9000"),
    ]
    lines_df = shop.create_df(spark, sales)
    store = Store(spark, tmp_path)
    for month in (3, 4, 4, 6, 7, 8, 3):
        segment_history.merge(store, lines_df, [date(2011, month, 1)])
    assert sorted_tuples(segment_history.read(store)) == [
        (1, date(2011, 3, 1), date(2011, 6, 1), "Mid-Value"),
        (1, date(2011, 6, 1), date(2011, 8, 1), "Inactive"),
        (1, date(2011, 8, 1), None, "Mid-Value"),
        (2, date(2011, 8, 1), None, "High-Value"),
    ]
    assert store.version == 5
    with pytest.raises(ValueError, match="already runs to 2011-08-01"):
        segment_history.merge(store, lines_df, [date(2011, 5, 1)])


@pytest.mark.parametrize(
    "other",
    [{"country": "France"}, {"months": 6}, {"centres": {"revenue": (1, 2, 3, 4)}}],
)
def test_segment_history_rejects_changed_settings_even_for_merged_dates(
    spark, tmp_path, other
):
    lines_df = shop.create_df(spark, [make_line(1, "2011-02-20")])
    dates = [date(2011, 3, 1)]
    segment_history.merge(Store(spark, tmp_path), lines_df, dates)
    with pytest.raises(ValueError, match="was built with"):
        segment_history.merge(Store(spark, tmp_path), lines_df, dates, **other)


def test_segment_history_backfill_matches_incremental_merge(
    spark, result, shop_folder, tmp_path
):
    store = Store(spark, tmp_path)
    dates = [date(2011, month, 1) for month in range(3, 13)]
    segment_history.merge(store, customer_lines(read_ledger(spark, shop_folder)), dates)
    assert_same_rows(
        segment_history.read(store), result("segment_history_merge", shop_folder)
    )
