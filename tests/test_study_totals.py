"""Tests that per-customer study aggregations are exact and have a low per-row cost."""

import random
import re
from datetime import datetime, timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, when

from tests.checks import sorted_tuples
from tillsight.config import LTV_STUDY, NEXT_PURCHASE_STUDY, Period
from tillsight.functions import money
from tillsight.operators.filters import customer_lines
from tillsight.plans import cadence, lifetime_value, next_purchase
from tillsight.plans.studies import filter_study_lines
from tillsight.queries.workspace import Workspace
from tillsight.session import create_small_dataframe


def get_physical_plan(df) -> str:
    return df._jdf.queryExecution().sparkPlan().toString()


def aggregation_buffer_types(df) -> set[str]:
    """Return the buffer types of the first aggregation, which is updated for every input row."""
    node, types = df._jdf.queryExecution().sparkPlan(), set()
    while node.children().nonEmpty():
        if node.nodeName().endswith("Aggregate"):
            types = {
                field.dataType().simpleString() for field in node.schema().fields()
            }
        node = node.children().head()
    return types


@pytest.mark.parametrize("ansi", [True, False])
def test_bulk_net_sum_is_exact_at_all_magnitudes(spark, settings, ansi):
    settings("spark.sql.ansi.enabled", ansi)
    rng = random.Random(1)
    groups = [[10**38 - 1], [1 - 10**38], [10**37, 1, -(10**37)], [10**9 - 1] * 50, []]
    for bound in (10**digits for digits in range(37)):
        groups += [
            [bound - 1],
            [bound],
            [-bound - 1],
            [rng.randint(-bound, bound) for _ in range(40)],
        ]
    rows = [
        (key, f"{unscaled}e-4")
        for key, group in enumerate(groups)
        for unscaled in group
    ]
    rows += [(key, None) for key in range(len(groups))]

    amount = col("amount").cast(money.MONEY)
    amounts_df = create_small_dataframe(
        spark, rows, "key int, amount string"
    ).repartition(3)
    totals_df = amounts_df.groupBy("key").agg(money.bulk_net_sum(amount).alias("total"))
    assert sorted_tuples(totals_df) == [
        (key, Decimal(f"{sum(group)}e-4")) for key, group in enumerate(groups)
    ]
    assert (
        totals_df.schema
        == amounts_df.groupBy("key").agg(money.net_sum(amount).alias("total")).schema
    )


@pytest.mark.parametrize("length", [1, 63, 64, 183, 1_100])
def test_collect_purchase_days_with_period_returns_all_distinct_days(spark, length):
    start = datetime(2011, 6, 1, 12)
    days = [start.date() + timedelta(offset) for offset in range(length + 1)]
    day_groups = [days, days[:1], days[-1:], days[::7], days[63:65], []]
    rows = [
        (key, day)
        for key, group in enumerate(day_groups)
        for day in [*group[::-1], *group, None]
    ]
    days_agg = cadence.collect_purchase_days(
        col("day"), Period(start, start + timedelta(length))
    )
    actual_df = (
        create_small_dataframe(spark, rows, "key int, day date")
        .groupBy("key")
        .agg(days_agg)
    )
    assert sorted_tuples(actual_df) == list(enumerate(day_groups))


def test_cadence_aggregation_uses_one_date_cast_and_no_decimal_buffer(
    spark, shop_folder
):
    sales_df = filter_study_lines(
        Workspace(spark, shop_folder).customer_lines(), NEXT_PURCHASE_STUDY
    )
    customers_df = next_purchase.aggregate_cadence_and_labels(
        sales_df, period=NEXT_PURCHASE_STUDY.observed
    )
    assert aggregation_buffer_types(customers_df) == {"bigint", "timestamp_ntz"}
    assert len(re.findall(r"_ts#\d+ as date", get_physical_plan(customers_df))) == 1


def test_feed_is_filtered_before_deduplication(spark, shop_folder):
    plan = get_physical_plan(customer_lines(Workspace(spark, shop_folder).all_lines()))
    assert "SortAggregate" not in plan
    assert "United Kingdom" in plan.rpartition("HashAggregate")[2]


def test_ltv_aggregation_uses_no_decimal_buffer(spark, shop_folder, monkeypatch):
    monkeypatch.setattr(lifetime_value, "with_recency", lambda totals, by: totals)
    sales_df = filter_study_lines(
        Workspace(spark, shop_folder).customer_lines(), LTV_STUDY
    )
    totals_df = lifetime_value.study_totals(sales_df)
    assert aggregation_buffer_types(totals_df) == {"bigint", "boolean", "timestamp_ntz"}

    period_conditions = col("observed"), ~col("observed")
    revenue_aggs = [
        money.net_sum(when(condition, col("revenue")))
        for condition in period_conditions
    ]
    expected_df = sales_df.groupBy("customer_id").agg(*revenue_aggs)
    assert sorted_tuples(
        totals_df, "customer_id", "revenue", "future_revenue"
    ) == sorted_tuples(expected_df)
