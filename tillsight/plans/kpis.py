"""Monthly KPIs: revenue, growth, active customers, units and average line value.

Undated lines are excluded; returns, duplicates and anonymous lines are included. Months without
lines are omitted, not gap-filled. Window functions here run over one row per month.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    floor,
    format_string,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    lag,
    lit,
    when,
    zeroifnull,
)

from tillsight.config import HOME_MARKET, UNFINISHED_MONTH
from tillsight.functions.dates import year_month
from tillsight.functions.money import (
    line_revenue,
    mean_amount,
    net_sum,
    coalesce_zero,
    ratio,
)
from tillsight.operators.filters import filter_attributed, filter_dated
from tillsight.session import checkpoint

ADDITIVE_TOTALS = (
    "lines",
    "revenue",
    "market_lines",
    "units",
    "market_revenue",
    "valued_lines",
)

# 2**14 registers: at most 16 kB per sketch, and a standard error of about 0.8%.
SKETCH_BITS = 14


def with_growth(monthly: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add `monthly_growth` over the previous month present; null for the first or a zero base."""
    previous_revenue = lag("revenue").over(
        Window.partitionBy(*by).orderBy("year_month")
    )
    return monthly.withColumn(
        "monthly_growth", ratio(col("revenue"), previous_revenue) - 1
    )


def monthly_revenue(lines: DataFrame) -> DataFrame:
    """Compute net revenue per month."""
    return (
        filter_dated(lines)
        .groupBy(year_month())
        .agg(net_sum(line_revenue()).alias("revenue"))
    )


def growth_series(monthly: DataFrame, before: int = UNFINISHED_MONTH) -> DataFrame:
    """Return revenue and growth before the incomplete month, which would show a false decline."""
    return with_growth(
        monthly.filter(col("year_month") < before).select("year_month", "revenue")
    )


def monthly_activity(lines: DataFrame) -> DataFrame:
    """Compute active customers, net units and mean line (not invoice) value per month."""
    return filter_dated(lines).groupBy(year_month()).agg(*_activity_aggregates())


def monthly_kpis(
    lines: DataFrame, country: str = HOME_MARKET, keep: Sequence[str] = ()
) -> DataFrame:
    """Compute overall revenue and growth, one market's activity, and any totals named in `keep`."""
    # Group the market separately so that each customer's lines and revenue are summed only once.
    in_market = (col("market_lines") > 0).alias("at_home")
    subtotals = monthly_totals(
        line_contributions(lines, country), [in_market]
    ).withColumns(
        {
            f"market_{name}": when(col("at_home"), col(name))
            for name in ("lines", "revenue")
        }
    )
    totals = subtotals.groupBy("year_month").agg(
        *sum_columns([*ADDITIVE_TOTALS, "active_customers"])
    )
    return kpis_from_totals(totals, keep)


def kpis_by_country(lines: DataFrame) -> DataFrame:
    """Compute all five KPIs per market, and each market's monthly `revenue_share`."""
    valid_lines = filter_dated(lines).filter(col("country").isNotNull())
    revenue = net_sum(line_revenue()).alias("revenue")
    market_totals = checkpoint(
        valid_lines.groupBy("country", year_month()).agg(
            revenue, *_activity_aggregates()
        )
    )
    # One row per calendar month, however many markets there are, so it is safe to broadcast.
    overall_totals = market_totals.groupBy("year_month").agg(
        F.sum("revenue").alias("month_revenue")
    )
    return with_growth(
        market_totals.join(broadcast(overall_totals), "year_month"), ["country"]
    ).select(
        *("country", "year_month", "revenue", "monthly_growth"),
        *("active_customers", "quantity", "avg_line_revenue"),
        ratio(col("revenue"), col("month_revenue")).alias("revenue_share"),
    )


def monthly_orders(lines: DataFrame) -> DataFrame:
    """Compute invoice-level metrics for each month.

    An invoice with a negative total for the month is a credit note; any other is an order.
    `refund_rate` is the credited value divided by the ordered value. Lines without an invoice
    number are excluded.
    """
    invoiced_lines = filter_dated(lines).filter(col("invoice_no").isNotNull())
    invoices = invoiced_lines.groupBy(year_month(), "invoice_no").agg(
        count("*").alias("lines"), net_sum(line_revenue()).alias("value")
    )
    value = col("value")
    order_count = count_if(value >= 0)
    order_total = net_sum(when(value >= 0, value))
    return invoices.groupBy("year_month").agg(
        order_count.alias("orders"),
        count_if(value < 0).alias("credit_notes"),
        mean_amount(order_total, order_count).alias("avg_order_value"),
        avg(when(value >= 0, col("lines"))).alias("lines_per_order"),
        ratio(net_sum(when(value < 0, -value)), order_total).alias("refund_rate"),
    )


def line_contributions(lines: DataFrame, country: str = HOME_MARKET) -> DataFrame:
    """Map each dated line to its `ADDITIVE_TOTALS` values, plus its customer if in the market."""
    in_market = col("country").eqNullSafe(country)
    market_revenue = when(in_market, line_revenue())
    return filter_dated(lines).select(
        year_month(),
        when(in_market, col("customer_id")).alias("customer_id"),
        lit(1).alias("lines"),
        coalesce_zero(line_revenue()).alias("revenue"),
        in_market.cast("int").alias("market_lines"),
        when(in_market, _widened_quantity()).alias("units"),
        market_revenue.alias("market_revenue"),
        market_revenue.isNotNull().cast("int").alias("valued_lines"),
    )


def sum_columns(columns: Sequence[str]) -> list[Column]:
    """Return a sum expression for each column, aliased to the column's name."""
    return [F.sum(column).alias(column) for column in columns]


def monthly_totals(contributions: DataFrame, by: Sequence[Column] = ()) -> DataFrame:
    """Aggregate `ADDITIVE_TOTALS` and exact `active_customers` by month and the `by` columns."""
    active_customers = count_distinct("customer_id").alias("active_customers")
    return contributions.groupBy("year_month", *by).agg(
        *sum_columns(ADDITIVE_TOTALS), active_customers
    )


def kpis_from_totals(totals: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Derive the five KPIs from `monthly_totals`. Activity is null if the market had no lines."""
    has_lines = col("market_lines") > 0
    return with_growth(totals).select(
        "year_month",
        "revenue",
        "monthly_growth",
        when(has_lines, zeroifnull("active_customers")).alias("active_customers"),
        when(has_lines, zeroifnull("units")).cast("bigint").alias("quantity"),
        mean_amount(col("market_revenue"), col("valued_lines")).alias(
            "avg_line_revenue"
        ),
        *keep,
    )


def customer_sketches(lines: DataFrame) -> DataFrame:
    """Count `lines` and build a HyperLogLog `sketch` of customer IDs per market and month."""
    sketch = hll_sketch_agg("customer_id", SKETCH_BITS).alias("sketch")
    by_market_month = filter_dated(filter_attributed(lines)).groupBy(
        "country", year_month()
    )
    return by_market_month.agg(count("*").alias("lines"), sketch)


def estimate_active_customers(sketches: DataFrame) -> DataFrame:
    """Roll up `customer_sketches` to months (`2011-03`), quarters (`2011-Q1`) and `all`."""
    year = floor(col("year_month") / 100)
    month = col("year_month") % 100
    periods = array(
        format_string("%04d-%02d", year, month),
        format_string("%04d-Q%d", year, ceil(month / 3)),
        lit("all"),
    )
    active_customers = hll_sketch_estimate(hll_union_agg("sketch")).alias(
        "active_customers"
    )
    by_period = sketches.withColumn("period", explode(periods)).groupBy(
        "country", "period"
    )
    return by_period.agg(F.sum("lines").alias("lines"), active_customers)


def _widened_quantity() -> Column:
    """Cast quantity to decimal so that a huge value that is later reversed cannot overflow a sum."""
    return col("quantity").cast("decimal(38,0)")


def _activity_aggregates() -> list[Column]:
    revenue = line_revenue()
    return [
        count_distinct("customer_id").alias("active_customers"),
        zeroifnull(F.sum(_widened_quantity())).cast("bigint").alias("quantity"),
        mean_amount(F.sum(revenue), count(revenue)).alias("avg_line_revenue"),
    ]
