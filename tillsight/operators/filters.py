"""Row filters for invoice lines. None of them removes returns or duplicate lines."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from tillsight.config import HOME_MARKET, Period
from tillsight.functions.dates import in_period


def filter_by_country(lines_df: DataFrame, country: str = HOME_MARKET) -> DataFrame:
    """Return lines that match `country` exactly, including case, whitespace and Unicode form."""
    return lines_df.filter(col("country") == country)


def customer_lines(lines_df: DataFrame, country: str = HOME_MARKET) -> DataFrame:
    """Return a country's lines that have a customer ID, the input to every per-customer analysis."""
    return filter_by_country(lines_df, country).filter(col("customer_id").isNotNull())


def filter_attributed(lines_df: DataFrame) -> DataFrame:
    """Return lines from all markets with a non-null customer ID and country."""
    return lines_df.filter(col("customer_id").isNotNull() & col("country").isNotNull())


def filter_dated(lines_df: DataFrame) -> DataFrame:
    """Return lines with a non-null invoice timestamp."""
    return lines_df.filter(col("invoice_ts").isNotNull())


def filter_by_period(lines_df: DataFrame, period: Period) -> DataFrame:
    """Return lines within `period`, with partition pruning if the table is partitioned by month."""
    if "year_month" in lines_df.columns:
        bounds = period.start or datetime.min, period.end - datetime.resolution
        first_month, last_month = (bound.year * 100 + bound.month for bound in bounds)
        lines_df = lines_df.filter(col("year_month").between(first_month, last_month))
    return lines_df.filter(in_period(period))
