"""Ledger-level views: data quality report, study slices and purchase history."""

from __future__ import annotations

import math
import re
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    col,
    collect_list,
    concat,
    count,
    desc,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    regexp_replace,
    spark_partition_id,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from tillsight.config import HOME_MARKET, Period, Study
from tillsight.functions.dates import (
    partition_month,
    invoice_day,
    in_period,
    year_month,
)
from tillsight.functions.money import line_revenue
from tillsight.operators.filters import filter_by_period
from tillsight.operators.ranking import with_position
from tillsight.session import checkpoint
from tillsight.sources.tables import LINE_COLUMNS

LINE_BYTES_PER_TASK = 64 * 2**20
FREQUENT_COPIES = 200_000
LAYOUT_SAMPLE_SHARE = 0.01

LONG_INVOICE_LINES = 2_000
MOST_LONG_INVOICES = 1_000

# Together these limit the broadcast product dictionary to a few MB, regardless of ledger size.
NUMBERED_PRODUCTS = 20_000
NUMBERED_PRODUCT_BYTES = 200

_INVOICE = ("invoice_no", "invoice_ts", "customer_id", "country")
_PRODUCT = ("stock_code", "description")
# Invoice-level columns come first so that they compress as a single run.
_COMPARED = (*_INVOICE, *_PRODUCT, "product_no", "unit_price", "quantity")

_FIXED_LINE_BYTES = 108
_NOT_A_LETTER = "[^A-Za-z]"


def quality_report(lines: DataFrame, country: str = HOME_MARKET) -> DataFrame:
    """Count, per month (0 for undated), anomalous lines that the analyses silently keep or drop.

    A line may count in several columns. A near miss is a country that has the same ASCII letters
    as `country` but is not an exact match, so it is excluded from every analysis of that market.
    """
    normalised_country = lower(regexp_replace("country", _NOT_A_LETTER, ""))
    is_normalised_match = (
        normalised_country == re.sub(_NOT_A_LETTER, "", country).lower()
    )

    def count_lines_if(condition):
        return F.sum(when(condition, col("copies")).otherwise(0))

    quantity = col("quantity")
    price = col("unit_price")
    # The salted rows of a hot key form their own group and count as one distinct line.
    distinct_count = when(count("part") > 0, 1).otherwise(count("*"))
    hot_key = when(col("part").isNotNull(), struct(*_COMPARED)).alias("frequent")
    partial_counts = (
        _count_duplicates(lines)
        .groupBy(partition_month(), hot_key)
        .agg(
            F.sum("copies").alias("lines"),
            count_lines_if(col("customer_id").isNull()).alias("anonymous_lines"),
            count_lines_if(quantity < 0).alias("return_lines"),
            count_lines_if(quantity.isNull() | price.isNull()).alias("unvalued_lines"),
            count_lines_if(price <= 0).alias("nonpositive_price_lines"),
            (F.sum("copies") - distinct_count).alias("repeated_lines"),
            count_lines_if((col("country") != country) & is_normalised_match).alias(
                "near_miss_country_lines"
            ),
        )
    )
    month_column, _, *count_columns = partial_counts.columns
    return partial_counts.groupBy(month_column).agg(
        *(F.sum(name).alias(name) for name in count_columns)
    )


def _count_duplicates(lines: DataFrame) -> DataFrame:
    """Count the `copies` of each distinct line. Hot keys are salted into one row per `part`.

    Nearly all lines are distinct, so map-side aggregation would make a task buffer its entire
    input. Lines are first repartitioned to about LINE_BYTES_PER_TASK per task. Partitioning by
    invoice and dictionary-encoding products keeps that shuffle small. Sampling only affects the
    physical layout: every line is compared in full, regardless of the sample.
    """
    sample = checkpoint(lines.select(*LINE_COLUMNS).sample(LAYOUT_SAMPLE_SHARE, seed=1))
    fingerprint = xxhash64(*LINE_COLUMNS)
    string_bytes = (
        zeroifnull(octet_length(c)) for c in ("stock_code", "description", "country")
    )
    estimates = sample.groupBy(fingerprint.alias("fingerprint")).agg(
        (count("*") / LAYOUT_SAMPLE_SHARE).alias("copies"),
        (F.sum(sum(string_bytes, lit(_FIXED_LINE_BYTES))) / LAYOUT_SAMPLE_SHARE).alias(
            "size"
        ),
    )
    estimated_bytes, hot_fingerprints = estimates.agg(
        zeroifnull(F.sum("size")),
        collect_list(when(col("copies") >= FREQUENT_COPIES, col("fingerprint"))),
    ).first()

    parallelism = lines.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(math.ceil(estimated_bytes / LINE_BYTES_PER_TASK), parallelism)
    salt = when(fingerprint.isin(hot_fingerprints), spark_partition_id()).alias("part")
    # Use a single hashed key, as a constant among several keys would cause a second shuffle.
    partition_key = when(
        _is_skewed_invoice(sample), F.hash(*LINE_COLUMNS, "part")
    ).otherwise(F.hash(*_INVOICE))
    keyed = lines.select(*LINE_COLUMNS, salt).withColumn("key", partition_key)
    encoded = _dictionary_encode_products(keyed, sample)
    repartitioned = encoded.select("part", "key", *_COMPARED).repartition(
        num_partitions, "key"
    )
    return repartitioned.groupBy(*repartitioned.columns).agg(count("*").alias("copies"))


def _is_skewed_invoice(sample: DataFrame) -> Column:
    """Flag lines of invoices large enough to cause skew, or all lines if too many invoices are."""
    invoice_hash = xxhash64(*_INVOICE)
    line_counts = sample.groupBy(invoice_hash.alias("invoice")).count()
    skewed_invoices = line_counts.filter(
        col("count") / LAYOUT_SAMPLE_SHARE >= LONG_INVOICE_LINES
    )
    skewed_hashes = [
        row.invoice for row in skewed_invoices.take(MOST_LONG_INVOICES + 1)
    ]
    return (
        invoice_hash.isin(skewed_hashes)
        if len(skewed_hashes) <= MOST_LONG_INVOICES
        else lit(True)
    )


def _dictionary_encode_products(lines: DataFrame, sample: DataFrame) -> DataFrame:
    """Replace the code and description of the sample's most frequent products with `product_no`.

    Other lines keep their original strings, so the encoding preserves row equality exactly.
    """
    eligible_lines = sample.filter(
        octet_length(concat(*_PRODUCT)) <= NUMBERED_PRODUCT_BYTES
    )
    top_products = (
        eligible_lines.groupBy(*_PRODUCT)
        .count()
        .orderBy(desc("count"))
        .limit(NUMBERED_PRODUCTS)
    )
    product_lookup = top_products.select(
        *_PRODUCT, monotonically_increasing_id().alias("product_no")
    )
    # Checkpoint so that every task, including retries, sees the same generated IDs.
    joined = lines.join(broadcast(checkpoint(product_lookup)), list(_PRODUCT), "left")
    is_unmatched = col("product_no").isNull()
    return joined.withColumns(
        {name: when(is_unmatched, col(name)) for name in _PRODUCT}
    )


def study_slices(lines: DataFrame, studies: Mapping[str, Study]) -> DataFrame:
    """Return lines with one column per study that labels them as `observed` or `target`."""
    overall_period = Period(
        min(s.start for s in studies.values()), max(s.end for s in studies.values())
    )
    slice_columns = [
        when(in_period(study.observed), "observed")
        .when(in_period(study.target), "target")
        .alias(name)
        for name, study in studies.items()
    ]
    return filter_by_period(lines, overall_period).select(
        *("customer_id", "invoice_ts", "quantity", "unit_price"),
        line_revenue().alias("line_revenue"),
        year_month(),
        invoice_day(),
        *slice_columns,
    )


def purchase_history(lines: DataFrame) -> DataFrame:
    """Return each line's customer and timestamp, sorted and numbered by customer, then time."""
    columns = ["customer_id", "invoice_ts"]
    history = with_position(
        lines.select(columns), [asc_nulls_last(name) for name in columns]
    )
    return history.select("position", *columns)
