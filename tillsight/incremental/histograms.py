"""RFM histograms that can be updated incrementally from changed customers only.

Their size depends on the time span and value range, not on the number of customers. Frequency and
revenue use log-scale bins about 0.03% wide. Any purchase can change every customer's recency, so
last-purchase timestamps are binned by minute and converted to days on read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, floor, inline, lit, log1p, signum, struct

from tillsight.config import MEASURES, Centres
from tillsight.functions.money import MONEY
from tillsight.operators.cells import HistogramBin, AdaptiveHistogram, run_lloyd
from tillsight.operators.kmeans import MAX_ITERATIONS

BINS_PER_LOG_UNIT = 3_000
MINUTES_PER_DAY = 24 * 60


def build_histograms(totals: DataFrame) -> DataFrame:
    """Count customers and sum values per `measure` and `band`, skipping a null `last_ts`."""
    last_ts = col("last_ts")
    since_epoch = last_ts - lit("1970-01-01").cast("timestamp_ntz")
    minute = since_epoch.cast("interval minute").cast("bigint")

    def to_bin(measure: str, bin_index: Column, value: Column) -> Column:
        total = value.cast(MONEY).alias("total")
        return struct(lit(measure).alias("measure"), bin_index.alias("band"), total)

    def to_log_bin(measure: str) -> Column:
        value = col(measure).cast("double")
        bin_index = floor(signum(value) * log1p(F.abs(value)) * BINS_PER_LOG_UNIT)
        return to_bin(measure, bin_index, col(measure))

    bins = array(
        to_bin("recency", minute, lit(0)),
        to_log_bin("frequency"),
        to_log_bin("revenue"),
    )
    binned = totals.filter(last_ts.isNotNull()).select(
        inline(bins), lit(1).alias("customers")
    )
    return _sum_by_bin(binned)


def update_histograms(
    stored: DataFrame, old_bins: DataFrame, new_bins: DataFrame
) -> DataFrame:
    """Subtract changed customers' `old_bins` from `stored` and add their `new_bins`."""
    negated = old_bins.withColumns(
        {name: -col(name) for name in ("customers", "total")}
    )
    return _sum_by_bin(stored.unionByName(negated).unionByName(new_bins)).filter(
        col("customers") > 0
    )


def refit(histograms: DataFrame, centres: Centres) -> Centres:
    """Run Lloyd's algorithm starting from `centres`, representing each bin by its mean."""
    is_recency = col("measure") == "recency"
    latest_minute = histograms.filter(is_recency).agg(F.max("band")).first()[0]
    days = floor((lit(latest_minute) - col("band")) / MINUTES_PER_DAY)
    total_days = (days * col("customers")).cast(MONEY)
    by_day = histograms.filter(is_recency).withColumns(
        {"band": days, "total": total_days}
    )
    bin_rows = _sum_by_bin(by_day).unionByName(histograms.filter(~is_recency)).collect()

    def to_histogram(measure: str) -> AdaptiveHistogram:
        bins = (
            (row.customers, row.total) for row in bin_rows if row.measure == measure
        )
        return AdaptiveHistogram(
            HistogramBin(total / count, total / count, count, total)
            for count, total in bins
        )

    return {
        m: run_lloyd(to_histogram(m), centres[m], MAX_ITERATIONS, keep_empty=True)
        for m in MEASURES
    }


def _sum_by_bin(df: DataFrame) -> DataFrame:
    sums = (F.sum(name).alias(name) for name in ("customers", "total"))
    return df.groupBy("measure", "band").agg(*sums)
