"""Compute exact statistics of a column's distribution in a few aggregation passes.

Quantiles and one-dimensional k-means need only counts and sums on either side of a few points.
Spark first aggregates the column into log-scale bins (bands), at most 63,000 for a money column
regardless of row count. When a point falls inside a bin, further passes refine only that bin
until every lookup is exact. No pass sorts or shuffles the raw rows, so skew from a value shared by
millions of customers adds no cost, and hundreds of k-means iterations need only a few scans.

Columns must be integers or decimals with a scale of at most four. Nulls are ignored.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Mapping, Sequence
from functools import reduce
from typing import TypeVar

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    col,
    count,
    floor,
    log1p,
    posexplode,
    signum,
)
from pyspark.sql.types import (
    ArrayType,
    DecimalType,
    DoubleType,
    IntegralType,
    StructType,
)

from tillsight.functions.money import MONEY, MONEY_SCALE
from tillsight.operators import cells as cell_arithmetic
from tillsight.operators.cells import HistogramBin, AdaptiveHistogram
from tillsight.operators.joins import lookup_join
from tillsight.session import checkpoint, create_small_dataframe

K = TypeVar("K", bound=Hashable)
T = TypeVar("T")

BANDS_PER_LOG_UNIT = 400

# Pickle the `cells` module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(cell_arithmetic)


def answer_exactly(
    df: DataFrame,
    columns: Mapping[K, Column],
    query_fn: Callable[[K, AdaptiveHistogram], T],
) -> dict[K, T]:
    """Evaluate `query_fn` on each column's histogram, refining them in shared passes until exact.

    `df` is scanned once per pass, so it should be a checkpointed or stored table. Only the
    bounded-size histograms are collected to the driver.
    """
    names = list(columns)
    values_df = unpivot_values(df, list(columns.values()))
    bins_by_series: list[list[HistogramBin]] = [[] for _ in names]
    results: dict[K, T] = {}
    new_bins_df = _summarise(values_df.groupBy("series", "band"))
    while True:
        bins_table = new_bins_df.select("series", *HistogramBin._fields).toArrow()
        for series, *fields in zip(*bins_table.to_pydict().values()):
            bins_by_series[series].append(HistogramBin(*fields))
        splits = []
        for series, name in enumerate(names):
            if name in results:
                continue
            histogram = AdaptiveHistogram(bins_by_series[series])
            result = query_fn(name, histogram)
            bins_to_split = histogram.to_split()
            if not bins_to_split:
                results[name] = result
            bins_by_series[series] = [
                bin_ for bin_ in histogram.cells if bin_ not in bins_to_split
            ]
            splits += [
                (series, bin_.low, bin_.high, num_parts)
                for bin_, num_parts in bins_to_split.items()
            ]
        if not splits:
            return {name: results[name] for name in names}
        schema = f"series int, low {MONEY}, high {MONEY}, parts int"
        splits_df = create_small_dataframe(df.sparkSession, splits, schema).withColumn(
            "band", _log_band("low")
        )
        new_bins_df = _split(
            values_df.join(broadcast(splits_df), ["series", "band"]), ["series"]
        )


def answer_exactly_by_group(
    df: DataFrame,
    group_col: str,
    columns: Sequence[Column],
    query_fn: Callable[[AdaptiveHistogram], list[float]],
) -> DataFrame:
    """Like `answer_exactly`, but per group, for any number of groups and without collecting.

    Returns `group_col`, `series` (the column's index) and `answer`. A task receives a group's
    bounded-size histogram rather than its rows, so a group may be as large as the table.
    """
    keys = [group_col, "series"]
    values_df = unpivot_values(
        df.filter(col(group_col).isNotNull()), columns, [group_col]
    )
    bins_df = _summarise(values_df.groupBy(*keys, "band")).select(
        *keys, *HistogramBin._fields
    )
    schema = (
        StructType([*bins_df.schema])
        .add("parts", "long")
        .add("answer", ArrayType(DoubleType()))
    )

    def evaluate_group(table: pa.Table) -> pa.Table:
        """Return one result row if exact; otherwise all bins, with `parts` set on those to split."""
        bins = [
            HistogramBin(*fields)
            for fields in zip(*table.select(HistogramBin._fields).to_pydict().values())
        ]
        histogram = AdaptiveHistogram(bins)
        result = query_fn(histogram)
        bins_to_split = histogram.to_split()
        if bins_to_split:
            part_counts = [bins_to_split.get(bin_) for bin_ in bins]
            results = [None] * len(bins)
        else:
            table, part_counts, results = table.slice(0, 1), [None], [result]
        table = table.append_column("parts", pa.array(part_counts, pa.int64()))
        return table.append_column("answer", pa.array(results, pa.list_(pa.float64())))

    result_dfs = []
    while True:
        evaluated_df = checkpoint(
            bins_df.groupBy(keys).applyInArrow(evaluate_group, schema)
        )
        result_dfs.append(
            evaluated_df.filter(col("answer").isNotNull()).select(*keys, "answer")
        )
        coarse_bins_df = evaluated_df.filter(col("parts").isNotNull())
        if coarse_bins_df.isEmpty():
            return reduce(DataFrame.unionByName, result_dfs)
        splits_df = coarse_bins_df.select(
            *keys, _log_band("low").alias("band"), "low", "high", "parts"
        )
        refined_bins_df = _split(
            lookup_join(values_df, splits_df, [*keys, "band"]), keys
        )
        unchanged_bins_df = evaluated_df.filter(
            col("answer").isNull() & col("parts").isNull()
        )
        bins_df = unchanged_bins_df.select(bins_df.columns).unionByName(
            refined_bins_df.select(bins_df.columns)
        )


def unpivot_values(
    df: DataFrame, columns: Sequence[Column], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot to one row per non-null value, with its column index as `series` and its `band`."""
    for field in df.select(*columns).schema:
        data_type = field.dataType
        is_money = isinstance(data_type, DecimalType) and data_type.scale <= MONEY_SCALE
        if not (is_money or isinstance(data_type, IntegralType)):
            raise TypeError(
                f"{field.name} is {data_type.simpleString()}; cast it to {MONEY} first"
            )
    values = posexplode(array(*(column.cast(MONEY) for column in columns)))
    unpivoted_df = df.select(*id_cols, values.alias("series", "value"))
    return unpivoted_df.filter(col("value").isNotNull()).withColumn(
        "band", _log_band("value")
    )


def _log_band(column: str) -> Column:
    """Return a log-scale band index, non-decreasing in the value; each band is about 0.25% wide."""
    value = col(column).cast("double")
    return (signum(value) * log1p(F.abs(value)) * BANDS_PER_LOG_UNIT).cast("int")


def _split(joined_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Split bins into `parts` equal-width sub-bins, given values joined to those bins on band."""
    value = col("value")
    low = col("low")
    high = col("high")
    sub_bin = floor(
        (value - low).cast("double") / (high - low).cast("double") * col("parts")
    )
    in_range_df = joined_df.filter(value.between(low, high))
    return _summarise(
        in_range_df.groupBy(*keys, low.alias("parent"), sub_bin.alias("part"))
    )


def _summarise(grouped: GroupedData) -> DataFrame:
    return grouped.agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        count("*").alias("rows"),
        F.sum("value").alias("total"),
    )
