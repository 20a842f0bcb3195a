"""Exact one-dimensional k-means that is independent of how the rows are partitioned.

Each fit returns centres in ascending order; `functions.scoring.nearest_centre` assigns rows to
them. All columns in a call share the same few scans (see `distribution`).
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    first,
    inline,
    lit,
    struct,
    var_pop,
    when,
)

from tillsight.config import Centres
from tillsight.functions.money import mean_amount
from tillsight.functions.scoring import nearest_centre
from tillsight.operators.cells import AdaptiveHistogram, run_lloyd
from tillsight.operators.distribution import (
    answer_exactly,
    answer_exactly_by_group,
    unpivot_values,
)
from tillsight.session import checkpoint

MAX_ITERATIONS = 1_000
# Fits from given initial centres should be reproducible in other tools, which often use this limit.
REFIT_ITERATIONS = 300


def fit_kmeans(df: DataFrame, columns: Sequence[str], k: int) -> dict[str, list[float]]:
    """Fit `k` centres to each column independently, or fewer if it has fewer distinct values.

    Lloyd's algorithm is initialised from a provably near-optimal clustering, so it needs no seed
    or restarts and avoids poor local optima caused by large outliers.
    """
    return answer_exactly(
        df, _columns_by_name(columns), lambda _, histogram: _fit_centres(histogram, k)
    )


def refit_kmeans(
    df: DataFrame,
    initial_centres: Centres,
    keep_empty: bool,
    max_iterations: int = REFIT_ITERATIONS,
) -> dict[str, list[float]]:
    """Run Lloyd's algorithm on each column in `initial_centres`, starting from its given centres."""
    return answer_exactly(
        df,
        _columns_by_name(initial_centres),
        lambda column, histogram: run_lloyd(
            histogram, initial_centres[column], max_iterations, keep_empty
        ),
    )


def evenly_ranked_values(
    df: DataFrame, columns: Sequence[str], k: int
) -> dict[str, list[float]]:
    """Return initial centres that other tools can reproduce.

    Each is the middle value of one of `k` equal-sized buckets of a column's sorted distinct values.
    """
    distinct_df = checkpoint(
        unpivot_values(df, list(_columns_by_name(columns).values())).distinct()
    )
    series_cols = {
        column: when(col("series") == index, col("value"))
        for index, column in enumerate(columns)
    }

    def select_centres(_: str, histogram: AdaptiveHistogram) -> list[float]:
        ranks = (
            {(2 * j + 1) * histogram.rows // (2 * k) for j in range(k)}
            if histogram.rows
            else ()
        )
        return [float(histogram.value_at(rank)) for rank in sorted(ranks)]

    return answer_exactly(distinct_df, series_cols, select_centres)


def fit_kmeans_by_group(
    df: DataFrame, group_col: str, columns: Sequence[str], k: int
) -> DataFrame:
    """Fit k-means per group, returning one row per group with a `<column>_centres` array per column."""

    def fit(histogram: AdaptiveHistogram) -> list[float]:
        return run_lloyd(histogram, histogram.best_centres(k), MAX_ITERATIONS)

    centres_df = answer_exactly_by_group(
        df, group_col, list(_columns_by_name(columns).values()), fit
    )
    pivoted_df = (
        centres_df.groupBy(group_col)
        .pivot("series", list(range(len(columns))))
        .agg(first("answer"))
    )
    return pivoted_df.toDF(group_col, *(f"{column}_centres" for column in columns))


def kmeans_ranges(df: DataFrame, column: str, k_values: Sequence[int]) -> DataFrame:
    """Cluster one column for each of `k_values` and summarise each cluster's value range.

    Returns one row per `k` and zero-based `cluster`, with `low`, `high`, `customers`, `centre`
    and the cluster's sum of squared errors `sse`.
    """
    value = col(column)
    fits = answer_exactly(
        df,
        {column: value},
        lambda _, histogram: {k: _fit_centres(histogram, k) for k in k_values},
    )
    assignments = [
        struct(lit(k).alias("k"), nearest_centre(value, centres).alias("cluster"))
        for k, centres in fits[column].items()
    ]
    assigned_df = df.filter(value.isNotNull()).select(
        value, inline(array(*assignments))
    )
    return assigned_df.groupBy("k", "cluster").agg(
        F.min(value).alias("low"),
        F.max(value).alias("high"),
        count("*").alias("customers"),
        mean_amount(F.sum(value), count("*")).alias("centre"),
        when(F.min(value) < F.max(value), var_pop(value) * count("*"))
        .otherwise(0.0)
        .alias("sse"),
    )


def _fit_centres(histogram: AdaptiveHistogram, k: int) -> list[float]:
    return run_lloyd(histogram, histogram.best_centres(k), MAX_ITERATIONS)


def _columns_by_name(columns: Iterable[str]) -> dict[str, Column]:
    return {column: col(column) for column in columns}
