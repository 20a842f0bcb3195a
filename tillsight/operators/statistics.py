"""Histograms, cluster summaries, drift and correlations over a customer table."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from decimal import Decimal
from itertools import combinations_with_replacement, product

from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Correlation
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    broadcast,
    coalesce,
    col,
    covar_pop,
    desc_nulls_last,
    explode,
    greatest,
    inline,
    lit,
    log,
    pmod,
    row_number,
    signum,
    stddev_pop,
    stddev_samp,
    struct,
    try_divide,
    when,
)

from tillsight.config import Bins
from tillsight.functions.money import MONEY, mean_amount, ratio
from tillsight.operators.cells import AdaptiveHistogram
from tillsight.operators.distribution import answer_exactly
from tillsight.operators.quantiles import quantile
from tillsight.session import create_small_dataframe


def histograms(df: DataFrame, bins: Mapping[str, Bins]) -> DataFrame:
    """Return `measure`, `bin_start` and `customers` for each non-empty bin of the given columns.

    Values are floored to a multiple of the bin width. Values below the lowest bin that fits in a
    bigint are clamped to it, so one extreme refund cannot overflow and fail the job.
    """
    bin_structs = []
    for column, spec in bins.items():
        value = col(column)
        min_start = -(2**63 // spec.width) * spec.width
        start = when(value < min_start, min_start).otherwise(
            value - pmod(value, spec.width)
        )
        if spec.below is not None:
            start = when(value < spec.below, start)
        start = start.cast("bigint").alias("bin_start")
        bin_structs.append(struct(lit(column).alias("measure"), start))
    binned = df.select(inline(array(*bin_structs))).filter(col("bin_start").isNotNull())
    return binned.groupBy("measure", "bin_start").agg(F.count("*").alias("customers"))


def describe_clusters(
    df: DataFrame, cluster_columns: Mapping[str, str], k: int
) -> DataFrame:
    """Compute count, mean, sample stddev, min, max and exact quartiles per measure and cluster.

    `cluster_columns` maps each measure to the column that holds its cluster, from 0 to `k - 1`.
    """
    cluster_values = {
        (measure, cluster): when(col(column) == cluster, col(measure))
        for measure, column in cluster_columns.items()
        for cluster in range(k)
    }
    quartiles_by_key = answer_exactly(
        df,
        cluster_values,
        lambda _, histogram: [quantile(histogram, q).value for q in (0.25, 0.5, 0.75)],
    )
    quartiles = create_small_dataframe(
        df.sparkSession,
        [(*key, *values) for key, values in quartiles_by_key.items()],
        "measure string, cluster int, p25 double, p50 double, p75 double",
    )

    measure_structs = [
        struct(
            lit(measure).alias("measure"),
            col(column).alias("cluster"),
            col(measure).cast(MONEY).alias("value"),
        )
        for measure, column in cluster_columns.items()
    ]
    count = F.count("value")
    min_value = F.min("value")
    max_value = F.max("value")
    moments = (
        df.select(inline(array(*measure_structs)))
        .groupBy("measure", "cluster")
        .agg(
            count.alias("customers"),
            mean_amount(F.sum("value"), count).alias("mean"),
            when(min_value < max_value, stddev_samp("value"))
            .when(count > 1, 0.0)
            .alias("std"),
            min_value.cast("double").alias("min_value"),
            max_value.cast("double").alias("max_value"),
        )
    )
    return moments.join(broadcast(quartiles), ["measure", "cluster"]).select(
        *moments.columns[:-1], "p25", "p50", "p75", "max_value"
    )


def distribution_drift(
    baseline: DataFrame, current: DataFrame, columns: Sequence[str], bins: int = 10
) -> DataFrame:
    """Compute `mean_before`, `mean_after` and the population stability index `psi` per `measure`.

    Values are binned at the quantiles of `baseline` (deciles by default), to four decimal places,
    and PSI compares the bin proportions. Below 0.1 is commonly considered stable, and above 0.25
    indicates drift. A bin that is empty in only one dataset is smoothed with a count of 0.5.
    """
    values = {column: col(column).cast(MONEY) for column in columns}

    def find_upper_edges(_: str, histogram: AdaptiveHistogram) -> list[Decimal]:
        ranks = (
            [(histogram.rows - 1) * i // bins for i in range(1, bins)]
            if histogram.rows
            else []
        )
        return [histogram.value_at(rank) for rank in ranks]

    bin_structs = [
        struct(
            lit(column).alias("measure"),
            sum(((values[column] > edge).cast("int") for edge in edges), lit(0)).alias(
                "bin"
            ),
            col(column).cast("double").alias("value"),
        )
        for column, edges in answer_exactly(baseline, values, find_upper_edges).items()
    ]
    binned_dfs = [
        df.select(inline(array(*bin_structs))).dropna().withColumnRenamed("value", side)
        for side, df in (("old", baseline), ("new", current))
    ]
    combined = binned_dfs[0].unionByName(binned_dfs[1], allowMissingColumns=True)
    bin_totals = combined.groupBy("measure", "bin").agg(
        *(F.count(side).alias(f"{side}_rows") for side in ("old", "new")),
        *(F.sum(side).alias(f"{side}_sum") for side in ("old", "new")),
    )

    def bin_proportion(count_col: str) -> Column:
        return ratio(
            greatest(count_col, lit(0.5)),
            F.sum(count_col).over(Window.partitionBy("measure")),
        )

    expected = bin_proportion("old_rows")
    actual = bin_proportion("new_rows")
    return (
        bin_totals.withColumn("psi", (actual - expected) * log(actual / expected))
        .groupBy("measure")
        .agg(
            ratio(F.sum("old_sum"), F.sum("old_rows")).alias("mean_before"),
            ratio(F.sum("new_sum"), F.sum("new_rows")).alias("mean_after"),
            F.sum("psi").alias("psi"),
        )
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `col_a`, `col_b`, `pairs` and Pearson's `corr` for every ordered pair of columns.

    Each pair uses the rows where both values are non-null, and `pairs` counts them. `corr` is null
    if either column is constant in those rows. When there are no nulls, all pairs use the same
    rows and are computed from a single co-moment matrix.
    """
    values = [col(column).cast("double") for column in columns]
    profiles = (struct(F.count(value), F.min(value) < F.max(value)) for value in values)
    row_count, *profiles = df.agg(F.count("*"), *profiles).first()
    if all(non_null_count == row_count for non_null_count, _ in profiles):
        non_constant_cols = [
            column for column, (_, varies) in zip(columns, profiles) if varies
        ]
        correlations = (
            _complete_case_correlations(df, non_constant_cols)
            if non_constant_cols
            else {}
        )
        rows = [
            (a, b, row_count, correlations.get((a, b)))
            for a, b in product(columns, repeat=2)
        ]
        schema = "col_a string, col_b string, pairs bigint, corr double"
        return create_small_dataframe(df.sparkSession, rows, schema)

    upper_triangle = _correlate(df, list(combinations_with_replacement(columns, 2)))
    pair = struct("col_a", "col_b")
    transposed = struct(col("col_b").alias("col_a"), col("col_a").alias("col_b"))
    return upper_triangle.select(
        inline(array_distinct(array(pair, transposed))), "pairs", "corr"
    )


def label_correlations(df: DataFrame, columns: Sequence[str], label: str) -> DataFrame:
    """Return each `feature`'s `corr` with the label, and its `position` by descending `corr`."""
    correlations = _correlate(df, [(column, label) for column in columns])
    rank_window = Window.orderBy(desc_nulls_last("corr"), "col_a")
    return correlations.select(
        col("col_a").alias("feature"),
        "corr",
        row_number().over(rank_window).alias("position"),
    )


def _complete_case_correlations(
    df: DataFrame, columns: Sequence[str]
) -> dict[tuple[str, str], float]:
    vector = array_to_vector(array(*(col(column).cast("double") for column in columns)))
    matrix = (
        Correlation.corr(df.select(vector.alias("point")), "point").first()[0].toArray()
    )
    return dict(zip(product(columns, repeat=2), matrix.clip(-1, 1).ravel().tolist()))


def _correlate(df: DataFrame, pairs: Sequence[tuple[str, str]]) -> DataFrame:
    """Correlate the given column pairs in one scan, shuffling only their moments."""
    columns = list(dict.fromkeys(column for pair in pairs for column in pair))
    num_cols = len(columns)
    indexed_pairs = [
        (columns.index(a) * num_cols + columns.index(b), a, b) for a, b in pairs
    ]
    values = array(*(col(column).cast("double") for column in columns)).alias("values")
    pair = explode(lit([pair_id for pair_id, _, _ in indexed_pairs])).alias("pair")
    points = (
        df.select(values, pair)
        .withColumn("x", col("values")[(col("pair") / num_cols).cast("int")])
        .withColumn("y", col("values")[col("pair") % num_cols])
        .dropna(subset=["x", "y"])
    )
    # Detect constant columns by min and max, as rounding can leave a merged variance just above 0.
    both_vary = (F.min("x") < F.max("x")) & (F.min("y") < F.max("y"))
    corr = try_divide(covar_pop("x", "y"), stddev_pop("x") * stddev_pop("y"))
    moments = points.groupBy("pair").agg(
        F.count("*").alias("pairs"), when(both_vary, corr).alias("raw")
    )
    pair_lookup = create_small_dataframe(
        df.sparkSession, indexed_pairs, "pair int, col_a string, col_b string"
    )
    raw_corr = col("raw")
    needs_clamp = (col("col_a") == col("col_b")) | (F.abs(raw_corr) > 1)
    return pair_lookup.join(moments, "pair", "left").select(
        "col_a",
        "col_b",
        coalesce("pairs", lit(0)).alias("pairs"),
        when(needs_clamp, signum(raw_corr)).otherwise(raw_corr).alias("corr"),
    )
