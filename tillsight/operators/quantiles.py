"""Exact and approximate quantiles, and quantile-based trimming.

Spark's exact `percentile` collects all of a group's distinct values in one task. The exact
quantiles here use the `distribution` module instead, which keeps memory bounded.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from decimal import Decimal
from fractions import Fraction
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    col,
    count,
    inline,
    lit,
    percentile_approx,
    posexplode,
    struct,
)

from tillsight.functions.money import MONEY
from tillsight.operators.cells import AdaptiveHistogram
from tillsight.operators.distribution import answer_exactly

# The relative rank error of an approximate percentile is at most 1 / SKETCH_ACCURACY.
SKETCH_ACCURACY = 10_000


class Quantile(NamedTuple):
    """An interpolated quantile and the smallest observed value greater than or equal to it."""

    value: float | None
    ceiling: Decimal | None


def quantile(histogram: AdaptiveHistogram, q: float) -> Quantile:
    """Return the linearly interpolated quantile at position `q * (n - 1)` of n sorted values."""
    if not 0 <= q <= 1:
        raise ValueError(f"a quantile lies between 0 and 1, not {q}")
    if not histogram.rows:
        return Quantile(None, None)
    position = Fraction(str(q)) * (histogram.rows - 1)
    lower = histogram.value_at(math.floor(position))
    upper = histogram.value_at(math.ceil(position))
    weight = position % 1
    return Quantile(
        float(Fraction(lower) * (1 - weight) + Fraction(upper) * weight), upper
    )


def trim_top_quantile(df: DataFrame, column: str, q: float) -> DataFrame:
    """Keep rows strictly below the exact quantile, and add that quantile as `threshold`.

    Tied values are kept or dropped together, so the maximum is always dropped and a constant
    column yields an empty result.
    """
    quantiles = answer_exactly(
        df, {column: col(column)}, lambda _, histogram: quantile(histogram, q)
    )
    threshold, ceiling = quantiles[column]
    trimmed = df.filter(col(column) < lit(ceiling).cast(MONEY))
    return trimmed.withColumn("threshold", lit(threshold).cast("double"))


def estimate_percentiles(
    df: DataFrame, columns: Sequence[str], percentiles: Sequence[int]
) -> DataFrame:
    """Approximate percentiles in a single pass using mergeable sketches.

    Returns the columns `measure`, `pct`, `customers` and `estimate`.
    """
    probabilities = [percentile / 100 for percentile in percentiles]
    sketches = [
        struct(
            lit(column).alias("measure"),
            count(column).alias("customers"),
            percentile_approx(
                col(column).cast("double"), probabilities, SKETCH_ACCURACY
            ).alias("all"),
        )
        for column in columns
    ]
    measures = df.agg(array(*sketches).alias("sketches")).select(inline("sketches"))
    estimates = measures.select("*", posexplode("all").alias("index", "estimate"))
    pct = lit(list(percentiles))[col("index")].alias("pct")
    return estimates.select("measure", pct, "customers", "estimate")
