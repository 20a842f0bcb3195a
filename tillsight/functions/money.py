"""Monetary expressions. Amounts are summed as decimals so totals do not depend on row order."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    col,
    lit,
    rint,
    try_divide,
    when,
)

MONEY_SCALE = 4
MONEY = f"decimal(38,{MONEY_SCALE})"

# Boundaries for splitting amounts into nine-digit groups. A bigint can sum nine billion of them.
_DIGIT_GROUPS = tuple(Decimal(10 ** (digits - MONEY_SCALE)) for digits in (9, 18, 27))


def line_revenue() -> Column:
    """Compute unit price times quantity: negative for returns, null if either input is null."""
    return (col("unit_price") * col("quantity")).cast(MONEY)


def coalesce_zero(amount: Column | str) -> Column:
    """Replace a null amount with 0."""
    return coalesce(amount, lit(0).cast(MONEY))


def net_sum(amount: Column | str) -> Column:
    """Sum the non-null amounts, returning 0 if there are none."""
    return coalesce_zero(F.sum(amount))


def bulk_net_sum(amount: Column) -> Column:
    """Compute the exact `net_sum` of a MONEY column, optimised for very large row counts.

    Spark decodes and re-encodes a 38-digit accumulator for every row. This uses a separate bigint
    accumulator per digit group instead, and typical amounts only occupy the lowest group.
    """
    scale = 10**MONEY_SCALE
    bounds = [lit(bound) for bound in _DIGIT_GROUPS]
    is_large = F.abs(amount.cast("double")) >= float(_DIGIT_GROUPS[0])
    # A double is precise enough for rounding to recover all nine digits exactly.
    low_part = when(is_large, amount % bounds[0]).otherwise(amount).cast("double")
    total = coalesce_zero(
        F.sum(rint(low_part * scale).cast("bigint")) * lit(Decimal(1) / scale)
    )
    for bound, remainder in zip(
        bounds, [*(amount % upper for upper in bounds[1:]), amount]
    ):
        digits = when(is_large, call_function("div", remainder, bound))
        total += coalesce_zero((F.sum(digits) * bound).cast(MONEY))
    return coalesce_zero(total)


def ratio(numerator: Column, denominator: Column) -> Column:
    """Divide as doubles, returning null if the denominator is 0 or null."""
    return try_divide(numerator.cast("double"), denominator.cast("double"))


def mean_amount(total: Column, count: Column) -> Column:
    """Return `total / count`, or null if the count is 0.

    Both operands are scaled to integers first. The quotient is then rounded only once, so
    equal means, such as 0.3 / 3 and 0.1 / 1, give the same double.
    """
    scale = 10**MONEY_SCALE
    return ratio(total.cast(MONEY) * scale, count * scale)
