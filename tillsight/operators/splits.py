"""Reproducible random splits of customers, with exact sizes.

Each customer id is hashed with a seed, and the lowest hashes are selected. A split depends only
on the set of ids and the seed. The hash threshold is found without sorting.
"""

from __future__ import annotations

import math
from collections.abc import Mapping
from decimal import Decimal
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, when, xxhash64

from tillsight.config import Holdout
from tillsight.operators.cells import AdaptiveHistogram
from tillsight.operators.distribution import answer_exactly

TRAIN, TEST = "train", "test"


def with_holdouts(customers: DataFrame, holdouts: Mapping[str, Holdout]) -> DataFrame:
    """Add a split column per holdout: `test` for its share of rows (rounded up), else `train`."""
    hashes = {name: _split_hash(holdout.seed) for name, holdout in holdouts.items()}

    def find_test_threshold(name: str, histogram: AdaptiveHistogram) -> Decimal | None:
        return _find_hash_threshold(
            histogram, math.ceil(Fraction(str(holdouts[name].share)) * histogram.rows)
        )

    thresholds = answer_exactly(customers, hashes, find_test_threshold)
    return customers.withColumns(
        {
            name: when(_is_selected(hashes[name], thresholds[name]), TEST).otherwise(
                TRAIN
            )
            for name in hashes
        }
    )


def with_folds(customers: DataFrame, num_folds: int, seed: int) -> DataFrame:
    """Add `fold`, from 0 to `num_folds - 1`. Fold sizes differ by at most one."""
    hash_col = _split_hash(seed)

    def find_fold_thresholds(
        _: str, histogram: AdaptiveHistogram
    ) -> list[Decimal | None]:
        return [
            _find_hash_threshold(histogram, histogram.rows * i // num_folds)
            for i in range(1, num_folds)
        ]

    thresholds = answer_exactly(customers, {"fold": hash_col}, find_fold_thresholds)[
        "fold"
    ]
    indicators = (
        _is_selected(hash_col, threshold).cast("int") for threshold in thresholds
    )
    return customers.withColumn("fold", sum(indicators, lit(0)))


def _split_hash(seed: int) -> Column:
    """Hash `customer_id`. For a fixed seed, xxHash64 has no collisions on 64-bit ids."""
    return xxhash64(lit(seed), col("customer_id").cast("bigint"))


def _find_hash_threshold(
    histogram: AdaptiveHistogram, sample_size: int
) -> Decimal | None:
    return histogram.value_at(sample_size - 1) if sample_size else None


def _is_selected(hash_col: Column, threshold: Decimal | None) -> Column:
    return lit(False) if threshold is None else hash_col <= int(threshold)
