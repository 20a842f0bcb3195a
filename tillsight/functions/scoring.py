"""Expressions that map customer measures to clusters, segments and class labels."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import lit, when

from tillsight.config import WAIT_CLASSES, WaitClasses

# Segment names.
LOW_VALUE = "Low-Value"
MID_VALUE = "Mid-Value"
HIGH_VALUE = "High-Value"
INACTIVE = "Inactive"
UNSCORED = "Unscored"
ANONYMOUS = "Anonymous"


def nearest_centre(value: Column, centres: Sequence[float]) -> Column:
    """Return the index of the centre nearest to `value`. Ties go to the smaller centre.

    The centres may be in any order. The result is null for a null value.
    """
    if not centres:
        return lit(None).cast("int")
    sorted_indices = sorted(range(len(centres)), key=centres.__getitem__)
    value = value.cast("double")
    index = when(value.isNull(), None)
    for lower, upper in zip(sorted_indices, sorted_indices[1:]):
        index = index.when(value <= (centres[lower] + centres[upper]) / 2, lower)
    return index.otherwise(sorted_indices[-1])


def value_segment(
    score: Column, mid_threshold: int = 2, high_threshold: int = 4
) -> Column:
    """Map an overall score to a segment. Defaults: low up to 2, mid for 3 and 4, high above 4."""
    return (
        when(score > high_threshold, HIGH_VALUE)
        .when(score > mid_threshold, MID_VALUE)
        .when(score.isNotNull(), LOW_VALUE)
    )


def wait_class(days: Column, thresholds: WaitClasses = WAIT_CLASSES) -> Column:
    """Map days to next purchase to a class label: 2 up to `soon`, 1 up to `late`, otherwise 0."""
    return (
        when(days <= thresholds.soon, 2).when(days <= thresholds.late, 1).otherwise(0)
    )
