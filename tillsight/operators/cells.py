"""Computations on the bounded-size histograms that `distribution` builds with Spark.

This module never reads raw rows, only bins: disjoint value ranges with an exact count and sum.
"""

from __future__ import annotations

import decimal
from bisect import bisect_right
from collections.abc import Callable, Iterable, Sequence
from decimal import Decimal
from itertools import accumulate, pairwise
from typing import NamedTuple

import numpy as np

# Refinement limits per pass, and the number of bins to split on each side of a lookup.
NEW_CELLS_PER_PASS = 32_768
MAX_PARTS_PER_CELL = 1_024
NEIGHBOURS = 2

# If the within-bin sum of squared errors (SSE) is at most this fraction of the clustering's SSE,
# the latter is within (1 + 0.0004) / (1 - sqrt(0.0004)) ** 2 < 1.05 times the optimum.
HIDDEN_ERROR_SHARE = 0.0004
WIDEST_CELLS = 256

_EXACT = decimal.Context(prec=60)
_SegmentCost = Callable[[np.ndarray, np.ndarray], np.ndarray]


class HistogramBin(NamedTuple):
    """A bin's observed minimum (`low`), maximum (`high`), count (`rows`) and sum (`total`)."""

    low: Decimal
    high: Decimal
    rows: int
    total: Decimal


class AdaptiveHistogram:
    """A column histogram that tracks the lookups it is too coarse to answer exactly.

    These lookups return estimates, so a long computation can continue and identify all the bins
    that need refinement in one run. Its result is valid only if `to_split` is empty afterwards.
    """

    def __init__(self, bins: Iterable[HistogramBin]) -> None:
        self.cells = sorted(bins)
        self._highs = [float(bin_.high) for bin_ in self.cells]
        self._rows_before = [0, *accumulate(bin_.rows for bin_ in self.cells)]
        self._total_before = [
            0,
            *accumulate((bin_.total for bin_ in self.cells), _EXACT.add),
        ]
        self.rows = self._rows_before[-1]
        self._visited: set[int] = set()
        self._estimated = False

    def to_split(self) -> dict[HistogramBin, int]:
        """Map each bin that needs refinement to its sub-bin count; empty if all lookups were exact.

        Neighbouring bins are included because a lookup shifts slightly once earlier ones are exact.
        """
        if not self._estimated:
            return {}
        bins_to_split = {
            bin_
            for index in self._visited
            for bin_ in self.cells[max(index - NEIGHBOURS, 0) : index + NEIGHBOURS + 1]
            if bin_.low < bin_.high
        }
        num_parts = min(
            max(NEW_CELLS_PER_PASS // len(bins_to_split), 2), MAX_PARTS_PER_CELL
        )
        return dict.fromkeys(bins_to_split, num_parts)

    def value_at(self, rank: int) -> Decimal:
        """Return the value at the zero-based `rank` in ascending order."""
        index = bisect_right(self._rows_before, rank) - 1
        bin_ = self.cells[index]
        rank_in_bin = rank - self._rows_before[index]
        if 0 < rank_in_bin < bin_.rows - 1 and bin_.low < bin_.high:
            self._too_coarse([index])
        return bin_.high if rank_in_bin else bin_.low

    def clusters(self, centres: Sequence[float]) -> list[tuple[int, float | None]]:
        """Return each cluster's count and mean for ascending `centres`; ties go to the lower centre."""
        prefix_sums = [
            self._up_to((lower + upper) / 2) for lower, upper in pairwise(centres)
        ]
        prefix_sums = [(0, 0), *prefix_sums, (self.rows, self._total_before[-1])]
        cluster_stats = [
            (b[0] - a[0], _EXACT.subtract(b[1], a[1])) for a, b in pairwise(prefix_sums)
        ]
        return [
            (n, float(_EXACT.divide(total, n)) if n else None)
            for n, total in cluster_stats
        ]

    def best_centres(self, k: int) -> list[float]:
        """Return the means of up to `k` contiguous clusters with an SSE within 5% of the optimum."""
        if not self.cells:
            return []
        counts = np.array([bin_.rows for bin_ in self.cells], dtype=float)
        means = np.array([float(bin_.total) for bin_ in self.cells]) / counts
        cuts, sse = _find_optimal_cuts(means, counts, min(k, len(means)))
        bin_sse_bounds = (
            counts
            * np.array([float(bin_.high - bin_.low) for bin_ in self.cells]) ** 2
            / 4
        )
        if bin_sse_bounds.sum() > HIDDEN_ERROR_SHARE * sse:
            self._too_coarse(
                np.argsort(bin_sse_bounds, kind="stable")[-WIDEST_CELLS:].tolist()
            )
        return [
            float(np.average(means[a:b], weights=counts[a:b]))
            for a, b in pairwise(cuts)
        ]

    def _up_to(self, bound: float) -> tuple[int, Decimal]:
        """Return the count and sum of the values up to and including `bound`."""
        index = bisect_right(self._highs, bound)
        self._visited.add(index)
        count = self._rows_before[index]
        total = self._total_before[index]
        if index == len(self.cells) or float(self.cells[index].low) > bound:
            return count, total
        self._too_coarse([index])
        bin_ = self.cells[index]
        low = float(self.cells[index].low)
        fraction = (bound - low) / (self._highs[index] - low)
        estimated_count = 1 + round(fraction * (bin_.rows - 2))
        estimated_mean = low + fraction * (float(bin_.total) / bin_.rows - low)
        return count + estimated_count, _EXACT.add(
            total, Decimal(estimated_count * estimated_mean)
        )

    def _too_coarse(self, bin_indices: Iterable[int]) -> None:
        self._estimated = True
        self._visited.update(bin_indices)


def run_lloyd(
    histogram: AdaptiveHistogram,
    initial_centres: Sequence[float],
    max_iterations: int,
    keep_empty: bool = False,
) -> list[float]:
    """Run Lloyd's k-means algorithm (Lloyd, 1982) and return the centres in ascending order.

    The centre of an empty cluster is dropped, or left unchanged if `keep_empty` is set.
    """
    centres = sorted(initial_centres)
    for _ in range(max_iterations):
        new_centres = sorted(
            mean if count else centre
            for centre, (count, mean) in zip(centres, histogram.clusters(centres))
            if count or keep_empty
        )
        if new_centres == centres:
            break
        centres = new_centres
    return centres


def _find_optimal_cuts(
    points: np.ndarray, weights: np.ndarray, k: int
) -> tuple[list[int], float]:
    """Split sorted, weighted points into `k` segments with minimum SSE; return the cuts and SSE.

    Uses dynamic programming for one-dimensional k-means (Grønlund et al., 2017).
    `min_costs[end]` is the minimum SSE of `points[:end]` for the current number of segments.
    """
    num_points = len(points)
    segment_cost = _make_segment_cost(points, weights)
    min_costs = np.concatenate(
        [
            [np.inf],
            segment_cost(np.zeros(num_points, int), np.arange(1, num_points + 1)),
        ]
    )
    backpointers = []
    for _ in range(k - 1):
        min_costs, last_start = _add_segment(min_costs, segment_cost)
        backpointers.append(last_start)

    cuts = [num_points]
    for last_start in reversed(backpointers):
        cuts.append(int(last_start[cuts[-1]]))
    return [0, *reversed(cuts)], float(min_costs[num_points])


def _make_segment_cost(points: np.ndarray, weights: np.ndarray) -> _SegmentCost:
    """Return a function that computes the SSE of each segment `points[start:end]` about its mean."""
    middle = len(points) // 2
    offsets = points.astype(np.longdouble) - points[middle]

    def cumsum_from_middle(terms: np.ndarray) -> np.ndarray:
        # Accumulate from the middle so that large outliers do not cost typical values precision.
        lower_sums = -np.cumsum(terms[:middle][::-1])[::-1]
        return np.concatenate([lower_sums, [0], np.cumsum(terms[middle:])])

    moments = [cumsum_from_middle(weights * offsets**power) for power in range(3)]

    def segment_cost(starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        total_weight, total, sum_squares = (
            sums[ends] - sums[starts] for sums in moments
        )
        return np.where(
            ends - starts > 1, np.maximum(sum_squares - total**2 / total_weight, 0), 0
        )

    return segment_cost


def _add_segment(
    min_costs: np.ndarray, segment_cost: _SegmentCost
) -> tuple[np.ndarray, np.ndarray]:
    """Return, for each end index, the minimum cost with one more segment and that segment's start.

    The optimal start is non-decreasing in the end index. This allows divide and conquer: ends are
    solved at halving strides, each searching only between the starts of its two solved neighbours.
    """
    num_points = len(min_costs) - 1
    new_costs = np.full_like(min_costs, np.inf)
    last_start = np.append(np.zeros(num_points + 1, int), num_points)
    for power in reversed(range(num_points.bit_length())):
        stride = 2**power
        ends = np.arange(stride, num_points + 1, 2 * stride)
        min_starts = last_start[ends - stride]
        max_starts = np.minimum(
            last_start[np.minimum(ends + stride, num_points + 1)], ends - 1
        )

        # Flatten all candidate starts into one array; `group_ids` maps each to its index in `ends`.
        group_ids = np.repeat(np.arange(len(ends)), max_starts - min_starts + 1)
        group_offsets = np.searchsorted(group_ids, np.arange(len(ends)))
        starts = (
            min_starts[group_ids] + np.arange(len(group_ids)) - group_offsets[group_ids]
        )
        costs = min_costs[starts] + segment_cost(starts, ends[group_ids])
        best_indices = np.lexsort((costs, group_ids))[group_offsets]
        last_start[ends], new_costs[ends] = starts[best_indices], costs[best_indices]
    return new_costs, last_start
