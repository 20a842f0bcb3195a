"""Property-based tests for adaptive histograms. Spark passes are simulated with an in-memory list."""

from decimal import Decimal
from itertools import groupby

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tests import brute_force
from tillsight.operators.cells import HistogramBin, AdaptiveHistogram, run_lloyd

amounts = st.one_of(
    st.integers(-5, 40), st.integers(-(10**7), 10**9), st.integers(10**10, 10**10 + 500)
)
columns = st.lists(amounts.map(lambda n: Decimal(n) / 100), min_size=1, max_size=80)
starts = st.sets(amounts, min_size=1, max_size=5)
fast_settings = settings(
    deadline=None, database=None, derandomize=True, max_examples=300
)


def group_into_cells(values, key) -> list[HistogramBin]:
    groups = (list(group) for _, group in groupby(sorted(values), key))
    return [
        HistogramBin(group[0], group[-1], len(group), sum(group)) for group in groups
    ]


def solve_by_refinement(values, query):
    """Evaluate `query` starting from a single bin, bisecting bins until none needs refinement."""
    bins = group_into_cells(values, lambda _: 0)
    while True:
        histogram = AdaptiveHistogram(bins)
        result = query(histogram)
        bins_to_split = histogram.to_split()
        if not bins_to_split:
            return result
        bins = [bin_ for bin_ in bins if bin_ not in bins_to_split]
        for low, high, *_ in bins_to_split:
            bin_values = [value for value in values if low <= value <= high]
            bins += group_into_cells(bin_values, ((low + high) / 2).__lt__)


@fast_settings
@given(columns, st.data())
def test_values_at_ranks_are_exact(values, data):
    rank = data.draw(st.integers(0, len(values) - 1))
    assert (
        solve_by_refinement(values, lambda histogram: histogram.value_at(rank))
        == sorted(values)[rank]
    )


@fast_settings
@given(columns, starts, st.booleans(), st.sampled_from([1, 3, 300]))
def test_lloyd_on_bins_matches_lloyd_on_exact_values(
    values, initial_centres, keep_empty, max_iterations
):
    def fit_centres(histogram):
        return run_lloyd(
            histogram, [n / 100 for n in initial_centres], max_iterations, keep_empty
        )

    assert solve_by_refinement(values, fit_centres) == fit_centres(
        AdaptiveHistogram(group_into_cells(values, None))
    )


@fast_settings
@given(columns, st.integers(1, 9))
def test_kmeans_squared_error_is_within_five_percent_of_optimal(values, k):
    centres = solve_by_refinement(
        values, lambda histogram: run_lloyd(histogram, histogram.best_centres(k), 300)
    )
    squared_error = sum(
        min((float(value) - centre) ** 2 for centre in centres) for value in values
    )
    assert len(centres) == min(k, len(set(values)))
    assert squared_error <= 1.05 * brute_force.least_squared_error(values, k) + 1e-9


def test_extreme_outliers_do_not_distort_other_centres():
    values = [Decimal(n) for n in (-(10**16), 1, 2, 3, 101, 102, 103, 10**17)]
    centres = AdaptiveHistogram(group_into_cells(values, None)).best_centres(4)
    assert centres == pytest.approx([-1e16, 2, 102, 1e17])
