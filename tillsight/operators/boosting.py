"""Train multiple gradient-boosted ensembles on one large table using shared passes.

The algorithm matches Spark ML's `GBTClassifier`: regression trees fitted to the log loss gradient,
with the same bin edges. Spark ML scans the data once per ensemble, tree and level, whereas here a
single Spark job computes a tree level for every class, fold and hyperparameter setting. Tasks cache
blocks of binned rows and aggregate them into histograms whose size is independent of the row count.

Rows with identical bins are indistinguishable to a tree, so they are deduplicated per label and
weighted by count. Features with few distinct bin combinations are bundled into a single code and
aggregated together. Neither optimisation changes the histograms.

Residuals are summed as fixed-point integers, so trees do not depend on task completion order.
Ties between splits go to the lowest feature index.
"""

from __future__ import annotations

import math
import pickle
import sys
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import StorageLevel, cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, count

from tillsight.config import BoostingParams
from tillsight.session import get_shared_folder

SPLIT_CANDIDATES = 64
MIN_LEAF_CUSTOMERS = 5

# Reproduce the sample that `GBTClassifier(seed=1)` uses to compute its bin edges.
EDGE_SAMPLE_ROWS = 10_000
EDGE_SAMPLE_SEED = 512_468_703

ROWS_PER_BLOCK = 50_000
CODES_PER_BUNDLE = 128
RESIDUAL_SCALE = 2**30
TREES_PER_CHECKPOINT = 15
HISTOGRAMS_PER_MERGE = 32

# Pickle this module by value so that executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


class TrainingSubset(NamedTuple):
    """A filter that selects training rows, and their bin edges from `compute_bin_edges`."""

    condition: Column
    edges: list[np.ndarray]


class EnsembleSpec(NamedTuple):
    """A one-vs-rest ensemble to train for class `target` on the subset at index `subset`."""

    subset: int
    target: int
    settings: BoostingParams


class Tree(NamedTuple):
    """A tree stored as arrays indexed by node. The root is 1; node n has children 2n and 2n + 1.

    Rows whose bin for `predictor` is above `cut` go right. A node with zero `gain` is a leaf and
    routes all its rows left, so that every row reaches the deepest level.
    """

    predictor: np.ndarray
    cut: np.ndarray
    gain: np.ndarray
    rows: np.ndarray
    value: np.ndarray


# The bundle code of each row, and a code-to-bin lookup array for each feature in the bundle.
_FeatureBundle = tuple[np.ndarray, dict[int, np.ndarray]]


def compute_bin_edges(predictors: DataFrame, num_rows: int) -> list[np.ndarray]:
    """Return the candidate split thresholds for each column of a DataFrame with `num_rows` rows."""
    spark = predictors.sparkSession
    fraction = min(1.0, EDGE_SAMPLE_ROWS / num_rows)
    # PySpark's samplers would select different rows from Spark ML's, shifting every threshold.
    sample_rdd = predictors._jdf.javaRDD().sample(False, fraction, EDGE_SAMPLE_SEED)
    sample_df = DataFrame(
        spark._jsparkSession.createDataFrame(sample_rdd, predictors._jdf.schema()),
        spark,
    )
    num_bins = min(SPLIT_CANDIDATES, num_rows)
    return [
        _compute_quantile_edges(column.to_numpy(), fraction * num_rows, num_bins)
        for column in sample_df.toArrow().columns
    ]


def count_bin_patterns(
    training_df: DataFrame, label_col: str, subsets: Sequence[TrainingSubset]
) -> DataFrame:
    """Bin the features and count the `rows` for each `pattern` and `label`.

    For each subset, a pattern holds a one-byte membership flag followed by a one-byte bin index
    per feature.
    """
    membership = array(*(subset.condition for subset in subsets))
    encode = partial(_encode_patterns, [subset.edges for subset in subsets])
    input_df = training_df.select("features", col(label_col).cast("bigint"), membership)
    patterns_df = input_df.mapInArrow(encode, "pattern binary, label bigint")
    return patterns_df.groupBy("pattern", "label").agg(count("*").alias("rows"))


def tree_weight(params: BoostingParams, number: int) -> float:
    """Return the learning rate, or 1.0 for the first tree, which is fitted directly to the labels."""
    return float(params.learning_rate) if number else 1.0


def grow_ensembles(
    training_df: DataFrame,
    label_col: str,
    subsets: Sequence[TrainingSubset],
    specs: Sequence[EnsembleSpec],
    num_partitions: int,
) -> list[list[Tree]]:
    """Train one ensemble per spec and return the trees of each.

    The input needs `label_col` and a `features` array. Each pass runs as `num_partitions` tasks.
    """
    get_shared_folder(training_df.sparkSession)
    subset_targets = [(spec.subset, spec.target) for spec in specs]
    pack = partial(
        _pack_blocks, [len(subset.edges) for subset in subsets], subset_targets
    )
    pattern_counts_df = count_bin_patterns(training_df, label_col, subsets).repartition(
        num_partitions, "pattern"
    )
    packed_df = pattern_counts_df.mapInArrow(pack, "block binary")
    blocks = packed_df.rdd.map(lambda row: pickle.loads(row.block))
    previous_blocks = None
    num_bins = 1 + max(len(edges) for subset in subsets for edges in subset.edges)
    reduce_depth = max(
        1, math.ceil(math.log(blocks.getNumPartitions(), HISTOGRAMS_PER_MERGE))
    )

    ensembles: list[list[Tree]] = [[] for _ in specs]
    try:
        for iteration in range(max(spec.settings.trees for spec in specs)):
            blocks.persist(StorageLevel.MEMORY_AND_DISK_DESER)
            if iteration % TREES_PER_CHECKPOINT == 0:
                blocks.checkpoint()
            max_depths = {
                index: spec.settings.max_depth
                for index, spec in enumerate(specs)
                if iteration < spec.settings.trees
            }
            trees, level_histograms = {
                index: _empty_tree(depth) for index, depth in max_depths.items()
            }, {}
            for level in range(max(1, *max_depths.values())):
                active_trees = {
                    i: tree
                    for i, tree in trees.items()
                    if level < max(1, max_depths[i])
                }
                block_histograms = blocks.map(
                    partial(
                        _build_histograms,
                        subset_targets,
                        num_bins,
                        active_trees,
                        iteration,
                        level,
                    )
                )
                for index, histogram in block_histograms.treeReduce(
                    _added, reduce_depth
                ).items():
                    level_histograms[index] = _derive_sibling_histograms(
                        histogram, level_histograms.get(index), trees[index], level
                    )
                    _split(
                        trees[index], level_histograms[index], level, max_depths[index]
                    )
            for index, tree in trees.items():
                ensembles[index].append(tree)
            if previous_blocks:
                previous_blocks.unpersist()
            weights = [tree_weight(spec.settings, iteration) for spec in specs]
            blocks, previous_blocks = (
                blocks.map(partial(_update_margins, subset_targets, trees, weights)),
                blocks,
            )
    finally:
        for cached_rdd in filter(None, (blocks, previous_blocks)):
            cached_rdd.unpersist()
    return ensembles


def _compute_quantile_edges(
    sample: np.ndarray, expected_count: float, num_bins: int
) -> np.ndarray:
    """Return midpoints for roughly equal-frequency bins, zero-padding to `expected_count` values."""
    counts = Counter(sample[sample != 0].tolist())
    if (zero_count := expected_count - counts.total()) > 1e-9:
        counts[0.0] = zero_count
    values = sorted(counts)
    midpoints = [(low + high) / 2 for low, high in zip(values, values[1:])]
    if len(midpoints) < num_bins:
        return np.array(midpoints)
    edges = []
    cumulative_count = counts[values[0]]
    target_count = expected_count / num_bins
    for midpoint, value in zip(midpoints, values[1:]):
        if abs(cumulative_count - target_count) < abs(
            cumulative_count + counts[value] - target_count
        ):
            edges.append(midpoint)
            target_count += expected_count / num_bins
        cumulative_count += counts[value]
    return np.array(edges)


def _encode_patterns(
    edges: Sequence[Sequence[np.ndarray]], batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in filter(len, batches):
        features, labels, membership = batch.columns
        features = features.flatten().to_numpy().reshape(len(batch), -1).T
        if not np.isfinite(features).all():
            raise ValueError("predictors must be finite numbers")
        membership = (
            membership.flatten().fill_null(False).to_numpy(zero_copy_only=False)
        )
        columns = []
        for subset_edges, in_subset in zip(edges, membership.reshape(len(batch), -1).T):
            columns += [
                in_subset,
                *(
                    bins * in_subset
                    for bins in map(np.searchsorted, subset_edges, features)
                ),
            ]
        buffer = pa.py_buffer(np.array(columns, np.uint8).T.tobytes())
        patterns = pa.Array.from_buffers(
            pa.binary(len(columns)), len(batch), [None, buffer]
        )
        yield pa.record_batch({"pattern": patterns.cast(pa.binary()), "label": labels})


def _pack_blocks(
    predictors: Sequence[int],
    aims: Sequence[tuple[int, int]],
    batches: Iterable[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Yield pickled blocks of per-subset bundles, labels and row counts, and per-ensemble margins."""
    for table in _coalesce_batches(batches):
        patterns = np.frombuffer(b"".join(table["pattern"].to_numpy()), np.uint8)
        columns = patterns.reshape(len(table), -1).T
        labels, counts = (
            _downcast_integers(table[name].to_numpy()) for name in ("label", "rows")
        )
        subset_data = []
        for subset_columns in np.split(columns, np.cumsum(np.add(predictors, 1))[:-1]):
            row_indices = np.flatnonzero(subset_columns[0])
            subset_data.append(
                (
                    _bundle_features(subset_columns[1:].take(row_indices, axis=1)),
                    labels[row_indices],
                    counts[row_indices],
                )
            )
        margins = [np.zeros(len(subset_data[subset][1])) for subset, _ in aims]
        yield pa.record_batch({"block": [pickle.dumps((subset_data, margins))]})


def _downcast_integers(values: np.ndarray) -> np.ndarray:
    """Cast integers to the smallest signed dtype that can hold them."""
    return values.astype(np.min_scalar_type(min(values.min(), ~values.max())))


def _bundle_features(bins: np.ndarray) -> list[_FeatureBundle]:
    """Greedily bundle features, fewest bins first, up to `CODES_PER_BUNDLE` bin combinations each.

    A single-feature bundle uses that feature's bin indices as its codes.
    """
    bins_per_feature = bins.max(axis=1, initial=0).astype(int) + 1
    bundles: list[_FeatureBundle] = []
    for feature in np.argsort(bins_per_feature, kind="stable").tolist():
        num_bins = bins_per_feature[feature]
        if bundles:
            codes, bin_lookups = bundles[-1]
            combined_codes = codes.astype(np.intp) * num_bins + bins[feature]
            distinct_codes = np.flatnonzero(np.bincount(combined_codes))
            if len(distinct_codes) <= CODES_PER_BUNDLE:
                bin_lookups = {
                    bundled_feature: lookup[distinct_codes // num_bins]
                    for bundled_feature, lookup in bin_lookups.items()
                }
                bin_lookups[feature] = distinct_codes % num_bins
                bundles[-1] = (
                    distinct_codes.searchsorted(combined_codes).astype(np.uint8),
                    bin_lookups,
                )
                continue
        bundles.append((bins[feature], {feature: np.arange(num_bins)}))
    return bundles


def _coalesce_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffer = []
    for batch in filter(len, batches):
        buffer.append(batch)
        if sum(map(len, buffer)) >= ROWS_PER_BLOCK:
            yield pa.Table.from_batches(buffer)
            buffer = []
    if buffer:
        yield pa.Table.from_batches(buffer)


def _empty_tree(depth: int) -> Tree:
    dtypes = np.intp, np.uint8, float, np.int64, float
    return Tree(*(np.zeros(2 << depth, dtype) for dtype in dtypes))


def _is_above_cut(
    bundles: Sequence[_FeatureBundle], feature: int, cut: int
) -> np.ndarray:
    """Return a mask of the rows whose bin for `feature` is above `cut`."""
    codes, bin_lookups = next(bundle for bundle in bundles if feature in bundle[1])
    return (
        codes > cut
        if len(bin_lookups) == 1
        else (bin_lookups[feature] > cut).take(codes)
    )


def _assign_nodes(
    bundles: Sequence[_FeatureBundle], tree: Tree, level: int
) -> np.ndarray:
    """Return the index of the node that each row reaches at `level`."""
    nodes = np.ones(len(bundles[0][0]), np.min_scalar_type(1 << level))
    for depth in range(level):
        goes_right = np.zeros(len(nodes), bool)
        for node in range(1 << depth, 2 << depth):
            if tree.gain[node]:
                goes_right |= (nodes == node) & _is_above_cut(
                    bundles, tree.predictor[node], tree.cut[node]
                )
        nodes += nodes
        nodes += goes_right
    return nodes


def _smaller_siblings(tree: Tree, level: int) -> np.ndarray:
    left = np.arange(1 << level, 2 << level, 2)
    return left + (tree.rows[left + 1] < tree.rows[left]) if level else left


def _build_histograms(
    aims: Sequence[tuple[int, int]],
    width: int,
    trees: dict[int, Tree],
    number: int,
    level: int,
    block: tuple,
) -> dict[int, np.ndarray]:
    """Aggregate each ensemble's row counts and residual sums into `width` bins per feature and node.

    Only the smaller sibling is aggregated; the other is derived by subtraction from the parent.
    """
    subset_data, margins = block
    histograms = {}
    for index, tree in trees.items():
        subset, target = aims[index]
        bundles, labels, counts = subset_data[subset]
        smaller_nodes, row_indices, node_positions = (
            _smaller_siblings(tree, level).tolist(),
            slice(None),
            np.intp(0),
        )
        if level:
            nodes = _assign_nodes(bundles, tree, level)
            rows_by_node = [np.flatnonzero(nodes == node) for node in smaller_nodes]
            row_indices = np.concatenate(rows_by_node)
            node_positions = np.repeat(
                np.arange(len(smaller_nodes)), list(map(len, rows_by_node))
            )

        residuals = signed_labels = 2.0 * (labels[row_indices] == target) - 1
        if number:
            residuals = (
                4
                * signed_labels
                / (1 + np.exp(2 * signed_labels * margins[index][row_indices]))
            )
        counts = counts[row_indices].astype(np.int64)
        residuals = np.rint(residuals * RESIDUAL_SCALE).astype(np.int64) * counts

        num_features = sum(len(bin_lookups) for _, bin_lookups in bundles)
        histograms[index] = np.zeros(
            (2, num_features, len(smaller_nodes), width), np.int64
        )
        offsets = node_positions * CODES_PER_BUNDLE
        for codes, bin_lookups in bundles:
            flat_indices = offsets + (codes.take(row_indices) if level else codes)
            sums = np.zeros((2, len(smaller_nodes), CODES_PER_BUNDLE), np.int64)
            np.add.at(sums[0].ravel(), flat_indices, counts)
            np.add.at(sums[1].ravel(), flat_indices, residuals)
            for feature, bins in bin_lookups.items():
                np.add.at(
                    histograms[index][:, feature], (..., bins), sums[..., : len(bins)]
                )
    return histograms


def _added(
    first: dict[int, np.ndarray], second: dict[int, np.ndarray]
) -> dict[int, np.ndarray]:
    return {index: histogram + second[index] for index, histogram in first.items()}


def _derive_sibling_histograms(
    smaller_histogram: np.ndarray,
    parent_histogram: np.ndarray | None,
    tree: Tree,
    level: int,
) -> np.ndarray:
    if not level:
        return smaller_histogram
    level_histogram = np.repeat(parent_histogram - smaller_histogram, 2, axis=2)
    level_histogram[:, :, _smaller_siblings(tree, level) - (1 << level)] = (
        smaller_histogram
    )
    return level_histogram


def _split(tree: Tree, histogram: np.ndarray, level: int, max_depth: int) -> None:
    """Split each node at `level` in place, maximising the reduction in residual variance."""

    def mean_residual(sums: np.ndarray) -> np.ndarray:
        return sums[1] / np.maximum(sums[0], 1) / RESIDUAL_SCALE

    def set_node_stats(nodes: np.ndarray, sums: np.ndarray) -> None:
        tree.rows[nodes], tree.value[nodes] = sums[0], mean_residual(sums)

    node_positions = np.arange(1 << level)
    num_bins = histogram.shape[3]
    nodes = node_positions + len(node_positions)
    left = histogram.cumsum(axis=3).swapaxes(1, 2).reshape(2, len(nodes), -1)
    total = left[:, :, -1:]
    right = total - left
    set_node_stats(nodes, total[:, :, 0])
    if level == max_depth:
        return
    gains = (left[0] / total[0].clip(1)) * (right[0] / total[0].clip(1))
    gains *= (mean_residual(left) - mean_residual(right)) ** 2
    gains *= np.minimum(left[0], right[0]) >= MIN_LEAF_CUSTOMERS
    tree.gain[nodes] = gains.max(axis=1)
    best_splits = np.where(tree.gain[nodes] > 0, gains.argmax(axis=1), num_bins - 1)
    tree.predictor[nodes], tree.cut[nodes] = np.divmod(best_splits, num_bins)
    set_node_stats(2 * nodes, left[:, node_positions, best_splits])
    set_node_stats(2 * nodes + 1, right[:, node_positions, best_splits])


def _update_margins(
    aims: Sequence[tuple[int, int]],
    trees: dict[int, Tree],
    weights: Sequence[float],
    block: tuple,
) -> tuple:
    """Return the block with the weighted predictions of `trees` added to its margins."""
    subset_data, margins = block
    margins = list(margins)
    for index, tree in trees.items():
        bundles, _, _ = subset_data[aims[index][0]]
        leaves = _assign_nodes(bundles, tree, len(tree.value).bit_length() - 2)
        margins[index] = margins[index] + (tree.value * weights[index]).take(leaves)
    return subset_data, margins
