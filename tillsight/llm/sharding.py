"""Size-balanced sharding by histogram sort. Rows are processed only by built-in Spark functions.

Rows are ordered by a key. Each pass counts the exact bytes between candidate boundaries, then
refines the probes around every splitter that is still too far from its target. These passes read
only keys and sizes. The full rows are shuffled once, at the end. Keys are salted with a document
hash so that the rows of a skewed key can be split across shards.

A shard may be far too large for one task, so each is split into partitions (the `piece` column)
in the same way. The histogram also gives each partition's row offset, so partitions can number
their rows independently.
"""

from __future__ import annotations

import json
import math
from bisect import bisect_right
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    floor,
    from_json,
    get,
    lit,
    octet_length,
    row_number,
    shiftrightunsigned,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.corpus import coalesce_empty, unpack_rows
from tillsight.llm.groups import get_shuffle_partitions
from tillsight.session import checkpoint

SHARDS = 16
TOLERANCE = 0.001

PARTITION_BYTES = 256 * 2**20
PARTITION_TOLERANCE = 0.25
PROBES_PER_SPLITTER = 16
# Cap the histogram collected to the driver, at the cost of larger partitions and coarser probes.
MAX_PARTITIONS = 2**16
MAX_PROBES = 2**18

TIEBREAK_BITS = 48
# Wide enough for a 64-bit key and its tie-breaker.
KEY_TYPE = "decimal(38,0)"


class Boundary(NamedTuple):
    """A split point between keys `previous` and `key`, with the byte and row counts before it."""

    size: int
    rows: int
    previous: int | None
    key: int | None


def shuffled_key(seed: int = 0) -> Column:
    """Return a sort key that puts documents in a deterministic pseudorandom order."""
    return xxhash64(lit(seed), "doc_id", "text")


def grouped_key(group_col: Column | str, seed: int = 0) -> Column:
    """Return a pseudorandom sort key that co-locates each group, except at shard boundaries."""
    return xxhash64(lit(seed), group_col)


def assign_shards(
    docs: DataFrame,
    n_shards: int = SHARDS,
    key: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Add each row's `size`, zero-based `shard`, and consecutive zero-based `slot` in that shard.

    The size is the text's UTF-8 byte length (0 if null) plus 1 for a separator. Shards are
    contiguous ranges of the integer `key`, which defaults to `shuffled_key()`. Each boundary is
    within `tolerance` times the shard size of its target, or as close as row sizes allow.

    Rows with equal keys are ordered by a hash of id and text, and may span several shards. Only
    duplicates with the same key, id and text always share a shard; they get different slots. A null
    key is treated as 0. Small inputs may leave shards empty, and empty input gives an empty result.
    The three output columns overwrite existing columns with the same names.
    """
    if n_shards < 1:
        raise ValueError("there is at least one shard")
    key = shuffled_key() if key is None else coalesce(key.cast("long"), lit(0))
    tiebreaker = shiftrightunsigned(shuffled_key(), 64 - TIEBREAK_BITS)
    keyed_df = docs.select(
        (key.cast(KEY_TYPE) * 2**TIEBREAK_BITS + tiebreaker).alias("key"),
        (octet_length(coalesce_empty("text")).cast("long") + 1).alias("size"),
        struct("*").alias("row"),
    )
    starts = find_splitters(
        checkpoint(keyed_df.select("key", "size")), n_shards, tolerance
    )
    parts_per_shard = len(starts) // n_shards
    slot_offsets = [
        start.rows - starts[i - i % parts_per_shard].rows
        for i, start in enumerate(starts)
    ]
    splitters = [start.key for start in starts[1:] if start.key is not None]

    assigned_df = keyed_df.withColumn("piece", _bisect_right(splitters, col("key")))
    row_index = row_number().over(Window.partitionBy("piece").orderBy("key")) - 1
    assigned_df = assigned_df.withColumn(
        "slot", _array_literal(slot_offsets, "long")[col("piece")] + row_index
    )
    shard = floor(col("piece") / parts_per_shard).cast("int")
    return unpack_rows(
        assigned_df, {"size": col("size"), "shard": shard, "slot": col("slot")}
    )


def write_shards(sharded_df: DataFrame, output_dir: str) -> None:
    """Write the result of `assign_shards` to a new directory as Parquet, partitioned by shard."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        output_dir
    )


def find_splitters(
    sizes_df: DataFrame, n_shards: int, tolerance: float
) -> list[Boundary]:
    """Find partition starts from `key` and `size`. Every shard has the same partition count."""
    stats = sizes_df.agg(*_range_aggregates()).first()
    if not stats.rows:
        return [Boundary(0, 0, None, None)] * n_shards
    n_bytes, n_rows, min_key, max_key = map(int, stats)
    boundaries = [
        Boundary(0, 0, None, min_key),
        Boundary(n_bytes, n_rows, max_key, None),
    ]
    target_parts = min(
        max(n_bytes / PARTITION_BYTES, 4 * get_shuffle_partitions(sizes_df)),
        MAX_PARTITIONS,
    )
    parts_per_shard = math.ceil(target_parts / n_shards)
    part_size = n_bytes / (n_shards * parts_per_shard)
    target_offsets = [part * part_size for part in range(n_shards * parts_per_shard)]
    margins = [
        tolerance * n_bytes / n_shards,
        *[PARTITION_TOLERANCE * part_size] * (parts_per_shard - 1),
    ]

    while True:
        nearest, ranges_to_refine = [], set()
        for target, margin in zip(target_offsets, margins * n_shards):
            upper_idx = bisect_right(
                boundaries, target, key=lambda boundary: boundary.size
            )
            lower, upper = boundaries[upper_idx - 1 : upper_idx + 1]
            nearest.append(
                lower if target - lower.size <= upper.size - target else upper
            )
            if abs(nearest[-1].size - target) > margin and lower.key < upper.previous:
                ranges_to_refine.add((lower, upper))
        if not ranges_to_refine:
            return nearest
        boundaries = sorted(
            boundaries + _probe_boundaries(sizes_df, sorted(ranges_to_refine))
        )


def _probe_boundaries(
    sizes_df: DataFrame, ranges: Sequence[tuple[Boundary, Boundary]]
) -> list[Boundary]:
    """Find new boundaries in one histogram pass, using evenly spaced probes in each key range."""
    n_bins = max(
        2, min(PROBES_PER_SPLITTER * max(len(ranges), 64), MAX_PROBES) // len(ranges)
    )
    probes = [
        lower.key - (lower.key - upper.previous) * i // n_bins
        for lower, upper in ranges
        for i in range(n_bins)
    ]
    range_ends = _array_literal([upper.previous for _, upper in ranges], KEY_TYPE)
    bin_idx = _bisect_right(probes, col("key")) - 1
    in_range = col("key") <= get(range_ends, floor(col("cell") / n_bins).cast("int"))
    histogram = (
        sizes_df.withColumn("cell", bin_idx)
        .groupBy(when(in_range, col("cell")).alias("cell"))
        .agg(*_range_aggregates())
        .collect()
    )
    boundaries, running_totals = [], {}
    for row in sorted(row for row in histogram if row.cell is not None):
        bin_idx, n_bytes, n_rows, min_key, max_key = map(int, row)
        range_idx = bin_idx // n_bins
        if range_idx in running_totals:
            boundaries.append(running_totals[range_idx]._replace(key=min_key))
        start = running_totals.get(range_idx, ranges[range_idx][0])
        running_totals[range_idx] = Boundary(
            start.size + n_bytes, start.rows + n_rows, max_key, None
        )
    return boundaries


def _range_aggregates() -> list[Column]:
    return [F.sum("size"), F.count("*").alias("rows"), F.min("key"), F.max("key")]


def _array_literal(values: Sequence[int], element_type: str) -> Column:
    """Build an array that is a single constant in the query plan, regardless of its length."""
    return from_json(lit(json.dumps(values)), f"array<{element_type}>")


def _bisect_right(sorted_values: Sequence[int], key: Column) -> Column:
    """Count the values less than or equal to `key` using binary search."""
    values = _array_literal(sorted_values, KEY_TYPE)
    strides = [2**power for power in range(len(sorted_values).bit_length(), -1, -1)]

    def advance(count: Column, stride: Column) -> Column:
        return when(get(values, count + stride - 1) <= key, count + stride).otherwise(
            count
        )

    return aggregate(lit(strides), lit(0), advance)
