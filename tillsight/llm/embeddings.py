"""Near-duplicate detection for embeddings: binary-code retrieval with exact cosine reranking.

1. Identical vectors are collapsed into one representative, the one with the smallest id.
2. Each representative gets a binary code (see `binary_codes`) and a home tile of bounded size,
   assigned by code prefix so that similar vectors tend to be co-located.
3. Codes are indexed in several Hamming tables, each keyed by a substring. Full codes are compared
   within each bucket, and each vector records the tiles that contain a candidate match.
4. Each vector probes those tiles once, computing exact cosine similarities against their vectors.

Pairs are materialised only within a bounded block. Each block emits a link count per vector and
enough links to preserve connectivity, so a large cluster of near duplicates produces few rows.
Counting that cluster's links exactly is still quadratic, but the work is spread over many tasks.
"""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_remove,
    arrow_udf,
    ceil,
    coalesce,
    col,
    count,
    exists,
    explode,
    explode_outer,
    forall,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from tillsight.llm import groups
from tillsight.llm.arrays import to_list_array, to_matrix, find_runs
from tillsight.llm.binary_codes import (
    HammingTables,
    Quantiser,
    hamming_distances_at_cosine,
    rescale_rows,
    normalise_rows,
)
from tillsight.llm.components import connected_components, smallest_reachable
from tillsight.llm.corpus import bounded_sample, deduplicate_by_id
from tillsight.llm.groups import skew_join, with_group_aggregates
from tillsight.operators.joins import lookup_join
from tillsight.session import checkpoint, add_library_to_worker_path

COSINE_THRESHOLD = 0.9
TARGET_RECALL = 0.99
SAMPLE_ROWS = 5_000
ROWS_PER_BLOCK = 1_024


def near_duplicate_vectors(
    embeddings: DataFrame,
    threshold: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    rows_per_block: int = ROWS_PER_BLOCK,
    seed: int = 0,
) -> DataFrame:
    """Link and cluster rows whose `embedding`s have a cosine similarity of at least `threshold`.

    Returns each `vec_id` with `n_links`, `component_id` (the smallest id in its connected
    component) and `kept` (true for that smallest id). There are no false positives. The Hamming
    tables are sized to reach `recall` for pairs at the threshold, and higher recall for more
    similar pairs. The quantiser is fitted on at most `sample_rows` vectors; all are indexed.

    Null, empty and zero vectors, and vectors with a null or non-finite element, never match.
    Vectors of different lengths do not match each other. Rows with a null id are dropped, and
    duplicate ids keep the greatest vector. Other columns are ignored. Empty input returns an
    empty result.
    """
    if not (0 < threshold <= 1 and 0 < recall < 1):
        raise ValueError("the threshold lies in (0, 1] and the recall in (0, 1)")
    add_library_to_worker_path(embeddings.sparkSession)
    df = embeddings.select(col("vec_id").cast("long").alias("id"), "embedding")
    df = deduplicate_by_id(df, "id", "embedding")
    members = checkpoint(_group_identical_vectors(df))
    representatives = members.filter(col("usable") & (col("vec_id") == col("id")))
    vectors = checkpoint(df.join(representatives.select("id", "copies"), "id"))

    sample = bounded_sample(vectors, "id", sample_rows, seed).toArrow()["embedding"]
    sample = sample.combine_chunks()
    quantiser, tables = _fit_index(sample, vectors.count(), threshold, recall, seed)
    encoded = _encode_vectors(
        vectors, quantiser, len(tables.substrings[0]), rows_per_block
    )
    candidates = checkpoint(_find_candidates(encoded, tables, rows_per_block))
    matches = checkpoint(_rerank(candidates, vectors, threshold, rows_per_block))

    spanning_links = matches.filter(col("id") != col("root"))
    components = connected_components(spanning_links.selectExpr("id AS a", "root AS b"))
    link_counts = (
        matches.groupBy("id").agg(F.sum("links").alias("links")).join(components, "id")
    )
    result = skew_join(members, link_counts, ["id"], "vec_id", "left").select(
        "vec_id",
        (coalesce("links", lit(0)) + col("copies") - 1).alias("n_links"),
        coalesce("component", "id").alias("component_id"),
    )
    return result.withColumn("kept", col("vec_id") == col("component_id"))


def _group_identical_vectors(df: DataFrame) -> DataFrame:
    """Return each `vec_id` with a `usable` flag, its representative `id` and a `copies` count."""
    is_finite = forall("embedding", lambda value: F.abs(value) < math.inf)
    is_usable = coalesce(
        is_finite & exists("embedding", lambda value: value != 0), lit(False)
    )
    hash_columns = (
        xxhash64(lit(name), "embedding").alias(name) for name in ("high", "low")
    )
    digests = checkpoint(df.select("id", is_usable.alias("usable"), *hash_columns))
    grouped = with_group_aggregates(
        digests, ["usable", "high", "low"], "id", first=F.min("id"), copies=count("*")
    )

    def when_usable(column: str, default: Column | int) -> Column:
        return when(col("usable"), col(column)).otherwise(default)

    return grouped.select(
        col("id").alias("vec_id"),
        "usable",
        when_usable("first", col("id")).alias("id"),
        when_usable("copies", 1).alias("copies"),
    )


def _fit_index(
    sample: pa.ListArray, n_rows: int, threshold: float, recall: float, seed: int
) -> tuple[Quantiser, HammingTables]:
    rng = np.random.default_rng(seed)
    unit_vectors = np.ones((1, 1))
    if len(sample):
        unit_vectors = _to_unit_vectors(
            sample, pc.mode(sample.value_lengths())[0]["mode"].as_py()
        )
    # The rotation moves training vectors away from the hyperplanes, so estimate recall on a holdout.
    holdout, train = np.split(unit_vectors, [len(unit_vectors) // 4])
    quantiser = Quantiser.fit(train, rng)
    distances = hamming_distances_at_cosine(
        threshold, holdout if len(holdout) else unit_vectors, quantiser, rng
    )
    return quantiser, HammingTables.plan(distances, n_rows, recall, rng)


def _to_unit_vectors(vectors: pa.ListArray, dim: int) -> np.ndarray:
    lengths = vectors.value_lengths().to_numpy()
    unit_vectors = np.empty((len(vectors), dim))
    for length in np.unique(lengths):
        values = vectors.filter(lengths == length).flatten().to_numpy()
        unit_vectors[lengths == length] = normalise_rows(
            values.reshape(-1, length), dim
        )
    return unit_vectors


def _encode_vectors(
    vectors: DataFrame, quantiser: Quantiser, key_bits: int, capacity: int
) -> DataFrame:
    """Return each `id` with its binary `code`, packed into 64-bit words, and its home `tile`."""

    @arrow_udf("array<long>")
    def encode(embeddings: pa.Array) -> pa.Array:
        bits = quantiser.bits(_to_unit_vectors(embeddings, len(quantiser.centre)))
        return _to_list_array(np.packbits(bits, axis=1).view(np.int64))

    encoded = checkpoint(vectors.select("id", encode("embedding").alias("code")))
    locality_key = col("code")[0].bitwiseAND(2**key_bits - 1)
    keyed = encoded.withColumns({"locality": locality_key, "load": lit(1)})
    return checkpoint(groups.with_tile(keyed, capacity).drop("load"))


def _find_candidates(
    encoded: DataFrame, tables: HammingTables, capacity: int
) -> DataFrame:
    """Return each `id` with its `home` tile, once per `tile` that contains a candidate match."""

    @arrow_udf("array<long>")
    def compute_bucket_keys(codes: pa.Array) -> pa.Array:
        packed = codes.flatten().to_numpy().reshape(len(codes), -1).view(np.uint8)
        return _to_list_array(tables.keys(np.unpackbits(packed, axis=1)))

    def search_block(block: pa.Table) -> pa.Table:
        block = block.sort_by("tile")
        codes = to_matrix(block["code"]).view(np.uint64)
        tiles = block["tile"].to_numpy()
        distances = np.zeros((len(block), len(block)), np.uint16)
        for word in codes.T:
            distances += np.bitwise_count(word[:, None] ^ word)
        within_radius = distances <= tables.radius
        np.fill_diagonal(within_radius, False)
        starts, _ = find_runs(tiles)
        row_idx, tile_idx = np.nonzero(
            np.logical_or.reduceat(within_radius, starts, axis=1)
        )
        ids = block["id"].to_numpy()
        return pa.table(
            {
                "id": ids[row_idx],
                "home": tiles[row_idx],
                "tile": tiles[starts[tile_idx]],
            }
        )

    entries = encoded.withColumn("bucket", explode(compute_bucket_keys("code")))
    part_counts = entries.groupBy("bucket").agg(
        ceil(count("*") / capacity).alias("parts")
    )
    entries = lookup_join(
        entries, part_counts.filter(col("parts") > 1), ["bucket"], "left"
    )

    # Split oversized buckets into parts; each pair of parts forms one block.
    own_part = pmod(xxhash64("bucket", "id"), "parts")
    other_parts = array_remove(sequence(lit(0), col("parts") - 1), own_part)
    blocks = entries.withColumn("other", explode_outer(other_parts)).withColumns(
        {"low": least(own_part, "other"), "high": greatest(own_part, "other")}
    )
    grouped = blocks.drop("parts", "other").groupBy("bucket", "low", "high")
    return grouped.applyInArrow(
        search_block, "id long, home long, tile long"
    ).distinct()


def _rerank(
    candidates: DataFrame, vectors: DataFrame, threshold: float, capacity: int
) -> DataFrame:
    """Verify candidates, returning each matched `id`'s `links` count and `root` id per block."""

    def compare_block(block: pa.Table) -> pa.Table:
        lengths = pc.list_value_length(block["embedding"])
        length_groups = (
            block.filter(pc.equal(lengths, length)) for length in lengths.unique()
        )
        return pa.concat_tables(
            _compute_block_links(group.sort_by("id"), threshold)
            for group in length_groups
        )

    tile_members = checkpoint(
        candidates.select("id", col("home").alias("tile")).distinct()
    )
    # Probe in only one direction between two tiles so each pair is compared at most once.
    probes = candidates.filter(col("tile") > col("home")).withColumn("load", lit(1))
    assignments = groups.assign_local_blocks(tile_members).union(
        groups.assign_probe_blocks(tile_members, probes, capacity)
    )
    blocks = assignments.join(vectors, "id").groupBy("tile", "turn")
    return blocks.applyInArrow(compare_block, "id long, links long, root long")


def _compute_block_links(block: pa.Table, threshold: float) -> pa.Table:
    ids, copies, is_probe = (
        block[name].to_numpy() for name in ("id", "copies", "visitor")
    )
    is_local = block["turn"][0].as_py() == groups.LOCAL_ROUND
    member_rows = np.flatnonzero(~is_probe)
    probe_rows = np.flatnonzero(is_probe | is_local)
    vectors = rescale_rows(to_matrix(block["embedding"]))
    norms = np.linalg.norm(vectors, axis=1)
    is_match = (
        vectors[probe_rows]
        @ vectors[member_rows].T
        / np.outer(norms[probe_rows], norms[member_rows])
        >= threshold
    )
    if is_local:
        is_match = np.triu(is_match, 1)

    link_counts = np.zeros(len(block), np.int64)
    link_counts[probe_rows] += is_match @ copies[member_rows]
    link_counts[member_rows] += copies[probe_rows] @ is_match
    probe_idx, member_idx = np.nonzero(is_match)
    roots = ids[
        smallest_reachable(len(block), probe_rows[probe_idx], member_rows[member_idx])
    ]
    return pa.table({"id": ids, "links": link_counts, "root": roots}).filter(
        link_counts > 0
    )


def _to_list_array(matrix: np.ndarray) -> pa.ListArray:
    return to_list_array(matrix.ravel(), np.arange(len(matrix)) * matrix.shape[1])
