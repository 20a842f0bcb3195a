"""Compute connected components by contracting the graph in bounded partitions until no edges remain."""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    explode,
    greatest,
    least,
    lit,
    xxhash64,
)

from tillsight.llm.groups import skew_join
from tillsight.session import checkpoint, add_library_to_worker_path

LINKS_PER_TASK = 500_000
LABEL_SCHEMA = "id long, component long"


def connected_components(
    edges: DataFrame, edges_per_task: int = LINKS_PER_TASK
) -> DataFrame:
    """Label each node `id` in the edges `(a, b)` with its smallest reachable id as `component`.

    Each task contracts one partition of edges. A node that appears in several partitions connects
    its roots in those partitions, forming a smaller graph that is solved recursively. `edges` is
    read more than once, so it should be cached or checkpointed.
    """
    add_library_to_worker_path(edges.sparkSession)
    num_edges = edges.count()
    num_partitions = math.ceil(num_edges / edges_per_task)
    if num_partitions <= 1:
        return checkpoint(
            edges.select("a", "b")
            .repartition(1)
            .mapInArrow(_contract_edges, LABEL_SCHEMA)
        )

    # Grouping edges by a random endpoint shortens any path by a constant factor. Unlike hash
    # partitioning, range partitioning lets a high-degree node's edges span several partitions.
    hash_a, hash_b = (xxhash64(lit(num_edges), endpoint) for endpoint in "ab")
    partitioned_edges = edges.select("a", "b").repartitionByRange(
        num_partitions, least(hash_a, hash_b), greatest(hash_a, hash_b)
    )
    roots = checkpoint(
        partitioned_edges.mapInArrow(_contract_edges, LABEL_SCHEMA)
        .groupBy("id")
        .agg(F.min("component").alias("root"), collect_set("component").alias("roots"))
    )
    root_edges = roots.select(col("root").alias("a"), explode("roots").alias("b"))
    root_edges = checkpoint(root_edges.filter(col("a") != col("b")).distinct())
    root_components = connected_components(
        root_edges, edges_per_task
    ).withColumnRenamed("id", "root")
    labelled = skew_join(roots.drop("roots"), root_components, ["root"], "id", "left")
    return checkpoint(
        labelled.select("id", coalesce("component", "root").alias("component"))
    )


def smallest_reachable(num_nodes: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Return the smallest reachable node for each of a partition's nodes, 0 to `num_nodes` - 1."""
    parent = np.arange(num_nodes)
    while len(a):
        np.minimum.at(parent, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparent := parent[parent], parent):
            parent = grandparent
        unmerged = parent[a] != parent[b]
        a, b = parent[a[unmerged]], parent[b[unmerged]]
    return parent


def _contract_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    endpoints = [
        np.stack([batch["a"].to_numpy(), batch["b"].to_numpy()]) for batch in batches
    ]
    if endpoints:
        ids, nodes = np.unique(np.hstack(endpoints), return_inverse=True)
        roots = smallest_reachable(len(ids), *nodes.reshape(2, -1))
        yield pa.record_batch({"id": ids, "component": ids[roots]})
