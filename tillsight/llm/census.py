"""Find documents that share fingerprints, in corpora with about one fingerprint per word.

One Spark row per fingerprint would be several times the size of the text. Tasks therefore hash
their fingerprints into buckets and emit one row of packed arrays (a packet) per bucket. The bucket
count scales with the corpus size, so each bucket fits in memory. Matches are shuffled back in the
same way, bucketed by document.

A fingerprint shared by many documents in one batch is a *hot key*. Only its first document is sent
to the key's bucket. The others are already known to be later duplicates, so they are salted across
all buckets. This avoids skew even when a passage appears in a third of the corpus.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import octet_length

from tillsight.llm.arrays import (
    change_mask,
    to_list_array,
    argsort_pairs,
    find_runs,
    mix64,
    slice_by_bytes,
)
from tillsight.llm.groups import get_shuffle_partitions

# Bounds on input text per bucket. More would overload a task; less would make packets too small.
MOST_BUCKET_BYTES = 8 * 2**20
LEAST_BUCKET_BYTES = 2**20
HOT_KEY_THRESHOLD = 4

PLAIN, FIRST_OF_CROWD, LATER_IN_CROWD = range(3)
REPLY_SCHEMA = "bucket long, keys binary, doc_ids binary"
PACKET_SCHEMA = f"{REPLY_SCHEMA}, marks binary"


class Fingerprints(NamedTuple):
    """Occurrences of word sequences. `keys` and `routes` are independent hashes of the words.

    The 64-bit routing hash identifies a sequence within a batch and selects its bucket; the key
    identifies it within that bucket. Its collision probability is thus independent of corpus size.
    """

    keys: np.ndarray
    routes: np.ndarray
    doc_ids: np.ndarray


class BucketPostings:
    """The distinct (key, document) pairs in one bucket, sorted by key and then document."""

    def __init__(
        self, keys: np.ndarray, doc_ids: np.ndarray, marks: np.ndarray
    ) -> None:
        order = argsort_pairs(keys, doc_ids)
        keys = keys[order]
        doc_ids = doc_ids[order]
        marks = marks[order]
        key_index = np.cumsum(change_mask(keys))
        is_hot_key = np.bincount(key_index[marks != PLAIN], minlength=len(keys) + 1) > 0
        distinct = change_mask(keys, doc_ids)
        pair_index = np.cumsum(distinct) - 1

        self.keys = keys[distinct]
        self.doc_ids = doc_ids[distinct]
        self.crowded = is_hot_key[key_index[distinct]]
        is_repeat = ~change_mask(self.keys)
        self.shared = self.crowded | is_repeat | np.append(is_repeat[1:], False)
        self.seen_earlier = is_repeat
        self.seen_earlier[pair_index[marks == LATER_IN_CROWD]] = True


def bucket_count(docs: DataFrame) -> int:
    """Return a bucket count sized for one fingerprint per word of `docs`.

    The count is raised to occupy every task if there is enough data to justify it.
    """
    total_bytes = docs.agg(F.sum(octet_length("text"))).first()[0] or 0
    target_parallelism = min(
        2 * get_shuffle_partitions(docs), math.ceil(total_bytes / LEAST_BUCKET_BYTES)
    )
    cores = docs.sparkSession.sparkContext.defaultParallelism
    return max(math.ceil(total_bytes / MOST_BUCKET_BYTES), target_parallelism, cores)


def match_fingerprints(
    docs: DataFrame,
    num_buckets: int,
    fingerprint_fn: Callable[[pa.RecordBatch], Fingerprints],
    match_fn: Callable[[BucketPostings], tuple[np.ndarray, np.ndarray]],
    key_type: type[np.signedinteger] = np.int64,
) -> DataFrame:
    """Group equal fingerprints across `docs` and aggregate the matches by document.

    `match_fn` selects the (key, document) pairs to emit from each bucket. The result has one row
    per selected document `id`, with its distinct keys in `found` and their frequencies in `counts`.
    """
    key_sql_type = {np.int32: "int", np.int64: "long"}[key_type]

    def pack_fingerprints(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_bytes(batch["text"]):
                keys, routes, doc_ids, marks = _deduplicate_and_salt(
                    fingerprint_fn(batch[row_slice])
                )
                keys = keys.astype(key_type)
                yield _pack_by_bucket(
                    routes, num_buckets, keys=keys, doc_ids=doc_ids, marks=marks
                )

    def match_bucket(packets: pa.Table) -> pa.Table:
        keys, doc_ids = match_fn(
            BucketPostings(*_unpack_packets(packets, key_type, np.int64, np.int8))
        )
        # Sort so that repeated ids and keys compress well.
        order = np.lexsort((keys, doc_ids))
        keys, doc_ids = keys[order], doc_ids[order]
        return pa.table(
            _pack_by_bucket(mix64(doc_ids), num_buckets, keys=keys, doc_ids=doc_ids)
        )

    def aggregate_by_document(packets: pa.Table) -> pa.Table:
        keys, doc_ids = _unpack_packets(packets, key_type, np.int64)
        order = np.lexsort((keys, doc_ids))
        pair_starts, counts = find_runs(keys[order], doc_ids[order])
        keys = keys[order[pair_starts]]
        doc_ids = doc_ids[order[pair_starts]]
        starts, _ = find_runs(doc_ids)
        matched_keys = to_list_array(keys, starts)
        counts = to_list_array(counts.astype(np.int32), starts)
        return pa.table(
            {"id": doc_ids[starts], "found": matched_keys, "counts": counts}
        )

    # Sort for determinism: a retried task must detect the same hot keys and emit the same packets.
    packets = docs.sortWithinPartitions("doc_id", "text").mapInArrow(
        pack_fingerprints, PACKET_SCHEMA
    )
    matches = packets.groupBy("bucket").applyInArrow(match_bucket, REPLY_SCHEMA)
    schema = f"id long, found array<{key_sql_type}>, counts array<int>"
    return matches.groupBy("bucket").applyInArrow(aggregate_by_document, schema)


def _deduplicate_and_salt(fingerprints: Fingerprints) -> tuple[np.ndarray, ...]:
    """Deduplicate fingerprints per document, then flag hot keys and salt their routing hashes."""
    keys = fingerprints.keys
    routes = fingerprints.routes.astype(np.uint64)
    doc_ids = fingerprints.doc_ids
    order = argsort_pairs(routes, doc_ids)
    order = order[change_mask(routes[order], doc_ids[order])]
    starts, doc_counts = find_runs(routes[order])
    marks = np.full(len(keys), PLAIN, np.int8)
    marks[order[np.repeat(doc_counts > HOT_KEY_THRESHOLD, doc_counts)]] = LATER_IN_CROWD
    marks[order[starts[doc_counts > HOT_KEY_THRESHOLD]]] = FIRST_OF_CROWD
    needs_salt = marks == LATER_IN_CROWD
    routes[needs_salt] = mix64(doc_ids[needs_salt])

    # Preserve document order so that the ids compress well in the shuffle.
    distinct = np.zeros(len(keys), bool)
    distinct[order] = True
    return (
        keys[distinct],
        routes[distinct],
        doc_ids[distinct].astype(np.int64),
        marks[distinct],
    )


def _pack_by_bucket(
    routes: np.ndarray, num_buckets: int, **columns: np.ndarray
) -> pa.RecordBatch:
    bucket_ids = (routes % np.uint64(num_buckets)).astype(
        np.min_scalar_type(num_buckets)
    )
    order = np.argsort(bucket_ids, kind="stable")
    starts, _ = find_runs(bucket_ids[order])
    packed = {
        name: _to_binary_array(values[order], starts)
        for name, values in columns.items()
    }
    return pa.record_batch(
        {"bucket": bucket_ids[order[starts]].astype(np.int64), **packed}
    )


def _unpack_packets(packets: pa.Table, *dtypes: type) -> list[np.ndarray]:
    columns = packets.drop_columns("bucket").columns
    return [
        np.frombuffer(b"".join(col.to_pylist()), dtype)
        for col, dtype in zip(columns, dtypes)
    ]


def _to_binary_array(values: np.ndarray, starts: np.ndarray) -> pa.Array:
    offsets = (np.append(starts, len(values)) * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers)
