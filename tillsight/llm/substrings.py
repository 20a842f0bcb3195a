"""Cross-document substring deduplication using difference-cover anchors.

A difference cover is a set of residues modulo a period, such that any two positions can be shifted
into the set by the same offset within one period. Short *anchor* n-grams are hashed only at those
positions, and two copies of a window still share an anchor at the same offset, wherever they
occur. For 13-word windows, anchors have 7 words and start at 3 of every 7 positions.

1. Match anchor fingerprints to find anchors shared by multiple documents.
2. Extend each shared anchor to the windows that contain it, and match their fingerprints to find
   those that occur in an earlier document. Documents are never compared pairwise.
3. Remove the words covered by these duplicate windows from each document.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, struct, when, xxhash64

from tillsight.llm.arrays import (
    WordIndex,
    coverage_mask,
    to_list_array,
    find_runs,
    mix64,
    slice_by_bytes,
)
from tillsight.llm.census import (
    Fingerprints,
    BucketPostings,
    bucket_count,
    match_fingerprints,
)
from tillsight.llm.corpus import unpack_rows
from tillsight.session import add_library_to_worker_path

WINDOW_WORDS = 13
# Shorter anchors would produce too many chance matches.
MIN_ANCHOR_WORDS = 7

# Perfect difference sets, keyed by period.
DIFFERENCE_COVERS = {
    1: (0,),
    3: (0, 1),
    7: (0, 1, 3),
    13: (0, 1, 3, 9),
    21: (0, 1, 4, 14, 16),
    31: (0, 1, 3, 8, 12, 18),
    57: (0, 1, 3, 13, 32, 36, 43, 52),
}

REMOVAL_RESULT_FIELDS = {
    "text": "string",
    "n_words": "long",
    "n_removed": "long",
    "removed_spans": "array<struct<first_word: long, n_words: long>>",
}


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW_WORDS) -> DataFrame:
    """Remove every `window`-word sequence that also occurs in a document with a smaller `doc_id`.

    Returns every row with its deduplicated `text`, original `n_words`, `n_removed` and
    `removed_spans`, overwriting columns with the same names. Windows are taken from the original
    input and compared by hash. Whitespace outside the removed spans is preserved.

    Null and empty texts, texts shorter than a window and repeats within one document are left
    unchanged. Rows with the same id are not deduplicated against each other, and rows with a null
    id are excluded from matching. Empty input gives an empty result.
    """
    add_library_to_worker_path(docs.sparkSession)
    cover = AnchorCover.for_window(window)
    n_buckets = bucket_count(docs)

    # Both joins use all of `keyed_df` so that Spark shuffles the texts only once.
    join_key = coalesce(col("doc_id").cast("long"), xxhash64("text"))
    keyed_df = docs.select(join_key.alias("id"), struct("*").alias("row"))
    matches_col = when(col("row.doc_id").isNotNull(), col("found")).alias("found")

    # 32-bit keys are enough: an anchor hash collision only adds extra candidate windows.
    texts_df = docs.select("doc_id", "text").filter(col("doc_id").isNotNull())
    anchors_df = match_fingerprints(
        texts_df, n_buckets, cover.anchors, _select_shared, np.int32
    )
    candidates_df = keyed_df.join(anchors_df, "id").select(
        col("id").alias("doc_id"), "row.text", matches_col, "row"
    )
    duplicates_df = match_fingerprints(
        candidates_df, n_buckets, cover.extensions, _select_seen_earlier
    )

    @arrow_udf(
        ", ".join(f"{name} {dtype}" for name, dtype in REMOVAL_RESULT_FIELDS.items())
    )
    def remove_duplicates(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        for texts, matches in batches:
            for chunk in slice_by_bytes(texts):
                yield cover.cut(texts[chunk], matches[chunk])

    # Prevent Spark from evaluating the UDF a second time when the result is filtered.
    dedup_udf = remove_duplicates.asNondeterministic()
    result_df = keyed_df.join(duplicates_df, "id", "left").select(
        "row", dedup_udf("row.text", matches_col).alias("cut")
    )
    return unpack_rows(
        result_df, {name: col("cut")[name] for name in REMOVAL_RESULT_FIELDS}
    )


@dataclass(frozen=True)
class AnchorCover:
    """Anchor positions for a given window length, and the per-batch deduplication steps."""

    window: int
    period: int

    @classmethod
    def for_window(cls, window: int) -> AnchorCover:
        """Return the sparsest cover whose anchors are still long enough to be selective."""
        if window < 1:
            raise ValueError("a window has at least one word")
        max_period = max(window - MIN_ANCHOR_WORDS + 1, 1)
        return cls(
            window, max(period for period in DIFFERENCE_COVERS if period <= max_period)
        )

    @property
    def anchor(self) -> int:
        """Anchor length in words: the longest that fits in a window at any offset in a period."""
        return self.window - self.period + 1

    def anchors(self, docs: pa.RecordBatch) -> Fingerprints:
        """Fingerprint the anchors of all documents that are at least one window long."""
        words = WordIndex(docs["text"])
        return _fingerprint_ngrams(docs, words, self._anchor_starts(words), self.anchor)

    def extensions(self, docs: pa.RecordBatch) -> Fingerprints:
        """Fingerprint the windows that contain an anchor in their document's `found` column."""
        words = WordIndex(docs["text"])
        shared_starts = _filter_matching_starts(
            words, self._anchor_starts(words), self.anchor, docs["found"]
        )
        candidate_mask = coverage_mask(
            shared_starts - self.period + 1, self.period, len(words)
        )
        starts = np.flatnonzero(candidate_mask & (words.room >= self.window))
        return _fingerprint_ngrams(docs, words, starts, self.window)

    def cut(self, texts: pa.Array, matches: pa.ListArray) -> pa.StructArray:
        """Remove each text's matched windows and return the REMOVAL_RESULT_FIELDS."""
        words = WordIndex(texts)
        duplicate_starts = _filter_matching_starts(
            words, np.flatnonzero(words.room >= self.window), self.window, matches
        )
        is_removed = coverage_mask(duplicate_starts, self.window, len(words))
        starts, lengths = find_runs(words.text, is_removed)
        starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]

        spans = pa.StructArray.from_arrays(
            [words.place[starts], lengths], ["first_word", "n_words"]
        )
        fields = [
            pc.if_else(texts.is_valid(), _remove_spans(words, starts, lengths), None),
            words.counts,
            np.bincount(words.text[is_removed], minlength=len(texts)),
            to_list_array(spans, np.searchsorted(starts, words.first[:-1])),
        ]
        return pa.StructArray.from_arrays(fields, list(REMOVAL_RESULT_FIELDS))

    def _anchor_starts(self, words: WordIndex) -> np.ndarray:
        in_cover = np.isin(np.arange(self.period), DIFFERENCE_COVERS[self.period])
        is_eligible = (words.room >= self.anchor) & (
            words.room + words.place >= self.window
        )
        return np.flatnonzero(is_eligible & in_cover[words.place % self.period])


def _fingerprint_ngrams(
    docs: pa.RecordBatch, words: WordIndex, starts: np.ndarray, length: int
) -> Fingerprints:
    keys, partition_hashes = (words.windows(starts, length, seed) for seed in (0, 1))
    return Fingerprints(
        keys, partition_hashes, docs["doc_id"].to_numpy()[words.text[starts]]
    )


def _filter_matching_starts(
    words: WordIndex, starts: np.ndarray, length: int, matches: pa.ListArray
) -> np.ndarray:
    """Return the `starts` whose `length`-word n-gram hashes to a key in that text's `matches`."""
    salts = mix64(np.arange(len(matches))).view(np.int64)
    counts = pc.list_value_length(matches).fill_null(0).to_numpy()
    keys = matches.flatten().to_numpy()
    matched_keys = keys ^ np.repeat(salts, counts)
    ngram_keys = (
        words.windows(starts, length).astype(keys.dtype) ^ salts[words.text[starts]]
    )
    return starts[
        pc.is_in(ngram_keys, pa.array(matched_keys)).to_numpy(zero_copy_only=False)
    ]


def _remove_spans(
    words: WordIndex, starts: np.ndarray, lengths: np.ndarray
) -> pa.Array:
    """Remove each span and its trailing whitespace, or leading whitespace at the end of a text."""
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[words.offsets[1:] - 1] = False
    for start, end in zip(starts.tolist(), (starts + lengths).tolist()):
        if words.room[start] > end - start:
            keep_mask[words.starts[start] : words.starts[end]] = False
        else:
            start_byte = (
                words.ends[start - 1] if words.place[start] else words.starts[start]
            )
            keep_mask[start_byte : words.ends[end - 1]] = False
    offsets = words.offsets - np.searchsorted(np.flatnonzero(~keep_mask), words.offsets)
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int32)),
        pa.py_buffer(words.data[keep_mask]),
    ]
    return pa.Array.from_buffers(pa.string(), len(words.counts), buffers)


def _select_shared(holdings: BucketPostings) -> tuple[np.ndarray, np.ndarray]:
    return holdings.keys[holdings.shared], holdings.doc_ids[holdings.shared]


def _select_seen_earlier(holdings: BucketPostings) -> tuple[np.ndarray, np.ndarray]:
    return holdings.keys[holdings.seen_earlier], holdings.doc_ids[holdings.seen_earlier]
