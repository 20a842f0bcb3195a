"""NumPy and Arrow helpers for in-memory batches: slicing, run detection, hashing and word splits."""

from __future__ import annotations

from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 4 * 2**20

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))

LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 mixer to distribute 64-bit integers uniformly."""
    values = values.astype(np.uint64) + GOLDEN_RATIO_64
    for shift, multiplier in zip((30, 27), MIX_MULTIPLIERS):
        values ^= values >> np.uint64(shift)
        values *= multiplier
    return values ^ (values >> np.uint64(31))


def slice_by_bytes(texts: pa.Array, target_bytes: int = SLICE_BYTES) -> Iterator[slice]:
    """Split a batch at text boundaries into slices of about `target_bytes` to bound memory use."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts, lengths = find_runs((np.cumsum(sizes) - sizes) // target_bytes)
    return map(slice, starts.tolist(), (starts + lengths).tolist())


def change_mask(*columns: np.ndarray) -> np.ndarray:
    """Return a mask marking the first row and each row that differs from the previous one."""
    changed = np.ones(len(columns[0]), bool)
    changed[1:] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return changed


def find_runs(*columns: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the start index and length of each run of equal rows."""
    starts = np.flatnonzero(change_mask(*columns))
    return starts, np.diff(starts, append=len(columns[0]))


def argsort_pairs(primary: np.ndarray, secondary: np.ndarray) -> np.ndarray:
    """Return the indices that sort by two keys; fast when `primary` has few ties."""
    order = np.argsort(primary)
    is_tied = ~change_mask(primary[order])
    is_tied[:-1] |= is_tied[1:]
    tied_indices = order[is_tied]
    order[is_tied] = tied_indices[
        np.lexsort((secondary[tied_indices], primary[tied_indices]))
    ]
    return order


def coverage_mask(starts: np.ndarray, length: int, size: int) -> np.ndarray:
    """Return a mask of `size` positions, marking spans of `length` that begin at `starts`."""
    start_counts = np.bincount(starts.clip(0, size), minlength=size + 1)
    end_counts = np.bincount((starts + length).clip(0, size), minlength=size + 1)
    return np.cumsum(start_counts - end_counts)[:size] > 0


def to_list_array(values: pa.Array | np.ndarray, starts: np.ndarray) -> pa.ListArray:
    """Split `values` into lists that begin at the offsets in `starts`."""
    return pa.ListArray.from_arrays(
        np.append(starts, len(values)).astype(np.int32), values
    )


def to_matrix(column: pa.ChunkedArray) -> np.ndarray:
    """Convert a column of equal-length lists to a matrix with one row per list."""
    return column.combine_chunks().flatten().to_numpy().reshape(len(column), -1)


def concat_utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the UTF-8 bytes of all texts, each followed by a space, and their boundary offsets."""
    empty, space = (pa.scalar(value, pa.large_binary()) for value in (b"", b" "))
    filled = texts.cast(pa.large_binary()).fill_null(empty)
    _, offsets, data = pc.binary_join_element_wise(filled, empty, space).buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1)
    return np.frombuffer(data, np.uint8, offsets[-1]), offsets


class WordIndex:
    """An index of the words in a batch of texts, numbered consecutively across the batch."""

    def __init__(self, texts: pa.Array) -> None:
        self.data, self.offsets = concat_utf8_bytes(texts)
        in_word = (self.data != 0x20) & ((self.data < 0x09) | (self.data > 0x0D))
        boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
        self.starts = boundaries[0::2]
        self.ends = boundaries[1::2]
        self.first = np.searchsorted(self.starts, self.offsets)
        self.counts = np.diff(self.first)

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def text(self) -> np.ndarray:
        """The index of the text that contains each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def place(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - self.first[self.text]

    @cached_property
    def room(self) -> np.ndarray:
        """The number of words from each word to the end of its text, inclusive."""
        return self.counts[self.text] - self.place

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word, computed by summing the hashes of its 8-byte chunks."""
        chunk_counts = (self.ends - self.starts + 7) // 8
        chunk_ends = np.cumsum(chunk_counts)
        word_ids = np.repeat(np.arange(len(self)), chunk_counts)
        byte_offsets = (self.starts - 8 * (chunk_ends - chunk_counts))[
            word_ids
        ] + 8 * np.arange(len(word_ids))
        remaining_bytes = self.ends[word_ids] - byte_offsets
        padded = np.append(self.data, np.zeros(8, np.uint8))
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        chunks = (
            uint64_view[byte_offsets] & LOW_BYTE_MASKS[np.minimum(remaining_bytes, 8)]
        )
        prefix_sums = np.cumsum(
            mix64(chunks + remaining_bytes.astype(np.uint64) * GOLDEN_RATIO_64)
        )
        return np.diff(prefix_sums[chunk_ends - 1], prepend=np.uint64(0))

    def windows(self, starts: np.ndarray, length: int, seed: int = 0) -> np.ndarray:
        """Return a seeded 64-bit hash of the n-gram of `length` words at each start index."""
        multipliers = mix64(np.arange(length) + (seed << 32)) | np.uint64(1)
        num_windows = max(len(self) - length + 1, 0)
        window_sums = np.zeros(num_windows, np.uint64)
        for offset, multiplier in enumerate(multipliers):
            window_sums += self.hashes[offset : offset + num_windows] * multiplier
        return mix64(window_sums[starts]).view(np.int64)
