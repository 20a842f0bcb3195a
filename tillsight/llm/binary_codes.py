"""Balanced binary codes using iterative quantisation (ITQ), following Gong and Lazebnik (2011).

Vectors are centred, projected onto their principal axes and rotated to minimise quantisation error;
the resulting signs form the code. One rotation gives at most one bit per dimension, so
low-dimensional vectors use several rotations, each learned from a different random initialisation.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np

CODE_BITS = 256
ITERATIONS = 30

PROBE_PAIRS = 4_000
MAX_TABLES = 2_048
MAX_KEY_BITS = 48
# Shuffling one table entry costs about as much as this many pairwise code comparisons.
COMPARISONS_PER_ENTRY = 500


@dataclass(frozen=True)
class Quantiser:
    """ITQ centre and projection matrix (principal axes times rotations, one column per bit)."""

    centre: np.ndarray
    planes: np.ndarray

    @classmethod
    def fit(cls, sample: np.ndarray, rng: np.random.Generator) -> Quantiser:
        """Fit to unit vectors by alternately optimising the codes and the rotation."""
        # An implicit zero row prevents centring from zeroing out a tiny or constant sample.
        centre = sample.sum(axis=0) / (len(sample) + 1)
        centred = sample - centre
        axes = np.linalg.eigh(centred.T @ centred)[1][:, ::-1][:, :CODE_BITS]
        projected, dim = centred @ axes, axes.shape[1]
        planes = []
        for _ in range(math.ceil(CODE_BITS / dim)):
            rotation = np.linalg.qr(rng.normal(size=(dim, dim)))[0]
            for _ in range(ITERATIONS):
                signs = np.where(projected @ rotation > 0, 1.0, -1.0)
                # Regularise towards the current rotation to stabilise axes the sample doesn't span.
                u, _, vt = np.linalg.svd(projected.T @ signs + 1e-6 * rotation)
                rotation = u @ vt
            planes.append(axes @ rotation)
        return cls(centre, np.hstack(planes)[:, :CODE_BITS])

    def bits(self, vectors: np.ndarray) -> np.ndarray:
        """Return the binary code of each unit vector as a row of booleans."""
        return (vectors - self.centre) @ self.planes > 0


@dataclass(frozen=True)
class HammingTables:
    """Key bit positions for each hash table, and the maximum Hamming distance for candidates."""

    substrings: np.ndarray
    radius: int

    @classmethod
    def plan(
        cls,
        distances: np.ndarray,
        num_rows: int,
        recall: float,
        rng: np.random.Generator,
    ) -> HammingTables:
        """Choose the cheapest tables for `num_rows` codes that reach `recall` at `distances`."""
        radius = math.ceil(np.quantile(distances, 1 - (1 - recall) / 10))
        counts = np.bincount(distances, minlength=radius + 1)[: radius + 1]
        match_prob = 1 - np.arange(radius + 1) / CODE_BITS
        table_counts = np.arange(1, MAX_TABLES + 1)
        # A single table with no key bits compares all pairs, so it always meets the target recall.
        options = [(math.inf, 0, 1)]
        for key_bits in range(1, MAX_KEY_BITS + 1):
            expected_recall = (
                (1 - (1 - match_prob**key_bits) ** table_counts[:, None])
                @ counts
                / len(distances)
            )
            if expected_recall[-1] >= recall:
                num_tables = int(table_counts[expected_recall >= recall][0])
                options.append(
                    (
                        num_tables
                        * (1 + num_rows / 2**key_bits / COMPARISONS_PER_ENTRY),
                        key_bits,
                        num_tables,
                    )
                )
        _, key_bits, num_tables = min(options)

        # Split random permutations of the bits into disjoint substrings until each table has one.
        keys_per_code = CODE_BITS // max(key_bits, 1)
        permutations = [
            rng.permutation(CODE_BITS)
            for _ in range(math.ceil(num_tables / keys_per_code))
        ]
        substrings = [
            order[: keys_per_code * key_bits].reshape(keys_per_code, key_bits)
            for order in permutations
        ]
        return cls(np.vstack(substrings)[:num_tables], radius)

    def keys(self, bits: np.ndarray) -> np.ndarray:
        """Return a bucket key per code (row) and table (column). Tables never share a key."""
        keys = np.tile(np.arange(len(self.substrings)), (len(bits), 1))
        for positions in self.substrings.T:
            keys = 2 * keys + bits[:, positions]
        return keys


def hamming_distances_at_cosine(
    cosine: float, sample: np.ndarray, quantiser: Quantiser, rng: np.random.Generator
) -> np.ndarray:
    """Sample Hamming distances for vector pairs with the given cosine similarity.

    Pairs are generated by rotating sample vectors along directions in which the data vary.
    """
    anchors, a, b = sample[rng.integers(len(sample), size=(3, PROBE_PAIRS))]
    direction = a - b + rng.normal(scale=1e-3, size=anchors.shape)
    direction = normalise_rows(
        direction - anchors * (direction * anchors).sum(axis=1, keepdims=True)
    )
    rotated = cosine * anchors + math.sqrt(1 - cosine**2) * direction
    return (quantiser.bits(anchors) != quantiser.bits(rotated)).sum(axis=1)


def rescale_rows(vectors: np.ndarray) -> np.ndarray:
    """Cast rows to float64 and rescale them exactly to avoid overflow or underflow when squared."""
    vectors = vectors.astype(np.float64)
    return np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])


def normalise_rows(vectors: np.ndarray, dim: int | None = None) -> np.ndarray:
    """L2-normalise rows, first resizing to `dim` if needed by zero-padding and summing chunks."""
    vectors = rescale_rows(vectors)
    if dim and dim != vectors.shape[1]:
        padded = np.pad(vectors, ((0, 0), (0, -vectors.shape[1] % dim)))
        vectors = padded.reshape(len(vectors), -1, dim).sum(axis=1)
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-300)
