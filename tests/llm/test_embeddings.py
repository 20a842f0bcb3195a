"""Test near-duplicate detection on embeddings against a brute-force reference."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from tests.checks import collect_rows, sorted_tuples
from tests.llm import brute_force, invented
from tillsight.llm.binary_codes import (
    HammingTables,
    Quantiser,
    hamming_distances_at_cosine,
    normalise_rows,
)
from tillsight.llm.embeddings import near_duplicate_vectors

VECTOR_SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def table(spark, pairs):
    return invented.create_df(
        spark, [dict(zip(VECTOR_SCHEMA.names, pair)) for pair in pairs], VECTOR_SCHEMA
    )


def rotate_to_cosine(vectors: np.ndarray, cosine: float, rng) -> np.ndarray:
    directions = rng.normal(size=vectors.shape)
    directions = normalise_rows(
        directions - vectors * (directions * vectors).sum(axis=1, keepdims=True)
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * directions


def test_quantiser_balances_bits_and_recovers_hypercube_rotation():
    rng = np.random.default_rng(0)
    vertices = rng.choice([-1, 1], (2_000, 8)) + rng.normal(0.3, 0.1, (2_000, 8))
    true_rotation = np.linalg.qr(rng.normal(size=(8, 8)))[0]
    sample = normalise_rows(vertices) @ true_rotation
    quantiser = Quantiser.fit(sample, rng)
    assert np.abs(quantiser.bits(sample).mean(axis=0) - 0.5).max() < 0.1
    centred = sample - quantiser.centre
    rotations = np.hsplit(quantiser.planes, 32)
    assert all(
        rotation.T @ rotation == pytest.approx(np.eye(8)) for rotation in rotations
    )
    median_l1_norm = np.median(
        [np.abs(centred @ rotation).sum() for rotation in rotations]
    )
    assert median_l1_norm > 0.99 * np.abs(centred @ true_rotation.T).sum()


@pytest.mark.parametrize("rows", [10**3, 10**6, 10**10])
def test_hamming_tables_maintain_recall_across_dataset_sizes(rows):
    rng = np.random.default_rng(1)
    sample, probes, holdout = (
        normalise_rows(rng.normal(size=(2_000, 64))) for _ in range(3)
    )
    quantiser = Quantiser.fit(sample, rng)
    tables = HammingTables.plan(
        hamming_distances_at_cosine(0.9, probes, quantiser, rng), rows, 0.99, rng
    )
    a = quantiser.bits(holdout)
    b = quantiser.bits(rotate_to_cosine(holdout, 0.9, rng))
    is_candidate = (tables.keys(a) == tables.keys(b)).any(axis=1) & (
        (a != b).sum(axis=1) <= tables.radius
    )
    assert is_candidate.mean() >= 0.97


@pytest.mark.parametrize("offset", [0, 1])
def test_matches_pairs_just_above_threshold_and_none_below(spark, offset):
    rng = np.random.default_rng(2)
    base = normalise_rows(rng.normal(size=(1_200, 48)) + offset)
    vectors = np.vstack(
        [
            base,
            rotate_to_cosine(base[:800], 0.901, rng),
            rotate_to_cosine(base[800:], 0.899, rng),
        ]
    )
    edges = brute_force.cosine_links(vectors)
    degrees = Counter(node for edge in edges for node in edge)
    components = brute_force.components(range(len(vectors)), edges)

    rows = collect_rows(
        near_duplicate_vectors(
            table(spark, enumerate(vectors.tolist())), sample_rows=500
        )
    )
    assert all(row["n_links"] <= degrees[row["vec_id"]] for row in rows)
    assert all(
        components[row["component_id"]] == components[row["vec_id"]] for row in rows
    )
    assert sum(row["n_links"] for row in rows) >= 0.97 * degrees.total()


def test_large_components_have_exact_degrees_across_small_blocks(spark):
    rng = np.random.default_rng(3)
    base = normalise_rows(rng.normal(size=(200, 32)))
    chain = [base[2:3]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.945, rng))
    near_duplicates = rotate_to_cosine(np.tile(base[0], (150, 1)), 0.99, rng)
    vectors = rng.permutation(
        np.vstack(
            [
                base,
                near_duplicates,
                near_duplicates[:20],
                np.tile(base[1], (90, 1)),
                *chain,
            ]
        )
    )
    edges = brute_force.cosine_links(vectors)
    degrees = Counter(node for edge in edges for node in edge)
    components = brute_force.components(range(len(vectors)), edges)
    result_df = near_duplicate_vectors(
        table(spark, enumerate(vectors.tolist())), rows_per_block=32
    )
    assert sorted_tuples(result_df) == [
        (n, degrees[n], components[n], components[n] == n) for n in sorted(components)
    ]


def test_invalid_vectors_are_unmatched_and_threshold_is_inclusive(spark):
    invalid = [
        None,
        [],
        [0.0] * 4,
        [1.0, None, 0, 0],
        [math.nan, 1, 1, 1],
        [math.inf, 0, 0, 0],
    ]
    unmatched = [
        *enumerate(invalid * 2),
        (20, [1.0, 0]),
        (21, [1.0, 0, 0, 0, 0]),
        (22, [-1.0, 0, 0, 0]),
    ]
    matched = [(30, [1.0, 0, 0, 0]), (31, [9.0, 3, 3, 1]), (32, [2.0**900, 0, 0, 0])]
    df = table(spark, [*unmatched, *matched, matched[0], (None, [1.0, 0, 0, 0])])
    expected = [(n, 0, n, True) for n, _ in unmatched] + [
        (n, 2, 30, n == 30) for n, _ in matched
    ]
    assert (
        sorted_tuples(near_duplicate_vectors(invented.with_conflicting_columns(df)))
        == expected
    )


@pytest.mark.parametrize("vectors", [[], [None], [[2.0]]])
def test_handles_empty_and_single_row_input(spark, vectors):
    result_df = near_duplicate_vectors(table(spark, enumerate(vectors)))
    assert sorted_tuples(result_df) == [(0, 0, 0, True)] * len(vectors)
