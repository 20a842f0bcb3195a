"""Assertion helpers shared across test modules."""

from __future__ import annotations

import math
import uuid
from collections import Counter
from pathlib import Path

import numpy as np
import pytest

from tests import brute_force
from tests.brute_force import MEASURES, group


def collect_rows(table) -> list[dict]:
    return table if isinstance(table, list) else table.toArrow().to_pylist()


def sorted_tuples(table, *columns: str) -> list[tuple]:
    """Return rows as tuples, sorted by non-float columns so rounding cannot affect the order."""
    tuples = [tuple(row[c] for c in columns or row) for row in collect_rows(table)]
    key_mask = [
        not any(isinstance(v, float) for v in values) for values in zip(*tuples)
    ]
    return sorted(
        tuples,
        key=lambda row: [(v is None, v) for v, is_key in zip(row, key_mask) if is_key],
    )


def assert_same_rows(actual, expected, *columns: str) -> None:
    """Assert that rows match on `columns` (default: all expected columns), ignoring row order."""
    actual = collect_rows(actual)
    expected = collect_rows(expected)
    assert len(actual) == len(expected)
    columns = columns or (tuple(expected[0]) if expected else ())
    for actual_row, expected_row in zip(
        sorted_tuples(actual, *columns), sorted_tuples(expected, *columns)
    ):
        if actual_row != expected_row:
            approx_row = [
                pytest.approx(v, 1e-9, 1e-9) if isinstance(v, float) else v
                for v in expected_row
            ]
            assert dict(zip(columns, actual_row)) == dict(zip(columns, approx_row))


def assert_converged(points, labels, k: int, tolerance: float = 1e-9) -> np.ndarray:
    """Assert that each point is assigned to the nearest cluster mean, and return the means."""
    points, labels = np.array(points, float).reshape(len(labels), -1), np.array(labels)
    n_clusters = min(k, len(np.unique(points, axis=0)))
    assert sorted(set(labels)) == list(range(n_clusters))
    means = np.array(
        [points[labels == cluster].mean(axis=0) for cluster in range(n_clusters)]
    )
    distances = np.linalg.norm(points[:, None] - means, axis=2)
    assigned_distances = distances[np.arange(len(labels)), labels]
    assert (assigned_distances <= distances.min(axis=1) * (1 + tolerance) + 1e-9).all()
    return means


def assert_ordered_clusters(rows, measure: str, column: str, k: int) -> None:
    means = assert_converged(
        [r[measure] for r in rows], [r[column] for r in rows], k
    ).ravel()
    assert list(means) == sorted(means, reverse=measure == "recency")


def assert_scored(rows) -> None:
    """Assert that the RFM clusters are converged and ordered, and scores and segments match them."""
    for measure in MEASURES:
        assert_ordered_clusters(rows, measure, f"{measure}_cluster", 4)
    for row in rows:
        assert row["overall_score"] == sum(
            row[f"{measure}_cluster"] for measure in MEASURES
        )
        assert row.get("segment") in (None, expected_segment(row["overall_score"]))


def expected_segment(score: int) -> str:
    return ["Low-Value", "Mid-Value", "High-Value"][(score > 2) + (score > 4)]


def assert_model_beats_baseline(
    predictions, label: str, percent: int, margin: float, min_rows: int
) -> None:
    """Assert that the holdout size is exact and large splits beat the majority-class baseline."""
    splits = group(predictions, "split")
    assert set(splits) == {"train", "test"}
    assert len(splits["test"]) == math.ceil(len(predictions) * percent / 100)
    for rows in splits.values():
        if len(rows) >= min_rows:
            baseline_accuracy = max(Counter(row[label] for row in rows).values()) / len(
                rows
            )
            assert brute_force.accuracy(rows, label) >= baseline_accuracy + margin


def parquet_file_mtimes(folder) -> dict[Path, int]:
    """Return the modification time of every Parquet file under `folder`."""
    return {path: path.stat().st_mtime_ns for path in Path(folder).rglob("*.parquet")}


def count_jobs(spark, action) -> tuple[object, int]:
    """Run `action` and return its result and the number of Spark jobs it triggered."""
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", group_id)
    try:
        return action(), len(sc.statusTracker().getJobIdsForGroup(group_id))
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
