"""Run all queries concurrently in one session. Later tests check the results cached here."""

import math
from functools import partial

from tillsight.queries import catalogue
from tillsight.session import run_concurrently


def run_all(spark, result, folder: str) -> dict[str, list[dict]]:
    original_conf = spark.conf.getAll
    results = run_concurrently(
        spark, [partial(result, name, folder) for name in catalogue()]
    )
    assert spark.conf.getAll == original_conf
    assert not spark.streams.active
    return dict(zip(catalogue(), results))


def test_every_query_runs_on_empty_tables(spark, result, empty_folder):
    assert not run_all(spark, result, empty_folder)["rfm_segments"]


def test_every_query_returns_rows_without_nan_or_infinity(spark, result, folder):
    for name, rows in run_all(spark, result, folder).items():
        float_values = (
            value for row in rows for value in row.values() if isinstance(value, float)
        )
        assert rows and all(map(math.isfinite, float_values)), name
