"""Predefined queries: each takes `(spark, data_folder)` and returns a DataFrame.

Queries run against the tables defined in `sources.tables`. The market, periods and output folder
are configured through the session settings listed in `workspace`.

Where a result under the default settings can be expressed in plain SQL, a `<QUERY>_SQL` constant
next to the query holds the DuckDB equivalent, and the tests compare the two.
"""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from tillsight.queries import (
    customers,
    exports,
    kpis,
    ledger,
    lifetime_value,
    merges,
    next_purchase,
    segments,
    streams,
)

_MODULES = (
    exports,
    ledger,
    kpis,
    customers,
    segments,
    lifetime_value,
    next_purchase,
    merges,
    streams,
)


def catalogue() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all public query functions, keyed by name."""
    return {
        name: query
        for module in _MODULES
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }
