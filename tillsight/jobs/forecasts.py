"""Jobs that forecast from a cutoff and evaluate the results against actuals."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame

from tillsight.config import HOME_MARKET, LTV_BOOSTING, BoostingParams, Study
from tillsight.operators import metrics
from tillsight.operators.filters import customer_lines
from tillsight.plans import lifetime_value
from tillsight.plans.forecast import forecast_errors, value_forecast
from tillsight.sources.store import Store


def run_value_forecast(
    lines: DataFrame, cutoff: datetime, output_folder: str, country: str = HOME_MARKET
) -> Store:
    """Write or overwrite the per-customer `forecasts` from `cutoff` and their `forecast_errors`.

    The cutoff may be today, in which case the errors cover only the revenue received so far.
    """
    forecasts = value_forecast(customer_lines(lines, country), cutoff)
    store = Store(lines.sparkSession, output_folder)
    with store.commit(cutoff=cutoff.isoformat()) as commit:
        commit.replace(
            "forecast_errors", forecast_errors(commit.replace("forecasts", forecasts))
        )
    return store


def run_ltv_backtest(
    lines: DataFrame,
    train: Study,
    test: Study,
    output_folder: str,
    country: str = HOME_MARKET,
    boosting: BoostingParams = LTV_BOOSTING,
) -> Store:
    """Write an LTV tier backtest's `predictions`, plus `confusion` and `accuracy` per role."""
    predictions = lifetime_value.backtest(
        customer_lines(lines, country), train, test, boosting
    )
    store = Store(lines.sparkSession, output_folder)
    with store.commit() as commit:
        stored_predictions = commit.replace("predictions", predictions)
        confusion = metrics.confusion_counts(
            stored_predictions, "ltv_cluster", ["role"]
        )
        accuracy = metrics.accuracy(confusion, ["role"])
        commit.replace_all({"confusion": confusion, "accuracy": accuracy})
    return store
