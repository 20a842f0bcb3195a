"""Input tables, settings and output folders for the built-in queries.

Settings are read from the Spark session, and all are optional:

* `spark.tillsight.country`: the home market.
* `spark.tillsight.asOf`: a date in the ledger's incomplete month. Periods count back from there.
* `spark.tillsight.feedAsOf`: the equivalent date for periods that cover the point-of-sale feed.
* `spark.tillsight.centres`: an output folder with saved centres to score against.
* `spark.tillsight.trees`: the number of trees per class for every trained model.
* `spark.tillsight.output`: where to persist tables and models so that later queries reuse
  them. If unset, every query starts from scratch in a new folder under `spark.checkpoint.dir`.
"""

from __future__ import annotations

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession

from tillsight import config
from tillsight.config import Calendar, Centres, Period
from tillsight.incremental.feed import deduplicate_lines
from tillsight.jobs.extracts import load_centres
from tillsight.operators import filters
from tillsight.plans import lifetime_value, next_purchase
from tillsight.session import get_configured_trees, get_setting, new_work_folder
from tillsight.sources import tables
from tillsight.sources.exports import DeliveredExports, Exports
from tillsight.sources.store import Store


class Workspace:
    """Access to a folder of input tables (see `sources.tables`) using the session's settings."""

    def __init__(self, spark: SparkSession, data_folder: str) -> None:
        self.spark = spark
        self.data_folder = data_folder
        self.country = self._setting("country") or config.HOME_MARKET
        self.calendar = self._calendar("asOf") or config.CALENDAR
        self.feed_calendar = self._calendar("feedAsOf") or config.FEED_CALENDAR
        self.trees = get_configured_trees(spark)
        ltv_study = self.calendar.ltv_study
        next_purchase_study = self.calendar.next_purchase_study
        self.ltv_task = lifetime_value.TASK.adjusted(
            self.country, ltv_study, self.trees
        )
        self.wait_task = next_purchase.TASK.adjusted(
            self.country, next_purchase_study, self.trees
        )

    def ledger(self) -> DataFrame:
        """Read the invoice lines for all markets."""
        return tables.read_ledger(self.spark, self.data_folder)

    def market_lines(self) -> DataFrame:
        """Return the home-market ledger lines, including anonymous ones."""
        return filters.filter_by_country(self.ledger(), self.country)

    def customer_lines(self, period: Period | None = None) -> DataFrame:
        """Return home-market lines that have a customer ID, optionally filtered to `period`."""
        lines = filters.customer_lines(self.ledger(), self.country)
        return filters.filter_by_period(lines, period) if period else lines

    def feed(self) -> DataFrame:
        """Read the recorded point-of-sale feed, including redelivered lines."""
        return tables.read_feed(self.spark, self.data_folder)

    def all_lines(self) -> DataFrame:
        """Return the union of the ledger and the deduplicated feed for all markets."""
        columns = tables.SALE_COLUMNS
        feed_lines = deduplicate_lines(
            self.feed().select("line_id", *columns), compared=columns
        )
        return self.ledger().select(*columns).unionByName(feed_lines.drop("line_id"))

    def exports(self) -> Exports:
        """Return the delivered CSV exports."""
        return DeliveredExports(tables.read_deliveries(self.spark, self.data_folder))

    def windows(self, task_name: str) -> DataFrame:
        """Read the study windows for the `ltv` or `next_purchase` task."""
        return tables.read_windows(self.spark, self.data_folder, task_name)

    def centres(self) -> Centres:
        """Return the saved centres for quarterly scoring, or the defaults if none are configured."""
        folder = self._setting("centres")
        return (
            load_centres(Store(self.spark, folder))
            if folder
            else config.QUARTERLY_CENTRES
        )

    def output(self, name: str) -> str:
        """Return the output folder for the named job."""
        return f"{self._output_root}/{name}"

    @property
    def ltv_model(self) -> str:
        """The folder of the LTV tier model."""
        return self.output("ltv_model")

    @property
    def wait_model(self) -> str:
        """The folder of the next-purchase model."""
        return self.output("next_purchase_model")

    @cached_property
    def _output_root(self) -> str:
        return self._setting("output") or new_work_folder(self.spark, "query")

    def _calendar(self, name: str) -> Calendar | None:
        as_of = self._setting(name)
        return Calendar(date.fromisoformat(as_of)) if as_of else None

    def _setting(self, name: str) -> str | None:
        return get_setting(self.spark, name)
