"""Business configuration: home market, study periods, cluster centres and model parameters.

These are defaults only; every analysis takes them as arguments. Timestamps are in the shop's
local time, without a time zone.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, replace
from datetime import date, datetime, time

Centres = Mapping[str, Sequence[float]]
"""Cluster centres per measure. A centre's index is its cluster number."""


def month_start(day: date, month_offset: int = 0) -> date:
    """Return the first day of the month `month_offset` months after the one containing `day`."""
    year, month = divmod(day.year * 12 + day.month - 1 + month_offset, 12)
    return date(year, month + 1, 1)


def midnight(day: date) -> datetime:
    """Return the datetime at the start of `day`."""
    return datetime.combine(day, time.min)


@dataclass(frozen=True)
class Period:
    """A half-open time interval `[start, end)`. A `start` of None means no lower bound."""

    start: datetime | None
    end: datetime

    def __post_init__(self) -> None:
        if self.start is not None and self.start > self.end:
            raise ValueError(
                f"a period cannot start ({self.start}) after its end ({self.end})"
            )


@dataclass(frozen=True)
class Study:
    """An observation window `[start, cutoff)` followed by a target window `[cutoff, end)`."""

    start: datetime
    cutoff: datetime
    end: datetime

    def __post_init__(self) -> None:
        if not self.start <= self.cutoff <= self.end:
            raise ValueError(f"study bounds must be in order: {self}")

    @property
    def observed(self) -> Period:
        return Period(self.start, self.cutoff)

    @property
    def target(self) -> Period:
        return Period(self.cutoff, self.end)

    @property
    def whole(self) -> Period:
        return Period(self.start, self.end)


@dataclass(frozen=True)
class Calendar:
    """Standard periods, anchored at the start of the `as_of` month because it is incomplete."""

    as_of: date

    @property
    def unfinished_month(self) -> int:
        return self.as_of.year * 100 + self.as_of.month

    @property
    def latest_quarter(self) -> Period:
        return Period(*self._months_ago(3, 0))

    @property
    def previous_quarter(self) -> Period:
        return Period(*self._months_ago(6, 3))

    @property
    def latest_half_year(self) -> Period:
        return Period(*self._months_ago(6, 0))

    @property
    def ltv_study(self) -> Study:
        """A three-month observation window, with the latest six months as the target window."""
        return Study(*self._months_ago(9, 6, 0))

    @property
    def next_purchase_study(self) -> Study:
        """A six-month observation window, with the latest three months as the target window."""
        return Study(*self._months_ago(9, 3, 0))

    @property
    def retraining_study(self) -> Study:
        """The latest six months as the observation window, with the next three as the target."""
        return Study(*self._months_ago(6, 0, -3))

    @property
    def ltv_backtest_studies(self) -> tuple[Study, Study]:
        """Training and test studies with consecutive, non-overlapping target windows."""
        return Study(*self._months_ago(12, 9, 3)), Study(*self._months_ago(6, 3, -3))

    def month_starts(self, count: int) -> list[date]:
        """Return the start dates of the latest `count` months, including the incomplete one."""
        return [month_start(self.as_of, offset) for offset in range(1 - count, 1)]

    def _months_ago(self, *offsets: int) -> list[datetime]:
        return [midnight(month_start(self.as_of, -offset)) for offset in offsets]


@dataclass(frozen=True)
class Holdout:
    """The fraction of customers held out for testing and the random seed for the split."""

    share: float
    seed: int

    def __post_init__(self) -> None:
        if not 0 <= self.share <= 1:
            raise ValueError(f"a holdout share lies between 0 and 1, not {self.share}")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for a boosted-tree classifier. `trees` is the number of trees per class."""

    max_depth: int
    learning_rate: float
    trees: int = 100

    def with_trees(self, num_trees: int | None) -> BoostingParams:
        """Return these parameters with the tree count overridden, if one is given."""
        return replace(self, trees=num_trees) if num_trees else self


@dataclass(frozen=True)
class WaitClasses:
    """Thresholds for days to next purchase: class 2 up to `soon`, 1 up to `late`, otherwise 0.

    `never` is the sentinel value for customers with no subsequent purchase.
    """

    soon: int = 20
    late: int = 50
    never: int = 999

    def __post_init__(self) -> None:
        if not self.soon < self.late < self.never:
            raise ValueError(f"wait limits must rise: {self}")


@dataclass(frozen=True)
class Bins:
    """Fixed-width histogram bins, with `below` as an optional exclusive upper bound."""

    width: int
    below: int | None = None


# Prefix for this library's Spark configuration keys.
SETTING_PREFIX = "spark.tillsight."

# The country whose customers are analysed. Must match the ledger value exactly.
HOME_MARKET = "United Kingdom"

# The ledger ends during December 2011, so both studies run from March to November of that year.
CALENDAR = Calendar(date(2011, 12, 1))
FEED_CALENDAR = Calendar(date(2012, 4, 1))
UNFINISHED_MONTH = CALENDAR.unfinished_month

# RFM measures used to score customers, and histogram bins that exclude their long tails.
MEASURES = ("recency", "frequency", "revenue")
CLUSTERS_PER_MEASURE = 4
RFM_BINS = {
    "recency": Bins(10),
    "frequency": Bins(10, 1_000),
    "revenue": Bins(100, 10_000),
}

# Agreed centres for quarterly RFM measures, ordered from the worst cluster (0) to the best (3).
QUARTERLY_CENTRES: Centres = {
    "recency": (76.0, 50.0, 26.0, 6.0),
    "frequency": (5.0, 25.0, 65.0, 400.0),
    "revenue": (100.0, 500.0, 1500.0, 9000.0),
}

# Lifetime-value (LTV) task: holdout, hyperparameters, tiers and chart revenue limits.
LTV_STUDY = CALENDAR.ltv_study
LTV_HOLDOUT = Holdout(share=0.05, seed=56)
LTV_BOOSTING = BoostingParams(max_depth=5, learning_rate=0.1)
LTV_TIERS = 3
LTV_TRIM_QUANTILE = 0.99
LTV_BINS = Bins(100, 10_000)
LTV_CHART_LIMIT = 30_000

# Next-purchase task: holdout, models, classes and the purchase-day threshold for repeat buyers.
NEXT_PURCHASE_STUDY = CALENDAR.next_purchase_study
NEXT_PURCHASE_HOLDOUT = Holdout(share=0.2, seed=44)
NEXT_PURCHASE_BOOSTING = BoostingParams(max_depth=3, learning_rate=0.1)
NEXT_PURCHASE_CANDIDATES = (
    NEXT_PURCHASE_BOOSTING,
    BoostingParams(max_depth=6, learning_rate=0.3),
)
WAIT_CLASSES = WaitClasses()
REPEAT_PURCHASE_DAYS = 4
