"""Jobs that publish derived tables for downstream use: slices, snapshots and cluster centres."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from tillsight.config import Centres, Study
from tillsight.plans import kpis, ledger, segments
from tillsight.plans.customers import rfm_snapshots, rfm_values
from tillsight.sources.store import Store, overwrite_table


def publish_study_slices(
    lines: DataFrame, studies: Mapping[str, Study], output_folder: str
) -> DataFrame:
    """Write `slices`, partitioned by study so that filtering on one slice prunes the others."""
    return overwrite_table(
        ledger.study_slices(lines, studies), output_folder, "slices", list(studies)
    )


def publish_purchase_history(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write `purchase_history`, sorted by customer and time when read in file name order."""
    return overwrite_table(
        ledger.purchase_history(lines), output_folder, "purchase_history"
    )


def publish_customer_sketches(lines: DataFrame, output_folder: str) -> DataFrame:
    """Write `customer_sketches` for counting customers over any month range without a rescan."""
    return overwrite_table(
        kpis.customer_sketches(lines), output_folder, "customer_sketches"
    )


def publish_snapshots(
    lines: DataFrame, dates: Sequence[date], output_folder: str
) -> DataFrame:
    """Write or overwrite the `snapshots` partitions for `dates`, leaving the others untouched."""
    store = Store(lines.sparkSession, output_folder)
    with store.commit() as commit:
        commit.replace_partitions(
            "snapshots", rfm_snapshots(lines, dates), "as_of", dates
        )
    return store.read("snapshots")


def publish_reproducible_centres(lines: DataFrame, output_folder: str) -> DataFrame:
    """Fit and save `centres`; `load_centres` reads them back for scoring."""
    return overwrite_table(
        segments.fit_reproducible_centres(rfm_values(lines)), output_folder, "centres"
    )


def refresh_centres(
    lines: DataFrame, saved_centres: Centres, output_folder: str
) -> DataFrame:
    """Refit centres on new lines, save them as `centres`, and return old and new side by side.

    The comparison is also appended to `centre_history` to preserve all previous centres.
    """
    drift = segments.refit_centres(rfm_values(lines), saved_centres)
    with Store(lines.sparkSession, output_folder).commit() as commit:
        drift = commit.append(
            "centre_history", drift.withColumn("refresh", lit(commit.version))
        )
        new_centres = drift.select(
            "measure", "cluster", col("new_centre").alias("centre")
        )
        commit.replace("centres", new_centres)
    return drift.drop("refresh")


def load_centres(store: Store) -> Centres:
    """Load the `centres` saved in a store by any job, in scoring order."""
    return segments.centres_from_table(store.read("centres"))
