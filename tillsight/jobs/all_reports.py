"""Run the load and all four analyses as one resumable pipeline that reads the exports only once.

Each stage has its own store under the output folder. Its tables are committed together with
metadata identifying their inputs, which serves as the stage's completion marker. A restart
therefore skips completed stages, reruns an interrupted stage, and reruns any stage affected by a
new export or a changed setting.
"""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, zeroifnull

from tillsight.config import (
    CALENDAR,
    HOME_MARKET,
    LTV_BOOSTING,
    NEXT_PURCHASE_BOOSTING,
    Calendar,
)
from tillsight.functions.dates import UNDATED_MONTH
from tillsight.functions.money import line_revenue, net_sum
from tillsight.jobs import reports
from tillsight.jobs.load import accepted_lines, write_records
from tillsight.sources.exports import Exports, open_exports
from tillsight.sources.store import Store

log = logging.getLogger(__name__)

LOAD_STAGE = "invoice_csv_load"
KPI_STAGE = "monthly_kpi_job"
SEGMENTATION_STAGE = "rfm_segmentation_job"
LTV = "ltv_prediction_job"
NEXT_PURCHASE_STAGE = "next_purchase_prediction_job"


def run_all_reports(
    spark: SparkSession,
    source: str | Exports,
    output_folder: str,
    country: str = HOME_MARKET,
    calendar: Calendar = CALENDAR,
    trees: int | None = None,
) -> DataFrame:
    """Run all incomplete stages and return the `stage_summary`."""
    results = {}

    def run_stage(
        name: str, fingerprint: str, write_fn: Callable[..., object], *args
    ) -> Store:
        store = Store(spark, f"{output_folder}/{name}")
        if store.notes.get("finished_for") == fingerprint:
            log.info("stage %s is already finished", name)
            return store
        log.info("running stage %s", name)
        with store.commit(finished_for=fingerprint) as commit:
            results[name] = write_fn(commit, *args)
        return store

    exports = open_exports(spark, source)
    source_fingerprint = exports.fingerprint()
    lines = accepted_lines(
        run_stage(LOAD_STAGE, source_fingerprint, write_records, exports).read(
            "records"
        )
    )
    ltv_settings = calendar.ltv_study, LTV_BOOSTING.with_trees(trees)
    next_purchase_settings = (
        calendar.next_purchase_study,
        NEXT_PURCHASE_BOOSTING.with_trees(trees),
    )
    analyses = {
        KPI_STAGE: (reports.write_monthly_kpis, calendar.unfinished_month),
        SEGMENTATION_STAGE: (reports.write_segmentation,),
        LTV: (reports.write_ltv_prediction, *ltv_settings),
        NEXT_PURCHASE_STAGE: (
            reports.write_next_purchase_prediction,
            *next_purchase_settings,
        ),
    }
    for name, (write_fn, *settings) in analyses.items():
        run_stage(
            name,
            f"{source_fingerprint} {country!r} {settings}",
            write_fn,
            lines,
            country,
            *settings,
        )
    return stage_summary(spark, output_folder, results.get(KPI_STAGE))


def stage_summary(
    spark: SparkSession, output_folder: str, monthly_totals: DataFrame | None = None
) -> DataFrame:
    """Return control totals (`row_count` and `revenue_total`) for each `stage`'s main table.

    If `write_monthly_kpis` has just computed `monthly_totals` for the stored load, pass them in
    so that only the undated lines are rescanned.
    """

    def read_table(stage: str, name: str) -> DataFrame:
        return Store(spark, f"{output_folder}/{stage}").read(name)

    load_totals = _load_stage_totals(
        accepted_lines(read_table(LOAD_STAGE, "records")), monthly_totals
    )
    tables = {
        KPI_STAGE: read_table(KPI_STAGE, "monthly_kpis"),
        SEGMENTATION_STAGE: read_table(SEGMENTATION_STAGE, "customers"),
        LTV: read_table(LTV, "predictions"),
        NEXT_PURCHASE_STAGE: read_table(NEXT_PURCHASE_STAGE, "predictions"),
    }
    agg_exprs = count("*").alias("row_count"), net_sum("revenue").alias("revenue_total")
    stage_totals = (
        df.agg(lit(stage).alias("stage"), *agg_exprs) for stage, df in tables.items()
    )
    return reduce(DataFrame.unionByName, stage_totals, load_totals)


def _load_stage_totals(lines: DataFrame, monthly_totals: DataFrame | None) -> DataFrame:
    metric_cols = lit(1).alias("lines"), line_revenue().alias("revenue")
    if monthly_totals is None:
        subtotals = lines.select(*metric_cols)
    else:
        subtotals = monthly_totals.unionByName(
            lines.filter(col("year_month") == UNDATED_MONTH).select(*metric_cols)
        )
    return subtotals.agg(
        lit(LOAD_STAGE).alias("stage"),
        zeroifnull(F.sum("lines")).alias("row_count"),
        net_sum("revenue").alias("revenue_total"),
    )
