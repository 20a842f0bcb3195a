"""CLI command handlers. Each handler's docstring is also used as its help text."""

from __future__ import annotations

from argparse import Namespace

from pyspark.sql import DataFrame, SparkSession

from tillsight.config import (
    QUARTERLY_CENTRES,
    SETTING_PREFIX,
    Calendar,
    Centres,
    Period,
    Study,
)
from tillsight.incremental import customers, ledger, monthly_kpis, segment_history
from tillsight.jobs import (
    all_reports,
    extracts,
    forecasts,
    load,
    models,
    reports,
    retraining,
)
from tillsight.operators.filters import customer_lines
from tillsight.plans import lifetime_value, next_purchase
from tillsight.plans.prediction import Task
from tillsight.queries import catalogue
from tillsight.session import get_configured_trees, overridden
from tillsight.sources.exports import read_csv_lines
from tillsight.sources.replay import read_inbox_stream
from tillsight.sources.store import Store, overwrite_table
from tillsight.sources.tables import DELIVERY_SCHEMA, FEED_SCHEMA, LINE_SCHEMA
from tillsight.streaming import customers as customer_streams
from tillsight.streaming import intake, revenue
from tillsight.streaming import next_purchase as next_purchase_streams

# Maps each stream name to its job builder and the arguments it takes after the stream and store.
STREAMS = {
    "csv-intake": (intake.csv_intake_job, ()),
    "monthly-kpis": (revenue.monthly_kpis_job, ("country",)),
    "daily-revenue": (revenue.daily_revenue_job, ()),
    "segment-revenue": (
        revenue.segment_revenue_job,
        ("lines", "country", "quarter", "centres"),
    ),
    "customer-rfm": (customer_streams.customer_rfm_job, ("country",)),
    "cadence": (customer_streams.purchase_cadence_job, ("country",)),
    "lapse-alerts": (customer_streams.lapse_alerts_job, ("country",)),
    "adaptive-segments": (
        customer_streams.adaptive_segments_job,
        ("country", "centres"),
    ),
    "outcomes": (next_purchase_streams.outcomes_job, ("lines", "country")),
    "scoring": (
        next_purchase_streams.scoring_job,
        ("lines", "model", "country", "period", "task"),
    ),
}


def load_exports(spark: SparkSession, options: Namespace) -> None:
    """Load CSV exports into a typed table and quarantine malformed records."""
    load.load_exports(spark, options.exports, options.output)


def audit_exports(spark: SparkSession, options: Namespace) -> None:
    """Audit every record and header in CSV exports."""
    load.audit_exports(spark, options.exports, options.output)


def replay_rejects(spark: SparkSession, options: Namespace) -> None:
    """Reprocess quarantined records using additional timestamp formats."""
    settings = options.time_formats, options.encoding
    outcomes = load.replay_rejects(spark, options.exports, options.output, *settings)
    outcomes.groupBy("outcome").count().orderBy("outcome").show()


def run_kpis(spark: SparkSession, options: Namespace) -> None:
    """Compute monthly KPIs from CSV exports."""
    month = Calendar(options.as_of).unfinished_month
    reports.run_monthly_kpis(
        spark, options.exports, options.output, options.country, month
    )


def run_segmentation(spark: SparkSession, options: Namespace) -> None:
    """Score customers from CSV exports and write the segmentation reports."""
    reports.run_segmentation(spark, options.exports, options.output, options.country)


def run_ltv(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate a lifetime-value (LTV) tier model from CSV exports."""
    task = _resolve_task(spark, "ltv", options)
    reports.run_ltv_prediction(
        spark,
        options.exports,
        options.output,
        options.country,
        task.study,
        task.boosting,
    )


def run_next_purchase(spark: SparkSession, options: Namespace) -> None:
    """Train and evaluate a time-to-next-purchase model from CSV exports."""
    task = _resolve_task(spark, "next-purchase", options)
    reports.run_next_purchase_prediction(
        spark,
        options.exports,
        options.output,
        options.country,
        task.study,
        task.boosting,
    )


def run_all(spark: SparkSession, options: Namespace) -> None:
    """Run the load and all four analyses, resuming any interrupted run."""
    settings = (
        options.country,
        Calendar(options.as_of),
        _resolve_num_trees(spark, options),
    )
    summary = all_reports.run_all_reports(
        spark, options.exports, options.output, *settings
    )
    summary.show(truncate=False)


def report(spark: SparkSession, options: Namespace) -> None:
    """Run one of the four analyses directly on invoice lines, skipping the load step."""
    if options.analysis == "kpis":
        write = reports.write_monthly_kpis
        settings = [Calendar(options.as_of).unfinished_month]
    elif options.analysis == "segments":
        write, settings = reports.write_segmentation, []
    else:
        task = _resolve_task(spark, options.analysis, options)
        is_ltv = options.analysis == "ltv"
        write = (
            reports.write_ltv_prediction
            if is_ltv
            else reports.write_next_purchase_prediction
        )
        settings = [task.study, task.boosting]
    with Store(spark, options.output).commit() as commit:
        write(commit, _read_lines(spark, options), options.country, *settings)


def train(spark: SparkSession, options: Namespace) -> None:
    """Train and save a model, then print its classification report."""
    task = _resolve_task(spark, options.task, options)
    store = models.train_model(
        _read_customer_lines(spark, options), task, options.model
    )
    store.read("classification_report").orderBy("label").show()


def score(spark: SparkSession, options: Namespace) -> None:
    """Score current customers with a saved model, training one first if none exists."""
    calendar = Calendar(options.as_of)
    default_period = (
        calendar.latest_quarter if options.task == "ltv" else calendar.latest_half_year
    )
    period = Period(*options.period) if options.period else default_period
    lines = _read_customer_lines(spark, options)
    task = _resolve_task(spark, options.task, options)
    models.score_customers(lines, task, options.model, period, options.output)


def retrain(spark: SparkSession, options: Namespace) -> None:
    """Retrain the next-purchase model on newer sales, and promote it if it does better."""
    calendar = Calendar(options.as_of)
    lines = _read_lines(spark, options)
    study = Study(*options.study) if options.study else calendar.retraining_study
    task = next_purchase.TASK.adjusted(
        options.country, study, _resolve_num_trees(spark, options)
    )
    baseline = lines, task.adjusted(options.country, calendar.next_purchase_study)
    current_version = retraining.promoted_version(spark, options.model)
    retraining.retrain(lines, task, options.model, baseline, current_version)
    retraining.read_promotion_decisions(spark, options.model).orderBy("version").show(
        truncate=False
    )
    promoted_version = retraining.promoted_version(spark, options.model)
    print("promoted:", retraining.version_folder(options.model, promoted_version))


def backtest(spark: SparkSession, options: Namespace) -> None:
    """Train the LTV tier model on an earlier period and evaluate it on a later one."""
    defaults = Calendar(options.as_of).ltv_backtest_studies
    overrides = options.study, options.test_study
    studies = [
        Study(*bounds) if bounds else study
        for bounds, study in zip(overrides, defaults)
    ]
    settings = (
        options.output,
        options.country,
        _resolve_task(spark, "ltv", options).boosting,
    )
    store = forecasts.run_ltv_backtest(_read_lines(spark, options), *studies, *settings)
    store.read("accuracy").show()


def forecast(spark: SparkSession, options: Namespace) -> None:
    """Forecast each customer's revenue for the six months following a cutoff."""
    lines = _read_lines(spark, options)
    forecasts.run_value_forecast(lines, options.cutoff, options.output, options.country)


def write_snapshots(spark: SparkSession, options: Namespace) -> None:
    """Write or overwrite snapshots of all customers' measures."""
    extracts.publish_snapshots(
        _read_customer_lines(spark, options), options.dates, options.output
    )


def merge_history(spark: SparkSession, options: Namespace) -> None:
    """Score customers on the given dates and merge the results into the segment history."""
    store = Store(spark, options.output)
    lines = _read_lines(spark, options)
    centres = _resolve_centres(spark, options)
    segment_history.merge(store, lines, options.dates, centres, country=options.country)


def merge_feed(spark: SparkSession, options: Namespace) -> None:
    """Merge feed batches into a stored table, initialising it from invoice lines if needed."""
    target, *settings = {
        "ledger": (ledger,),
        "customers": (customers, options.country),
        "monthly-kpis": (monthly_kpis, options.country),
    }[options.target]
    store = Store(spark, options.output)
    target.initialise(store, _read_lines(spark, options), *settings)
    for batch_path in options.batches:
        target.merge(store, spark.read.schema(FEED_SCHEMA).parquet(batch_path))


def run_stream(spark: SparkSession, options: Namespace) -> None:
    """Run a streaming job that updates stored tables as files arrive in an inbox."""
    build_job, input_names = STREAMS[options.stream]
    inputs = {
        "lines": options.lines and _read_lines(spark, options),
        "model": options.model,
        "country": options.country,
        "centres": _resolve_centres(spark, options),
        "quarter": Calendar(options.as_of).latest_quarter,
        "period": Calendar(options.feed_as_of).latest_half_year,
        "task": _resolve_task(spark, "next-purchase", options),
    }
    schema = DELIVERY_SCHEMA if build_job is intake.csv_intake_job else FEED_SCHEMA
    stream = read_inbox_stream(spark, options.inbox, schema, options.files_per_batch)
    job = build_job(
        stream, Store(spark, options.output), *(inputs[name] for name in input_names)
    )
    if options.every:
        job.start(processingTime=options.every).awaitTermination()
    else:
        job.catch_up()


def run_query(spark: SparkSession, options: Namespace) -> None:
    """Run a predefined query on a directory of input tables."""
    config = {
        "country": options.country,
        "asOf": options.as_of.isoformat(),
        "feedAsOf": options.feed_as_of.isoformat(),
        "centres": options.centres,
        "trees": options.trees,
        "output": options.output and f"{options.output}/jobs",
    }
    with overridden(
        spark, {SETTING_PREFIX + key: value for key, value in config.items() if value}
    ):
        result = catalogue()[options.query](spark, options.data)
    if options.output:
        overwrite_table(result, options.output, options.query)
    else:
        result.show(truncate=40)


def show(spark: SparkSession, options: Namespace) -> None:
    """List the table paths in an output directory, or print the first rows of one table."""
    store = _open_existing_store(spark, options.output)
    if options.table:
        store.read(options.table).show(truncate=40)
    else:
        for name in sorted(store.tables):
            print(name, *store.paths(name), sep="\n  ")


def tidy(spark: SparkSession, options: Namespace) -> None:
    """Compact the tables in an output directory and list unused paths."""
    store = _open_existing_store(spark, options.output)
    with store.commit() as commit:
        for name in store.tables:
            commit.compact(name)
    print(*store.unused_paths(), sep="\n")


def _open_existing_store(spark: SparkSession, path: str) -> Store:
    store = Store(spark, path)
    if not store.tables:
        raise SystemExit(f"{path} is not the output folder of a finished job")
    return store


def _resolve_task(spark: SparkSession, name: str, options: Namespace) -> Task:
    calendar = Calendar(options.as_of)
    if name == "ltv":
        task = lifetime_value.TASK
        default_study = calendar.ltv_study
    else:
        task = next_purchase.TASK
        default_study = calendar.next_purchase_study
    study = Study(*options.study) if options.study else default_study
    return task.adjusted(options.country, study, _resolve_num_trees(spark, options))


def _resolve_num_trees(spark: SparkSession, options: Namespace) -> int | None:
    return options.trees or get_configured_trees(spark)


def _resolve_centres(spark: SparkSession, options: Namespace) -> Centres:
    if options.centres:
        return extracts.load_centres(_open_existing_store(spark, options.centres))
    return QUARTERLY_CENTRES


def _read_customer_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    return customer_lines(_read_lines(spark, options), options.country)


def _read_lines(spark: SparkSession, options: Namespace) -> DataFrame:
    path = options.lines
    if path.lower().endswith(".csv"):
        return read_csv_lines(spark, path, options.encoding, options.time_format)
    store = Store(spark, path)
    if "ledger" in store:
        return ledger.read(store)
    if "records" in store:
        return load.accepted_lines(store.read("records"))
    return spark.read.schema(LINE_SCHEMA).parquet(path)
