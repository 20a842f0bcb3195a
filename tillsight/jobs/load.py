"""Load and audit CSV exports, and replay rejected records.

The load parses each record once and stores it in the `records` table, which is partitioned by
`outcome` and then by month: `outcome=accepted` is the typed line table, and
`outcome=quarantined` holds the rejected records with their file, raw text and rejection reason.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count_if, lit, when

from tillsight.functions.csv_fields import extract_raw_month
from tillsight.functions.dates import UNDATED_MONTH, partition_month
from tillsight.session import checkpoint, create_small_dataframe
from tillsight.sources.exports import (
    ENCODING,
    HEADER,
    REJECT_REASONS,
    Exports,
    open_exports,
    parse_records,
)
from tillsight.sources.store import Commit, Store
from tillsight.sources.tables import LINE_COLUMNS

ACCEPTED, QUARANTINED = "accepted", "quarantined"
RECORD_PARTITIONS = ("outcome", "year_month")

# Fallback timestamp formats that the load rejects but a replay accepts, tried in this order.
REPLAY_TIME_FORMATS = ("M/d/yyyy H:mm:ss", "M/d/yyyy", "yyyy-MM-dd", "d/M/yyyy H:mm")


def load_exports(
    spark: SparkSession, source: str | Exports, output_folder: str
) -> Store:
    """Load the current version of every export in `source`, replacing any earlier load."""
    store = Store(spark, output_folder)
    with store.commit() as commit:
        write_records(commit, open_exports(spark, source))
    return store


def write_records(commit: Commit, exports: Exports) -> DataFrame:
    """Write the `records` table and return its accepted lines."""
    commit.drop("records")
    commit.drop("recovered")
    records = build_records_table(exports.text())
    return accepted_lines(commit.append("records", records, RECORD_PARTITIONS))


def build_records_table(raw_text: DataFrame) -> DataFrame:
    """Parse `Exports.text` into rows of the `records` table.

    Records are rebalanced by month before parsing. This single shuffle spreads the parsing evenly
    regardless of file size, and limits the number of output partitions each task writes to.
    """
    records = raw_text.filter("is_record").withColumn(
        "month", extract_raw_month(col("text"))
    )
    return _with_partition_columns(
        parse_records(records.hint("rebalance", "month").drop("month"))
    )


def replay_rejects(
    spark: SparkSession,
    source: str | Exports,
    output_folder: str,
    time_formats: Sequence[str] = REPLAY_TIME_FORMATS,
    encoding: str = ENCODING,
) -> DataFrame:
    """Move quarantined records that parse with fallback `time_formats` to their month partitions.

    The exports are read only if they were never loaded; `encoding` applies when `source` is a
    folder. Records move from quarantine to both the accepted lines and the `recovered` table in
    one commit, so an interrupted or repeated replay never loses or duplicates records.

    Returns every `record` that the load rejected, with its `outcome` and any recovered fields.
    """
    store = Store(spark, output_folder)
    if "records" not in store:
        store = load_exports(
            spark, open_exports(spark, source, encoding), output_folder
        )
    records = store.read("records")
    rejects = records.filter(col("outcome") == QUARANTINED).drop(
        *LINE_COLUMNS, "reason"
    )
    reparsed = checkpoint(parse_records(rejects, time_formats))
    recovered = reparsed.filter(col("reason").isNull())
    with store.commit() as commit:
        commit.remove(
            "records", create_small_dataframe(spark, [(QUARANTINED,)], "outcome string")
        )
        repartitioned = (
            _with_partition_columns(reparsed)
            .select(records.columns)
            .hint("rebalance", *RECORD_PARTITIONS)
        )
        commit.append("records", repartitioned, RECORD_PARTITIONS)
        commit.append("recovered", recovered.select("file_id", "text", *LINE_COLUMNS))

    outcomes = store.read("recovered").withColumn("reason", lit("recovered"))
    outcomes = outcomes.unionByName(
        quarantined_records(store.read("records")), allowMissingColumns=True
    )
    outcomes = outcomes.withColumnsRenamed({"text": "record", "reason": "outcome"})
    return outcomes.select("file_id", "record", "outcome", *LINE_COLUMNS)


def _with_partition_columns(parsed: DataFrame) -> DataFrame:
    is_accepted = col("reason").isNull()
    return parsed.withColumns(
        {
            "text": when(~is_accepted, col("text")),
            "outcome": when(is_accepted, ACCEPTED).otherwise(QUARANTINED),
            "year_month": when(is_accepted, partition_month()).otherwise(UNDATED_MONTH),
        }
    )


def accepted_lines(records: DataFrame) -> DataFrame:
    """Return the accepted invoice lines, with `file_id` and `year_month` (0 if undated)."""
    lines = records.filter(col("outcome") == ACCEPTED)
    return lines.select("file_id", *LINE_COLUMNS, "year_month")


def quarantined_records(records: DataFrame) -> DataFrame:
    """Return the quarantined records with their source file, raw text and rejection reason."""
    rejects = records.filter(col("outcome") == QUARANTINED)
    return rejects.select("file_id", "file_name", "text", "reason")


def audit_exports(
    spark: SparkSession, source: str | Exports, output_folder: str
) -> Store:
    """Audit every record of every export, including superseded and empty files.

    Writes `audit`, with each file's record counts by outcome, and `wrong_headers`, with the
    non-empty files whose first line is not the expected header.
    """
    exports = open_exports(spark, source)
    text = col("text")
    reason = col("reason")
    is_record = col("is_record")
    # An invalid header forms its own group, so a single scan produces both tables.
    invalid_header = when(col("is_header") & (text != HEADER), text).alias("header")
    counts = checkpoint(
        parse_records(exports.text(include_superseded=True))
        .groupBy("file_id", invalid_header)
        .agg(
            count_if(is_record).alias("records"),
            *(
                count_if(is_record & (reason == name)).alias(name)
                for name in REJECT_REASONS
            ),
            count_if(is_record & reason.isNull()).alias("accepted"),
        )
    )
    record_counts = counts.filter(col("header").isNull()).drop("header")
    headers = counts.select("file_id", "header").dropna()

    store = Store(spark, output_folder)
    with store.commit() as commit:
        audit = commit.replace(
            "audit", exports.files().join(record_counts, "file_id", "left").fillna(0)
        )
        has_content = (col("header") != "") | (col("records") > 0)
        invalid_files = audit.join(headers, "file_id").filter(has_content)
        commit.replace(
            "wrong_headers", invalid_files.select("file_id", "file_name", "header")
        )
    return store
