"""Readers and explicit schemas for the four input tables in a data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Table paths relative to the data folder. Each is a Parquet file or a folder of them.
LEDGER = "invoice_lines.parquet"
FEED = "invoice_feed.parquet"
DELIVERIES = "invoice_files.parquet"
WINDOWS = "study_windows.parquet"

LINE_SCHEMA = (
    "invoice_no bigint, stock_code string, description string, quantity bigint, "
    "invoice_ts timestamp_ntz, unit_price decimal(18,4), customer_id bigint, country string"
)
LINE_COLUMNS = tuple(column.split()[0] for column in LINE_SCHEMA.split(", "))
FEED_SCHEMA = f"line_id bigint, sent_at timestamp_ntz, {LINE_SCHEMA}"
DELIVERY_SCHEMA = (
    "file_id bigint, file_name string, delivered_at timestamp_ntz, content binary"
)
WINDOW_SCHEMA = (
    "window_id bigint, task_name string, "
    "start_ts timestamp_ntz, cutoff_ts timestamp_ntz, end_ts timestamp_ntz"
)

# Columns used by single-market and cross-market analyses, respectively.
PURCHASE_COLUMNS = ("quantity", "invoice_ts", "unit_price", "customer_id")
SALE_COLUMNS = (*PURCHASE_COLUMNS, "country")


def read_ledger(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read invoice lines. There is no key, all columns are nullable, and duplicates are valid."""
    return spark.read.schema(LINE_SCHEMA).parquet(f"{data_folder}/{LEDGER}")


def read_feed(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read the at-least-once point-of-sale feed. Rows with the same `line_id` are duplicates."""
    return spark.read.schema(FEED_SCHEMA).parquet(f"{data_folder}/{FEED}")


def read_deliveries(spark: SparkSession, data_folder: str) -> DataFrame:
    """Read delivered CSV exports, one row per file with its binary content."""
    return spark.read.schema(DELIVERY_SCHEMA).parquet(f"{data_folder}/{DELIVERIES}")


def read_windows(spark: SparkSession, data_folder: str, task_name: str) -> DataFrame:
    """Read the analyst-defined study windows for one task, `ltv` or `next_purchase`."""
    windows = spark.read.schema(WINDOW_SCHEMA).parquet(f"{data_folder}/{WINDOWS}")
    return windows.filter(windows.task_name == task_name).drop("task_name")
