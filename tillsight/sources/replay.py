"""Replay a stored table in batches or as a stream, for backfills and test runs."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from tillsight.functions.dates import time_bucket_index
from tillsight.session import new_work_folder
from tillsight.sources import files

REPLAY_BATCHES = 3
FILES_PER_BATCH = 1_000
UNLIMITED_FILES = 2**31 - 1
INPUT_BYTES_PER_STATE_PARTITION = 16 * 2**20


def read_inbox_stream(
    spark: SparkSession,
    inbox_path: str,
    schema: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Stream the Parquet files that arrive in a folder or its subfolders, oldest first.

    `maxFileAge` is raised because by default Spark skips files a week older than the newest seen.
    """
    return (
        spark.readStream.schema(schema)
        .options(
            recursiveFileLookup=True,
            maxFilesPerTrigger=files_per_batch,
            maxFileAge="36500d",
        )
        .parquet(inbox_path)
    )


def split_by_position(
    df: DataFrame, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a Parquet scan into batches by row index within the file, which is arrival order."""
    row_index = col("_metadata.row_index")
    num_rows = (df.select(row_index.alias("row")).agg(F.max("row")).first()[0] or 0) + 1
    batch_size = math.ceil(num_rows / num_batches)
    return [
        df.filter(row_index.between(i, i + batch_size - 1))
        for i in range(0, num_rows, batch_size)
    ]


def split_by_time(
    df: DataFrame, ts_column: str, num_batches: int = REPLAY_BATCHES
) -> list[DataFrame]:
    """Split a table into equal time intervals on `ts_column`, regardless of storage order."""
    min_ts, max_ts = df.agg(F.min(ts_column), F.max(ts_column)).first()
    steps = range(1, num_batches) if min_ts else ()
    bucket = time_bucket_index(
        [min_ts + (max_ts - min_ts) * step / num_batches for step in steps], ts_column
    )
    return [df.filter(bucket == index) for index in range(len(steps) + 1)]


def read_as_stream(
    spark: SparkSession, path: str, schema: str, num_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Stream a Parquet table in about `num_batches` micro-batches, or more if it is large.

    The table is read in place. Spark never splits a file across micro-batches, so a table with
    too few files is first rewritten as more files in a work folder.
    """
    reader = spark.read.schema(schema).option("recursiveFileLookup", True)
    source_df = reader.parquet(path)
    if len(source_df.inputFiles()) < num_batches:
        path = new_work_folder(spark, "inbox")
        for index, batch in enumerate(split_by_position(source_df, num_batches)):
            batch.write.parquet(f"{path}/batch-{index:04d}")
        source_df = reader.parquet(path)
    files_per_batch = math.ceil(len(source_df.inputFiles()) / num_batches)
    return read_inbox_stream(spark, path, schema, min(files_per_batch, FILES_PER_BATCH))


def replay_settings(spark: SparkSession, path: str) -> dict[str, str]:
    """Return session settings that cap a replay's shuffle partitions based on the table's size.

    Spark cannot coalesce small partitions in a stream as it does in a batch query, and every
    partition adds state store overhead to every micro-batch.
    """
    conf_key = "spark.sql.shuffle.partitions"
    parallelism = spark.sparkContext.defaultParallelism
    partitions_per_core = 1 + files.total_bytes(spark, path) // (
        parallelism * INPUT_BYTES_PER_STATE_PARTITION
    )
    return {
        conf_key: str(
            min(parallelism * partitions_per_core, int(spark.conf.get(conf_key)))
        )
    }
