"""Spark session helpers for configuration, shared storage, checkpoints and concurrent actions."""

from __future__ import annotations

import os
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from pathlib import Path
from typing import TypeVar

import pyarrow as pa
from pyspark import SparkConf, SparkContext, inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillsight.config import SETTING_PREFIX
from tillsight.sources import files

T = TypeVar("T")

MAX_CONCURRENT_ACTIONS = 8

DEFAULT_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Merges and streams reuse more plans per batch than the default 100-entry codegen cache holds.
    "spark.sql.codegen.cache.maxEntries": "1000",
}


def start_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a Spark session with `settings` applied.

    A new session falls back to DEFAULT_SETTINGS for keys not set by `settings`, `spark-submit` or
    Spark's configuration files. In local mode, shuffles default to one partition per core.
    """
    overrides = list((settings or {}).items())
    if SparkSession.getActiveSession():
        return SparkSession.builder.config(map=dict(overrides)).getOrCreate()
    # Spark's own configuration is only available after the JVM has started.
    SparkContext._ensure_initialized(conf=SparkConf().setAll(overrides))
    conf = SparkConf().setAll(overrides)
    for key, value in DEFAULT_SETTINGS.items():
        conf.setIfMissing(key, value)
    spark = SparkSession.builder.config(conf=conf).getOrCreate()
    if _is_local(spark) and not conf.contains("spark.sql.shuffle.partitions"):
        spark.conf.set(
            "spark.sql.shuffle.partitions", spark.sparkContext.defaultParallelism
        )
    return spark


def get_setting(spark: SparkSession, name: str) -> str | None:
    """Return a tillsight setting from the session, or None if it is unset."""
    return spark.conf.get(SETTING_PREFIX + name, None)


def get_configured_trees(spark: SparkSession) -> int | None:
    """The trees per class that `spark.tillsight.trees` asks of every query and command."""
    num_trees = get_setting(spark, "trees")
    return int(num_trees) if num_trees else None


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the number of shuffle partitions before AQE coalesces small ones."""
    initial_partitions = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial_partitions or spark.conf.get("spark.sql.shuffle.partitions"))


@contextmanager
def overridden(spark: SparkSession, settings: Mapping[str, str]) -> Iterator[None]:
    """Temporarily override session settings, restoring them on exit."""
    original_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in original_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that all executors can reach, as named by `spark.checkpoint.dir`.

    Only a local session may go without the setting; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    folder = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not folder:
        if not _is_local(spark):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        folder = tempfile.mkdtemp(prefix="tillsight-")
    # Spark only reads the setting at startup, but it may have been set since then.
    if not f"{checkpoint_dir}/".startswith(f"{files.qualify_path(spark, folder)}/"):
        sc.setCheckpointDir(folder)
    return folder


def new_work_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared folder."""
    return f"{get_shared_folder(spark).rstrip('/')}/{prefix}-{uuid.uuid4().hex}"


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint `df` to the shared folder so it survives executor loss."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def add_library_to_worker_path(spark: SparkSession) -> None:
    """Add this library to the workers' PYTHONPATH in local mode, so it need not be installed.

    On a cluster, install it on the executors or ship it with `--py-files`.
    """
    environment = spark.sparkContext.environment
    root = str(Path(__file__).resolve().parents[1])
    paths = environment.get("PYTHONPATH", "").split(os.pathsep)
    if _is_local(spark) and root not in paths:
        environment["PYTHONPATH"] = os.pathsep.join(filter(None, [*paths, root]))


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a small DataFrame (e.g. centres) via Arrow, so reading it needs no Python worker."""
    struct = StructType.fromDDL(schema)
    columns = list(zip(*rows)) or [() for _ in struct]
    return spark.createDataFrame(
        pa.table(list(map(pa.array, columns)), struct.names), struct
    )


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions concurrently so small ones do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.partition("[")[0] == "local"
