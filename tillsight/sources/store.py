"""An output folder of Parquet tables with atomic multi-table commits.

Spark's save modes are unsafe for jobs that may be interrupted: `overwrite` drops the old table
before the new one exists, and a retried `append` duplicates rows. Here every write goes to a new
folder, and a small JSON commit file, written last, lists the folders that make up each table.
Until that file exists, readers see the previous version. Nothing is ever deleted.

    _commits/0000000002.json            the current folders of all tables
    growth/v0000000002-5f0c1a9e/        a table that is always fully overwritten
    ledger/commit=0000000001-7b21d4c0/  an incremental table: each write is a partition
    ledger/commit=0000000002-c93e08aa/

A store supports only one writer at a time.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import asdict, dataclass, replace
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import array_join, col, desc, split
from pyspark.sql.types import StructType

from tillsight.operators.joins import lookup_join
from tillsight.session import run_concurrently
from tillsight.sources import files

MAX_UPSERT_FOLDERS = 16
COMMITS_PER_MERGE = 16

_WHOLE, _PART = "v", "commit="


@dataclass(frozen=True)
class Table:
    """Table metadata, with `folders` oldest first. If `keys` is set, the latest row per key is read."""

    folders: Sequence[str] = ()
    schema: str | None = None
    partition_by: Sequence[str] = ()
    keys: Sequence[str] = ()


class Store:
    """A snapshot of the tables in `folder`, as of the latest commit when opened or last written.

    `notes` holds metadata committed with the tables, such as the ID of the last merged batch.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.version = 0
        self.tables: dict[str, Table] = {}
        self.notes: dict = {}
        if latest := self._latest_version():
            self._adopt(files.read_text(spark, self._commit_file(latest)))

    def __contains__(self, name: str) -> bool:
        return name in self.tables

    def paths(self, name: str) -> list[str]:
        """Return a table's current folder paths, for external readers."""
        return [
            f"{self.folder}/{name}/{folder}" for folder in self._table(name).folders
        ]

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Read a table's current rows, optionally filtering a keyed table to the keys in `only`."""
        return _read(self.spark, f"{self.folder}/{name}", self._table(name), only)

    def unused_paths(self) -> list[str]:
        """List folders of superseded or uncommitted writes, safe to delete while no job runs."""
        unused = []
        for name, table in self.tables.items():
            referenced = {folder.split("/")[0] for folder in table.folders}
            existing = files.list_names(self.spark, f"{self.folder}/{name}")
            unused += [
                f"{self.folder}/{name}/{folder}"
                for folder in existing
                if folder not in referenced
            ]
        return unused

    def fix_settings(self, **settings: str | int) -> None:
        """Record settings in the next commit, raising if they conflict with the stored ones.

        Incremental tables could otherwise silently mix two markets or two jobs' progress.
        """
        for name, value in settings.items():
            if self.notes.setdefault(name, value) != value:
                stored_setting = f"{name}={self.notes[name]!r}"
                raise ValueError(
                    f"{self.folder} was built with {stored_setting}, not {value!r}"
                )

    @contextmanager
    def commit(self, **notes) -> Iterator[Commit]:
        """Stage writes and commit them atomically with `notes` if the block exits normally."""
        commit = Commit(self, notes)
        yield commit
        tables = {name: asdict(table) for name, table in commit.tables.items()}
        state = {"version": commit.version, "tables": tables, "notes": commit.notes}
        text = json.dumps(state, indent=1)
        files.create_text(self.spark, self._commit_file(commit.version), text)
        self._adopt(text)

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:010d}.json"

    def _latest_version(self) -> int:
        """Binary search for the latest version. Versions are contiguous, so no listing is needed."""

        def is_missing(version: int) -> bool:
            return not files.exists(self.spark, self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return (
            bisect_left(range(upper_bound), True, upper_bound // 2 + 1, key=is_missing)
            - 1
        )

    def _adopt(self, text: str) -> None:
        state = json.loads(text)
        self.version, self.notes = state["version"], state["notes"]
        self.tables = {name: Table(**table) for name, table in state["tables"].items()}

    def _table(self, name: str) -> Table:
        if name not in self.tables:
            raise KeyError(
                f"{self.folder} has no table {name!r}, only {sorted(self.tables)}"
            )
        return self.tables[name]


class Commit:
    """Staged writes, not yet visible to readers. Each returns its input rows, read back from disk."""

    def __init__(self, store: Store, notes: Mapping) -> None:
        self._spark = store.spark
        self._folder = store.folder
        self.version = store.version + 1
        self.tables = dict(store.tables)
        self.notes = {**store.notes, **notes}

    def read(self, name: str, only: DataFrame | None = None) -> DataFrame:
        """Like `Store.read`, but include this commit's staged writes."""
        return _read(self._spark, f"{self._folder}/{name}", self.tables[name], only)

    def replace(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite a table with `rows`."""
        self.tables[name] = self._write(name, rows, _WHOLE, partition_by)
        return self.read(name)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several independent tables concurrently."""
        run_concurrently(
            self._spark, [partial(self.replace, *table) for table in tables.items()]
        )

    def append(
        self, name: str, rows: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Append rows to a table without modifying its existing files."""
        written = self._write(name, rows, _PART, partition_by)
        self.tables[name] = replace(
            written, folders=[*self._parts(name), *written.folders]
        )
        return self._read(name, written)

    def upsert(self, name: str, rows: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Insert or update rows by their non-null `keys`.

        Uses merge-on-read: only changed rows are written, and readers take the latest row per key.
        The table is compacted periodically so that reads do not slow down over time.
        """
        upserted = self.append(name, rows)
        self.tables[name] = replace(self.tables[name], keys=keys)
        if len(self._parts(name)) > MAX_UPSERT_FOLDERS:
            self.compact(name)
        return upserted

    def compact(self, name: str, since: int = 0) -> None:
        """Compact the folders left by repeated upserts or appends, without changing the rows.

        For a table without keys, the first folder (usually a bulk load) and folders written before
        version `since` are not rewritten.
        """
        table = self.tables[name]
        commit_folders = list(
            dict.fromkeys(folder.split("/")[0] for folder in table.folders)
        )
        if not table.keys:
            commit_folders = [
                folder
                for folder in commit_folders[1:]
                if folder >= f"{_PART}{since:010d}"
            ]
        if len(commit_folders) < 2:
            return
        retained = [
            folder
            for folder in table.folders
            if not folder.startswith(tuple(commit_folders))
        ]
        rows = self._read(name, replace(table, folders=table.folders[len(retained) :]))
        rows = rows.hint("rebalance", *table.partition_by)
        compacted = self._write(name, rows, _PART, table.partition_by)
        tracks_partitions = any("/" in folder for folder in table.folders)
        folders = (
            self._partitions(name, compacted)
            if tracks_partitions
            else compacted.folders
        )
        self.tables[name] = replace(table, folders=[*retained, *folders])

    def compact_when_due(self, name: str) -> None:
        """Run tiered compaction on an append table if this commit's version is due for it.

        Every 16th commit compacts the last 16 commits' appends, every 256th the last 256, etc.
        Both the folder count and the rewrites per row then grow logarithmically with age.
        """
        num_commits = 1
        while self.version % (num_commits * COMMITS_PER_MERGE) == 0:
            num_commits *= COMMITS_PER_MERGE
        if num_commits > 1 and not self.tables[name].keys:
            self.compact(name, since=self.version - num_commits + 1)

    def remove(self, name: str, deletes: DataFrame) -> None:
        """Delete rows from an append table that match a row of `deletes` on all of its columns.

        Only partitions with a match are rewritten, and only in the commit folders where it occurs.
        """
        table, keys = self.tables[name], deletes.columns
        stored = _scan(self._spark, f"{self._folder}/{name}", table, self._parts(name))
        path_parts = split("_metadata.file_path", "/")
        depth = len(table.partition_by) + 1
        folder = array_join(F.slice(path_parts, -depth - 1, depth), "/").alias("folder")
        matched = lookup_join(stored.select(*keys, folder), deletes, keys, "left_semi")
        affected = {row.folder for row in matched.select("folder").distinct().collect()}
        if not affected:
            return

        commit_folders = {folder.split("/")[0] for folder in affected}
        folders = []
        for folder in table.folders:
            folder_table = replace(table, folders=[folder])
            folders += (
                self._partitions(name, folder_table)
                if folder in commit_folders
                else [folder]
            )
        rows = self._read(name, replace(table, folders=sorted(affected)))
        remaining = lookup_join(rows, deletes, keys, "left_anti").select(rows.columns)
        self.tables[name] = replace(
            table, folders=[f for f in folders if f not in affected]
        )
        self.append(
            name, remaining.hint("rebalance", *table.partition_by), table.partition_by
        )

    def replace_partitions(
        self, name: str, rows: DataFrame, column: str, values: Iterable
    ) -> DataFrame:
        """Overwrite the partitions where `column` is in `values`, keeping all others."""
        written = self._write(name, rows, _PART, [column])
        target_partitions = {f"{column}={value}" for value in values}
        retained = [
            old
            for old in self._parts(name)
            if old.split("/")[-1] not in target_partitions
        ]
        added = [
            new
            for new in self._partitions(name, written)
            if new.split("/")[-1] in target_partitions
        ]
        self.tables[name] = replace(written, folders=retained + added)
        return self._read(name, written)

    def drop(self, name: str) -> None:
        """Drop a table as of this commit, if it exists. Its files are not deleted."""
        self.tables.pop(name, None)

    def reserve(self, name: str) -> str:
        """Reserve a new path for an artifact with its own writer, such as a Spark ML model."""
        folder = self._new_folder(_WHOLE)
        self.tables[name] = Table([folder])
        return f"{self._folder}/{name}/{folder}"

    def _parts(self, name: str) -> Sequence[str]:
        folders = self.tables.get(name, Table()).folders
        if not all(folder.startswith(_PART) for folder in folders):
            raise ValueError(
                f"{name} in {self._folder} is another job's table; use a new folder"
            )
        return folders

    def _partitions(self, name: str, table: Table) -> Sequence[str]:
        """List the leaf partition folders of a table whose `folders` are top-level commit folders."""
        folders = table.folders
        for column in table.partition_by:
            folders = [
                f"{folder}/{entry}"
                for folder in folders
                for entry in files.list_names(
                    self._spark, f"{self._folder}/{name}/{folder}"
                )
                if entry.startswith(f"{column}=")
            ]
        return folders

    def _new_folder(self, prefix: str) -> str:
        return f"{prefix}{self.version:010d}-{uuid.uuid4().hex[:8]}"

    def _read(self, name: str, table: Table) -> DataFrame:
        return _read(self._spark, f"{self._folder}/{name}", table)

    def _write(
        self, name: str, rows: DataFrame, prefix: str, partition_by: Sequence[str]
    ) -> Table:
        folder = self._new_folder(prefix)
        rows.write.partitionBy(*partition_by).parquet(f"{self._folder}/{name}/{folder}")
        return Table([folder], rows.schema.json(), partition_by)


def overwrite_table(
    rows: DataFrame, folder: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a single table in the store at `folder` and return the stored rows."""
    with Store(rows.sparkSession, folder).commit() as commit:
        return commit.replace(name, rows, partition_by)


def _read(
    spark: SparkSession, root: str, table: Table, only: DataFrame | None = None
) -> DataFrame:
    if table.schema is None:
        raise ValueError(f"{root} holds a model, not rows")
    columns = StructType.fromJson(json.loads(table.schema)).names
    keys = list(table.keys)

    def scan(folders: Sequence[str]) -> DataFrame:
        rows = _scan(spark, root, table, folders)
        return rows if only is None else rows.join(only.select(keys), keys, "left_semi")

    if not keys or len(table.folders) == 1:
        return scan(table.folders).select(columns)
    base = scan(table.folders[:1])
    changes = scan(table.folders[1:])
    row_number = F.row_number().over(Window.partitionBy(keys).orderBy(desc("commit")))
    latest = changes.withColumn("age", row_number).filter(col("age") == 1)
    return (
        base.join(changes, keys, "left_anti")
        .select(columns)
        .unionByName(latest.select(columns))
    )


def _scan(
    spark: SparkSession, root: str, table: Table, folders: Sequence[str]
) -> DataFrame:
    reader = spark.read.schema(StructType.fromJson(json.loads(table.schema)))
    if any(folder.startswith(_PART) for folder in folders):
        reader = reader.option("basePath", root)
    return reader.parquet(*(f"{root}/{folder}" for folder in folders))
