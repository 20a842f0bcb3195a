from datetime import date
from pathlib import Path

import pytest
from pyspark.sql.functions import col, lit

from tests.checks import parquet_file_mtimes, sorted_tuples
from tillsight.session import create_small_dataframe
from tillsight.sources import store as store_module
from tillsight.sources.store import Store, overwrite_table


@pytest.fixture
def table(spark):
    return lambda *rows: create_small_dataframe(spark, rows, "key int, note string")


def test_overwrite_exposes_only_new_rows_and_retains_old_files(spark, table, tmp_path):
    original_df = overwrite_table(table((1, "old")), tmp_path, "notes")
    old_paths = Store(spark, tmp_path).paths("notes")
    overwrite_table(table((2, "new")), tmp_path, "notes")
    store = Store(spark, tmp_path)
    assert sorted_tuples(store.read("notes")) == [(2, "new")]
    assert sorted_tuples(spark.read.parquet(*store.paths("notes"))) == [(2, "new")]
    assert sorted_tuples(original_df) == [(1, "old")]
    assert store.unused_paths() == old_paths


def test_aborted_commit_leaves_store_unchanged(spark, table, tmp_path):
    store = Store(spark, tmp_path)
    with store.commit(step=1) as commit:
        commit.append("notes", table((1, "a")))
    with pytest.raises(InterruptedError), store.commit(step=2) as commit:
        commit.append("notes", table((2, "b")))
        commit.replace("other", table((3, "c")))
        raise InterruptedError
    for reader in (store, Store(spark, tmp_path)):
        assert sorted_tuples(reader.read("notes")) == [(1, "a")]
        assert "other" not in reader and reader.notes == {"step": 1}

    with store.commit(step=2) as commit:
        commit.append("notes", table((2, "b")))
    assert sorted_tuples(store.read("notes")) == [(1, "a"), (2, "b")]


def test_rejects_commit_from_stale_writer(spark, table, tmp_path):
    stale_store = Store(spark, tmp_path)
    overwrite_table(table((1, "first")), tmp_path, "notes")
    with pytest.raises(FileExistsError), stale_store.commit() as commit:
        commit.replace("notes", table((1, "second")))
    assert sorted_tuples(Store(spark, tmp_path).read("notes")) == [(1, "first")]


def test_upserts_keep_latest_row_per_key_and_auto_compact(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "MAX_UPSERT_FOLDERS", 3)
    store, expected = Store(spark, tmp_path), {}
    for step in range(6):
        changes = {step: f"new {step}", step // 2: f"changed {step}"}
        with store.commit() as commit:
            commit.upsert("notes", table(*changes.items()), ["key"])
        expected |= changes
        assert sorted_tuples(store.read("notes")) == sorted(expected.items())
        assert len(store.paths("notes")) <= 3


def test_append_compaction_preserves_rows_and_skips_bulk_load(spark, table, tmp_path):
    store = Store(spark, tmp_path)
    for rows in ([(1, "a"), (2, "b")], [(1, "a")], [], [(3, "c")]):
        with store.commit() as commit:
            commit.append("notes", table(*rows), ["key"])
    rows_before = sorted_tuples(store.read("notes"))
    bulk_load_path = store.paths("notes")[0]
    with store.commit() as commit:
        commit.compact("notes")
    assert (
        sorted_tuples(store.read("notes"))
        == rows_before
        == [(1, "a"), (1, "a"), (2, "b"), (3, "c")]
    )
    assert len(store.paths("notes")) == 2 and store.paths("notes")[0] == bulk_load_path


def test_tiered_compaction_does_not_rewrite_older_tiers(
    spark, table, tmp_path, monkeypatch
):
    monkeypatch.setattr(store_module, "COMMITS_PER_MERGE", 3)
    store, paths = Store(spark, tmp_path), []
    for step in range(10):
        with store.commit() as commit:
            commit.append("notes", table((step % 2, str(step))), ["key"])
            commit.compact_when_due("notes")
        paths.append(store.paths("notes"))
    assert list(map(len, paths)) == [1, 2, 2, 3, 4, 3, 4, 5, 2, 3]
    assert paths[5][:2] == paths[2]
    assert sorted_tuples(store.read("notes")) == sorted(
        (step % 2, str(step)) for step in range(10)
    )


def test_replace_partitions_can_empty_a_partition_and_preserves_others(spark, tmp_path):
    days = [date(2011, month, 1) for month in (1, 2, 3)]
    original_df = create_small_dataframe(
        spark, [(day, "old") for day in days], "day date, note string"
    )
    store = Store(spark, tmp_path)
    with store.commit() as commit:
        commit.replace_partitions("notes", original_df, "day", days)
    mtimes_before = parquet_file_mtimes(tmp_path)
    replacement_df = original_df.filter(col("day") == days[1]).withColumn(
        "note", lit("new")
    )
    with store.commit() as commit:
        commit.replace_partitions("notes", replacement_df, "day", days[1:])
    assert sorted_tuples(store.read("notes")) == [(days[0], "old"), (days[1], "new")]
    assert mtimes_before.items() <= parquet_file_mtimes(tmp_path).items()


def test_supports_paths_with_spaces_and_uri_schemes(spark, table, tmp_path):
    folder = f"file:{tmp_path}/my reports/"
    overwrite_table(table((1, "a")), folder, "notes", ["key"])
    assert sorted_tuples(Store(spark, Path(tmp_path, "my reports")).read("notes")) == [
        (1, "a")
    ]


def test_rejects_upsert_into_table_created_by_overwrite(spark, table, tmp_path):
    overwrite_table(table((1, "a")), tmp_path, "notes")
    with pytest.raises(ValueError, match="another job"), Store(
        spark, tmp_path
    ).commit() as commit:
        commit.upsert("notes", table((1, "b")), ["key"])


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(KeyError, match="no table 'notes'"):
        Store(spark, tmp_path).read("notes")
