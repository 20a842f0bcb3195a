"""Tests for the built-in corpus queries on the sample tables."""

import html
import re
import zlib
from collections import Counter
from statistics import fmean

import duckdb
import pytest

from tests.brute_force import group
from tests.checks import assert_same_rows, collect_rows, sorted_tuples
from tests.llm import brute_force
from tillsight.llm import queries


@pytest.fixture
def run(spark, sample_folder):
    return lambda query: collect_rows(query(spark, sample_folder))


@pytest.fixture(scope="module")
def documents(sample):
    return {row["doc_id"]: row for row in sample("documents")}


@pytest.mark.parametrize(
    ("query", "statement"),
    [
        (queries.jaccard_groups, queries.JACCARD_GROUPS_SQL),
        (queries.repeated_passages, queries.REPEATED_PASSAGES_SQL),
    ],
    ids=["jaccard_groups", "repeated_passages"],
)
def test_query_matches_reference_sql_after_executor_loss(
    spark, sample_folder, query, statement
):
    result_df = query(spark, sample_folder)
    spark.sparkContext._jsc.sc().env().mapOutputTracker().removeOutputsOnExecutor(
        "driver"
    )
    with duckdb.connect() as conn:
        conn.read_parquet(f"{sample_folder}/documents.parquet").create_view("documents")
        assert_same_rows(result_df, conn.sql(statement).to_arrow_table().to_pylist())


@pytest.mark.parametrize("query", [queries.balanced_shards, queries.rule_quality])
def test_sharding_and_quality_rules_use_no_python_udfs(
    spark, sample_folder, monkeypatch, capsys, query
):
    dataframe_cls = type(spark.range(1))
    original_checkpoint = dataframe_cls.checkpoint
    monkeypatch.setattr(
        dataframe_cls, "checkpoint", lambda df: df.explain() or original_checkpoint(df)
    )
    query(spark, sample_folder).explain()
    plans = capsys.readouterr().out
    assert "documents" in plans or "FileScan" in plans
    assert not re.search("Python|Arrow|Pandas", plans) and plans.count("Exchange") <= 1


def test_shards_are_balanced_and_include_text_crc32(run, documents):
    rows = run(queries.balanced_shards)
    expected = [
        (n, zlib.crc32(row["text"].encode())) for n, row in sorted(documents.items())
    ]
    assert sorted_tuples(rows, "doc_id", "text_crc32") == expected
    shard_sizes = [
        sum(row["size"] for row in shard_rows)
        for shard_rows in group(rows, "shard").values()
    ]
    assert len(shard_sizes) == 16
    assert all(
        abs(size - fmean(shard_sizes)) <= max(row["size"] for row in rows)
        for size in shard_sizes
    )


def test_each_source_is_within_one_document_of_target(run, documents):
    rows = run(queries.source_mixture)
    word_counts = {
        n: len(brute_force.split_words(row["text"])) for n, row in documents.items()
    }
    assert dict(sorted_tuples(rows, "doc_id", "size")) == word_counts
    for source_rows in group(rows, "source").values():
        assert abs(
            sum(row["taken"] for row in source_rows) - source_rows[0]["target"]
        ) <= max(word_counts.values())


def test_rules_and_classifier_agree_with_held_out_labels(run, sample, documents):
    labels = {row["doc_id"]: row["quality"] for row in sample("labels")}
    assessed_rows = [
        r
        for r in run(queries.rule_quality)
        if r["doc_id"] in labels and not r["base_failed"]
    ]
    assert fmean(row["kept"] == labels[row["doc_id"]] for row in assessed_rows) > 0.98
    scored_rows = run(queries.quality_scores)
    assert dict(sorted_tuples(scored_rows, "doc_id", "held_out")) == {
        n: zlib.crc32(b"%d" % n) % 5 == 0 for n in documents
    }
    held_out_rows = [
        row for row in scored_rows if row["held_out"] and row["doc_id"] in labels
    ]
    assert (
        fmean(row["predicted"] == labels[row["doc_id"]] for row in held_out_rows) > 0.97
    )


def test_identifies_languages_of_held_out_documents_and_pages(run, sample, documents):
    rows = run(queries.fused_languages)
    assert Counter(row["doc_id"] is None for row in rows) == {
        False: len(documents),
        True: len(sample("pages")),
    }
    labelled_rows = [
        (r, r["declared"] or documents[r["doc_id"]]["lang"])
        for r in rows
        if r["held_out"]
    ]
    assert (
        fmean(
            row["language"] == row["text_language"] == label
            for row, label in labelled_rows
        )
        > 0.98
    )


def test_extracted_text_matches_article_element(run, sample):
    def extract_article_text(page: str) -> str:
        inner_html = re.search("<article>(.*?)</article>", page, re.DOTALL)[1]
        return " ".join(html.unescape(re.sub("<[^>]*>", " ", inner_html)).split())

    expected = sorted(
        (row["page_id"], extract_article_text(row["html"])) for row in sample("pages")
    )
    assert sorted_tuples(run(queries.page_articles), "page_id", "text") == expected


def test_embedding_and_token_queries_return_one_row_per_input(run, sample, documents):
    assert sorted_tuples(run(queries.embedding_duplicates), "vec_id") == sorted_tuples(
        sample("embeddings"), "vec_id"
    )
    assert sorted_tuples(run(queries.token_round_trip), "doc_id") == [
        (n,) for n in sorted(documents)
    ]
