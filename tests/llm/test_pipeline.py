"""Per-stage and end-to-end tests for the corpus pipeline."""

import hashlib

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.checks import collect_rows, sorted_tuples
from tests.llm import brute_force, invented
from tests.llm.invented import (
    DOCUMENT_SCHEMA,
    EDGE_CASE_TEXTS,
    make_document,
    apply_random_edits,
    junk,
    generate_text,
)

PASSAGE = generate_text(1_000, 60)
CLEAN_DOCS = [make_document(n, generate_text(n, 100), "abc"[n % 3]) for n in range(60)]
JUNK_DOCS = [make_document(n, junk(n)) for n in range(100, 130)]
DUPLICATE_DOCS = [
    make_document(200, CLEAN_DOCS[0]["text"]),
    make_document(201, apply_random_edits(CLEAN_DOCS[1]["text"], 1, 0)),
]
SHARED_PASSAGE_DOCS = [
    make_document(n, f"{generate_text(n, 90)}\n{PASSAGE}", "a") for n in (300, 301)
]


@pytest.fixture(scope="module")
def data_folder(tmp_path_factory):
    data_dir = tmp_path_factory.mktemp("corpus")
    documents = pa.Table.from_pylist(
        CLEAN_DOCS + JUNK_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS, DOCUMENT_SCHEMA
    )
    labelled_ids = [*range(40), *range(100, 120)]
    pq.write_table(documents, data_dir / "documents.parquet")
    pq.write_table(
        pa.table({"doc_id": labelled_ids, "quality": [1] * 40 + [0] * 20}),
        data_dir / "labels.parquet",
    )
    return str(data_dir)


def run_stages(spark, docs_df, data_folder, tmp_path) -> list[list[dict]]:
    results, input_dtypes = [], docs_df.dtypes
    for name, stage in corpus_pipeline.STAGES:
        assert docs_df.dtypes == input_dtypes
        stage(spark, docs_df, data_folder).write.parquet(str(tmp_path / name))
        docs_df = spark.read.parquet(str(tmp_path / name))
        results.append(collect_rows(docs_df))
    return results


def test_each_stage_processes_previous_stage_output(spark, data_folder, tmp_path):
    docs_df = spark.read.parquet(f"{data_folder}/documents.parquet")
    filtered, deduped, trimmed, mixed, tokenized = run_stages(
        spark, docs_df, data_folder, tmp_path
    )
    assert sorted_tuples(filtered) == sorted_tuples(
        CLEAN_DOCS + DUPLICATE_DOCS + SHARED_PASSAGE_DOCS
    )
    assert sorted_tuples(deduped) == sorted_tuples(CLEAN_DOCS + SHARED_PASSAGE_DOCS)
    assert sorted_tuples(trimmed) == sorted_tuples(
        [
            *CLEAN_DOCS,
            SHARED_PASSAGE_DOCS[0],
            make_document(301, generate_text(301, 90), "a"),
        ]
    )

    def count_words(rows, sources="abc") -> int:
        return sum(
            len(brute_force.split_words(row["text"]))
            for row in rows
            if row["source"] in sources
        )

    assert set(sorted_tuples(mixed)) <= set(sorted_tuples(trimmed))
    targets = [count_words(trimmed) * weight / 8 for weight in (5, 2, 1)]
    assert [count_words(mixed, source) for source in "abc"] == pytest.approx(
        targets, abs=150
    )
    digests = [
        (row["doc_id"], hashlib.sha256(row["text"].encode()).hexdigest())
        for row in mixed
    ]
    assert sorted_tuples(tokenized, "doc_id", "decoded_sha256") == sorted(digests)
    assert sorted_tuples(corpus_pipeline.run(spark, data_folder)) == sorted_tuples(
        tokenized
    )


@pytest.mark.parametrize(("name", "stage"), corpus_pipeline.STAGES)
def test_each_stage_handles_edge_case_rows_and_preserves_extra_columns(
    spark, data_folder, name, stage
):
    rows = [
        make_document(n or None, text, None, None)
        for n, text in enumerate([PASSAGE, *EDGE_CASE_TEXTS])
    ]
    docs_df = invented.with_conflicting_columns(
        invented.create_df(spark, (rows + CLEAN_DOCS[20:25]) * 2)
    )
    result_df = stage(spark, docs_df, data_folder)
    if stage is corpus_pipeline.tokenize:
        assert sorted_tuples(result_df, "doc_id") == sorted_tuples(docs_df, "doc_id")
    else:
        assert result_df.dtypes == docs_df.dtypes
        assert {
            value
            for row in sorted_tuples(result_df, *invented.CONFLICTING_COLUMNS)
            for value in row
        } == {"extra"}


def test_all_stages_handle_empty_input(spark, data_folder, tmp_path):
    assert (
        run_stages(spark, invented.create_df(spark, []), data_folder, tmp_path)
        == [[]] * 5
    )


def test_passage_removal_shuffles_texts_only_once(spark, data_folder):
    docs_df = spark.read.parquet(f"{data_folder}/documents.parquet")
    result_df = corpus_pipeline.cut_repeated_passages(spark, docs_df, data_folder)
    result_df.collect()
    final_plan, _ = (
        result_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")
    )
    assert "ReusedExchange" in final_plan and final_plan.count("ArrowEvalPython") == 1
