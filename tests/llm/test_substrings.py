"""Tests for repeated passage removal against a brute-force reference."""

import random

import pytest

from tests.checks import collect_rows, sorted_tuples
from tests.llm import brute_force, invented
from tests.llm.invented import EDGE_CASE_TEXTS, make_document, generate_text
from tillsight.llm.substrings import DIFFERENCE_COVERS, remove_repeated_passages


def test_difference_covers_generate_all_residues():
    for period, cover in DIFFERENCE_COVERS.items():
        assert {(a - b) % period for a in cover for b in cover} == set(range(period))


@pytest.mark.parametrize("window", [1, 9, 13, 50])
def test_removal_matches_brute_force_across_offsets_and_edge_cases(spark, window):
    rng = random.Random(window)
    passage = generate_text(0, 400).split()
    rows = [
        make_document(1_000 + n, text) for n, text in enumerate(EDGE_CASE_TEXTS * 2)
    ]
    for doc_id in rng.sample(range(-100, 100), 120):
        start = rng.randrange(340)
        length = window + rng.choice([-1, 0, 0, 1, 9])
        parts = (
            generate_text(doc_id + 500, rng.randrange(35)),
            *passage[start : start + length],
        )
        rows.append(
            make_document(
                doc_id,
                rng.choice(" \n\t").join(
                    [*parts, generate_text(doc_id + 900, doc_id % 3)]
                ),
            )
        )
    rows += [make_document(2**40 + n, f"{n} {generate_text(1, 60)}") for n in range(40)]
    rows += [make_document(2_000 + n, generate_text(2, 30_000)) for n in range(2)]
    rows += [
        make_document(None, generate_text(1, 60)),
        rows[30],
        make_document(rows[31]["doc_id"], generate_text(0, 70)),
    ]
    rows = [row | {"source": str(i)} for i, row in enumerate(rows)]

    docs_df = invented.with_conflicting_columns(invented.create_df(spark, rows))
    actual = sorted(
        collect_rows(remove_repeated_passages(docs_df, window)),
        key=lambda r: int(r["source"]),
    )
    expected = brute_force.removed_positions(
        [(row["doc_id"], row["text"]) for row in rows], window
    )
    assert len(actual) == len(rows) and any(expected)
    for input_row, row, removed_positions in zip(rows, actual, expected):
        words = brute_force.split_words(input_row["text"])
        spans = [
            range(s["first_word"], s["first_word"] + s["n_words"])
            for s in row["removed_spans"]
        ]
        assert {pos for span in spans for pos in span} == removed_positions
        assert (row["n_words"], row["n_removed"], row["found"]) == (
            len(words),
            len(removed_positions),
            "extra",
        )
        assert brute_force.split_words(row["text"]) == [
            w for n, w in enumerate(words) if n not in removed_positions
        ]
        assert removed_positions or row["text"] == input_row["text"]


def test_preserves_whitespace_outside_removed_spans(spark):
    docs_df = invented.create_documents_df(
        spark, ["a b", " x\n\na  b y\tz ", "q\na b\n", "a b"]
    )
    result_df = remove_repeated_passages(docs_df, window=2)
    assert [text for _, text in sorted_tuples(result_df, "doc_id", "text")] == [
        "a b",
        " x\n\ny\tz ",
        "q\n",
        "",
    ]


def test_texts_are_shuffled_only_once(spark, sample_folder):
    result_df = remove_repeated_passages(
        spark.read.parquet(f"{sample_folder}/documents.parquet")
    )
    result_df.collect()
    assert "ReusedExchange" in result_df._jdf.queryExecution().executedPlan().toString()


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_empty_or_blank_input(spark, texts):
    result_df = remove_repeated_passages(invented.create_documents_df(spark, texts))
    assert sorted_tuples(result_df, "doc_id", "text", "n_words") == [
        (n, t, 0) for n, t in enumerate(texts)
    ]
