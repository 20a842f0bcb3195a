"""Tests for source mixing: targets against brute force, and proportions in each stream prefix."""

from collections import Counter

import pytest

from tests.checks import collect_rows, sorted_tuples
from tests.llm import brute_force, invented
from tests.llm.invented import EDGE_CASE_TEXTS, make_document
from tillsight.llm.mixing import Mixture, cycled_weights, named_weights

MAX_DOC_WORDS = 30
DOCS_PER_SOURCE = {"Z": 300, "a": 8, "b": 60, "empty": 0, "é": 45, "🙂": 70, None: 50}
ROWS = [
    make_document(1_000 * source_index + n, "word " * (n * 7 % MAX_DOC_WORDS), source)
    for source_index, (source, count) in enumerate(DOCS_PER_SOURCE.items())
    for n in range(count + 1)
]


def words_by_source(rows) -> Counter:
    word_counts = Counter()
    for row in rows:
        word_counts[row["source"]] += len(brute_force.split_words(row["text"]))
    return word_counts


def test_stream_prefixes_are_proportional_to_capped_targets(spark, many_partitions):
    word_counts = words_by_source(ROWS)
    targets = brute_force.mixture_targets(
        word_counts, dict(zip(DOCS_PER_SOURCE, [5, 2, 1] * 3)), word_counts.total()
    )
    assert targets["a"] == 3 * word_counts["a"]
    mixture = Mixture(invented.create_df(spark, ROWS), cycled_weights([5, 2, 1]))
    shares = collect_rows(mixture.shares())
    assert {row["source"]: row["target"] for row in shares} == pytest.approx(targets)
    assert {row["source"]: row["source_size"] for row in shares} == word_counts

    stream = sorted(collect_rows(mixture.documents()), key=lambda row: row["position"])
    assert [row["position"] for row in stream] == list(range(1, len(stream) + 1))
    assert (
        word_counts.total() - MAX_DOC_WORDS
        < words_by_source(stream).total()
        <= word_counts.total()
    )
    for end in (*range(1, len(stream), 25), len(stream)):
        prefix_counts = words_by_source(stream[:end])
        max_progress = max(
            prefix_counts[source] / targets[source] for source in prefix_counts
        )
        assert all(
            max_progress * targets[source] - prefix_counts[source] <= MAX_DOC_WORDS
            for source in targets
        )

    copies = Counter(row["doc_id"] for row in stream)
    assert len(shares) == len(ROWS) and max(copies.values()) == 3
    assert all(row["taken"] == row["size"] * copies[row["doc_id"]] for row in shares)
    reordered_mixture = Mixture(
        invented.create_df(spark, ROWS[::-1], parts=5), cycled_weights([5, 2, 1])
    )
    assert sorted_tuples(reordered_mixture.documents()) == sorted_tuples(stream)


def test_includes_edge_case_and_duplicate_rows_when_budget_exceeds_corpus(spark):
    rows = [make_document(n, text, None) for n, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        *[make_document(None, "no id")] * 2,
        make_document(3, "same id"),
        make_document(50, "x", "unwanted"),
    ]
    docs_df = invented.with_conflicting_columns(invented.create_df(spark, rows))
    mixture = Mixture(
        docs_df, named_weights({None: 1, "web": 0.5}), budget=10**6, max_epochs=2
    )
    eligible_rows = [row for row in rows[:-1] if brute_force.split_words(row["text"])]
    expected = [
        row | {"epoch": epoch, "item": "extra"}
        for row in eligible_rows
        for epoch in (0, 1)
    ]
    columns = ("doc_id", "text", "epoch", "item")
    assert sorted_tuples(mixture.documents(), *columns) == sorted_tuples(
        expected, *columns
    )
    assert sorted_tuples(mixture.shares(), "doc_id") == sorted_tuples(rows, "doc_id")


def test_duplicate_rows_are_sampled_individually(spark, many_partitions):
    rows = [make_document(None, "one two", "a", f"l{n}") for n in range(2_001)]
    rows += [make_document(7, "one two", "b")] * 200
    rows += [make_document(100 + n, "one two", "abc"[n % 3]) for n in range(300)]
    weights = named_weights({}, others=1)
    mixture = Mixture(invented.create_df(spark, rows), weights, budget=600)
    stream = collect_rows(mixture.documents())
    shares = collect_rows(mixture.shares())
    assert words_by_source(stream) == {"a": 200, "b": 200, "c": 200}
    assert sorted(row["position"] for row in stream) == list(range(1, 301))
    assert (
        len({(row["doc_id"], row["lang"]) for row in stream if row["source"] == "a"})
        == 100
    )
    assert len(shares) == len(rows) and sum(row["taken"] for row in shares) == 600
    assert sorted_tuples(
        [row for row in shares if row["copies"]], "doc_id"
    ) == sorted_tuples(stream, "doc_id")
    reordered_mixture = Mixture(
        invented.create_df(spark, rows[::-1], parts=5), weights, budget=600
    )
    assert sorted_tuples(reordered_mixture.documents()) == sorted_tuples(stream)


@pytest.mark.parametrize("texts", [[], [None, " "]])
def test_handles_empty_or_blank_input(spark, texts):
    mixture = Mixture(invented.create_documents_df(spark, texts), cycled_weights([1]))
    assert sorted_tuples(mixture.shares(), "target", "taken") == [(0, 0)] * len(texts)
    assert mixture.documents().isEmpty()
