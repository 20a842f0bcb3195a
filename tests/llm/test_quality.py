"""Tests for rule-based and classifier-based quality filtering."""

import numpy as np
import pytest

from tests.checks import collect_rows, sorted_tuples
from tests.llm import brute_force, invented
from tests.llm.invented import EDGE_CASE_TEXTS, make_document, junk, generate_text
from tillsight.llm import classifier, quality_rules
from tillsight.llm.label_model import fit_label_model
from tillsight.session import create_small_dataframe

FAST_TRAINING = classifier.TrainingConfig(steps=1_500)


def create_labels_df(spark, rows):
    return create_small_dataframe(spark, rows, "doc_id long, quality int")


def test_statistics_of_edge_case_and_long_texts_match_brute_force(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c",
        "a a a a",
        "a b c x a b c y a b",
        generate_text(1, 120_000),
        junk(0),
    ]
    rows = [
        make_document(n or None, text, None, None) for n, text in enumerate(texts)
    ] * 2
    assessed_rows = collect_rows(
        quality_rules.assess_quality(
            invented.with_conflicting_columns(invented.create_df(spark, rows))
        )
    )
    assert len(assessed_rows) == len(rows)
    for row in assessed_rows:
        expected = brute_force.text_statistics(texts[row["doc_id"] or 0])
        assert {name: row[name] for name in expected} == expected
        assert row["words"] == "extra" and not (row["kept"] and row["base_failed"])


@pytest.mark.parametrize("spoilt", [0, 60])
def test_rules_reject_junk_but_tolerate_one_negative_vote(spark, spoilt):
    unpunctuated = [generate_text(n, 150).replace(".", "") for n in range(5)]
    good_texts = [
        generate_text(n, 60 + n, ("en", "de", "fr")[n % 3]) for n in range(300)
    ] + unpunctuated
    assessed_df = quality_rules.assess_quality(
        invented.create_documents_df(spark, good_texts + [*map(junk, range(spoilt))])
    )
    results = sorted_tuples(assessed_df, "doc_id", "kept", "votes")
    assert [kept for _, kept, _ in results] == [True] * len(good_texts) + [
        False
    ] * spoilt
    assert -1 in results[len(good_texts) - 1][2]


def test_expectation_maximisation_recovers_true_accuracies(spark):
    rng = np.random.default_rng(0)
    sensitivity = np.array([0.95, 0.9, 0.8, 0.97, 0.6])
    specificity = np.array([0.9, 0.6, 0.85, 0.5, 0.7])
    is_good = rng.random((20_000, 1)) < 0.7
    is_correct = rng.random((20_000, 5)) < np.where(is_good, sensitivity, specificity)
    votes = np.where(is_correct == is_good, 1, -1) * (rng.random((20_000, 5)) < 0.8)
    model = fit_label_model(
        create_small_dataframe(spark, zip(votes.tolist()), "votes array<int>"), 5
    )
    estimates = [model.good_share, *model.on_good, *model.on_bad]
    assert estimates == pytest.approx([0.7, *sensitivity, *specificity], abs=0.025)


def test_classifier_predicts_held_out_labels_and_is_deterministic(spark):
    texts = [junk(n) if n % 4 == 0 else generate_text(n, 20 + n) for n in range(400)]
    labels_df = create_labels_df(spark, [(n, int(n % 4 > 0)) for n in range(250)])
    docs_df = invented.create_documents_df(spark, texts)
    model = classifier.train(docs_df, labels_df, FAST_TRAINING)
    predictions = sorted_tuples(
        classifier.score(docs_df.filter("doc_id >= 250"), model), "doc_id", "predicted"
    )
    assert predictions == [(n, int(n % 4 > 0)) for n in range(250, 400)]
    assert np.array_equal(
        classifier.train(docs_df.repartition(5), labels_df, FAST_TRAINING).vectors,
        model.vectors,
    )


def test_training_respects_sample_row_and_byte_limits(spark, monkeypatch):
    monkeypatch.setattr(classifier.SubwordModel, "fit", lambda texts, *_: len(texts))
    docs_df = invented.create_documents_df(spark, ["ten bytes."] * 90)
    labels_df = create_labels_df(spark, enumerate([1] * 90))
    assert (
        classifier.train(docs_df, labels_df, classifier.TrainingConfig(sample_rows=20))
        == 20
    )
    assert (
        classifier.train(docs_df, labels_df, classifier.TrainingConfig(sample_bytes=75))
        == 7
    )


def test_scores_all_rows_with_edge_case_texts_and_labels(spark):
    rows = [
        make_document(n or None, text, None, None)
        for n, text in enumerate([generate_text(0), *EDGE_CASE_TEXTS])
    ] * 2
    docs_df = invented.with_conflicting_columns(invented.create_df(spark, rows))
    labels_df = create_labels_df(
        spark, [(None, 1), (1, 0), (2, None), (3, 7), (4, 1), (4, 0), (5, 1), (99, 1)]
    )
    scored_rows = collect_rows(
        classifier.score(docs_df, classifier.train(docs_df, labels_df, FAST_TRAINING))
    )
    scores = {row["text"]: row["score"] for row in scored_rows}
    assert len(scored_rows) == len(rows) and scores[None] == scores[""]
    assert all(
        0 <= row["score"] <= 1 and row["predicted"] == (row["score"] >= 0.3)
        for row in scored_rows
    )


def test_features_are_unigrams_bigrams_and_subword_ngrams():
    assert len(classifier.hash_features("", 19)) == 1
    assert len(classifier.hash_features("abc d", 19)) == (3 + 2 + 1) + 1 + 2 + 1 + 1
    assert sorted(classifier.hash_features("é\tb\n", 19)) == sorted(
        classifier.hash_features("é  b", 19)
    )


def test_handles_empty_input(spark):
    empty_df = invented.create_df(spark, [])
    model = classifier.train(empty_df, create_labels_df(spark, []))
    assert (
        sorted_tuples(quality_rules.assess_quality(empty_df))
        == sorted_tuples(classifier.score(empty_df, model))
        == []
    )
    assert sorted_tuples(
        classifier.score(invented.create_documents_df(spark, ["a"]), model), "score"
    ) == [(0.5,)]
