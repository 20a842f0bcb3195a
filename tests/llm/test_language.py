"""Tests for language identification with individual and conflicting signals."""

import pyarrow as pa
import pytest

from tests.checks import collect_rows, sorted_tuples
from tests.llm import invented
from tests.llm.invented import EDGE_CASE_TEXTS, make_document, generate_text
from tillsight.llm import language

PAGE_SCHEMA = pa.schema(
    {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
)
LANGUAGES = ("en", "de", "fr")


def make_page(host: str | None, text: str, declared_lang: str = "") -> dict:
    html = f"<html {declared_lang and f'lang={declared_lang!r}'}><nav>{generate_text(0)}</nav><p>{text or 42}</p>"
    return {"url": host and f"https://{host}/", "html": html}


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        make_document(n, generate_text(n, 60, LANGUAGES[n % 3]), lang=LANGUAGES[n % 3])
        for n in range(90)
    ]
    return language.train(
        invented.create_df(
            spark, [*rows, make_document(1, None), make_document(2, "a", lang=None)]
        )
    )


def test_context_resolves_ambiguous_text_without_overriding_clear_text(spark, model):
    context = [
        (make_page(f"site{n}.com", generate_text(n, 30), "en"), "en")
        for n in range(100, 160)
    ]
    context += [
        (make_page("blog.shop.com", generate_text(n, 30, "de"), "de"), "de")
        for n in range(200, 220)
    ]
    context += [
        (make_page(f"{n}.example.be", generate_text(n, 30, "fr")), "fr")
        for n in range(300, 320)
    ]
    cases = [
        (make_page("blog.shop.com", ""), "de"),
        (make_page("news.shop.com", ""), "de"),
        (make_page("other.be", ""), "fr"),
        (make_page("unseen.fr", ""), "fr"),
        (make_page("unseen.com", "", "FR-ca"), "fr"),
        (make_page("unseen.com", "", "tlh"), "en"),
        (make_page(None, ""), "en"),
        (make_page("blog.shop.com", generate_text(1, 30, "fr"), "de"), "fr"),
    ]
    rows = [row | {"page_id": n} for n, (row, _) in enumerate(cases + context)]
    predictions_df = language.identify_language(
        language.extract_language_signals(invented.create_df(spark, rows, PAGE_SCHEMA)),
        model,
    )
    _, fused_langs, text_langs = zip(
        *sorted_tuples(predictions_df, "page_id", "language", "text_language")
    )
    assert list(fused_langs) == [expected for _, expected in cases + context]
    assert text_langs[: len(cases)] == (None,) * 7 + ("fr",)


def test_discounts_lang_attribute_shared_by_all_templates(spark, model):
    rows = [
        make_page(
            f"{n}.com", generate_text(n, 30, ("de", "de", "de", "en")[n % 4]), "en"
        )
        for n in range(200)
    ]
    pages_df = invented.create_df(
        spark, [*rows, make_page("new.com", "", "en") | {"page_id": 1}], PAGE_SCHEMA
    )
    predictions_df = language.identify_language(
        language.extract_language_signals(pages_df), model
    )
    assert sorted_tuples(predictions_df.filter("page_id = 1"), "language") == [("de",)]


def test_assigns_language_to_edge_case_and_duplicate_rows(spark, model):
    rows = [
        {"url": url, "html": html}
        for html in EDGE_CASE_TEXTS
        for url in (None, "::", "a.de")
    ] * 2
    pages_df = invented.with_conflicting_columns(
        invented.create_df(spark, rows, PAGE_SCHEMA)
    )
    predictions = collect_rows(
        language.identify_language(language.extract_language_signals(pages_df), model)
    )
    assert len(predictions) == len(rows)
    for row in predictions:
        assert row["language"] in LANGUAGES and 0.33 <= row["confidence"] <= 1
        assert row["votes"] == "extra"


def test_handles_empty_input(spark, model):
    assert (
        sorted_tuples(
            language.identify_language(
                language.extract_language_signals(
                    invented.create_df(spark, [], PAGE_SCHEMA)
                ),
                model,
            )
        )
        == []
    )
    signals_df = language.extract_language_signals(
        invented.create_df(spark, [make_page("a.de", "text")], PAGE_SCHEMA)
    )
    untrained_model = language.train(invented.create_df(spark, []))
    assert sorted_tuples(
        language.identify_language(signals_df, untrained_model), "language"
    ) == [("und",)]
