"""Test data for the corpus tests. All words, texts, labels and pages here are synthetic."""

from __future__ import annotations

import random
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import create_map, lit

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)
SYLLABLES = {
    "en": "th er ing on ed wh ea ly sh ou".split(),
    "de": "sch ung ein ach pf tz ü keit ge ß".split(),
    "fr": "eau é oi ment aux è ç que ier ê".split(),
}
FUNCTION_WORDS = {"en": "the of and to", "de": "der die und von", "fr": "le les et des"}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "two joined words here",
    "nul\x00inside \x1c\x85 🙂🙂 İstanbul ÀB",
    "a a a a a a a a a a a a a a a a a a a a",
    "same line\nsame line\n \n \nsame line\r\n#$% <b>|</b>",
    "x" * 70_000,
]

# Names the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "id row size key slot shard score predicted words found cut position epoch item host votes "
    "kept n_words component_id token_ids language places _fields _salt count"
).split()


def generate_words(rng: random.Random, count: int, language: str = "en") -> list[str]:
    """Generate `count` words of synthetic prose."""

    def generate_word(position: int) -> str:
        if rng.random() < 0.3:
            word = rng.choice(FUNCTION_WORDS[language].split())
        else:
            word = "".join(rng.choices(SYLLABLES[language], k=rng.randint(2, 4)))
        return word + "." if position % 12 == 11 else word

    return [generate_word(position) for position in range(count)]


def generate_text(seed: int, count: int = 80, language: str = "en") -> str:
    return " ".join(generate_words(random.Random(seed), count, language))


def junk(seed: int, count: int = 80) -> str:
    """Generate low-quality text by corrupting synthetic prose in one of three ways."""
    words = generate_text(seed, count).split()
    corrupted_texts = (
        "### ".join(words),
        "!! ".join(words).upper(),
        " | ".join(w for w in words if len(w) > 4),
    )
    return corrupted_texts[seed % 3]


def apply_random_edits(text: str, n_edits: int, seed: int) -> str:
    rng, words = random.Random(seed), text.split()
    for position in rng.sample(range(len(words)), n_edits):
        words[position] = f"edit{rng.randrange(40)}"
    return " ".join(words)


def make_document(
    doc_id: int | None, text: str | None, source="web", lang="en"
) -> dict:
    return dict(
        zip(
            DOCUMENT_SCHEMA.names,
            (doc_id, text, lang, source, text and len(text) or None),
        )
    )


def create_df(
    spark, rows: Sequence[dict], schema: pa.Schema = DOCUMENT_SCHEMA, parts: int = 3
) -> DataFrame:
    return spark.createDataFrame(pa.Table.from_pylist(rows, schema)).repartition(parts)


def create_documents_df(spark, texts: Sequence[str | None]) -> DataFrame:
    return create_df(
        spark, [make_document(doc_id, text) for doc_id, text in enumerate(texts)]
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    extra_columns = {
        name: lit("extra") for name in (*CONFLICTING_COLUMNS, "dotted.name")
    }
    return df.withColumns(extra_columns | {"tags": create_map(lit("a"), lit(1))})
