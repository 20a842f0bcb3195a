"""Predefined corpus queries. Each applies one operator to a full table in a data folder.

Where a query can be expressed in plain SQL, the `<QUERY>_SQL` constant next to it holds the DuckDB
reference implementation, and the tests compare the two results.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat_ws, crc32, lit, sha2

from tillsight.llm import bpe, classifier, corpus, language, quality_rules, sharding
from tillsight.llm.embeddings import near_duplicate_vectors
from tillsight.llm.extraction import extract_main_text
from tillsight.llm.jaccard import JaccardJoin
from tillsight.llm.mixing import Mixture, cycled_weights
from tillsight.llm.substrings import remove_repeated_passages

SOURCE_WEIGHTS = (5, 2, 1)

_WORDS_SQL = r"regexp_extract_all(coalesce({}, ''), '[^\x20\x09-\x0D]+')"
_LOWER_SQL = (
    "translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)


def _components_sql(nodes_table: str) -> str:
    """Build CTEs for the connected `components` of `nodes_table`, given bidirectional `links`."""
    return f"""
    reached(id, other) AS (
        SELECT id, id FROM {nodes_table} UNION SELECT id, b FROM reached JOIN links ON other = a
    ),
    components AS (SELECT id, min(other) AS component_id FROM reached GROUP BY id)"""


def embedding_duplicates(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster embeddings linked by cosine similarity >= 0.9 and select one to keep per cluster."""
    return near_duplicate_vectors(corpus.read_embeddings(spark, data_folder))


def source_mixture(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's word allocation, with source weights cycling through 5, 2 and 1."""
    docs = corpus.read_documents(spark, data_folder)
    return Mixture(docs, cycled_weights(SOURCE_WEIGHTS)).shares()


def token_round_trip(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's BPE token count and checksums of its token ids and decoded text."""
    encoded_df = bpe.encode_with_digests(
        corpus.read_documents(spark, data_folder), bpe.Tokenizer()
    )
    return encoded_df.select("doc_id", "n_tokens", "ids_sha256", "decoded_sha256")


def balanced_shards(spark: SparkSession, data_folder: str) -> DataFrame:
    """Assign documents to 16 shards of similar byte size, keeping identical texts adjacent.

    `grown_shard` is null because balancing by bytes gives no guarantees when a shard is added.
    """
    docs = corpus.read_documents(spark, data_folder)
    docs = docs.select(
        "doc_id", "text", crc32(corpus.coalesce_empty("text")).alias("text_crc32")
    )
    return sharding.assign_shards(docs, key=sharding.grouped_key("text")).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def rule_quality(spark: SparkSession, data_folder: str) -> DataFrame:
    """Return each document's text statistics, quality probability and filter result."""
    docs = corpus.read_documents(spark, data_folder)
    assessed_df = quality_rules.assess_quality(docs.select("doc_id", "text"))
    stat_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assessed_df.select(
        "doc_id", *stat_cols, "base_failed", "kept", "quality_probability"
    )


def jaccard_groups(spark: SparkSession, data_folder: str) -> DataFrame:
    """Cluster documents linked by Jaccard similarity >= 0.75 on five-word shingles."""
    return JaccardJoin(corpus.read_documents(spark, data_folder)).components()


JACCARD_GROUPS_SQL = f"""
    WITH RECURSIVE texts AS (
        SELECT doc_id AS id, {_WORDS_SQL.format(_LOWER_SQL)} AS words FROM documents
    ),
    sets AS (
        SELECT id, list_distinct([
            array_to_string(words[start:start + 4], ' ')
            FOR start IN generate_series(1, greatest(len(words) - 4, least(len(words), 1)))
        ]) AS shingles
        FROM texts
    ),
    entries AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
    links AS (
        SELECT x.id AS a, y.id AS b FROM entries x JOIN entries y USING (shingle)
        GROUP BY x.id, y.id, x.size, y.size
        HAVING 100 * count(*) >= 75 * (x.size + y.size - count(*))
    ),
    {_components_sql("sets")}
    SELECT id AS doc_id, len(shingles) AS n_shingles, component_id
    FROM sets JOIN components USING (id)
"""


def fused_languages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Identify the language of every page and document, with a confidence score.

    Each row has either a `page_id` or a `doc_id`. Documents have no declared language and use their
    source as the host. The text model is trained on the `lang` of documents not marked `held_out`.
    """
    docs = corpus.read_documents(spark, data_folder).withColumn(
        "held_out", corpus.is_held_out()
    )
    model = language.train(docs.filter(~col("held_out")))
    pages = corpus.read_pages(spark, data_folder).select("page_id", "url", "html")
    pages = (
        language.extract_language_signals(pages)
        .drop("url")
        .withColumn("held_out", lit(True))
    )
    texts = docs.select("doc_id", "text", col("source").alias("host"), "held_out")
    return language.identify_language(
        pages.unionByName(texts, allowMissingColumns=True), model
    ).select(
        "doc_id",
        "page_id",
        "language",
        "confidence",
        "text_language",
        "declared",
        "held_out",
    )


def page_articles(spark: SparkSession, data_folder: str) -> DataFrame:
    """Extract the main text of every web page."""
    pages = extract_main_text(corpus.read_pages(spark, data_folder))
    return pages.select("page_id", "url", "text", "n_chars")


def repeated_passages(spark: SparkSession, data_folder: str) -> DataFrame:
    """Deduplicate passages; return removed word counts and checksums of the remaining words."""
    docs = corpus.read_documents(spark, data_folder).select("doc_id", "text")
    checksum = sha2(concat_ws(" ", corpus.split_words("text")), 256).alias(
        "kept_sha256"
    )
    return remove_repeated_passages(docs).select(
        "doc_id", "n_words", "n_removed", checksum
    )


REPEATED_PASSAGES_SQL = f"""
    WITH texts AS (SELECT doc_id, {_WORDS_SQL.format("text")} AS words FROM documents),
    words AS (
        SELECT doc_id, generate_subscripts(words, 1) AS place, unnest(words) AS word FROM texts
    ),
    windows AS (
        SELECT doc_id, place, string_agg(word, ' ') OVER ahead AS phrase FROM words
        WINDOW ahead AS (
            PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 12 FOLLOWING
        )
        QUALIFY count(*) OVER ahead = 13
    ),
    repeats AS (SELECT * FROM windows QUALIFY doc_id > min(doc_id) OVER (PARTITION BY phrase)),
    removed AS (SELECT doc_id, unnest(range(place, place + 13)) AS place FROM repeats),
    kept AS (
        SELECT doc_id, count(*) AS n_kept, string_agg(word, ' ' ORDER BY place) AS text
        FROM words ANTI JOIN removed USING (doc_id, place) GROUP BY doc_id
    )
    SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n_kept, 0) AS n_removed,
        sha256(coalesce(kept.text, '')) AS kept_sha256
    FROM texts LEFT JOIN kept USING (doc_id)
"""


def quality_scores(spark: SparkSession, data_folder: str) -> DataFrame:
    """Score each document's quality with a classifier trained without the `held_out` labels."""
    scored_df = classifier.score(
        corpus.read_documents(spark, data_folder), quality_model(spark, data_folder)
    )
    return scored_df.select(
        "doc_id", corpus.is_held_out().alias("held_out"), "score", "predicted"
    )


def quality_model(spark: SparkSession, data_folder: str) -> classifier.SubwordModel:
    """Train the quality classifier on a data folder's labels, excluding the held-out set."""
    labels = corpus.read_labels(spark, data_folder).filter(~corpus.is_held_out())
    return classifier.train(corpus.read_documents(spark, data_folder), labels)
