"""Build a tokenized training mix from raw documents: filter, deduplicate twice, mix and encode.

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the data directory, and processes the
full output of the previous stage. All stages except the last preserve their input columns. See the
operators in `tillsight.llm` for how nulls, duplicate rows and empty tables are handled.

    spark-submit corpus_pipeline.py DATA_FOLDER OUTPUT_FOLDER
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, lit, struct, when

from tillsight.llm import bpe, classifier
from tillsight.llm.corpus import read_documents, unpack_rows
from tillsight.llm.jaccard import drop_near_duplicates
from tillsight.llm.mixing import Mixture, cycled_weights
from tillsight.llm.queries import SOURCE_WEIGHTS, quality_model
from tillsight.llm.substrings import remove_repeated_passages
from tillsight.session import start_session, new_work_folder


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with a quality classifier trained on the labels in `sf_dir`."""
    scored_df = classifier.score(_pack_rows(docs, "text"), quality_model(spark, sf_dir))
    return scored_df.filter(col("predicted") == 1).select("row.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, keeping the first document of each group."""
    return drop_near_duplicates(docs)


def cut_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove passages seen in an earlier document, and drop documents that lose every word."""
    deduped_df = remove_repeated_passages(
        _pack_rows(docs, "doc_id", "text", blank="text")
    )
    is_unchanged = col("n_removed") == 0
    updates = {"text": col("text")}
    if "n_chars" in docs.columns:
        updates["n_chars"] = when(is_unchanged, col("row.n_chars")).otherwise(
            length("text")
        )
    return unpack_rows(
        deduped_df.filter(is_unchanged | (col("n_removed") < col("n_words"))), updates
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample documents to match the source weights, ordered by mix position."""
    packed_df = _pack_rows(docs, "doc_id", "text", "source", blank="text")
    mixed_df = (
        Mixture(packed_df, cycled_weights(SOURCE_WEIGHTS))
        .documents()
        .orderBy("position")
    )
    return unpack_rows(mixed_df, {"text": col("text")})


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """BPE-encode each row of the mix, with checksums of its token IDs and decoded text."""
    encoded_df = bpe.encode_with_digests(docs, bpe.Tokenizer())
    return encoded_df.select(
        "doc_id", "n_tokens", "ids_sha256", "decoded_sha256", "token_ids"
    )


STAGES = [
    ("quality_classifier", keep_good_documents),
    ("jaccard_join", keep_one_of_each_group),
    ("substring_dedup", cut_repeated_passages),
    ("source_mixing", mix_sources),
    ("bpe_encoding", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages on the documents in `sf_dir`, writing each result to the shared directory."""
    work_dir = new_work_folder(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for stage_name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{work_dir}/{stage_name}")
        docs = spark.read.parquet(f"{work_dir}/{stage_name}")
    return docs


def _pack_rows(
    docs: DataFrame, *required_cols: str, blank: str | None = None
) -> DataFrame:
    """Select `required_cols` plus the full row as a `row` struct, safe from column name collisions.

    The `blank` column, if given, is set to null in `row` to avoid shuffling it twice.
    """
    row_struct = struct("*")
    if blank:
        row_struct = row_struct.withField(
            blank, lit(None).cast(docs.schema[blank].dataType)
        )
    return docs.select(*required_cols, row_struct.alias("row"))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_folder", help="holds documents.parquet and labels.parquet"
    )
    parser.add_argument("output_folder", help="a new folder for the token ids")
    arguments = parser.parse_args()
    run(start_session(), arguments.data_folder).write.parquet(arguments.output_folder)
