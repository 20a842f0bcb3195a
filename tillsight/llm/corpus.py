"""Readers for the corpus tables and column expressions shared by several operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    crc32,
    lit,
    lower,
    max_by,
    pmod,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    transform,
    xxhash64,
)

WORD_PATTERN = r"[^\x20\x09-\x0D]+"
FOLDS = 5
SAMPLE_HASH_RANGE = 2**62


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the documents table: `doc_id`, `text`, `lang`, `source` and `n_chars`."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labels for a subset of documents: `doc_id` and `quality` (1 means good)."""
    return spark.read.parquet(f"{data_dir}/labels.parquet")


def read_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the embeddings table: `vec_id` and `embedding`."""
    return spark.read.parquet(f"{data_dir}/embeddings.parquet")


def read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the raw web pages table: `page_id`, `url` and `html`."""
    return spark.read.parquet(f"{data_dir}/pages.parquet")


def coalesce_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return coalesce(text, lit(""))


def split_words(text: Column | str) -> Column:
    """Split text on ASCII whitespace, returning an empty array for null."""
    return regexp_extract_all(coalesce_empty(text), lit(WORD_PATTERN), 0)


def extract_host(url: Column | str) -> Column:
    """Return a URL's lowercase host without user info or port, or an empty string if absent."""
    host_pattern = r"^\s*(?:(?:[a-z][a-z0-9+.-]*:)?//)?(?:[^/?#@]*@)?([^/?#:\s]*)"
    return regexp_replace(
        regexp_extract(lower(coalesce_empty(url)), host_pattern, 1), r"\.$", ""
    )


def is_held_out(id_column: str = "doc_id") -> Column:
    """Return whether a document is in the holdout set, the 20% of ids excluded from training."""
    return crc32(col(id_column).cast("string")) % FOLDS == 0


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` once per row even inside higher-order functions."""
    return transform(array(value), lambda x: func(x))[0]


def unused_column_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column of `df`."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add the fields of `struct` as top-level columns, replacing columns with the same names."""
    temp_column = unused_column_name(df, "_fields")
    df = df.withColumn(temp_column, struct)
    fields = df.schema[temp_column].dataType.names
    return df.withColumns({field: col(temp_column)[field] for field in fields}).drop(
        temp_column
    )


def unpack_rows(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the input columns packed in the `row` struct, adding or overwriting `new_columns`."""
    row = col("row")
    for name, value in new_columns.items():
        row = row.withField(name, value)
    return df.select(row.alias("row")).select("row.*")


def deduplicate_by_id(df: DataFrame, id_column: str, order_column: str) -> DataFrame:
    """Drop rows with a null id and keep the row with the greatest `order_column` for each id.

    Checks for duplicates first to avoid shuffling wide rows when the ids are already unique.
    """
    df = df.filter(col(id_column).isNotNull())
    if df.groupBy(id_column).count().filter(col("count") > 1).isEmpty():
        return df
    max_row = max_by(F.struct("*"), F.struct(order_column))
    return (
        df.groupBy(col(id_column).alias("id")).agg(max_row.alias("row")).select("row.*")
    )


def bounded_sample(
    df: DataFrame, id_column: str, max_rows: int, seed: int = 0
) -> DataFrame:
    """Sample up to `max_rows` training rows by a hash of their id, added as the `draw` column."""
    hashed_df = df.withColumn(
        "draw", pmod(xxhash64(lit(seed), id_column), lit(SAMPLE_HASH_RANGE))
    )
    # Pre-filter by hash; otherwise every partition would emit its own top `max_rows` rows.
    fraction = min(1.0, (2 * max_rows + 100) / max(df.count(), 1))
    return (
        hashed_df.filter(col("draw") <= int(fraction * SAMPLE_HASH_RANGE))
        .orderBy("draw")
        .limit(max_rows)
    )
