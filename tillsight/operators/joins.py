"""Lookup joins that handle skewed join keys by broadcasting or salting."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    desc,
    explode,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    struct,
    to_json,
    xxhash64,
)

from tillsight.session import checkpoint

BROADCAST_BYTES = 32 * 2**20
ROWS_PER_SALT = 500_000
MAX_SALTED_KEYS = 10_000

# Join types whose result is unaffected by replicating lookup rows across tasks.
JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    broadcast_bytes: int = BROADCAST_BYTES,
) -> DataFrame:
    """Join `df` to a `lookup_df` that has few rows per key; `how` is one of JOIN_TYPES.

    The lookup is broadcast if its estimated size is at most `broadcast_bytes`, which avoids
    shuffling `df`. Otherwise, both sides are shuffled with the hot keys salted.
    """
    lookup_df = checkpoint(lookup_df)
    size_bytes = (
        lookup_df.agg(F.sum(octet_length(to_json(struct("*"))))).first()[0] or 0
    )
    if size_bytes <= broadcast_bytes:
        return df.join(broadcast(lookup_df), list(join_keys), how)
    return salted_join(df, lookup_df, join_keys, how)


def salted_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    rows_per_salt: int = ROWS_PER_SALT,
) -> DataFrame:
    """Run a shuffle join that salts each hot key of `df` in proportion to its row count.

    Only the lookup rows for hot keys are replicated. The hot key list is broadcast, so it is
    capped at `MAX_SALTED_KEYS`; keys beyond the cap are still joined, but without salting.
    """
    if how not in JOIN_TYPES:
        raise ValueError(f"a salted join is one of {JOIN_TYPES}, not {how!r}")
    join_keys = list(join_keys)
    salt_counts_df = df.groupBy(join_keys).agg(
        ceil(count("*") / rows_per_salt).alias("_salts")
    )
    hot_keys_df = (
        salt_counts_df.filter(col("_salts") > 1)
        .orderBy(desc("_salts"))
        .limit(MAX_SALTED_KEYS)
    )
    # Match keys by hash, which has a fixed width and also handles null keys.
    key_hash = xxhash64(*(col(k).cast(df.schema[k].dataType) for k in join_keys)).alias(
        "_key"
    )
    hot_keys_df = checkpoint(
        hot_keys_df.groupBy(key_hash).agg(F.max("_salts").alias("_salts"))
    )

    def add_salt_counts(side_df: DataFrame) -> DataFrame:
        side_df = side_df.select("*", key_hash).join(
            broadcast(hot_keys_df), "_key", "left"
        )
        return side_df.drop("_key").fillna(1, ["_salts"])

    salt = pmod(row_salt(df), col("_salts"))
    exploded_salts = explode(sequence(lit(0), col("_salts") - 1))
    left_df = add_salt_counts(df).withColumn("_salt", salt).drop("_salts")
    right_df = (
        add_salt_counts(lookup_df).withColumn("_salt", exploded_salts).drop("_salts")
    )
    return left_df.join(right_df, [*join_keys, "_salt"], how).drop("_salt")


def row_salt(df: DataFrame) -> Column:
    """Hash each row's values into a salt, including the partition ID to spread duplicate rows.

    Unlike a random salt, it is deterministic across task retries.
    """
    hashable_cols = [
        name for name, dtype in df.dtypes if not re.search(r"\b(map<|variant)", dtype)
    ]
    return xxhash64(spark_partition_id(), *(f"`{name}`" for name in hashable_cols))
