"""Joins, aggregations and block assignment that stay balanced under key skew.

Each row is salted with a hash of a column that varies within the key, such as its id. The other
side of the join is replicated only for the salts each key actually uses, so rare keys add no
overhead and nothing is collected or broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_set,
    explode,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from tillsight.session import checkpoint

# The `turn` value of the round in which a tile's members are compared with each other.
LOCAL_ROUND = -1


def get_shuffle_partitions(rows: DataFrame) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], salt_by: str, **aggregates: Column
) -> DataFrame:
    """Add per-group `aggregates` to each row, like a window function but salted across tasks.

    `rows` is scanned twice, and its keys must not be null.
    """
    salted = _with_salt(rows, salt_by)
    agg_exprs = [expr.alias(name) for name, expr in aggregates.items()]
    aggregated = salted.groupBy(*keys).agg(
        collect_set("_salt").alias("_salts"), *agg_exprs
    )
    aggregated = aggregated.select(*keys, *aggregates, explode("_salts").alias("_salt"))
    return salted.join(aggregated, [*keys, "_salt"]).drop("_salt")


def skew_join(
    rows: DataFrame,
    lookup: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    how: str = "inner",
) -> DataFrame:
    """Run a salted inner or left join to spread each key across tasks. Scans `rows` twice."""
    salted = _with_salt(rows, salt_by)
    salted_lookup = salted.select(*keys, "_salt").distinct().join(lookup, list(keys))
    return salted.join(salted_lookup, [*keys, "_salt"], how).drop("_salt")


def with_tile(rows: DataFrame, capacity: int) -> DataFrame:
    """Replace `locality` with `tile`, a hash partition of that group with bounded total `load`."""
    with_tile_counts = with_group_aggregates(
        rows, ["locality"], "id", _tiles=ceil(F.sum("load") / capacity)
    )
    tile = xxhash64("locality", pmod(xxhash64(lit("tile"), "id"), "_tiles"))
    return with_tile_counts.withColumn("tile", tile).drop("locality", "_tiles")


def assign_local_blocks(tile_members: DataFrame) -> DataFrame:
    """Assign each tile's members to a self-join block, in the format of `assign_probe_blocks`."""
    local_round = lit(LOCAL_ROUND).cast("long")
    return tile_members.withColumns({"turn": local_round, "visitor": lit(False)})


def assign_probe_blocks(
    tile_members: DataFrame, probes: DataFrame, capacity: int
) -> DataFrame:
    """Return `(id, tile, turn, visitor)` rows that pair each probe with a tile's members once.

    `tile_members` has `id` and `tile`; `probes` has `id`, `load` and the target `tile`. A tile's
    probes are flagged as `visitor` and split into as many rounds (`turn`) of bounded load as needed.
    """
    round_counts = checkpoint(
        probes.groupBy("tile").agg(ceil(F.sum("load") / capacity).alias("turns"))
    )
    probe_round = pmod(xxhash64(lit("turn"), "id"), "turns")
    all_rounds = explode(sequence(lit(0), col("turns") - 1))
    probe_rows = skew_join(probes, round_counts, ["tile"], "id").select(
        "id", "tile", probe_round.alias("turn"), lit(True).alias("visitor")
    )
    member_rows = tile_members.join(round_counts, "tile").select(
        "id", "tile", all_rounds, lit(False)
    )
    return probe_rows.union(member_rows)


def _with_salt(rows: DataFrame, salt_by: str) -> DataFrame:
    return rows.withColumn(
        "_salt", pmod(xxhash64(salt_by), lit(get_shuffle_partitions(rows)))
    )
