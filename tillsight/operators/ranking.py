"""Global row numbers and running totals without shuffling the table into a single partition.

Rows are range-partitioned and sorted. Each partition numbers its own rows and adds an offset for
the preceding partitions. The offsets have one row per partition, so they are safe to broadcast.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    count,
    desc,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from tillsight.functions.money import mean_amount, coalesce_zero
from tillsight.operators.joins import lookup_join, row_salt
from tillsight.session import checkpoint


def with_position(
    df: DataFrame, sort_cols: Sequence[Column], output_col: str = "position"
) -> DataFrame:
    """Add a 1-based row number ordered by `sort_cols`. The result is globally sorted by it."""
    partitioned = _range_partition(df, sort_cols)
    offsets = _compute_range_offsets(partitioned)
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns, (col("_row") + col("_shift")).alias(output_col)
    )


def with_running_total(
    df: DataFrame, sort_cols: Sequence[Column], amount_col: str
) -> DataFrame:
    """Add `position`, plus the inclusive `running_total` and the `grand_total` of `amount_col`."""
    partitioned = _range_partition(df, sort_cols)
    subtotal = F.sum("_subtotal")
    offsets = _compute_range_offsets(
        partitioned, F.sum(amount_col).alias("_subtotal")
    ).withColumns(
        {
            "_earlier": coalesce_zero(subtotal.over(_preceding_ranges_window())),
            "grand_total": subtotal.over(Window.partitionBy()),
        }
    )
    running_window = (
        Window.partitionBy("_range")
        .orderBy("_row")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    partitioned = partitioned.withColumn(
        "_so_far", coalesce_zero(F.sum(amount_col).over(running_window))
    )
    return partitioned.join(broadcast(offsets), "_range").select(
        *df.columns,
        (col("_row") + col("_shift")).alias("position"),
        (col("_earlier") + col("_so_far")).alias("running_total"),
        "grand_total",
    )


def first_rows(df: DataFrame, order_by: Sequence[str], limit: int = 10) -> DataFrame:
    """Return the first `limit` rows by ascending `order_by`, nulls last, with their `position`."""
    sort_cols = [asc_nulls_last(column) for column in order_by]
    position = row_number().over(Window.orderBy(*sort_cols)).alias("position")
    return df.orderBy(*sort_cols).limit(limit).select(position, *df.columns)


def rank_groups_by_mean(df: DataFrame, group_col: str, amount_col: str) -> DataFrame:
    """Rank the groups in `group_col` by their mean of `amount_col`.

    Adds `group_mean` and the 0-based `rank_ascending` and `rank_descending`. Both ranks break
    ties by ascending group key. Rows with a null group key are dropped.
    """
    df = checkpoint(df.filter(col(group_col).isNotNull()))
    mean = mean_amount(F.sum(amount_col), count(amount_col))
    groups = df.groupBy(group_col).agg(mean.alias("group_mean"))
    for rank_col, direction in (("rank_ascending", asc), ("rank_descending", desc)):
        groups = with_position(
            groups, [direction("group_mean"), asc(group_col)], rank_col
        )
        groups = groups.withColumn(rank_col, (col(rank_col) - 1).cast("int"))
    return lookup_join(df, groups, [group_col])


def _range_partition(df: DataFrame, sort_cols: Sequence[Column]) -> DataFrame:
    """Range-partition and sort, adding the partition id `_range` and a consecutive `_row` in each.

    A row hash salts the sort key so that a skewed key can span partitions. Range bounds come
    from sampling, so the result is checkpointed to keep them stable across later reads.
    """
    partitioned = df.withColumn("_tie", row_salt(df))
    partitioned = partitioned.repartitionByRange(
        *sort_cols, "_tie"
    ).sortWithinPartitions(*sort_cols)
    id_cols = {"_range": spark_partition_id(), "_row": monotonically_increasing_id()}
    return checkpoint(partitioned.drop("_tie").withColumns(id_cols))


def _compute_range_offsets(partitioned: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return one row per partition, with the `_shift` offset from `_row` to global position."""
    partition_stats = partitioned.groupBy("_range").agg(
        count("*").alias("_rows"), F.min("_row").alias("_first"), *extra_aggs
    )
    preceding_rows = coalesce(F.sum("_rows").over(_preceding_ranges_window()), lit(0))
    return partition_stats.withColumn("_shift", preceding_rows + 1 - col("_first"))


def _preceding_ranges_window():
    return Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
