"""Mix data sources according to target weights using weighted fair queueing.

Each source is a queue of documents, reshuffled every epoch. A document's virtual finish time is
its queue's cumulative word count (inclusive) divided by the source's target. All queues are merged
in finish time order and truncated at the word budget. Every prefix of the resulting stream matches
the target proportions to within one document per source.

Both running totals are computed over range partitions, so no source has to fit in a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    explode,
    get,
    greatest,
    least,
    lit,
    nullif,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from tillsight.llm.corpus import unpack_rows, split_words
from tillsight.operators.joins import lookup_join
from tillsight.operators.ranking import with_position, with_running_total
from tillsight.session import checkpoint

MAX_EPOCHS = 3
COPIES_PER_RUN = 1_000

# Adds a `weight` column to a DataFrame of `source` and `source_size`, with one row per source.
Weighting = Callable[[DataFrame], DataFrame]


def named_weights(
    weights: Mapping[str | None, float], others: float = 0.0
) -> Weighting:
    """Assign weights by source name. The key None matches the null source."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        cases = [
            when(col("source").eqNullSafe(name), value)
            for name, value in weights.items()
        ]
        return sources.withColumn("weight", coalesce(*cases, lit(others)))

    return assign_weights


def cycled_weights(weights: Sequence[float]) -> Weighting:
    """Assign `weights` round-robin to sources sorted in code point order, nulls last."""

    def assign_weights(sources: DataFrame) -> DataFrame:
        ranked = with_position(sources, [asc_nulls_last("source")])
        weight = get(
            lit(list(weights)), ((col("position") - 1) % len(weights)).cast("int")
        )
        return ranked.withColumn("weight", weight).drop("position")

    return assign_weights


class Mixture:
    """A stream of `budget` words sampled from `docs` by `source`.

    The budget defaults to the total word count of `docs` and is allocated by weight. Each source
    is read at most `max_epochs` times. Any shortfall is redistributed to the other sources, and
    the stream is shorter if all are exhausted. Ties are broken by hash, so the result is
    deterministic for a given `seed` regardless of partitioning.

    Null is treated as a separate source, and sources without a positive weight are not sampled.
    Texts that are null or have no words have size 0 and are never sampled. Rows with the same id,
    source and text are counted and queued separately. Ids may be null. Empty input returns empty
    results.
    """

    def __init__(
        self,
        docs: DataFrame,
        weighting: Weighting,
        budget: int | None = None,
        max_epochs: int = MAX_EPOCHS,
        seed: int = 0,
    ) -> None:
        if max_epochs < 1 or (budget or 0) < 0:
            raise ValueError(
                "a mixture needs at least one epoch and a budget that is not negative"
            )
        self._docs = docs
        doc_sizes = docs.select(
            _document_key(), size(split_words("text")).cast("long").alias("size")
        )
        items = checkpoint(
            doc_sizes.groupBy("item", "size").agg(count("*").alias("rows"))
        )
        self._repeated = items.filter(col("rows") > 1).select("item", "rows")
        total_words = F.sum(col("size") * col("rows"))
        source_sizes = items.groupBy("item.source").agg(
            total_words.alias("source_size")
        )
        sources = checkpoint(weighting(checkpoint(source_sizes)))
        if budget is None:
            budget = sources.agg(F.sum("source_size")).first()[0] or 0

        sources = _with_targets(sources, budget, max_epochs)
        sources = with_running_total(sources, [asc("source")], "source_size").select(
            struct("source").alias("queue"),
            "source_size",
            "target",
            ((col("running_total") - col("source_size")) * max_epochs).alias(
                "queued_before"
            ),
        )
        queued = _explode_copies(items).withColumn("queue", struct("item.source"))
        self._items = lookup_join(queued, sources, ["queue"]).drop("queue")
        self._stream = _build_weighted_stream(self._items, budget, max_epochs, seed)

    def documents(self) -> DataFrame:
        """Return one row per sampled occurrence, with its `epoch` and `position` in the stream.

        These two columns overwrite existing columns with the same names.
        """
        keyed = self._docs.select(_document_key(), struct("*").alias("row"))
        sampled = _with_copy_number(keyed, self._repeated).join(
            self._stream, ["item", "copy"]
        )
        return unpack_rows(sampled, {name: col(name) for name in ("epoch", "position")})

    def shares(self) -> DataFrame:
        """Return `size`, `source_size`, `target`, words `taken` and `copies` for each input row."""
        sample_counts = self._stream.groupBy("item", "copy").agg(
            count("*").alias("copies")
        )
        item_stats = self._items.join(sample_counts, ["item", "copy"], "left").fillna(
            0, ["copies"]
        )
        return item_stats.select(
            "item.doc_id",
            "size",
            "source_size",
            "target",
            (col("size") * col("copies")).alias("taken"),
            "copies",
            "item.source",
        )


def _document_key() -> Column:
    """Return the composite document key. Using a struct makes joins on its fields null-safe."""
    return struct("source", "doc_id", xxhash64("text").alias("content")).alias("item")


def _explode_copies(items: DataFrame) -> DataFrame:
    """Explode each item into `copy` numbers 1 to `rows`, splitting large counts across tasks."""
    unique = items.filter(col("rows") == 1).withColumnRenamed("rows", "copy")
    starts = explode(sequence(lit(1), "rows", lit(COPIES_PER_RUN)))
    runs = (
        items.filter(col("rows") > 1)
        .withColumn("start", starts)
        .repartition("item", "start")
    )
    copy_number = explode(
        sequence("start", least(col("start") + COPIES_PER_RUN - 1, "rows"))
    )
    return unique.unionByName(runs.select("item", "size", copy_number.alias("copy")))


def _with_copy_number(df: DataFrame, duplicate_counts: DataFrame) -> DataFrame:
    """Add a 1-based `copy` number within each item, ordered by a hash of the full row."""
    if duplicate_counts.isEmpty():
        return df.withColumn("copy", lit(1))
    offset = (col("running_total") - col("rows")).alias("before")
    offsets = with_running_total(duplicate_counts, [asc("item")], "rows").select(
        "item", offset
    )
    df = lookup_join(df, offsets, ["item"], "left")
    unique = df.filter(col("before").isNull()).select(
        "item", "row", lit(1).alias("copy")
    )

    duplicates = df.filter(col("before").isNotNull())
    duplicates = duplicates.withColumn("values", xxhash64(col("row").cast("string")))
    duplicates = with_position(duplicates, [asc("item"), asc("values")])
    copy_number = (col("position") - col("before")).alias("copy")
    return unique.unionByName(duplicates.select("item", "row", copy_number))


def _with_targets(sources: DataFrame, budget: int, max_epochs: int) -> DataFrame:
    """Add each source's `target` word count by weighted water-filling, capped at its capacity."""
    weight = greatest(col("weight").cast("double"), lit(0.0))
    capacity = col("source_size") * max_epochs
    words_per_weight, prev_num_exhausted = 0.0, -1
    while True:
        exhausted = capacity <= weight * words_per_weight
        num_exhausted, allocated, active_weight = sources.agg(
            count_if(exhausted),
            F.sum(when(exhausted, capacity)),
            F.sum(when(~exhausted, weight)),
        ).first()
        if num_exhausted == prev_num_exhausted or not active_weight:
            return sources.withColumn(
                "target", least(capacity.cast("double"), weight * words_per_weight)
            )
        words_per_weight = max(
            words_per_weight, (budget - (allocated or 0)) / active_weight
        )
        prev_num_exhausted = num_exhausted


def _build_weighted_stream(
    items: DataFrame, budget: int, max_epochs: int, seed: int
) -> DataFrame:
    """Return the `item`, `copy`, `epoch` and `position` of each stream entry within the budget."""
    queued = items.filter(col("size") > 0).select(
        "item",
        "copy",
        "size",
        "target",
        "queued_before",
        explode(sequence(lit(0), lit(max_epochs - 1))).alias("epoch"),
    )
    # xxhash64 ignores nulls, so the copy number does not affect the first copy's sort key.
    copy_salt = nullif("copy", lit(1))
    queued = queued.withColumn("draw", xxhash64(lit(seed), "epoch", "item", copy_salt))
    shuffle_order = [asc(name) for name in ("epoch", "draw", "item", "copy")]
    queued = with_running_total(queued, [asc("item.source"), *shuffle_order], "size")

    finish_time = (col("running_total") - col("queued_before")) / col("target")
    scheduled = queued.filter(col("target") > 0).select(
        "item", "copy", "size", "epoch", "draw", finish_time.alias("finish")
    )
    stream = with_running_total(scheduled, [asc("finish"), *shuffle_order], "size")
    within_budget = stream.filter(col("running_total") <= budget)
    return within_budget.select("item", "copy", "epoch", "position")
