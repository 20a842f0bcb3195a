"""Exact Jaccard similarity self-join on documents' word shingles, using prefix trees.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Fingerprint matching finds shared shingles. Shingles that occur in exactly the same documents are
   merged into one weighted token. Sets with too few shared shingles to match are pruned.
3. The remaining sets have their tokens sorted by ascending global frequency and are partitioned
   into tiles of bounded size that tend to co-locate similar sets. Each tile becomes a prefix tree.
4. Prefix filtering: two similar sets must share a token in their prefixes, so a set only probes
   the trees of tiles that contain such a token.

Connected components need no links between sets that are already connected. Sets are first linked
within each tile, then each set probes its largest candidate group, and only sets that are still
disconnected probe every candidate tile. A large cluster of near duplicates thus takes linear work.

Comparisons use 64-bit hashes for shingles, 55-bit hashes for tokens and 128-bit hashes for sets.
"""

from __future__ import annotations

from collections.abc import Iterator
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    desc,
    floor,
    inline,
    lit,
    log,
    log2,
    max_by,
    pmod,
    shiftleft,
    shiftrightunsigned,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
)

from tillsight.llm import groups
from tillsight.llm.arrays import (
    WordIndex,
    change_mask,
    argsort_pairs,
    find_runs,
    mix64,
    slice_by_bytes,
)
from tillsight.llm.census import (
    Fingerprints,
    BucketPostings,
    bucket_count,
    match_fingerprints,
)
from tillsight.llm.components import connected_components
from tillsight.llm.corpus import deduplicate_by_id
from tillsight.llm.groups import skew_join, with_group_aggregates
from tillsight.llm.prefix_tree import OrderedSet, PrefixTree
from tillsight.session import checkpoint, add_library_to_worker_path

SHINGLE_WORDS = 5
THRESHOLD = 0.75

# Approximate sets per tile; a set with more than TOKENS_PER_SET tokens counts as several.
SETS_PER_TILE = 512
TOKENS_PER_SET = 1_000

LINK_SCHEMA = pa.schema(
    [(name, pa.int64()) for name in ("a", "b", "n_shared", "n_union")]
)
LINKS_PER_BATCH = 10_000


class JaccardJoin:
    """Self-join of documents whose shingle sets have a Jaccard similarity of at least `threshold`.

    A shingle set holds the distinct n-grams of `shingle_words` words from the full text, after
    ASCII lowercasing. A shorter text is one shingle. Null or blank text has none and never matches.

    Rows with a null `doc_id` are dropped, and duplicate ids keep the greatest text. Other columns
    are ignored, and empty input returns empty results. The constructor builds the index, which all
    methods reuse.
    """

    def __init__(
        self,
        docs: DataFrame,
        threshold: float = THRESHOLD,
        shingle_words: int = SHINGLE_WORDS,
        sets_per_tile: int = SETS_PER_TILE,
    ) -> None:
        if not 0 < threshold <= 1 or shingle_words < 1:
            raise ValueError(
                "the threshold lies in (0, 1], and a shingle has at least one word"
            )
        add_library_to_worker_path(docs.sparkSession)
        self._threshold = Fraction(threshold).limit_denominator(10**6)
        self._capacity = sets_per_tile
        texts = docs.select(col("doc_id").cast("long"), "text")
        texts = deduplicate_by_id(texts, "doc_id", "text")
        self._members = checkpoint(_group_identical_sets(texts, shingle_words))
        tokens = checkpoint(self._shared_tokens(texts, shingle_words))
        ordered_sets = checkpoint(self._ordered_sets(tokens))
        self._sets = ordered_sets.select("id", "size", "tokens", "weights")
        prefixes = ordered_sets.drop("tokens", "weights")
        self._heads = checkpoint(groups.with_tile(prefixes, sets_per_tile))

    def members(self) -> DataFrame:
        """Return each `doc_id`, `n_shingles` and `representative` (lowest id with the same set)."""
        return self._members.withColumnRenamed("id", "representative")

    def pairs(self) -> DataFrame:
        """Return all matching representatives `a < b` with `n_shared` and `n_union` shingle counts.

        Unlike `components`, this is quadratic in the size of a near-duplicate cluster.
        """
        singletons = self._heads.withColumns({"group": col("id"), "rank": col("id")})
        cross_tile_links = self._visit(
            singletons, self._all_visits(singletons), spanning=False
        )
        return self._compare(self._home_seats(), spanning=False).union(cross_tile_links)

    def components(self) -> DataFrame:
        """Return each `doc_id` with `n_shingles` and `component_id`, the smallest connected id."""
        links = checkpoint(self._compare(self._home_seats(), spanning=True))
        for find_probes in (self._likeliest_visits, self._all_visits):
            grouped = checkpoint(self._with_groups(links))
            links = links.union(
                checkpoint(self._visit(grouped, find_probes(grouped), spanning=True))
            )
        labelled = skew_join(
            self._members, connected_components(links), ["id"], "doc_id", "left"
        )
        component = coalesce("component", "id").alias("component_id")
        return labelled.select("doc_id", "n_shingles", component)

    def _shared_tokens(self, texts: DataFrame, shingle_words: int) -> DataFrame:
        """Return the weighted tokens of representatives with enough shared shingles to match."""
        fingerprint_fn = partial(_fingerprint_shingles, length=shingle_words)
        matches = match_fingerprints(
            texts, bucket_count(texts), fingerprint_fn, _assign_tokens
        )
        representatives = self._members.filter(col("doc_id") == col("id"))
        n_shared = aggregate(
            "counts", lit(0).cast("long"), lambda acc, count: acc + count
        )
        return (
            matches.join(
                representatives.select("id", col("n_shingles").alias("size")), "id"
            )
            .withColumn("remaining", n_shared)
            .filter(self._enough_remains())
            .select("id", "size", inline(arrays_zip("found", "counts")))
            .toDF("id", "size", "token", "weight")
        )

    def _ordered_sets(self, tokens: DataFrame) -> DataFrame:
        """Return one row per set with its sorted tokens and the `prefix` for prefix filtering."""
        token_counts = with_group_aggregates(
            tokens, ["token"], "id", holders=F.count("*")
        )
        # Encode document frequency in the high bits so token values define the global sort order.
        frequency_bits = shiftleft(floor(4 * log2("holders")), 55)
        ranked = token_counts.filter(col("holders") > 1).withColumn(
            "token", frequency_bits + shiftrightunsigned("token", 9)
        )
        suffix_window = Window.partitionBy("id").orderBy(desc("token"))
        ranked = ranked.withColumn("remaining", F.sum("weight").over(suffix_window))

        # `reach` is an upper bound on the size of a matching set if no earlier token is shared.
        size_factor = self._threshold.numerator
        overlap_factor = sum(self._threshold.as_integer_ratio())
        max_match_size = ceil(col("remaining") * overlap_factor / size_factor) - col(
            "size"
        )
        prefix_entry = when(
            self._enough_remains(), struct("token", max_match_size.alias("reach"))
        )
        # Weighted MinHash: similar sets usually select the same token.
        uniform_hash = (pmod(xxhash64("token"), lit(2**32)) + 1) / 2**32
        sets = ranked.groupBy("id", "size").agg(
            sort_array(collect_list(struct("token", "weight"))).alias("entries"),
            collect_list(prefix_entry).alias("prefix"),
            max_by("token", log(uniform_hash) / col("weight")).alias("locality"),
            ceil(F.count("*") / TOKENS_PER_SET).alias("load"),
        )
        columns = {"tokens": col("entries.token"), "weights": col("entries.weight")}
        return sets.filter(size("prefix") > 0).withColumns(columns).drop("entries")

    def _enough_remains(self) -> Column:
        numerator, denominator = self._threshold.as_integer_ratio()
        return col("remaining") * denominator >= col("size") * numerator

    def _with_groups(self, links: DataFrame) -> DataFrame:
        """Label each set with its connected component (`group`) and that group's `rank` by size."""
        labelled = self._heads.join(connected_components(links), "id", "left")
        labelled = labelled.withColumn("group", coalesce("component", "id")).drop(
            "component"
        )
        rank = struct(F.count("*").alias("sets"), F.min("id").alias("first"))
        return with_group_aggregates(labelled, ["group"], "id", rank=rank)

    @staticmethod
    def _outranked(grouped: DataFrame) -> DataFrame:
        """Return prefix tokens shared with a higher-ranked group, with the highest as `leader`."""
        entries = grouped.select("*", inline("prefix")).drop("prefix")
        with_leader = with_group_aggregates(
            entries, ["token"], "id", leader=F.max(struct("rank", "tile"))
        )
        return with_leader.filter(col("rank") < col("leader.rank"))

    def _likeliest_visits(self, grouped: DataFrame) -> DataFrame:
        cross_tile_tokens = self._outranked(grouped).filter(
            col("leader.tile") != col("tile")
        )
        return cross_tile_tokens.groupBy("id", "load").agg(
            F.max("leader")["tile"].alias("tile")
        )

    def _all_visits(self, grouped: DataFrame) -> DataFrame:
        tile_bounds = (
            grouped.select("size", "rank", col("tile").alias("host"), inline("prefix"))
            .groupBy("token", "host")
            .agg(
                F.max("rank").alias("highest"),
                F.min("size").alias("smallest"),
                F.max("reach").alias("farthest"),
            )
        )
        is_candidate = (
            (col("host") != col("tile"))
            & (col("highest") > col("rank"))
            & (col("smallest") <= col("reach"))
            & (col("farthest") >= col("size"))
        )
        probe_tokens = checkpoint(self._outranked(grouped).drop("leader"))
        probes = skew_join(probe_tokens, tile_bounds, ["token"], "id").filter(
            is_candidate
        )
        return probes.select("id", "load", col("host").alias("tile")).distinct()

    def _home_seats(self) -> DataFrame:
        return groups.assign_local_blocks(
            self._heads.select("id", "tile", col("id").alias("group"))
        )

    def _visit(
        self, grouped: DataFrame, probes: DataFrame, spanning: bool
    ) -> DataFrame:
        assignments = groups.assign_probe_blocks(
            grouped, checkpoint(probes), self._capacity
        )
        return self._compare(
            assignments.join(grouped.select("id", "group"), "id"), spanning
        )

    def _compare(self, assignments: DataFrame, spanning: bool) -> DataFrame:
        blocks = assignments.join(self._sets, "id").repartition("tile", "turn")
        search_fn = partial(
            _search_prefix_trees, threshold=self._threshold, spanning=spanning
        )
        schema = ", ".join(f"{name} long" for name in LINK_SCHEMA.names)
        return blocks.sortWithinPartitions("tile", "turn", "id").mapInArrow(
            search_fn, schema
        )


def drop_near_duplicates(
    docs: DataFrame, threshold: float = THRESHOLD, shingle_words: int = SHINGLE_WORDS
) -> DataFrame:
    """Keep the document with the smallest id in each near-duplicate cluster, with all its columns.

    Rows are first deduplicated by id. Rows with a null id or no words are always kept.
    """
    deduplicated = deduplicate_by_id(docs, "doc_id", "text")
    components = JaccardJoin(deduplicated, threshold, shingle_words).components()
    root_ids = components.filter(col("doc_id") == col("component_id")).select(
        "component_id"
    )
    packed = deduplicated.select(
        col("doc_id").alias("component_id"), struct("*").alias("row")
    )
    canonical_docs = packed.join(root_ids, "component_id", "left_semi").select("row.*")
    return canonical_docs.union(docs.filter(col("doc_id").isNull()))


def _fingerprint_shingles(docs: pa.RecordBatch, length: int) -> Fingerprints:
    words = WordIndex(pc.ascii_lower(docs["text"]))
    spans = [(np.flatnonzero(words.room >= length), length)]
    for count in np.unique(
        words.counts[(words.counts > 0) & (words.counts < length)]
    ).tolist():
        spans.append((words.first[:-1][words.counts == count], count))
    keys, routing_hashes = (
        np.concatenate([words.windows(starts, count, seed) for starts, count in spans])
        for seed in (0, 1)
    )
    row_idx = np.concatenate([words.text[starts] for starts, _ in spans])
    return Fingerprints(keys, routing_hashes, docs["doc_id"].to_numpy()[row_idx])


def _group_identical_sets(texts: DataFrame, shingle_words: int) -> DataFrame:
    """Return each `doc_id` with `n_shingles` and the smallest `id` with an identical set."""

    def compute_digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in slice_by_bytes(batch["text"]):
                yield _compute_set_digests(batch[chunk], shingle_words)

    digests = texts.mapInArrow(
        compute_digests, "doc_id long, n_shingles long, high long, low long"
    )
    keys = ["n_shingles", "high", "low"]
    grouped = with_group_aggregates(
        checkpoint(digests), keys, "doc_id", first=F.min("doc_id")
    )
    representative_id = when(col("n_shingles") > 0, col("first")).otherwise(
        col("doc_id")
    )
    return grouped.select("doc_id", "n_shingles", representative_id.alias("id"))


def _compute_set_digests(docs: pa.RecordBatch, shingle_words: int) -> pa.RecordBatch:
    indexed_docs = pa.record_batch(
        {"doc_id": np.arange(len(docs)), "text": docs["text"]}
    )
    keys, routing_hashes, row_idx = _fingerprint_shingles(indexed_docs, shingle_words)
    order = argsort_pairs(keys, row_idx)
    order = order[change_mask(keys[order], row_idx[order])]
    sums = {}
    for name, values in (
        ("n_shingles", 1),
        ("high", keys[order]),
        ("low", routing_hashes[order]),
    ):
        sums[name] = np.zeros(len(docs), np.int64)
        np.add.at(sums[name], row_idx[order], values)
    return pa.record_batch({"doc_id": docs["doc_id"], **sums})


def _assign_tokens(holdings: BucketPostings) -> tuple[np.ndarray, np.ndarray]:
    """Map each shared shingle to a hash of its posting list, or its own key if a split hot key."""
    keys = holdings.keys[holdings.shared]
    doc_ids = holdings.doc_ids[holdings.shared]
    starts, counts = find_runs(keys)
    posting_hashes = np.repeat(np.add.reduceat(mix64(doc_ids), starts), counts).view(
        np.int64
    )
    return np.where(holdings.crowded[holdings.shared], keys, posting_hashes), doc_ids


def _iter_block_sets(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[int, int, bool, OrderedSet]]:
    for batch in batches:
        scalar_columns = ("tile", "turn", "visitor", "id", "group", "size")
        scalars = zip(*(batch[name].to_pylist() for name in scalar_columns))
        arrays = (
            batch[name].to_numpy(zero_copy_only=False) for name in ("tokens", "weights")
        )
        for (tile, round_id, is_probe, *metadata), tokens, weights in zip(
            scalars, *arrays
        ):
            yield tile, round_id, is_probe, OrderedSet(
                *metadata, tokens.tolist(), weights.tolist()
            )


def _search_prefix_trees(
    batches: Iterator[pa.RecordBatch], threshold: Fraction, spanning: bool
) -> Iterator[pa.RecordBatch]:
    """Build a prefix tree per block and query it with the probes, or the members if local."""
    links = []
    for (_, round_id), block_rows in groupby(
        _iter_block_sets(batches), lambda row: row[:2]
    ):
        tile_members, probes = [], []
        for _, _, is_probe, ordered_set in block_rows:
            (probes if is_probe else tile_members).append(ordered_set)
        tree = PrefixTree(tile_members, threshold)
        links += [
            (probe.id, match.id, overlap, probe.size + match.size - overlap)
            for probe in (tile_members if round_id == groups.LOCAL_ROUND else probes)
            for match, overlap in tree.matches(probe, spanning)
            if spanning or probe.id < match.id
        ]
        if len(links) >= LINKS_PER_BATCH:
            yield pa.record_batch(list(zip(*links)), LINK_SCHEMA)
            links = []
    if links:
        yield pa.record_batch(list(zip(*links)), LINK_SCHEMA)
