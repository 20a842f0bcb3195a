"""Main-text extraction from web pages, using one inferred wrapper (template) per host.

1. Pages with the same tags share a layout. Text statistics are aggregated per layout before any
   shuffle.
2. Each host's layouts are aligned into a wrapper in two stages: partial merges, then a final merge.
   Every page contributes, but no single task processes all the pages of a large host.
3. If a wrapper grew too large and its rare terms were pruned, the host's statistics are also summed
   by label path and joined to its layouts, so those terms are still evaluated across all pages.
4. Each layout is aligned with its host's wrapper to find the positions that contain the article.
5. The text blocks at those positions are extracted from each page.
"""

from __future__ import annotations

import json
from collections import defaultdict
from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby, islice
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    array_join,
    arrow_udf,
    col,
    collect_list,
    explode,
    from_json,
    length,
    lit,
    pmod,
    row_number,
    sort_array,
    struct,
    xxhash64,
)

from tillsight.llm import markup, wrappers
from tillsight.llm.arrays import slice_by_bytes
from tillsight.llm.article import find_article_positions
from tillsight.llm.corpus import extract_host, unpack_rows
from tillsight.llm.wrappers import Tally, from_shape, extract_shape
from tillsight.operators.joins import lookup_join
from tillsight.session import checkpoint, add_library_to_worker_path

PARTS_PER_HOST = 256
TALLY_SLICE_BYTES = 16 * 2**20
ROWS_PER_BATCH = 1_000

_BLOCKS_TYPE = pa.list_(pa.struct([("place", pa.int32()), ("text", pa.string())]))


def extract_main_text(pages: DataFrame) -> DataFrame:
    """Add each page's article `text`, extracted using its full `html` and the host of its `url`.

    Text blocks are joined with a single space, and `n_chars` counts code points; both columns
    replace existing ones with the same names. Null, empty and boilerplate-only pages yield an empty
    string. Pages without a valid URL are grouped under one host. Duplicate rows are preserved, and
    empty input returns an empty result. The result does not depend on the input partitioning.
    """
    layouts = _infer_layout_wrappers(pages)
    host_wrappers = checkpoint(_merge_host_wrappers(layouts))
    layouts = lookup_join(
        layouts,
        _compute_path_totals(layouts, host_wrappers),
        ["host", "layout"],
        "left",
    )
    layouts = lookup_join(
        layouts.withColumnRenamed("wrapper", "own"), host_wrappers, ["host"]
    )

    @arrow_udf("array<int>")
    def find_positions(
        host_jsons: pa.Array, layout_jsons: pa.Array, path_totals: pa.Array
    ) -> pa.Array:
        parse_wrapper = lru_cache(64)(wrappers.from_json)
        positions = [
            find_article_positions(
                parse_wrapper(host.as_py()),
                parse_wrapper(layout.as_py()),
                _to_tallies(totals.as_py() or []),
            )
            for host, layout, totals in zip(host_jsons, layout_jsons, path_totals)
        ]
        return pa.array(positions, pa.list_(pa.int32()))

    @arrow_udf("shape string, blocks array<struct<place: int, text: string>>")
    def parse_html(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for chunk in slice_by_bytes(batch):
                shapes, blocks = zip(
                    *map(_extract_shape_and_blocks, batch[chunk].to_pylist())
                )
                fields = [pa.array(shapes), pa.array(blocks, _BLOCKS_TYPE)]
                yield pa.StructArray.from_arrays(fields, ["shape", "blocks"])

    layouts = layouts.select(
        "host", "layout", find_positions("wrapper", "own", "totals").alias("places")
    )
    parsed = pages.select(
        extract_host("url").alias("host"),
        parse_html("html").alias("page"),
        struct("*").alias("row"),
    )
    parsed = parsed.select(
        "host", xxhash64("page.shape").alias("layout"), "page.blocks", "row"
    )
    joined = lookup_join(parsed, layouts, ["host", "layout"], "left")
    article_blocks = F.filter(
        "blocks", lambda block: array_contains("places", block["place"])
    )
    extracted = joined.select(
        "row", array_join(article_blocks["text"], " ").alias("text")
    )
    return unpack_rows(
        extracted, {"text": col("text"), "n_chars": length("text").cast("long")}
    )


def infer_wrappers(pages: DataFrame) -> DataFrame:
    """Return each `host` with its inferred `wrapper`, as JSON readable by `wrappers.from_json`."""
    return _merge_host_wrappers(_infer_layout_wrappers(pages))


def _infer_layout_wrappers(pages: DataFrame) -> DataFrame:
    """Infer one `wrapper` per `host` and `layout`, where `layout` is a hash of the page shape."""
    add_library_to_worker_path(pages.sparkSession)
    host_pages = pages.select(extract_host("url").alias("host"), "html")
    partial_wrappers = host_pages.mapInArrow(
        _tally_layouts, "host string, shape string, wrapper string"
    )
    merged = _align_wrappers(partial_wrappers, part=xxhash64("shape"), order=lit(0))
    return checkpoint(merged.withColumnRenamed("part", "layout"))


def _merge_host_wrappers(layouts: DataFrame) -> DataFrame:
    partial_wrappers = _align_wrappers(
        layouts, part=pmod("layout", lit(PARTS_PER_HOST)), order=col("layout")
    )
    return _align_wrappers(partial_wrappers, part=lit(0), order=col("part")).drop(
        "part"
    )


def _compute_path_totals(layouts: DataFrame, host_wrappers: DataFrame) -> DataFrame:
    """Compute host-wide term `totals` for each `layout` whose `host` has a pruned wrapper."""

    @arrow_udf("boolean")
    def is_pruned(wrapper_jsons: pa.Array) -> pa.Array:
        flags = [
            wrappers.is_pruned(wrappers.from_json(value.as_py()))
            for value in wrapper_jsons
        ]
        return pa.array(flags, pa.bool_())

    pruned_hosts = host_wrappers.filter(is_pruned("wrapper")).select("host")
    terms = lookup_join(layouts, pruned_hosts, ["host"], "left_semi").mapInArrow(
        _explode_terms,
        "host string, layout long, place long, path binary, "
        "count long, characters long, linked long, sketch string",
    )
    terms, keys = checkpoint(terms), ["host", "path"]
    sums = terms.groupBy(keys).agg(
        *(F.sum(name).alias(name) for name in Tally._fields[:3])
    )

    # Spark pushes the rank limit below the shuffle, so a frequent path does not cause task skew.
    hashes = terms.select(
        *keys, explode(from_json("sketch", "array<long>")).alias("hash")
    )
    rank = row_number().over(Window.partitionBy(keys).orderBy("hash"))
    smallest_hashes = (
        hashes.distinct()
        .withColumn("rank", rank)
        .filter(col("rank") <= wrappers.SKETCH_SIZE)
    )
    sketches = smallest_hashes.groupBy(keys).agg(
        sort_array(collect_list("hash")).alias("sketch")
    )

    totals = sums.join(sketches, keys, "left")
    term_totals = lookup_join(terms.select(*keys, "layout", "place"), totals, keys)
    sorted_totals = sort_array(collect_list(struct("place", *Tally._fields)))
    return term_totals.groupBy("host", "layout").agg(sorted_totals.alias("totals"))


def _align_wrappers(df: DataFrame, part: Column, order: Column) -> DataFrame:
    """Merge wrappers into one `wrapper` per `host` and `part`, aligning them in a fixed order."""
    keyed = df.select("host", part.alias("part"), "wrapper", order.alias("order"))
    ordered = keyed.repartition("host", "part").sortWithinPartitions(
        "host", "part", "order"
    )
    return ordered.mapInArrow(_align_parts, "host string, part long, wrapper string")


def _extract_shape_and_blocks(html: str | None) -> tuple[str, list[tuple[int, str]]]:
    shape, matches = extract_shape(markup.parse(html))
    text_runs = (
        (position, run)
        for position, run in enumerate(matches)
        if isinstance(run[0], markup.Text)
    )
    return shape, [
        (position, block.text) for position, run in text_runs for block in run
    ]


def _tally_layouts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in slice_by_bytes(batch["html"], TALLY_SLICE_BYTES):
            terms_by_layout: dict[tuple[str, str], dict[int, list]] = defaultdict(
                lambda: defaultdict(list)
            )
            for host, html in zip(
                batch["host"][chunk].to_pylist(), batch["html"][chunk]
            ):
                shape, matches = extract_shape(markup.parse(html.as_py()))
                terms = terms_by_layout[host, shape]
                for position, blocks in enumerate(matches):
                    terms[position] += blocks
            rows = (
                (
                    host,
                    shape,
                    wrappers.to_json(from_shape(shape, map(Tally.of, terms.values()))),
                )
                for (host, shape), terms in terms_by_layout.items()
            )
            yield from _to_record_batches(rows, ["host", "shape", "wrapper"])


def _align_parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in zip(*batch.to_pydict().values()))
    merged_rows = (
        (
            *key,
            wrappers.to_json(
                wrappers.generalise(wrappers.from_json(row[2]) for row in group)
            ),
        )
        for key, group in groupby(rows, itemgetter(0, 1))
    )
    return _to_record_batches(merged_rows, ["host", "part", "wrapper"])


def _explode_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def iter_terms(host: str, layout: int, wrapper: str) -> Iterator[tuple]:
        layout_wrapper = wrappers.from_json(wrapper)
        for position, (path, term) in enumerate(
            zip(wrappers.paths(layout_wrapper), layout_wrapper.walk())
        ):
            yield host, layout, position, path, *term.tally[:3], json.dumps(
                term.tally.sketch
            )

    rows = (
        term
        for batch in batches
        for row in batch.to_pylist()
        for term in iter_terms(**row)
    )
    return _to_record_batches(rows, ["host", "layout", "place", "path", *Tally._fields])


def _to_tallies(totals: list[dict]) -> list[Tally]:
    get_sums = itemgetter(*Tally._fields[:3])
    return [Tally(*get_sums(total), tuple(total["sketch"] or ())) for total in totals]


def _to_record_batches(
    rows: Iterator[tuple], column_names: list[str]
) -> Iterator[pa.RecordBatch]:
    while batch_rows := list(islice(rows, ROWS_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch_rows)), column_names)
