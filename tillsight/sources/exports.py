"""Read CSV invoice exports from a folder or from a table of delivered files.

An export is Latin-1 text with LF or CRLF line endings. Its first line is the header, and every
later non-empty line is one record. A file supersedes all earlier files of the same name.
"""

from __future__ import annotations

import re
from abc import ABC, abstractmethod
from collections.abc import Iterator, Sequence
from itertools import islice
from urllib.parse import unquote

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bit_xor,
    btrim,
    coalesce,
    col,
    concat,
    decode,
    get,
    instr,
    left,
    length,
    lit,
    octet_length,
    pandas_udf,
    posexplode,
    raise_error,
    regexp_extract_all,
    size,
    split,
    substr,
    to_timestamp_ntz,
    when,
    xxhash64,
)

from tillsight.functions import csv_fields
from tillsight.operators.joins import lookup_join
from tillsight.operators.ranking import with_position
from tillsight.session import checkpoint, create_small_dataframe, new_work_folder
from tillsight.sources.files import walk
from tillsight.sources.tables import LINE_COLUMNS, SALE_COLUMNS

# The expected export format. The header's fields correspond to LINE_COLUMNS, in order.
ENCODING = "ISO-8859-1"
HEADER = (
    "InvoiceNo,StockCode,Description,Quantity,InvoiceDate,UnitPrice,CustomerID,Country"
)
_PARSERS = {
    "invoice_no": csv_fields.parse_whole_number,
    "quantity": csv_fields.parse_whole_number,
    "invoice_ts": csv_fields.parse_invoice_ts,
    "unit_price": csv_fields.parse_price,
    "customer_id": csv_fields.parse_whole_number,
}

# Rejection reasons in priority order; only the first that applies is reported.
REJECT_REASONS = BAD_SHAPE, BAD_DATE, BAD_NUMBER = (
    "bad_shape",
    "bad_date",
    "bad_number",
)

# Broadcast file lists up to this size to avoid shuffling the file contents.
FILE_LIST_BYTES = 64 * 2**20
PATHS_PER_WRITE = 50_000

# A block is 256 kB of text, extended to the end of its last line.
_BLOCK_BYTES = 2**18
_BLOCK_PATTERN = rf"(?s)(.{{1,{_BLOCK_BYTES}}}+[^\n]*+)"


class Exports(ABC):
    """A set of export files. `catalogue` has one row per file, with `file_id` and `file_name`."""

    catalogue: DataFrame

    def files(self) -> DataFrame:
        """Return `file_id`, `file_name` and `superseded` (a later file has the same name)."""
        names = self.catalogue.select("file_id", "file_name")
        latest = names.groupBy("file_name").agg(F.max("file_id").alias("file_id"))
        current = latest.select("file_id", lit(False).alias("superseded"))
        return names.join(current, "file_id", "left").fillna(True, ["superseded"])

    def text(self, include_superseded: bool = False) -> DataFrame:
        """Return one row per line: `file_id`, `file_name`, `text`, `is_header` and `is_record`."""
        if include_superseded:
            return self._text(self.catalogue)
        return self._text(self._choose(self.files().where("superseded"), "left_anti"))

    def text_of(self, files: DataFrame) -> DataFrame:
        """Like `text`, but read only the files whose `file_id` is in `files`."""
        return self._text(self._choose(files, "left_semi"))

    def fingerprint(self) -> str:
        """Return a digest that changes when files are added or resent. Reads only metadata."""
        metadata = self._stamps()
        count, digest = metadata.agg(
            F.count("*"), bit_xor(xxhash64(*metadata.columns))
        ).first()
        return f"{count}:{digest}"

    def _choose(self, files: DataFrame, how: str) -> DataFrame:
        file_ids = files.select("file_id")
        return lookup_join(self.catalogue, file_ids, ["file_id"], how, FILE_LIST_BYTES)

    def _text(self, selected_files: DataFrame) -> DataFrame:
        line = col("line")
        text = when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)
        is_record = ~col("is_header") & ~line.isin("", "\r")
        return self._lines(selected_files).select(
            "file_id",
            "file_name",
            text.alias("text"),
            "is_header",
            is_record.alias("is_record"),
        )

    @abstractmethod
    def _lines(self, selected_files: DataFrame) -> DataFrame:
        """Split the selected catalogue files on LF into rows with `line` and `is_header`."""

    @abstractmethod
    def _stamps(self) -> DataFrame:
        """Return distinct metadata rows that together identify the files."""


class DeliveredExports(Exports):
    """Exports stored in a table with `file_id`, `file_name`, `delivered_at` and `content`.

    Small files are split into lines without a shuffle. Large files are first split into blocks
    of whole lines, and only those blocks are repartitioned across the cluster.
    """

    def __init__(self, deliveries: DataFrame) -> None:
        self.catalogue = deliveries

    def _lines(self, selected_files: DataFrame) -> DataFrame:
        text = decode("content", ENCODING)
        is_small = octet_length("content") <= _BLOCK_BYTES
        small_files = selected_files.where(is_small).select(
            "file_id", "file_name", lit(0), text
        )
        block_columns = posexplode(regexp_extract_all(text, lit(_BLOCK_PATTERN))).alias(
            "block_no", "block"
        )
        large_file_blocks = selected_files.where(~is_small).select(
            "file_id", "file_name", block_columns
        )
        parallelism = selected_files.sparkSession.sparkContext.defaultParallelism
        blocks = large_file_blocks.repartition(
            parallelism, "file_id", "block_no"
        ).union(small_files)

        lines = posexplode(split("block", "\n")).alias("line_no", "line")
        return blocks.select("file_id", "file_name", "block_no", lines).withColumn(
            "is_header", (col("block_no") == 0) & (col("line_no") == 0)
        )

    def _stamps(self) -> DataFrame:
        return self.catalogue.select("file_id", "file_name", "delivered_at")


class ExportFolder(Exports):
    """The `.csv` and `.csv.gz` files under a folder, listed recursively.

    Large uncompressed files are read in parallel splits. Files are numbered from 1 in path order,
    so a resent file must either overwrite the old one or go in a subfolder that sorts later, such
    as one named after its delivery date.
    """

    def __init__(
        self, spark: SparkSession, folder: str, encoding: str = ENCODING
    ) -> None:
        options = {
            "recursiveFileLookup": "true",
            "pathGlobFilter": "*.[cC][sS][vV]{,.gz}",
        }
        self._scan = spark.read.options(lineSep="\n", **options).text(str(folder))
        self._listing = spark.read.format("binaryFile").options(
            path=str(folder), **options
        )
        self._encoding = encoding
        numbered_files = with_position(
            _list_exports(spark, str(folder)), [asc("path")], "file_id"
        )
        self.catalogue = checkpoint(
            numbered_files.withColumn("path", _strip_scheme(col("path")))
        )

    def _lines(self, selected_files: DataFrame) -> DataFrame:
        path = col("_metadata.file_path")
        split_start = col("_metadata.file_block_start")
        lines = self._scan.select(
            _strip_scheme(path).alias("path"),
            (_is_run_start(xxhash64(path, split_start)) & (split_start == 0)).alias(
                "is_header"
            ),
            decode(col("value").cast("binary"), self._encoding).alias("line"),
        )
        return lookup_join(lines, selected_files, ["path"], "inner", FILE_LIST_BYTES)

    def _stamps(self) -> DataFrame:
        metadata = self._listing.load().select("path", "length", "modificationTime")
        return metadata.unionByName(
            self.catalogue.select("path"), allowMissingColumns=True
        )


def open_exports(
    spark: SparkSession, source: str | Exports, encoding: str = ENCODING
) -> Exports:
    """Wrap a folder path in an `ExportFolder`, or return an `Exports` instance unchanged."""
    return (
        source if isinstance(source, Exports) else ExportFolder(spark, source, encoding)
    )


def parse_records(lines: DataFrame, time_formats: Sequence[str] = ()) -> DataFrame:
    """Add the typed line columns and a nullable rejection `reason` to the rows of `Exports.text`.

    Timestamps that match none of the default formats fall back to each of `time_formats` in turn.
    """
    raw_names = {name: f"raw_{name}" for name in LINE_COLUMNS}
    unquoted = {
        raw_names[name]: csv_fields.unquote_field(get("fields", i))
        for i, name in enumerate(raw_names)
    }
    fallback_timestamps = [
        csv_fields.parse_time(col(raw_names["invoice_ts"]), fmt) for fmt in time_formats
    ]
    records = (
        lines.withColumn("fields", csv_fields.split_fields(col("text")))
        .withColumns(unquoted)
        .withColumns(
            {name: _parse_field(name, col(raw_names[name])) for name in LINE_COLUMNS}
        )
        .withColumn("invoice_ts", coalesce("invoice_ts", *fallback_timestamps))
    )

    def is_malformed(name: str) -> Column:
        return col(name).isNull() & col(raw_names[name]).isNotNull()

    reason = when(~size("fields").eqNullSafe(len(LINE_COLUMNS)), BAD_SHAPE)
    reason = reason.when(is_malformed("invoice_ts"), BAD_DATE)
    for name in ("invoice_no", "quantity", "unit_price", "customer_id"):
        reason = reason.when(is_malformed(name), BAD_NUMBER)
    return records.select(*lines.columns, *LINE_COLUMNS, reason.alias("reason"))


def read_csv_lines(
    spark: SparkSession,
    path: str,
    encoding: str = ENCODING,
    time_format: str | None = None,
) -> DataFrame:
    """Read invoice lines directly from clean CSV files, for ad hoc analysis without a load.

    Columns are matched by the names in HEADER, in any order, and extra columns are ignored. Only
    the five that the analyses use are required. There is no quarantine, so a malformed value raises
    an error. `time_format` is a Spark datetime pattern for timestamps not in the export format.
    """
    raw_df = spark.read.csv(
        str(path),
        header=True,
        enforceSchema=False,
        encoding=encoding,
        escape='"',
        mode="FAILFAST",
    )
    columns = []
    for name, header_name in zip(LINE_COLUMNS, HEADER.split(",")):
        is_present = header_name in raw_df.columns
        if not is_present and name in SALE_COLUMNS:
            raise ValueError(
                f"{path} has no column {header_name}, only {raw_df.columns}"
            )
        text = col(header_name) if is_present else lit("")
        value = _parse_field(name, text)
        if name == "invoice_ts" and time_format:
            value = to_timestamp_ntz(text, lit(time_format))
        parse_error = raise_error(concat(lit(f"unreadable {header_name}: "), text))
        validated = when(~text.isin(*csv_fields.MISSING), coalesce(value, parse_error))
        columns.append(validated.alias(name))
    return raw_df.select(columns)


def _list_exports(spark: SparkSession, folder: str) -> DataFrame:
    """List each export's `file_name` and `path`, including empty files, which Spark's readers omit.

    The listing is written to the shared work folder in batches, so it is never fully in memory.
    """
    paths = (
        path for path in walk(spark, folder) if re.search(r"\.(?i:csv)(\.gz)?$", path)
    )
    listing_path = new_work_folder(spark, "exports")
    schema = "file_name string, path string"
    while True:
        rows = [
            (unquote(path.rsplit("/", 1)[-1]), path)
            for path in islice(paths, PATHS_PER_WRITE)
        ]
        create_small_dataframe(spark, rows, schema).coalesce(1).write.parquet(
            listing_path, mode="append"
        )
        if len(rows) < PATHS_PER_WRITE:
            return spark.read.schema(schema).parquet(listing_path)


def _parse_field(name: str, text: Column) -> Column:
    return _PARSERS[name](text) if name in _PARSERS else text


def _strip_scheme(path: Column) -> Column:
    """Strip the URI scheme, since Spark reports the same file as both `file:/a` and `file:///a`."""
    return btrim(substr(path, instr(path, ":") + 1), lit("/"))


def _is_run_start(key: Column) -> Column:
    """Return whether a row is the first in its task or its `key` differs from the previous row's.

    A text scan has no line numbers; this finds the first line of each split without a shuffle.
    """

    @pandas_udf("boolean")
    def flag_run_starts(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        previous_key = None
        for keys in batches:
            is_start = keys.ne(keys.shift(fill_value=0))
            is_start.iloc[0] = previous_key is None or keys.iloc[0] != previous_key
            previous_key = keys.iloc[-1]
            yield is_start

    return flag_run_starts.asNondeterministic()(key)
