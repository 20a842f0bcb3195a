"""Strict parsing of CSV text into typed values. Invalid input becomes null.

Spark's CSV reader and casts are lenient: they trim whitespace, round prices and accept unclosed
quotes. These functions therefore validate the format before casting.
"""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring_index,
    when,
)

# Field values treated as null.
MISSING = ("", "NA", "NaN")

# Possessive quantifiers keep matching linear and avoid stack overflows on very long fields.
_QUOTED_FIELD = r'"[^"]*+(?:""[^"]*+)*+"'
_BARE_FIELD = r'(?!")[^,"]*+(?:"[^,"]*+"[^,"]*+)*+'
_FIELD = f"(?:{_QUOTED_FIELD}|{_BARE_FIELD})"

# Accepted formats: 17850 or 17850.0; 2.55; 3/25/2011 8:05; 2011-03-25 08:05:00.
_WHOLE_NUMBER = r"\A-?\d++(?:\.0)?\z"
_PRICE = r"\A-?\d++(?:\.\d{1,4}+0*+)?\z"
_MONTH_FIRST_TIME = r"\A(\d\d?)/(\d\d?)/(?!0000)(\d{4}) (\d\d?:\d\d)\z"
_YEAR_FIRST_TIME = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"

# Maps each timestamp format token to the regex that captures its digits.
_TIME_TOKEN_PATTERNS = {
    "yyyy": r"(?<y>(?!0000)\d{4})",
    **{letter: rf"(?<{letter}>\d\d?)" for letter in "MdHms"},
    **{letter * 2: rf"(?<{letter}>\d\d)" for letter in "MdHms"},
}


def split_fields(record: Column) -> Column:
    """Split a record into fields, preserving quotes. Return null if the quoting is malformed."""
    return when(~record.contains('"'), split(record, ",")).when(
        record.rlike(rf"\A{_FIELD}(?:,{_FIELD})*+\z"),
        regexp_extract_all(concat(record, lit(",")), lit(f"({_FIELD}),")),
    )


def unquote_field(field: Column) -> Column:
    """Unquote and unescape a field, converting missing-value markers to null."""
    unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
    is_missing = field.isin(*MISSING, *(f'"{text}"' for text in MISSING))
    return when(is_missing, None).when(field.startswith('"'), unquoted).otherwise(field)


def parse_whole_number(text: Column) -> Column:
    """Parse a 64-bit integer, allowing the trailing `.0` that spreadsheets may add."""
    return when(
        text.rlike(_WHOLE_NUMBER), substring_index(text, ".", 1).try_cast("bigint")
    )


def parse_price(text: Column) -> Column:
    """A plain decimal number that fits `decimal(18,4)` without rounding."""
    return when(text.rlike(_PRICE), text.try_cast("decimal(18,4)"))


def parse_invoice_ts(text: Column) -> Column:
    """Parse a timestamp formatted like `3/25/2011 8:05` or `2011-03-25 08:05:00`."""
    normalised = when(text.rlike(_YEAR_FIRST_TIME), text).when(
        text.rlike(_MONTH_FIRST_TIME),
        regexp_replace(text, _MONTH_FIRST_TIME, "$3-$1-$2 $4:00"),
    )
    return normalised.try_cast("timestamp_ntz")


def parse_time(text: Column, time_format: str) -> Column:
    """Parse a timestamp in an exact format such as `d/M/yyyy H:mm`. Omitted time units are 0."""
    parts = [match[0] for match in re.finditer(r"([A-Za-z])\1*|.", time_format)]
    units = [part[0] for part in parts if part in _TIME_TOKEN_PATTERNS]
    if len(set(units)) != sum(part.isalpha() for part in parts) or not set(
        "yMd"
    ) <= set(units):
        raise ValueError(
            f"{time_format!r} needs yyyy, M and d, and may have H, m and s, once each"
        )
    regex = (
        r"\A"
        + "".join(_TIME_TOKEN_PATTERNS.get(part, re.escape(part)) for part in parts)
        + r"\z"
    )
    replacements = (f"${{{unit}}}" if unit in units else "0" for unit in "yMdHms")
    normalised = regexp_replace(text, regex, "{}-{}-{} {}:{}:{}".format(*replacements))
    return when(text.rlike(regex), normalised).try_cast("timestamp_ntz")


def extract_raw_month(record: Column) -> Column:
    """Extract an unnormalised month from a raw record, as a cheap, best-effort grouping key."""
    raw_date = regexp_extract(record, r"[,\"](\d\d?/\d\d?/\d{4}|\d{4}-\d\d-)", 1)
    return concat(substring_index(raw_date, "/", 1), substring_index(raw_date, "/", -1))
