"""Strict parsers for text fields in sales files.

Spark's casts trim spaces and accept exponents, plus signs and partial dates. Such values indicate a
faulty point-of-sale terminal, so each parser first validates the entire string against the expected
format. Invalid input returns null.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    lpad,
    regexp_extract_all,
    replace,
    split,
    substring_index,
    transform,
    when,
)

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# RFC 4180 escapes quotes by doubling them. Spark's defaults would use a backslash and trim outer spaces.
CSV_FORMAT = {
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "emptyValue": "",
}

_YEAR_PATTERN = r"(?!0000)\d{4}"
_US_DATE_PATTERN = rf"\A\d\d?/\d\d?/{_YEAR_PATTERN}\z"
_ISO_DATE_PATTERN = rf"\A{_YEAR_PATTERN}-\d\d-\d\d\z"
_TIME_PATTERN = r"\A([01]?\d|2[0-3]):[0-5]\d\z"
_INTEGER_PATTERN = r"\A-?\d++\z"
_DECIMAL_PATTERN = r"\A-?\d++(\.\d++)?\z"

# Possessive quantifiers keep the match iterative, so a very long line cannot overflow the stack.
_CSV_CELL_PATTERN = r'"(?:[^"]++|"")*+"|[^",]*+'
_CSV_RECORD_PATTERN = rf"\A(?:{_CSV_CELL_PATTERN})(?:,(?:{_CSV_CELL_PATTERN}))*+\z"


def null_if_empty(text: Column) -> Column:
    """Replace empty strings with null."""
    return when(text != "", text)


def parse_date(text: Column) -> Column:
    """Parse an ``M/d/yyyy`` or ``yyyy-MM-dd`` date. Invalid dates return null instead of rolling over."""
    month_day = replace(substring_index(text, "/", 2), lit("/"), lit("-"))
    year_first = concat_ws("-", substring_index(text, "/", -1), month_day)
    return (
        when(text.rlike(_US_DATE_PATTERN), year_first)
        .when(text.rlike(_ISO_DATE_PATTERN), text)
        .try_cast("date")
    )


def parse_time(text: Column) -> Column:
    """Normalize a 24-hour ``H:mm`` time to ``HH:mm:ss``."""
    return when(text.rlike(_TIME_PATTERN), concat(lpad(text, 5, "0"), lit(":00")))


def parse_number(text: Column, kind: str) -> Column:
    """Parse a plain number as ``int`` or a decimal type, rounding excess decimal places half away from zero."""
    return when(
        text.rlike(_INTEGER_PATTERN if kind == "int" else _DECIMAL_PATTERN),
        text.try_cast(kind),
    )


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left by splitting CRLF text on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def split_cells(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted cells, returning null if its quoting is malformed."""
    raw_cells = regexp_extract_all(
        concat(line, lit(",")), lit(f"({_CSV_CELL_PATTERN}),")
    )
    return when(~line.contains('"'), split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), transform(raw_cells, _unquote)
    )


def _unquote(cell: Column) -> Column:
    inner = cell.substr(lit(2), length(cell) - 2)
    return when(cell.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        cell
    )
