"""Detect multiline CSV records without reading each file sequentially.

A multiline record starts on a line with an odd number of quotes and ends on the next such line. Each consecutive
pair of these lines therefore defines a candidate range, which is validated independently. If a candidate is not a
well-formed record with its file's column count, its lines are not merged and remain separate records.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_size,
    col,
    collect_list,
    concat,
    count,
    explode,
    expr,
    lag,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    sort_array,
    struct,
    when,
)

from tillhouse.functions.parsing import split_cells, strip_trailing_cr
from tillhouse.operators.frames import fan_out
from tillhouse.operators.lookup import lookup, filter_bloom_matches
from tillhouse.operators.numbering import number_rows
from tillhouse.sources.file_order import number_in_file_order, with_scan_ids
from tillhouse.workspace import stage

_LINES_PER_CHUNK = 4_096


def has_odd_quotes() -> Column:
    """Return whether a line's ``value`` contains an odd number of quotes."""
    return col("value").contains('"') & (regexp_count("value", lit('"')) % 2 == 1)


def find_multiline_record_parts(
    invalid_lines: DataFrame, text: DataFrame
) -> DataFrame | None:
    """Return the lines of multiline records with their ``first`` line number, or None if no line has odd quotes.

    ``invalid_lines`` holds the staged lines with a rejection ``reason``, which includes every ``odd`` line. It has
    ``value``, ``file_name``, ``file_row``, ``width`` and a ``source_seq`` that also counts the valid lines. Valid
    lines are re-read as needed from ``text``, the original scan.
    If two records overlap on a line, the earlier record is kept.
    """
    odd = invalid_lines.filter("odd").select("source_seq", "file_name", "value")
    if odd.isEmpty():
        return None
    spanned = stage(_explode_line_ranges(_find_candidate_ranges(odd)))
    bloom_matches = filter_bloom_matches(invalid_lines, spanned, "source_seq")
    bloom_matches = bloom_matches.select(
        "source_seq", "file_name", "file_row", "value", "width", "reason"
    )
    parts = _add_valid_spanned_lines(
        stage(spanned.join(bloom_matches, "source_seq")), spanned, text
    )
    num_cells = _count_cells(
        col("source_seq") > col("first"), col("source_seq") < col("last")
    ).alias("cells")
    parts = parts.select(
        "source_seq",
        "first",
        "last",
        "file_name",
        "value",
        "width",
        "reason",
        num_cells,
    )
    is_well_formed = (count("cells") == count("*")) & (
        F.sum(col("cells") - 1) + 1 == F.max("width")
    )
    records = (
        parts.groupBy("file_name", "first", "last")
        .agg(is_well_formed.alias("fits"))
        .filter("fits")
    )
    return stage(parts.join(_drop_overlapping_records(records), "first", "left_semi"))


def assemble_multiline_records(parts: DataFrame) -> DataFrame:
    """Concatenate the parts into a lines DataFrame with one row per record, numbered by its first line."""
    text = array_join(
        sort_array(collect_list(struct("source_seq", "value")))["value"], "\n"
    )
    return parts.groupBy(col("first").alias("line_seq"), "file_name").agg(
        strip_trailing_cr(text).alias("line")
    )


def _add_valid_spanned_lines(
    parts: DataFrame, spanned: DataFrame, text: DataFrame
) -> DataFrame:
    """Add the ``spanned`` lines that parse as valid sales on their own. Skip the rescan if there are none."""
    missing = spanned.join(parts, "source_seq", "left_anti")
    if missing.isEmpty():
        return parts
    first_lines = parts.filter("source_seq = first").withColumn(
        "lines_before", expr("source_seq - file_row")
    )
    missing = stage(
        lookup(
            missing,
            {
                "first": first_lines.select(
                    "first", "file_name", "width", "lines_before"
                )
            },
        )
    )
    files = stage(missing.select("file_name", "lines_before").distinct())
    lines = number_in_file_order(
        lookup(with_scan_ids(text, "line_seq"), {"file_name": files}), "line_seq"
    )
    values = filter_bloom_matches(
        lines.selectExpr("lines_before + file_row AS source_seq", "value"),
        missing,
        "source_seq",
    )
    return stage(
        parts.unionByName(missing.join(values, "source_seq"), allowMissingColumns=True)
    )


def _count_cells(starts_quoted: Column, ends_quoted: Column) -> Column:
    """Count the cells on a line that may start or end inside a quoted cell. Return null if quoting is malformed."""
    prefix, suffix = (
        when(quoted, '"').otherwise("") for quoted in (starts_quoted, ends_quoted)
    )
    return array_size(
        split_cells(concat(prefix, strip_trailing_cr(col("value")), suffix))
    )


def _find_candidate_ranges(odd: DataFrame) -> DataFrame:
    """Return ``(first, last)`` for consecutive odd-quote lines in a file that can open and close a record."""
    boundary_roles = fan_out(
        {
            "pair": col("number") - int(is_end),
            "cells": _count_cells(lit(is_end), lit(not is_end)),
        }
        for is_end in (False, True)
    )
    bounds = (
        number_rows(odd, "source_seq", "number")
        .select("file_name", "source_seq", boundary_roles)
        .dropna()
    )
    pairs = bounds.groupBy("file_name", "pair").agg(
        F.min("source_seq").alias("first"), F.max("source_seq").alias("last")
    )
    return pairs.filter("first < last").select("first", "last")


def _explode_line_ranges(candidates: DataFrame) -> DataFrame:
    """Explode each candidate range into one row per line, chunking first to avoid file-sized arrays."""
    chunks = candidates.withColumn(
        "from", explode(sequence("first", "last", lit(_LINES_PER_CHUNK)))
    )
    line_numbers = sequence("from", least("last", col("from") + _LINES_PER_CHUNK - 1))
    return chunks.select(explode(line_numbers).alias("source_seq"), "first", "last")


def _drop_overlapping_records(records: DataFrame) -> DataFrame:
    """Drop every second record in each chain where a record starts on the previous record's last line."""
    overlapping = records.join(
        records.select(col("last").alias("first")), "first", "left_semi"
    )
    file_window = Window.partitionBy("file_name").orderBy("first")
    is_chain_start = ~lag("last").over(file_window).eqNullSafe(col("first"))
    ranked = overlapping.withColumns(
        {"rank": row_number().over(file_window), "opens_chain": is_chain_start}
    )
    chain_offset = col("rank") - F.max(when(col("opens_chain"), col("rank"))).over(
        file_window
    )
    return records.join(
        ranked.withColumn("steps", chain_offset).filter("steps % 2 = 0"),
        "first",
        "left_anti",
    )
