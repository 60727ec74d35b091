"""Read and validate sales CSV files, mapping columns by header name.

Spark's CSV reader applies one column order to all files and tolerates malformed quoting. Column order
varies between tills, so files are read as text and each line is parsed against its own file's header.
A *lines* DataFrame has ``line_seq`` (unique, in file order), ``file_name`` and ``line``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    array_join,
    array_position,
    array_remove,
    coalesce,
    col,
    count,
    expr,
    get,
    lit,
    min_by,
    regexp_replace,
    size,
    transform,
    when,
)

from tillhouse.functions.parsing import (
    BYTE_ORDER_MARK,
    null_if_empty,
    split_cells,
    strip_trailing_cr,
)
from tillhouse.operators.frames import pushdown_barrier
from tillhouse.operators.lookup import lookup
from tillhouse.operators.screening import validate_values
from tillhouse.sources.file_order import (
    number_in_file_order,
    with_file_metadata,
    with_scan_ids,
)
from tillhouse.sources.first_lines import (
    UNREADABLE_LINE_SEQ,
    get_first_lines_from_scan,
    read_first_lines,
)
from tillhouse.sources.long_records import (
    has_odd_quotes,
    assemble_multiline_records,
    find_multiline_record_parts,
)
from tillhouse.workspace import stage

# Maps each sales column to its header name in the source files.
HEADERS = {
    "invoice_id": "Invoice ID",
    "invoice_date": "Date",
    "invoice_time": "Time",
    "branch_code": "Branch",
    "city": "City",
    "customer_type": "Customer type",
    "gender": "Gender",
    "payment_method": "Payment",
    "product_line_name": "Product line",
    "quantity": "Quantity",
    "unit_price": "Unit price",
    "total_amount": "Total",
    "tax_amount": "Tax 5%",
    "cogs": "cogs",
    "gross_income": "gross income",
    "rating": "Rating",
}


def read_sales(spark: SparkSession, path: str, multi_line: bool = False) -> DataFrame:
    """Read and validate the sales files under ``path``, sequencing rows by file name and position in the file.

    Each record is one line. With ``multi_line``, quoted cells may span lines, which must end in LF or CRLF.
    Quoting is equally strict in both modes, and an unclosed quote invalidates only its own line.

    The text is read and parsed once, with large files split across tasks, and the rows are staged. It is
    rescanned only if a line that may be inside a quoted cell is also a valid sale on its own.
    """
    line_sep = "\n" if multi_line else None
    text = with_file_metadata(spark.read.text(path, lineSep=line_sep))
    layouts = _build_file_layouts(read_first_lines(spark, path, line_sep))
    if not layouts.filter(col("header_seq") == UNREADABLE_LINE_SEQ).isEmpty():
        layouts = _build_file_layouts(get_first_lines_from_scan(text))
    return _validate_scan(text, layouts, multi_line)


def validate_text_scan(text: DataFrame) -> DataFrame:
    """Validate and stage the rows of a text scan that already has file metadata columns."""
    return _validate_scan(
        text, _build_file_layouts(get_first_lines_from_scan(text)), multi_line=False
    )


def validate_lines(lines: DataFrame) -> DataFrame:
    """Validate data lines, setting ``reason`` to the first failed check: ``header``, ``shape`` or ``value``."""
    records = lookup(
        lines.filter(col("line") != ""), {"file_name": _build_file_layouts(lines)}
    )
    return _validate_records(records.filter("line_seq > header_seq"))


def audit_headers(lines: DataFrame) -> DataFrame:
    """Return one row per file describing how its header differs from the expected columns."""
    has_bom = col("header").startswith(BYTE_ORDER_MARK).alias("has_bom")
    return _parse_headers(lines).select(
        "file_name",
        has_bom,
        "missing_columns",
        "repeated_columns",
        "extra_columns",
        "data_lines",
        "usable",
    )


def _validate_scan(text: DataFrame, layouts: DataFrame, multi_line: bool) -> DataFrame:
    """Validate each line after its file's header individually, then validate any multiline records."""
    lines = with_scan_ids(text, "line_seq").withColumn(
        "line", strip_trailing_cr(col("value"))
    )
    lines = lookup(lines, {"file_name": layouts}).withColumns(
        {"filled": col("line") != "", "odd": has_odd_quotes()}
    )
    passthrough_cols = [
        "header_seq",
        "filled",
        *(["value", "odd", "width"] if multi_line else []),
    ]
    validated = _validate_records(lines, "split_start", *passthrough_cols)
    if multi_line:
        # Discard the raw text of valid lines: it is larger than the typed values and rarely needed again.
        validated = validated.withColumn(
            "value", when(col("reason").isNotNull(), col("value"))
        )
    data_lines = number_in_file_order(validated, "source_seq").filter(
        "file_row > header_seq"
    )

    def to_single_line_records(df: DataFrame) -> DataFrame:
        return df.filter("filled").drop("file_row", *passthrough_cols)

    if not multi_line:
        return to_single_line_records(data_lines)

    invalid_lines = stage(data_lines.filter("reason IS NOT NULL"))
    # A literal null reason lets Spark skip the valid lines when a query selects only rejected rows.
    valid = (
        to_single_line_records(data_lines)
        .filter("reason IS NULL")
        .withColumn("reason", lit(None).cast("string"))
    )
    parts = find_multiline_record_parts(invalid_lines, text)
    if parts is None:
        return valid.unionByName(to_single_line_records(invalid_lines))

    # Part of a multiline record is rarely a valid sale on its own, so this anti join is usually skipped.
    valid_parts = parts.filter("reason IS NULL")
    if not valid_parts.isEmpty():
        valid = valid.join(
            stage(valid_parts.select("source_seq")), "source_seq", "left_anti"
        )
    rejected = to_single_line_records(invalid_lines).join(
        parts, "source_seq", "left_anti"
    )
    multiline_records = _validate_records(
        lookup(assemble_multiline_records(parts), {"file_name": layouts})
    )
    return valid.unionByName(stage(rejected.unionByName(multiline_records)))


def _validate_records(records: DataFrame, *passthrough_cols: str) -> DataFrame:
    """Extract and validate each record's sales columns, using the cell positions in its file's layout."""
    records = records.select("*", pushdown_barrier({"cells": split_cells(col("line"))}))
    fields = {
        name: get("cells", col("places")[index]) for index, name in enumerate(HEADERS)
    }
    is_malformed = col("cells").isNull() | (size("cells") != col("width"))
    reason = (
        when(expr("usable IS NOT TRUE"), "header")
        .when(is_malformed, "shape")
        .alias("reason")
    )
    source_seq = col("line_seq").alias("source_seq")
    return validate_values(
        records.select(
            source_seq,
            pushdown_barrier(fields),
            "file_name",
            "line",
            reason,
            *passthrough_cols,
        )
    )


def _build_file_layouts(lines: DataFrame) -> DataFrame:
    """Build the header metadata needed to parse each file. It is staged so that Spark knows its actual size."""
    return stage(
        _parse_headers(lines).select(
            "file_name", "header_seq", "usable", "width", "places"
        )
    )


def _parse_headers(lines: DataFrame) -> DataFrame:
    """Parse each file's first non-empty line and check for required columns. Malformed quoting yields no cells."""
    files = (
        lines.filter(col("line") != "")
        .groupBy("file_name")
        .agg(
            F.min("line_seq").alias("header_seq"),
            min_by("line", "line_seq").alias("header"),
            (count("*") - 1).alias("data_lines"),
        )
    )
    cells = coalesce(
        split_cells(regexp_replace("header", rf"\A{BYTE_ORDER_MARK}", "")), array()
    )
    required = lit(list(HEADERS.values()))
    names = col("names")

    def is_duplicate(name: Column) -> Column:
        return size(names) - size(array_remove(names, name)) > 1

    headers = files.withColumn("names", cells).withColumns(
        {
            "width": size(names),
            "places": transform(
                required, lambda name: (array_position(names, name) - 1).cast("int")
            ),
            "missing_columns": null_if_empty(
                array_join(array_except(required, names), ",")
            ),
            "repeated_columns": size(F.filter(required, is_duplicate)),
            "extra_columns": size(
                F.filter(names, lambda name: ~array_contains(required, name))
            ),
        }
    )
    return headers.withColumn(
        "usable", col("missing_columns").isNull() & (col("repeated_columns") == 0)
    )
