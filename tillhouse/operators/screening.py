"""Parse incoming sales into typed columns and flag the rows that cannot be loaded.

Every sales reader returns a *validated* DataFrame. It has ``source_seq``, a unique sequence number in
delivery order, the sixteen typed sale columns, and ``reason``, which is null for a valid row.
A rejected row also carries its ``file_name`` and ``line``, so that it can be corrected and resubmitted.
"""

from __future__ import annotations

from functools import partial, reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, lit, struct, to_csv, when

from tillhouse.functions.dates import calendar_features, date_key, weekday_name
from tillhouse.functions.parsing import (
    CSV_FORMAT,
    null_if_empty,
    parse_date,
    parse_number,
    parse_time,
)
from tillhouse.operators.frames import pushdown_barrier, alias_columns
from tillhouse.tables import RAW_SALES, REJECTED_SALES, SALE_COLUMNS

# String parser for each sale column. Columns not listed here need no parsing.
_COLUMN_PARSERS = {
    **{
        name: partial(parse_number, kind=dtype)
        for name, dtype in SALE_COLUMNS.items()
        if dtype not in ("string", "date")
    },
    "invoice_date": parse_date,
    "invoice_time": parse_time,
}


def validate_values(df: DataFrame) -> DataFrame:
    """Parse the string sale columns. Empty strings become null; unparseable ones set ``reason`` to ``value``.

    ``df`` must already have ``file_name``, ``line`` and ``reason``; an existing reason takes precedence.
    If a rejected row has no ``line``, one is built from its raw values as CSV.
    """
    string_cols = [
        name for name, dtype in df.dtypes if name in SALE_COLUMNS and dtype == "string"
    ]
    to_parse = [name for name in string_cols if name in _COLUMN_PARSERS]
    parsed = df.select(
        "*",
        pushdown_barrier(
            {f"parsed_{name}": _COLUMN_PARSERS[name](col(name)) for name in to_parse}
        ),
    )

    values = {
        name: col(f"parsed_{name}") if name in to_parse else null_if_empty(col(name))
        for name in string_cols
    }
    parse_failed = reduce(
        or_, ((col(name) != "") & values[name].isNull() for name in to_parse)
    )
    reason = coalesce("reason", when(parse_failed, "value"))
    line = when(
        reason.isNotNull(), coalesce("line", to_csv(struct(*SALE_COLUMNS), CSV_FORMAT))
    )
    return parsed.withColumns({**values, "reason": reason, "line": line}).select(
        *df.columns
    )


def validate_feed(raw_sales: DataFrame) -> DataFrame:
    """Validate raw batch or streaming rows whose numbers are typed but whose date and time are strings."""
    null_string = lit(None).cast("string")
    return validate_values(
        raw_sales.withColumns(
            {"file_name": null_string, "line": null_string, "reason": null_string}
        )
    )


def get_valid_sales(validated: DataFrame) -> DataFrame:
    """Return the typed sales that passed validation, including duplicates."""
    return validated.filter(col("reason").isNull()).drop("file_name", "line", "reason")


def get_rejected_rows(validated: DataFrame) -> DataFrame:
    """Return the rows that failed validation, in their raw form and with the rejection reason."""
    return REJECTED_SALES.conform(validated.filter(col("reason").isNotNull()))


def nullify_empty_strings(raw_sales: DataFrame) -> DataFrame:
    """Replace empty strings in raw sales with null, without parsing values or dropping rows."""
    string_cols = (
        name for name, dtype in RAW_SALES.columns.items() if dtype == "string"
    )
    return raw_sales.withColumns(
        {name: null_if_empty(col(name)) for name in string_cols}
    )


def derive_calendar_fields(validated: DataFrame) -> DataFrame:
    """Return each row's parsed date and time, its calendar fields, and whether it failed validation."""
    features = calendar_features("invoice_date")
    return validated.select(
        "source_seq",
        "invoice_date",
        "invoice_time",
        col("reason").isNotNull().alias("unreadable"),
        date_key("invoice_date").alias("date_key"),
        features.pop("day_of_week").alias("day_of_week"),
        weekday_name("invoice_date").alias("weekday"),
        *alias_columns(features),
    )
