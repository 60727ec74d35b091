"""Locale-independent number formatting for reports, with half-even rounding and no negative zero."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import bround, concat, format_number, lit


def _rounded(value: Column, places: int) -> Column:
    return bround(value, places).cast(f"decimal(38,{places})")


def format_fixed_point(value: Column, places: int) -> Column:
    """Format a number with a fixed number of decimal places, e.g. ``0.123``."""
    return _rounded(value, places).cast("string")


def dollars(value: Column, places: int = 2) -> Column:
    """Format a dollar amount, e.g. ``$1,234.56``, ``$1,235`` or ``$-5.00``."""
    return concat(lit("$"), format_number(_rounded(value, places), places))


def percent(value: Column, places: int = 1) -> Column:
    """Format a value already expressed as a percentage, e.g. ``12.3%``."""
    return concat(format_fixed_point(value, places), lit("%"))
