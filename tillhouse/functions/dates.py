"""Calendar keys and features, independent of the session time zone and locale."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import (
    ceil,
    date_add,
    date_from_unix_date,
    date_sub,
    dayofmonth,
    floor,
    get,
    lit,
    make_date,
    month,
    pmod,
    trunc,
    unix_micros,
    weekday,
    year,
)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)


def date_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyymmdd`` integer key."""
    return month_key(date_col) * 100 + dayofmonth(date_col)


def month_key(date_col: Column | str) -> Column:
    """Convert a date to a ``yyyymm`` integer key."""
    return year(date_col) * 100 + month(date_col)


def month_start(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return trunc(date_col, "month")


def month_start_from_key(key: Column) -> Column:
    """Return the first day of the month for a :func:`date_key`."""
    return make_date(floor(key / 10000), floor(pmod(key, 10000) / 100), lit(1))


def date_from_key(key: Column) -> Column:
    """Convert a :func:`date_key` back to a date."""
    return date_add(month_start_from_key(key), (pmod(key, 100) - 1).cast("int"))


def week_start(date_col: Column | str) -> Column:
    """Return the Monday on or before the date."""
    return date_sub(date_col, weekday(date_col))


def weekday_name(date_col: Column | str) -> Column:
    """Return the full English name of the weekday."""
    return get(lit(list(WEEKDAYS)), weekday(date_col))


def utc_date(instant: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    micros_per_day = 86_400_000_000
    micros = unix_micros(instant)
    return date_from_unix_date(
        ((micros - pmod(micros, micros_per_day)) / micros_per_day).cast("int")
    )


def calendar_features(date_col: Column | str) -> dict[str, Column]:
    """Return the models' calendar features, keyed by name. Weekdays are numbered from Monday = 0."""
    return {
        "day_of_week": weekday(date_col),
        "is_weekend": (weekday(date_col) >= 5).cast("int"),
        "month": month(date_col),
        "week_of_month": ceil(dayofmonth(date_col) / 7).cast("int"),
    }
