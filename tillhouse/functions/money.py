"""Exact decimal arithmetic that avoids Spark's intermediate rounding."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    coalesce,
    count,
    lit,
    nullif,
    signum,
    try_divide,
)

from tillhouse.tables import MONEY_SUM_TYPE


def total(amount: Column | str) -> Column:
    """Aggregate amounts to an exact sum, or null if there are none. Re-aggregating does not widen the type."""
    return F.sum(amount).cast(MONEY_SUM_TYPE)


def sum_or_zero(amount: Column | str) -> Column:
    """Aggregate amounts to an exact sum, or zero if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast(MONEY_SUM_TYPE)


def mean(amount: Column | str) -> Column:
    """Aggregate a decimal column to its mean as a double. ``avg`` would round it to a few decimal places."""
    return try_divide(F.sum(amount).cast("double"), count(amount))


def rounded_quotient(
    numerator: Column, denominator: Column, places: int, half_even: bool = False
) -> Column:
    """Divide a decimal by a count and round the exact result once. Return null if the count is 0.

    Decimal division already rounds to six places, and double rounding can be off by a cent, so this
    rounds using the remainder. Ties round away from zero, or to the even digit with ``half_even``.
    """
    scaled = F.abs(numerator) * 10**places
    divisor = nullif(denominator, lit(0))
    quotient = call_function("div", scaled, divisor)
    midpoint_diff = scaled % divisor * 2 - divisor
    round_up = (
        (midpoint_diff > 0) | ((midpoint_diff == 0) & (quotient % 2 == 1))
        if half_even
        else midpoint_diff >= 0
    )
    units = (quotient + round_up.cast("int")) * signum(numerator).cast("int")
    return (units * lit(Decimal(1).scaleb(-places))).cast(f"decimal(28,{places})")
