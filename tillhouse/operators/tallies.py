"""Additive sales aggregates (counts and sums), so that several reports can share one scan of the sales."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, try_divide

from tillhouse.functions import money

_COUNT_COLUMNS = {
    "transactions": "*",
    "total_orders": "invoice_id",
    "amounts": "total_amount",
    "ratings": "rating",
}


def upcast_rating() -> Column:
    """Cast the rating to a decimal whose sum can cover trillions of rows and still fit in a 64-bit long."""
    return col("rating").cast("decimal(8,1)")


def aggregate_sales(sales: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Aggregate by ``keys``: ``revenue``, ``rating_sum``, row count, and non-null invoice id, amount and rating counts."""
    counts = (count(column).alias(name) for name, column in _COUNT_COLUMNS.items())
    sums = money.total("total_amount").alias("revenue"), F.sum(upcast_rating()).alias(
        "rating_sum"
    )
    return sales.groupBy(*keys).agg(*sums, *counts)


def roll_up_aggregates(aggregates: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Roll up the aggregates to a subset of their grouping keys."""
    counts = (coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS)
    rating_sum = F.sum("rating_sum").cast(aggregates.schema["rating_sum"].dataType)
    return aggregates.groupBy(*keys).agg(
        money.total("revenue").alias("revenue"), rating_sum.alias("rating_sum"), *counts
    )


def mean_from_totals(sum_col: str, count_col: str) -> Column:
    """Compute the mean from pre-aggregated sum and count columns, as a double."""
    return try_divide(col(sum_col).cast("double"), col(count_col))
