"""DataFrame reshaping helpers shared by the other operators."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, inline, lit, struct


def alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    """Alias each expression with its key in the mapping."""
    return [expr.alias(name) for name, expr in columns.items()]


def fan_out(records: Iterable[Mapping[str, object]]) -> Column:
    """Build a generator that explodes each input row into one row per record; plain values become literals."""
    structs = (
        struct(*(lit(value).alias(name) for name, value in record.items()))
        for record in records
    )
    return inline(array(*structs))


def pushdown_barrier(columns: Mapping[str, Column]) -> Column:
    """Wrap expensive columns in a generator to block predicate pushdown.

    Spark pushes a filter below a projection by inlining the projection's expressions, which would
    re-parse a line for every predicate on its fields. Filters on a generator's output are not pushed down.
    """
    return fan_out([columns])


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def merge_by_key(dfs: Sequence[DataFrame], keys: Sequence[str] = ()) -> DataFrame:
    """Merge DataFrames into one row per key, or a single row if there are no keys.

    Each column must have at most one non-null value per key.
    """
    unioned = union_by_name(dfs)
    return unioned.groupBy(*keys).agg(
        *(F.max(name).alias(name) for name in unioned.columns if name not in keys)
    )


def unpivot_metrics(
    df: DataFrame, metrics: Mapping[str, Column], keys: Sequence[str] = ()
) -> DataFrame:
    """Unpivot each input row into one ``(metric, value)`` row per metric."""
    return df.select(
        *keys,
        fan_out({"metric": label, "value": value} for label, value in metrics.items()),
    )
