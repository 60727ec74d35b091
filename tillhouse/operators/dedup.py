"""Deduplicate rows by key.

These operators all use aggregations, so each task partially aggregates a key to one row before
the shuffle. An id with a billion duplicates therefore causes no shuffle skew.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lit,
    max_by,
    min_by,
    struct,
    when,
    xxhash64,
)

from tillhouse.operators.lookup import filter_bloom_matches, filter_bloom_misses
from tillhouse.workspace import stage


def keep_first_per_key(df: DataFrame, key: str, order: str) -> DataFrame:
    """Keep the row with the lowest ``order``, a unique integer, per key. All null-key rows are kept."""
    first_rows = _group_by_salted_key(df, key, order).agg(_first_row(df, key, order))
    return first_rows.select(key, "first.*").select(*df.columns)


def split_duplicate_candidates(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that are definitely not duplicates and candidates for deduplication.

    Only the keys are shuffled. ``df`` is read more than once, so it should be a stored or staged table.
    """
    duplicate_keys = stage(
        df.select(key)
        .dropna()
        .groupBy(key)
        .agg(count("*").alias("_copies"))
        .filter("_copies > 1")
    )
    return filter_bloom_misses(df, duplicate_keys, key), filter_bloom_matches(
        df, duplicate_keys, key
    )


def rows_to_insert(
    incoming: DataFrame, stored: DataFrame, key: str, order: str
) -> DataFrame:
    """Return the first incoming row for each key not in ``stored`` (insert-if-absent). Null keys never conflict.

    A Bloom filter of the incoming keys prunes the stored keys before the shuffle. The rest are aggregated
    together with the incoming rows, so shuffle size scales with the batch rather than the stored history.
    """
    existing_keys = filter_bloom_matches(
        stored.select(key).dropna(), incoming, key
    ).withColumn("taken", lit(True))
    first_rows = _group_by_salted_key(
        incoming.unionByName(existing_keys, allowMissingColumns=True), key, order
    ).agg(_first_row(incoming, key, order), F.max("taken").alias("taken"))
    return (
        first_rows.filter(col("taken").isNull())
        .select(key, "first.*")
        .select(*incoming.columns)
    )


def keep_latest_per_key(df: DataFrame, keys: Sequence[str], order: str) -> DataFrame:
    """Keep the row with the highest ``order`` per key combination, treating null as a regular key value."""
    payload = struct(*(name for name in df.columns if name not in keys))
    latest_rows = df.groupBy(*keys).agg(max_by(payload, order).alias("latest"))
    return latest_rows.select(*keys, "latest.*").select(*df.columns)


def _group_by_salted_key(df: DataFrame, key: str, order: str) -> GroupedData:
    # This is a sort-based aggregation, and a hash compares faster than ids that share a prefix. Null keys
    # are salted with the order column instead, so each row forms its own group and they spread across tasks.
    salt = when(col(key).isNull(), col(order)).otherwise(xxhash64(key))
    return df.groupBy(salt.alias("spread"), key)


def _first_row(df: DataFrame, key: str, order: str) -> Column:
    return min_by(struct(*(name for name in df.columns if name != key)), order).alias(
        "first"
    )
