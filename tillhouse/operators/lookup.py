"""Skew-aware joins from a large DataFrame to lookup tables with few rows per key."""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    explode,
    expr,
    lit,
    sequence,
    spark_partition_id,
    when,
)

# A key is hot if this many keys of its size would fill a shuffle partition, which also bounds the hot key count.
HOT_KEYS_PER_PARTITION = 4
# Keys with fewer rows are never salted: any task can handle them, however skewed the distribution is.
MIN_HOT_ROWS = 100
# Salts are hash-partitioned, so it takes several per partition to balance the load.
SALTS_PER_PARTITION = 16
# Bloom filter size in 64-bit words, which is also the maximum number of rows broadcast for it.
FILTER_WORDS = 2**21
# Maximum stored size (about a million members) at which a dimension is broadcast to avoid shuffling the facts.
DIMENSION_BYTES = 2**24


def lookup(
    df: DataFrame,
    tables: Mapping[str | tuple[str, ...], DataFrame],
    how: str = "inner",
    *,
    null_matches: bool = False,
    counted: DataFrame | None = None,
    uses: Mapping[str, DataFrame] | None = None,
    broadcast_up_to: int = 0,
) -> DataFrame:
    """Join ``df`` to each lookup table in turn; ``tables`` maps join keys to tables.

    Spark automatically broadcasts a table within the session's threshold, so ``df`` is not shuffled.
    For larger tables, hot keys are salted by source partition id, and only their lookup rows are
    replicated to every salt. This keeps a skewed key from landing in a single task. Either way,
    the result equals that of a plain ``inner``, ``left`` or ``left_semi`` join.

    Detecting hot keys takes an extra scan of the join keys. Pass ``counted`` to scan a cheaper DataFrame
    with a similar key distribution instead. To skip the scan, pass ``uses``, which maps each key column
    to its values and their precomputed ``count``.

    If ``df`` is known to be much larger than the tables, set ``broadcast_up_to`` to broadcast tables up to that
    many bytes, even above the threshold. It has no effect if the session has broadcast joins disabled.
    """
    joined = df
    for on, table in tables.items():
        keys = [on] if isinstance(on, str) else list(on)
        if _fits_broadcast(table, broadcast_up_to):
            joined = _join_on_keys(
                joined,
                broadcast(table) if broadcast_up_to else table,
                keys,
                how,
                null_matches,
            )
            continue
        if "_origin" not in joined.columns:
            # Unlike a random salt, the partition id is stable across task retries. It also spreads identical rows.
            joined = joined.withColumn("_origin", spark_partition_id())
        key_counts = (
            uses[on]
            if uses
            else (df if counted is None else counted).groupBy(*keys).count()
        )
        num_salts = _salts_per_key(key_counts, keys)
        salted = joined.withColumn("_salt", col("_origin") % num_salts)
        replicated = table.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
        joined = _join_on_keys(
            salted, replicated, [*keys, "_salt"], how, null_matches
        ).drop("_salt")
    return joined.drop("_origin")


def filter_bloom_matches(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep rows whose key may be in ``keys_df``, without shuffling ``df``, to reduce a later join's shuffle.

    Each key in ``keys_df`` sets four bits in one word of a bounded-size Bloom filter. The false positive rate
    is about 1% at ten million keys and approaches 100% as the filter saturates.
    """
    return _apply_bloom_filter(df, keys_df, key, "left_semi")


def filter_bloom_misses(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Return the complement of :func:`filter_bloom_matches`, also without shuffling ``df``."""
    return _apply_bloom_filter(df, keys_df, key, "left_anti")


def bloom_anti_join(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Anti-join ``df`` to ``keys_df``. Only rows that pass :func:`filter_bloom_matches` need an exact join."""
    candidates = filter_bloom_matches(df, keys_df, key).alias("offered")
    condition = col(f"offered.{key}") == col(f"listed.{key}")
    false_positives = candidates.join(
        keys_df.select(key).alias("listed"), condition, "left_anti"
    )
    return _apply_bloom_filter(df, keys_df, key, "left_anti").union(false_positives)


def _apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, key: str, how: str
) -> DataFrame:
    key_hash = f"xxhash64(string(`{key}`))"
    bit_mask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {shift}) & 63))"
        for shift in (40, 46, 52, 58)
    )
    word_index = expr(f"pmod({key_hash}, {FILTER_WORDS})")
    bloom_filter = keys_df.groupBy(word_index.alias("_word")).agg(
        expr(f"bit_or({bit_mask}) AS _set")
    )
    might_contain = (word_index == col("_filter._word")) & expr(
        f"({bit_mask}) & ~_filter._set = 0"
    )
    return df.join(broadcast(bloom_filter.alias("_filter")), might_contain, how)


def _fits_broadcast(table: DataFrame, max_bytes: int = 0) -> bool:
    """Whether Spark's estimate of a frame's size is within ``spark.sql.autoBroadcastJoinThreshold`` or ``up_to``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    limit = max(threshold, max_bytes) if threshold > 0 else threshold
    return (
        int(table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()) <= limit
    )


def _salts_per_key(key_counts: DataFrame, keys: list[str]) -> Column:
    """Return the salt count for a row's key: 1, or for a hot key a power of two scaled to its share of all rows."""
    num_partitions = int(
        key_counts.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    hash_sql = f"xxhash64({', '.join(f'string(`{key}`)' for key in keys)})"
    fill_ratio = num_partitions * col("count") / key_counts.agg(F.sum("count")).scalar()
    key_ratios = key_counts.filter(col("count") >= MIN_HOT_ROWS).select(
        expr(hash_sql), fill_ratio.alias("fills")
    )
    by_salt_count = defaultdict(list)
    for key_hash, ratio in key_ratios.filter(
        col("fills") >= 1 / HOT_KEYS_PER_PARTITION
    ).collect():
        by_salt_count[2 ** math.ceil(math.log2(ratio * SALTS_PER_PARTITION))].append(
            f"{key_hash}L"
        )
    # Spark evaluates a long IN list as a hash set, whereas a map lookup would be a linear scan.
    cases = (
        when(expr(f"{hash_sql} IN ({', '.join(hashes)})"), count)
        for count, hashes in by_salt_count.items()
    )
    return coalesce(*cases, lit(1))


def _join_on_keys(
    df: DataFrame, table: DataFrame, keys: list[str], how: str, null_matches: bool
) -> DataFrame:
    if not null_matches:
        return df.join(table, keys, how)
    key_aliases = {key: f"_table_{key}" for key in keys}
    conditions = [col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()]
    return df.join(table.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )
