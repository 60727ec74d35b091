"""Gap-free row numbering that avoids moving a large DataFrame into a single partition."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, shiftright

BLOCK_BITS = 16


def number_rows(
    df: DataFrame,
    order_col: str,
    output_col: str,
    within: Sequence[str] = (),
    block_bits: int = BLOCK_BITS,
) -> DataFrame:
    """Number the rows of each ``within`` group from 1, ordered by an integer column that is unique in the group.

    No window partition exceeds ``2 ** block_bits`` rows. A larger DataFrame is split into blocks by
    the high bits of ``order_col``, and each block is offset by the row count of the preceding blocks.
    Unless it is small, ``df`` is read more than once, so it should be a stored or staged table.
    """
    order_bits = block_bits if _has_at_most(df, 2**block_bits) else 64
    weighted = df.withColumns(
        {"_place": col(order_col).cast("bigint"), "_size": lit(1)}
    )
    numbered = _with_running_size(weighted, within, order_bits, block_bits)
    return numbered.select(col("_running").alias(output_col), *df.columns)


def _has_at_most(df: DataFrame, limit: int) -> bool:
    """Check whether ``df`` has at most ``limit`` rows.

    Distinct rows take at least a byte each, so the count is skipped if the estimated size is within ``limit`` bytes.
    """
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= limit or df.count() <= limit


def _with_running_size(
    df: DataFrame, within: Sequence[str], order_bits: int, block_bits: int
) -> DataFrame:
    """Add ``_running``, the inclusive cumulative sum of ``_size`` in each group, ordered by ``_place``."""
    if order_bits <= block_bits:
        return df.withColumn(
            "_running",
            F.sum("_size").over(Window.partitionBy(*within).orderBy("_place")),
        )

    with_block = df.withColumn("_block", shiftright("_place", block_bits))
    block_sizes = with_block.groupBy(*within, col("_block").alias("_place")).agg(
        F.sum("_size").alias("_size")
    )
    offsets = _with_running_size(
        block_sizes, within, order_bits - block_bits, block_bits
    ).selectExpr(*within, "_place AS _block", "_running - _size AS _offset")
    block_running_sum = F.sum("_size").over(
        Window.partitionBy(*within, "_block").orderBy("_place")
    )
    joined = with_block.join(offsets, [*within, "_block"])
    return joined.select(
        *df.columns, (col("_offset") + block_running_sum).alias("_running")
    )
