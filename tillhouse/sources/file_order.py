"""Recover source file row order, which Spark's parallel scan does not preserve."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, monotonically_increasing_id

from tillhouse.operators.lookup import lookup
from tillhouse.workspace import stage

_SPLIT_KEYS = ("file_name", "split_start")


def with_file_metadata(scan_df: DataFrame) -> DataFrame:
    """Add each row's ``file_name`` (the full path) and ``split_start`` to a batch or streaming file scan."""
    return scan_df.selectExpr(
        "*",
        "_metadata.file_path AS file_name",
        "_metadata.file_block_start AS split_start",
    )


def with_scan_ids(scan_df: DataFrame, name: str) -> DataFrame:
    """Add IDs that are consecutive within each file split. Must be called before any shuffle."""
    return scan_df.withColumn(name, monotonically_increasing_id())


def number_in_file_order(rows: DataFrame, name: str) -> DataFrame:
    """Replace the scan IDs in ``name`` with 1-based row numbers, ordered by file name and position in the file.

    Also adds ``file_row``, which restarts in each file. Only the per-split row counts are sorted, one
    per entry in the file listing. The input is staged first because split boundaries depend on the cores
    available at scan time, so a second scan might produce different splits from the ones counted.
    """
    staged_df = stage(rows)
    split_stats_df = staged_df.groupBy(*_SPLIT_KEYS).agg(
        count("*").alias("size"), F.min(name).alias("first_id")
    )

    def compute_offset(*partition_cols: str) -> Column:
        preceding_rows = F.sum("size").over(
            Window.partitionBy(*partition_cols).orderBy(*_SPLIT_KEYS)
        ) - col("size")
        return preceding_rows + 1 - col("first_id")

    offsets_df = stage(
        split_stats_df.select(
            *_SPLIT_KEYS,
            compute_offset().alias("shift"),
            compute_offset("file_name").alias("file_shift"),
        )
    )
    row_number_exprs = {
        name: col(name) + col("shift"),
        "file_row": col(name) + col("file_shift"),
    }
    return (
        lookup(staged_df, {_SPLIT_KEYS: offsets_df})
        .withColumns(row_number_exprs)
        .select(*rows.columns, "file_row")
        .drop("split_start")
    )
