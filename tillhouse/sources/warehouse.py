"""Read and write the warehouse, a folder of named Parquet tables."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit, when

from tillhouse import workspace
from tillhouse.concurrency import run_concurrently
from tillhouse.operators.frames import alias_columns
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.operators.star import Star
from tillhouse.tables import (
    DIMENSIONS,
    INVOICES,
    STAR_DIMENSIONS,
    STAR_SALES,
    Dimension,
    Table,
)


@dataclass(frozen=True)
class Warehouse:
    """Reads and writes tables under ``root`` using their declared schemas, resolving columns by name.

    Each table supports one writer at a time, and multi-table writes are not atomic.
    """

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> Warehouse:
        """Create an empty warehouse in the session's shared folder."""
        return cls(spark, workspace.new_folder_path(spark, "warehouse"))

    def path(self, table: Table) -> str:
        """Return the table's path, which may be a folder of Parquet files or a single file."""
        return f"{self.root}/{table.name}.parquet"

    def has(self, table: Table) -> bool:
        """Return whether the table exists."""
        return workspace.exists(self.spark, self.path(table))

    def read(self, table: Table) -> DataFrame:
        """Read the table as of this call."""
        return self.spark.read.schema(table.ddl).parquet(self.path(table))

    def read_or_empty(self, table: Table) -> DataFrame:
        """Read the table, or return an empty DataFrame if it does not exist."""
        return self.read(table) if self.has(table) else table.empty(self.spark)

    def read_since(self, table: Table, previous_df: DataFrame) -> DataFrame:
        """Read the rows appended since :meth:`read` returned ``previous_df``, scanning only the new files."""
        df = self.read(table)
        new_files = [
            file.rpartition("/")[2]
            for file in set(df.inputFiles()).difference(previous_df.inputFiles())
        ]
        return df.filter(col("_metadata.file_name").isin(new_files))

    def dimensions(self) -> dict[Dimension, DataFrame]:
        """Read the five normalized dimension tables."""
        return {dimension: self.read(dimension.table) for dimension in DIMENSIONS}

    def store(self) -> NormalizedStore:
        """Read the invoices and their dimension tables."""
        return NormalizedStore(self.read(INVOICES), self.dimensions())

    def star(self) -> Star:
        """Read the star schema's fact and dimension tables."""
        return Star(
            self.read(STAR_SALES),
            {table: self.read(table) for table in STAR_DIMENSIONS},
        )

    def sql(self, query: str, **tables: Table) -> DataFrame:
        """Run Spark SQL over tables, as in ``sql("SELECT city FROM {mart}", mart=MART)``."""
        return self.spark.sql(
            query, **{alias: self.read(table) for alias, table in tables.items()}
        )

    def replace(self, table: Table, df: DataFrame) -> DataFrame:
        """Overwrite the table, regardless of its existing schema, and read it back."""
        table.writer(df).mode("overwrite").parquet(self.path(table))
        return self.read(table)

    def replace_all(self, table_dfs: Mapping[Table, DataFrame]) -> list[DataFrame]:
        """Overwrite several tables concurrently and return them in input order."""
        return run_concurrently(
            self.spark,
            *(partial(self.replace, table, df) for table, df in table_dfs.items()),
        )

    def copy_from(self, source: Warehouse, *tables: Table) -> None:
        """Overwrite the given tables with copies from another warehouse."""
        self.replace_all({table: source.read(table) for table in tables})

    def append(self, table: Table, df: DataFrame) -> DataFrame:
        """Append rows to the table and read it back."""
        table.writer(df).mode("append").parquet(self.path(table))
        return self.read(table)

    def replace_partitions(self, table: Table, df: DataFrame) -> None:
        """Overwrite only the partitions present in ``df``. Existing files are kept until all tasks succeed."""
        writer = table.writer(df).option("partitionOverwriteMode", "dynamic")
        writer.mode("overwrite").parquet(self.path(table))

    def upsert(
        self,
        table: Table,
        changes: DataFrame,
        keys: Sequence[str],
        column_exprs: Mapping[str, str] | None = None,
        unless: str = "false",
    ) -> DataFrame:
        """Upsert rows by key into a table partitioned by month. Only affected partitions are read and rewritten.

        Each column takes the incoming value, or its SQL expression in ``column_exprs``. An existing row is left
        unchanged if the SQL condition ``unless`` is true. In both, ``new`` refers to the incoming row and ``old``
        to the existing row, if any.
        """
        join_keys = [*keys, table.partition_by]
        should_apply = col("is_change") & expr(f"({unless}) IS NOT TRUE")
        merged_cols = {
            name: when(
                should_apply, expr((column_exprs or {}).get(name, f"new.{name}"))
            ).otherwise(col(f"old.{name}"))
            for name in table.columns
            if name not in join_keys
        }
        with workspace.staging_scope(self.spark):
            source = workspace.stage(changes).withColumn("is_change", lit(True))
            months = [
                month
                for (month,) in source.select(table.partition_by).distinct().collect()
            ]
            target = self.read(table).filter(col(table.partition_by).isin(months))
            joined = source.alias("new").join(target.alias("old"), join_keys, "full")
            self.replace_partitions(
                table, joined.select(*join_keys, *alias_columns(merged_cols))
            )
        return self.read(table)
