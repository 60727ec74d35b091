"""CSV extracts for dashboards and spreadsheets."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, regexp_replace, when
from pyspark.sql.types import StructType

from tillhouse import workspace
from tillhouse.concurrency import run_concurrently
from tillhouse.functions.parsing import BYTE_ORDER_MARK, CSV_FORMAT

_EXTRACT_OPTIONS = {
    **CSV_FORMAT,
    "header": "true",
    "encoding": "UTF-8",
    "lineSep": "\n",
}


def round_amounts(df: DataFrame, *amount_cols: str) -> DataFrame:
    """Round the given columns to cents so they are written with two decimal places. Missing columns are ignored."""
    return df.withColumns(
        {
            col_name: col(col_name).cast("decimal(38,2)")
            for col_name in amount_cols
            if col_name in df.columns
        }
    )


def _format_plain_decimal(number: Column) -> Column:
    """Format a double as a string, avoiding the scientific notation (``1.2E7``) Spark uses from ten million up."""
    decimal_str = regexp_replace(
        number.try_cast("decimal(38,10)").cast("string"), r"\.?0+$", ""
    )
    return coalesce(when(F.abs(number) >= 1e7, decimal_str), number.cast("string"))


@dataclass(frozen=True)
class ExtractStore:
    """A directory of extracts. Each is a subdirectory of UTF-8 CSV files with headers, written in parallel."""

    spark: SparkSession
    root: str

    @classmethod
    def fresh(cls, spark: SparkSession) -> ExtractStore:
        """Create an empty extract store in the session's shared workspace."""
        return cls(spark, workspace.new_folder_path(spark, "extracts"))

    def path(self, name: str) -> str:
        """Return the directory of the named extract."""
        return f"{self.root}/{name}"

    def write(
        self, name: str, df: DataFrame, byte_order_mark: bool = False
    ) -> DataFrame:
        """Overwrite an extract and read it back. Sort order is preserved across files.

        With ``byte_order_mark``, every file starts with a BOM so spreadsheets detect UTF-8.
        """
        first_col = df.columns[0]
        double_cols = (col_name for col_name, dtype in df.dtypes if dtype == "double")
        formatted_df = df.withColumns(
            {col_name: _format_plain_decimal(col(col_name)) for col_name in double_cols}
        )
        output_df = (
            formatted_df.withColumnRenamed(first_col, BYTE_ORDER_MARK + first_col)
            if byte_order_mark
            else formatted_df
        )
        output_df.write.options(**_EXTRACT_OPTIONS).mode("overwrite").csv(
            self.path(name)
        )
        return self.read(name, df.schema)

    def write_all(
        self, extracts: Mapping[str, DataFrame], byte_order_mark: bool = False
    ) -> dict[str, DataFrame]:
        """Write multiple extracts concurrently and read each one back."""
        write_tasks = (
            partial(self.write, name, df, byte_order_mark)
            for name, df in extracts.items()
        )
        return dict(zip(extracts, run_concurrently(self.spark, *write_tasks)))

    def read(self, name: str, schema: StructType | str | None = None) -> DataFrame:
        """Read an extract. Without a schema, columns are read as strings and named from the header.

        CSV does not distinguish empty strings from nulls, so both are read as null.
        """
        return self.spark.read.options(**_EXTRACT_OPTIONS).csv(
            self.path(name), schema=schema, multiLine=True
        )
