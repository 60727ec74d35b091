"""Queries over unparsed sales CSV files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators.screening import get_valid_sales, get_rejected_rows
from tillhouse.operators.star import daily_sales
from tillhouse.plans import load
from tillhouse.queries import inputs
from tillhouse.sources.sales_files import audit_headers, validate_lines
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CALENDAR, REJECTED_SALES, SALES_LINES, STAR_SALES
from tillhouse.workspace import stage, staging_scope


def read_sales_csv(spark: SparkSession, folder: str) -> DataFrame:
    """Parse the valid data lines into typed rows, mapping columns by each file's header."""
    return get_valid_sales(_read_validated_lines(spark, folder)).withColumnRenamed(
        "source_seq", "line_seq"
    )


def csv_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine the invalid data lines with their rejection reasons."""
    rejected_df = Warehouse.fresh(spark).replace(
        REJECTED_SALES, get_rejected_rows(_read_validated_lines(spark, folder))
    )
    return rejected_df.withColumnRenamed("source_seq", "line_seq")


def csv_header_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Compare each file's header with the expected columns to detect schema drift before a load."""
    return audit_headers(inputs.table(spark, folder, SALES_LINES))


def csv_to_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Load the files into the normalized store and star schema, then compute daily revenue from the star schema."""
    warehouse = Warehouse.fresh(spark)
    with staging_scope(spark):
        load.load_normalized(stage(_read_validated_lines(spark, folder)), warehouse)
    load.load_star_and_calendar(warehouse.store(), warehouse)
    return daily_sales(warehouse.read(STAR_SALES), warehouse.read(CALENDAR))


def _read_validated_lines(spark: SparkSession, folder: str) -> DataFrame:
    return validate_lines(inputs.table(spark, folder, SALES_LINES))
