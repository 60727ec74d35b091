"""Shared helpers for reading query inputs from a folder of warehouse tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.forecasting.series import chain_series, daily_series
from tillhouse.operators.mart import detailed_sales
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.operators.screening import get_valid_sales, validate_feed
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CALENDAR, INVOICES, RAW_SALES, Table

BY_BRANCH = ("branch_id",)
BY_PRODUCT_LINE = ("product_line_id",)


def table(spark: SparkSession, folder: str, table_def: Table) -> DataFrame:
    """Read a table from the warehouse folder."""
    return Warehouse(spark, folder).read(table_def)


def read_validated_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Read and parse the raw sales, tagging invalid rows with a rejection reason."""
    return validate_feed(table(spark, folder, RAW_SALES))


def read_valid_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Read the raw sales that pass validation, including duplicates."""
    return get_valid_sales(read_validated_feed(spark, folder))


def store(spark: SparkSession, folder: str) -> NormalizedStore:
    """Read the normalized store: the invoices and their five dimensions."""
    return Warehouse(spark, folder).store()


def mart(spark: SparkSession, folder: str) -> DataFrame:
    """Return the denormalized sales mart as a view over the normalized store."""
    return detailed_sales(store(spark, folder))


def series(
    spark: SparkSession, folder: str, keys: Sequence[str] = BY_BRANCH
) -> DataFrame:
    """Aggregate the stored invoices into a daily revenue series per key."""
    return daily_series(table(spark, folder, INVOICES), keys)


def read_chain_series(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the stored invoices into one chain-wide daily revenue series, limited to dates in the calendar."""
    return chain_series(table(spark, folder, INVOICES), table(spark, folder, CALENDAR))
