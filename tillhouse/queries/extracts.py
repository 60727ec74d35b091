"""Queries that write the dashboard extracts and read them back."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, when

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.audits import summarize_outputs
from tillhouse.operators.mart import detailed_sales
from tillhouse.operators.star import Star, product_dimension
from tillhouse.plans import exports
from tillhouse.queries import inputs
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.file_order import (
    number_in_file_order,
    with_file_metadata,
    with_scan_ids,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import BRANCHES, CALENDAR, PRODUCT_LINES, STORED_FORECASTS


def dashboard_export_run(spark: SparkSession, folder: str) -> DataFrame:
    """Write all dashboard extracts and report each one's column count, row count and total amount."""
    source = Warehouse(spark, folder)
    store = inputs.store(spark, folder)
    extracts = ExtractStore.fresh(spark)
    outputs = exports.export_dashboard(
        Star.over(store), detailed_sales(store), source.read(CALENDAR), source, extracts
    )

    untyped_dfs = run_concurrently(
        spark, *(partial(extracts.read, name) for name in outputs)
    )
    column_counts = (
        when(col("name") == name, len(df.columns))
        for name, df in zip(outputs, untyped_dfs)
    )
    amount_columns = {
        "daily_sales": "revenue",
        "products": "unit_price",
        "forecast": "predicted_revenue",
    }
    return summarize_outputs(outputs, amount_columns).select(
        col("name").alias("extract_name"),
        coalesce(*column_counts).alias("column_count"),
        "row_count",
        "amount",
    )


def daily_revenue_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export chain-wide revenue per calendar date from the star schema; ``row_no`` is the position in the extract."""
    star_sales = Star.over(inputs.store(spark, folder)).sales
    calendar = inputs.table(spark, folder, CALENDAR)
    return _with_row_no(
        exports.export_daily_sales(star_sales, calendar, ExtractStore.fresh(spark))
    )


def products_by_price(spark: SparkSession, folder: str) -> DataFrame:
    """Export product lines and their price category by descending price; ``row_no`` is the position in the extract."""
    products = product_dimension(inputs.table(spark, folder, PRODUCT_LINES))
    return _with_row_no(exports.export_products(products, ExtractStore.fresh(spark)))


def branch_list(spark: SparkSession, folder: str) -> DataFrame:
    """Export every branch's code and city."""
    return exports.export_branches(
        inputs.table(spark, folder, BRANCHES), ExtractStore.fresh(spark)
    )


def detail_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the 10,000 mart rows with the lowest invoice IDs."""
    return exports.export_detail(inputs.mart(spark, folder), ExtractStore.fresh(spark))


def detail_export_bom(spark: SparkSession, folder: str) -> DataFrame:
    """Export the full mart for spreadsheets, adding a byte order mark (BOM) and preserving all text."""
    return exports.export_full_mart(
        inputs.mart(spark, folder), ExtractStore.fresh(spark)
    )


def stored_forecast_export(spark: SparkSession, folder: str) -> DataFrame:
    """Export the planners' stored forecasts; if the table is missing, write nothing and return an empty DataFrame."""
    exported_df = exports.export_stored_forecasts(
        Warehouse(spark, folder), ExtractStore.fresh(spark)
    )
    return (
        STORED_FORECASTS.empty(spark).drop("forecast_id")
        if exported_df is None
        else exported_df
    )


def _with_row_no(extract_df: DataFrame) -> DataFrame:
    scanned_df = with_scan_ids(with_file_metadata(extract_df), "row_no")
    return number_in_file_order(scanned_df, "row_no").select(
        "row_no", *extract_df.columns
    )
