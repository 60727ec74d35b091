"""CSV extracts for the dashboard. Each job overwrites its own extract, then reads it back and returns it."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame

from tillhouse.concurrency import run_concurrently
from tillhouse.operators.mart import (
    list_branches,
    take_lowest_invoice_ids,
    sort_products_by_price,
)
from tillhouse.operators.star import Star, daily_sales
from tillhouse.sources.extracts import ExtractStore, round_amounts
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CURRENT_FORECASTS,
    MONEY_SUM_TYPE,
    STAR_BRANCHES,
    STAR_PRODUCTS,
    STORED_FORECASTS,
    TREND_FORECAST,
)

log = logging.getLogger(__name__)

DAILY_SALES_SCHEMA = f"full_date date, revenue {MONEY_SUM_TYPE}"
FORECAST_AMOUNTS = ("predicted_revenue", "lower_bound", "upper_bound")


def export_dashboard(
    star: Star,
    mart: DataFrame,
    calendar: DataFrame,
    warehouse: Warehouse,
    extracts: ExtractStore,
) -> dict[str, DataFrame]:
    """Write all dashboard extracts and return them by name. Forecast tables missing from ``warehouse`` are skipped."""
    exports = {
        "detailed_sales": lambda: export_detail(mart, extracts),
        "daily_sales": lambda: export_daily_sales(star.sales, calendar, extracts),
        "products": lambda: export_products(star.dimensions[STAR_PRODUCTS], extracts),
        "branches": lambda: export_branches(star.dimensions[STAR_BRANCHES], extracts),
        "forecast": lambda: export_stored_forecasts(warehouse, extracts),
    }
    if warehouse.has(TREND_FORECAST):
        exports["trend_forecast"] = lambda: export_trend_forecast(
            warehouse.read(TREND_FORECAST), extracts
        )
    if warehouse.has(CURRENT_FORECASTS):
        exports["current_forecast"] = lambda: export_current_forecasts(
            warehouse.read(CURRENT_FORECASTS), extracts
        )
    results = zip(exports, run_concurrently(extracts.spark, *exports.values()))
    return {name: df for name, df in results if df is not None}


def export_detail(mart: DataFrame, extracts: ExtractStore) -> DataFrame:
    """Export the mart rows with the lowest invoice ids, up to the dashboard's row limit."""
    return extracts.write("detailed_sales", take_lowest_invoice_ids(mart))


def export_full_mart(mart: DataFrame, extracts: ExtractStore) -> DataFrame:
    """Export the full mart with a byte order mark, so that spreadsheets open it as UTF-8."""
    return extracts.write("all_sales", mart, byte_order_mark=True)


def export_daily_sales(
    star_sales: DataFrame, calendar: DataFrame, extracts: ExtractStore
) -> DataFrame:
    """Export chain-wide revenue per calendar day, sorted by date."""
    return extracts.write(
        "daily_sales",
        daily_sales(star_sales, calendar).drop("invoices").orderBy("full_date"),
    )


def export_products(products: DataFrame, extracts: ExtractStore) -> DataFrame:
    """Export the product dimension with price categories, sorted by descending price."""
    return extracts.write("products", sort_products_by_price(products))


def export_branches(branches: DataFrame, extracts: ExtractStore) -> DataFrame:
    """Export the code and city of every branch."""
    return extracts.write("branches", list_branches(branches))


def export_trend_forecast(forecast: DataFrame, extracts: ExtractStore) -> DataFrame:
    """Export the chain-wide trend forecast, sorted by date."""
    extracts.write(
        "trend_forecast",
        round_amounts(forecast, *FORECAST_AMOUNTS).orderBy("forecast_date"),
    )
    return extracts.read("trend_forecast", forecast.schema)


def export_current_forecasts(forecasts: DataFrame, extracts: ExtractStore) -> DataFrame:
    """Export the current forecast for each branch and day, including published forecasts."""
    return extracts.write(
        "current_forecast",
        forecasts.select("branch_id", "forecast_date", *FORECAST_AMOUNTS),
    )


def export_stored_forecasts(
    warehouse: Warehouse, extracts: ExtractStore
) -> DataFrame | None:
    """Export all forecasts stored by planners, including revisions. Return ``None`` if the table does not exist."""
    if not warehouse.has(STORED_FORECASTS):
        log.warning(
            "There is no table %s, so its extract is skipped", STORED_FORECASTS.name
        )
        return None
    return extracts.write(
        "forecast", warehouse.read(STORED_FORECASTS).drop("forecast_id")
    )
