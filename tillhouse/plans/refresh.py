"""Daily refresh pipeline: load sales files, run quality checks, forecast, and export dashboard extracts."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame

from tillhouse import workspace
from tillhouse.forecasting.series import chain_series
from tillhouse.operators.audits import summarize_outputs
from tillhouse.operators.revenue import sum_amounts_by_day
from tillhouse.plans import load
from tillhouse.plans.checks import log_quality
from tillhouse.plans.exports import DAILY_SALES_SCHEMA, export_dashboard
from tillhouse.plans.forecasts import forecast_chain
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.sales_files import read_sales
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CALENDAR,
    CUSTOMER_TYPES,
    GENDERS,
    INVOICES,
    MART,
    PAYMENTS,
    QUALITY_LOG,
    REFRESH_PROGRESS,
    REJECTED_SALES,
    STAR_BRANCHES,
    STAR_CUSTOMERS,
    STAR_PRODUCTS,
    STAR_SALES,
    TREND_FORECAST,
)

log = logging.getLogger(__name__)

STAGES = ("normalized", "star_and_mart", "quality", "forecast", "export")


def refresh(
    sales_path: str,
    warehouse: Warehouse,
    extracts: ExtractStore,
    *,
    multi_line: bool = False,
    allow_empty: bool = False,
    run_id: str | None = None,
    through: str = STAGES[-1],
    retries: int = 1,
) -> None:
    """Run the pipeline stages in order, up to and including ``through``.

    Each stage overwrites its outputs, so it is always safe to rerun. A failed stage is retried up to
    ``retries`` times; if it still fails, no later stage runs. If a ``run_id`` is given (for example, the
    business date), progress is checkpointed and a rerun with the same ID resumes from the checkpoint.
    """
    spark, read = warehouse.spark, warehouse.read

    def load_sales_files() -> None:
        with workspace.staging_scope(spark):
            load.load_normalized(
                read_sales(spark, sales_path, multi_line),
                warehouse,
                run_id,
                allow_empty,
            )

    @cache
    def get_daily_totals() -> DataFrame:
        """Aggregate invoices by day on first use, so the calendar and the forecast share a single scan."""
        return workspace.stage(sum_amounts_by_day(read(INVOICES)))

    actions = {
        "normalized": load_sales_files,
        "star_and_mart": lambda: load.load_star_and_mart(warehouse, get_daily_totals()),
        "quality": lambda: log_quality(read(INVOICES), warehouse),
        "forecast": lambda: forecast_chain(
            chain_series(get_daily_totals(), read(CALENDAR)), warehouse
        ),
        "export": lambda: export_dashboard(
            warehouse.star(), read(MART), read(CALENDAR), warehouse, extracts
        ),
    }
    last_index = STAGES.index(through)
    with workspace.staging_scope(spark):
        for index in range(_read_checkpoint(warehouse, run_id), last_index + 1):
            _run_with_retries(STAGES[index], actions[STAGES[index]], retries)
            if run_id is not None:
                _write_checkpoint(warehouse, run_id, index + 1)


def summarize_refresh(warehouse: Warehouse, extracts: ExtractStore) -> DataFrame:
    """Read back the outputs of a completed run and return the ``row_count`` and ``revenue`` of each."""
    read = warehouse.read
    outputs = {
        "branches": read(STAR_BRANCHES),
        "products": read(STAR_PRODUCTS),
        "payments": read(PAYMENTS),
        "customer_types": read(CUSTOMER_TYPES),
        "genders": read(GENDERS),
        "customers": read(STAR_CUSTOMERS),
        "invoices": read(INVOICES),
        "star": read(STAR_SALES),
        "mart": read(MART),
        "rejected": read(REJECTED_SALES),
        "quality_log": read(QUALITY_LOG),
        "detail": extracts.read("detailed_sales", MART.ddl),
        "daily": extracts.read("daily_sales", DAILY_SALES_SCHEMA),
        "forecast": extracts.read("trend_forecast", TREND_FORECAST.ddl),
    }
    amount_columns = {
        "invoices": "total_amount",
        "star": "total_amount",
        "mart": "total_amount",
        "daily": "revenue",
    }
    return summarize_outputs(outputs, amount_columns).toDF(
        "output_name", "row_count", "revenue"
    )


def _run_with_retries(
    stage_name: str, action: Callable[[], object], retries: int
) -> None:
    for retries_left in range(retries, -1, -1):
        try:
            log.info("Stage %s starts", stage_name)
            action()
            return
        except Exception as error:
            if not retries_left or isinstance(error, load.UnusableDeliveryError):
                raise
            log.warning("Stage %s failed and is tried again", stage_name, exc_info=True)


def _read_checkpoint(warehouse: Warehouse, run_id: str | None) -> int:
    """Return the number of stages this run has completed, resetting any checkpoint from another run."""
    checkpoint = warehouse.read_or_empty(REFRESH_PROGRESS).first()
    if checkpoint is None:
        return 0
    if checkpoint.run_id == run_id:
        return checkpoint.stages_done
    # Invalidate the other run's checkpoint so it cannot resume from tables this run is about to overwrite.
    _write_checkpoint(warehouse, run_id, 0)
    return 0


def _write_checkpoint(
    warehouse: Warehouse, run_id: str | None, stages_done: int
) -> None:
    checkpoint_df = warehouse.spark.sql(
        "SELECT ? AS run_id, ? AS stages_done", [run_id, stages_done]
    )
    warehouse.replace(REFRESH_PROGRESS, checkpoint_df)
