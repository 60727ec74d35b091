"""Run the data quality checks and store the results. A failed check is logged but does not fail the job."""

from __future__ import annotations

import logging
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, current_timestamp, lit

from tillhouse.operators import quality
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import QUALITY_LOG, QUALITY_VIOLATIONS
from tillhouse.workspace import staging_scope

log = logging.getLogger(__name__)


def log_quality(
    invoices: DataFrame,
    warehouse: Warehouse,
    table_name: str = "nds.fact_invoice",
    checked_at: datetime | None = None,
) -> DataFrame:
    """Overwrite the quality log with one row for each of the four checks, and return it."""
    entries = quality.run_checks(invoices).withColumns(
        {
            "log_id": col("check_no"),
            "check_date": (
                current_timestamp() if checked_at is None else lit(checked_at)
            ),
            "error_message": lit(None),
            "table_name": lit(table_name),
        }
    )
    quality_log = warehouse.replace(QUALITY_LOG, entries)
    for entry in quality_log.filter(col("status") == "FAILED").take(
        len(quality.CHECKS)
    ):
        log.warning(
            "Check %s failed on %s: %d, %s",
            entry.check_name,
            table_name,
            entry.error_count,
            entry.severity,
        )
    return quality_log


def store_violations(invoices: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Overwrite the violations table with the rows that failed each check, and return it."""
    with staging_scope(warehouse.spark):
        return warehouse.replace(QUALITY_VIOLATIONS, quality.find_violations(invoices))
