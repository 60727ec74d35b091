"""Data quality checks on raw sales and stored invoices, and audits of the rows dropped during loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.functions.dates import utc_date
from tillhouse.operators import audits, quality
from tillhouse.operators.mart import detailed_sales
from tillhouse.operators.screening import nullify_empty_strings
from tillhouse.operators.star import Star
from tillhouse.plans.checks import log_quality, store_violations
from tillhouse.queries import inputs
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CALENDAR, INVOICES, RAW_SALES


def quality_check_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four quality checks on the stored invoices and write the quality log."""
    return log_quality(inputs.table(spark, folder, INVOICES), Warehouse.fresh(spark))


def quality_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Write the stored invoices that fail each quality check, so they can be corrected."""
    return store_violations(
        inputs.table(spark, folder, INVOICES), Warehouse.fresh(spark)
    )


def raw_quality_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Run the four quality checks on raw sales per UTC arrival date, before deduplication."""
    raw_sales = nullify_empty_strings(inputs.table(spark, folder, RAW_SALES))
    dated_sales = raw_sales.withColumn("arrival_date", utc_date("arrived_at"))
    return quality.run_checks(dated_sales, ["arrival_date"]).drop("check_no")


def load_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count the raw rows per branch that a load would reject, drop as duplicates and keep."""
    return audits.compute_load_counts(inputs.read_validated_feed(spark, folder))


def duplicate_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate invoice IDs in the raw sales and count the distinct versions of each."""
    return audits.find_duplicate_invoices(inputs.table(spark, folder, RAW_SALES))


def branch_city_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find branches with more than one city in the valid raw sales, with a row count per city."""
    return audits.find_city_conflicts(inputs.read_valid_sales(spark, folder))


def reload_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Find the invoices that a full reload from the raw sales would add, remove or change."""
    return audits.find_reload_changes(
        inputs.read_valid_sales(spark, folder), inputs.table(spark, folder, INVOICES)
    )


def unmatched_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Find foreign keys with no matching dimension row, and the revenue they exclude from the star schema and mart."""
    return audits.find_unmatched_ids(inputs.store(spark, folder))


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly row counts and revenue across the normalized store, star schema, mart and daily series."""
    store = inputs.store(spark, folder)
    calendar = inputs.table(spark, folder, CALENDAR)
    return audits.reconcile_layers(
        store.invoices, Star.over(store).sales, detailed_sales(store), calendar
    )
