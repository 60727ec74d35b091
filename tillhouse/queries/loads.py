"""Queries that load the raw sales, either as an initial load or incrementally into existing tables."""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, when

from tillhouse.concurrency import run_concurrently
from tillhouse.functions import classes, money
from tillhouse.functions.dates import date_from_key
from tillhouse.operators.frames import merge_by_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.normalized import union_dimensions
from tillhouse.operators.screening import derive_calendar_fields
from tillhouse.plans import incremental, load
from tillhouse.queries import inputs
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BRANCH,
    BRANCH_REVENUE,
    BRANCHES,
    CALENDAR,
    CUSTOMER_TYPE,
    DIMENSIONS,
    GENDER,
    INVOICES,
    MART,
    PAYMENT,
    PRODUCT_LINE,
    PRODUCT_LINES,
    STAR_SALES,
    INVOICES_WITH_LINEAGE,
    Table,
)
from tillhouse.workspace import stage

# Delivery ID used when loading the raw sales into a warehouse.
DELIVERY_ID = "landed"


def normalize_dates_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return each raw row's parsed date and time, calendar fields and a parse failure flag."""
    return derive_calendar_fields(inputs.read_validated_feed(spark, folder))


def nds_branch_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the branch dimension: one row per code, with its first city and an ID in first-seen order."""
    return load.load_dimensions(
        inputs.read_valid_sales(spark, folder), Warehouse.fresh(spark), [BRANCH]
    )[BRANCH]


def nds_product_line_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product line dimension with each line's first-seen unit price and its price category."""
    dimension_dfs = load.load_dimensions(
        inputs.read_valid_sales(spark, folder), Warehouse.fresh(spark), [PRODUCT_LINE]
    )
    return dimension_dfs[PRODUCT_LINE].withColumn(
        "price_category", classes.price_category(col("unit_price"))
    )


def nds_lookup_load(spark: SparkSession, folder: str) -> DataFrame:
    """Build the payment, customer type and gender dimensions, and return their members."""
    lookup_dimensions = [PAYMENT, CUSTOMER_TYPE, GENDER]
    members_df = union_dimensions(
        load.load_dimensions(
            inputs.read_valid_sales(spark, folder),
            Warehouse.fresh(spark),
            lookup_dimensions,
        )
    )
    payment_type = when(
        col("dimension") == PAYMENT.name, classes.payment_type(col("member"))
    )
    return members_df.select(
        "dimension", "member_id", "member", payment_type.alias("payment_type")
    )


def nds_invoice_load(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate invoices, keeping the first row, and replace the five natural keys with surrogate keys."""
    warehouse = Warehouse.fresh(spark)
    load.load_normalized(inputs.read_validated_feed(spark, folder), warehouse)
    return warehouse.read(INVOICES_WITH_LINEAGE).select("source_seq", *INVOICES.columns)


def dimension_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new members from the raw sales into copies of the five dimensions; existing members are unchanged."""
    warehouse = Warehouse.fresh(spark)
    warehouse.copy_from(Warehouse(spark, folder), *(dim.table for dim in DIMENSIONS))
    incremental.extend_dimensions(
        inputs.read_valid_sales(spark, folder), warehouse, DELIVERY_ID
    )
    merged_df = union_dimensions(
        {
            dim: warehouse.read(incremental.with_lineage_column(dim))
            for dim in DIMENSIONS
        },
        "delivery_id",
    )
    return merged_df.select(
        "dimension", "member", "member_id", "city", "unit_price", _is_new()
    )


def invoice_insert_if_absent(spark: SparkSession, folder: str) -> DataFrame:
    """Insert new invoices from the raw sales into a copy of the normalized store; existing ones are unchanged."""
    warehouse = Warehouse.fresh(spark)
    warehouse.copy_from(
        Warehouse(spark, folder), INVOICES, *(dim.table for dim in DIMENSIONS)
    )
    incremental.ingest_delivery(
        inputs.read_validated_feed(spark, folder), warehouse, DELIVERY_ID
    )
    dimensions_by_key = {
        "branch_id": warehouse.read(BRANCHES),
        "product_line_id": warehouse.read(PRODUCT_LINES).drop("unit_price"),
    }
    merged_df = lookup(warehouse.read(INVOICES_WITH_LINEAGE), dimensions_by_key, "left")
    output_cols = (
        "invoice_id",
        "invoice_date",
        "branch_code",
        "product_line_name",
        "quantity",
        "total_amount",
        "rating",
    )
    return merged_df.select(*output_cols, _is_new())


def incremental_warehouse_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run an incremental load on a copy of the warehouse and return daily star schema and mart totals."""
    warehouse = Warehouse.fresh(spark)
    warehouse.copy_from(
        Warehouse(spark, folder), INVOICES, CALENDAR, *(dim.table for dim in DIMENSIONS)
    )
    store = warehouse.store()
    run_concurrently(
        spark,
        lambda: load.load_star(store, warehouse),
        lambda: load.load_mart(store, warehouse),
    )

    def aggregate_daily(
        table: Table, date_col: Column, count_alias: str, revenue_alias: str
    ) -> DataFrame:
        grouped = warehouse.read(table).groupBy(date_col.alias("full_date"))
        return grouped.agg(
            count("*").alias(count_alias),
            money.total("total_amount").alias(revenue_alias),
        )

    aggregate_star_daily = partial(
        aggregate_daily, STAR_SALES, date_from_key(col("date_key"))
    )
    before_load_df = stage(aggregate_star_daily("stored_invoices", "stored_revenue"))
    incremental.run_incremental_load(
        inputs.read_validated_feed(spark, folder),
        warehouse,
        ExtractStore.fresh(spark),
        DELIVERY_ID,
    )
    mart_daily_df = aggregate_daily(
        MART, col("invoice_date"), "mart_invoices", "mart_revenue"
    )
    daily_df = merge_by_key(
        [before_load_df, aggregate_star_daily("invoices", "revenue"), mart_daily_df],
        ["full_date"],
    ).fillna(0, ["stored_invoices"])
    added_invoices = (col("invoices") - col("stored_invoices")).alias("added_invoices")
    return daily_df.select(
        "full_date",
        "stored_invoices",
        added_invoices,
        "revenue",
        "mart_invoices",
        "mart_revenue",
    )


def daily_revenue_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Initialize daily revenue per branch, upsert the raw sales, and return each row with its upsert outcome."""
    warehouse = Warehouse.fresh(spark)
    invoices_df = inputs.table(spark, folder, INVOICES)
    incremental.init_branch_revenue(
        invoices_df, inputs.table(spark, folder, BRANCHES), warehouse
    )
    incremental.upsert_branch_revenue(
        inputs.read_valid_sales(spark, folder), invoices_df, warehouse, DELIVERY_ID
    )
    outcome = incremental.classify_upsert_outcome("delivery_id", DELIVERY_ID)
    return warehouse.read(BRANCH_REVENUE).select(
        "branch_code", "full_date", "invoices", "revenue", outcome
    )


def _is_new() -> Column:
    return col("delivery_id").eqNullSafe(DELIVERY_ID).alias("is_new")
