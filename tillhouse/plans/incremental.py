"""Incrementally load a delivery into the warehouse. Every job in this module is idempotent."""

from __future__ import annotations

import logging
from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, isnull, lit, when

from tillhouse.concurrency import run_concurrently
from tillhouse.forecasting.series import chain_series
from tillhouse.functions.dates import month_key
from tillhouse.operators import normalized
from tillhouse.operators.dedup import rows_to_insert
from tillhouse.operators.frames import merge_by_key
from tillhouse.operators.lookup import lookup
from tillhouse.operators.mart import detailed_sales
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.operators.revenue import aggregate_daily_totals
from tillhouse.operators.screening import get_valid_sales, get_rejected_rows
from tillhouse.operators.star import (
    find_missing_days,
    build_new_dimension_rows,
    sales_facts,
    build_star_dimensions,
)
from tillhouse.plans.checks import log_quality
from tillhouse.plans.exports import export_dashboard
from tillhouse.plans.forecasts import forecast_chain
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    STARTED_MERGES,
    BRANCH_REVENUE,
    CALENDAR,
    DIMENSIONS,
    MERGED_DELIVERIES,
    INVOICES,
    MART,
    REJECTED_BY_DELIVERY,
    STAR_SALES,
    INVOICES_WITH_LINEAGE,
    Dimension,
    Table,
)
from tillhouse.workspace import stage, staging_scope

log = logging.getLogger(__name__)


class IncompleteUpsertError(RuntimeError):
    """Another delivery's upsert into the daily revenue table did not complete and must be rerun first."""


def with_lineage_column(dimension: Dimension) -> Table:
    """Return the dimension's table plus ``delivery_id``, the delivery that added each member, if any."""
    return dimension.table.plus(delivery_id="string")


def run_incremental_load(
    validated: DataFrame, warehouse: Warehouse, extracts: ExtractStore, delivery_id: str
) -> None:
    """Load a delivery into all layers, then refresh the quality log, the forecast and the dashboard extracts."""
    snapshot = warehouse.read(INVOICES_WITH_LINEAGE)
    ingest_delivery(validated, warehouse, delivery_id)
    extend_star_and_mart(warehouse, delivery_id, snapshot)
    invoices = warehouse.read(INVOICES)
    calendar = warehouse.read(CALENDAR)
    run_concurrently(
        warehouse.spark,
        lambda: log_quality(invoices, warehouse),
        lambda: forecast_chain(chain_series(invoices, calendar), warehouse),
    )
    export_dashboard(
        warehouse.star(), warehouse.read(MART), calendar, warehouse, extracts
    )


def extend_star_and_mart(
    warehouse: Warehouse, delivery_id: str, snapshot: DataFrame | None = None
) -> None:
    """Propagate an ingested delivery from the normalized store to the star schema, the calendar and the mart.

    Missing rows are found by comparing with the target tables, so a rerun adds nothing, even after a rebuild.
    ``snapshot`` is the invoice table as read just before :func:`ingest_delivery`. The star schema and mart derive
    from that table, so rows added since cannot be in them yet, and only older rows need an existence check.
    """
    spark = warehouse.spark
    invoices = warehouse.read(INVOICES_WITH_LINEAGE)
    dimensions = warehouse.dimensions()
    snapshot = invoices if snapshot is None else snapshot
    new_invoices = warehouse.read_since(INVOICES_WITH_LINEAGE, snapshot)
    has_null_id = col("invoice_id").isNull()

    def append_missing(
        table: Table, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        existing = warehouse.read(table)
        missing_invoices = rows_to_insert(
            candidates.filter(~has_null_id), existing, "invoice_id", "source_seq"
        )
        # Rows with a null id cannot be matched by key, so use a multiset difference to find the missing ones.
        missing_null_id_rows = transform(candidates.filter(has_null_id)).exceptAll(
            existing.filter(has_null_id)
        )
        warehouse.append(
            table,
            transform(new_invoices.unionByName(missing_invoices)).union(
                missing_null_id_rows
            ),
        )

    def extend_dimension(table: Table, rebuilt: DataFrame) -> DataFrame:
        return warehouse.append(
            table, build_new_dimension_rows(table, rebuilt, warehouse.read(table))
        )

    def extend_star() -> None:
        rebuilt = build_star_dimensions(dimensions)
        extended = run_concurrently(
            spark, *(partial(extend_dimension, *entry) for entry in rebuilt.items())
        )
        append_missing(
            STAR_SALES, partial(sales_facts, dimensions=dict(zip(rebuilt, extended)))
        )

    with staging_scope(spark):
        candidates = stage(
            snapshot.filter((col("delivery_id") == delivery_id) | has_null_id)
        )
        run_concurrently(
            spark,
            extend_star,
            lambda: extend_calendar(invoices, warehouse),
            lambda: append_missing(
                MART, lambda df: detailed_sales(NormalizedStore(df, dimensions))
            ),
        )


def ingest_delivery(
    validated: DataFrame, warehouse: Warehouse, delivery_id: str
) -> None:
    """Extend the dimensions, append the invoices that are not stored yet, and quarantine rejected rows.

    Rows with a null invoice id never conflict by key. They are identified by their ``source_seq`` within the
    delivery, so rerunning with the same ``delivery_id`` does not duplicate them either.
    """
    sales = get_valid_sales(validated)
    existing = warehouse.read(INVOICES_WITH_LINEAGE)
    rejected = get_rejected_rows(validated).withColumn("delivery_id", lit(delivery_id))
    loaded_null_id_rows = existing.filter(
        (col("delivery_id") == delivery_id) & col("invoice_id").isNull()
    )
    with staging_scope(warehouse.spark):
        _, delivery_members, is_first_attempt = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace_partitions(REJECTED_BY_DELIVERY, rejected),
            lambda: stage(normalized.extract_members(sales)),
            loaded_null_id_rows.isEmpty,
        )
        _add_members(delivery_members, warehouse, delivery_id, existing)
        new_sales = rows_to_insert(
            sales.drop("city", "arrived_at"), existing, "invoice_id", "source_seq"
        )
        if not is_first_attempt:
            new_sales = new_sales.join(loaded_null_id_rows, "source_seq", "left_anti")
        invoices = normalized.with_dimension_ids(
            new_sales, warehouse.dimensions(), delivery_members
        )
    warehouse.append(
        INVOICES_WITH_LINEAGE, invoices.withColumn("delivery_id", lit(delivery_id))
    )


def extend_dimensions(
    sales: DataFrame,
    warehouse: Warehouse,
    delivery_id: str,
    invoices: DataFrame | None = None,
) -> None:
    """Append new dimension members, with ids above the maximum used in the dimensions or in ``invoices``."""
    _add_members(normalized.extract_members(sales), warehouse, delivery_id, invoices)


def _add_members(
    seen: DataFrame, warehouse: Warehouse, delivery_id: str, invoices: DataFrame | None
) -> None:
    with staging_scope(warehouse.spark):
        existing = normalized.union_dimensions(warehouse.dimensions())
        new_members = normalized.find_new_members(seen, existing)
        members = normalized.assign_member_ids(
            new_members, after=normalized.get_max_ids(existing, invoices)
        )
        members = members.withColumn("delivery_id", lit(delivery_id))
        inserts = {
            with_lineage_column(dim): normalized.select_dimension(members, dim)
            for dim in DIMENSIONS
        }
        run_concurrently(
            warehouse.spark,
            *(partial(warehouse.append, table, df) for table, df in inserts.items()),
        )


def extend_calendar(invoices: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Append missing days in the invoice date range to the calendar, and return them with their invoice counts."""
    missing = stage(find_missing_days(invoices, warehouse.read(CALENDAR)))
    warehouse.append(CALENDAR, missing)
    return missing


def init_branch_revenue(
    invoices: DataFrame, branches: DataFrame, warehouse: Warehouse
) -> None:
    """Initialize the daily branch revenue table from the stored invoices and reset the merge logs."""
    branch_codes = branches.select("branch_id", "branch_code").dropna()
    daily_totals = aggregate_daily_totals(
        lookup(invoices, {"branch_id": branch_codes}), ["branch_code"]
    )
    metadata_cols = {
        "outcome": lit(None),
        "delivery_id": lit(None),
        "month_key": month_key("full_date"),
    }
    merge_logs = {
        table: table.empty(warehouse.spark)
        for table in (STARTED_MERGES, MERGED_DELIVERIES)
    }
    warehouse.replace_all(
        {BRANCH_REVENUE: daily_totals.withColumns(metadata_cols), **merge_logs}
    )


def upsert_branch_revenue(
    sales: DataFrame, invoices: DataFrame, warehouse: Warehouse, delivery_id: str
) -> None:
    """Upsert a delivery's new sales into the daily branch revenue, inserting new days and adding to existing ones.

    ``invoices`` are those already counted in the table, so this must run before :func:`ingest_delivery`.
    Completed deliveries are logged and skipped. Every changed row is tagged with its ``delivery_id``, so retrying
    a run that failed before logging completion does not double-count. Other deliveries are blocked until then,
    because they would overwrite that tag.
    """
    completed = warehouse.read(MERGED_DELIVERIES).withColumn("finished", lit(True))
    merge_log = merge_by_key(
        [warehouse.read_or_empty(STARTED_MERGES), completed], ["delivery_id"]
    )
    merge_status = dict(
        merge_log.filter(
            (col("delivery_id") == delivery_id) | isnull("finished")
        ).collect()
    )
    if merge_status.pop(delivery_id, None):
        log.info("Delivery %s is in the daily revenue already", delivery_id)
        return
    if merge_status:
        raise IncompleteUpsertError(
            f"Fold delivery {min(merge_status)} again before {delivery_id}."
        )
    warehouse.append(STARTED_MERGES, STARTED_MERGES.row(warehouse.spark, delivery_id))

    projected = sales.select(
        "source_seq", "invoice_id", "invoice_date", "branch_code", "total_amount"
    )
    new_sales = rows_to_insert(projected, invoices, "invoice_id", "source_seq").dropna(
        subset=["branch_code"]
    )
    changes = aggregate_daily_totals(new_sales, ["branch_code"]).withColumns(
        {"delivery_id": lit(delivery_id), "month_key": month_key("full_date")}
    )
    merge_exprs = {
        "invoices": "new.invoices + coalesce(old.invoices, 0)",
        "revenue": "coalesce(new.revenue + old.revenue, new.revenue, old.revenue)",
        "outcome": "if(old.full_date IS NULL, 'inserted', 'updated')",
    }
    merge_keys = ["branch_code", "full_date"]
    warehouse.upsert(
        BRANCH_REVENUE,
        changes,
        merge_keys,
        merge_exprs,
        unless="old.delivery_id <=> new.delivery_id",
    )
    warehouse.append(
        MERGED_DELIVERIES, MERGED_DELIVERIES.row(warehouse.spark, delivery_id)
    )


def classify_upsert_outcome(change_id_col: str, change_id: str) -> Column:
    """Classify each row as ``inserted``, ``updated`` or ``unchanged`` by the upsert identified by ``change_id``."""
    return (
        when(col(change_id_col) == change_id, col("outcome"))
        .otherwise("unchanged")
        .alias("outcome")
    )
