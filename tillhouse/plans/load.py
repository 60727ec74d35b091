"""Full load: overwrite the normalized store, the star schema and the mart from one delivery.

Each layer is built from the persisted tables of the previous layer. Any layer can therefore be
rebuilt independently, and a lost executor never triggers recomputation from the sales files.
"""

from __future__ import annotations

import logging
from collections.abc import Sequence
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit

from tillhouse.concurrency import run_concurrently
from tillhouse.operators import normalized, star
from tillhouse.operators.dedup import split_duplicate_candidates
from tillhouse.operators.mart import detailed_sales
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.operators.screening import get_valid_sales, get_rejected_rows
from tillhouse.operators.star import Star
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CALENDAR,
    DIMENSIONS,
    LOAD_REPORT,
    MART,
    REJECTED_SALES,
    STAR_SALES,
    INVOICES_WITH_LINEAGE,
    Dimension,
)
from tillhouse.workspace import staging_scope

log = logging.getLogger(__name__)


class UnusableDeliveryError(ValueError):
    """The delivery has no valid rows to load. This error is not retryable."""


@dataclass(frozen=True)
class LoadCounts:
    """Row counts for a delivery: ``read`` in total, ``offered`` after validation, and ``loaded`` after deduplication."""

    read: int
    offered: int
    loaded: int


def load_warehouse(validated: DataFrame, warehouse: Warehouse) -> LoadCounts:
    """Overwrite all three layers and the calendar."""
    counts = load_normalized(validated, warehouse)
    load_star_and_mart(warehouse)
    return counts


def load_star_and_mart(warehouse: Warehouse, days: DataFrame | None = None) -> None:
    """Rebuild the star schema, its calendar and the mart from the warehouse's normalized store.

    See :func:`load_star_and_calendar` for ``days``.
    """
    spark, store = warehouse.spark, warehouse.store()
    run_concurrently(
        spark,
        lambda: load_star_and_calendar(store, warehouse, days),
        lambda: load_mart(store, warehouse),
    )


def load_normalized(
    validated: DataFrame,
    warehouse: Warehouse,
    delivery_id: str | None = None,
    allow_empty: bool = False,
) -> LoadCounts:
    """Overwrite the five dimensions and the invoices, and quarantine rejected rows.

    The whole delivery is read and validated before the dimensions or invoices are modified. A delivery with
    no valid rows is rejected if it would delete existing invoices, unless ``allow_empty`` is set.
    """
    sales = get_valid_sales(validated)
    with staging_scope(warehouse.spark):
        rejected_count, members = run_concurrently(
            warehouse.spark,
            lambda: warehouse.replace(
                REJECTED_SALES, get_rejected_rows(validated)
            ).count(),
            lambda: normalized.assign_member_ids(normalized.extract_members(sales)),
        )
        # Every sale has one member in each dimension, so the row count can be derived without rescanning the sales.
        valid_count = (members.agg(F.sum("sales")).first()[0] or 0) // len(DIMENSIONS)
        if (
            not valid_count
            and not allow_empty
            and not warehouse.read_or_empty(INVOICES_WITH_LINEAGE).isEmpty()
        ):
            raise UnusableDeliveryError(
                f"None of the {rejected_count} delivered rows can be loaded; see {REJECTED_SALES.name}."
            )
        dimensions = _replace_dimensions(members, warehouse, DIMENSIONS)
        unique_sales, duplicate_candidates = split_duplicate_candidates(
            sales.drop("city", "arrived_at"), "invoice_id"
        )
        deduplicated = unique_sales.unionByName(
            normalized.first_invoices(duplicate_candidates)
        )
        invoices = normalized.with_dimension_ids(deduplicated, dimensions, seen=members)
        loaded = warehouse.replace(
            INVOICES_WITH_LINEAGE, invoices.withColumn("delivery_id", lit(delivery_id))
        )

    counts = LoadCounts(rejected_count + valid_count, valid_count, loaded.count())
    warehouse.replace(LOAD_REPORT, LOAD_REPORT.row(warehouse.spark, *astuple(counts)))
    log.info(
        "Rows read: %d, offered: %d, loaded: %d",
        counts.read,
        counts.offered,
        counts.loaded,
    )
    return counts


def load_dimensions(
    sales: DataFrame, warehouse: Warehouse, dimensions: Sequence[Dimension] = DIMENSIONS
) -> dict[Dimension, DataFrame]:
    """Overwrite normalized dimensions with the members of valid ``sales``, assigning ids in first-seen order."""
    with staging_scope(warehouse.spark):
        members = normalized.assign_member_ids(
            normalized.extract_members(sales, dimensions)
        )
        return _replace_dimensions(members, warehouse, dimensions)


def load_star(store: NormalizedStore, warehouse: Warehouse) -> Star:
    """Overwrite the star schema's four dimensions and its fact table."""
    rebuilt = star.build_star_dimensions(store.dimensions)
    dimensions = dict(zip(rebuilt, warehouse.replace_all(rebuilt)))
    return Star(
        warehouse.replace(STAR_SALES, star.sales_facts(store.invoices, dimensions)),
        dimensions,
    )


def load_star_and_calendar(
    store: NormalizedStore, warehouse: Warehouse, days: DataFrame | None = None
) -> None:
    """Overwrite the star schema, and rebuild the calendar to cover every sale.

    Pass a DataFrame with every ``invoice_date`` in the store as ``days`` to avoid an extra scan of the invoices.
    """
    run_concurrently(
        warehouse.spark,
        lambda: load_star(store, warehouse),
        lambda: warehouse.replace(
            CALENDAR, star.calendar_for(store.invoices if days is None else days)
        ),
    )


def load_mart(store: NormalizedStore, warehouse: Warehouse) -> DataFrame:
    """Drop and recreate the mart."""
    return warehouse.replace(MART, detailed_sales(store))


def _replace_dimensions(
    members: DataFrame, warehouse: Warehouse, dimensions: Sequence[Dimension]
) -> dict[Dimension, DataFrame]:
    tables = {
        dim.table: normalized.select_dimension(members, dim) for dim in dimensions
    }
    return dict(zip(dimensions, warehouse.replace_all(tables)))
