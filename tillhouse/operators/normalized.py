"""The normalized store: five dimensions, and invoices that reference them by surrogate key.

The dimensions are processed together as one *members* DataFrame with the columns ``dimension``,
``member_id``, ``member``, ``city`` and ``unit_price``, so a single scan of the sales builds all five.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, expr, lit, min_by, when

from tillhouse.operators.dedup import keep_first_per_key
from tillhouse.operators.frames import fan_out, alias_columns, union_by_name
from tillhouse.operators.lookup import DIMENSION_BYTES, lookup
from tillhouse.operators.numbering import number_rows
from tillhouse.tables import DIMENSIONS, MONEY_TYPE, Dimension
from tillhouse.workspace import stage

_ATTRIBUTES = {"city": "string", "unit_price": MONEY_TYPE}


@dataclass(frozen=True)
class NormalizedStore:
    """The invoices and their five dimensions."""

    invoices: DataFrame
    dimensions: Mapping[Dimension, DataFrame]


def first_invoices(sales: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate by invoice id, keeping the first row received per id and all rows with a null id.

    Pass the required ``columns`` to prune the others before the shuffle.
    """
    projected = sales.select("source_seq", "invoice_id", *columns) if columns else sales
    return keep_first_per_key(projected, "invoice_id", "source_seq")


def extract_members(
    sales: DataFrame, dimensions: Sequence[Dimension] = DIMENSIONS
) -> DataFrame:
    """Return the distinct dimension members, including null.

    Each member has its ``sales`` count and the sequence number and attributes of its first sale.
    """
    occurrences = sales.select(
        "source_seq",
        fan_out(
            {
                "dimension": dim.name,
                "member": col(dim.sales_column),
                **_build_attribute_columns(dim),
            }
            for dim in dimensions
        ),
    )
    # Grouping by city first keeps the aggregation buffers fixed-width, so the large aggregation needs no sort.
    per_city = occurrences.groupBy("dimension", "member", "city").agg(
        count("*").alias("sales"),
        F.min("source_seq").alias("source_seq"),
        min_by("unit_price", "source_seq").alias("unit_price"),
    )
    return per_city.groupBy("dimension", "member").agg(
        F.sum("sales").alias("sales"),
        F.min("source_seq").alias("first_seq"),
        *(min_by(name, "source_seq").alias(name) for name in _ATTRIBUTES),
    )


def assign_member_ids(
    members: DataFrame, after: Mapping[str, int] | None = None
) -> DataFrame:
    """Assign surrogate keys in first-seen order, starting at 1 or following each dimension's id in ``after``."""
    numbered = number_rows(
        stage(members), "first_seq", "member_id", within=["dimension"]
    )
    offsets = (
        when(col("dimension") == name, max_id) for name, max_id in (after or {}).items()
    )
    return numbered.withColumn(
        "member_id", col("member_id") + coalesce(*offsets, lit(0))
    )


def find_new_members(members: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the members not in ``stored``, using a null-safe comparison."""
    existing = stored.selectExpr(
        "dimension AS known_dimension", "member AS known_member"
    )
    return members.join(
        existing,
        expr("dimension = known_dimension AND member <=> known_member"),
        "left_anti",
    )


def get_max_ids(stored: DataFrame, invoices: DataFrame | None = None) -> dict[str, int]:
    """Return the highest id in use per dimension name.

    Orphaned ids in ``invoices`` count too, so a new member cannot inherit a missing member's sales.
    """
    used_ids = stored.select("dimension", "member_id")
    if invoices is not None:
        max_ids = invoices.agg(
            *(F.max(dim.id_column).alias(dim.name) for dim in DIMENSIONS)
        )
        used_ids = used_ids.unionByName(
            max_ids.unpivot([], None, "dimension", "member_id")
        )
    return dict(used_ids.dropna().groupBy("dimension").max("member_id").collect())


def union_dimensions(
    dimensions: Mapping[Dimension, DataFrame], *extra_cols: str
) -> DataFrame:
    """Union the dimension tables into one members DataFrame, passing through any ``extra_cols``."""
    return union_by_name(
        df.select(
            lit(dimension.name).alias("dimension"),
            col(dimension.id_column).alias("member_id"),
            col(dimension.member_column).alias("member"),
            *alias_columns(_build_attribute_columns(dimension)),
            *extra_cols,
        )
        for dimension, df in dimensions.items()
    )


def select_dimension(members: DataFrame, dimension: Dimension) -> DataFrame:
    """Return one dimension's members, with columns renamed to match its table."""
    renames = {"member_id": dimension.id_column, "member": dimension.member_column}
    return members.filter(col("dimension") == dimension.name).withColumnsRenamed(
        renames
    )


def with_dimension_ids(
    sales: DataFrame,
    dimensions: Mapping[Dimension, DataFrame],
    seen: DataFrame | None = None,
) -> DataFrame:
    """Replace the five natural keys in ``sales`` with surrogate keys.

    Null is a valid member, so no sales are dropped. Duplicate members resolve to their lowest id to avoid fan-out.
    Pass the batch's :func:`extract_members` result as ``seen`` to detect hot keys without an extra scan.
    """
    id_tables = {}
    # Join branches last: only that join may need a shuffle, and by then the rows are at their narrowest.
    for dimension in reversed(DIMENSIONS):
        members = dimensions[dimension].groupBy(
            col(dimension.member_column).alias(dimension.sales_column)
        )
        id_tables[dimension.sales_column] = members.agg(
            F.min(dimension.id_column).alias(dimension.id_column)
        )
    key_counts = (
        None
        if seen is None
        else {dim.sales_column: _get_key_counts(seen, dim) for dim in DIMENSIONS}
    )
    return lookup(
        sales,
        id_tables,
        null_matches=True,
        uses=key_counts,
        broadcast_up_to=DIMENSION_BYTES,
    ).drop(*id_tables)


def _get_key_counts(seen: DataFrame, dimension: Dimension) -> DataFrame:
    members = seen.filter(col("dimension") == dimension.name)
    return members.select(
        col("member").alias(dimension.sales_column), col("sales").alias("count")
    )


def _build_attribute_columns(dimension: Dimension) -> dict[str, Column]:
    return {
        name: (
            col(name) if name in dimension.table.columns else lit(None).cast(data_type)
        )
        for name, data_type in _ATTRIBUTES.items()
    }
