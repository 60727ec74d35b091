"""The star schema: four dimensions with surrogate keys and derived categories, a calendar, and the sales facts."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    date_from_unix_date,
    explode,
    lit,
    sequence,
    unix_date,
)

from tillhouse.concurrency import run_concurrently
from tillhouse.functions import classes, money
from tillhouse.functions.dates import date_key
from tillhouse.operators.lookup import DIMENSION_BYTES, lookup
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.operators.numbering import number_rows
from tillhouse.tables import (
    BRANCH,
    CUSTOMER_TYPE,
    GENDER,
    PAYMENT,
    PRODUCT_LINE,
    STAR_BRANCHES,
    STAR_CUSTOMERS,
    STAR_PAYMENTS,
    STAR_PRODUCTS,
    STAR_SALES,
    Dimension,
    Table,
)
from tillhouse.workspace import stage

# For each star dimension: its surrogate key, and the invoice columns used as join keys.
_LOOKUPS = {
    STAR_BRANCHES: ("branch_key", ("branch_id",)),
    STAR_PRODUCTS: ("product_key", ("product_line_id",)),
    STAR_CUSTOMERS: ("customer_key", ("customer_type_id", "gender_id")),
    STAR_PAYMENTS: ("payment_key", ("payment_id",)),
}


@dataclass(frozen=True)
class Star:
    """The sales facts and their four dimensions."""

    sales: DataFrame
    dimensions: Mapping[Table, DataFrame]

    @classmethod
    def over(cls, store: NormalizedStore) -> Star:
        """Build the star schema as a view of the normalized store, for callers that need no persisted copy."""
        dimensions = build_star_dimensions(store.dimensions)
        # Materialize this dimension: Spark greatly overestimates the size of a join result and would shuffle the invoices.
        dimensions[STAR_CUSTOMERS] = stage(dimensions[STAR_CUSTOMERS])
        return cls(sales_facts(store.invoices, dimensions), dimensions)

    def sales_with(self, *attributes: str) -> DataFrame:
        """Return the facts with the given dimension attributes, joining only the dimensions that provide them."""
        required_dimensions = {
            key: self.dimensions[table].select(key, *selected_cols)
            for table, (key, _) in _LOOKUPS.items()
            if (selected_cols := [name for name in attributes if name in table.columns])
        }
        return lookup(self.sales, required_dimensions).select(
            *self.sales.columns, *attributes
        )


def branch_dimension(branches: DataFrame) -> DataFrame:
    """Build the branch dimension with surrogate keys starting at 1."""
    return number_rows(branches, "branch_id", "branch_key")


def product_dimension(
    product_lines: DataFrame, cuts: tuple[float, float] = classes.PRICE_THRESHOLDS
) -> DataFrame:
    """Build the product dimension with a price category and surrogate keys starting at 1."""
    keyed = number_rows(product_lines, "product_line_id", "product_key")
    return keyed.withColumn(
        "price_category", classes.price_category(col("unit_price"), cuts)
    )


def payment_dimension(payments: DataFrame) -> DataFrame:
    """Build the payment dimension with a payment type and surrogate keys starting at 1."""
    keyed = number_rows(payments, "payment_id", "payment_key")
    return keyed.withColumn("payment_type", classes.payment_type(col("payment_method")))


def customer_dimension(customer_types: DataFrame, genders: DataFrame) -> DataFrame:
    """Build the customer dimension with every combination of type and gender, including those without sales.

    This is a cross join of two small tables that do not grow with the sales. Each type is exploded into one
    row per gender index, which also determines the surrogate key, and the genders are joined on that index.
    """
    gender_count = genders.count()
    types = number_rows(customer_types, "customer_type_id", "type_no")
    types = types.withColumn("gender_no", explode(sequence(lit(1), lit(gender_count))))
    return types.join(
        number_rows(genders, "gender_id", "gender_no"), "gender_no"
    ).select(
        ((col("type_no") - 1) * gender_count + col("gender_no")).alias("customer_key"),
        "customer_type_id",
        col("type_name").alias("customer_type_name"),
        "gender_id",
        "gender_name",
        classes.segment_label(col("type_name"), col("gender_name")).alias(
            "customer_segment"
        ),
    )


def build_star_dimensions(
    normalized: Mapping[Dimension, DataFrame],
) -> dict[Table, DataFrame]:
    """Build the four star dimensions from the five normalized dimensions."""
    builders = {
        STAR_BRANCHES: partial(branch_dimension, normalized[BRANCH]),
        STAR_PRODUCTS: partial(product_dimension, normalized[PRODUCT_LINE]),
        STAR_CUSTOMERS: partial(
            customer_dimension, normalized[CUSTOMER_TYPE], normalized[GENDER]
        ),
        STAR_PAYMENTS: partial(payment_dimension, normalized[PAYMENT]),
    }
    return dict(
        zip(
            builders,
            run_concurrently(normalized[BRANCH].sparkSession, *builders.values()),
        )
    )


def build_new_dimension_rows(
    table: Table, rebuilt: DataFrame, existing: DataFrame
) -> DataFrame:
    """Return the ``rebuilt`` dimension rows missing from ``existing``, with keys above the existing maximum."""
    key, join_keys = _LOOKUPS[table]
    new_rows = stage(
        rebuilt.join(existing, list(join_keys), "left_anti").withColumnRenamed(
            key, "order"
        )
    )
    return number_rows(new_rows, "order", key).withColumn(
        key, col(key) + (existing.agg(F.max(key)).first()[0] or 0)
    )


def sales_facts(
    invoices: DataFrame, dimensions: Mapping[Table, DataFrame]
) -> DataFrame:
    """Build the sales facts by looking up surrogate keys. Invoices with any unmatched id are dropped."""
    lookups = {
        join_keys: dimensions[table].select(key, *join_keys)
        for table, (key, join_keys) in _LOOKUPS.items()
    }
    keyed = lookup(invoices, lookups, broadcast_up_to=DIMENSION_BYTES)
    return STAR_SALES.conform(keyed.withColumn("date_key", date_key("invoice_date")))


def calendar_for(dated: DataFrame, column: str = "invoice_date") -> DataFrame:
    """Build a calendar with every day from the earliest to the latest date in ``column``."""
    date_range = dated.agg(F.min(column).alias("first"), F.max(column).alias("last"))
    days = date_range.select(
        explode(sequence(unix_date("first"), unix_date("last"))).alias("day")
    )
    full_date = date_from_unix_date("day")
    return days.select(
        date_key(full_date).cast("bigint").alias("date_key"),
        full_date.alias("full_date"),
    )


def find_missing_days(invoices: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the days in the invoice date range that are missing from the calendar, with their invoice counts."""
    daily_counts = stage(
        invoices.groupBy(col("invoice_date").alias("full_date")).count()
    )
    missing = calendar_for(daily_counts, "full_date").join(
        calendar, "full_date", "left_anti"
    )
    missing_with_counts = missing.join(daily_counts, "full_date", "left")
    return missing_with_counts.select(
        "date_key", "full_date", coalesce("count", lit(0)).alias("invoices")
    )


def daily_sales(sales: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the invoice count and revenue for each day with sales. Days missing from the calendar are dropped."""
    daily_totals = sales.groupBy("date_key").agg(
        count("*").alias("invoices"), money.total("total_amount").alias("revenue")
    )
    return daily_totals.join(calendar, "date_key").select(
        "full_date", "invoices", "revenue"
    )
