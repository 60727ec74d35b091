"""Queries that rebuild the downstream layers from the normalized store, or copy its invoices to a database."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import monotonically_increasing_id

from tillhouse.operators import star
from tillhouse.plans import incremental, load
from tillhouse.queries import inputs
from tillhouse.sources.database import Database
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CALENDAR, CUSTOMER_TYPES, GENDERS, INVOICES

# Spark config key for the JDBC URL of the target database.
DATABASE_URL_SETTING = "spark.tillhouse.database.url"


def star_customer_dimension(spark: SparkSession, folder: str) -> DataFrame:
    """Build the customer dimension by cross-joining customer types with genders and adding a segment label."""
    return star.customer_dimension(
        inputs.table(spark, folder, CUSTOMER_TYPES),
        inputs.table(spark, folder, GENDERS),
    )


def star_schema_build(spark: SparkSession, folder: str) -> DataFrame:
    """Write the star schema and return its fact rows joined to attributes from the written dimensions."""
    star_schema = load.load_star(inputs.store(spark, folder), Warehouse.fresh(spark))
    return star_schema.sales_with(
        "branch_code",
        "product_line_name",
        "price_category",
        "customer_segment",
        "payment_type",
    )


def calendar_top_up(spark: SparkSession, folder: str) -> DataFrame:
    """Backfill missing dates in a copy of the calendar and return each added date with its invoice count."""
    warehouse = Warehouse.fresh(spark)
    warehouse.copy_from(Warehouse(spark, folder), CALENDAR)
    return incremental.extend_calendar(inputs.table(spark, folder, INVOICES), warehouse)


def mart_detailed_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write the denormalized sales mart used by the dashboards."""
    return load.load_mart(inputs.store(spark, folder), Warehouse.fresh(spark))


def invoice_database_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load the invoices into a relational database and read them back.

    If no JDBC URL is set in the Spark config, this falls back to an embedded database, which only
    works in local mode.
    """
    url = spark.conf.get(DATABASE_URL_SETTING, None)
    database = Database(spark, url) if url else Database.embedded(spark)
    # No invoice column is evenly distributed, so add a hashed partition column for parallel JDBC reads.
    invoices = inputs.table(spark, folder, INVOICES).withColumn(
        "read_slot", F.hash(monotonically_increasing_id())
    )
    database.replace(INVOICES.plus(read_slot="int"), invoices)
    return database.read(INVOICES, split_by="read_slot")
