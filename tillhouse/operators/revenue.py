"""Revenue reports built on the mart and the star schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, grouping_id, lit, try_divide

from tillhouse.functions import money, text
from tillhouse.functions.dates import month_start
from tillhouse.operators.frames import unpivot_metrics
from tillhouse.operators.lookup import lookup
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.operators.star import Star
from tillhouse.operators.tallies import aggregate_sales, upcast_rating
from tillhouse.tables import BRANCH


def aggregate_daily_totals(
    sales: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate ``invoices`` and ``revenue`` per key and ``full_date``, excluding sales with a null date.

    ``revenue`` is null if all of a group's amounts are null.
    """
    return (
        sales.filter(col("invoice_date").isNotNull())
        .groupBy(*keys, col("invoice_date").alias("full_date"))
        .agg(
            count("*").alias("invoices"),
            money.total("total_amount").alias("revenue"),
            *extra_aggs,
        )
    )


def sum_amounts_by_day(invoices: DataFrame) -> DataFrame:
    """Sum ``total_amount`` per ``invoice_date``, which is enough to build a calendar or the chain-wide time series."""
    return invoices.groupBy("invoice_date").agg(
        money.total("total_amount").alias("total_amount")
    )


def aggregate_mart_daily_revenue(
    mart: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Apply :func:`aggregate_daily_totals` to the mart, replacing null revenue with zero."""
    return aggregate_daily_totals(mart, keys).withColumn(
        "revenue", coalesce("revenue", lit(0))
    )


def compute_kpis(agg_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``revenue``, ``transactions``, average ``receipt`` and average ``rating`` from pre-aggregated sales.

    ``receipt`` is rounded to whole dollars and ``rating`` to two decimal places.
    """
    avg_receipt = money.rounded_quotient(
        col("revenue"), col("amounts"), 0, half_even=True
    )
    avg_rating = money.rounded_quotient(
        col("rating_sum"), col("ratings"), 2, half_even=True
    )
    return agg_df.select(
        *keys,
        "revenue",
        "transactions",
        avg_receipt.alias("receipt"),
        avg_rating.alias("rating"),
    )


def compute_branch_kpis(store: NormalizedStore) -> DataFrame:
    """Return four KPIs for each branch in the mart, as formatted ``(metric, value)`` rows."""
    other_dims = {
        dim.id_column: df.select(dim.id_column)
        for dim, df in store.dimensions.items()
        if dim != BRANCH
    }
    sales = lookup(store.invoices, other_dims, "left_semi")
    # Join branches after aggregating to avoid skew: by then each branch is a single row.
    agg_df = aggregate_sales(sales, ["branch_id"]).join(
        store.dimensions[BRANCH], "branch_id", "left_semi"
    )
    kpis = compute_kpis(agg_df, ["branch_id"])
    metrics = {
        "Total Revenue": text.dollars(coalesce("revenue", lit(0))),
        "Total Transactions": col("transactions").cast("string"),
        "Average Receipt": text.dollars(col("receipt"), 0),
        "Average Rating": text.format_fixed_point(col("rating"), 2),
    }
    return unpivot_metrics(kpis, metrics, ["branch_id"])


def sales_cube(mart: DataFrame) -> DataFrame:
    """Build a cube of the mart's measures over city, product line and month.

    The ``rolled_up`` bitmask distinguishes subtotals from null groups: 4 for city, 2 for product line, 1 for month.
    The mart is pre-aggregated to the finest grain, so only those rows are expanded into the eight grouping sets.
    """
    group_cols = ["city", "product_line_name", "month_start"]
    pre_aggregated = (
        mart.withColumn("month_start", month_start("invoice_date"))
        .groupBy(*group_cols)
        .agg(
            count("*").alias("rows"),
            F.sum("total_amount").alias("amount_sum"),
            count("total_amount").alias("amounts"),
            F.sum("gross_income").alias("income_sum"),
            F.sum(upcast_rating()).alias("rating_sum"),
            count("rating").alias("ratings"),
        )
    )
    measures = {
        "invoices": F.sum("rows"),
        "revenue": money.total("amount_sum"),
        "gross_income": money.total("income_sum"),
        "avg_basket": try_divide(F.sum("amount_sum").cast("double"), F.sum("amounts")),
        "avg_rating": try_divide(F.sum("rating_sum").cast("double"), F.sum("ratings")),
    }
    cube = pre_aggregated.cube(*group_cols).agg(
        grouping_id().cast("int").alias("rolled_up"),
        *(expr.alias(name) for name, expr in measures.items()),
    )
    return cube.select("rolled_up", *group_cols, *measures)


def revenue_mix(star: Star, calendar: DataFrame) -> DataFrame:
    """Return monthly revenue and revenue share by price category, payment type and customer segment."""
    category_cols = ("price_category", "payment_type", "customer_segment")
    mix = (
        lookup(star.sales_with(*category_cols), {"date_key": calendar})
        .groupBy(month_start("full_date").alias("month_start"), *category_cols)
        .agg(count("*").alias("invoices"), money.total("total_amount").alias("revenue"))
    )
    month_revenue = F.sum("revenue").over(Window.partitionBy("month_start"))
    return mix.withColumn(
        "month_share", try_divide(col("revenue").cast("double"), month_revenue)
    )
