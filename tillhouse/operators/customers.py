"""Customer segments and churn risk. The data has no individual customers, only types and genders."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import array, coalesce, col, date_sub, explode, lag, lit

from tillhouse.functions import classes
from tillhouse.functions.dates import month_start, week_start
from tillhouse.operators.lookup import lookup
from tillhouse.operators.tallies import mean_from_totals, aggregate_sales

CUSTOMER_KEYS = ("customer_type", "gender")
WINDOW_WEEKS = 4


def customer_segments(
    mart: DataFrame, thresholds: tuple[float, float] = classes.SEGMENT_THRESHOLDS
) -> DataFrame:
    """Return revenue, mean rating and segment for each pair of non-null customer type and gender."""
    return segments_from_aggregates(aggregate_sales(mart, CUSTOMER_KEYS), thresholds)


def segments_from_aggregates(
    agg_df: DataFrame, thresholds: tuple[float, float] = classes.SEGMENT_THRESHOLDS
) -> DataFrame:
    """Compute :func:`customer_segments` from sales pre-aggregated by customer type and gender."""
    revenue = coalesce("revenue", lit(0))
    rating = mean_from_totals("rating_sum", "ratings")
    groups = agg_df.dropna(subset=CUSTOMER_KEYS).select(
        *CUSTOMER_KEYS, revenue.alias("revenue"), rating.alias("rating")
    )
    return groups.withColumn(
        "segment", classes.revenue_segment(col("revenue"), thresholds)
    )


def churn_risk(
    mart: DataFrame, thresholds: tuple[float, float] = classes.RATING_THRESHOLDS
) -> DataFrame:
    """Return the churn risk and recommended action per non-null customer type, based on its mean rating."""
    return churn_risk_from_aggregates(
        aggregate_sales(mart, ["customer_type"]), thresholds
    )


def churn_risk_from_aggregates(
    agg_df: DataFrame, thresholds: tuple[float, float] = classes.RATING_THRESHOLDS
) -> DataFrame:
    """Compute :func:`churn_risk` from sales pre-aggregated by customer type."""
    scored = _add_churn_risk(agg_df.dropna(subset=["customer_type"]), thresholds)
    avg_basket = mean_from_totals("revenue", "amounts")
    return scored.select(
        "customer_type",
        "avg_rating",
        "total_orders",
        avg_basket.alias("avg_basket"),
        "risk.*",
    )


def monthly_churn_risk(
    invoices: DataFrame,
    customer_types: DataFrame,
    thresholds: tuple[float, float] = classes.RATING_THRESHOLDS,
) -> DataFrame:
    """Return churn risk per branch, customer type and month, with the change since the last month with sales."""
    type_names = customer_types.selectExpr(
        "customer_type_id", "type_name AS customer_type"
    ).dropna()
    sales = lookup(
        invoices.dropna(subset=["branch_id", "invoice_date"]),
        {"customer_type_id": type_names},
    )
    keys = ["branch_id", "customer_type", "month_start"]
    monthly_risk = _compute_risk_levels(
        sales.withColumn("month_start", month_start("invoice_date")), keys, thresholds
    )
    previous_score = lag("risk_score").over(
        Window.partitionBy("branch_id", "customer_type").orderBy("month_start")
    )
    return monthly_risk.withColumn("score_change", col("risk_score") - previous_score)


def sliding_churn_risk(
    invoices: DataFrame,
    weeks: int = WINDOW_WEEKS,
    thresholds: tuple[float, float] = classes.RATING_THRESHOLDS,
) -> DataFrame:
    """Return churn risk per branch and customer type over sliding windows that start every Monday.

    Supports batch and streaming input. Windows use dates, not timestamps, so they are time zone independent.
    """
    window_starts = array(
        *(date_sub(week_start("invoice_date"), 7 * week) for week in range(weeks))
    )
    sales = invoices.dropna(subset=["branch_id", "customer_type_id", "invoice_date"])
    keys = ["branch_id", "customer_type_id", "window_start"]
    return _compute_risk_levels(
        sales.withColumn("window_start", explode(window_starts)), keys, thresholds
    )


def _add_churn_risk(agg_df: DataFrame, thresholds: tuple[float, float]) -> DataFrame:
    risk = classes.churn_risk(col("rating_sum"), col("ratings"), thresholds)
    return agg_df.withColumns(
        {"avg_rating": mean_from_totals("rating_sum", "ratings"), "risk": risk}
    )


def _compute_risk_levels(
    sales: DataFrame, keys: Sequence[str], thresholds: tuple[float, float]
) -> DataFrame:
    scored = _add_churn_risk(aggregate_sales(sales, keys), thresholds)
    return scored.select(
        *keys, "total_orders", "avg_rating", "risk.risk_level", "risk.risk_score"
    )
