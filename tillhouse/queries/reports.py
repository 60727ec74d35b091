"""Reports on revenue and customers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.operators import customers, estimates, revenue
from tillhouse.operators.screening import nullify_empty_strings
from tillhouse.operators.star import Star
from tillhouse.plans.analytics import MartReport, unpivot_kpis, load_and_report
from tillhouse.queries import inputs
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import CALENDAR, CUSTOMER_TYPES, INVOICES, RAW_SALES


def load_and_report_run(spark: SparkSession, folder: str) -> DataFrame:
    """Load the raw sales, write the six spreadsheet extracts, and return the five KPIs."""
    return load_and_report(
        inputs.read_validated_feed(spark, folder),
        Warehouse.fresh(spark),
        ExtractStore.fresh(spark),
    )


def mart_analytics_run(spark: SparkSession, folder: str) -> DataFrame:
    """Build the mart analytics report: next week's forecast, segments, churn risk and random forest results."""
    return MartReport.of(inputs.mart(spark, folder)).sections()


def chain_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return the five chain-wide KPIs from the existing mart, without running a load."""
    return unpivot_kpis(MartReport.of(inputs.mart(spark, folder)).headlines())


def daily_revenue_mart(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate mart invoice counts and revenue by city, product line and day, without joining the calendar."""
    return revenue.aggregate_mart_daily_revenue(
        inputs.mart(spark, folder), ["city", "product_line_name"]
    )


def customer_segments(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each customer type and gender pair as Premium, Standard or Economy by revenue."""
    return customers.customer_segments(inputs.mart(spark, folder))


def churn_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Return each customer type's churn risk, based on its mean rating, and the recommended action."""
    return customers.churn_risk(inputs.mart(spark, folder))


def churn_risk_by_branch_month(spark: SparkSession, folder: str) -> DataFrame:
    """Return churn risk per branch, customer type and month, with the change from the previous score."""
    invoices_df = inputs.table(spark, folder, INVOICES)
    customer_types_df = inputs.table(spark, folder, CUSTOMER_TYPES)
    return customers.monthly_churn_risk(invoices_df, customer_types_df)


def branch_kpi_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Return four KPIs per branch, formatted as text for the dashboard."""
    return revenue.compute_branch_kpis(inputs.store(spark, folder)).withColumnRenamed(
        "value", "metric_value"
    )


def dashboard_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Return dashboard metrics for every combination of city, product line and month, with subtotals."""
    return revenue.sales_cube(inputs.mart(spark, folder))


def star_revenue_mix(spark: SparkSession, folder: str) -> DataFrame:
    """Return monthly revenue by price category, payment type and customer segment."""
    return revenue.revenue_mix(
        Star.over(inputs.store(spark, folder)), inputs.table(spark, folder, CALENDAR)
    )


def approx_distinct_invoices(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct invoice count in the raw sales, per branch and overall."""
    return estimates.distinct_invoices(
        nullify_empty_strings(inputs.table(spark, folder, RAW_SALES))
    )


def approx_basket_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate median and upper quantiles of invoice totals, per branch and overall, to show skew a mean hides."""
    return estimates.basket_quantiles(inputs.table(spark, folder, INVOICES))
