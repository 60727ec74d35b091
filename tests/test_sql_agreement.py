"""Check every SQL-expressible query against DuckDB on sample, edge-case and empty tables."""

import pytest
from pyspark.sql.functions import col

from tests.comparing import assert_matches_sql, connect_duckdb
from tillhouse.queries import (
    checks,
    checks_sql,
    extracts,
    extracts_sql,
    files,
    files_sql,
    layers,
    layers_sql,
    loads,
    loads_sql,
    reports,
    reports_sql,
    series,
    series_sql,
)

SQL_BY_FUNCTION = {
    files.read_sales_csv: files_sql.TYPED_LINES,
    files.csv_rejected_lines: files_sql.REJECTED_LINES,
    files.csv_header_audit: files_sql.HEADER_AUDIT,
    files.csv_to_daily_revenue: files_sql.DAILY_REVENUE,
    loads.normalize_dates_times: loads_sql.SALE_CALENDAR,
    loads.nds_branch_load: loads_sql.BRANCH_DIMENSION,
    loads.nds_product_line_load: loads_sql.PRODUCT_LINE_DIMENSION,
    loads.nds_lookup_load: loads_sql.LOOKUP_DIMENSIONS,
    loads.nds_invoice_load: loads_sql.NORMALIZED_INVOICES,
    loads.invoice_insert_if_absent: loads_sql.MERGED_INVOICES,
    loads.dimension_insert_if_absent: loads_sql.MERGED_DIMENSIONS,
    loads.daily_revenue_upsert: loads_sql.MERGED_BRANCH_REVENUE,
    loads.incremental_warehouse_run: loads_sql.EXTENDED_LAYERS,
    layers.star_customer_dimension: layers_sql.CUSTOMER_DIMENSION,
    layers.star_schema_build: layers_sql.STAR_SALES,
    layers.calendar_top_up: layers_sql.MISSING_DAYS,
    layers.mart_detailed_sales: layers_sql.DETAILED_SALES,
    layers.invoice_database_load: layers_sql.ALL_INVOICES,
    checks.load_counts: checks_sql.LOAD_COUNTS,
    checks.reload_changes: checks_sql.RELOAD_CHANGES,
    checks.layer_reconciliation: checks_sql.LAYER_RECONCILIATION,
    checks.raw_quality_by_day: checks_sql.QUALITY_BY_DAY,
    checks.duplicate_invoices: checks_sql.DUPLICATE_INVOICE_IDS,
    checks.quality_violations: checks_sql.VIOLATIONS,
    checks.unmatched_invoices: checks_sql.UNMATCHED_IDS,
    checks.branch_city_conflicts: checks_sql.CITY_CONFLICTS,
    extracts.dashboard_export_run: extracts_sql.DASHBOARD_EXTRACTS,
    extracts.daily_revenue_extract: extracts_sql.DAILY_SALES,
    extracts.detail_extract: extracts_sql.LOWEST_INVOICES,
    extracts.detail_export_bom: extracts_sql.FULL_MART,
    extracts.products_by_price: extracts_sql.PRODUCTS_BY_PRICE,
    extracts.branch_list: extracts_sql.BRANCH_LIST,
    extracts.stored_forecast_export: extracts_sql.STORED_FORECASTS,
    reports.daily_revenue_mart: reports_sql.DAILY_REVENUE,
    reports.customer_segments: reports_sql.CUSTOMER_SEGMENTS,
    reports.churn_risk: reports_sql.CHURN_RISK,
    reports.churn_risk_by_branch_month: reports_sql.MONTHLY_CHURN_RISK,
    reports.branch_kpi_summary: reports_sql.BRANCH_KPIS,
    reports.dashboard_cube: reports_sql.SALES_CUBE,
    reports.star_revenue_mix: reports_sql.REVENUE_MIX,
    series.series_profile: series_sql.PROFILES,
    series.lag_features: series_sql.LAG_FEATURES,
    series.centered_mean: series_sql.CENTERED_MEAN,
    series.adaptive_smooth: series_sql.ADAPTIVE_SMOOTH,
    series.trend_training_rows: series_sql.TREND_TRAINING_ROWS,
    series.naive_baseline: series_sql.NAIVE_SCORES,
    series.ramp_forecast: series_sql.RAMP_FORECAST,
    series.ramp_backtest: series_sql.RAMP_BACKTEST,
    series.stored_forecast_accuracy: series_sql.FORECAST_ACCURACY,
    series.forecast_upsert: series_sql.PUBLISHED_FORECASTS,
}


@pytest.mark.parametrize("query", SQL_BY_FUNCTION, ids=lambda query: query.__name__)
def test_query_matches_sql(spark, any_tables, query):
    assert_matches_sql(query(spark, any_tables), any_tables, SQL_BY_FUNCTION[query])


def test_quality_log_matches_sql_and_has_single_timestamp(spark, any_tables):
    log_df = checks.quality_check_run(spark, any_tables)
    assert_matches_sql(
        log_df.drop("check_date"), any_tables, checks_sql.UNDATED_QUALITY_LOG
    )
    assert log_df.select("check_date").dropna().distinct().count() == 1


def test_headline_metrics_match_sql(spark, any_tables):
    metrics_df = reports.load_and_report_run(spark, any_tables)
    assert_matches_sql(
        metrics_df.drop("model_r2"), any_tables, reports_sql.LANDED_HEADLINE_METRICS
    )
    row = metrics_df.first()
    assert (
        row.model_r2 is None
        if row.total_transactions == "0"
        else float(row.model_r2) <= 1
    )


def test_stored_mart_headline_metrics_match_sql(spark, any_tables):
    metrics = dict(reports.chain_kpi_summary(spark, any_tables).collect())
    metric_names = (
        "Total Revenue",
        "Total Transactions",
        "Average Rating",
        "Forecast Next Week",
    )
    with connect_duckdb(any_tables) as connection:
        assert [tuple(metrics[name] for name in metric_names)] == connection.sql(
            reports_sql.MART_HEADLINE_METRICS
        ).fetchall()


def test_analytics_report_matches_sql(spark, any_tables):
    metrics_df = reports.mart_analytics_run(spark, any_tables).filter(
        ~col("section").isin("importance", "score")
    )
    assert_matches_sql(
        metrics_df.drop("learned"), any_tables, reports_sql.SECTION_METRICS
    )
