"""Tests for the secondary outputs of the forecast, study and analytics report jobs."""

import re
from pathlib import Path

import pytest

from tests import by_hand
from tests.comparing import assert_rows_equal
from tests.made_up import make_df, sale, make_series_df
from tillhouse import tables
from tillhouse.forecasting.regressions import build_lag_dataset
from tillhouse.operators.screening import validate_feed
from tillhouse.plans import analytics, forecasts, load, studies
from tillhouse.queries import inputs, models


def list_extracts_checking_bom(extracts):
    """Return the extract names, asserting that every CSV file starts with a UTF-8 byte-order mark."""
    files = list(Path(extracts.root).glob("*/*.csv"))
    assert all(path.read_bytes().startswith(b"\xef\xbb\xbf") for path in files)
    return {path.parent.name for path in files}


def test_forecast_reports_series_range_and_holdout_metrics(
    spark, sample_tables, warehouse
):
    series = by_hand.chain_revenue_series(sample_tables)
    report = forecasts.forecast_chain(
        inputs.read_chain_series(spark, sample_tables), warehouse
    ).report
    scores = by_hand.trend_line(series).errors(
        by_hand.split(by_hand.trend_examples(series))[1]
    )
    assert (report.n_days, report.first_date, report.last_date) == (
        len(series),
        series[0][0],
        series[-1][0],
    )
    assert (report.r2, report.mae, report.mape) == pytest.approx(
        (scores["r2"], scores["mae"], scores["mape"])
    )
    assert warehouse.read(tables.TREND_REPORT).collect() == [report]


def test_load_writes_row_counts(spark, warehouse):
    raw_df = make_df(
        spark,
        tables.RAW_SALES,
        [sale(1), sale(2, invoice_id="A-1"), sale(3, invoice_date="never")],
    )
    load.load_normalized(validate_feed(raw_df), warehouse)
    assert_rows_equal(warehouse.read(tables.LOAD_REPORT), [(3, 2, 1)])


def test_holdout_metrics_are_saved_for_fitted_models(spark, warehouse):
    series_df = make_series_df(
        spark, shop=[10 * (day % 7) + day for day in range(40)]
    ).selectExpr("1 branch_id", "*")
    forest = forecasts.train_forest(build_lag_dataset(series_df))
    forecasts.save_forest_scores(forest, warehouse)
    forecasts.fit_branch_seasonal_models(series_df, warehouse)
    assert_rows_equal(warehouse.read(tables.FOREST_SCORES), [(forest.r2, forest.mae)])
    assert_rows_equal(warehouse.read(tables.SEASONAL_SCORES), [(1, 1.0, 0.0)])


def test_model_study_report_contains_forecast_total_and_comparison(spark, any_tables):
    series = by_hand.chain_revenue_series(any_tables)
    expected = []
    if len(series) >= 24:
        forecast = by_hand.recursive_week_forecast(
            series, by_hand.fit(by_hand.split(by_hand.lag_examples(series))[0])
        )
        total = float(sum(value for _, value in forecast))
        expected = [
            ("forecast", str(day), f"{day:%A}", round(float(value), 2), None, None)
            for day, value in forecast
        ]
        expected.append(
            ("total", "week", None, round(total, 2), f"${total:,.0f}", None)
        )
    for row in models.model_study_run(spark, any_tables).collect():
        expected.append(
            ("comparison", row.model, None, None, f"${row.mae:,.0f}", round(row.r2, 3))
        )
    assert_rows_equal(models.model_study_report(spark, any_tables), expected)


def test_studies_write_large_amounts_without_scientific_notation(spark, extracts):
    series_df = make_series_df(
        spark, shop=[f"{123_456_789 + 1000 * day}.10" for day in range(40)]
    ).drop("shop")
    studies.trend_study(series_df, extracts)
    studies.model_study(series_df, extracts)
    assert not any(
        re.search(r"\dE\d", path.read_text())
        for path in Path(extracts.root).glob("*/*.csv")
    )
    assert (
        extracts.read("model_study_forecast").first().predicted_revenue
        == "123496789.10"
    )
    assert extracts.read("model_study_total").collect() == [
        ("864498523.70", "$864,498,524")
    ]
    assert ("linear_regression", "$0", "1.000") in extracts.read(
        "model_study_formatted"
    ).collect()


def test_mart_report_does_not_rescan_invoices_after_aggregation(spark, odd_tables):
    report = analytics.MartReport.of(inputs.mart(spark, odd_tables))
    assert not any(
        odd_tables in path
        for df in (report.sections(), report.headlines())
        for path in df.inputFiles()
    )


def test_trend_study_exports_results(spark, sample_tables, extracts):
    metrics = studies.trend_study(
        inputs.read_chain_series(spark, sample_tables), extracts
    ).first()
    row_counts = {
        name.removeprefix("trend_study_"): extracts.read(name).count()
        for name in list_extracts_checking_bom(extracts)
    }
    assert row_counts == {"scores": 2, "stability": 1, "forecast": 7, "summary": 6}
    stability_df = extracts.read(
        "trend_study_stability", "n_folds long, cv_error double, stability double"
    )
    assert_rows_equal(
        stability_df, [by_hand.stability(by_hand.chain_revenue_series(sample_tables))]
    )
    summary = dict(extracts.read("trend_study_summary").collect())
    assert (summary["MAPE (test)"], summary["MAE (test)"]) == (
        f"{metrics.test_mape:.1f}%",
        f"${metrics.test_mae:,.0f}",
    )


def test_model_study_exports_results(spark, sample_tables, extracts):
    best_row = (
        studies.model_study(inputs.read_chain_series(spark, sample_tables), extracts)
        .scores.filter("is_best")
        .first()
    )
    suffixes = (
        "comparison",
        "formatted",
        "best",
        "slopes",
        "forecast",
        "total",
        "importance",
    )
    assert list_extracts_checking_bom(extracts) == {
        f"model_study_{suffix}" for suffix in suffixes
    }
    assert extracts.read("model_study_best").first().model == best_row.model

    series = by_hand.chain_revenue_series(sample_tables)
    model = by_hand.fit(by_hand.split(by_hand.lag_examples(series))[0])
    slopes = [float(value) for value in extracts.read("model_study_slopes").first()[1:]]
    assert slopes == pytest.approx([float(slope) for slope in model.slopes])
    forecast_df = extracts.read(
        "model_study_forecast",
        "forecast_date date, weekday string, predicted_revenue double",
    )
    expected = [
        (day, f"{day:%A}", round(float(value), 2))
        for day, value in by_hand.recursive_week_forecast(series, model)
    ]
    assert_rows_equal(forecast_df, expected)


def test_load_and_report_writes_six_extracts(spark, odd_tables, warehouse, extracts):
    metrics = analytics.load_and_report(
        inputs.read_validated_feed(spark, odd_tables), warehouse, extracts
    ).first()
    row_counts = {
        name: extracts.read(name).count()
        for name in list_extracts_checking_bom(extracts)
    }
    assert row_counts == {
        "all_sales": int(metrics.total_transactions),
        "ramp_forecast": 7,
        "feature_importance": 3,
        "customer_segments": 9,
        "churn_risk": 3,
        "headline_figures": 5,
    }
    assert (
        tuple(row.value for row in extracts.read("headline_figures").collect())
        == metrics
    )
    assert re.fullmatch(r"-?\d+\.\d{3}", metrics.model_r2)
