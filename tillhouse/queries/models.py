"""Queries that fit forecasting models for the whole chain, per branch or per product line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.forecasting import regressions, seasonal, trend
from tillhouse.forecasting.comparison import compare_models
from tillhouse.forecasting.forest import COMPARISON_MIN_LEAF_ROWS, Forest
from tillhouse.forecasting.scores import error_stability, held_out
from tillhouse.forecasting.series import forecast_total, lag_features, random_split
from tillhouse.plans import forecasts, studies
from tillhouse.plans.exports import export_trend_forecast
from tillhouse.queries import inputs
from tillhouse.queries.inputs import BY_BRANCH, BY_PRODUCT_LINE
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.workspace import stage


def adaptive_forecast_run(spark: SparkSession, folder: str) -> DataFrame:
    """Run the scheduled forecast: fit the chain-wide adaptive trend and export its seven-day forecast."""
    result = forecasts.forecast_chain(
        inputs.read_chain_series(spark, folder), Warehouse.fresh(spark)
    )
    return export_trend_forecast(result.forecast, ExtractStore.fresh(spark))


def trend_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Fit, evaluate and validate the chain-wide adaptive trend, and sum next week's forecast."""
    return studies.trend_study(
        inputs.read_chain_series(spark, folder), ExtractStore.fresh(spark)
    )


def model_study_run(spark: SparkSession, folder: str) -> DataFrame:
    """Compare the five forecasting models on the whole chain and flag the best one."""
    return studies.model_study(
        inputs.read_chain_series(spark, folder), ExtractStore.fresh(spark)
    ).scores.drop("target")


def model_study_report(spark: SparkSession, folder: str) -> DataFrame:
    """Return the chain-wide model study report: the formatted comparison, next week's forecast and its total."""
    return studies.model_study(
        inputs.read_chain_series(spark, folder), ExtractStore.fresh(spark)
    ).report()


def scheduled_forecast_replay(spark: SparkSession, folder: str) -> DataFrame:
    """Backtest each branch's scheduled forecast on every past day, using only the sales known at the time."""
    return trend.backtest_trend(inputs.series(spark, folder), BY_BRANCH)


def adaptive_trend_coefficients(spark: SparkSession, folder: str) -> DataFrame:
    """Return the coefficient and relative importance of each adaptive trend feature, per branch."""
    return trend.coefficients(
        trend.fit(inputs.series(spark, folder), BY_BRANCH), BY_BRANCH
    )


def adaptive_forecast_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's adaptive trend forecast for the seven days after its last smoothed day."""
    return trend.forecast(trend.fit(inputs.series(spark, folder), BY_BRANCH), BY_BRANCH)


def adaptive_trend_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Return the train and test error metrics of each branch's adaptive trend."""
    return trend.scores(trend.fit(inputs.series(spark, folder), BY_BRANCH), BY_BRANCH)


def weekly_forecast_by_branch_product(spark: SparkSession, folder: str) -> DataFrame:
    """Return next week's total adaptive trend forecast per branch and product line."""
    keys = BY_BRANCH + BY_PRODUCT_LINE
    return forecast_total(
        trend.forecast(trend.fit(inputs.series(spark, folder, keys), keys), keys), keys
    )


def walk_forward_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's one-step-ahead errors on smoothed revenue, refitting the trend on prior rows only."""
    return trend.walk_forward_errors(
        trend.build_training_rows(inputs.series(spark, folder), BY_BRANCH), BY_BRANCH
    )


def walk_forward_stability(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mean and stability of the trend model's walk-forward errors per product line."""
    training_df = trend.build_training_rows(
        inputs.series(spark, folder, BY_PRODUCT_LINE), BY_PRODUCT_LINE
    )
    return error_stability(
        trend.walk_forward_errors(training_df, BY_PRODUCT_LINE), BY_PRODUCT_LINE
    )


def trend_summary_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the trend study's six summary metrics per branch, formatted as text for the dashboard."""
    training_df = stage(
        trend.build_training_rows(inputs.series(spark, folder), BY_BRANCH)
    )
    stability_df = error_stability(
        trend.walk_forward_errors(training_df, BY_BRANCH), BY_BRANCH
    )
    metrics_df = trend.compute_summary_metrics(
        stage(trend.TREND_MODEL.fit(training_df, BY_BRANCH)), stability_df, BY_BRANCH
    )
    return trend.format_summary(metrics_df, BY_BRANCH)


def lag_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Regress each branch's revenue on weekday, month and lag-1 revenue, and evaluate on the test set."""
    return regressions.lag_regression(inputs.series(spark, folder), BY_BRANCH)


def pooled_lag_regression(spark: SparkSession, folder: str) -> DataFrame:
    """Fit one lag model across all branches, save it, and predict the test set with the saved model."""
    features_df = stage(_build_lag_rows(spark, folder))
    model = forecasts.save_pooled_model(features_df, Warehouse.fresh(spark))
    return regressions.predict_pooled(held_out(features_df), model).select(
        "branch_id", "full_date", "revenue", "predicted"
    )


def recursive_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast seven days with each branch's lag model, using each prediction as the next lag value."""
    return regressions.recursive_forecast(
        regressions.LAG_MODEL.fit(_build_lag_rows(spark, folder), BY_BRANCH), BY_BRANCH
    )


def smoothed_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return the linear trend of each branch's smoothed revenue and its test error."""
    return regressions.smoothed_trend(inputs.series(spark, folder), BY_BRANCH)


def holt_winters(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each branch's test period using Holt-Winters with an additive trend and weekly seasonality."""
    return seasonal.holt_winters(inputs.series(spark, folder), BY_BRANCH)


def holt_winters_optimised(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's daily level, trend, season and prediction, with optimized parameters and initial state."""
    return forecasts.fit_branch_seasonal_models(
        inputs.series(spark, folder), Warehouse.fresh(spark)
    )


def forest_shuffled(spark: SparkSession, folder: str) -> DataFrame:
    """Predict daily branch revenue with one random forest trained on a random 80% of each branch's days."""
    return _predict_with_forest(
        forecasts.train_forest(_build_random_split_lag_rows(spark, folder))
    )


def forest_chronological(spark: SparkSession, folder: str) -> DataFrame:
    """Predict daily branch revenue with one random forest trained on the first 80% of each branch's days."""
    return _predict_with_forest(
        forecasts.train_forest(_build_lag_rows(spark, folder), COMPARISON_MIN_LEAF_ROWS)
    )


def forest_importance(spark: SparkSession, folder: str) -> DataFrame:
    """Rank weekday, month and lag-1 revenue by random forest feature importance."""
    return Forest.train(stage(_build_random_split_lag_rows(spark, folder))).importances(
        spark
    )


def model_comparison_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return the test errors of the five forecasting models for each branch with at least 24 days of data."""
    return compare_models(inputs.series(spark, folder), BY_BRANCH).scores


def best_model_by_branch(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's lowest-error model and its error as a percentage of the branch's mean revenue."""
    return compare_models(inputs.series(spark, folder), BY_BRANCH).best()


def _build_lag_rows(spark: SparkSession, folder: str) -> DataFrame:
    return regressions.build_lag_dataset(inputs.series(spark, folder), BY_BRANCH)


def _build_random_split_lag_rows(spark: SparkSession, folder: str) -> DataFrame:
    return random_split(
        lag_features(inputs.series(spark, folder), BY_BRANCH), BY_BRANCH
    )


def _predict_with_forest(trained: forecasts.TrainedForest) -> DataFrame:
    forecasts.save_forest_scores(trained, Warehouse.fresh(trained.rows.sparkSession))
    return trained.forest.scored(trained.rows).select(
        "branch_id", "full_date", "revenue", "split", "predicted"
    )
