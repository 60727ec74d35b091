"""Queries on daily revenue time series: features, and baseline forecasts that need no model fitting."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tillhouse.forecasting import baselines, series, stored, trend
from tillhouse.plans.forecasts import publish_forecasts, init_current_forecasts
from tillhouse.plans.incremental import classify_upsert_outcome
from tillhouse.queries import inputs
from tillhouse.queries.inputs import BY_BRANCH, BY_PRODUCT_LINE
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import STORED_FORECASTS


def series_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Return each branch's date range, mean revenue, last observation, volatility and smoothing window size."""
    return series.profile_series(inputs.series(spark, folder), BY_BRANCH)


def lag_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lag model features per branch and day, with a chronological train/test split."""
    return series.chronological_split(
        series.lag_features(inputs.series(spark, folder), BY_BRANCH), BY_BRANCH
    )


def centered_mean(spark: SparkSession, folder: str) -> DataFrame:
    """Return each product line's daily revenue with its centered seven-row moving average."""
    return series.centered_mean(
        inputs.series(spark, folder, BY_PRODUCT_LINE), BY_PRODUCT_LINE
    )


def adaptive_smooth(spark: SparkSession, folder: str) -> DataFrame:
    """Smooth each branch's daily revenue over a window of 3, 7 or 14 rows, depending on its volatility."""
    return series.adaptive_smooth(inputs.series(spark, folder), BY_BRANCH)


def trend_training_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return the adaptive trend's training data per branch, with sample weights and a train/test split."""
    return trend.build_training_rows(inputs.series(spark, folder), BY_BRANCH)


def random_split(spark: SparkSession, folder: str) -> DataFrame:
    """Apply a seeded random 80/20 train/test split to each branch's days."""
    return series.random_split(inputs.series(spark, folder), BY_BRANCH)


def naive_baseline(spark: SparkSession, folder: str) -> DataFrame:
    """Evaluate the mean of each branch's last seven days as a constant prediction over its full history."""
    return baselines.naive_scores(inputs.series(spark, folder), BY_BRANCH)


def ramp_forecast(spark: SparkSession, folder: str) -> DataFrame:
    """Forecast each branch's next seven days by scaling its recent mean with a rising ramp, including bounds."""
    return baselines.ramp_forecast(inputs.series(spark, folder), BY_BRANCH)


def ramp_backtest(spark: SparkSession, folder: str) -> DataFrame:
    """Compare ramp and flat-mean forecast errors per branch and horizon in a rolling-origin backtest."""
    return baselines.ramp_backtest(inputs.series(spark, folder), BY_BRANCH)


def stored_forecast_accuracy(spark: SparkSession, folder: str) -> DataFrame:
    """Return error metrics and interval coverage for each branch's latest stored forecasts."""
    latest_df = stored.get_latest_forecasts(
        inputs.table(spark, folder, STORED_FORECASTS)
    )
    return stored.compute_forecast_accuracy(inputs.series(spark, folder), latest_df)


def forecast_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert each branch's ramp forecast into a copy of the current forecasts, leaving other dates unchanged."""
    warehouse, run_id = Warehouse.fresh(spark), "ramp"
    init_current_forecasts(inputs.table(spark, folder, STORED_FORECASTS), warehouse)
    published_df = publish_forecasts(ramp_forecast(spark, folder), warehouse, run_id)
    return published_df.withColumn(
        "outcome", classify_upsert_outcome("run_id", run_id)
    ).drop("run_id", "month_key")
