"""Adaptive trend model, used for the scheduled forecast.

Each series is smoothed according to its volatility. A recency-weighted ridge regression with a
quadratic trend and calendar features is then fitted to the latest smoothed days.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, greatest, lit, when

from tillhouse.forecasting.linear import Ridge
from tillhouse.forecasting.scores import ZERO_TOLERANCE, error_metrics
from tillhouse.forecasting.series import (
    FORECAST_BAND_RATIO,
    HORIZON,
    adaptive_smooth,
    chronological_split,
    forecast_total,
    explode_forecast_dates,
    latest_rows,
    length,
    series_row_index,
    smoothed_as_of_each_day,
    series_window,
)
from tillhouse.functions import text
from tillhouse.functions.dates import calendar_features
from tillhouse.operators.frames import (
    unpivot_metrics,
    fan_out,
    alias_columns,
    merge_by_key,
)

TREND_MODEL = Ridge(
    target="revenue_smoothed",
    features=("trend", "trend2", "day_of_week", "is_weekend", "month", "week_of_month"),
    penalty=1.0,
    weight="weight",
)
TRAINING_ROWS = 30
# The newest row has exp(RECENCY) times the weight of the oldest.
RECENCY = 0.5
# Rows of history required before walk-forward validation starts.
FIRST_FOLD = 7


def build_training_rows(
    series: DataFrame,
    keys: Sequence[str] = (),
    max_rows: int = TRAINING_ROWS,
    recency: float = RECENCY,
) -> DataFrame:
    """Return the latest smoothed days of each series with features, ``weight`` and ``split``.

    Weights sum to 1 across both splits, so the training split's weights sum to less than 1.
    """
    return _weighted_examples(
        latest_rows(adaptive_smooth(series, keys), keys, max_rows), keys, recency
    )


def _weighted_examples(
    recent_df: DataFrame, keys: Sequence[str], recency: float
) -> DataFrame:
    raw_weight = exp(
        recency * series_row_index(keys) / greatest(length(keys) - 1, lit(1))
    )
    indexed_df = chronological_split(recent_df, keys).withColumns(
        {"index": series_row_index(keys), "growth": raw_weight}
    )
    return indexed_df.select(
        *keys,
        "full_date",
        "revenue_smoothed",
        *alias_columns(_features(col("index"), "full_date")),
        (col("growth") / F.sum("growth").over(series_window(keys))).alias("weight"),
        "split",
    )


def fit(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit a model to each series with at least two smoothed days and return the models DataFrame."""
    return TREND_MODEL.fit(build_training_rows(series, keys), keys)


def forecast(
    models: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Forecast the days after each series' last *smoothed* day, which precedes its last day of sales.

    The prediction and the lower bound are floored at zero. The upper bound is not, so a falling
    trend shows as a negative upper bound.
    """
    floored = greatest("predicted", lit(0.0))
    return _predict_future_days(models, horizon).select(
        *keys,
        "forecast_date",
        "weekday",
        F.round(floored, 2).alias("predicted_revenue"),
        F.round(floored * float(1 - FORECAST_BAND_RATIO), 2).alias("lower_bound"),
        F.round(col("predicted") * float(1 + FORECAST_BAND_RATIO), 2).alias(
            "upper_bound"
        ),
    )


def backtest_trend(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Run the forecast as of each day of each series and score it against subsequent actual revenue.

    Returns ``n_days``, ``mae`` and ``bias`` (positive for over-forecasts) per ``run_date``. Runs with no later sales
    in their forecast week are omitted. Each run is a separate series within its partition, which avoids a shuffle.
    """
    run_keys = [*keys, "run_date"]
    training_df = _weighted_examples(
        smoothed_as_of_each_day(series, keys, TRAINING_ROWS), run_keys, RECENCY
    )
    future_df = _predict_future_days(
        TREND_MODEL.fit(training_df, run_keys), HORIZON
    ).filter("forecast_date > run_date")
    predictions_df = future_df.select(
        *run_keys, "forecast_date", greatest("predicted", lit(0.0)).alias("predicted")
    )
    joined_df = predictions_df.join(
        series.withColumnRenamed("full_date", "forecast_date"), [*keys, "forecast_date"]
    )
    error = col("predicted") - col("revenue")
    return joined_df.groupBy(*run_keys).agg(
        *alias_columns(
            {"n_days": count("*"), "mae": avg(F.abs(error)), "bias": avg(error)}
        )
    )


def scores(models: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute each model's error metrics on its training and test splits."""
    return error_metrics(TREND_MODEL.scored(models), [*keys, "split"])


def coefficients(models: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return one row per model and feature, with the coefficient's share of the sum of absolute coefficients."""
    slopes = {
        name: col("slopes")[index] for index, name in enumerate(TREND_MODEL.features)
    }
    coefficients_df = models.select(
        *keys,
        fan_out(
            {"feature": name, "coefficient": slope} for name, slope in slopes.items()
        ),
        "intercept",
        sum(F.abs(slope) for slope in slopes.values()).alias("total"),
    )
    importance = when(
        col("total") >= ZERO_TOLERANCE, 100 * F.abs("coefficient") / col("total")
    )
    return coefficients_df.withColumn("importance_pct", importance).drop("total")


def walk_forward_errors(
    training_df: DataFrame, keys: Sequence[str] = (), first_fold: int = FIRST_FOLD
) -> DataFrame:
    """Score each row of :func:`build_training_rows` from ``first_fold`` on, fitting only on earlier rows."""
    return TREND_MODEL.walk_forward(training_df, keys, first_fold).select(
        *keys,
        col("trend").alias("fold"),
        "full_date",
        col("revenue_smoothed").alias("actual"),
        "predicted",
        F.abs(col("revenue_smoothed") - col("predicted")).alias("abs_error"),
    )


def compute_summary_metrics(
    models: DataFrame, stability: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute six summary metrics per model, excluding series too short to validate."""

    def metric_for_split(split: str, metric: str) -> Column:
        return when(col("split") == split, col(metric)).alias(f"{split}_{metric}")

    scores_df = scores(models, keys).select(
        *keys,
        metric_for_split("train", "r2"),
        metric_for_split("test", "r2"),
        metric_for_split("test", "mae"),
        metric_for_split("test", "mape"),
    )
    summary_df = merge_by_key(
        [scores_df, stability, forecast_total(forecast(models, keys), keys)], keys
    )
    return summary_df.filter(col("n_folds") > 0).select(
        *scores_df.columns, "cv_error", "week_total"
    )


def format_summary(summary_df: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Format the output of :func:`compute_summary_metrics` as ``(metric, value)`` rows of strings."""
    metrics = {
        "R² (training)": text.format_fixed_point(col("train_r2"), 3),
        "R² (test)": text.format_fixed_point(col("test_r2"), 3),
        "MAE (test)": text.dollars(col("test_mae"), 0),
        "MAPE (test)": text.percent(col("test_mape")),
        "Validation error": text.dollars(col("cv_error"), 0),
        "Forecast for the week": text.dollars(col("week_total"), 0),
    }
    return unpivot_metrics(summary_df, metrics, keys)


def _predict_future_days(models: DataFrame, horizon: int) -> DataFrame:
    features = _features(col("n_rows") - 1 + col("horizon"), "forecast_date")
    return explode_forecast_dates(models, horizon).withColumn(
        "predicted", TREND_MODEL.predict(**features)
    )


def _features(index: Column, date_col: str) -> dict[str, Column]:
    return {"trend": index, "trend2": index * index, **calendar_features(date_col)}
