"""Least-squares forecasting models based on lagged revenue and on the smoothed revenue trend."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    col,
    date_add,
    element_at,
    first,
    get,
    greatest,
    lit,
    sequence,
)

from tillhouse.forecasting.linear import LeastSquares
from tillhouse.forecasting.scores import error_metrics, held_out, relative_mae
from tillhouse.forecasting.series import (
    HORIZON,
    LAG_FEATURES,
    centered_mean,
    chronological_split,
    explode_forecast_dates,
    lag_features,
    length,
    series_row_index,
    series_window,
)
from tillhouse.functions.dates import calendar_features

LAG_MODEL = LeastSquares("revenue", LAG_FEATURES)
SMOOTHED_MODEL = LeastSquares("revenue_smoothed", ("trend", "day_of_week", "month"))
SMOOTHED_WINDOW_ROWS = 7


def build_lag_dataset(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Build the lag model's features and add a chronological train/test split."""
    return chronological_split(lag_features(series, keys), keys)


def lag_regression(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Fit a lag model per series and return its coefficients and test metrics, scored with the actual lags."""
    scored = held_out(
        LAG_MODEL.scored(LAG_MODEL.fit(build_lag_dataset(series, keys), keys))
    )
    model_cols = {
        "n_train": col("n_train"),
        "intercept": col("intercept"),
        **lag_slopes(),
    }
    metrics = error_metrics(
        scored, keys, *(first(value).alias(name) for name, value in model_cols.items())
    )
    return metrics.select(
        *keys,
        "n_train",
        col("n_rows").alias("n_test"),
        "intercept",
        *lag_slopes(),
        "mae",
        "r2",
    )


def lag_slopes() -> dict[str, Column]:
    """Return the lag model's slope columns, keyed by ``slope_<feature>``."""
    return {
        f"slope_{name}": col("slopes")[index]
        for index, name in enumerate(LAG_MODEL.features)
    }


def predict_pooled(df: DataFrame, model: DataFrame) -> DataFrame:
    """Add ``predicted`` to a lag dataset using a single-row pooled model. Returns no rows if ``model`` is empty."""
    model_row = model.first()
    if model_row is None:
        return df.filter(lit(False)).withColumn("predicted", lit(None).cast("double"))
    with_coefficients = df.withColumns(
        {"intercept": lit(model_row.intercept), "slopes": lit(model_row.slopes)}
    )
    return with_coefficients.select(*df.columns, LAG_MODEL.predict().alias("predicted"))


def recursive_forecast(
    models: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Return the daily forecasts from :func:`predict_recursively`, rounded to cents."""
    predictions = predict_recursively(models, keys, horizon)
    return predictions.select(
        *keys,
        "forecast_date",
        "weekday",
        F.round("predicted", 2).alias("predicted_revenue"),
    )


def predict_recursively(
    models: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Forecast recursively with fitted lag models. Each prediction is floored at zero and used as the next lag."""

    def append_prediction(acc: Column, step: Column) -> Column:
        features = calendar_features(date_add("last_date", step))
        predicted = LAG_MODEL.predict(**features, revenue_lag_1=element_at(acc, -1))
        return array_append(acc, greatest(predicted, lit(0.0)))

    steps = sequence(lit(1), lit(horizon))
    forecast_paths = models.withColumn(
        "path", aggregate(steps, array("last_value"), append_prediction)
    )
    predicted = get("path", "horizon").alias("predicted")
    return explode_forecast_dates(forecast_paths, horizon).select(
        *keys, "forecast_date", "weekday", predicted
    )


def smoothed_trend_predictions(
    series: DataFrame, keys: Sequence[str] = (), passthrough_cols: Sequence[str] = ()
) -> DataFrame:
    """Return the smoothed trend model's test predictions. Any ``passthrough_cols`` must be constant per series.

    Smoothing is applied before the split, so the first test days leak into the last training rows
    and the metrics are optimistic.
    """
    smoothed = centered_mean(series, keys, SMOOTHED_WINDOW_ROWS).dropna(
        subset=["revenue_smoothed"]
    )
    dataset = smoothed.withColumns(
        {"trend": series_row_index(keys), **calendar_features("full_date")}
    )
    return held_out(
        SMOOTHED_MODEL.scored(
            SMOOTHED_MODEL.fit(
                chronological_split(dataset, keys), [*keys, *passthrough_cols]
            )
        )
    )


def smoothed_trend(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return each series' smoothed trend slope and test metrics, including MAE relative to mean revenue."""
    mean_revenue = F.sum("revenue").over(series_window(keys)).cast("double") / length(
        keys
    )
    scored = smoothed_trend_predictions(
        series.withColumn("mean_revenue", mean_revenue), keys, ["mean_revenue"]
    )
    metrics = error_metrics(
        scored, [*keys, "mean_revenue"], first(col("slopes")[0]).alias("slope_trend")
    )
    return metrics.select(
        *keys, "slope_trend", col("n_rows").alias("n_test"), "mae", "r2", relative_mae()
    )
