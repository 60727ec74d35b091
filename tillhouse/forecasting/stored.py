"""Compare planners' stored forecasts with actual sales."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from tillhouse.forecasting.scores import error_metrics
from tillhouse.operators.dedup import keep_latest_per_key

FORECAST_KEYS = ("branch_id", "forecast_date")


def get_latest_forecasts(forecasts: DataFrame) -> DataFrame:
    """Return the latest stored forecast for each branch and date, even if its values are null."""
    return keep_latest_per_key(
        forecasts.dropna(subset=FORECAST_KEYS), FORECAST_KEYS, "forecast_id"
    ).drop("forecast_id")


def compare_to_forecast(series: DataFrame, latest_forecasts: DataFrame) -> DataFrame:
    """Inner join daily branch revenue to forecasts and add ``direction``: below or above the band, otherwise null."""
    joined = series.join(
        latest_forecasts.withColumnRenamed("forecast_date", "full_date"),
        ["branch_id", "full_date"],
    )
    revenue = col("revenue")
    direction = when(revenue < col("lower_bound"), "below").when(
        revenue > col("upper_bound"), "above"
    )
    return joined.withColumn("direction", direction)


def compute_forecast_accuracy(
    series: DataFrame, latest_forecasts: DataFrame
) -> DataFrame:
    """Compute each branch's error metrics and the number of days with revenue inside the forecast band."""
    comparison = compare_to_forecast(series, latest_forecasts).dropna(
        subset=["predicted_revenue"]
    )
    scored = comparison.withColumnsRenamed(
        {"revenue": "actual", "predicted_revenue": "predicted"}
    )
    days_in_band = count_if(
        col("actual").between(col("lower_bound"), col("upper_bound"))
    )
    return error_metrics(
        scored, ["branch_id"], days_in_band.alias("days_in_band")
    ).withColumnRenamed("n_rows", "n_days")
