"""Baseline forecasts that need no training: the recent mean and a linear ramp based on it."""

from __future__ import annotations

from collections.abc import Sequence
from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_list,
    count,
    datediff,
    greatest,
    inline,
    lit,
    struct,
    try_divide,
    when,
)

from tillhouse.forecasting.scores import error_metrics
from tillhouse.forecasting.series import (
    FORECAST_BAND_RATIO,
    HORIZON,
    RECENT_ROWS,
    explode_forecast_dates,
    ordered_series_window,
    length,
    series_row_index,
    series_window,
    with_recent_revenue,
)
from tillhouse.functions import money
from tillhouse.tables import MONEY_TYPE

# Multiplier applied to the recent mean on the first forecast day, and its daily increment.
RAMP_START = Decimal("0.90")
RAMP_STEP = Decimal("0.03")


def naive_predictions(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Add each row's revenue as ``actual`` and the mean of the last seven rows of its series as ``predicted``."""
    recent_sum, recent_count = (
        agg_fn("recent_revenue").over(series_window(keys)) for agg_fn in (F.sum, count)
    )
    return with_recent_revenue(series, keys).withColumns(
        {
            "actual": col("revenue").cast("double"),
            "predicted": recent_sum.cast("double") / recent_count,
        }
    )


def naive_scores(series: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Return the recent mean of each series and its error metrics over the full history."""
    scores = error_metrics(naive_predictions(series, keys), [*keys, "predicted"])
    # Cap R2 at zero: no constant outperforms the overall mean, so a positive value is rounding error.
    r2 = when(col("r2") > 0, 0.0).otherwise(col("r2"))
    return scores.select(
        *keys, "predicted", col("n_rows").alias("n_test"), "mae", r2.alias("r2")
    )


def ramp_bases(
    series: DataFrame, keys: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Aggregate each series to ``last_date``, ``base_sum`` over the latest ``base_rows`` rows, and ``extra_aggs``.

    As in the lag models, the base excludes the first row of a series, so a one-day series has no base rows.
    """
    is_base_row = series_row_index(keys) >= greatest(length(keys) - RECENT_ROWS, lit(1))
    return (
        series.withColumn("base", when(is_base_row, col("revenue")))
        .groupBy(*keys)
        .agg(
            F.max("full_date").alias("last_date"),
            money.total("base").alias("base_sum"),
            count("base").alias("base_rows"),
            *extra_aggs,
        )
    )


def ramp_forecast(
    series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Return daily ramp forecasts and their bounds, each rounded once to cents. Negative values are kept."""

    def scale_forecast(multiplier: Decimal) -> Column:
        numerator = col("base_sum") * (_ramp_factor() * lit(multiplier)).cast(
            "decimal(9,4)"
        )
        return money.rounded_quotient(numerator, col("base_rows"), 2).cast(MONEY_TYPE)

    return explode_forecast_dates(
        ramp_bases(series, keys).filter("base_rows > 0"), horizon
    ).select(
        *keys,
        "forecast_date",
        "weekday",
        scale_forecast(Decimal(1)).alias("predicted_revenue"),
        scale_forecast(1 - FORECAST_BAND_RATIO).alias("lower_bound"),
        scale_forecast(1 + FORECAST_BAND_RATIO).alias("upper_bound"),
    )


def summarize_ramp(bases: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Compute unrounded ``last7_mean`` and ``week_total`` from :func:`ramp_bases`; both are null without base rows."""
    mean = try_divide(col("base_sum").cast("double"), col("base_rows"))
    ramp_sum = float(sum(RAMP_START + RAMP_STEP * day for day in range(horizon)))
    return bases.withColumns({"last7_mean": mean, "week_total": mean * ramp_sum}).drop(
        "base_sum", "base_rows"
    )


def ramp_backtest(
    series: DataFrame, keys: Sequence[str] = (), horizon: int = HORIZON
) -> DataFrame:
    """Run a rolling-origin backtest and return the MAE of the ramp and of a flat mean for each horizon.

    Dates within the horizon are always among the next ``horizon`` rows, so no self-join is needed.
    """
    history = series.withColumn("position", series_row_index(keys)).filter(
        "position > 0"
    )
    trailing_window = ordered_series_window(keys).rowsBetween(1 - RECENT_ROWS, 0)
    outcome = struct(
        col("full_date").alias("day"), col("revenue").cast("double").alias("actual")
    )
    origins = history.select(
        *keys,
        "full_date",
        (
            F.sum("revenue").over(trailing_window).cast("double")
            / count("*").over(trailing_window)
        ).alias("base"),
        collect_list(outcome)
        .over(ordered_series_window(keys).rowsBetween(1, horizon))
        .alias("outcomes"),
    )
    backtest_df = origins.select("*", inline("outcomes")).withColumn(
        "horizon", datediff("day", "full_date")
    )
    return (
        backtest_df.filter(col("horizon") <= horizon)
        .groupBy(*keys, "horizon")
        .agg(
            count("*").alias("n_origins"),
            avg(F.abs(col("actual") - col("base") * _ramp_factor())).alias("ramp_mae"),
            avg(F.abs(col("actual") - col("base"))).alias("flat_mae"),
        )
    )


def _ramp_factor() -> Column:
    return lit(RAMP_START) + lit(RAMP_STEP) * (col("horizon") - 1)
