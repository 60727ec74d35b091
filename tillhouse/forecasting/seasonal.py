"""Holt-Winters smoothing with an additive trend and additive weekly seasonality."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import product

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    expr,
    get,
    posexplode,
    size,
    sort_array,
    struct,
    when,
)

from tillhouse.forecasting.kernels import (
    grid_search_holt_winters,
    optimize_holt_winters,
)
from tillhouse.forecasting.regressions import SMOOTHED_WINDOW_ROWS
from tillhouse.forecasting.series import training_size

SEASON_ROWS = 7
# Candidate (alpha, beta, gamma) values: the smoothing parameters for level, trend and seasonality.
PARAMETER_GRID = tuple(
    product((0.05, 0.2, 0.5, 0.8), (0.0, 0.05, 0.2), (0.0, 0.05, 0.2))
)
# Grid resolution: optimised parameters are multiples of 1 / PARAMETER_STEPS.
PARAMETER_STEPS = 50


def holt_winters(
    series: DataFrame,
    keys: Sequence[str] = (),
    period: int = SEASON_ROWS,
    candidates: Sequence[tuple[float, float, float]] = PARAMETER_GRID,
) -> DataFrame:
    """Return each series' test rows with the selected parameters and the ``predicted`` revenue.

    Uses the same number of training rows as the smoothed trend model. Series with fewer than two seasons
    of training rows are dropped.
    """
    histories = _collect_histories(series, keys, period)
    fitted = histories.withColumn(
        "state", grid_search_holt_winters(col("training"), list(candidates), period)
    )
    test_days = F.slice("days", col("n_train") + 1, size("days"))
    exploded = fitted.select(
        *keys, "n_train", "state", posexplode(test_days).alias("skipped", "day")
    )

    alpha, beta, gamma, level, trend = (col("state")[index] for index in range(5))
    season = get("state", 5 + (col("n_train") + col("skipped")) % period)
    return exploded.select(
        *keys,
        "day.*",
        alpha.alias("alpha"),
        beta.alias("beta"),
        gamma.alias("gamma"),
        (level + (col("skipped") + 1) * trend + season).alias("predicted"),
    )


def optimised_holt_winters(
    series: DataFrame,
    keys: Sequence[str] = (),
    period: int = SEASON_ROWS,
    steps: int = PARAMETER_STEPS,
) -> DataFrame:
    """Return all rows of each series with enough history, with the prior state and its ``predicted`` revenue.

    The parameters and the initial state jointly minimise the squared error on each series' training rows.
    """
    # Fitting is CPU-heavy relative to the data size, so set an explicit partition count to prevent AQE coalescing.
    repartitioned = series.repartition(
        int(series.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys
    )
    state_path = optimize_holt_winters(col("training"), size("days"), period, steps)
    fitted = _collect_histories(repartitioned, keys, period).withColumn(
        "path", state_path
    )
    exploded = fitted.select(
        *keys, "n_train", "path", posexplode("days").alias("row", "day")
    )
    param_cols = (
        col("path")[index].alias(name)
        for index, name in enumerate(("alpha", "beta", "gamma"))
    )
    components = enumerate(("level", "trend", "season"), 3)
    state_cols = (
        get("path", 3 * col("row") + index).alias(name) for index, name in components
    )
    split = when(col("row") < col("n_train"), "train").otherwise("test").alias("split")
    return exploded.select(*keys, "day.*", split, *param_cols, *state_cols).withColumn(
        "predicted", expr("level + trend + season")
    )


def _collect_histories(
    series: DataFrame, keys: Sequence[str], period: int
) -> DataFrame:
    """Collect ``days``, ``n_train`` and ``training`` revenues for each series with at least two training seasons."""
    histories = series.groupBy(*keys).agg(
        sort_array(collect_list(struct("full_date", "revenue"))).alias("days"),
        training_size(count("*") - (SMOOTHED_WINDOW_ROWS - 1)).alias("n_train"),
    )
    train_values = F.slice("days.revenue", 1, "n_train").cast("array<double>")
    return histories.filter(col("n_train") >= 2 * period).withColumn(
        "training", train_values
    )
