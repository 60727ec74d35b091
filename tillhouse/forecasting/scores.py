"""Forecast error metrics for DataFrames with ``actual`` and ``predicted`` columns."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count, expr, stddev_pop, try_divide, when

# Below this tolerance, a denominator derived from a model fit is rounding noise and is treated as zero.
ZERO_TOLERANCE = 1e-6


def error_metrics(
    scored: DataFrame, group_cols: Sequence[str] = (), *extra_aggs: Column
) -> DataFrame:
    """Compute ``n_rows``, ``mae``, ``rmse``, ``mape`` (in percent), ``r2`` and any ``extra_aggs`` per group.

    ``mape`` is null if any actual is zero. ``r2`` uses the group's own mean as its baseline, may be negative,
    and is null if all actuals are equal.
    """
    errors = scored.selectExpr(
        "*", "double(actual - predicted) AS error", "double(actual) AS observed"
    )
    return errors.groupBy(*group_cols).agg(
        expr("count(*) AS n_rows"),
        expr("avg(abs(error)) AS mae"),
        expr("sqrt(avg(error * error)) AS rmse"),
        expr(
            "if(every(observed != 0), 100 * avg(abs(try_divide(error, observed))), null) AS mape"
        ),
        expr(
            "if(min(observed) < max(observed), 1 - try_divide(avg(error * error), var_pop(observed)), null) AS r2"
        ),
        *extra_aggs,
    )


def held_out(scored: DataFrame) -> DataFrame:
    """Return the rows in the test split."""
    return scored.filter(col("split") == "test")


def relative_mae() -> Column:
    """Return ``mae`` as a percentage of ``mean_revenue``, or null if ``mean_revenue`` is zero."""
    return try_divide(100 * col("mae"), col("mean_revenue")).alias("relative_mae")


def error_stability(errors: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Compute ``n_folds``, ``cv_error`` (mean ``abs_error``) and ``stability`` (100 if all errors are equal)."""
    mean = avg("abs_error")
    stddev = stddev_pop("abs_error")
    return errors.groupBy(*keys).agg(
        count("*").alias("n_folds"),
        mean.alias("cv_error"),
        when(mean >= ZERO_TOLERANCE, 100 - 100 * try_divide(stddev, mean)).alias(
            "stability"
        ),
    )
