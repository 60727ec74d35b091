"""Compare the five forecasting models.

The scores are not directly comparable, as ``target`` and ``n_test`` show: the recent mean is evaluated on
the full history, and the smoothed trend on smoothed values, which are easier to predict.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from tillhouse.forecasting.baselines import naive_predictions
from tillhouse.forecasting.forest import COMPARISON_MIN_LEAF_ROWS, Forest
from tillhouse.forecasting.regressions import (
    LAG_MODEL,
    build_lag_dataset,
    smoothed_trend_predictions,
)
from tillhouse.forecasting.scores import error_metrics, held_out, relative_mae
from tillhouse.forecasting.seasonal import holt_winters
from tillhouse.forecasting.series import length
from tillhouse.functions import money
from tillhouse.operators.frames import merge_by_key, union_by_name
from tillhouse.workspace import stage

# Minimum series length that gives Holt-Winters two seasons of training data.
MIN_ROWS = 24


@dataclass(frozen=True)
class ModelComparison:
    """Evaluation ``scores`` per series and model, with the input series and fitted models."""

    keys: Sequence[str]
    series: DataFrame
    scores: DataFrame
    lag_models: DataFrame
    forest: Forest

    def best(self) -> DataFrame:
        """Return the lowest-MAE model per series, breaking ties by name, and its MAE relative to mean revenue."""
        best_models = self.scores.groupBy(*self.keys).agg(
            F.min(struct("mae", "model", "target", "n_test")).alias("winner")
        )
        mean_revenues = self.series.groupBy(*self.keys).agg(
            money.mean("revenue").alias("mean_revenue")
        )
        merged_df = merge_by_key([best_models, mean_revenues], self.keys).select(
            *self.keys, "winner.*", "mean_revenue"
        )
        matched_df = merged_df.filter(col("model").isNotNull())
        return matched_df.select(
            *self.keys,
            "model",
            "target",
            "n_test",
            "mae",
            "mean_revenue",
            relative_mae(),
        )


def compare_models(series: DataFrame, keys: Sequence[str] = ()) -> ModelComparison:
    """Fit and evaluate all five models on each series with at least ``MIN_ROWS`` rows. All series share one forest."""
    series = stage(
        series.withColumn("n_days", length(keys))
        .filter(col("n_days") >= MIN_ROWS)
        .drop("n_days")
    )
    lag_df = stage(build_lag_dataset(series, keys))
    lag_models = LAG_MODEL.fit(lag_df, keys)
    forest = Forest.train(lag_df, COMPARISON_MIN_LEAF_ROWS)
    predictions_by_model = {
        ("naive_mean", "raw"): naive_predictions(series, keys),
        ("linear_regression", "raw"): held_out(LAG_MODEL.scored(lag_models)),
        ("holt_winters", "raw"): holt_winters(series, keys).withColumnRenamed(
            "revenue", "actual"
        ),
        ("smoothed_trend", "smoothed"): smoothed_trend_predictions(series, keys),
        ("random_forest", "raw"): forest.scored(held_out(lag_df)),
    }
    scores = union_by_name(
        error_metrics(predictions, keys).select(
            *keys,
            lit(model).alias("model"),
            lit(target).alias("target"),
            col("n_rows").alias("n_test"),
            "mae",
            "r2",
        )
        for (model, target), predictions in predictions_by_model.items()
    )
    return ModelComparison(
        keys, series, scores.filter(col("n_test") > 0), lag_models, forest
    )
