"""Studies that evaluate forecast reliability on the chain-wide revenue series."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, min_by, struct

from tillhouse.concurrency import run_concurrently
from tillhouse.forecasting import trend
from tillhouse.forecasting.comparison import compare_models
from tillhouse.forecasting.regressions import (
    lag_slopes,
    predict_recursively,
    recursive_forecast,
)
from tillhouse.forecasting.scores import error_stability
from tillhouse.functions import text
from tillhouse.operators.frames import alias_columns, union_by_name
from tillhouse.plans.exports import FORECAST_AMOUNTS
from tillhouse.sources.extracts import ExtractStore, round_amounts
from tillhouse.workspace import stage

_AMOUNT_COLUMNS = (*FORECAST_AMOUNTS, "week_total")


def trend_study(series: DataFrame, extracts: ExtractStore) -> DataFrame:
    """Fit, score and validate the adaptive trend model, then export its scores, stability, forecast and summary.

    Returns the six summary metrics as one row, or an empty DataFrame if the series is too short to validate.
    """
    training_df = stage(trend.build_training_rows(series))
    model, stability = run_concurrently(
        extracts.spark,
        lambda: stage(trend.TREND_MODEL.fit(training_df)),
        lambda: stage(error_stability(trend.walk_forward_errors(training_df))),
    )
    metrics = stage(trend.compute_summary_metrics(model, stability))
    results = {
        "trend_study_scores": trend.scores(model),
        "trend_study_stability": stability,
        "trend_study_forecast": trend.forecast(model),
        "trend_study_summary": trend.format_summary(metrics),
    }
    _export_results(results, extracts)
    return metrics


@dataclass(frozen=True)
class ModelStudy:
    """Model ``scores`` (``is_best`` flags the lowest MAE) and the recursive forecast's daily predictions (``days``)."""

    scores: DataFrame
    days: DataFrame

    def formatted_scores(self) -> DataFrame:
        """Format each model's MAE as whole dollars and its R-squared to three decimal places."""
        metrics = {
            "mae": text.dollars(col("mae"), 0),
            "r2": text.format_fixed_point(col("r2"), 3),
        }
        return self.scores.select("model", *alias_columns(metrics))

    def total(self) -> DataFrame:
        """Sum the unrounded predictions into ``week_total`` and ``dollars``; return no rows if there is no forecast."""
        total_df = self.days.agg(F.sum("predicted").alias("sum")).dropna()
        return total_df.select(
            F.round("sum", 2).alias("week_total"),
            text.dollars(col("sum"), 0).alias("dollars"),
        )

    def report(self) -> DataFrame:
        """Union the forecast, its total and the formatted model comparison, labeled by ``section``."""
        sections = {
            "forecast": self.days.selectExpr(
                "string(forecast_date) AS item", "weekday", "round(predicted, 2) amount"
            ),
            "total": self.total().selectExpr(
                "'week' AS item", "week_total AS amount", "dollars"
            ),
            "comparison": self.formatted_scores().selectExpr(
                "model AS item", "mae AS dollars", "double(r2) AS r2"
            ),
        }
        report_df = union_by_name(
            df.withColumn("section", lit(section)) for section, df in sections.items()
        )
        return report_df.select("section", "item", "weekday", "amount", "dollars", "r2")


def model_study(series: DataFrame, extracts: ExtractStore) -> ModelStudy:
    """Compare the five models and forecast one week with the lag regression, regardless of which scores best.

    Exports the raw and formatted comparison, the best model, the lag regression coefficients, the forecast
    and its total, and the random forest feature importances.
    """
    comparison = compare_models(series)
    scores, lag_model = run_concurrently(
        extracts.spark,
        lambda: stage(comparison.scores),
        lambda: stage(comparison.lag_models.drop("history")),
    )
    best_model = scores.agg(min_by("model", struct("mae", "model"))).scalar()
    study = ModelStudy(
        scores.withColumn("is_best", col("model") == best_model),
        predict_recursively(lag_model),
    )
    results = {
        "model_study_comparison": study.scores,
        "model_study_formatted": study.formatted_scores(),
        "model_study_best": replace(comparison, scores=scores).best(),
        "model_study_slopes": lag_model.select(
            "intercept", *alias_columns(lag_slopes())
        ),
        "model_study_forecast": recursive_forecast(lag_model),
        "model_study_total": study.total(),
        "model_study_importance": comparison.forest.importances(extracts.spark),
    }
    _export_results(results, extracts)
    return study


def _export_results(results: Mapping[str, DataFrame], extracts: ExtractStore) -> None:
    extracts.write_all(
        {name: round_amounts(df, *_AMOUNT_COLUMNS) for name, df in results.items()},
        byte_order_mark=True,
    )
