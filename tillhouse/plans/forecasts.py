"""Jobs that fit a model and store it or its forecast."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import lit

from tillhouse.forecasting import trend
from tillhouse.forecasting.forest import Forest
from tillhouse.forecasting.regressions import LAG_MODEL
from tillhouse.forecasting.scores import error_metrics, held_out
from tillhouse.forecasting.seasonal import optimised_holt_winters
from tillhouse.forecasting.series import profile_series
from tillhouse.forecasting.stored import FORECAST_KEYS, get_latest_forecasts
from tillhouse.functions.dates import month_key
from tillhouse.operators.frames import merge_by_key
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    CURRENT_FORECASTS,
    FOREST_SCORES,
    POOLED_LAG_MODEL,
    SEASONAL_SCORES,
    TREND_FORECAST,
    TREND_REPORT,
)
from tillhouse.workspace import stage, staging_scope

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ChainForecast:
    """The stored ``forecast``, and a ``report`` with the series profile and the holdout metrics."""

    forecast: DataFrame
    report: Row


@dataclass(frozen=True)
class TrainedForest:
    """A random forest, its staged training and holdout ``rows`` of lag features, and its holdout metrics."""

    forest: Forest
    rows: DataFrame
    r2: float | None
    mae: float | None


def forecast_chain(series: DataFrame, warehouse: Warehouse) -> ChainForecast:
    """Fit the adaptive trend to the chain-wide series and overwrite the stored seven-day forecast and its report."""
    with staging_scope(warehouse.spark):
        series = stage(series)
        model = stage(trend.fit(series))
        metrics = merge_by_key(
            [
                profile_series(series),
                held_out(trend.scores(model)).select("r2", "mae", "mape"),
            ]
        )
        forecast, report_df = warehouse.replace_all(
            {TREND_FORECAST: trend.forecast(model), TREND_REPORT: metrics}
        )
    report = report_df.first()
    log.info(
        "Adaptive trend: %s",
        ", ".join(f"{name}={value}" for name, value in report.asDict().items()),
    )
    return ChainForecast(forecast, report)


def train_forest(lag_dataset: DataFrame, min_rows_per_leaf: int = 1) -> TrainedForest:
    """Train a random forest on a pre-split lag dataset and evaluate it on the holdout set."""
    lag_dataset = stage(lag_dataset)
    forest = Forest.train(lag_dataset, min_rows_per_leaf)
    r2, mae = (
        error_metrics(forest.scored(held_out(lag_dataset))).select("r2", "mae").first()
    )
    log.info("Forest on held-out days: r2=%s, mae=%s", r2, mae)
    return TrainedForest(forest, lag_dataset, r2, mae)


def save_forest_scores(model: TrainedForest, warehouse: Warehouse) -> DataFrame:
    """Overwrite the stored holdout metrics of the random forest, and return them."""
    return warehouse.replace(
        FOREST_SCORES, FOREST_SCORES.row(warehouse.spark, model.r2, model.mae)
    )


def fit_branch_seasonal_models(series: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit an optimised Holt-Winters model per branch, store the holdout metrics, and return the daily states."""
    keys = ["branch_id"]
    states = stage(optimised_holt_winters(series, keys))
    warehouse.replace(
        SEASONAL_SCORES,
        error_metrics(held_out(states).withColumnRenamed("revenue", "actual"), keys),
    )
    return states


def save_pooled_model(lag_dataset: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Fit one pooled lag model across all series, save it, and return the reloaded model."""
    return warehouse.replace(POOLED_LAG_MODEL, LAG_MODEL.fit_pooled(lag_dataset))


def init_current_forecasts(revisions: DataFrame, warehouse: Warehouse) -> None:
    """Initialize the current forecasts table from the planners' revision history."""
    metadata_cols = {
        "outcome": lit(None),
        "run_id": lit(None),
        "month_key": month_key("forecast_date"),
    }
    warehouse.replace(
        CURRENT_FORECASTS, get_latest_forecasts(revisions).withColumns(metadata_cols)
    )


def publish_forecasts(
    forecasts: DataFrame, warehouse: Warehouse, run_id: str
) -> DataFrame:
    """Upsert branch forecasts into the current forecasts table, leaving other rows unchanged, and return the table."""
    changes = forecasts.withColumns(
        {"run_id": lit(run_id), "month_key": month_key("forecast_date")}
    )
    # A rerun matches its own rows, and must not report the ones it inserted as updated.
    outcome = """CASE WHEN old.forecast_date IS NULL THEN 'inserted'
        WHEN old.run_id = new.run_id THEN old.outcome ELSE 'updated' END"""
    return warehouse.upsert(
        CURRENT_FORECASTS, changes, FORECAST_KEYS, {"outcome": outcome}
    )
