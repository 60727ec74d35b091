"""Streaming monitors for data quality, churn risk and forecasts. Data may be out of order or arbitrarily late."""

from __future__ import annotations

from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_list, inline, struct, window

from tillhouse.forecasting.baselines import ramp_bases, summarize_ramp
from tillhouse.forecasting.series import RECENT_ROWS, daily_series, latest_rows
from tillhouse.forecasting.stored import compare_to_forecast, get_latest_forecasts
from tillhouse.functions import money
from tillhouse.operators import quality
from tillhouse.operators.customers import sliding_churn_risk
from tillhouse.operators.screening import nullify_empty_strings
from tillhouse.streaming.batch_tables import UpsertTable
from tillhouse.streaming.job import StreamJob, get_distinct_dates, held
from tillhouse.tables import MONEY_TYPE, MONEY_SUM_TYPE, Table
from tillhouse.workspace import stage


class Monitor(StreamJob):
    """A streaming job that upserts its prepared rows into a single table."""

    layout: ClassVar[Table]
    keys: ClassVar[tuple[str, ...]]

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self.table = UpsertTable(spark, folder, self.layout, self.keys)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        self.table.write(batch, batch_id)

    def result(self) -> DataFrame:
        return self.table.read()


class QualityMonitor(Monitor):
    """Run row-level quality checks on the raw feed per UTC arrival hour. Failed checks do not stop the stream."""

    layout = Table(
        "hourly_quality",
        {
            "hour_start": "timestamp",
            "rows_checked": "bigint",
            **{check.name: "bigint" for check in quality.ROW_CHECKS},
            "severity": "string",
            "status": "string",
        },
    )
    keys = ("hour_start",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        hourly = (
            nullify_empty_strings(stream)
            .groupBy(window("arrived_at", "1 hour"))
            .agg(*quality.build_row_error_counts())
        )
        return hourly.withColumns(
            {
                "hour_start": col("window.start"),
                **quality.build_status_columns(quality.ROW_CHECKS),
            }
        )


class ChurnMonitor(Monitor):
    """Track churn risk per branch and customer type over sliding four-week windows of invoices."""

    layout = Table(
        "sliding_churn_risk",
        {
            "branch_id": "bigint",
            "customer_type_id": "bigint",
            "window_start": "date",
            "total_orders": "bigint",
            "avg_rating": "double",
            "risk_level": "string",
            "risk_score": "int",
        },
    )
    keys = ("branch_id", "customer_type_id", "window_start")

    def prepare(self, stream: DataFrame) -> DataFrame:
        return sliding_churn_risk(stream)


class ForecastAlerts(Monitor):
    """Alert when a branch's running daily revenue is outside the bounds of its latest stored forecast.

    Days within bounds are also stored, with a null ``direction``, so an update can clear an earlier alert.
    """

    layout = Table(
        "forecast_alerts",
        {
            "branch_id": "bigint",
            "full_date": "date",
            "revenue": MONEY_SUM_TYPE,
            "lower_bound": MONEY_TYPE,
            "upper_bound": MONEY_TYPE,
            "direction": "string",
        },
    )
    keys = ("branch_id", "full_date")

    def __init__(
        self, spark: SparkSession, folder: str, stored_forecasts: DataFrame
    ) -> None:
        super().__init__(spark, folder)
        self.forecasts = get_latest_forecasts(stored_forecasts)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return daily_series(stream, ["branch_id"])

    def store(self, batch: DataFrame, batch_id: int) -> None:
        with held(batch):
            forecasts = self.forecasts.filter(
                col("forecast_date").isin(get_distinct_dates(batch))
            )
            super().store(compare_to_forecast(batch, forecasts), batch_id)

    def result(self) -> DataFrame:
        return super().result().filter(col("direction").isNotNull())


class RampMonitor(Monitor):
    """Track each branch's recent mean revenue and its ramp forecast total for the next week.

    Each branch's row also stores its latest eight days: seven for the mean, plus one that is either the branch's
    first day (always excluded) or already outside the window. An evicted day can never re-enter the window,
    so the job needs no other state.
    """

    layout = Table(
        "ramp_outlook",
        {
            "branch_id": "bigint",
            "last_date": "date",
            "last7_mean": "double",
            "week_total": "double",
            "days": f"array<struct<full_date: date, revenue: {MONEY_SUM_TYPE}>>",
        },
    )
    keys = ("branch_id",)

    def store(self, batch: DataFrame, batch_id: int) -> None:
        batch_totals = stage(daily_series(batch, self.keys))
        stored = self.table.before(batch_id).join(
            batch_totals, "branch_id", "left_semi"
        )
        combined = batch_totals.unionByName(
            stored.select("branch_id", inline("days"))
        ).repartition("branch_id")
        series = combined.groupBy("branch_id", "full_date").agg(
            money.total("revenue").alias("revenue")
        )
        days = collect_list(struct("full_date", "revenue")).alias("days")
        baselines = ramp_bases(
            latest_rows(series, self.keys, RECENT_ROWS + 1), self.keys, days
        )
        super().store(summarize_ramp(baselines), batch_id)

    def result(self) -> DataFrame:
        return super().result().filter(col("last7_mean").isNotNull()).drop("days")
