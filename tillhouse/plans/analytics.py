"""The analytics report on the mart: random forest, ramp forecast, customer segments, churn risk and KPIs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, lit

from tillhouse.concurrency import run_concurrently
from tillhouse.forecasting.baselines import ramp_bases, ramp_forecast, summarize_ramp
from tillhouse.forecasting.series import forecast_total, lag_features, random_split
from tillhouse.functions import text
from tillhouse.operators.customers import (
    CUSTOMER_KEYS,
    churn_risk_from_aggregates,
    segments_from_aggregates,
)
from tillhouse.operators.frames import (
    unpivot_metrics,
    fan_out,
    alias_columns,
    merge_by_key,
    union_by_name,
)
from tillhouse.operators.revenue import compute_kpis
from tillhouse.operators.tallies import roll_up_aggregates, aggregate_sales
from tillhouse.plans.exports import export_full_mart
from tillhouse.plans.forecasts import TrainedForest, train_forest
from tillhouse.plans.load import load_warehouse
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import MART
from tillhouse.workspace import stage

# Display label for each KPI in the extract.
KPI_LABELS = {
    "total_revenue": "Total Revenue",
    "total_transactions": "Total Transactions",
    "average_rating": "Average Rating",
    "model_r2": "ML Model R²",
    "forecast_next_week": "Forecast Next Week",
}


@dataclass(frozen=True)
class MartReport:
    """A mart with the aggregates, daily series and trained random forest shared by all report sections."""

    mart: DataFrame
    tallies: DataFrame
    series: DataFrame
    trained: TrainedForest

    @classmethod
    def of(cls, mart: DataFrame) -> MartReport:
        """Aggregate the mart in one pass and train the random forest, holding out a random 20% of the days."""
        aggregates = stage(
            aggregate_sales(
                mart.withColumnRenamed("invoice_date", "full_date"),
                ["full_date", *CUSTOMER_KEYS],
            )
        )
        daily_totals = roll_up_aggregates(
            aggregates.dropna(subset=["full_date"]), ["full_date"]
        )
        series = daily_totals.select(
            "full_date", coalesce("revenue", lit(0)).alias("revenue")
        )
        return cls(
            mart, aggregates, series, train_forest(random_split(lag_features(series)))
        )

    def segments(self) -> DataFrame:
        """Return the revenue, mean rating and segment for each known pair of customer type and gender."""
        return segments_from_aggregates(roll_up_aggregates(self.tallies, CUSTOMER_KEYS))

    def churn(self) -> DataFrame:
        """Return the churn risk for each known customer type."""
        return churn_risk_from_aggregates(
            roll_up_aggregates(self.tallies, ["customer_type"])
        )

    def headlines(self) -> DataFrame:
        """Return the five KPIs as one row of formatted strings. Undefined KPIs are null."""
        totals = merge_by_key(
            [
                compute_kpis(roll_up_aggregates(self.tallies)),
                forecast_total(ramp_forecast(self.series)),
            ]
        )
        kpi_cols = {
            "total_revenue": text.dollars(col("revenue")),
            "total_transactions": col("transactions").cast("string"),
            "average_rating": text.format_fixed_point(col("rating"), 2),
            "model_r2": text.format_fixed_point(_double_literal(self.trained.r2), 3),
            "forecast_next_week": text.dollars(col("week_total")),
        }
        return totals.select(*alias_columns(kpi_cols))

    def sections(self) -> DataFrame:
        """Return the report as one table. ``amount`` holds measures, ``learned`` model scores and feature importances."""
        spark = self.mart.sparkSession
        scores = {"r2": self.trained.r2, "mae": self.trained.mae}
        section_dfs = {
            "forecast": summarize_ramp(ramp_bases(self.series)).selectExpr(
                "'week' AS item", "week_total AS amount"
            ),
            "segment": self.segments().selectExpr(
                "customer_type AS item",
                "gender",
                "double(revenue) AS amount",
                "segment AS label",
            ),
            "churn": self.churn().selectExpr(
                "customer_type AS item", "avg_rating AS amount", "risk_level AS label"
            ),
            "importance": self.trained.forest.importances(spark).selectExpr(
                "feature AS item", "importance AS learned"
            ),
            "score": spark.range(1, numPartitions=1).select(
                fan_out(
                    {"item": name, "learned": _double_literal(value)}
                    for name, value in scores.items()
                )
            ),
        }
        report = union_by_name(
            df.withColumn("section", lit(section))
            for section, df in section_dfs.items()
        )
        return report.select("section", "item", "gender", "amount", "label", "learned")

    def export(self, extracts: ExtractStore) -> DataFrame:
        """Export the mart and the five report tables for spreadsheets, and return the KPIs."""

        def export_kpis() -> DataFrame:
            kpis = stage(self.headlines())
            extracts.write("headline_figures", unpivot_kpis(kpis), byte_order_mark=True)
            return kpis

        tables = {
            "ramp_forecast": ramp_forecast(self.series),
            "feature_importance": self.trained.forest.importances(extracts.spark),
            "customer_segments": self.segments(),
            "churn_risk": self.churn(),
        }
        kpis, _, _ = run_concurrently(
            extracts.spark,
            export_kpis,
            lambda: export_full_mart(self.mart, extracts),
            lambda: extracts.write_all(tables, byte_order_mark=True),
        )
        return kpis


def unpivot_kpis(kpis: DataFrame) -> DataFrame:
    """Unpivot the single KPI row into five ``(metric, value)`` rows."""
    return unpivot_metrics(
        kpis, {label: col(name) for name, label in KPI_LABELS.items()}
    )


def load_and_report(
    validated: DataFrame, warehouse: Warehouse, extracts: ExtractStore
) -> DataFrame:
    """Run a full load from a delivery, export the mart report, and return the KPIs."""
    load_warehouse(validated, warehouse)
    return MartReport.of(warehouse.read(MART)).export(extracts)


def _double_literal(value: float | None) -> Column:
    return lit(value).cast("double")
