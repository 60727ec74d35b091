"""Run a warehouse, quality, forecasting or streaming job."""

from __future__ import annotations

import inspect
import logging
from argparse import ArgumentParser
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillhouse.forecasting.baselines import ramp_forecast
from tillhouse.forecasting.series import chain_series, daily_series
from tillhouse.operators.screening import get_valid_sales
from tillhouse.plans import (
    analytics,
    checks,
    exports,
    forecasts,
    incremental,
    load,
    refresh,
    studies,
)
from tillhouse.queries.catalog import discover_queries
from tillhouse.session import build_session
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.sales_files import read_sales
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming import loads, monitors
from tillhouse.streaming.job import read_table_stream, read_text_stream
from tillhouse.tables import (
    BRANCHES,
    CALENDAR,
    CURRENT_FORECASTS,
    INVOICES,
    MART,
    RAW_SALES,
    STORED_FORECASTS,
)
from tillhouse.workspace import working_scope

# Maps each stream name to its job class and Parquet source table; None means the source is text files.
STREAMS = {
    "csv-ingest": (loads.CsvIngest, None),
    "invoice-load": (loads.InvoiceLoad, RAW_SALES),
    "daily-revenue": (loads.DailyRevenueLoad, RAW_SALES),
    "quality": (monitors.QualityMonitor, RAW_SALES),
    "churn-risk": (monitors.ChurnMonitor, INVOICES),
    "ramp": (monitors.RampMonitor, INVOICES),
}

# Options are matched to a command's parameters by name; parameters without a default are required.
OPTIONS = {
    "sales": {"help": "file or folder of headered sales CSV files"},
    "multi_line": {"help": "quoted cells may hold line breaks", "action": "store_true"},
    "allow_empty": {
        "help": "let a delivery with nothing to load empty the warehouse",
        "action": "store_true",
    },
    "warehouse": {"help": "folder of the warehouse tables"},
    "extracts": {"help": "folder for the CSV extracts"},
    "run_id": {"help": "name of this run, such as its business day"},
    "delivery_id": {"help": "name of this delivery; one name is never applied twice"},
    "through": {"help": "last stage to run", "choices": refresh.STAGES},
    "query": {
        "help": "one of %(choices)s",
        "choices": list(discover_queries()),
        "metavar": "NAME",
    },
    "job": {"help": "which stream to run", "choices": list(STREAMS)},
    "landing": {"help": "folder in which the stream's files land"},
    "folder": {"help": "folder for the stream's tables and checkpoint"},
    "files_per_batch": {
        "help": "work off a backlog in batches of so many files",
        "type": int,
    },
    "every": {
        "help": "keep polling at this interval, such as '1 minute', instead of ending when caught up"
    },
}


def run_refresh(
    spark: SparkSession,
    sales: str,
    warehouse: str,
    extracts: str,
    multi_line: bool = False,
    allow_empty: bool = False,
    run_id: str | None = None,
    through: str = refresh.STAGES[-1],
) -> None:
    """Run the daily pipeline: load, check, forecast and export."""
    tables = Warehouse(spark, warehouse)
    extract_store = ExtractStore(spark, extracts)
    refresh.refresh(
        sales,
        tables,
        extract_store,
        multi_line=multi_line,
        allow_empty=allow_empty,
        run_id=run_id,
        through=through,
    )
    if through == refresh.STAGES[-1]:
        _show(refresh.summarize_refresh(tables, extract_store).orderBy("output_name"))


def run_load(
    spark: SparkSession, sales: str, warehouse: str, multi_line: bool = False
) -> None:
    """Fully reload the normalized store, the star schema and the mart."""
    load.load_warehouse(
        read_sales(spark, sales, multi_line), Warehouse(spark, warehouse)
    )


def run_add(
    spark: SparkSession,
    sales: str,
    warehouse: str,
    delivery_id: str,
    multi_line: bool = False,
) -> None:
    """Ingest a delivery into the normalized store without overwriting existing invoices."""
    incremental.ingest_delivery(
        read_sales(spark, sales, multi_line), Warehouse(spark, warehouse), delivery_id
    )


def run_advance(
    spark: SparkSession,
    sales: str,
    warehouse: str,
    extracts: str,
    delivery_id: str,
    multi_line: bool = False,
) -> None:
    """Incrementally load a delivery into all layers, then check, forecast and export."""
    raw_sales = read_sales(spark, sales, multi_line)
    incremental.run_incremental_load(
        raw_sales,
        Warehouse(spark, warehouse),
        ExtractStore(spark, extracts),
        delivery_id,
    )


def run_rebuild(spark: SparkSession, warehouse: str) -> None:
    """Rebuild the star schema, the calendar and the mart from the normalized store."""
    load.load_star_and_mart(Warehouse(spark, warehouse))


def run_start_revenue(spark: SparkSession, warehouse: str) -> None:
    """Initialize daily revenue per branch from the stored invoices."""
    tables = Warehouse(spark, warehouse)
    incremental.init_branch_revenue(
        tables.read(INVOICES), tables.read(BRANCHES), tables
    )


def run_fold_revenue(
    spark: SparkSession,
    sales: str,
    warehouse: str,
    delivery_id: str,
    multi_line: bool = False,
) -> None:
    """Upsert a delivery's totals into daily revenue per branch; run this before 'add'."""
    tables = Warehouse(spark, warehouse)
    valid_sales = get_valid_sales(read_sales(spark, sales, multi_line))
    incremental.upsert_branch_revenue(
        valid_sales, tables.read(INVOICES), tables, delivery_id
    )


def run_check(spark: SparkSession, warehouse: str) -> None:
    """Run the quality checks, and store the log and the failing rows."""
    tables = Warehouse(spark, warehouse)
    checks.store_violations(tables.read(INVOICES), tables)
    _show(checks.log_quality(tables.read(INVOICES), tables))


def run_forecast(spark: SparkSession, warehouse: str, extracts: str) -> None:
    """Store and export the chain-wide seven-day forecast."""
    fitted = forecasts.forecast_chain(
        _read_chain_series(spark, warehouse), Warehouse(spark, warehouse)
    )
    _show(exports.export_trend_forecast(fitted.forecast, ExtractStore(spark, extracts)))


def run_publish_ramp(spark: SparkSession, warehouse: str, run_id: str) -> None:
    """Publish each branch's ramp forecast as the current forecast for the dates it covers."""
    tables = Warehouse(spark, warehouse)
    keys = ["branch_id"]
    if not tables.has(CURRENT_FORECASTS):
        forecasts.init_current_forecasts(tables.read_or_empty(STORED_FORECASTS), tables)
    forecasts.publish_forecasts(
        ramp_forecast(daily_series(tables.read(INVOICES), keys), keys), tables, run_id
    )


def run_export(spark: SparkSession, warehouse: str, extracts: str) -> None:
    """Write the dashboard extracts."""
    tables = Warehouse(spark, warehouse)
    exports.export_dashboard(
        tables.star(),
        tables.read(MART),
        tables.read(CALENDAR),
        tables,
        ExtractStore(spark, extracts),
    )


def run_report(spark: SparkSession, warehouse: str, extracts: str) -> None:
    """Write the six spreadsheet extracts of the analytics report."""
    report = analytics.MartReport.of(Warehouse(spark, warehouse).read(MART))
    _show(analytics.unpivot_kpis(report.export(ExtractStore(spark, extracts))))


def run_trend_study(spark: SparkSession, warehouse: str, extracts: str) -> None:
    """Score and validate the chain-wide adaptive trend model."""
    _show(
        studies.trend_study(
            _read_chain_series(spark, warehouse), ExtractStore(spark, extracts)
        )
    )


def run_model_study(spark: SparkSession, warehouse: str, extracts: str) -> None:
    """Compare the five forecasting models on chain-wide revenue."""
    _show(
        studies.model_study(
            _read_chain_series(spark, warehouse), ExtractStore(spark, extracts)
        ).report()
    )


def run_query(spark: SparkSession, query: str, warehouse: str, extracts: str) -> None:
    """Run a predefined read-only query and export the result under the query's name."""
    _show(
        ExtractStore(spark, extracts).write(
            query, discover_queries()[query](spark, warehouse), byte_order_mark=True
        )
    )


def run_stream(
    spark: SparkSession,
    job: str,
    landing: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Run a streaming job that reads a landing folder and does not require a warehouse."""
    job_class, table = STREAMS[job]
    source_df = (
        read_table_stream(spark, landing, table, files_per_batch)
        if table
        else read_text_stream(spark, landing, files_per_batch)
    )
    job_class(spark, folder).start(source_df, every).awaitTermination()


def run_stream_mart(
    spark: SparkSession,
    warehouse: str,
    landing: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Enrich incoming invoices with the warehouse dimensions and append them to a mart."""
    stream = loads.MartLoad(spark, folder, Warehouse(spark, warehouse).dimensions())
    stream.start(
        read_table_stream(spark, landing, INVOICES, files_per_batch), every
    ).awaitTermination()


def run_stream_alerts(
    spark: SparkSession,
    warehouse: str,
    landing: str,
    folder: str,
    every: str | None = None,
    files_per_batch: int | None = None,
) -> None:
    """Compare incoming revenue with the published forecasts, falling back to the stored planner forecasts."""
    tables = Warehouse(spark, warehouse)
    has_published = tables.has(CURRENT_FORECASTS)
    forecasts_df = tables.read(
        CURRENT_FORECASTS.plus(forecast_id="bigint")
        if has_published
        else STORED_FORECASTS
    )
    stream = monitors.ForecastAlerts(
        spark, folder, forecasts_df.fillna(0, ["forecast_id"])
    )
    stream.start(
        read_table_stream(spark, landing, INVOICES, files_per_batch), every
    ).awaitTermination()


COMMANDS = {
    "refresh": run_refresh,
    "load": run_load,
    "add": run_add,
    "advance": run_advance,
    "rebuild": run_rebuild,
    "start-revenue": run_start_revenue,
    "fold-revenue": run_fold_revenue,
    "check": run_check,
    "forecast": run_forecast,
    "publish-ramp": run_publish_ramp,
    "export": run_export,
    "report": run_report,
    "trend-study": run_trend_study,
    "model-study": run_model_study,
    "query": run_query,
    "stream": run_stream,
    "stream-mart": run_stream_mart,
    "stream-alerts": run_stream_alerts,
}


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected job."""
    options = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    command = options.pop("command")
    spark = build_session(f"tillhouse {command}")
    with working_scope(spark):
        COMMANDS[command](spark, **options)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", metavar="command", required=True)
    for name, handler in COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        for param in list(inspect.signature(handler).parameters.values())[1:]:
            kwargs = (
                {"required": True}
                if param.default is param.empty
                else {"default": param.default}
            )
            subparser.add_argument(
                f"--{param.name.replace('_', '-')}", **OPTIONS[param.name], **kwargs
            )
    return parser


def _read_chain_series(spark: SparkSession, warehouse: str) -> DataFrame:
    tables = Warehouse(spark, warehouse)
    return chain_series(tables.read(INVOICES), tables.read(CALENDAR))


def _show(report: DataFrame) -> None:
    report.show(truncate=False)
