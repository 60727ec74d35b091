"""Test the CLI end to end over several days of warehouse operations."""

from pathlib import Path

import pytest

from tests.comparing import collect_rows
from tests.made_up import (
    csv_text,
    day,
    make_invoice,
    sale,
    write_csv_files,
    write_tables,
)
from tillhouse import cli, tables, workspace
from tillhouse.streaming import loads, monitors


@pytest.fixture
def run(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda _: spark)

    def run_command(name, **options):
        cli.main(
            [
                name,
                *(
                    f"--{option.replace('_', '-')}={value}"
                    for option, value in options.items()
                ),
            ]
        )

    return run_command


def test_batch_commands(run, warehouse, extracts, tmp_path, capsys):
    daily_sales = [
        sale(i, invoice_date=str(day(i)), total_amount=100 + i % 7) for i in range(30)
    ]
    first_batch_dir = write_csv_files(tmp_path / "first", sales=csv_text(daily_sales))
    second_batch_dir = write_csv_files(
        tmp_path / "second", sales=csv_text([sale(0), sale(99, branch_code="B2")])
    )

    run(
        "refresh",
        sales=first_batch_dir,
        warehouse=warehouse.root,
        extracts=extracts.root,
        run_id="monday",
    )
    assert "3085.00" in capsys.readouterr().out

    run("start-revenue", warehouse=warehouse.root)
    for name in ("fold-revenue", "add"):
        run(
            name,
            sales=second_batch_dir,
            warehouse=warehouse.root,
            delivery_id="tuesday",
        )
    for name in ("rebuild", "check"):
        run(name, warehouse=warehouse.root)
    assert (
        warehouse.read(tables.MART).count()
        == warehouse.read(tables.BRANCH_REVENUE).count()
        == 31
    )

    run("publish-ramp", warehouse=warehouse.root, run_id="tuesday")
    assert warehouse.read(tables.CURRENT_FORECASTS).count() == 7

    for name in ("forecast", "export", "report", "trend-study", "model-study"):
        run(name, warehouse=warehouse.root, extracts=extracts.root)
    assert "$3,095.50" in capsys.readouterr().out
    assert (
        extracts.read("branches").count() == 2
        and len(list(Path(extracts.root).iterdir())) == 23
    )
    assert extracts.read("current_forecast").count() == 7

    # The ramp forecast starts the day after the last sale, at about 93 with bounds of +/-15%.
    landing_dir = write_tables(
        tmp_path / "landing",
        {tables.INVOICES: [make_invoice("low", invoice_date=day(30))]},
    )
    run(
        "stream-alerts",
        warehouse=warehouse.root,
        landing=landing_dir,
        folder=tmp_path / "alerts",
    )
    spark = warehouse.spark
    alerts = monitors.ForecastAlerts(
        spark, str(tmp_path / "alerts"), tables.STORED_FORECASTS.empty(spark)
    )
    assert collect_rows(alerts.result().select("direction")) == [("below",)]

    run(
        "advance",
        sales=second_batch_dir,
        warehouse=warehouse.root,
        extracts=extracts.root,
        delivery_id="tuesday",
    )
    assert (
        warehouse.read(tables.MART).count()
        == warehouse.read(tables.STAR_SALES).count()
        == 31
    )


def test_stream_commands(spark, run, warehouse, tmp_path):
    sales_dir = write_csv_files(tmp_path / "files", sales=csv_text([sale(1)]))
    run(
        "stream",
        job="csv-ingest",
        landing=sales_dir,
        folder=tmp_path / "ingest",
        files_per_batch=1,
    )
    assert loads.CsvIngest(spark, str(tmp_path / "ingest")).loaded().count() == 1

    run("load", sales=sales_dir, warehouse=warehouse.root)
    forecast = {
        "forecast_id": 1,
        "branch_id": 1,
        "forecast_date": day(4),
        "upper_bound": 5,
    }
    write_tables(Path(warehouse.root), {tables.STORED_FORECASTS: [forecast]})
    landing_dir = write_tables(
        tmp_path / "landing", {tables.INVOICES: [make_invoice("new")]}
    )
    for name in ("mart", "alerts"):
        run(
            f"stream-{name}",
            warehouse=warehouse.root,
            landing=landing_dir,
            folder=tmp_path / name,
        )
    assert (
        loads.MartLoad(spark, str(tmp_path / "mart"), {}).result().first().city
        == "Northby"
    )
    alerts = monitors.ForecastAlerts(
        spark, str(tmp_path / "alerts"), warehouse.read(tables.STORED_FORECASTS)
    )
    assert collect_rows(alerts.result().select("direction")) == [("above",)]


def test_predefined_query_is_exported_under_its_name(run, odd_tables, extracts):
    run("query", query="churn_risk", warehouse=odd_tables, extracts=extracts.root)
    assert {row.customer_type for row in extracts.read("churn_risk").collect()} == {
        "Member",
        "member",
        "Mute",
    }


def test_query_cleans_up_only_its_own_staging_data(spark, run, odd_tables, extracts):
    staged_df = workspace.stage(spark.range(3))
    staging_dir = f"{workspace.get_shared_folder(spark)}/tillhouse"
    entries_before = set(workspace.list_names(spark, staging_dir))
    run("query", query="nds_branch_load", warehouse=odd_tables, extracts=extracts.root)
    assert (
        set(workspace.list_names(spark, staging_dir)) == entries_before
        and staged_df.count() == 3
    )
    assert extracts.read("nds_branch_load").count() > 0


def test_error_message_names_missing_option(run, capsys):
    with pytest.raises(SystemExit):
        run("load", sales="anywhere")
    assert "--warehouse" in capsys.readouterr().err
