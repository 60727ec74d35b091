"""Test that each stream matches its batch equivalent, even after a failure and restart."""

import os
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import (
    col,
    count_if,
    floor,
    substring_index,
    timestamp_seconds,
    unix_seconds,
)

from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import (
    make_arrow_table,
    csv_text,
    day,
    make_df,
    make_invoice,
    odd_rows,
    sale,
    write_csv_files,
)
from tillhouse.forecasting.baselines import ramp_bases, summarize_ramp
from tillhouse.forecasting.stored import compare_to_forecast, get_latest_forecasts
from tillhouse.functions.dates import utc_date
from tillhouse.operators import quality
from tillhouse.operators.customers import sliding_churn_risk
from tillhouse.operators.normalized import first_invoices
from tillhouse.operators.revenue import aggregate_daily_totals
from tillhouse.operators.screening import nullify_empty_strings, get_rejected_rows
from tillhouse.queries import inputs
from tillhouse.streaming import loads, monitors
from tillhouse.streaming.batch_tables import AppendTable, UpsertTable
from tillhouse.streaming.job import (
    STATE_STORE_CONF,
    read_table_stream,
    read_text_stream,
)
from tillhouse.tables import INVOICES, RAW_SALES, SALES_LINES, STORED_FORECASTS, Table

KEY_VALUE_TABLE = Table("pairs", {"key": "string", "value": "int"})


def write_landing_file(folder, file_index, table, rows):
    """Write a Parquet file to a landing folder, with a modification time that increases with its index."""
    folder.mkdir(exist_ok=True)
    path = folder / f"{file_index}.parquet"
    pq.write_table(make_arrow_table(table, rows), path)
    os.utime(path, (1_700_000_000 + file_index,) * 2)


def run_stream_with_failure(job, table, landing, rows=None):
    """Stream rows (edge cases by default) in three batches. The second fails between write and commit and is replayed."""
    rows = sorted(
        rows or odd_rows()[table],
        key=lambda row: row["source_seq"] if table is RAW_SALES else 0,
    )
    for i in range(3):
        write_landing_file(
            landing, i, table, rows[i * len(rows) // 3 : (i + 1) * len(rows) // 3]
        )
    original_store, written_batch_ids = job.store, []

    def store_then_crash(batch_df, batch_id):
        original_store(batch_df, batch_id)
        written_batch_ids.append(batch_id)
        if written_batch_ids == [0, 1]:
            raise OSError("crashed before the commit")

    job.store = store_then_crash
    with pytest.raises(StreamingQueryException, match="crashed before the commit"):
        job.catch_up(
            read_table_stream(job.spark, str(landing), table, files_per_batch=1)
        )
    job.catch_up(read_table_stream(job.spark, str(landing), table, files_per_batch=1))
    assert written_batch_ids == [0, 1, 1, 2]
    return job.result()


@pytest.fixture
def folder(tmp_path):
    return str(tmp_path / "stream")


@pytest.fixture
def landing(tmp_path):
    return tmp_path / "landing"


def test_invoice_load_matches_batch(spark, odd_tables, folder, landing):
    job = loads.InvoiceLoad(spark, folder)
    expected = first_invoices(inputs.read_valid_sales(spark, odd_tables)).drop(
        "arrived_at"
    )
    assert_rows_equal(
        run_stream_with_failure(job, RAW_SALES, landing), collect_rows(expected)
    )
    assert_rows_equal(
        job.quarantine(),
        collect_rows(get_rejected_rows(inputs.read_validated_feed(spark, odd_tables))),
    )
    assert not any(spark.conf.get(name, None) for name in STATE_STORE_CONF)


def test_invoice_load_deduplicates_across_out_of_order_files(spark, folder, landing):
    job = loads.InvoiceLoad(spark, folder)
    for file_index, source_seqs in enumerate([(9, 8), (1,)]):
        write_landing_file(
            landing,
            file_index,
            RAW_SALES,
            [sale(seq, invoice_id="same") for seq in source_seqs],
        )
    job.catch_up(read_table_stream(spark, str(landing), RAW_SALES, files_per_batch=1))
    assert collect_rows(job.result().select("source_seq")) == [(8,)]


def test_daily_revenue_matches_batch(spark, odd_tables, folder, landing):
    late_count = count_if(utc_date("arrived_at") > col("invoice_date"))
    expected = aggregate_daily_totals(
        first_invoices(inputs.read_valid_sales(spark, odd_tables)),
        ["branch_code"],
        late_count,
    )
    assert_rows_equal(
        run_stream_with_failure(
            loads.DailyRevenueLoad(spark, folder), RAW_SALES, landing
        ),
        collect_rows(expected),
    )


def test_mart_load_matches_batch(spark, odd_tables, folder, landing):
    job = loads.MartLoad(spark, folder, inputs.store(spark, odd_tables).dimensions)
    assert_rows_equal(
        run_stream_with_failure(job, INVOICES, landing),
        collect_rows(inputs.mart(spark, odd_tables)),
    )


def test_quality_monitor_matches_batch(spark, odd_tables, folder, landing):
    hour = timestamp_seconds(floor(unix_seconds("arrived_at") / 3600) * 3600)
    hourly_counts = (
        nullify_empty_strings(inputs.table(spark, odd_tables, RAW_SALES))
        .groupBy(hour)
        .agg(*quality.build_row_error_counts())
    )
    expected = []
    for (
        start,
        rows_checked,
        null_errors,
        rating_errors,
        quantity_errors,
    ) in collect_rows(hourly_counts):
        severity = (
            "HIGH"
            if null_errors or quantity_errors
            else "MEDIUM" if rating_errors else "LOW"
        )
        status = "PASSED" if severity == "LOW" else "FAILED"
        expected.append(
            (
                start,
                rows_checked,
                null_errors,
                rating_errors,
                quantity_errors,
                severity,
                status,
            )
        )
    assert {row[5] for row in expected} == {"HIGH", "MEDIUM", "LOW"}
    assert_rows_equal(
        run_stream_with_failure(
            monitors.QualityMonitor(spark, folder), RAW_SALES, landing
        ),
        expected,
    )


def test_stream_can_switch_between_catch_up_and_polling(spark, folder, landing):
    job = monitors.QualityMonitor(spark, folder)
    write_landing_file(landing, 0, RAW_SALES, [sale(0)])
    source_df = read_table_stream(spark, str(landing), RAW_SALES)
    job.catch_up(source_df, partitions=2)

    write_landing_file(landing, 1, RAW_SALES, [sale(1)])
    query = job.start(source_df, every="100 milliseconds")
    query.processAllAvailable()
    query.stop()

    write_landing_file(landing, 2, RAW_SALES, [sale(2)])
    job.catch_up(source_df)
    assert job.result().first().rows_checked == 3
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"


def test_churn_monitor_matches_batch(spark, odd_tables, folder, landing):
    expected = sliding_churn_risk(inputs.table(spark, odd_tables, INVOICES))
    assert_rows_equal(
        run_stream_with_failure(
            monitors.ChurnMonitor(spark, folder), INVOICES, landing
        ),
        collect_rows(expected),
    )


def test_sale_falls_in_four_monday_aligned_windows(spark):
    windows = sliding_churn_risk(
        make_df(
            spark,
            INVOICES,
            [make_invoice("sunday", invoice_date=day(27), rating="5.9")],
        )
    )
    assert_rows_equal(
        windows, [(1, 1, day(offset), 1, 5.9, "High", 80) for offset in (0, 7, 14, 21)]
    )


def test_ramp_monitor_matches_batch(spark, odd_tables, folder, landing):
    expected = summarize_ramp(
        ramp_bases(inputs.series(spark, odd_tables), ["branch_id"])
    ).dropna()
    assert_rows_equal(
        run_stream_with_failure(monitors.RampMonitor(spark, folder), INVOICES, landing),
        collect_rows(expected),
    )


def test_forecast_alerts_match_batch(spark, odd_tables, folder, landing):
    forecasts = inputs.table(spark, odd_tables, STORED_FORECASTS)
    comparison = compare_to_forecast(
        inputs.series(spark, odd_tables), get_latest_forecasts(forecasts)
    )
    expected = collect_rows(
        comparison.filter("direction IS NOT NULL").drop("predicted_revenue")
    )
    assert {row[-1] for row in expected} == {"below", "above"}
    assert_rows_equal(
        run_stream_with_failure(
            monitors.ForecastAlerts(spark, folder, forecasts), INVOICES, landing
        ),
        expected,
    )


def test_alert_clears_when_daily_revenue_is_within_bounds(spark, folder, landing):
    band = {
        "branch_id": 1,
        "forecast_date": day(4),
        "lower_bound": 100,
        "upper_bound": 120,
    }
    forecasts = make_df(
        spark,
        STORED_FORECASTS,
        [{**band, "forecast_id": 2}, {**band, "forecast_id": 1, "lower_bound": 0}],
    )
    job = monitors.ForecastAlerts(spark, folder, forecasts)
    steps = [
        (60, [(60, "below")]),
        (40, []),
        (None, []),
        (20, []),
        (1, [(121, "above")]),
    ]
    for file_index, (amount, expected_alerts) in enumerate(steps):
        write_landing_file(
            landing, file_index, INVOICES, [make_invoice("a", total_amount=amount)]
        )
        job.catch_up(read_table_stream(spark, str(landing), INVOICES))
        assert (
            collect_rows(job.result().select("revenue", "direction")) == expected_alerts
        )


def test_churn_monitor_matches_known_values(spark, folder, landing):
    ratings = {"a": (0, "5.0"), "b": (14, "9.0"), None: (6, "6.0")}
    rows = [
        make_invoice(invoice_id, invoice_date=day(offset), rating=rating)
        for invoice_id, (offset, rating) in ratings.items()
    ]
    high_risk = (1, 5.5, "High", 80)
    medium_risk = (2, 20 / 3, "Medium", 50)
    low_risk = (1, 9.0, "Low", 20)
    windows = {
        -21: high_risk,
        -14: high_risk,
        -7: medium_risk,
        0: medium_risk,
        7: low_risk,
        14: low_risk,
    }
    result = run_stream_with_failure(
        monitors.ChurnMonitor(spark, folder), INVOICES, landing, rows
    )
    assert_rows_equal(
        result, [(1, 1, day(offset), *metrics) for offset, metrics in windows.items()]
    )


def test_ramp_monitor_matches_known_values(spark, folder, landing):
    rows = [
        make_invoice("a", invoice_date=day(n), total_amount=10 * n)
        for n in (9, 1, 5, 8, 2, 4, 7, 3, 6, 9)
    ]
    # Revenue for the last seven days is 30, 40, ..., 80, then two invoices of 90 on the final day.
    result = run_stream_with_failure(
        monitors.RampMonitor(spark, folder), INVOICES, landing, rows
    )
    assert_rows_equal(result, [(1, day(9), 510 / 7, 504.9)])


def test_forecast_alerts_match_known_values(spark, folder, landing):
    band = {"branch_id": 1, "lower_bound": 100, "upper_bound": 120}
    forecasts = make_df(
        spark,
        STORED_FORECASTS,
        [{**band, "forecast_id": n, "forecast_date": day(n)} for n in range(3)],
    )
    amounts = [(0, 60), (1, 110), (0, 40), (2, 99), (1, 11), (3, 5)]
    rows = [
        make_invoice("a", invoice_date=day(offset), total_amount=amount)
        for offset, amount in amounts
    ]
    result = run_stream_with_failure(
        monitors.ForecastAlerts(spark, folder, forecasts), INVOICES, landing, rows
    )
    assert_rows_equal(
        result,
        [(1, day(1), 121, 100, 120, "above"), (1, day(2), 99, 100, 120, "below")],
    )


def test_daily_revenue_matches_known_values(spark, folder, landing):
    duplicate_sale = sale(2, invoice_id="A-1", total_amount=99)
    late_sale = sale(3, invoice_date="1/4/2024")
    rows = [sale(1), duplicate_sale, late_sale, sale(4, invoice_id=None)]
    result = run_stream_with_failure(
        loads.DailyRevenueLoad(spark, folder), RAW_SALES, landing, rows
    )
    assert_rows_equal(result, [("B1", day(3), 1, 10.5, 1), ("B1", day(4), 2, 21, 0)])


def test_numbered_lines_are_ingested_exactly_once_after_failure(spark, folder, landing):
    files = {
        "a": [sale(1), sale(1)],
        "b": [sale(2), sale(3, quantity="two")],
        "c": [sale(4, invoice_time="noon")] * 2,
    }
    lines = [
        (name, line)
        for name, sales in files.items()
        for line in csv_text(sales).splitlines()
    ]
    rows = [
        {"line_seq": seq, "file_name": name, "line": line}
        for seq, (name, line) in enumerate(lines)
    ]
    result = run_stream_with_failure(
        loads.CsvIngest(spark, folder), SALES_LINES, landing, rows
    )
    assert_rows_equal(result, [("a", 2, 0, 21), ("b", 1, 1, 10.5), ("c", 0, 2, None)])


def test_text_files_are_ingested_exactly_once(spark, folder, landing):
    job = loads.CsvIngest(spark, folder)
    write_csv_files(
        landing,
        a=csv_text([sale(1), sale(1), sale(2, quantity="two")]),
        b=csv_text([sale(3)], ["invoice_id"]),
    )
    job.catch_up(read_text_stream(spark, str(landing)))
    write_csv_files(landing, c=csv_text([sale(4)], sorted(sale(4))), empty=csv_text([]))
    for _ in range(2):
        job.catch_up(read_text_stream(spark, str(landing)))
    counts = job.result().withColumn("file_name", substring_index("file_name", "/", -1))
    assert_rows_equal(
        counts, [("a.csv", 2, 1, 21), ("b.csv", 0, 1, None), ("c.csv", 1, 0, 10.5)]
    )


def test_append_table_read_ignores_uncommitted_batch(spark, folder):
    table = AppendTable(spark, folder, KEY_VALUE_TABLE)
    assert table.read().count() == 0
    table.write(make_df(spark, KEY_VALUE_TABLE, [{"key": "whole"}]), 0)
    write_landing_file(
        Path(table.folder) / "batch=1", 0, KEY_VALUE_TABLE, [{"key": "half"}]
    )
    assert collect_rows(table.read()) == [("whole", None)]


def test_upsert_table_read_skips_batches_before_latest_snapshot(spark, folder):
    table = UpsertTable(spark, folder, KEY_VALUE_TABLE, ["key"], snapshot_every=3)
    expected = {}
    for batch_id, key in enumerate(["first", None, "a", None, "b", "a", "c", "a"]):
        table.write(
            make_df(spark, KEY_VALUE_TABLE, [{"key": key, "value": batch_id}]), batch_id
        )
        expected[key] = batch_id
        assert_rows_equal(table.read(), expected.items())
    assert {Path(name).parent.name for name in table.read().inputFiles()} == {
        "batch=6",
        "batch=7",
    }
    assert {path.name for path in Path(table.folder).iterdir()} == {
        f"batch={i}" for i in range(3, 8)
    }
