"""Tests for the daily refresh: outputs, retries and restarts."""

from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import csv_text, day, make_df, sale, write_csv_files
from tillhouse import tables
from tillhouse.forecasting.series import chain_series
from tillhouse.operators import normalized, star
from tillhouse.operators.screening import validate_feed
from tillhouse.plans import load, refresh
from tillhouse.sources.extracts import ExtractStore
from tillhouse.sources.sales_files import read_sales
from tillhouse.sources.warehouse import Warehouse

TODAY_SALES = [
    *(
        sale(i, invoice_date=str(day(i)), branch_code=f"B{i % 2}", total_amount=100 + i)
        for i in range(20)
    ),
    sale(3, total_amount=999),
    sale(20, invoice_time="25:00"),
    sale(
        21, invoice_id=None, invoice_date=None, gender=None, quantity=0, total_amount=10
    ),
]
YESTERDAY_SALES = [
    sale(500, branch_code="Old", product_line_name="Old stock", invoice_date="6/1/2023")
]
STEPS = {
    "normalized": (load, "load_normalized"),
    "star_and_mart": (load, "load_star_and_mart"),
    "quality": (refresh, "log_quality"),
    "forecast": (refresh, "forecast_chain"),
    "export": (refresh, "export_dashboard"),
}


def contents(warehouse, extracts):
    """Snapshot the rows of every table and extract of a run, excluding the quality check timestamp."""
    output_tables = (
        *(dimension.table for dimension in tables.DIMENSIONS),
        *(
            tables.INVOICES,
            tables.REJECTED_SALES,
            tables.MART,
            tables.QUALITY_LOG,
            tables.TREND_FORECAST,
        ),
        *(
            tables.STAR_BRANCHES,
            tables.STAR_PRODUCTS,
            tables.STAR_CUSTOMERS,
            tables.STAR_SALES,
            tables.CALENDAR,
        ),
    )
    snapshot = {
        table.name: Counter(collect_rows(warehouse.read(table).drop("check_date")))
        for table in output_tables
    }
    for folder in Path(extracts.root).iterdir():
        snapshot[folder.name] = Counter(collect_rows(extracts.read(folder.name)))
    return snapshot


@pytest.fixture(scope="module")
def files(tmp_path_factory):
    return write_csv_files(
        tmp_path_factory.mktemp("today"), sales=csv_text(TODAY_SALES)
    )


@pytest.fixture(scope="module")
def undisturbed(spark, files):
    warehouse = Warehouse.fresh(spark)
    extracts = ExtractStore.fresh(spark)
    refresh.refresh(files, warehouse, extracts)
    return warehouse, extracts


@pytest.fixture
def calls(monkeypatch):
    """Record stage calls in order. Set ``failures[stage]`` to make a stage fail that many times."""

    class CallLog(list):
        failures = Counter()

    call_log = CallLog()

    def make_spy(stage, func):
        def wrapper(*args):
            call_log.append(stage)
            if call_log.failures[stage]:
                call_log.failures[stage] -= 1
                raise OSError(f"{stage} broke")
            return func(*args)

        return wrapper

    for stage, (module, name) in STEPS.items():
        monkeypatch.setattr(module, name, make_spy(stage, getattr(module, name)))
    return call_log


def test_refresh_reconciles_row_counts_and_continues_after_failed_checks(undisturbed):
    summary = {
        row[0]: row[1:] for row in refresh.summarize_refresh(*undisturbed).collect()
    }
    counts = {
        "branches": 2,
        "products": 1,
        "payments": 1,
        "customer_types": 1,
        "genders": 2,
        "customers": 2,
    }
    counts |= {"rejected": 1, "quality_log": 4, "detail": 21, "forecast": 7}
    expected = {name: (count, None) for name, count in counts.items()}
    assert summary == expected | dict.fromkeys(
        ["invoices", "star", "mart"], (21, 2200)
    ) | {"daily": (20, 2190)}
    assert (
        undisturbed[0].read(tables.QUALITY_LOG).filter("status = 'FAILED'").count() == 2
    )


def test_load_reports_read_valid_and_loaded_counts(spark, files, warehouse):
    assert load.load_normalized(read_sales(spark, files), warehouse) == load.LoadCounts(
        23, 22, 21
    )


def test_run_resumed_after_each_stage_matches_uninterrupted_run(
    files, undisturbed, warehouse, extracts, tmp_path, calls
):
    refresh.refresh(
        write_csv_files(tmp_path / "old", sales=csv_text(YESTERDAY_SALES)),
        warehouse,
        extracts,
        run_id="yesterday",
    )
    calls.clear()
    for stage in (*refresh.STAGES, "export"):
        refresh.refresh(files, warehouse, extracts, run_id="today", through=stage)
    assert calls == list(refresh.STAGES)
    assert contents(warehouse, extracts) == contents(*undisturbed)


def test_calendar_and_forecast_share_daily_aggregate(
    spark, warehouse, extracts, tmp_path, monkeypatch
):
    rows = [
        ("a", 0, 5),
        ("a", 9, 99),
        (None, 0, 7),
        (None, 0, None),
        ("b", 2, -1),
        ("c", 3, None),
    ]
    sales = [
        sale(0, invoice_id=key, invoice_date=day(offset), total_amount=amount)
        for key, offset, amount in rows
    ]
    files = write_csv_files(
        tmp_path / "odd", sales=csv_text([*sales, sale(1, invoice_date=None), {}])
    )
    calendar_for = star.calendar_for
    input_counts = []
    series_rows = []
    monkeypatch.setattr(
        star,
        "calendar_for",
        lambda df: input_counts.append(df.count()) or calendar_for(df),
    )
    monkeypatch.setattr(
        refresh,
        "chain_series",
        lambda df, on: input_counts.append(df.count()) or chain_series(df, on),
    )
    monkeypatch.setattr(
        refresh,
        "forecast_chain",
        lambda series, _: series_rows.extend(collect_rows(series)),
    )
    for stage in ("normalized", "forecast"):
        refresh.refresh(files, warehouse, extracts, run_id="today", through=stage)
    assert_rows_equal(
        warehouse.read(tables.CALENDAR).select("full_date"),
        [(day(offset),) for offset in range(4)],
    )
    assert sorted(series_rows) == [(day(0), 12), (day(2), -1)]
    assert input_counts == [4, 4]


def test_failed_stage_is_retried_once_before_run_aborts(
    files, undisturbed, warehouse, extracts, calls
):
    calls.failures.update(star_and_mart=1, quality=2)
    with pytest.raises(OSError, match="quality broke"):
        refresh.refresh(files, warehouse, extracts)
    assert calls == [
        "normalized",
        "star_and_mart",
        "star_and_mart",
        "quality",
        "quality",
    ]
    assert not warehouse.has(tables.TREND_FORECAST) and not Path(extracts.root).exists()

    # Simulate a truncated Parquet file left by a crash mid-write.
    (Path(warehouse.path(tables.MART)) / "part-torn.parquet").write_bytes(b"PAR1")
    refresh.refresh(files, warehouse, extracts)
    assert contents(warehouse, extracts) == contents(*undisturbed)


def test_run_does_not_resume_from_tables_overwritten_by_another_run(
    files, warehouse, extracts, calls
):
    for run_id in ("today", None, "today"):
        refresh.refresh(files, warehouse, extracts, run_id=run_id, through="normalized")
    assert calls == ["normalized"] * 3


def test_unusable_batch_preserves_invoices_and_is_not_retried(
    files, warehouse, extracts, tmp_path, calls
):
    refresh.refresh(files, warehouse, extracts, through="normalized")
    bad_header_files = write_csv_files(
        tmp_path / "bad", sales=csv_text(TODAY_SALES).replace("Total", "Totl")
    )
    with pytest.raises(load.UnusableDeliveryError):
        refresh.refresh(bad_header_files, warehouse, extracts)
    assert calls == ["normalized"] * 2
    assert warehouse.read(tables.INVOICES).count() == 21
    assert warehouse.read(tables.REJECTED_SALES).filter(
        "reason = 'header'"
    ).count() == len(TODAY_SALES)

    refresh.refresh(
        bad_header_files, warehouse, extracts, allow_empty=True, through="normalized"
    )
    assert warehouse.read(tables.INVOICES).count() == 0


@pytest.mark.parametrize(
    ("words", "most"), [(1, 330), (2**21, 60)], ids=["saturated filter", "roomy filter"]
)
def test_load_shuffles_only_duplicate_candidates(
    spark, warehouse, monkeypatch, words, most
):
    deduplicate = normalized.first_invoices
    candidate_counts = []
    monkeypatch.setattr(
        normalized,
        "first_invoices",
        lambda df: candidate_counts.append(df.count()) or deduplicate(df),
    )
    monkeypatch.setattr("tillhouse.operators.lookup.FILTER_WORDS", words)
    ids = [
        *(f"A-{number}" for number in range(300)),
        *[None] * 5,
        *(f"A-{number % 20}" for number in range(25)),
    ]
    sales = [
        sale(seq, invoice_id=invoice_id) | {"source_seq": seq}
        for seq, invoice_id in enumerate(ids)
    ]
    load.load_normalized(
        validate_feed(make_df(spark, tables.RAW_SALES, sales[::-1])), warehouse
    )
    loaded_df = (
        warehouse.read(tables.INVOICES_WITH_LINEAGE)
        .select("source_seq", "invoice_id")
        .orderBy("source_seq")
    )
    assert loaded_df.collect() == list(enumerate(ids[:305]))
    assert 45 <= sum(candidate_counts) <= most
