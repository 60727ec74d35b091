"""Tests that incremental loads into an existing warehouse add the expected rows and are idempotent."""

from collections import Counter
from pathlib import Path

import pytest

from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import day, make_df, make_invoice, sale
from tillhouse.operators.mart import detailed_sales
from tillhouse.operators.screening import get_valid_sales, validate_feed
from tillhouse.plans import forecasts, incremental, load
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    BRANCH_REVENUE,
    BRANCHES,
    CALENDAR,
    DIMENSIONS,
    MERGED_DELIVERIES,
    INVOICES,
    MART,
    QUALITY_LOG,
    RAW_SALES,
    REJECTED_BY_DELIVERY,
    STAR_DIMENSIONS,
    STAR_SALES,
    STORED_FORECASTS,
)

NORMALIZED_TABLES = (INVOICES, *(dimension.table for dimension in DIMENSIONS))


def test_ingest_delivery_is_idempotent(spark, odd_tables, warehouse):
    source = Warehouse(spark, odd_tables)
    warehouse.copy_from(source, *NORMALIZED_TABLES)

    def ingest_and_snapshot():
        incremental.ingest_delivery(
            validate_feed(source.read(RAW_SALES)), warehouse, "2024/05/01"
        )
        return {
            table: Counter(collect_rows(warehouse.read(table)))
            for table in (*NORMALIZED_TABLES, REJECTED_BY_DELIVERY)
        }

    snapshot = ingest_and_snapshot()
    assert ingest_and_snapshot() == snapshot
    assert all(
        Counter(collect_rows(source.read(table))) < snapshot[table]
        for table in NORMALIZED_TABLES
    )
    assert {row[-2:] for row in snapshot[REJECTED_BY_DELIVERY]} == {
        ("value", "2024/05/01")
    }


def test_retry_after_failure_loads_star_and_mart_exactly_once(
    spark, odd_tables, warehouse, extracts, monkeypatch
):
    source = Warehouse(spark, odd_tables)
    original_append = Warehouse.append
    warehouse.copy_from(source, *NORMALIZED_TABLES)
    load.load_star_and_mart(warehouse)
    initial_members = {
        table: set(collect_rows(warehouse.read(table))) for table in STAR_DIMENSIONS
    }
    initial_files = {
        table: set(warehouse.read(table).inputFiles()) for table in (STAR_SALES, MART)
    }

    def fail_on_mart_append(self, table, df):
        if table is MART:
            raise OSError("stopped with only the star extended")
        return original_append(self, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "append", fail_on_mart_append)
        incremental.run_incremental_load(
            validate_feed(source.read(RAW_SALES)), warehouse, extracts, "today"
        )
    incremental.run_incremental_load(
        validate_feed(source.read(RAW_SALES)), warehouse, extracts, "today"
    )

    expected_mart = collect_rows(detailed_sales(warehouse.store()))
    assert_rows_equal(warehouse.read(MART), expected_mart)
    assert (
        warehouse.read(STAR_SALES).count() == len(expected_mart)
        and warehouse.read(QUALITY_LOG).count() == 4
    )
    assert all(
        initial < set(warehouse.read(table).inputFiles())
        for table, initial in initial_files.items()
    )
    for table, initial in initial_members.items():
        rows = collect_rows(warehouse.read(table))
        assert initial <= set(rows) and len({row[0] for row in rows}) == len(rows)
    assert len(list(Path(extracts.root).iterdir())) == 5


def test_only_rows_from_previous_attempt_are_deduplicated_against_star_and_mart(
    spark, warehouse, extracts, monkeypatch
):
    def make_feed(*sales):
        return validate_feed(make_df(spark, RAW_SALES, sales))

    original_rows_to_insert = incremental.rows_to_insert
    checked_ids = []

    def spy_rows_to_insert(incoming_df, existing_df, *columns):
        if "delivery_id" not in existing_df.columns:
            checked_ids.append([row.invoice_id for row in incoming_df.collect()])
        return original_rows_to_insert(incoming_df, existing_df, *columns)

    load.load_warehouse(make_feed(sale(1), sale(2, invoice_id=None)), warehouse)
    first_attempt = [sale(1, total_amount=99), sale(3), sale(4, invoice_id=None)]
    remaining = [
        sale(5, gender=None),
        sale(6, invoice_id="A-5"),
        sale(7, invoice_id=None),
        sale(8, invoice_id=""),
    ]
    incremental.ingest_delivery(make_feed(*first_attempt), warehouse, "today")
    monkeypatch.setattr(incremental, "rows_to_insert", spy_rows_to_insert)
    incremental.run_incremental_load(
        make_feed(*first_attempt, *remaining), warehouse, extracts, "today"
    )
    for table in (STAR_SALES, MART):
        assert_rows_equal(
            warehouse.read(table).select("invoice_id"),
            [("A-1",), ("A-3",), ("A-5",), *[(None,)] * 4],
        )
    assert checked_ids == [["A-3"], ["A-3"]]


def test_new_dimension_member_does_not_reuse_orphaned_foreign_key(spark, warehouse):
    warehouse.replace_all({table: table.empty(spark) for table in NORMALIZED_TABLES})
    warehouse.replace(
        INVOICES, make_df(spark, INVOICES, [make_invoice("orphan", branch_id=40)])
    )
    incremental.ingest_delivery(
        validate_feed(make_df(spark, RAW_SALES, [sale(1)])), warehouse, "first"
    )
    assert collect_rows(warehouse.read(BRANCHES)) == [(41, "B1", "Northby")]


def test_extend_calendar_is_idempotent(spark, warehouse):
    warehouse.replace(
        CALENDAR,
        make_df(spark, CALENDAR, [{"date_key": 20240102, "full_date": day(1)}]),
    )
    invoices_df = make_df(
        spark,
        INVOICES,
        [
            make_invoice("a", invoice_date=date)
            for date in (day(0), day(3), day(3), None)
        ],
    )
    added_df = incremental.extend_calendar(invoices_df, warehouse)
    assert_rows_equal(
        added_df, [(20240101, day(0), 1), (20240103, day(2), 0), (20240104, day(3), 2)]
    )
    assert incremental.extend_calendar(invoices_df, warehouse).count() == 0
    assert warehouse.read(CALENDAR).count() == 4


def test_extend_calendar_scans_invoices_once(spark, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    warehouse.replace(CALENDAR, CALENDAR.empty(spark))
    invoices_df = make_df(
        spark,
        INVOICES,
        [make_invoice("a", invoice_date=date) for date in (day(0), day(2), None)],
    )
    assert (
        incremental.extend_calendar(
            invoices_df.mapInArrow(count_rows, invoices_df.schema), warehouse
        ).count()
        == 3
    )
    assert rows_read.value == 3


def test_revenue_upsert_applies_each_delivery_exactly_once_after_failure(
    spark, warehouse, monkeypatch
):
    invoices_df = make_df(spark, INVOICES, [make_invoice("stored", total_amount=100)])
    branches_df = make_df(spark, BRANCHES, [{"branch_id": 1, "branch_code": "B1"}])
    incremental.init_branch_revenue(invoices_df, branches_df, warehouse)
    deliveries = {
        "a": [sale(1, invoice_id="stored"), sale(2, invoice_id=None, total_amount=20)],
        "b": [
            sale(3, total_amount=3),
            sale(4, invoice_date="2/1/2024", total_amount=None),
        ],
    }

    def upsert_delivery(delivery_id):
        sales_df = get_valid_sales(
            validate_feed(make_df(spark, RAW_SALES, deliveries[delivery_id]))
        )
        incremental.upsert_branch_revenue(sales_df, invoices_df, warehouse, delivery_id)

    original_append = Warehouse.append

    def fail_on_delivery_log_append(self, table, df):
        if table is MERGED_DELIVERIES:
            raise OSError("stopped before the delivery was listed")
        return original_append(self, table, df)

    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(Warehouse, "append", fail_on_delivery_log_append)
        upsert_delivery("a")
    with pytest.raises(incremental.IncompleteUpsertError, match="delivery a again"):
        upsert_delivery("b")
    for delivery_id in "abab":
        upsert_delivery(delivery_id)
    daily_revenue_df = warehouse.read(BRANCH_REVENUE).select(
        "full_date", "invoices", "revenue", "outcome"
    )
    assert_rows_equal(
        daily_revenue_df, [(day(4), 3, 123, "updated"), (day(31), 1, None, "inserted")]
    )


def test_publish_forecasts_is_idempotent(spark, warehouse):
    def make_forecast(forecast_id, offset, amount):
        return {
            "forecast_id": forecast_id,
            "branch_id": 1,
            "forecast_date": day(offset),
            "predicted_revenue": amount,
        }

    existing_df = make_df(
        spark,
        STORED_FORECASTS,
        [make_forecast(1, 0, 10), make_forecast(2, 0, 11), make_forecast(3, 1, 12)],
    )
    incoming_df = make_df(
        spark, STORED_FORECASTS, [make_forecast(0, 1, 50), make_forecast(0, 40, 60)]
    )
    forecasts.init_current_forecasts(existing_df, warehouse)
    for _ in range(2):
        published_df = forecasts.publish_forecasts(incoming_df, warehouse, "monday")
        assert_rows_equal(
            published_df.select(
                "forecast_date",
                "predicted_revenue",
                incremental.classify_upsert_outcome("run_id", "monday"),
            ),
            [
                (day(0), 11, "unchanged"),
                (day(1), 50, "updated"),
                (day(40), 60, "inserted"),
            ],
        )
