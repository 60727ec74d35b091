"""Unit tests for individual operators, using minimal inputs for each rule."""

import random
from collections import Counter
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import day, make_df, make_invoice, sale, make_series_df
from tillhouse.forecasting import baselines, series, trend
from tillhouse.operators import dedup, normalized, quality, star
from tillhouse.operators.numbering import number_rows
from tillhouse.operators.screening import get_valid_sales, validate_feed
from tillhouse.plans.checks import log_quality
from tillhouse.tables import INVOICES, RAW_SALES
from tillhouse.workspace import stage

KEYED_SCHEMA = "key string, seq long, value string"


def test_dedup_keeps_entire_first_row_per_key_and_all_null_keys(spark):
    rows = [
        ("a", 2, "late"),
        ("a", 1, None),
        ("A", 3, "other case"),
        (None, 4, "x"),
        (None, 5, "x"),
    ]
    assert_rows_equal(
        dedup.keep_first_per_key(
            spark.createDataFrame(rows, KEYED_SCHEMA), "key", "seq"
        ),
        rows[1:],
    )


def test_rows_to_insert_skips_existing_keys_and_keeps_null_keys(spark):
    existing_df = spark.createDataFrame(
        [("a",), ("a",), ("gone",), (None,)], "key string"
    )
    incoming_df = spark.createDataFrame(
        [("a", -9, "x"), ("b", 3, "late"), ("b", 2, "first"), (None, 4, "x")],
        KEYED_SCHEMA,
    )
    assert_rows_equal(
        dedup.rows_to_insert(incoming_df, existing_df, "key", "seq"),
        [("b", 2, "first"), (None, 4, "x")],
    )


def test_row_numbers_are_contiguous_across_blocks(spark):
    sparse_df = spark.range(40_000).selectExpr(
        "'hashes' AS kind", "xxhash64(id) AS place"
    )
    dense_df = spark.range(-30_000, 70_000).selectExpr("'run' AS kind", "id AS place")
    numbered = collect_rows(
        number_rows(sparse_df.union(dense_df), "place", "number", within=["kind"])
    )
    row_numbers = [number for number, _, _ in sorted(numbered, key=lambda row: row[1:])]
    assert row_numbers == [*range(1, 40_001), *range(1, 100_001)]


@pytest.mark.parametrize(
    ("size", "counted"), [(0, False), (300, False), (70_000, True)]
)
def test_number_rows_skips_count_for_small_tables(spark, monkeypatch, size, counted):
    df = stage(spark.range(size).selectExpr("id * 3 AS place", "string(NULL) AS kind"))
    count_calls = []
    original_count = type(df).count
    monkeypatch.setattr(
        type(df), "count", lambda self: count_calls.append(self) or original_count(self)
    )
    numbered_df = number_rows(df, "place", "number")
    assert sorted(collect_rows(numbered_df)) == [
        (index + 1, index * 3, None) for index in range(size)
    ]
    assert bool(count_calls) == counted


def test_dimension_members_use_first_row_attributes_even_if_null_or_duplicate(spark):
    rows = [
        sale(1, invoice_date="2/30/2024", branch_code="Rejected"),
        sale(2, invoice_id="same", city="", unit_price=80),
        sale(3, invoice_id="same", branch_code=None, city="Southby", unit_price=10),
        sale(4, city="Northby"),
    ]
    members_df = normalized.extract_members(
        get_valid_sales(validate_feed(make_df(spark, RAW_SALES, rows)))
    )
    assert_rows_equal(
        normalized.assign_member_ids(members_df)
        .filter("dimension IN ('branch', 'product_line')")
        .drop("first_seq"),
        [
            (1, "branch", "B1", 2, None, None),
            (2, "branch", None, 1, "Southby", None),
            (1, "product_line", "Tea", 3, None, 80),
        ],
    )


def test_customer_dimension_is_empty_without_genders(spark):
    types_df = spark.createDataFrame(
        [(1, "Member")], "customer_type_id long, type_name string"
    )
    assert (
        star.customer_dimension(
            types_df, spark.createDataFrame([], "gender_id long, gender_name string")
        ).count()
        == 0
    )


def test_quality_checks_report_error_counts_and_severity(spark):
    rows = [
        *(make_invoice("thrice") for _ in range(3)),
        make_invoice(None, total_amount=None),
        *(
            make_invoice(f"rated {rating}", rating=rating)
            for rating in ("-0.1", 0, 10, "10.1", None)
        ),
        *(
            make_invoice(f"of {quantity}", quantity=quantity)
            for quantity in (-1, 0, 1, None)
        ),
    ]
    results_df = quality.run_checks(make_df(spark, INVOICES, rows)).select(
        "check_name", "error_count", "severity"
    )
    assert collect_rows(results_df) == [
        ("duplicate_invoices", 1, "HIGH"),
        ("null_values", 1, "HIGH"),
        ("rating_range", 2, "MEDIUM"),
        ("quantity_positive", 2, "HIGH"),
    ]


def test_quality_log_contains_only_latest_run(spark, warehouse, caplog):
    log_quality(make_df(spark, INVOICES, [make_invoice("a", quantity=0)]), warehouse)
    assert "quantity_positive" in caplog.text
    noon = datetime(2024, 5, 1, 12, tzinfo=timezone.utc)
    log_df = log_quality(
        make_df(spark, INVOICES, [make_invoice("a")]), warehouse, checked_at=noon
    )
    assert (
        collect_rows(log_df.select("status", "severity", "check_date"))
        == [("PASSED", "LOW", noon.replace(tzinfo=None))] * 4
    )


def test_volatility_determines_smoothing_window_size(spark):
    revenues_by_shop = {
        f"spread{spread}": (100 - spread, 100, 100 + spread)
        for spread in (10, 15, 20, 25, 30)
    }
    revenue_df = make_series_df(
        spark, **revenues_by_shop, single=[5], zero_mean=[-5, 5], negative=[-10, -90]
    )
    sizes = dict(
        series.profile_series(revenue_df, ["shop"])
        .select("shop", "smoothing_rows")
        .collect()
    )
    assert [
        sizes[shop] for shop in (*revenues_by_shop, "single", "zero_mean", "negative")
    ] == [3, 3, 7, 7, 14, 3, 3, 3]


def test_even_sized_centered_window_includes_extra_preceding_row(spark):
    smoothed_df = series.centered_mean(
        make_series_df(spark, shop=range(1, 15)), ["shop"], rows=14
    )
    assert collect_rows(
        smoothed_df.dropna().select("full_date", "revenue_smoothed")
    ) == [(day(7), 7.5)]


def test_split_sizes_are_exact(spark):
    revenue_df = make_series_df(
        spark, **{str(size): range(size) for size in (1, 5, 15, 30, 35, 83, 88)}
    )
    for split in (series.chronological_split, series.random_split):
        test_counts_df = (
            split(revenue_df, ["shop"]).filter("split = 'test'").groupBy("shop").count()
        )
        assert dict(test_counts_df.collect()) == {
            "1": 1,
            "5": 1,
            "15": 3,
            "30": 6,
            "35": 7,
            "83": 17,
            "88": 18,
        }


def test_random_split_is_uniform_and_depends_only_on_key_and_date(spark):
    revenue_df = make_series_df(spark, **{f"shop{i}": range(35) for i in range(300)})
    test_df = series.random_split(revenue_df, ["shop"]).filter(
        "split = 'test' AND n_test = 7"
    )
    counts_by_date = Counter(row.full_date for row in test_df.collect())
    assert len(counts_by_date) == 35 and all(
        35 <= count <= 85 for count in counts_by_date.values()
    )

    single_shop_df = (
        make_series_df(spark, shop7=random.Random(1).sample(range(900), 35))
        .orderBy("revenue")
        .repartition(3)
    )
    single_shop_test_df = (
        series.random_split(single_shop_df, ["shop"])
        .filter("split = 'test'")
        .select("full_date")
    )
    assert_rows_equal(
        single_shop_test_df,
        collect_rows(test_df.filter("shop = 'shop7'").select("full_date")),
    )


def test_ramp_forecast_increases_from_90_percent_of_recent_mean(spark):
    forecast_df = baselines.ramp_forecast(
        make_series_df(spark, shop=[5000, 100, 100], new=[1]), ["shop"]
    )
    assert [
        row.predicted_revenue for row in forecast_df.orderBy("forecast_date").collect()
    ] == list(range(90, 109, 3))
    assert collect_rows(series.forecast_total(forecast_df, ["shop"])) == [
        ("shop", day(2), 693)
    ]


def test_negative_trend_forecast_is_clipped_to_zero_except_upper_bound(spark):
    forecast_df = trend.forecast(
        trend.fit(make_series_df(spark, shop=[-100] * 12).drop("shop"))
    )
    assert forecast_df.agg(F.min("forecast_date")).first()[0] == day(11)
    assert [row[2:] for row in forecast_df.collect()] == [
        pytest.approx((0, 0, -115))
    ] * 7
