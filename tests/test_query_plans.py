"""Tests for the physical plan properties that the jobs rely on at scale."""

import re

import pytest
from pyspark.sql.functions import col, count_if, expr, spark_partition_id

from tests.comparing import assert_rows_equal, collect_rows
from tests.made_up import csv_text, sale
from tillhouse.operators import normalized, quality
from tillhouse.operators.dedup import rows_to_insert
from tillhouse.operators.lookup import (
    _salts_per_key,
    bloom_anti_join,
    lookup,
    filter_bloom_matches,
)
from tillhouse.operators.mart import detailed_sales, take_lowest_invoice_ids
from tillhouse.operators.normalized import NormalizedStore
from tillhouse.operators.star import Star
from tillhouse.queries import checks, inputs, layers, models, reports, series
from tillhouse.sources.sales_files import validate_lines
from tillhouse.tables import DIMENSIONS, INVOICES, MART


def final_plan(rows):
    """Execute the DataFrame and return its final physical plan after adaptive query execution (AQE)."""
    execution = rows._jdf.queryExecution()
    execution.toRdd().count()
    return execution.executedPlan().toString().split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    "query",
    [
        series.series_profile,
        series.trend_training_rows,
        series.random_split,
        series.ramp_backtest,
        models.lag_regression,
        models.recursive_forecast,
        models.smoothed_trend,
        models.holt_winters,
        models.adaptive_trend_coefficients,
        models.adaptive_trend_scores,
        models.adaptive_forecast_by_branch,
        models.walk_forward_errors,
    ],
    ids=lambda query: query.__name__,
)
def test_series_queries_scan_three_columns_once_without_joins(
    spark, sample_tables, query
):
    plan = final_plan(query(spark, sample_tables))
    assert re.findall(r"FileScan parquet \[(\w+)#\w+,(\w+)#\w+,(\w+)#\w+\]", plan) == [
        ("invoice_date", "branch_id", "total_amount")
    ]
    assert plan.count("FileScan") == 1 and "PushedFilters: [IsNotNull" in plan
    assert "Join" not in plan and "SinglePartition" not in plan
    assert plan.count("ArrowEvalPython") <= 1 and plan.count("Exchange") <= 3


@pytest.mark.parametrize(
    "query",
    [
        layers.star_customer_dimension,
        checks.layer_reconciliation,
        reports.star_revenue_mix,
        reports.mart_analytics_run,
    ],
    ids=lambda query: query.__name__,
)
def test_all_joins_are_equi_joins(spark, sample_tables, query):
    assert not re.search(
        "Cartesian|NestedLoop", final_plan(query(spark, sample_tables))
    )


def test_deduplication_partially_aggregates_before_shuffle(spark, sample_tables):
    plan = final_plan(
        normalized.first_invoices(inputs.read_valid_sales(spark, sample_tables))
    )
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "min_by" in post_shuffle and "partial_min_by" in pre_shuffle


@pytest.fixture
def lopsided(spark, configure):
    """Return a skewed DataFrame with a third of its rows on key 1, and disable auto-broadcast and AQE."""
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    configure("spark.sql.adaptive.enabled", False)
    return spark.range(0, 60_000, numPartitions=12).selectExpr(
        "id", "if(id % 3 = 0, 1, id % 997) AS key"
    )


def assert_no_join_skew(rows, hot_key_condition):
    """Assert that the last join retains the hot-key rows and no partition holds more than half of them."""
    partition_counts = [
        size
        for _, size in rows.groupBy(spark_partition_id())
        .agg(count_if(expr(hot_key_condition)))
        .collect()
    ]
    assert (
        sum(partition_counts) >= 19_000
        and max(partition_counts) <= sum(partition_counts) / 2
    )


def make_invoices_df(rows, **columns):
    defaults = dict.fromkeys(INVOICES.columns, "1") | {
        "invoice_date": "NULL",
        "total_amount": "id",
        "invoice_id": "id",
    }
    return INVOICES.conform(
        rows.selectExpr(
            *(f"{value} AS {name}" for name, value in (defaults | columns).items())
        )
    )


def test_small_tables_are_broadcast_without_shuffle(spark, sample_tables):
    plan = final_plan(inputs.mart(spark, sample_tables))
    assert plan.count("BroadcastHashJoin") == 5 and "hashpartitioning" not in plan


@pytest.mark.parametrize("layer", ["invoices", "star", "mart"])
def test_dimensions_above_auto_broadcast_threshold_do_not_shuffle_invoices(
    spark, odd_tables, configure, layer
):
    store = inputs.store(spark, odd_tables)
    sales_df = inputs.read_valid_sales(spark, odd_tables)
    build_layer = {
        "invoices": lambda: normalized.with_dimension_ids(sales_df, store.dimensions),
        "star": lambda: Star.over(store).sales,
        "mart": lambda: detailed_sales(store),
    }[layer]
    configure("spark.sql.adaptive.enabled", False)
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    shuffled_df = build_layer()
    assert "Broadcast" not in final_plan(shuffled_df)
    expected = collect_rows(shuffled_df)

    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    result_df = build_layer()
    assert "Exchange" not in final_plan(result_df).split("FileScan")[0]
    assert_rows_equal(result_df, expected)


def test_lookup_is_salted_when_table_exceeds_broadcast_limit(
    spark, lopsided, configure
):
    configure("spark.sql.autoBroadcastJoinThreshold", 1)
    salted_df = lookup(
        lopsided, {"key": spark.range(997).toDF("key")}, broadcast_up_to=1_000
    )
    assert "Broadcast" not in final_plan(salted_df)
    assert_no_join_skew(salted_df, "key = 1")


@pytest.mark.parametrize("how", ["inner", "left", "left_semi"])
@pytest.mark.parametrize("null_matches", [False, True])
def test_salted_lookup_matches_unsalted_join(spark, lopsided, how, null_matches):
    df = lopsided.selectExpr("nullif(key, 2) AS key", "id")
    lookup_df = spark.range(900).selectExpr("int(nullif(id, 7)) AS key", "-id AS value")
    salted_df = lookup(df, {"key": lookup_df}, how, null_matches=null_matches)
    unsalted_df = df.join(
        lookup_df,
        df.key.eqNullSafe(lookup_df.key) if null_matches else df.key == lookup_df.key,
        how,
    )
    assert "Broadcast" not in final_plan(salted_df)
    assert_rows_equal(salted_df, collect_rows(unsalted_df.drop(lookup_df.key)))
    assert_no_join_skew(salted_df, "key = 1")


@pytest.mark.parametrize(("partitions", "salts"), [(8, 1), (20_000, 512)])
def test_mildly_skewed_key_is_salted_only_at_high_partition_count(
    spark, configure, partitions, salts
):
    configure("spark.sql.adaptive.coalescePartitions.initialPartitionNum", 4)
    configure("spark.sql.shuffle.partitions", partitions)
    df = spark.range(200_000).selectExpr("if(id % 1000 = 0, 0, id) AS key")
    salt_counts_df = df.select(
        col("key") == 0, _salts_per_key(df.groupBy("key").count(), ["key"])
    ).distinct()
    assert_rows_equal(salt_counts_df, [(True, salts), (False, 1)])


def test_existing_keys_are_filtered_by_incoming_batch_before_shuffle(spark, lopsided):
    existing_df = lopsided.selectExpr("string(if(key = 1, 1, id)) AS key")
    incoming_rows = [("1", 1), ("1", 2), ("5", 3), ("new", 5), ("new", 4), (None, 6)]
    incoming_df = spark.createDataFrame(incoming_rows, "key string, n int")
    inserts_df = rows_to_insert(incoming_df, existing_df, "key", "n")
    post_union, pre_union = final_plan(inserts_df).split("Union")
    assert (
        post_union.count("Exchange") == 1
        and "Exchange" not in pre_union.split("BroadcastHashJoin")[1].split("Range")[0]
    )
    assert filter_bloom_matches(existing_df, incoming_df, "key").distinct().count() == 2
    assert_rows_equal(inserts_df, [("new", 4), (None, 6)])


@pytest.mark.parametrize("words", [4, 2**21], ids=["saturated filter", "roomy filter"])
def test_bloom_anti_join_is_exact_regardless_of_filter_saturation(
    spark, lopsided, monkeypatch, words
):
    monkeypatch.setattr("tillhouse.operators.lookup.FILTER_WORDS", words)
    df = lopsided.selectExpr("nullif(key, 2) AS key", "id AS _word")
    excluded_df = spark.range(500).toDF("key")
    assert_rows_equal(
        bloom_anti_join(df, excluded_df, "key"),
        collect_rows(df.filter("key IS NULL OR key >= 500")),
    )


def test_take_lowest_invoice_ids_uses_two_stage_top_n(lopsided):
    columns = dict.fromkeys(MART.columns, "NULL") | {
        "invoice_id": "key",
        "quantity": "id",
    }
    mart_df = MART.conform(
        lopsided.selectExpr(*(f"{value} AS {name}" for name, value in columns.items()))
    )
    lowest_df = take_lowest_invoice_ids(mart_df, 100)
    expected_operators = ["TakeOrdered", "Exchange", "Filter", "Sort "]
    assert (
        re.findall("|".join(expected_operators), final_plan(lowest_df))
        == expected_operators
    )
    assert_rows_equal(
        lowest_df, collect_rows(mart_df.orderBy("invoice_id", "quantity").limit(100))
    )


def test_star_and_mart_joins_handle_skewed_dimension_keys(spark, odd_tables, lopsided):
    invoices_df = make_invoices_df(
        lopsided, **{dimension.id_column: "key" for dimension in DIMENSIONS}
    )
    store = NormalizedStore(invoices_df, inputs.store(spark, odd_tables).dimensions)
    assert_no_join_skew(detailed_sales(store), "payment_method = 'Cash'")
    assert_no_join_skew(Star.over(store).sales, "payment_key = 1")


def test_dimension_id_lookup_handles_skewed_branch(spark, odd_tables, lopsided):
    null_exprs = (
        f"string(NULL) AS {name}"
        for name in ("product_line_name", "payment_method", "customer_type", "gender")
    )
    sales_df = lopsided.selectExpr("id", "concat('B', key) AS branch_code", *null_exprs)
    assert_no_join_skew(
        normalized.with_dimension_ids(
            sales_df, inputs.store(spark, odd_tables).dimensions
        ),
        "branch_id = 1",
    )


def test_find_violations_handles_skew_from_exact_duplicates(lopsided):
    invoices_df = make_invoices_df(
        lopsided, invoice_id="nullif(key, 1)", total_amount="5"
    )
    assert_no_join_skew(
        quality.find_violations(invoices_df),
        "invoice_id IS NULL AND check_name = 'duplicate_invoices'",
    )


def test_header_join_handles_skewed_file_sizes(lopsided):
    header, line = csv_text([sale(1)]).splitlines()
    lines_df = lopsided.selectExpr(
        "id AS line_seq",
        "string(key) AS file_name",
        f"if(id < 3000, '{header}', concat(id, '{line}')) AS line",
    )
    assert_no_join_skew(validate_lines(lines_df), "file_name = '1' AND reason IS NULL")
