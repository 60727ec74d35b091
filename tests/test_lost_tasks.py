"""Tests that retrying a partially completed Spark task neither loses nor duplicates rows."""

import pytest
from pyspark import TaskContext

from tests.comparing import assert_rows_equal, collect_rows
from tillhouse.operators.lookup import lookup
from tillhouse.operators.screening import validate_feed
from tillhouse.plans.load import load_warehouse
from tillhouse.queries import inputs
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import (
    INVOICES,
    MART,
    RAW_SALES,
    REJECTED_SALES,
    INVOICES_WITH_LINEAGE,
)


@pytest.fixture
def failing_once(configure):
    """Return a function that makes each task reading a DataFrame fail its first attempt after yielding its rows."""
    configure("spark.sql.execution.arrow.maxRecordsPerBatch", 20)

    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("the executor is gone")

    return lambda df: df.repartition(2).mapInArrow(fail_first_attempt, df.schema)


def test_full_load_recovers_from_task_failure(
    spark, odd_tables, warehouse, failing_once
):
    raw_df = inputs.table(spark, odd_tables, RAW_SALES)
    baseline = Warehouse.fresh(spark)
    assert load_warehouse(
        validate_feed(failing_once(raw_df)), warehouse
    ) == load_warehouse(validate_feed(raw_df), baseline)
    for table in (REJECTED_SALES, INVOICES_WITH_LINEAGE, MART):
        assert_rows_equal(warehouse.read(table), collect_rows(baseline.read(table)))


def test_extract_write_recovers_from_task_failure(spark, extracts, failing_once):
    assert_rows_equal(
        extracts.write("numbers", failing_once(spark.range(500))),
        [(i,) for i in range(500)],
    )


def test_salted_lookup_recovers_from_task_failure(spark, configure, failing_once):
    configure("spark.sql.autoBroadcastJoinThreshold", -1)
    df = spark.range(600).selectExpr("id % 3 AS key", "id")
    lookup_df = spark.range(3).selectExpr("id AS key")
    assert_rows_equal(lookup(failing_once(df), {"key": lookup_df}), collect_rows(df))
