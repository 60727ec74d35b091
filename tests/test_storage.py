"""Tests for warehouse tables, extracts, the database and the staging directory."""

from datetime import date
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from tests.comparing import assert_rows_equal
from tests.made_up import EDGE_CASE_TEXTS, BOM, odd_rows, write_tables
from tillhouse import workspace
from tillhouse.concurrency import run_concurrently
from tillhouse.plans import exports
from tillhouse.queries.extracts import dashboard_export_run, stored_forecast_export
from tillhouse.sources.file_order import (
    number_in_file_order,
    with_file_metadata,
    with_scan_ids,
)
from tillhouse.sources.warehouse import Warehouse
from tillhouse.tables import GENDERS, INVOICES, STORED_FORECASTS, Table

MONTHLY_TABLE = Table(
    "monthly",
    {"id": "int", "value": "string", "month_key": "int"},
    partition_by="month_key",
)


def test_replace_overwrites_table_with_different_schema(spark, warehouse):
    spark.range(5).write.parquet(warehouse.path(GENDERS))
    warehouse.replace(
        GENDERS,
        spark.sql("SELECT 'Female' AS gender_name, 3 AS gender_id, 0 AS surplus"),
    )
    assert spark.read.option("mergeSchema", True).parquet(
        warehouse.path(GENDERS)
    ).collect() == [(3, "Female")]
    assert (
        warehouse.sql("SELECT max(gender_id) FROM {genders}", genders=GENDERS).first()[
            0
        ]
        == 3
    )


def test_replace_drops_all_partitions_even_in_dynamic_overwrite_mode(
    spark, warehouse, configure
):
    configure("spark.sql.sources.partitionOverwriteMode", "dynamic")
    for row in [(1, "old", 1), (2, "new", 2)]:
        assert_rows_equal(
            warehouse.replace(
                MONTHLY_TABLE, spark.createDataFrame([row], MONTHLY_TABLE.ddl)
            ),
            [row],
        )


def test_appended_rows_are_read_without_opening_older_files(spark, tmp_path):
    warehouse = Warehouse(spark, str(tmp_path / "a b%"))
    snapshot_df = warehouse.replace(GENDERS, GENDERS.row(spark, 1, "Female"))
    assert warehouse.read_since(GENDERS, snapshot_df).isEmpty()
    # Corrupt the existing files so that any attempt to read them fails.
    for file in Path(warehouse.path(GENDERS)).glob("part-*"):
        file.write_bytes(b"PAR1")
    for row in [(1, "Female"), (2, None)]:
        warehouse.append(GENDERS, GENDERS.row(spark, *row))
    assert_rows_equal(
        warehouse.read_since(GENDERS, snapshot_df), [(1, "Female"), (2, None)]
    )


def test_upsert_rewrites_only_affected_partitions(spark, warehouse):
    warehouse.replace(
        MONTHLY_TABLE,
        spark.createDataFrame(
            [(1, "a", 1), (2, "b", 2), (3, "c", 2)], MONTHLY_TABLE.ddl
        ),
    )
    january_partition = Path(warehouse.path(MONTHLY_TABLE)) / "month_key=1"
    files_before = sorted(january_partition.iterdir())
    merged_df = warehouse.upsert(
        MONTHLY_TABLE,
        spark.createDataFrame([(3, None, 2), (4, "d", 3)], MONTHLY_TABLE.ddl),
        ["id"],
    )
    assert_rows_equal(merged_df, [(1, "a", 1), (2, "b", 2), (3, None, 2), (4, "d", 3)])
    assert sorted(january_partition.iterdir()) == files_before


@pytest.mark.parametrize("marked", [False, True])
def test_extracts_round_trip_edge_case_strings(spark, extracts, marked):
    rows = [*((text, text) for text in (*EDGE_CASE_TEXTS, BOM, "\0")), (None, None)]
    extract_df = extracts.write(
        "texts",
        spark.createDataFrame(rows, "a string, b string").repartition(3),
        marked,
    )
    assert_rows_equal(extract_df, rows)
    assert extracts.read("texts").columns == ["a", "b"]

    contents = [
        path.read_bytes() for path in Path(extracts.path("texts")).glob("*.csv")
    ]
    assert len(contents) == 3 and all(
        data.startswith(b"\xef\xbb\xbfa,b\n" if marked else b"a,b\n")
        for data in contents
    )


def test_sorted_extract_preserves_order_across_files(spark, extracts, configure):
    configure("spark.sql.adaptive.coalescePartitions.enabled", False)
    extracts.write("numbers", spark.range(900))
    extract_df = extracts.write(
        "numbers", spark.range(500).selectExpr("500 - id AS id").orderBy("id")
    )
    assert len(extract_df.inputFiles()) > 1
    numbered_df = number_in_file_order(
        with_scan_ids(with_file_metadata(extract_df), "row_no"), "row_no"
    ).select("row_no", "id")
    assert_rows_equal(numbered_df, [(number, number) for number in range(1, 501)])


def test_large_forecast_is_exported_without_scientific_notation(spark, extracts):
    forecast_df = spark.sql(
        "SELECT date '2024-01-01' AS forecast_date, 123456789012.3D AS predicted_revenue"
    )
    assert (
        exports.export_trend_forecast(forecast_df, extracts).collect()
        == forecast_df.collect()
    )
    assert (
        extracts.read("trend_forecast").first().predicted_revenue == "123456789012.30"
    )


def test_missing_forecast_table_is_logged_and_skipped(
    spark, warehouse, extracts, caplog
):
    assert exports.export_stored_forecasts(warehouse, extracts) is None
    assert "ml_sales_forecast" in caplog.text and not Path(extracts.root).exists()
    result_df = stored_forecast_export(spark, warehouse.root)
    assert result_df.count() == 0 and len(result_df.columns) == 5


def test_other_extracts_are_written_when_forecast_table_is_missing(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        {
            table: rows
            for table, rows in odd_rows().items()
            if table != STORED_FORECASTS
        },
    )
    extract_names = {
        row.extract_name
        for row in dashboard_export_run(spark, folder).filter("row_count > 0").collect()
    }
    assert extract_names == {"detailed_sales", "daily_sales", "products", "branches"}


def test_staging_scope_cleans_up_only_its_own_files(spark):
    def get_staging_dir(df):
        return Path(urlparse(df.inputFiles()[0]).path).parent

    unscoped_df = workspace.stage(spark.range(3))
    with workspace.staging_scope(spark):
        (scoped_dir,) = run_concurrently(
            spark, lambda: get_staging_dir(workspace.stage(unscoped_df))
        )
        assert (
            scoped_dir.is_relative_to(urlparse(workspace.get_shared_folder(spark)).path)
            and scoped_dir.exists()
        )
    assert not scoped_dir.exists() and unscoped_df.count() == 3


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert workspace.get_shared_folder(configured_session) == "hdfs:///shared"
