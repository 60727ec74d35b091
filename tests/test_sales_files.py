"""Tests for reading sales CSV files from disk. All rows and file corruption are synthetic."""

import csv
import gzip
import zlib
from datetime import date
from decimal import Decimal
from itertools import count

import pytest

from tests.made_up import EDGE_CASE_TEXTS, BOM, csv_text, sale, write_csv_files
from tillhouse import workspace
from tillhouse.operators.screening import get_valid_sales, get_rejected_rows
from tillhouse.sources import file_order, long_records, sales_files
from tillhouse.sources.first_lines import read_first_lines
from tillhouse.sources.sales_files import HEADERS, read_sales

PARAMETRIZE_MULTI_LINE = pytest.mark.parametrize(
    "multi_line", [False, True], ids=["by line", "multi-line"]
)


@PARAMETRIZE_MULTI_LINE
def test_each_file_is_parsed_with_its_own_header(spark, tmp_path, multi_line):
    folder = write_csv_files(
        tmp_path,
        a=csv_text([sale(1)]),
        b=csv_text([sale(1)], ["Till", *reversed(HEADERS)], lineterminator="\r\n"),
        c=BOM + csv_text([sale(1)], quoting=csv.QUOTE_ALL),
        d=csv_text([sale(1)], list(HEADERS)[1:]),
        e=csv_text([sale(1)], sorted(HEADERS)),
        f="",
    )
    parsed_df = read_sales(spark, folder, multi_line)
    rows = get_valid_sales(parsed_df).drop("source_seq").collect()
    assert len(rows) == 4 and len(set(rows)) == 1
    assert rows[0][:3] == ("A-1", date(2024, 1, 5), "09:08:00") and rows[
        0
    ].total_amount == Decimal("10.50")
    assert [
        (row.file_name[-5:], row.reason)
        for row in get_rejected_rows(parsed_df).collect()
    ] == [("d.csv", "header")]


@PARAMETRIZE_MULTI_LINE
def test_file_order_is_preserved_when_splits_change_between_scans(
    spark, tmp_path, configure, monkeypatch, multi_line
):
    split_sizes = count(3000, 777)

    def stage_with_new_split_size(df):
        configure("spark.sql.files.maxPartitionBytes", next(split_sizes))
        return workspace.stage(df)

    for module in (file_order, sales_files):
        monkeypatch.setattr(module, "stage", stage_with_new_split_size)
    configure("spark.sql.files.openCostInBytes", 1)
    ids_by_file = {
        "a": range(5),
        "b": range(5, 400),
        "c": range(400, 403),
        "d": range(403, 450),
    }
    folder = write_csv_files(
        tmp_path,
        **{name: csv_text(map(sale, ids)) for name, ids in ids_by_file.items()},
    )
    rows = read_sales(spark, folder, multi_line).orderBy("source_seq").collect()
    assert [row.invoice_id for row in rows] == [f"A-{number}" for number in range(450)]
    assert len({row.source_seq for row in rows}) == 450


@PARAMETRIZE_MULTI_LINE
def test_invalid_lines_are_rejected_with_raw_text(spark, tmp_path, multi_line):
    text = csv_text([sale(1), sale(2, total_amount="12,50")], [*HEADERS, "Remark"])
    valid_line = text.splitlines()[1]
    parsed_df = read_sales(
        spark,
        write_csv_files(tmp_path, a=f"{text}\n{valid_line},more\nA-3,1/5/2024\n"),
        multi_line,
    )
    rejected = get_rejected_rows(parsed_df).orderBy("source_seq").collect()
    assert get_valid_sales(parsed_df).count() == 1
    assert [row.reason for row in rejected] == ["value", "shape", "shape"]
    assert '"12,50"' in rejected[0].line and [row.line for row in rejected[1:]] == [
        f"{valid_line},more",
        "A-3,1/5/2024",
    ]


def test_multi_line_fields_are_preserved_regardless_of_column_count(spark, tmp_path):
    sales = [
        sale(number, product_line_name=name)
        for number, name in enumerate(EDGE_CASE_TEXTS * 400)
    ]
    wide_header = ["Till", *reversed(HEADERS), "till", "file_name", "", "Till"]
    folder = write_csv_files(
        tmp_path,
        a=BOM + csv_text(sales, wide_header),
        b=BOM + csv_text(sales),
        c=csv_text([]),
    )
    rows = (
        read_sales(spark, folder, multi_line=True)
        .orderBy("source_seq")
        .select("product_line_name")
        .collect()
    )
    assert tuple(name for (name,) in rows) == EDGE_CASE_TEXTS * 800


@PARAMETRIZE_MULTI_LINE
def test_malformed_quotes_reject_only_affected_lines(spark, tmp_path, multi_line):
    lines = csv_text(map(sale, range(1, 1001))).splitlines()
    for index, city in {
        3: '"Northby',
        500: '"North"by',
        600: '"Northby',
        601: '"Northby',
    }.items():
        lines[index] = lines[index].replace("Northby", city)
    lines[700] = lines[700].replace("Tea", 'Tea"')
    parsed_df = read_sales(
        spark, write_csv_files(tmp_path, a="\n".join(lines)), multi_line
    )
    rejected = (
        get_rejected_rows(parsed_df)
        .orderBy("source_seq")
        .select("line", "reason")
        .collect()
    )
    assert get_valid_sales(parsed_df).count() == 995 and rejected == [
        (lines[index], "shape") for index in (3, 500, 600, 601, 700)
    ]


def test_multi_line_file_preserves_order_across_splits(spark, tmp_path, configure):
    embedded_record = csv_text([sale(0)]).splitlines()[1]
    texts = [
        "\n",
        "\n\n",
        "a\r\n",
        '\n,"\n"',
        "plain",
        f"x\n{embedded_record}\ny",
        "line\n" * 9_000,
    ]
    sales = [
        sale(number, city=texts[number % 7], product_line_name=texts[number % 5])
        for number in range(1, 36)
    ]
    # With these values in the first and last columns, the text spanning two adjacent records also looks like a record.
    sales += [
        sale(number, invoice_id=",\n", product_line_name="\n,")
        for number in range(36, 40)
    ]
    columns = sorted(HEADERS, key=lambda name: name == "product_line_name")
    folder = write_csv_files(
        tmp_path, a="\r\n" + csv_text(sales, columns, lineterminator="\r\n")
    )
    configure("spark.sql.files.maxPartitionBytes", 20_000)
    fields = ("invoice_id", "city", "product_line_name")
    rows = (
        read_sales(spark, folder, multi_line=True)
        .orderBy("source_seq")
        .select(*fields, "reason")
        .collect()
    )
    assert spark.read.text(folder).rdd.getNumPartitions() > 10
    assert rows == [(*map(record.get, fields), None) for record in sales]


def test_overlapping_record_candidates_resolve_to_earliest(spark, tmp_path):
    # This line can either close or open a quoted field, so any two consecutive copies parse as a 16-field record.
    ambiguous_line = '"' + "," * 15
    folder = write_csv_files(tmp_path, a=csv_text([]) + "\n".join([ambiguous_line] * 7))
    rows = (
        read_sales(spark, folder, multi_line=True)
        .orderBy("source_seq")
        .select("invoice_id", "reason")
        .collect()
    )
    assert rows == [("," * 15 + "\n", None)] * 3 + [(None, "shape")]


def test_compressed_file_headers_are_read_without_full_scan(spark, tmp_path):
    content = csv_text(map(sale, range(40_000))).encode()
    files = ("cut", "a b%.csv.gz", gzip.compress(content)[:-9_000]), (
        "all",
        "a.deflate",
        zlib.compress(content),
    )
    for folder, name, compressed in files:
        (tmp_path / folder).mkdir()
        (tmp_path / folder / name).write_bytes(compressed)
    assert read_first_lines(spark, str(tmp_path / "cut"), None).first()[1:] == (
        1,
        ",".join(HEADERS.values()),
    )
    assert get_valid_sales(read_sales(spark, str(tmp_path / "all"))).count() == 40_000


def test_multi_line_read_does_not_stage_raw_text_of_valid_lines(
    spark, tmp_path, monkeypatch
):
    staged_dfs = []
    monkeypatch.setattr(
        file_order,
        "stage",
        lambda df: staged_dfs.append(workspace.stage(df)) or staged_dfs[-1],
    )
    text = csv_text([*map(sale, range(200)), sale(200, city="North\nby")])
    assert (
        get_valid_sales(
            read_sales(spark, write_csv_files(tmp_path, a=text), multi_line=True)
        ).count()
        == 201
    )
    (lines_df,) = (df for df in staged_dfs if "value" in df.columns)
    header, *_, start_line, end_line = text.splitlines()
    assert sorted(
        value for (value,) in lines_df.select("value").dropna().collect()
    ) == sorted([header, start_line, end_line])


@pytest.mark.parametrize(
    "city", ["Northby", "North\n\nby"], ids=["short records", "a long record"]
)
def test_single_scan_finds_rejected_lines_and_multi_line_records(
    spark, tmp_path, monkeypatch, city
):
    staged_dfs, scan_inputs = [], []
    monkeypatch.setattr(
        file_order,
        "stage",
        lambda df: staged_dfs.append(workspace.stage(df)) or staged_dfs[-1],
    )
    for module in (sales_files, long_records):
        monkeypatch.setattr(
            module,
            "stage",
            lambda df: scan_inputs.append(df.inputFiles()) or workspace.stage(df),
        )
    text = (
        csv_text(
            [
                sale(1),
                sale(1),
                {},
                sale(2, invoice_id=None, city=city),
                sale(3, quantity="x"),
            ]
        )
        + "\ncut,short"
    )
    parsed_df = read_sales(
        spark, write_csv_files(tmp_path, a=text, b=""), multi_line=True
    )

    valid_df = get_valid_sales(parsed_df).orderBy("source_seq")
    rejected_df = get_rejected_rows(parsed_df).orderBy("source_seq")
    assert valid_df.select("invoice_id", "city").collect() == [
        *[("A-1", "Northby")] * 2,
        (None, None),
        (None, city),
    ]
    assert rejected_df.select("line", "reason").collect() == [
        (text.splitlines()[-3], "value"),
        ("cut,short", "shape"),
    ]
    staged_files = set(staged_dfs[0].inputFiles())
    assert (
        sum(
            not staged_files.isdisjoint(files)
            for files in [*scan_inputs, rejected_df.inputFiles()]
        )
        == 1
    )


def test_record_embedded_in_quoted_field_is_preserved_in_any_file(spark, tmp_path):
    cities = [
        f"x\n{csv_text([sale(number)], quoting=csv.QUOTE_NONE).splitlines()[1]}\r\ny"
        for number in (8, 9)
    ]
    cities_by_file = {
        "a": ["Ay"] * 3,
        "b": ["Bee", cities[0]],
        "c": ["Cee"],
        "d": [cities[1], "Dee", cities[0]],
    }
    texts = {
        name: "\n" + csv_text(sale(1, city=city) for city in values)
        for name, values in cities_by_file.items()
    }
    df = read_sales(spark, write_csv_files(tmp_path, **texts), multi_line=True).orderBy(
        "source_seq"
    )
    assert df.select("city", "reason").collect() == [
        (city, None) for values in cities_by_file.values() for city in values
    ]
