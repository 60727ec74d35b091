"""Synthetic test data. Much of the text is deliberately malformed."""

from __future__ import annotations

import csv
import io
import random
from collections.abc import Iterable, Mapping, Sequence
from datetime import date, datetime, timedelta, timezone
from decimal import Decimal
from functools import cache
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from tillhouse import tables
from tillhouse.sources.sales_files import HEADERS
from tillhouse.tables import Table

MONDAY = date(2024, 1, 1)
BOM = "\N{BYTE ORDER MARK}"
EDGE_CASE_TEXTS = (
    "a,b",
    'Frames 12" and up',
    '"quoted"',
    '"',
    "Hooks\\rails\\",
    '\\"',
    "two\nlines",
    "windows\r\nbreak",
    "lone\rreturn",
    " outer spaces ",
    "#hash",
    "Caf\N{LATIN SMALL LETTER E WITH ACUTE}",
    "Cafe\N{COMBINING ACUTE ACCENT}",
    "茶器と箸 🎈",
    "null",
    "long, " * 400,
)

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
    tables.MONEY_TYPE: pa.decimal128(18, 2),
    tables.RATING_TYPE: pa.decimal128(4, 1),
}


def day(offset: int) -> date:
    """Return the date ``offset`` days after the first Monday of 2024."""
    return MONDAY + timedelta(offset)


def sale(source_seq: int, **changes: object) -> dict:
    """Build a valid raw sales row with the given field overrides."""
    return {
        "source_seq": source_seq,
        "invoice_id": f"A-{source_seq}",
        "invoice_date": "1/5/2024",
        "invoice_time": "9:08",
        "branch_code": "B1",
        "city": "Northby",
        "customer_type": "Member",
        "gender": "Female",
        "payment_method": "Cash",
        "product_line_name": "Tea",
        "quantity": 2,
        "unit_price": "5.00",
        "total_amount": "10.50",
        "tax_amount": "0.50",
        "cogs": "10.00",
        "gross_income": "0.50",
        "rating": "7.0",
        "arrived_at": datetime(2024, 1, 5, 12, tzinfo=timezone.utc),
        **changes,
    }


def make_invoice(invoice_id: str | None, **changes: object) -> dict:
    """Build a valid invoice fact row with the given field overrides. Dimension keys default to 1."""
    dimension_ids = {dimension.id_column: 1 for dimension in tables.DIMENSIONS}
    return {
        **sale(0),
        **dimension_ids,
        "invoice_id": invoice_id,
        "invoice_date": day(4),
        "invoice_time": "09:08:00",
        **changes,
    }


def make_arrow_table(table: Table, rows: Iterable[Mapping]) -> pa.Table:
    """Build an Arrow table with the schema of ``table``. Decimals may be given as strings or integers."""
    rows, columns = list(rows), {}
    for name, data_type in table.columns.items():
        values = [row.get(name) for row in rows]
        if data_type.startswith("decimal"):
            values = [None if value is None else Decimal(value) for value in values]
        columns[name] = pa.array(values, _ARROW_TYPES[data_type])
    return pa.table(columns)


def make_df(spark: SparkSession, table: Table, rows: Iterable[Mapping]) -> DataFrame:
    """Build a DataFrame with the schema of ``table``."""
    return spark.createDataFrame(make_arrow_table(table, rows))


def make_series_df(spark: SparkSession, **revenues: Sequence) -> DataFrame:
    """Build one daily revenue series per keyword argument, using its name as the ``shop`` key."""
    rows = [
        (shop, day(i), Decimal(value))
        for shop, values in revenues.items()
        for i, value in enumerate(values)
    ]
    return spark.createDataFrame(
        rows, f"shop string, full_date date, revenue {tables.MONEY_SUM_TYPE}"
    )


def write_tables(folder: Path, rows_by_table: Mapping[Table, Iterable[Mapping]]) -> str:
    """Write each table as one Parquet file and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for table, rows in rows_by_table.items():
        pq.write_table(make_arrow_table(table, rows), folder / f"{table.name}.parquet")
    return str(folder)


def csv_text(
    sales: Iterable[Mapping], columns: Sequence[str] = tuple(HEADERS), **dialect: object
) -> str:
    """Serialize raw sales rows as CSV text with a header row."""
    buffer = io.StringIO()
    writer = csv.writer(buffer, **{"lineterminator": "\n", **dialect})
    writer.writerow(HEADERS.get(name, name) for name in columns)
    writer.writerows([row.get(name) for name in columns] for row in sales)
    return buffer.getvalue()


def write_csv_files(folder: Path, **texts: str) -> str:
    """Write each text to a CSV file named after its keyword and return the folder."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, text in texts.items():
        (folder / f"{name}.csv").write_bytes(text.encode())
    return str(folder)


@cache
def odd_rows() -> dict[Table, list[dict]]:
    """Build rows for a small warehouse and two input batches, with dirty data and hard-to-fit time series."""
    rng = random.Random(7)

    def make_dimension_rows(table: Table, *rows: tuple) -> list[dict]:
        return [dict(zip(table.columns, row)) for row in rows]

    prices = ["29.99", "30.00", "69.99", "70.00", None, "30.00"]
    named_products = [
        (10 + 3 * i, name, prices[i % len(prices)])
        for i, name in enumerate(EDGE_CASE_TEXTS)
    ]
    invoices = _edge_case_invoices(rng)
    return {
        tables.BRANCHES: make_dimension_rows(
            tables.BRANCHES,
            *(
                (i, f"B{i}", rng.choice(["Northby", "northby", "Port, East", "", None]))
                for i in range(1, 19)
            ),
            (-4, None, "Nowhere"),
            (25, "", "Blank"),
        ),
        tables.PRODUCT_LINES: make_dimension_rows(
            tables.PRODUCT_LINES,
            (1, "Tea", 5),
            (2, None, 30),
            (3, "", 30),
            (4, None, None),
            *named_products,
        ),
        tables.PAYMENTS: make_dimension_rows(
            tables.PAYMENTS,
            (1, "Cash"),
            (2, "Ewallet"),
            (4, "Credit card"),
            (5, "ewallet"),
            (9, None),
        ),
        tables.CUSTOMER_TYPES: make_dimension_rows(
            tables.CUSTOMER_TYPES, (1, "Member"), (2, "member"), (5, "Mute"), (7, None)
        ),
        tables.GENDERS: make_dimension_rows(
            tables.GENDERS, (1, "Female"), (3, "Male"), (4, None)
        ),
        tables.CALENDAR: [
            {"date_key": int(f"{day(i):%Y%m%d}"), "full_date": day(i)}
            for i in range(-10, 200)
            if i not in (20, 59)
        ],
        tables.INVOICES: invoices,
        tables.STORED_FORECASTS: _edge_case_forecasts(rng),
        tables.RAW_SALES: _edge_case_sales(rng, invoices),
        tables.SALES_LINES: _edge_case_lines(rng),
    }


def _random_amount(rng: random.Random, low: int, high: int) -> Decimal:
    return Decimal(rng.randint(low * 100, high * 100)) / 100


def _edge_case_invoices(rng: random.Random) -> list[dict]:
    series_by_branch = {
        1: {i: _random_amount(rng, 10, 900) for i in range(70) if i % 11},
        2: {i: _random_amount(rng, 480, 520) for i in range(45)},
        3: {i: _random_amount(rng, 330, 670) for i in range(50)},
        4: dict.fromkeys(range(40), "0.10"),
        5: {3: 12},
        6: {3: 12, 40: 15},
        7: {0: 85, 1: 100, 2: 115},
        8: {29: 4000, 30: "9000.50", 33: 100, 70: 7000},
        9: {7 * i: _random_amount(rng, 100, 130) for i in range(26)},
        10: {i: 3000 - 100 * i for i in range(31)},
        11: {i: _random_amount(rng, -300, -100) for i in range(30)},
        12: {i: (50, -50, 0)[i % 3] for i in range(27)},
        13: {i: _random_amount(rng, 10**9, 2 * 10**9) for i in range(28, 33)},
        14: {i: _random_amount(rng, 90, 110) for i in range(24)},
        15: {i: _random_amount(rng, 90, 110) for i in range(23)},
        16: {i: _random_amount(rng, 90, 110) for i in range(10)},
        17: {0: 1, 1: "0.05"},
        30: {i: _random_amount(rng, 1, 50) for i in range(9)},
    }
    rows = [
        make_invoice(
            f"S-{branch}-{offset}",
            branch_id=branch,
            invoice_date=day(offset),
            total_amount=amount,
        )
        for branch, series in series_by_branch.items()
        for offset, amount in series.items()
    ]
    for i in range(400):
        customer_type = rng.choice([1, 1, 2, 5, 7, 8])
        row = make_invoice(
            rng.choice([f"N-{i}", f"N-{i}", f"n-{i // 2} ", "VOID", ""]),
            invoice_date=rng.choice([day(rng.randrange(70))] * 30 + [date(2021, 1, 1)]),
            branch_id=rng.choice([1, 1, 18, -4, 25, 31]),
            product_line_id=rng.choice([1, 2, 3, 4, 500, *range(10, 58, 3)]),
            payment_id=rng.choice([1, 2, 4, 5, 9, 9, 3]),
            customer_type_id=customer_type,
            gender_id=rng.choice([1, 1, 3, 3, 4, 2]),
            quantity=rng.randint(-1, 9),
            total_amount=_random_amount(rng, -20, 300),
            rating=(
                None
                if customer_type == 5
                else rng.choice(["-0.1", 0, "5.9", 6, 7, "8.5", 10, "10.1"])
            ),
        )
        row = {
            name: None if rng.random() < 0.04 else value for name, value in row.items()
        }
        rows += [row] * rng.choice([1] * 9 + [3])
    rows += [{}, make_invoice("NO-AMOUNT", invoice_date=day(150), total_amount=None)]
    rng.shuffle(rows)
    return rows


def _edge_case_forecasts(rng: random.Random) -> list[dict]:
    rows = [{}]
    for _ in range(400):
        prediction = _random_amount(rng, 0, 600)
        row = {
            "branch_id": rng.choice([1, 2, 3, 4, 12, 16]),
            "forecast_date": day(rng.randrange(55)),
            "predicted_revenue": prediction,
            "lower_bound": rng.choice([prediction - 100, prediction + 300, "0.10"]),
            "upper_bound": rng.choice([prediction + 100, prediction + 100, "0.10"]),
        }
        rows.append(
            {
                name: None if rng.random() < 0.06 else value
                for name, value in row.items()
            }
        )
    return [
        {**row, "forecast_id": forecast_id}
        for row, forecast_id in zip(rows, rng.sample(range(-50, 900), len(rows)))
    ]


_DATES = (
    *(
        "02/29/2024",
        "2024-02-29",
        "2021-01-01",
        "",
        None,
        "2/30/2024",
        "2023-02-29",
        "2024-1-5",
        "1/5/24",
    ),
    *(
        " 1/5/2024",
        "1/5/2024 ",
        "2024-01-05T10:00",
        "13/1/2024",
        "0/0/0000",
        "1/1/0000",
        "45407",
        "１/5/2024",
    ),
)
_TIMES = (
    "0:00",
    "09:08",
    "23:59",
    "",
    None,
    "24:00",
    "9:60",
    "9:8",
    "1:05 PM",
    "09:08:00",
    " 9:08",
    "009:08",
)


def _edge_case_sales(rng: random.Random, invoices: Sequence[Mapping]) -> list[dict]:
    rows = [sale(0, invoice_id="S-5-3", invoice_date="1/4/2024", total_amount=12)]
    for i in range(600):
        sale_date = day(rng.randrange(40))
        row = sale(
            0,
            invoice_id=rng.choice([f"R-{i}"] * 5 + [f"R-{i // 3}", "VOID", ""]),
            invoice_date=rng.choice(
                [f"{sale_date.month}/{sale_date.day}/2024", str(sale_date)] * 4
                + [rng.choice(_DATES)]
            ),
            invoice_time=rng.choice(["9:08"] * 9 + [rng.choice([*_TIMES, "9:08\n"])]),
            branch_code=rng.choice(["B1", "B1", "B2", "b1", "B1 ", "New", ""]),
            city=rng.choice(["Northby", "Northby", "Southby", ""]),
            customer_type=rng.choice(["Member", "member", "Guest", ""]),
            gender=rng.choice(["Female", "Male", "Other"]),
            payment_method=rng.choice(
                ["Cash", "Ewallet", "Credit card", "Credit card ", "Voucher"]
            ),
            product_line_name=rng.choice(["Tea", "Coffee", "", *EDGE_CASE_TEXTS]),
            quantity=rng.randint(-1, 9),
            unit_price=rng.choice(["29.99", 30, 70]),
            total_amount=_random_amount(rng, -20, 300),
            rating=rng.choice(["-0.1", 0, "6.5", 10, "10.1"]),
        )
        if rng.random() < 0.1:
            row["invoice_id"] = rng.choice(invoices).get("invoice_id")
        row = {
            name: None if rng.random() < 0.03 else value for name, value in row.items()
        }
        midnight = datetime(
            sale_date.year, sale_date.month, sale_date.day, tzinfo=timezone.utc
        )
        row["arrived_at"] = midnight + timedelta(
            hours=rng.choice([9, 24, 24, 200]), microseconds=-(i % 2)
        )
        rows += [row] * rng.choice([1] * 9 + [2])
    source_seqs = rng.sample(range(-(2**40), 2**50), len(rows))
    return [
        {**row, "source_seq": source_seq} for row, source_seq in zip(rows, source_seqs)
    ]


def _edge_case_lines(rng: random.Random) -> list[dict]:
    single_line_texts = [text for text in EDGE_CASE_TEXTS if text.isprintable()]
    numeric_strings = (
        *(
            "1.005",
            "-1.005",
            "0.004",
            "-0",
            "007",
            "9999999999999999.994",
            "9999999999999999.995",
            "0" * 60 + "1",
        ),
        *(
            "12,50",
            "$18.40",
            "1e3",
            "+1",
            "1.",
            ".5",
            " 1",
            "NaN",
            "1" * 20,
            "2147483647",
            "2147483648",
            "999.95",
            "",
        ),
    )
    edge_case_rows = [
        *(sale(0, invoice_date=text) for text in _DATES),
        *(sale(0, invoice_time=text) for text in _TIMES),
        *(
            sale(0, **{name: text})
            for name in ("quantity", "cogs", "rating")
            for text in numeric_strings
        ),
    ]

    def make_random_sales(count: int) -> list[dict]:
        return [
            sale(
                rng.randrange(150),
                invoice_date=str(day(rng.randrange(9))),
                product_line_name=rng.choice(single_line_texts),
                total_amount=rng.choice([_random_amount(rng, -5, 90), None]),
                **rng.choice([{}] * 6 + [{"invoice_id": None}]),
            )
            for _ in range(count)
        ]

    header, valid_line = csv_text([sale(1)]).splitlines()
    malformed_lines = [
        header,
        "",
        " ",
        valid_line + ",",
        valid_line[:20],
        valid_line + '"',
        '"' + valid_line,
        valid_line.replace("Tea", '"T"ea'),
    ]
    columns = list(HEADERS)
    files = {
        "plain.csv": csv_text([*make_random_sales(30), *edge_case_rows])
        + "\n".join([*malformed_lines, "," * 15, '"x,' * 5001]),
        "reordered/extra.csv": "\n\n"
        + csv_text(make_random_sales(30), ["Till", *reversed(columns), "Till", ""]),
        "quoted.csv": BOM + csv_text(make_random_sales(30), quoting=csv.QUOTE_ALL),
        "lacking.csv": csv_text(make_random_sales(3), [*columns[2:], "date", " Date"]),
        "twice.csv": csv_text(
            make_random_sales(3), [*columns, "city", "city", "rating"]
        ),
        "open quote.csv": '"' + csv_text(make_random_sales(3)),
        "header only.csv": BOM + header,
        "blank.csv": "\n",
    }
    lines_by_file = {name: text.split("\n") for name, text in files.items()}
    file_order = [name for name, lines in lines_by_file.items() for _ in lines]
    rng.shuffle(file_order)
    rows = [
        {"line_seq": 3 * i - 50, "file_name": name, "line": lines_by_file[name].pop(0)}
        for i, name in enumerate(file_order)
    ]
    return rng.sample(rows, len(rows))
