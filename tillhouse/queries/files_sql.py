"""DuckDB reference SQL for the sales file queries."""

from __future__ import annotations

from tillhouse.queries.inputs_sql import REVENUE, parse_date_sql, parse_time_sql
from tillhouse.sources.sales_files import HEADERS
from tillhouse.tables import SALE_COLUMNS

_CSV_FIELD_PATTERN = '"([^"]|"")*"|[^",]*'
_REQUIRED_HEADERS = str(list(HEADERS.values()))


def _split_csv_sql(line: str) -> str:
    return f"""CASE WHEN regexp_full_match({line}, '({_CSV_FIELD_PATTERN})(,({_CSV_FIELD_PATTERN}))*') THEN
        [if(c LIKE '"%', replace(c[2:-2], '""', '"'), c) FOR c IN regexp_extract_all({line} || ',', '({_CSV_FIELD_PATTERN}),', 1)]
    END"""


def _cast_column_sql(name: str) -> str:
    text_column = f"{name}_text"
    data_type = SALE_COLUMNS[name]
    if name == "invoice_date":
        return parse_date_sql(text_column)
    if name == "invoice_time":
        return parse_time_sql(text_column)
    if data_type == "string":
        return text_column
    pattern = "-?[0-9]+" if data_type == "int" else "-?[0-9]+([.][0-9]+)?"
    return f"CASE WHEN regexp_full_match({text_column}, '{pattern}') THEN try_cast({text_column} AS {data_type}) END"


_TEXT_COLUMNS = ", ".join(
    f"nullif(cells[list_position(titles, '{header}')], '') AS {name}_text"
    for name, header in HEADERS.items()
)
_TYPED_COLUMNS = ", ".join(f"{_cast_column_sql(name)} AS {name}" for name in HEADERS)
_HAS_PARSE_ERROR = " OR ".join(
    f"{name}_text IS NOT NULL AND {name} IS NULL" for name in HEADERS
)

# headers: each file's parsed header line. checked: every data line, typed, with its rejection reason if any.
SALES_FILES = f"""
filled AS (
    SELECT *, line_seq = min(line_seq) OVER (PARTITION BY file_name) AS is_header
    FROM sales_csv_lines WHERE line <> ''
), titled AS (
    SELECT file_name, starts_with(line, chr(65279)) AS has_bom,
        coalesce({_split_csv_sql("if(starts_with(line, chr(65279)), line[2:], line)")}, []) AS titles
    FROM filled WHERE is_header
), headers AS (
    SELECT *, [r FOR r IN {_REQUIRED_HEADERS} IF NOT list_contains(titles, r)] AS missing,
        len([r FOR r IN {_REQUIRED_HEADERS} IF len([t FOR t IN titles IF t = r]) > 1]) AS repeated
    FROM titled
), texts AS (
    SELECT *, {_TEXT_COLUMNS}
    FROM (SELECT *, {_split_csv_sql("line")} AS cells FROM filled WHERE NOT is_header) JOIN headers USING (file_name)
), checked AS (
    SELECT *, CASE WHEN len(missing) + repeated > 0 THEN 'header'
        WHEN len(cells) IS DISTINCT FROM len(titles) THEN 'shape' WHEN {_HAS_PARSE_ERROR} THEN 'value' END AS reason
    FROM (SELECT *, {_TYPED_COLUMNS} FROM texts)
)"""

TYPED_LINES = f"WITH {SALES_FILES} SELECT line_seq, {', '.join(HEADERS)} FROM checked WHERE reason IS NULL"

REJECTED_LINES = f"WITH {SALES_FILES} SELECT line_seq, file_name, line, reason FROM checked WHERE reason IS NOT NULL"

HEADER_AUDIT = f"""
WITH {SALES_FILES}
SELECT file_name, has_bom, nullif(array_to_string(missing, ','), '') AS missing_columns,
    repeated::INT AS repeated_columns,
    len([t FOR t IN titles IF NOT list_contains({_REQUIRED_HEADERS}, t)])::INT AS extra_columns,
    data_lines, len(missing) + repeated = 0 AS usable
FROM headers JOIN (SELECT file_name, count(*) - 1 AS data_lines FROM filled GROUP BY file_name) USING (file_name)
"""

DAILY_REVENUE = f"""
WITH {SALES_FILES}, kept AS (
    SELECT * FROM checked WHERE reason IS NULL
    QUALIFY invoice_id IS NULL OR row_number() OVER (PARTITION BY invoice_id ORDER BY line_seq) = 1
)
SELECT invoice_date AS full_date, count(*) AS invoices, {REVENUE} AS revenue
FROM kept WHERE invoice_date IS NOT NULL GROUP BY invoice_date
"""
