"""CTEs and expressions shared by the DuckDB reference queries."""

from __future__ import annotations


def parse_date_sql(column: str) -> str:
    """Return SQL that parses an ``M/d/yyyy`` or ``yyyy-MM-dd`` string as a date."""
    return f"""CASE
        WHEN regexp_full_match({column}, '[0-9]{{1,2}}/[0-9]{{1,2}}/[0-9]{{4}}') AND {column} NOT LIKE '%/0000'
            THEN try_strptime({column}, '%m/%d/%Y')::DATE
        WHEN regexp_full_match({column}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}') AND {column} NOT LIKE '0000-%'
            THEN try_strptime({column}, '%Y-%m-%d')::DATE
    END"""


def parse_time_sql(column: str) -> str:
    """Return SQL that normalizes an ``H:mm`` string to ``HH:mm:ss``."""
    return f"""CASE WHEN regexp_full_match({column}, '([01]?[0-9]|2[0-3]):[0-5][0-9]')
        THEN strftime(try_strptime({column}, '%H:%M'), '%H:%M:%S') END"""


def round_half_even_sql(numerator: str, denominator: str) -> str:
    """Return SQL that divides two integers and rounds to the nearest integer, with ties to even."""
    num = f"({numerator})::HUGEINT"
    denom = f"nullif({denominator}, 0)"
    quotient = f"(abs({num}) // {denom})"
    twice_rem = f"(abs({num}) % {denom} * 2)"
    return f"sign({num}) * ({quotient} + ({twice_rem} > {denom} OR {twice_rem} = {denom} AND {quotient} % 2 = 1)::INT)"


def format_dollars_sql(amount: str) -> str:
    """Return SQL that formats an amount as a dollar string, such as ``$-1,234.56``."""
    cents = f"(abs({amount}) * 100)::BIGINT"
    return f"format('${{}}{{:,}}.{{:02d}}', if({amount} < 0, '-', ''), {cents} // 100, {cents} % 100)"


def risk_case_sql(high: str, medium: str, low: str) -> str:
    """Return SQL that selects the high, medium or low risk value based on a group's exact mean rating."""
    return f"""CASE WHEN sum(rating) < 6 * count(rating) THEN {high}
        WHEN sum(rating) < 7 * count(rating) THEN {medium} ELSE {low} END"""


RISK_LEVEL = risk_case_sql("'High'", "'Medium'", "'Low'")
RISK_SCORE = risk_case_sql("80", "50", "20")
PRICE_CATEGORY = "CASE WHEN list_price < 30 THEN 'Budget' WHEN list_price < 70 THEN 'Medium' ELSE 'Premium' END"
PAYMENT_TYPE = "CASE WHEN payment_method IN ('Ewallet', 'Credit card') THEN 'Digital' ELSE 'Cash' END"

# landed: empty strings as null. screened: parsed, with errors flagged. good: valid rows. kept: first row per invoice.
FEED = f"""
landed AS (
    SELECT * REPLACE (
        nullif(invoice_id, '') AS invoice_id, nullif(invoice_date, '') AS invoice_date,
        nullif(invoice_time, '') AS invoice_time, nullif(branch_code, '') AS branch_code,
        nullif(city, '') AS city, nullif(customer_type, '') AS customer_type, nullif(gender, '') AS gender,
        nullif(payment_method, '') AS payment_method, nullif(product_line_name, '') AS product_line_name)
    FROM raw_sales
), screened AS (
    SELECT * EXCLUDE (read_day, read_time) REPLACE (read_day AS invoice_date, read_time AS invoice_time),
        invoice_date IS NOT NULL AND read_day IS NULL OR invoice_time IS NOT NULL AND read_time IS NULL AS bad
    FROM (SELECT *, {parse_date_sql("invoice_date")} AS read_day, {parse_time_sql("invoice_time")} AS read_time FROM landed)
), good AS (
    SELECT * FROM screened WHERE NOT bad
), kept AS (
    SELECT * FROM good
    QUALIFY invoice_id IS NULL OR row_number() OVER (PARTITION BY invoice_id ORDER BY source_seq) = 1
)"""

# members: the first valid row for each distinct value of the five dimensions. Must follow FEED in the WITH clause.
MEMBERS = """
mentions AS (
    SELECT 'branch' AS dimension, branch_code AS member, source_seq, city, NULL AS unit_price FROM good
    UNION ALL SELECT 'product_line', product_line_name, source_seq, NULL, unit_price FROM good
    UNION ALL SELECT 'payment', payment_method, source_seq, NULL, NULL FROM good
    UNION ALL SELECT 'customer_type', customer_type, source_seq, NULL, NULL FROM good
    UNION ALL SELECT 'gender', gender, source_seq, NULL, NULL FROM good
), members AS (
    SELECT *, row_number() OVER (PARTITION BY dimension ORDER BY source_seq) AS member_id
    FROM (SELECT * FROM mentions QUALIFY row_number() OVER (PARTITION BY dimension, member ORDER BY source_seq) = 1)
)"""

# matched: the stored invoices inner-joined to all five dimensions, with the dimension attributes.
MATCHED = """
matched AS (
    SELECT f.*, branch_code, city, product_line_name, p.unit_price AS list_price,
        type_name AS customer_type, gender_name AS gender, payment_method
    FROM nds_fact_invoice f
    JOIN nds_dim_branch USING (branch_id)
    JOIN nds_dim_product_line p USING (product_line_id)
    JOIN nds_dim_customer_type USING (customer_type_id)
    JOIN nds_dim_gender USING (gender_id)
    JOIN nds_dim_payment USING (payment_id)
)"""

MART_COLUMNS = """invoice_id, invoice_date, invoice_time, city, product_line_name, customer_type, gender,
    payment_method, quantity, unit_price, total_amount, gross_income, rating"""
ON_CALENDAR = "invoice_date IN (SELECT full_date FROM dds_dim_date)"
REVENUE = "sum(total_amount)::DECIMAL(28, 2)"

# current_forecast: the latest stored forecast for each branch and date.
CURRENT_FORECAST = """
current_forecast AS (
    SELECT * FROM ml_sales_forecast WHERE branch_id IS NOT NULL AND forecast_date IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY branch_id, forecast_date ORDER BY forecast_id DESC) = 1
)"""


def series_cte_sql(key: str) -> str:
    """Return the ``series`` CTE: daily revenue per key, with 1-based row number ``i`` and series length ``n``."""
    return f"""
series AS (
    SELECT {key}, invoice_date AS full_date, {REVENUE} AS revenue,
        row_number() OVER (PARTITION BY {key} ORDER BY invoice_date) AS i, count(*) OVER (PARTITION BY {key}) AS n
    FROM nds_fact_invoice
    WHERE {key} IS NOT NULL AND invoice_date IS NOT NULL AND total_amount IS NOT NULL
    GROUP BY {key}, invoice_date
)"""


def ramp_cents_sql(percent: int) -> str:
    """Return SQL for ``percent`` of the day-``h`` ramp forecast in whole cents (baseline ``base_sum / base_rows``)."""
    numerator = f"(base_sum * 100)::HUGEINT * (87 + 3 * h) * {percent}"
    return f"sign(base_sum) * ((2 * abs({numerator}) + 10000 * base_rows) // (20000 * base_rows))"
