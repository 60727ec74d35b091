"""DuckDB reference SQL for the extract queries. Empty strings are read back from CSV as null."""

from tillhouse.queries.inputs_sql import (
    MART_COLUMNS,
    MATCHED,
    ON_CALENDAR,
    PRICE_CATEGORY,
    REVENUE,
)

_ROUND_TRIP_COLUMNS = """* REPLACE (
    nullif(invoice_id, '') AS invoice_id, nullif(invoice_time, '') AS invoice_time, nullif(city, '') AS city,
    nullif(product_line_name, '') AS product_line_name, nullif(customer_type, '') AS customer_type,
    nullif(gender, '') AS gender, nullif(payment_method, '') AS payment_method)"""

DASHBOARD_EXTRACTS = f"""
WITH {MATCHED}
SELECT 'detailed_sales' AS extract_name, 13 AS column_count, least(count(*), 10000) AS row_count,
    NULL::DECIMAL(28, 2) AS amount
FROM matched
UNION ALL SELECT 'daily_sales', 2, count(DISTINCT invoice_date), {REVENUE} FROM matched WHERE {ON_CALENDAR}
UNION ALL SELECT 'products', 3, count(*), sum(unit_price)::DECIMAL(28, 2) FROM nds_dim_product_line
UNION ALL SELECT 'branches', 2, count(*), NULL FROM nds_dim_branch
UNION ALL SELECT 'forecast', 5, count(*), sum(predicted_revenue)::DECIMAL(28, 2) FROM ml_sales_forecast
"""

DAILY_SALES = f"""
WITH {MATCHED}
SELECT row_number() OVER (ORDER BY invoice_date) AS row_no, invoice_date AS full_date, {REVENUE} AS revenue
FROM matched WHERE {ON_CALENDAR} GROUP BY invoice_date
"""

PRODUCTS_BY_PRICE = f"""
SELECT row_number() OVER (ORDER BY list_price DESC NULLS FIRST, title NULLS LAST) AS row_no,
    nullif(title, '') AS product_line_name, list_price AS unit_price, {PRICE_CATEGORY} AS price_category
FROM (SELECT product_line_name AS title, unit_price AS list_price FROM nds_dim_product_line)
"""

BRANCH_LIST = "SELECT nullif(branch_code, '') AS branch_code, nullif(city, '') AS city FROM nds_dim_branch"

LOWEST_INVOICES = f"""
WITH {MATCHED} SELECT {_ROUND_TRIP_COLUMNS} FROM (SELECT {MART_COLUMNS} FROM matched ORDER BY ALL NULLS LAST LIMIT 10000)
"""

FULL_MART = f"WITH {MATCHED} SELECT {_ROUND_TRIP_COLUMNS} FROM (SELECT {MART_COLUMNS} FROM matched)"

STORED_FORECASTS = "SELECT * EXCLUDE (forecast_id) FROM ml_sales_forecast"
