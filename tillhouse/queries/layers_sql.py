"""DuckDB reference SQL for the queries that rebuild the downstream layers."""

from tillhouse.queries.inputs_sql import (
    MART_COLUMNS,
    MATCHED,
    PAYMENT_TYPE,
    PRICE_CATEGORY,
)

CUSTOMER_DIMENSION = """
SELECT row_number() OVER (ORDER BY customer_type_id, gender_id) AS customer_key, customer_type_id,
    type_name AS customer_type_name, gender_id, gender_name, type_name || '_' || gender_name AS customer_segment
FROM nds_dim_customer_type, nds_dim_gender
"""

STAR_SALES = f"""
WITH {MATCHED}
SELECT invoice_id, strftime(invoice_date, '%Y%m%d')::INT AS date_key, branch_key, product_key, customer_key,
    payment_key, quantity, unit_price, total_amount, tax_amount, gross_income, rating, branch_code,
    product_line_name, {PRICE_CATEGORY} AS price_category, customer_segment, {PAYMENT_TYPE} AS payment_type
FROM matched
JOIN (SELECT branch_id, rank() OVER (ORDER BY branch_id) AS branch_key FROM nds_dim_branch) USING (branch_id)
JOIN (SELECT product_line_id, rank() OVER (ORDER BY product_line_id) AS product_key FROM nds_dim_product_line)
    USING (product_line_id)
JOIN (SELECT payment_id, rank() OVER (ORDER BY payment_id) AS payment_key FROM nds_dim_payment) USING (payment_id)
JOIN ({CUSTOMER_DIMENSION}) USING (customer_type_id, gender_id)
"""

MISSING_DAYS = """
WITH span AS (
    SELECT unnest(generate_series(min(invoice_date), max(invoice_date), INTERVAL 1 DAY))::DATE AS full_date
    FROM nds_fact_invoice
)
SELECT strftime(full_date, '%Y%m%d')::BIGINT AS date_key, full_date, count(invoice_date) AS invoices
FROM span ANTI JOIN dds_dim_date USING (full_date) LEFT JOIN nds_fact_invoice ON invoice_date = full_date
GROUP BY full_date
"""

DETAILED_SALES = f"WITH {MATCHED} SELECT {MART_COLUMNS} FROM matched"

ALL_INVOICES = "SELECT * FROM nds_fact_invoice"
