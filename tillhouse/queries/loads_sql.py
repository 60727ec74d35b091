"""DuckDB SQL equivalents of the sales load queries."""

from tillhouse.queries.inputs_sql import (
    FEED,
    MATCHED,
    MEMBERS,
    PAYMENT_TYPE,
    PRICE_CATEGORY,
    REVENUE,
)

# Defines `added`: the rows of `kept` whose invoice_id is not yet in the invoice fact table.
_NEW_INVOICES_CTE = (
    "added AS (SELECT * FROM kept ANTI JOIN nds_fact_invoice USING (invoice_id))"
)

SALE_CALENDAR = f"""
WITH {FEED}
SELECT source_seq, invoice_date, invoice_time, bad AS unreadable,
    strftime(invoice_date, '%Y%m%d')::INT AS date_key, (isodow(invoice_date) - 1)::INT AS day_of_week,
    dayname(invoice_date) AS weekday, (isodow(invoice_date) > 5)::INT AS is_weekend,
    month(invoice_date)::INT AS month, ((day(invoice_date) + 6) // 7)::INT AS week_of_month
FROM screened
"""

BRANCH_DIMENSION = f"""
WITH {FEED}, {MEMBERS}
SELECT member_id AS branch_id, member AS branch_code, city FROM members WHERE dimension = 'branch'
"""

PRODUCT_LINE_DIMENSION = f"""
WITH {FEED}, {MEMBERS}
SELECT member_id AS product_line_id, member AS product_line_name, unit_price, {PRICE_CATEGORY} AS price_category
FROM (SELECT *, unit_price AS list_price FROM members) WHERE dimension = 'product_line'
"""

LOOKUP_DIMENSIONS = f"""
WITH {FEED}, {MEMBERS}
SELECT dimension, member_id, member, if(dimension = 'payment', {PAYMENT_TYPE}, NULL) AS payment_type
FROM (SELECT *, member AS payment_method FROM members) WHERE dimension IN ('payment', 'customer_type', 'gender')
"""

NORMALIZED_INVOICES = f"""
WITH {FEED}, {MEMBERS}
SELECT k.source_seq, invoice_id, invoice_date, invoice_time, b.member_id AS branch_id,
    c.member_id AS customer_type_id, g.member_id AS gender_id, m.member_id AS payment_id,
    p.member_id AS product_line_id, quantity, k.unit_price, total_amount, tax_amount, cogs, gross_income, rating
FROM kept k
JOIN members b ON b.dimension = 'branch' AND b.member IS NOT DISTINCT FROM branch_code
JOIN members c ON c.dimension = 'customer_type' AND c.member IS NOT DISTINCT FROM customer_type
JOIN members g ON g.dimension = 'gender' AND g.member IS NOT DISTINCT FROM gender
JOIN members m ON m.dimension = 'payment' AND m.member IS NOT DISTINCT FROM payment_method
JOIN members p ON p.dimension = 'product_line' AND p.member IS NOT DISTINCT FROM product_line_name
"""

MERGED_DIMENSIONS = f"""
WITH {FEED}, {MEMBERS}, known AS (
    SELECT 'branch' AS dimension, branch_code AS member, branch_id AS member_id, city, NULL AS unit_price
    FROM nds_dim_branch
    UNION ALL SELECT 'product_line', product_line_name, product_line_id, NULL, unit_price FROM nds_dim_product_line
    UNION ALL SELECT 'payment', payment_method, payment_id, NULL, NULL FROM nds_dim_payment
    UNION ALL SELECT 'customer_type', type_name, customer_type_id, NULL, NULL FROM nds_dim_customer_type
    UNION ALL SELECT 'gender', gender_name, gender_id, NULL, NULL FROM nds_dim_gender
), fresh AS (
    SELECT * FROM members m ANTI JOIN known k ON m.dimension = k.dimension AND m.member IS NOT DISTINCT FROM k.member
)
SELECT *, false AS is_new FROM known
UNION ALL
SELECT dimension, member, coalesce(highest, 0) + row_number() OVER (PARTITION BY dimension ORDER BY source_seq),
    city, unit_price, true
FROM fresh LEFT JOIN (SELECT dimension, max(member_id) AS highest FROM known GROUP BY dimension) USING (dimension)
"""

MERGED_INVOICES = f"""
WITH {FEED}, {_NEW_INVOICES_CTE}
SELECT invoice_id, invoice_date, branch_code, product_line_name, quantity, total_amount, rating, false AS is_new
FROM nds_fact_invoice
LEFT JOIN nds_dim_branch USING (branch_id) LEFT JOIN nds_dim_product_line USING (product_line_id)
UNION ALL
SELECT invoice_id, invoice_date, branch_code, product_line_name, quantity, total_amount, rating, true FROM added
"""

MERGED_BRANCH_REVENUE = f"""
WITH {FEED}, {_NEW_INVOICES_CTE}, sides AS (
    SELECT branch_code, invoice_date, total_amount, false AS is_new
    FROM nds_fact_invoice JOIN nds_dim_branch USING (branch_id)
    UNION ALL SELECT branch_code, invoice_date, total_amount, true FROM added
)
SELECT branch_code, invoice_date AS full_date, count(*) AS invoices, {REVENUE} AS revenue,
    CASE WHEN bool_and(is_new) THEN 'inserted' WHEN bool_or(is_new) THEN 'updated' ELSE 'unchanged' END AS outcome
FROM sides WHERE branch_code IS NOT NULL AND invoice_date IS NOT NULL GROUP BY branch_code, invoice_date
"""

EXTENDED_LAYERS = f"""
WITH {FEED}, {_NEW_INVOICES_CTE}, {MATCHED}, sides AS (
    SELECT invoice_date, total_amount, false AS is_new FROM matched
    UNION ALL SELECT invoice_date, total_amount, true FROM added
)
SELECT invoice_date AS full_date, count(*) FILTER (NOT is_new) AS stored_invoices,
    count(*) FILTER (is_new) AS added_invoices, {REVENUE} AS revenue, count(*) AS mart_invoices, revenue AS mart_revenue
FROM sides GROUP BY invoice_date
"""
