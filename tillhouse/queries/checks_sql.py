"""DuckDB reference SQL for the quality check and audit queries."""

from tillhouse.queries.inputs_sql import FEED, MATCHED, ON_CALENDAR, REVENUE

ROW_CHECK_COUNTS = """
    count(*) AS rows_checked,
    count(*) FILTER (invoice_id IS NULL OR total_amount IS NULL) AS null_values,
    count(*) FILTER (rating < 0 OR rating > 10) AS rating_range,
    count(*) FILTER (quantity <= 0) AS quantity_positive"""
_UNPIVOT_CHECKS = "UNPIVOT (error_count FOR check_name IN (duplicate_invoices, null_values, rating_range, quantity_positive))"
_STATUS = "if(error_count = 0, 'PASSED', 'FAILED')"
_SEVERITY = "CASE WHEN error_count = 0 THEN 'LOW' WHEN check_name = 'rating_range' THEN 'MEDIUM' ELSE 'HIGH' END"

UNDATED_QUALITY_LOG = f"""
WITH counts AS (
    SELECT {ROW_CHECK_COUNTS},
        (SELECT count(*) FROM (SELECT 1 FROM nds_fact_invoice GROUP BY invoice_id HAVING count(*) > 1))
            AS duplicate_invoices
    FROM nds_fact_invoice
)
SELECT list_position(['duplicate_invoices', 'null_values', 'rating_range', 'quantity_positive'], check_name) AS log_id,
    check_name, {_STATUS} AS status, error_count, NULL::VARCHAR AS error_message, {_SEVERITY} AS severity,
    'nds.fact_invoice' AS table_name
FROM counts {_UNPIVOT_CHECKS}
"""

VIOLATIONS = """
WITH shown AS (SELECT invoice_id, invoice_date, branch_id, quantity, total_amount, rating FROM nds_fact_invoice)
SELECT 'duplicate_invoices' AS check_name, 'HIGH' AS severity, * FROM shown
    QUALIFY count(*) OVER (PARTITION BY invoice_id) > 1
UNION ALL SELECT 'null_values', 'HIGH', * FROM shown WHERE invoice_id IS NULL OR total_amount IS NULL
UNION ALL SELECT 'rating_range', 'MEDIUM', * FROM shown WHERE rating < 0 OR rating > 10
UNION ALL SELECT 'quantity_positive', 'HIGH', * FROM shown WHERE quantity <= 0
"""

QUALITY_BY_DAY = f"""
WITH {FEED}, numbered AS (
    SELECT *, row_number() OVER (PARTITION BY arrival_date, invoice_id) AS copy_no
    FROM (SELECT *, make_timestamp(epoch_us(arrived_at))::DATE AS arrival_date FROM landed)
), counts AS (
    SELECT arrival_date, count(*) FILTER (copy_no = 2) AS duplicate_invoices, {ROW_CHECK_COUNTS}
    FROM numbered GROUP BY arrival_date
)
SELECT arrival_date, check_name, rows_checked, error_count, {_STATUS} AS status, {_SEVERITY} AS severity
FROM counts {_UNPIVOT_CHECKS}
"""

LOAD_COUNTS = f"""
WITH {FEED}
SELECT branch_code, count(*) AS rows_read, count(*) FILTER (bad) AS rows_rejected,
    count(*) FILTER (NOT bad AND NOT is_kept) AS rows_repeated, count(*) FILTER (is_kept) AS rows_loaded,
    (sum(total_amount) FILTER (is_kept))::DECIMAL(28, 2) AS revenue_loaded
FROM (SELECT *, source_seq IN (SELECT source_seq FROM kept) AS is_kept FROM screened) GROUP BY branch_code
"""

DUPLICATE_INVOICE_IDS = f"""
WITH {FEED}
SELECT invoice_id, count(*) AS copies,
    count(DISTINCT (invoice_date, invoice_time, branch_code, city, customer_type, gender, payment_method,
        product_line_name, quantity, unit_price, total_amount, tax_amount, cogs, gross_income, rating)) AS versions,
    min(source_seq) AS first_seq, max(source_seq) AS last_seq,
    coalesce(sum(total_amount) FILTER (copy_no > 1), 0)::DECIMAL(28, 2) AS surplus_amount
FROM (SELECT *, row_number() OVER (PARTITION BY invoice_id ORDER BY source_seq) AS copy_no FROM landed)
WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING count(*) > 1
"""

CITY_CONFLICTS = f"""
WITH {FEED}
SELECT branch_code, city, count(*) AS row_count, min(source_seq) AS first_seq,
    rank() OVER (PARTITION BY branch_code ORDER BY min(source_seq)) = 1 AS is_loaded
FROM good WHERE branch_code IS NOT NULL GROUP BY branch_code, city
QUALIFY count(*) OVER (PARTITION BY branch_code) > 1
"""

RELOAD_CHANGES = f"""
WITH {FEED}, pairs AS (
    SELECT invoice_id, k.total_amount AS new_amount, s.total_amount AS old_amount, k.source_seq, s.is_stored,
        k.invoice_date IS DISTINCT FROM s.invoice_date OR k.quantity IS DISTINCT FROM s.quantity
            OR k.unit_price IS DISTINCT FROM s.unit_price OR k.total_amount IS DISTINCT FROM s.total_amount
            OR k.rating IS DISTINCT FROM s.rating AS differs
    FROM kept k FULL JOIN (SELECT *, true AS is_stored FROM nds_fact_invoice) s USING (invoice_id)
)
SELECT invoice_id,
    CASE WHEN count(is_stored) = 0 THEN 'added' WHEN count(source_seq) = 0 THEN 'removed'
        WHEN bool_or(differs) THEN 'changed' END AS change_kind,
    count(is_stored) AS stored_rows, sum(old_amount)::DECIMAL(28, 2) AS old_amount, max(new_amount) AS new_amount
FROM pairs WHERE invoice_id IS NOT NULL GROUP BY invoice_id HAVING change_kind IS NOT NULL
"""

UNMATCHED_IDS = " UNION ALL ".join(f"""
SELECT '{name}' AS dimension, {name}_id AS missing_id, count(*) AS invoices, {REVENUE} AS revenue,
    min(invoice_date) AS first_date, max(invoice_date) AS last_date
FROM nds_fact_invoice ANTI JOIN nds_dim_{name} USING ({name}_id) GROUP BY {name}_id
""" for name in ("branch", "product_line", "payment", "customer_type", "gender"))

LAYER_RECONCILIATION = f"""
WITH {MATCHED}, layered AS (
    SELECT 'nds' AS source, invoice_date, total_amount FROM nds_fact_invoice
    UNION ALL SELECT unnest(['star', 'mart']), invoice_date, total_amount FROM matched
    UNION ALL SELECT 'daily', invoice_date, total_amount FROM matched WHERE {ON_CALENDAR}
)
SELECT layer, date_trunc('month', invoice_date)::DATE AS month_start,
    count(*) FILTER (source = layer) AS row_count,
    coalesce(sum(total_amount) FILTER (source = layer), 0)::DECIMAL(28, 2) AS revenue,
    count(*) FILTER (source = 'nds') - row_count AS rows_lost,
    (coalesce(sum(total_amount) FILTER (source = 'nds'), 0) - revenue)::DECIMAL(28, 2) AS revenue_lost
FROM (SELECT *, unnest(['nds', 'star', 'mart', 'daily']) AS layer FROM layered) GROUP BY layer, month_start
"""
