"""DuckDB SQL equivalents of the revenue and customer reports."""

from tillhouse.queries.inputs_sql import (
    FEED,
    MATCHED,
    ON_CALENDAR,
    PAYMENT_TYPE,
    PRICE_CATEGORY,
    REVENUE,
    RISK_LEVEL,
    RISK_SCORE,
    format_dollars_sql,
    round_half_even_sql,
    ramp_cents_sql,
    risk_case_sql,
)

_MEAN_RATING = f"(({round_half_even_sql('sum(rating) * 100', 'count(rating)')})::BIGINT * 0.01)::VARCHAR"
_RECOMMENDATION = risk_case_sql(
    "'Urgent loyalty programme'", "'Discount coupons'", "'Standard service'"
)

DAILY_REVENUE = f"""
WITH {MATCHED}
SELECT city, product_line_name, invoice_date AS full_date, count(*) AS invoices, coalesce({REVENUE}, 0) AS revenue
FROM matched WHERE invoice_date IS NOT NULL GROUP BY ALL
"""

CUSTOMER_SEGMENTS = f"""
WITH {MATCHED}
SELECT customer_type, gender, coalesce({REVENUE}, 0) AS revenue, avg(rating) AS rating,
    CASE WHEN revenue > 80000 THEN 'Premium' WHEN revenue > 60000 THEN 'Standard' ELSE 'Economy' END AS segment
FROM matched WHERE customer_type IS NOT NULL AND gender IS NOT NULL GROUP BY customer_type, gender
"""

CHURN_RISK = f"""
WITH {MATCHED}
SELECT customer_type, avg(rating) AS avg_rating, count(invoice_id) AS total_orders, avg(total_amount) AS avg_basket,
    {RISK_LEVEL} AS risk_level, {RISK_SCORE} AS risk_score, {_RECOMMENDATION} AS recommendation
FROM matched WHERE customer_type IS NOT NULL GROUP BY customer_type
"""

MONTHLY_CHURN_RISK = f"""
WITH months AS (
    SELECT branch_id, type_name AS customer_type, date_trunc('month', invoice_date)::DATE AS month_start,
        count(invoice_id) AS total_orders, avg(rating) AS avg_rating,
        {RISK_LEVEL} AS risk_level, {RISK_SCORE} AS risk_score
    FROM nds_fact_invoice JOIN nds_dim_customer_type USING (customer_type_id)
    WHERE branch_id IS NOT NULL AND invoice_date IS NOT NULL AND type_name IS NOT NULL GROUP BY 1, 2, 3
)
SELECT *, risk_score - lag(risk_score) OVER (PARTITION BY branch_id, customer_type ORDER BY month_start) AS score_change
FROM months
"""

BRANCH_KPIS = f"""
WITH {MATCHED}
SELECT branch_id, unnest(['Total Revenue', 'Total Transactions', 'Average Receipt', 'Average Rating']) AS metric,
    unnest([
        {format_dollars_sql(f"coalesce({REVENUE}, 0)")},
        count(*)::VARCHAR,
        format('${{:,}}', ({round_half_even_sql("sum(total_amount) * 100", "count(total_amount) * 100")})::BIGINT),
        {_MEAN_RATING}
    ]) AS metric_value
FROM matched GROUP BY branch_id
"""

SALES_CUBE = f"""
WITH {MATCHED}
SELECT grouping(city, product_line_name, month_start)::INT AS rolled_up, city, product_line_name, month_start,
    count(*) AS invoices, {REVENUE} AS revenue, sum(gross_income)::DECIMAL(28, 2) AS gross_income,
    avg(total_amount) AS avg_basket, avg(rating) AS avg_rating
FROM (SELECT *, date_trunc('month', invoice_date)::DATE AS month_start FROM matched)
GROUP BY CUBE (city, product_line_name, month_start) HAVING count(*) > 0
"""

REVENUE_MIX = f"""
WITH {MATCHED}, mix AS (
    SELECT date_trunc('month', invoice_date)::DATE AS month_start, {PRICE_CATEGORY} AS price_category,
        {PAYMENT_TYPE} AS payment_type, customer_type || '_' || gender AS customer_segment,
        count(*) AS invoices, {REVENUE} AS revenue
    FROM matched WHERE {ON_CALENDAR} GROUP BY ALL
)
SELECT *, revenue::DOUBLE / nullif(sum(revenue) OVER (PARTITION BY month_start), 0) AS month_share FROM mix
"""

# KPIs that do not depend on the random forest, computed over the sales in the `kept` CTE.
_HEADLINE_METRICS = f"""latest AS (
    SELECT invoice_date, coalesce(sum(total_amount), 0) AS revenue FROM kept WHERE invoice_date IS NOT NULL
    GROUP BY invoice_date QUALIFY row_number() OVER (ORDER BY invoice_date) > 1 ORDER BY invoice_date DESC LIMIT 7
), next_week AS (
    SELECT sum({ramp_cents_sql(100)})::BIGINT * 0.01 AS amount
    FROM (SELECT sum(revenue) AS base_sum, count(*) AS base_rows, unnest(range(1, 8)) AS h FROM latest)
)
SELECT {format_dollars_sql(REVENUE)} AS total_revenue, count(*)::VARCHAR AS total_transactions,
    {_MEAN_RATING} AS average_rating, (SELECT {format_dollars_sql("amount")} FROM next_week) AS forecast_next_week
FROM kept
"""
LANDED_HEADLINE_METRICS = f"WITH {FEED}, {_HEADLINE_METRICS}"
MART_HEADLINE_METRICS = (
    f"WITH {MATCHED}, kept AS (SELECT * FROM matched), {_HEADLINE_METRICS}"
)

# Sections of the analytics report that do not depend on the random forest.
SECTION_METRICS = f"""
WITH {MATCHED}, latest AS (
    SELECT invoice_date, coalesce(sum(total_amount), 0) AS revenue FROM matched WHERE invoice_date IS NOT NULL
    GROUP BY invoice_date QUALIFY row_number() OVER (ORDER BY invoice_date) > 1 ORDER BY invoice_date DESC LIMIT 7
)
SELECT 'forecast' AS section, 'week' AS item, NULL AS gender, 6.93 * avg(revenue) AS amount, NULL AS label FROM latest
UNION ALL SELECT 'segment', customer_type, gender, revenue::DOUBLE, segment FROM ({CUSTOMER_SEGMENTS})
UNION ALL SELECT 'churn', customer_type, NULL, avg_rating, risk_level FROM ({CHURN_RISK})
"""
