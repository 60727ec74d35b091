"""DuckDB SQL equivalents of the time series feature and baseline forecast queries."""

from tillhouse.queries.inputs_sql import (
    CURRENT_FORECAST,
    ramp_cents_sql,
    series_cte_sql,
)

_SERIES = series_cte_sql("branch_id")
_R2 = "if(min(revenue) < max(revenue), 1 - avg(error * error) / var_pop(revenue), NULL)"

_PROFILE = """
profile AS (
    SELECT branch_id, count(*) AS n_days, min(full_date) AS first_date, max(full_date) AS last_date,
        arg_max(revenue, full_date) AS last_revenue, avg(revenue) AS mean_revenue,
        avg(revenue) FILTER (i > n - 7) AS last7_mean,
        stddev_samp(revenue * 100) / nullif(avg(revenue * 100), 0) AS volatility,
        CASE WHEN volatility > 0.25 THEN 14 WHEN volatility > 0.15 THEN 7 ELSE 3 END AS smoothing_rows
    FROM series GROUP BY branch_id
)"""

_SMOOTHED = """
smoothed AS (
    SELECT branch_id, s.full_date, s.revenue, smoothing_rows, avg(near.revenue) AS revenue_smoothed
    FROM series s JOIN profile USING (branch_id) JOIN series near USING (branch_id)
    WHERE near.i BETWEEN s.i - smoothing_rows // 2 AND s.i + (smoothing_rows - 1) // 2
    GROUP BY ALL HAVING count(*) = smoothing_rows
)"""

_RAMP = f"""
bases AS (
    SELECT branch_id, max(full_date) AS last_date, sum(revenue) AS base_sum, count(*) AS base_rows,
        unnest(range(1, 8))::INT AS h
    FROM series WHERE i > greatest(1, n - 7) GROUP BY branch_id
), ramp AS (
    SELECT branch_id, last_date + h AS forecast_date, dayname(last_date + h) AS weekday,
        (({ramp_cents_sql(100)})::BIGINT * 0.01)::DECIMAL(18, 2) AS predicted_revenue,
        (({ramp_cents_sql(85)})::BIGINT * 0.01)::DECIMAL(18, 2) AS lower_bound,
        (({ramp_cents_sql(115)})::BIGINT * 0.01)::DECIMAL(18, 2) AS upper_bound
    FROM bases
)"""

PROFILES = f"WITH {_SERIES}, {_PROFILE} SELECT * FROM profile"

LAG_FEATURES = f"""
WITH {_SERIES}
SELECT branch_id, full_date, revenue, (isodow(full_date) - 1)::INT AS day_of_week, month(full_date)::INT AS month,
    lag(revenue) OVER (PARTITION BY branch_id ORDER BY i) AS revenue_lag_1,
    if(i - 1 <= (n - 1) * 4 // 5, 'train', 'test') AS split
FROM series QUALIFY revenue_lag_1 IS NOT NULL
"""

CENTERED_MEAN = f"""
WITH {series_cte_sql("product_line_id")}
SELECT product_line_id, full_date, revenue, if(i BETWEEN 4 AND n - 3, avg(revenue) OVER frame, NULL) AS revenue_smoothed
FROM series WINDOW frame AS (PARTITION BY product_line_id ORDER BY i ROWS BETWEEN 3 PRECEDING AND 3 FOLLOWING)
"""

ADAPTIVE_SMOOTH = f"WITH {_SERIES}, {_PROFILE}, {_SMOOTHED} SELECT * FROM smoothed"

TREND_TRAINING_ROWS = f"""
WITH {_SERIES}, {_PROFILE}, {_SMOOTHED}, recent AS (
    SELECT *, (row_number() OVER (PARTITION BY branch_id ORDER BY full_date) - 1)::INT AS t,
        count(*) OVER (PARTITION BY branch_id) AS m
    FROM (SELECT * FROM smoothed QUALIFY row_number() OVER (PARTITION BY branch_id ORDER BY full_date DESC) <= 30)
)
SELECT branch_id, full_date, revenue_smoothed, t AS trend, t * t AS trend2,
    (isodow(full_date) - 1)::INT AS day_of_week, (isodow(full_date) > 5)::INT AS is_weekend,
    month(full_date)::INT AS month, ((day(full_date) + 6) // 7)::INT AS week_of_month,
    growth / sum(growth) OVER (PARTITION BY branch_id) AS weight, if(t < m * 4 // 5, 'train', 'test') AS split
FROM (SELECT *, if(m = 1, 1, exp(0.5::DOUBLE * t / (m - 1))) AS growth FROM recent)
"""

NAIVE_SCORES = f"""
WITH {_SERIES}, {_PROFILE}
SELECT branch_id, last7_mean AS predicted, count(*) AS n_test, avg(abs(error)) AS mae, {_R2} AS r2
FROM (SELECT *, revenue - last7_mean AS error FROM series JOIN profile USING (branch_id))
GROUP BY branch_id, last7_mean
"""

RAMP_FORECAST = f"WITH {_SERIES}, {_RAMP} SELECT * FROM ramp"

RAMP_BACKTEST = f"""
WITH {_SERIES}, origins AS (
    SELECT branch_id, full_date AS origin,
        avg(revenue) OVER (PARTITION BY branch_id ORDER BY i ROWS 6 PRECEDING) AS base
    FROM series WHERE i > 1
)
SELECT branch_id, (full_date - origin)::INT AS horizon, count(*) AS n_origins,
    avg(abs(revenue - base * (0.87 + 0.03 * (full_date - origin)))) AS ramp_mae, avg(abs(revenue - base)) AS flat_mae
FROM origins JOIN series USING (branch_id) WHERE full_date - origin BETWEEN 1 AND 7 GROUP BY branch_id, horizon
"""

FORECAST_ACCURACY = f"""
WITH {_SERIES}, {CURRENT_FORECAST}, scored AS (
    SELECT *, (revenue - predicted_revenue)::DOUBLE AS error FROM series JOIN current_forecast USING (branch_id)
    WHERE forecast_date = full_date AND predicted_revenue IS NOT NULL
)
SELECT branch_id, count(*) AS n_days, avg(abs(error)) AS mae, sqrt(avg(error * error)) AS rmse,
    if(bool_or(revenue = 0), NULL, 100 * avg(abs(error / nullif(revenue, 0)))) AS mape, {_R2} AS r2,
    count(*) FILTER (revenue BETWEEN lower_bound AND upper_bound) AS days_in_band
FROM scored GROUP BY branch_id
"""

PUBLISHED_FORECASTS = f"""
WITH {_SERIES}, {_RAMP}, {CURRENT_FORECAST}
SELECT r.* EXCLUDE (weekday), if(forecast_id IS NULL, 'inserted', 'updated') AS outcome
FROM ramp r LEFT JOIN current_forecast USING (branch_id, forecast_date)
UNION ALL
SELECT * EXCLUDE (forecast_id), 'unchanged' FROM current_forecast ANTI JOIN ramp USING (branch_id, forecast_date)
"""
