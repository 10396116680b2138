"""Reference SQL (DuckDB dialect) for each monitor's results after all rows have been processed."""

from tillwatch.operators.sql import (
    ACTUALS_CTE,
    FIRST_LAST_CTE,
    FAMILY_ROWS_CTE,
    FORECASTS_CTE,
    IS_MONITORED,
    IS_UNUSUAL,
    RUN_DATE,
    percent,
)

STREAM_UNUSUAL_FORECAST_ALERTS = f"""
SELECT DISTINCT created_at::DATE AS alert_date, restaurant, forecast_date, created_at, total_gross,
       percentage_difference
FROM predictions
WHERE restaurant IN (SELECT restaurant FROM watch_list) AND created_at IS NOT NULL AND {IS_UNUSUAL}
"""

STREAM_FORECAST_DRIFT = f"""
WITH {FIRST_LAST_CTE}
SELECT *, {percent("last_total_gross::DECIMAL(28, 2) - first_total_gross", "first_total_gross")} AS drift_pct
FROM ends
"""

STREAM_FAMILY_FRESHNESS = f"""
WITH {FAMILY_ROWS_CTE}
SELECT family, restaurant, count(*) AS row_count, max(created_at) AS last_created_at,
       max(forecast_date) AS furthest_date, (max(created_at) >= {RUN_DATE}) IS NOT TRUE AS stale
FROM family_rows WHERE {IS_MONITORED} GROUP BY family, restaurant
"""

STREAM_SALES_VS_FORECAST = f"""
WITH {ACTUALS_CTE}, {FORECASTS_CTE}
SELECT restaurant, day AS gastronomic_day, actual, forecast,
       abs({percent("actual - forecast", "forecast")}) AS abs_pct_error
FROM actuals FULL JOIN forecasts USING (restaurant, day)
"""

STREAM_HOURLY_SALES = """
SELECT restaurant, date_trunc('hour', sold_at) AS hour_start, count(*) AS line_count, sum(total_net) AS total_net
FROM (SELECT DISTINCT * EXCLUDE (created_at) FROM sales_data)
WHERE restaurant IS NOT NULL AND sold_at IS NOT NULL
GROUP BY ALL
"""

STREAM_FORECAST_RUNS = """
WITH marked AS (
    SELECT *, created_at > lag(created_at) OVER (PARTITION BY restaurant ORDER BY created_at) + INTERVAL 5 MINUTE
              AS after_gap
    FROM predictions WHERE restaurant IS NOT NULL AND created_at IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (after_gap) OVER (PARTITION BY restaurant ORDER BY created_at) AS run FROM marked
)
SELECT restaurant, min(created_at) AS started_at, max(created_at) AS ended_at, count(*) AS row_count,
       min(forecast_date) AS first_date, max(forecast_date) AS last_date,
       count(*) - count(total_gross) AS null_amount_rows
FROM numbered GROUP BY restaurant, run
"""

STREAM_OVERRIDE_FOLLOWUPS = """
SELECT entry.id AS override_id, model.id AS prediction_id, restaurant, forecast_date,
       entry.total_gross AS user_gross, model.total_gross AS model_gross,
       entry.created_at AS entered_at, model.created_at AS model_created_at
FROM user_predictions AS entry JOIN predictions AS model USING (restaurant, forecast_date)
WHERE model.created_at > entry.created_at AND model.created_at <= entry.created_at + INTERVAL 24 HOUR
  AND abs(model.total_gross::DECIMAL(28, 2) - entry.total_gross) * 2 > abs(entry.total_gross)
"""
