"""Plain SQL (DuckDB dialect) equivalents of the daily reports for their default dates."""

from tillwatch.operators.sql import (
    ACTUALS_CTE,
    DRIFT_PCT,
    FIRST_LAST_CTE,
    FAMILY_ROWS_CTE,
    FORECASTS_CTE,
    IS_MONITORED,
    IS_UNUSUAL,
    RUN_DATE,
    WATCHED_CTE,
    percent,
    rounded_percent,
)

RECENT_USER_OVERRIDES = f"""
WITH {WATCHED_CTE}
SELECT row_number() OVER (ORDER BY forecast_date NULLS LAST, ord, created_at, id) AS sn,
       forecast_date, restaurant, total_gross AS user_prediction, comment_text, created_at
FROM user_predictions JOIN watched USING (restaurant)
WHERE created_at > ({RUN_DATE} - 1) + TIME '01:01'
"""

_NAMED_RULES_CTE = """
names AS (
    SELECT id AS restaurant_id, restaurant_name AS restaurant
    FROM restaurants WHERE restaurant_name IN (SELECT restaurant FROM watch_list)
),
live AS (SELECT * FROM opening_hours JOIN names USING (restaurant_id)),
base AS (SELECT * FROM opening_hours_baseline JOIN names USING (restaurant_id))"""

_SAME_START = """live.restaurant = base.restaurant
    AND live.day_of_week IS NOT DISTINCT FROM base.day_of_week
    AND live.start_date IS NOT DISTINCT FROM base.start_date"""

_SAME_RULE = f"""{_SAME_START}
    AND live.end_date IS NOT DISTINCT FROM base.end_date
    AND live.start_hour IS NOT DISTINCT FROM base.start_hour
    AND live.end_hour IS NOT DISTINCT FROM base.end_hour"""

OPENING_HOURS_CHANGES = f"""
WITH {_NAMED_RULES_CTE}
SELECT start_hour, end_hour, start_date, end_date, restaurant, day_of_week
FROM live WHERE NOT EXISTS (SELECT 1 FROM base WHERE {_SAME_RULE})
"""

OPENING_HOURS_REMOVED = f"""
WITH {_NAMED_RULES_CTE}
SELECT restaurant, day_of_week, start_date, end_date, start_hour, end_hour,
       if(EXISTS (SELECT 1 FROM live WHERE {_SAME_START}), 'edited', 'removed') AS change_kind
FROM base WHERE NOT EXISTS (SELECT 1 FROM live WHERE {_SAME_RULE})
"""

FORECAST_FRESHNESS_MATRIX = f"""
WITH {FAMILY_ROWS_CTE},
last_runs AS (
    SELECT restaurant,
           max(created_at) FILTER (family = 'daily') AS daily,
           max(created_at) FILTER (family = 'hourly') AS hourly,
           max(created_at) FILTER (family = 'supergroup') AS supergroup,
           max(created_at) FILTER (family = 'product_mix') AS product_mix,
           max(created_at) FILTER (family = 'type') AS order_type
    FROM family_rows WHERE {IS_MONITORED} GROUP BY restaurant
)
SELECT row_number() OVER (
           ORDER BY coalesce(daily, hourly, supergroup, product_mix, order_type) DESC NULLS FIRST, restaurant
       ) AS sn,
       restaurant, daily::DATE AS daily_run, hourly::DATE AS hourly_run, supergroup::DATE AS supergroup_run,
       product_mix::DATE AS group_run, order_type::DATE AS type_run
FROM last_runs
"""

MONTH_TO_DATE_DAILY_ERRORS = f"""
WITH {ACTUALS_CTE}, {FORECASTS_CTE}
SELECT restaurant, day, actual, total_gross,
       abs({percent("actual - total_gross", "total_gross")}) AS abs_pct_error
FROM actuals JOIN latest USING (restaurant, day)
WHERE day BETWEEN date_trunc('month', {RUN_DATE} - 1) AND {RUN_DATE} - 1
  AND actual IS NOT NULL AND total_gross <> 0
"""

MONTH_TO_DATE_ERROR = f"""
WITH means AS (
    SELECT restaurant, sum(actual) AS sales_sum, sum(total_gross) AS prediction_sum,
           avg(abs_pct_error)::DECIMAL(36, 10) AS mean
    FROM ({MONTH_TO_DATE_DAILY_ERRORS})
    WHERE restaurant IN (SELECT restaurant FROM watch_list)
    GROUP BY restaurant
)
SELECT date_trunc('month', {RUN_DATE} - 1)::DATE AS from_day, {RUN_DATE} - 1 AS to_day,
       sales_sum, prediction_sum, restaurant,
       if(mean % 0.02 = 0.005, mean - 0.005, round(mean, 2))::DOUBLE AS avg_pct_difference
FROM means
"""

UNUSUAL_FORECAST_ALERTS = f"""
SELECT forecast_date, total_gross, created_at, restaurant, percentage_difference
FROM predictions
WHERE restaurant IN (SELECT restaurant FROM watch_list) AND created_at::DATE = {RUN_DATE} AND {IS_UNUSUAL}
"""

TRAILING_SALES_WINDOWS = f"""
WITH {ACTUALS_CTE}, {WATCHED_CTE},
last_days AS (SELECT restaurant, max(day) - 6 AS from_day, max(day) AS to_day FROM actuals GROUP BY ALL)
SELECT restaurant, from_day, to_day, sum(actual) AS sales_sum, ord
FROM actuals JOIN last_days USING (restaurant) JOIN watched USING (restaurant)
WHERE day >= from_day
GROUP BY ALL
"""

TRAILING_SALES_VS_FORECAST = f"""
WITH {FORECASTS_CTE},
sums AS (
    SELECT restaurant, ord, from_day, to_day, sales_sum, sum(forecast) AS prediction_sum
    FROM ({TRAILING_SALES_WINDOWS}) JOIN forecasts USING (restaurant)
    WHERE day BETWEEN from_day AND to_day
    GROUP BY ALL
)
SELECT row_number() OVER (ORDER BY ord) AS sn, from_day, to_day, restaurant, sales_sum, prediction_sum,
       {rounded_percent("sales_sum - prediction_sum", "sales_sum", half_even=True)}::DOUBLE
           AS percentage_change
FROM sums
"""

FORECAST_DRIFT_BY_DAY = f"""
WITH {FIRST_LAST_CTE}
SELECT *, {DRIFT_PCT} AS change_pct
FROM ends WHERE forecast_date BETWEEN {RUN_DATE} + 1 AND {RUN_DATE} + 14
"""

FORECAST_DRIFT_TRENDS = f"""
WITH {WATCHED_CTE}
SELECT restaurant, ord,
       coalesce(['Decreasing', 'Stable', 'Increasing'][sign(sum(change_pct)) + 2], 'No Data') AS trend
FROM watched LEFT JOIN ({FORECAST_DRIFT_BY_DAY}) USING (restaurant)
GROUP BY restaurant, ord
"""

FORECAST_DRIFT_REPORT = f"""
WITH {WATCHED_CTE},
report_rows AS (
    SELECT *, change_pct::VARCHAR AS label FROM ({FORECAST_DRIFT_BY_DAY}) JOIN watched USING (restaurant)
    UNION ALL BY NAME
    SELECT restaurant, ord, trend AS label FROM ({FORECAST_DRIFT_TRENDS})
)
SELECT row_number() OVER (ORDER BY ord, forecast_date DESC NULLS LAST) AS sn,
       forecast_date, restaurant, first_total_gross, last_total_gross, label AS overall_percentage_change
FROM report_rows
"""

SITE_ALERT_SUMMARY = f"""
SELECT restaurant, ord,
       (SELECT count(*) FROM ({RECENT_USER_OVERRIDES}) WHERE restaurant = site.restaurant) AS override_count,
       (SELECT count(*) FROM ({OPENING_HOURS_CHANGES}) WHERE restaurant = site.restaurant)
           AS hours_change_count,
       (SELECT count(*) FROM ({UNUSUAL_FORECAST_ALERTS}) WHERE restaurant = site.restaurant) AS unusual_count,
       len([day FOR day IN [daily_run, hourly_run, supergroup_run, group_run, type_run] IF day = {RUN_DATE}])::INT
           AS families_run_today,
       avg_pct_difference AS month_error_pct, percentage_change AS week_change_pct, trend
FROM ({FORECAST_DRIFT_TRENDS}) AS site
LEFT JOIN ({FORECAST_FRESHNESS_MATRIX}) USING (restaurant)
LEFT JOIN ({MONTH_TO_DATE_ERROR}) USING (restaurant)
LEFT JOIN ({TRAILING_SALES_VS_FORECAST}) USING (restaurant)
"""

LATEST_FORECAST_VERSIONS = f"WITH {FORECASTS_CTE} SELECT * EXCLUDE (day) FROM latest"

FIRST_AND_LAST_FORECASTS = f"WITH {FIRST_LAST_CTE} SELECT * FROM ends"

WATCHED_DAILY_SALES = f"""
WITH {ACTUALS_CTE}
SELECT * FROM actuals WHERE actual IS NOT NULL AND restaurant IN (SELECT restaurant FROM watch_list)
"""
