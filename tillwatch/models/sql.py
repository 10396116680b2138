"""Reference SQL (DuckDB dialect) for the models with a closed-form solution or a simple recurrence."""

from tillwatch.operators.sql import ACTUALS_CTE, SCORED_CTE, rounded_percent

FORECAST_CALIBRATION_FIT = f"""
WITH {SCORED_CTE},
training AS (SELECT * FROM scored WHERE forecast <> 0),
lines AS (
    SELECT restaurant, count(*) AS training_days, regr_intercept(actual, forecast) AS intercept,
           regr_slope(actual, forecast) AS slope
    FROM training GROUP BY restaurant HAVING count(*) >= 14 AND count(DISTINCT forecast) >= 2
)
SELECT restaurant, training_days, intercept, slope, sqrt(avg(pow(miss, 2))) AS rmse_before,
       sqrt(avg(pow(actual - intercept - slope * forecast, 2))) AS rmse_after
FROM training JOIN lines USING (restaurant) GROUP BY ALL
"""

ERROR_CUSUM_ALARMS = f"""
WITH RECURSIVE {SCORED_CTE},
series AS (
    SELECT restaurant, day, row_number() OVER (PARTITION BY restaurant ORDER BY day) AS step,
           {rounded_percent("miss", "forecast")} AS error_pct
    FROM scored WHERE forecast > 0
),
sums AS (
    SELECT DISTINCT restaurant, NULL::DATE AS day, 0::BIGINT AS step, 0::DECIMAL(28, 2) AS up, 0::DECIMAL(28, 2) AS down
    FROM series
    UNION ALL
    SELECT restaurant, series.day, series.step,
           greatest(0, if(greatest(up, down) > 100, 0, up) + error_pct - 10),
           greatest(0, if(greatest(up, down) > 100, 0, down) - error_pct - 10)
    FROM sums JOIN series USING (restaurant) WHERE series.step = sums.step + 1
)
SELECT restaurant, day AS gastronomic_day, row_number() OVER (PARTITION BY restaurant ORDER BY day)::INT AS alarm_no,
       if(up > 100, 'too_low', 'too_high') AS direction, greatest(up, down) AS cusum
FROM sums WHERE greatest(up, down) > 100
"""

SMOOTHED_SALES_BASELINE = f"""
WITH RECURSIVE {ACTUALS_CTE},
series AS (
    SELECT restaurant, (isodow(day) - 1)::INT AS day_of_week, list(actual::DOUBLE ORDER BY day) AS sales
    FROM actuals WHERE actual IS NOT NULL GROUP BY ALL
),
levels AS (
    SELECT *, unnest(range(1, 10)) / 10 AS alpha, 1 AS step, sales[1] AS level, 0::DOUBLE AS loss FROM series
    UNION ALL
    SELECT restaurant, day_of_week, sales, alpha, step + 1, level + alpha * (sales[step + 1] - level),
           loss + pow(sales[step + 1] - level, 2)
    FROM levels WHERE step < len(sales)
),
fits AS (SELECT * FROM levels WHERE step = len(sales)),
good_alphas AS (
    SELECT restaurant, alpha FROM fits GROUP BY restaurant, alpha
    QUALIFY sum(loss) <= min(sum(loss)) OVER (PARTITION BY restaurant) + 0.001
)
SELECT restaurant, day_of_week, len(sales) AS observations, alpha, level AS baseline_net
FROM fits JOIN (SELECT restaurant, min(alpha) AS alpha FROM good_alphas GROUP BY ALL) USING (restaurant, alpha)
"""
