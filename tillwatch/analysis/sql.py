"""Reference SQL (DuckDB dialect) for the exact analyses, evaluated with their default dates."""

from tillwatch.operators.sql import (
    ACTUALS_CTE,
    FAMILY_ROWS_CTE,
    FORECASTS_CTE,
    IS_UNUSUAL,
    RUN_DATE,
    SCORED_CTE,
    VERSIONS_CTE,
    percent,
)
from tillwatch.timetable import DEFAULT_FIRST_DAY, DEFAULT_AS_OF_TIMESTAMP

_WAPE = percent("sum(abs(miss))", "sum(abs(actual))")
_VERSION_WINDOW = "(PARTITION BY restaurant, forecast_date ORDER BY created_at, id)"

MONTHLY_ACCURACY_SCORECARD = f"""
WITH {SCORED_CTE}
SELECT restaurant, date_trunc('month', day)::DATE AS month_start, count(*) AS scored_days,
       sum(actual) AS actual_sum, sum(forecast) AS forecast_sum,
       avg(abs(miss)) AS mae, sqrt(avg(pow(miss, 2))) AS rmse,
       avg(abs({percent("miss", "forecast")})) AS mape_pct, {_WAPE} AS wape_pct,
       {percent("sum(miss)", "sum(actual)")} AS bias_pct
FROM scored GROUP BY ALL
"""

WORST_FORECAST_MISSES = f"""
WITH {SCORED_CTE}
SELECT day AS gastronomic_day,
       row_number() OVER (PARTITION BY day ORDER BY abs(miss) DESC, restaurant)::INT AS miss_rank,
       restaurant, actual, forecast, abs(miss) AS abs_error,
       {percent("abs(miss)", "sum(abs(miss)) OVER (PARTITION BY day)")} AS error_share_pct
FROM scored QUALIFY miss_rank <= 10
"""

FORECAST_BIAS_STREAKS = f"""
WITH {SCORED_CTE},
islands AS (
    SELECT *, max(day) OVER (PARTITION BY restaurant) AS final_day,
           row_number() OVER (PARTITION BY restaurant ORDER BY day)
               - row_number() OVER (PARTITION BY restaurant, sign(miss) ORDER BY day) AS island
    FROM scored
)
SELECT restaurant, min(day) AS first_day, max(day) AS last_day,
       if(miss < 0, 'too_high', 'too_low') AS direction, count(*) AS scored_days, sum(miss) AS net_error,
       max(day) = max(final_day) AS ongoing
FROM islands WHERE miss <> 0 GROUP BY restaurant, direction, island HAVING count(*) >= 7
"""

ROLLING_WEEK_SALES_VS_FORECAST = f"""
WITH {ACTUALS_CTE}, {FORECASTS_CTE},
days AS (SELECT * FROM actuals FULL JOIN forecasts USING (restaurant, day))
SELECT restaurant, to_day, count(actual)::INT AS sales_days, count(forecast)::INT AS forecast_days,
       sum(actual) AS sales_sum, sum(forecast) AS prediction_sum,
       {percent("sum(actual) - sum(forecast)", "sum(actual)")} AS percentage_change
FROM (SELECT restaurant, day AS to_day FROM actuals) JOIN days USING (restaurant)
WHERE day BETWEEN to_day - 6 AND to_day
GROUP BY ALL
"""

FORECAST_SKILL_VS_NAIVE = f"""
WITH {SCORED_CTE},
last_week AS (SELECT restaurant, day + 7 AS day, actual AS naive FROM actuals WHERE actual IS NOT NULL)
SELECT restaurant, (isodow(day) - 1)::INT AS day_of_week, count(*) AS compared_days,
       sum(abs(miss)) AS forecast_abs_error, sum(abs(actual - naive)) AS naive_abs_error,
       sum(abs(miss)) / nullif(sum(abs(actual - naive)), 0) AS error_ratio
FROM scored JOIN last_week USING (restaurant, day) GROUP BY ALL
"""

ACCURACY_BY_LEAD_TIME = f"""
WITH {ACTUALS_CTE}, {VERSIONS_CTE},
standing AS (
    SELECT restaurant, day, lead_days::INT AS lead_days, total_gross
    FROM (SELECT *, unnest(range(15)) AS lead_days FROM versions)
    WHERE day - created_at::DATE >= lead_days
    QUALIFY created_at = max(created_at) OVER (PARTITION BY restaurant, day, lead_days)
),
scored AS (
    SELECT restaurant, day, lead_days, actual, actual - sum(total_gross) AS miss
    FROM standing JOIN actuals USING (restaurant, day) GROUP BY restaurant, day, lead_days, actual
)
SELECT restaurant, lead_days, count(*) AS scored_days, sum(abs(miss)) AS abs_error, sum(miss) AS net_error,
       {_WAPE} AS wape_pct
FROM scored WHERE miss IS NOT NULL GROUP BY ALL
"""

_LATEST_SLOTS = f"""{FAMILY_ROWS_CTE},
latest_slots AS (
    SELECT family, restaurant, forecast_date AS day, slot, sum(total_gross) AS gross
    FROM (
        SELECT * FROM family_rows WHERE restaurant IS NOT NULL AND forecast_date IS NOT NULL
        QUALIFY created_at = max(created_at) OVER (PARTITION BY family, restaurant, forecast_date, slot)
    )
    GROUP BY ALL
)"""

_CELLS = f"""{_LATEST_SLOTS},
planned AS (SELECT * FROM latest_slots WHERE slot IS NOT NULL),
sold AS (
    SELECT family, restaurant, gastronomic_day AS day, slot, sum(total_net) AS net
    FROM (
        SELECT *, unnest(['hourly', 'supergroup', 'product_mix', 'type']) AS family,
               unnest([hour(sold_at)::VARCHAR, supergroup, product_group, order_type]) AS slot
        FROM sales_data
    )
    WHERE slot IS NOT NULL AND total_net IS NOT NULL
    GROUP BY ALL
),
shared_days AS (SELECT family, restaurant, day FROM sold INTERSECT SELECT family, restaurant, day FROM planned),
cells AS (
    SELECT family, restaurant, slot, coalesce(net, 0) AS actual, coalesce(gross, 0) AS forecast,
           actual - forecast AS miss
    FROM (SELECT * FROM sold FULL JOIN planned USING (family, restaurant, day, slot))
    JOIN shared_days USING (family, restaurant, day)
)"""

_CELL_TOTALS = """count(*) AS cell_count, sum(actual) AS actual_sum, sum(forecast) AS forecast_sum,
       sum(abs(miss)) AS abs_error"""

HOURLY_FORECAST_ACCURACY = f"""
WITH {_CELLS}
SELECT restaurant, try_cast(slot AS INT) AS clock_hour, {_CELL_TOTALS}, {_WAPE} AS wape_pct
FROM cells WHERE family = 'hourly' GROUP BY ALL
"""

CATEGORY_FORECAST_ACCURACY = f"""
WITH {_CELLS},
totals AS (
    SELECT family, restaurant, slot AS category, {_CELL_TOTALS}
    FROM cells WHERE family <> 'hourly' GROUP BY ALL
)
SELECT *, actual_sum / nullif(sum(actual_sum) OVER mix, 0) AS actual_share,
       forecast_sum / nullif(sum(forecast_sum) OVER mix, 0) AS forecast_share
FROM totals WINDOW mix AS (PARTITION BY family, restaurant)
"""

FAMILY_RECONCILIATION = f"""
WITH {_LATEST_SLOTS}, {FORECASTS_CTE}
SELECT family, restaurant, day AS forecast_date, count(*) AS slot_count, sum(gross) AS family_gross,
       forecast AS daily_gross, sum(gross) - forecast AS gap,
       {percent("sum(gross) - forecast", "forecast")} AS gap_pct
FROM latest_slots LEFT JOIN forecasts USING (restaurant, day)
WHERE family <> 'daily'
GROUP BY family, restaurant, day, forecast
"""

FORECAST_VERSION_HISTORY = f"""
WITH {VERSIONS_CTE}
SELECT id, restaurant, forecast_date, row_number() OVER history AS version_no, total_gross,
       lag(total_gross) OVER history AS previous_total_gross,
       total_gross::DECIMAL(28, 2) - previous_total_gross AS change_amount,
       created_at AS valid_from, lead(created_at) OVER history AS valid_to
FROM versions WINDOW history AS {_VERSION_WINDOW}
"""

FORECAST_AS_KNOWN_AT = f"""
WITH {VERSIONS_CTE}
SELECT id, restaurant, forecast_date, total_gross, created_at, company, parent_restaurant
FROM versions WHERE created_at <= TIMESTAMP '{DEFAULT_AS_OF_TIMESTAMP}'
QUALIFY created_at = max(created_at) OVER (PARTITION BY restaurant, forecast_date)
"""

_VERSION_CHANGES = f"""{VERSIONS_CTE},
steps AS (SELECT *, lag(total_gross::DECIMAL(28, 2)) OVER {_VERSION_WINDOW} AS earlier FROM versions)"""

STORED_CHANGE_AUDIT = f"""
WITH {_VERSION_CHANGES}
SELECT id, restaurant, forecast_date, created_at, percentage_difference AS stored_pct,
       {percent("total_gross - earlier", "earlier")} AS recomputed_pct,
       CASE WHEN stored_pct IS NULL AND recomputed_pct IS NULL THEN NULL
            WHEN stored_pct IS NULL THEN 'missing'
            WHEN recomputed_pct IS NULL THEN 'unexpected'
            WHEN isnan(stored_pct) OR abs(stored_pct - recomputed_pct) > 0.006 THEN 'different'
       END AS issue
FROM steps WHERE issue IS NOT NULL
"""

FORECAST_REVISION_VALUE = f"""
WITH {ACTUALS_CTE}, {VERSIONS_CTE},
errors AS (
    SELECT restaurant, day, first(abs(actual - total_gross) ORDER BY created_at, id) AS first_error,
           last(abs(actual - total_gross) ORDER BY created_at, id) AS last_error
    FROM versions JOIN actuals USING (restaurant, day)
    WHERE actual IS NOT NULL AND total_gross IS NOT NULL
    GROUP BY ALL HAVING count(*) >= 2
)
SELECT restaurant, count(*) AS compared_days,
       count(*) FILTER (last_error < first_error) AS improved_days,
       count(*) FILTER (last_error > first_error) AS worsened_days,
       count(*) FILTER (last_error = first_error) AS unchanged_days,
       sum(first_error) AS first_abs_error, sum(last_error) AS last_abs_error
FROM errors GROUP BY restaurant
"""

ALERT_THRESHOLD_BACKTEST = f"""
WITH {ACTUALS_CTE}, {_VERSION_CHANGES},
judged AS (
    SELECT *, abs(actual - total_gross) > abs(actual - earlier) AS worsened
    FROM steps LEFT JOIN actuals USING (restaurant, day)
)
SELECT threshold, count(id) AS alert_count,
       count(DISTINCT (restaurant, created_at::DATE)) FILTER (id IS NOT NULL) AS alerted_site_days,
       count(worsened) AS judged_count, count(*) FILTER (worsened) AS worsened_count
FROM (VALUES (10), (20), (30), (50), (75), (100)) AS thresholds(threshold)
LEFT JOIN judged ON isnan(percentage_difference) OR abs(percentage_difference) > threshold
GROUP BY threshold
"""

FORECAST_JUMP_REVERSALS = f"""
WITH {VERSIONS_CTE},
steps AS (
    SELECT *, total_gross::DECIMAL(28, 2) AS amount, row_number() OVER history AS version_no,
           lag(total_gross) OVER history AS before_gross
    FROM versions WHERE total_gross IS NOT NULL WINDOW history AS {_VERSION_WINDOW}
)
SELECT jump.id, jump.restaurant, jump.forecast_date, jump.created_at, jump.before_gross, jump.total_gross,
       min(later.created_at) AS reverted_at, min(later.version_no - jump.version_no) AS versions_until_reverted
FROM steps AS jump
LEFT JOIN steps AS later
       ON later.restaurant = jump.restaurant AND later.day = jump.day AND later.version_no > jump.version_no
      AND abs(later.amount - jump.before_gross) * 10 <= abs(jump.before_gross)
WHERE jump.before_gross <> 0 AND abs(jump.amount - jump.before_gross) * 2 > abs(jump.before_gross)
GROUP BY ALL
"""

EFFECTIVE_FORECAST = f"""
WITH {FORECASTS_CTE},
model AS (
    SELECT restaurant, forecast_date, created_at AS model_at, sum(total_gross) AS model_gross
    FROM latest GROUP BY ALL
),
entries AS (
    SELECT restaurant, forecast_date, created_at AS entered_at, total_gross AS user_gross
    FROM user_predictions
    WHERE restaurant IS NOT NULL AND forecast_date IS NOT NULL
      AND created_at IS NOT NULL AND total_gross IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY restaurant, forecast_date ORDER BY created_at DESC, id DESC) = 1
)
SELECT restaurant, forecast_date, model_gross, user_gross, coalesce(user_gross, model_gross) AS effective_gross,
       if(user_gross IS NULL, 'model', 'user') AS origin, (model_at > entered_at) IS TRUE AS model_is_newer
FROM model FULL JOIN entries USING (restaurant, forecast_date)
"""

OVERRIDE_VALUE_ADDED = f"""
WITH {ACTUALS_CTE},
standing AS (
    SELECT entry.id, model.total_gross
    FROM user_predictions AS entry JOIN predictions AS model USING (restaurant, forecast_date)
    WHERE model.created_at <= entry.created_at
    QUALIFY model.created_at = max(model.created_at) OVER (PARTITION BY entry.id)
)
SELECT id, entry.restaurant, forecast_date, total_gross AS user_gross, model_gross, actual,
       abs(actual - model_gross) - abs(actual - total_gross) AS value_added
FROM user_predictions AS entry
LEFT JOIN (SELECT id, sum(total_gross) AS model_gross FROM standing GROUP BY id) USING (id)
LEFT JOIN actuals ON actuals.restaurant = entry.restaurant AND day = forecast_date
"""

OPENING_HOURS_CONFLICTS = """
WITH overlapping AS (
    SELECT one.id AS first_id, other.id AS second_id, restaurant_id, day_of_week,
           greatest(one.start_date, other.start_date) AS earliest, least(one.end_date, other.end_date) AS latest,
           earliest + ((day_of_week + 8 - isodow(earliest)) % 7)::INT AS first_day
    FROM opening_hours AS one JOIN opening_hours AS other USING (restaurant_id, day_of_week)
    WHERE one.id < other.id AND day_of_week BETWEEN 0 AND 6
      AND one.start_date IS NOT NULL AND other.start_date IS NOT NULL
      AND (one.start_hour IS DISTINCT FROM other.start_hour OR one.end_hour IS DISTINCT FROM other.end_hour)
)
SELECT first_id, second_id, restaurant_id, day_of_week, first_day, (latest - first_day) // 7 + 1 AS conflict_days
FROM overlapping WHERE latest IS NULL OR first_day <= latest
"""


def _effective_rule_sql(rules_table: str) -> str:
    """Build a subquery that selects the effective opening-hours rule for each restaurant and day in ``days``."""
    return f"""(
    SELECT restaurant, day, rule.id AS rule_id, start_hour, end_hour
    FROM days
    JOIN restaurants ON restaurant_name = restaurant
    JOIN {rules_table} AS rule ON restaurant_id = restaurants.id AND day_of_week = isodow(day) - 1
    WHERE start_hour BETWEEN 0 AND 23 AND end_hour BETWEEN 0 AND 23
      AND start_date <= day AND (end_date IS NULL OR day <= end_date)
    QUALIFY row_number() OVER (
        PARTITION BY restaurant, day ORDER BY start_date DESC, rule.id DESC, start_hour DESC, end_hour DESC
    ) = 1
)"""


def _restaurant_days_sql(start_date_sql: str, end_date_sql: str) -> str:
    return f"""days AS (
    SELECT DISTINCT restaurant_name AS restaurant, unnest(generate_series({start_date_sql}, {end_date_sql}, INTERVAL 1 DAY))::DATE AS day
    FROM restaurants WHERE restaurant_name IS NOT NULL
)"""


_UPCOMING_DAYS = _restaurant_days_sql(f"{RUN_DATE} + 1", f"{RUN_DATE} + 14")

FORECAST_CALENDAR_MISMATCHES = f"""
WITH {_UPCOMING_DAYS}, {FORECASTS_CTE}
SELECT restaurant, day AS forecast_date,
       CASE WHEN rule_id IS NULL THEN 'no_hours'
            WHEN start_hour <> end_hour AND coalesce(forecast, 0) <= 0 THEN 'open_without_forecast'
            WHEN start_hour = end_hour AND forecast > 0 THEN 'closed_with_forecast'
       END AS issue,
       rule_id, forecast
FROM days
LEFT JOIN {_effective_rule_sql("opening_hours")} USING (restaurant, day)
LEFT JOIN forecasts USING (restaurant, day)
WHERE issue IS NOT NULL
"""

HOURS_CHANGE_FORECAST_IMPACT = f"""
WITH {_UPCOMING_DAYS}, {FORECASTS_CTE}
SELECT restaurant, day AS forecast_date, base.start_hour AS old_start_hour, base.end_hour AS old_end_hour,
       live.start_hour AS new_start_hour, live.end_hour AS new_end_hour, forecast
FROM days
LEFT JOIN {_effective_rule_sql("opening_hours_baseline")} AS base USING (restaurant, day)
LEFT JOIN {_effective_rule_sql("opening_hours")} AS live USING (restaurant, day)
LEFT JOIN forecasts USING (restaurant, day)
WHERE old_start_hour IS DISTINCT FROM new_start_hour OR old_end_hour IS DISTINCT FROM new_end_hour
"""

SALES_OUTSIDE_OPENING_HOURS = f"""
WITH lines AS (SELECT *, gastronomic_day AS day FROM sales_data WHERE sold_at IS NOT NULL),
days AS (SELECT DISTINCT restaurant, day FROM lines),
judged AS (
    SELECT *, sold_at < day + to_hours(start_hour)
              OR sold_at >= day + to_hours(end_hour + if(end_hour < start_hour, 24, 0)) AS outside
    FROM lines JOIN {_effective_rule_sql("opening_hours")} USING (restaurant, day)
)
SELECT restaurant, gastronomic_day, rule_id, count(*) AS judged_lines,
       count(*) FILTER (outside) AS outside_lines, sum(total_net) FILTER (outside) AS outside_net
FROM judged GROUP BY ALL HAVING bool_or(outside)
"""

MISSING_SALES_DAYS = f"""
WITH {_restaurant_days_sql(f"DATE '{DEFAULT_FIRST_DAY}'", f"{RUN_DATE} - 1")},
sales_days AS (SELECT DISTINCT restaurant, gastronomic_day AS sales_day FROM sales_data)
SELECT restaurant, day AS gastronomic_day, max(sales_day) FILTER (sales_day < day) AS previous_sales_day,
       min(sales_day) FILTER (sales_day > day) AS next_sales_day
FROM {_effective_rule_sql("opening_hours")} LEFT JOIN sales_days USING (restaurant)
WHERE start_hour <> end_hour
GROUP BY restaurant, day HAVING count(*) FILTER (sales_day = day) = 0
"""

LATE_SALES_RESTATEMENT = f"""
WITH lines AS (
    SELECT *, (created_at > (gastronomic_day + 1) + TIME '04:15') IS TRUE AS late
    FROM sales_data WHERE restaurant IS NOT NULL AND gastronomic_day IS NOT NULL
)
SELECT restaurant, gastronomic_day, count(*) FILTER (late) AS late_lines,
       coalesce(sum(total_net) FILTER (NOT late), 0) AS reported_net, coalesce(sum(total_net), 0) AS final_net,
       {percent("final_net - reported_net", "final_net")} AS restated_pct, max(created_at) AS settled_at
FROM lines GROUP BY restaurant, gastronomic_day HAVING bool_or(late)
"""

SALES_OUTLIER_DAYS = f"""
WITH {ACTUALS_CTE},
centred AS (
    SELECT *, median(actual::DECIMAL(32, 4)) OVER same_weekday AS middle
    FROM actuals WHERE actual IS NOT NULL
    WINDOW same_weekday AS (PARTITION BY restaurant, isodow(day))
    QUALIFY count(*) OVER same_weekday >= 6
),
spread AS (SELECT *, median(abs(actual - middle)) OVER (PARTITION BY restaurant, isodow(day)) AS mad FROM centred)
SELECT restaurant, day AS gastronomic_day, actual, middle::DOUBLE AS median_net, mad::DOUBLE AS mad_net,
       (actual - middle) / mad AS score
FROM spread WHERE mad > 0 AND abs(actual - middle) > 5 * mad
"""

FORECAST_RUN_OUTAGES = f"""
WITH {FAMILY_ROWS_CTE},
ran AS (
    SELECT DISTINCT family, restaurant, created_at::DATE AS day
    FROM family_rows WHERE restaurant IS NOT NULL AND created_at::DATE <= {RUN_DATE}
),
missed AS (
    SELECT family, restaurant, unnest(generate_series(min(day), {RUN_DATE}, INTERVAL 1 DAY))::DATE AS day
    FROM ran GROUP BY family, restaurant
    EXCEPT SELECT * FROM ran
)
SELECT family, restaurant, min(day) AS first_missed, max(day) AS last_missed, count(*)::INT AS missed_days,
       max(day) = {RUN_DATE} AS ongoing
FROM (SELECT *, day - row_number() OVER (PARTITION BY family, restaurant ORDER BY day)::INT AS island FROM missed)
GROUP BY family, restaurant, island
"""

_IS_NAME_VARIANT = (
    "restaurant <> name AND lower(trim(restaurant, ' ')) = lower(trim(name, ' '))"
)

WATCH_LIST_COVERAGE = f"""
WITH listed AS (SELECT restaurant AS name, min(ord) AS ord, count(*) AS times_listed FROM watch_list GROUP BY ALL)
SELECT name AS restaurant, ord, times_listed,
       (SELECT count(*) FROM restaurants WHERE restaurant_name = name) AS registered_ids,
       (SELECT count(*) FROM sales_data WHERE restaurant = name) AS sales_rows,
       (SELECT count(*) FROM predictions WHERE restaurant = name) AS forecast_rows,
       (SELECT count(*) FROM sales_data WHERE {_IS_NAME_VARIANT}) AS near_sales_rows,
       (SELECT count(*) FROM predictions WHERE {_IS_NAME_VARIANT}) AS near_forecast_rows
FROM listed
"""

ALERT_INCIDENT_GROUPS = f"""
WITH RECURSIVE alerts AS (
    SELECT restaurant, created_at::DATE AS alert_date, company,
           dense_rank() OVER (ORDER BY created_at::DATE, restaurant) AS node
    FROM predictions WHERE restaurant IS NOT NULL AND created_at IS NOT NULL AND {IS_UNUSUAL}
),
marks AS (SELECT DISTINCT * FROM alerts),
links AS (
    SELECT one.node, other.node AS neighbour FROM marks AS one JOIN marks AS other USING (alert_date, company)
    UNION
    SELECT one.node, other.node FROM marks AS one JOIN marks AS other USING (restaurant)
    WHERE abs(one.alert_date - other.alert_date) = 1
),
reach AS (
    SELECT DISTINCT node AS origin, node FROM marks
    WHERE node NOT IN (SELECT node FROM links WHERE neighbour < node)
    UNION
    SELECT origin, neighbour FROM reach JOIN links USING (node)
),
days AS (
    SELECT restaurant, alert_date, node, incident, count(*) AS alert_count
    FROM alerts JOIN (SELECT node, min(origin) AS incident FROM reach GROUP BY node) USING (node)
    GROUP BY ALL
)
SELECT restaurant, alert_date, alert_count, min(alert_date) OVER whole AS incident_start,
       arg_min(restaurant, node) OVER whole AS incident_restaurant, max(alert_date) OVER whole AS incident_end,
       count(DISTINCT restaurant) OVER whole AS incident_sites
FROM days WINDOW whole AS (PARTITION BY incident)
"""

COMPANY_ACCURACY_ROLLUP = f"""
WITH {SCORED_CTE},
owners AS (SELECT * FROM latest QUALIFY id = max(id) OVER (PARTITION BY restaurant, day))
SELECT CASE grouping(company, parent_restaurant, restaurant)
           WHEN 0 THEN 'restaurant' WHEN 1 THEN 'parent' WHEN 3 THEN 'company' ELSE 'total'
       END AS rollup_level,
       company, parent_restaurant, restaurant, count(*) AS scored_days, sum(actual) AS actual_sum,
       sum(forecast) AS forecast_sum, sum(abs(miss)) AS abs_error, {_WAPE} AS wape_pct
FROM scored JOIN owners USING (restaurant, day)
GROUP BY ROLLUP (company, parent_restaurant, restaurant) HAVING count(*) > 0
"""

SITE_HIERARCHY_ROLLUP = """
WITH RECURSIVE links AS (
    SELECT restaurant, nullif(parent_restaurant, restaurant) AS parent
    FROM predictions WHERE restaurant IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY restaurant ORDER BY created_at DESC NULLS LAST, id DESC) = 1
),
nodes AS (
    SELECT restaurant, parent, (SELECT sum(total_net) FROM sales_data WHERE restaurant = named.restaurant) AS net
    FROM (SELECT restaurant FROM links UNION SELECT parent FROM links WHERE parent IS NOT NULL) AS named
    LEFT JOIN links USING (restaurant)
),
chains AS (
    SELECT restaurant AS origin, net, restaurant, parent FROM nodes
    UNION
    SELECT origin, chains.net, nodes.restaurant, nodes.parent FROM chains JOIN nodes ON nodes.restaurant = chains.parent
),
upwards AS (
    SELECT origin AS restaurant, max(chains.restaurant) FILTER (parent IS NULL) AS root_restaurant,
           count(*) - 1 AS steps
    FROM chains GROUP BY origin
)
SELECT restaurant, parent AS parent_restaurant, root_restaurant,
       if(root_restaurant IS NULL, NULL, steps)::INT AS depth,
       count(*) AS subtree_sites, coalesce(sum(net), 0) AS subtree_net
FROM chains JOIN upwards USING (restaurant) GROUP BY ALL
"""
