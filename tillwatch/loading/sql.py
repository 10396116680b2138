"""Reference SQL (DuckDB dialect) for the output of each loading job on its initial run."""

from tillwatch.operators.sql import FAMILY_ROWS_CTE, FORECASTS_CTE, RUN_DATE
from tillwatch.sources.schemas import FACTS, SALES_LINE_COLUMNS

_FACT_ROWS = " UNION ALL ".join(
    f"""SELECT '{fact.table}' AS table_name, restaurant, {fact.day} AS day, {fact.amount} AS amount, created_at
    FROM {fact.table}"""
    for fact in FACTS
)

SOURCE_TABLES_LANDING = f"""
SELECT table_name, coalesce(strftime(day, '%Y-%m'), 'unknown') AS day_month, count(*) AS row_count,
       count(DISTINCT restaurant) AS restaurant_count, sum(amount) AS amount_sum,
       max(created_at) AS last_created_at
FROM ({_FACT_ROWS}) GROUP BY ALL
"""

SOURCE_VALIDATION_QUARANTINE = f"""
SELECT table_name,
       CASE WHEN restaurant IS NULL THEN 'null_restaurant'
            WHEN restaurant_name IS NULL THEN 'unknown_restaurant'
            WHEN day IS NULL THEN 'null_day'
            WHEN amount IS NULL THEN 'null_amount'
            WHEN created_at IS NULL THEN 'null_created_at'
            ELSE 'ok'
       END AS outcome,
       count(*) AS row_count, sum(amount) AS amount_sum
FROM ({_FACT_ROWS}) LEFT JOIN (SELECT DISTINCT restaurant_name FROM restaurants) ON restaurant_name = restaurant
GROUP BY ALL
"""

DUPLICATE_SALES_AUDIT = f"""
WITH copies AS (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(SALES_LINE_COLUMNS)} ORDER BY created_at NULLS LAST) > 1 AS surplus
    FROM sales_data
)
SELECT restaurant, gastronomic_day, count(*) AS loaded_lines, count(*) FILTER (surplus) AS surplus_lines,
       sum(total_net) AS loaded_net, sum(total_net) FILTER (surplus) AS surplus_net
FROM copies GROUP BY ALL HAVING bool_or(surplus)
"""

FORECAST_FEED_INGEST = r"""
WITH judged AS (
    SELECT line_no, file_name, string_split(raw_line, chr(9)) AS fields,
           CASE WHEN raw_line IS NULL OR len(fields) <> 4 THEN 'bad_shape'
                WHEN NOT regexp_full_match(fields[1], '\d{4}-\d\d-\d\d') OR fields[1] LIKE '0000%'
                     OR try_cast(fields[1] AS DATE) IS NULL THEN 'bad_date'
                WHEN fields[2] = '' THEN 'bad_restaurant'
                WHEN NOT regexp_full_match(fields[3], '(-?\d{1,16}(\.\d\d?)?)?') THEN 'bad_amount'
                WHEN NOT regexp_full_match(fields[4], '\d{4}-\d\d-\d\d ([01]\d|2[0-3])(:[0-5]\d){2}(\.\d{1,6})?')
                     OR fields[4] LIKE '0000%' OR try_cast(fields[4] AS TIMESTAMP) IS NULL THEN 'bad_timestamp'
                ELSE 'ok'
           END AS status,
           if(status = 'ok', fields, NULL) AS good
    FROM prediction_feed
)
SELECT line_no, file_name, status, good[1]::DATE AS forecast_date, good[2] AS restaurant,
       nullif(good[3], '')::DECIMAL(18, 2) AS total_gross, good[4]::TIMESTAMP AS created_at
FROM judged
"""

FORECAST_FEED_MERGE = f"""
WITH delivered AS (
    SELECT * FROM ({FORECAST_FEED_INGEST}) WHERE status = 'ok'
    QUALIFY line_no = max(line_no) OVER (PARTITION BY restaurant, forecast_date, created_at)
)
SELECT restaurant, forecast_date, created_at, line_no, delivered.total_gross, count(id) AS matched_rows,
       CASE WHEN count(id) = 0 THEN 'insert'
            WHEN bool_and(predictions.total_gross IS NOT DISTINCT FROM delivered.total_gross) THEN 'unchanged'
            ELSE 'update'
       END AS action
FROM delivered LEFT JOIN predictions USING (restaurant, forecast_date, created_at)
GROUP BY ALL
"""

CURRENT_FORECAST_UPSERT = f"""
WITH {FORECASTS_CTE}
SELECT restaurant, forecast_date, created_at, sum(total_gross) AS total_gross, count(*) AS tied_rows
FROM latest GROUP BY ALL
"""

DAILY_SALES_INCREMENTAL = """
SELECT restaurant, gastronomic_day, count(*) AS line_count, sum(total_net) AS total_net,
       max(created_at) AS last_loaded_at
FROM sales_data WHERE restaurant IS NOT NULL AND gastronomic_day IS NOT NULL GROUP BY ALL
"""

HOURS_BASELINE_REFRESH = """
WITH held AS (SELECT id, count(*) AS copies FROM opening_hours_baseline GROUP BY id),
same AS (SELECT * FROM opening_hours INTERSECT SELECT * FROM opening_hours_baseline)
SELECT id, CASE WHEN copies IS NULL THEN 'insert' WHEN live.id IS NULL THEN 'delete' ELSE 'update' END AS action,
       coalesce(copies, 0) AS baseline_rows, restaurant_id, start_hour, end_hour, start_date, end_date, day_of_week
FROM opening_hours AS live FULL JOIN held USING (id)
WHERE copies > 1 OR id NOT IN (SELECT id FROM same)
"""

FORECAST_HISTORY_ARCHIVE = f"""
WITH {FAMILY_ROWS_CTE},
marked AS (
    SELECT *, coalesce(
        restaurant IS NOT NULL AND forecast_date < {RUN_DATE} AND created_at::DATE < {RUN_DATE}
        AND created_at < max(created_at) OVER (PARTITION BY family, restaurant, forecast_date, slot), false
    ) AS archived
    FROM family_rows
)
SELECT family, restaurant, count(*) FILTER (NOT archived) AS kept_rows, count(*) FILTER (archived) AS archived_rows,
       sum(total_gross) FILTER (NOT archived) AS kept_gross, sum(total_gross) FILTER (archived) AS archived_gross
FROM marked GROUP BY ALL
"""
