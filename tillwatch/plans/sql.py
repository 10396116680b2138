"""Reference SQL (DuckDB dialect) for the pipeline results on their default dates."""

from datetime import date

from tillwatch.loading.sql import FORECAST_FEED_MERGE
from tillwatch.operators.sql import DRIFT_PCT, RUN_DATE, RUNS_CTE, WATCHED_CTE, percent
from tillwatch.reports import sql as reports
from tillwatch.sources.schemas import FACT_TABLES, FACTS, SALES_LINE_COLUMNS
from tillwatch.timetable import DEFAULT_FIRST_MISSED_RUN, DEFAULT_RUN_DATE, DateRange

REPORT_SECTIONS = {
    "recent_user_overrides": reports.RECENT_USER_OVERRIDES,
    "opening_hours_changes": reports.OPENING_HOURS_CHANGES,
    "forecast_freshness_matrix": reports.FORECAST_FRESHNESS_MATRIX,
    "month_to_date_error": reports.MONTH_TO_DATE_ERROR,
    "unusual_forecast_alerts": reports.UNUSUAL_FORECAST_ALERTS,
    "trailing_sales_vs_forecast": reports.TRAILING_SALES_VS_FORECAST,
    "forecast_drift_report": reports.FORECAST_DRIFT_REPORT,
}

REPORT_FILE_EXPORT = " UNION ALL ".join(
    f"SELECT '{name}' AS report, count(*) AS row_count, count(DISTINCT restaurant) AS restaurant_count FROM ({query})"
    for name, query in REPORT_SECTIONS.items()
)


def _report_sizes_on(run_date: date) -> str:
    date_literal = f"DATE '{run_date}'"
    snapshot_ctes = ", ".join(
        f"{table} AS (SELECT * FROM {table} WHERE created_at IS NULL OR created_at <= {date_literal} + TIME '04:15')"
        for table in FACT_TABLES
    )
    return f"(WITH {snapshot_ctes} SELECT {date_literal} AS run_date, * FROM ({REPORT_FILE_EXPORT.replace(RUN_DATE, date_literal)}))"


MISSED_RUNS_CATCH_UP = " UNION ALL ".join(
    map(_report_sizes_on, DateRange(DEFAULT_FIRST_MISSED_RUN, DEFAULT_RUN_DATE).days())
)

MONTH_ERROR_BACKFILL = f"""
WITH {RUNS_CTE},
sold AS (
    SELECT run_date, restaurant, gastronomic_day AS day, sum(total_net) AS actual
    FROM runs JOIN sales_data ON date_trunc('month', gastronomic_day) = date_trunc('month', run_date - 1)
    WHERE gastronomic_day < run_date AND (created_at IS NULL OR created_at <= run_at)
    GROUP BY ALL
),
latest AS (
    SELECT run_date, restaurant, forecast_date AS day, total_gross
    FROM runs JOIN predictions ON date_trunc('month', forecast_date) = date_trunc('month', run_date - 1)
    WHERE forecast_date < run_date AND created_at <= run_at
    QUALIFY created_at = max(created_at) OVER (PARTITION BY run_date, restaurant, forecast_date)
)
SELECT run_date, restaurant, count(*) AS pair_count, sum(actual) AS sales_sum, sum(total_gross) AS prediction_sum,
       avg(abs({percent("actual - total_gross", "total_gross")})) AS avg_pct_difference
FROM sold JOIN latest USING (run_date, restaurant, day)
WHERE actual IS NOT NULL AND total_gross <> 0 AND restaurant IN (SELECT restaurant FROM watch_list)
GROUP BY ALL
"""

FORECAST_TREND_BACKFILL = f"""
WITH {RUNS_CTE}, {WATCHED_CTE},
ends AS (
    SELECT run_date, restaurant, forecast_date,
           first(total_gross ORDER BY created_at NULLS LAST, id) AS first_total_gross,
           last(total_gross ORDER BY created_at NULLS LAST, id) AS last_total_gross
    FROM runs JOIN predictions ON forecast_date BETWEEN run_date + 1 AND run_date + 14
    WHERE created_at IS NULL OR created_at <= run_at
    GROUP BY ALL
),
changes AS (SELECT *, {DRIFT_PCT} AS change FROM ends),
mornings AS (SELECT unnest((SELECT list(run_date) FROM runs)) AS run_date, restaurant FROM watched)
SELECT run_date, restaurant, count(change)::INT AS days_compared, avg(change) AS mean_change,
       coalesce(['Decreasing', 'Stable', 'Increasing'][sign(sum(change)) + 2], 'No Data') AS trend
FROM mornings LEFT JOIN changes USING (run_date, restaurant)
GROUP BY run_date, restaurant
"""

OVERRIDE_NOTIFICATION_LEDGER = f"""
WITH {RUNS_CTE}
SELECT id, restaurant, forecast_date, total_gross, created_at, min(run_date) AS announced_on,
       count(*)::INT AS times_seen
FROM runs JOIN user_predictions ON created_at > (run_date - 1) + TIME '01:01' AND created_at <= run_at
WHERE restaurant IN (SELECT restaurant FROM watch_list)
GROUP BY ALL
"""

_PREPARED = {"predictions": "merged", "sales_data": "(FROM copies WHERE copy_no = 1)"}
_LANDED_CTE = ", ".join(
    f"""judged_{fact.table} AS MATERIALIZED (
        SELECT *, coalesce(restaurant IN (SELECT restaurant_name FROM restaurants), false)
                  AND {fact.day} IS NOT NULL AND {fact.amount} IS NOT NULL AND created_at IS NOT NULL AS ok
        FROM {_PREPARED.get(fact.table, f"main.{fact.table}")}
    ),
    {fact.table} AS (SELECT * EXCLUDE (ok) FROM judged_{fact.table} WHERE ok)"""
    for fact in FACTS
)
_QUARANTINED = " UNION ALL ".join(
    f"SELECT restaurant FROM judged_{table} WHERE NOT ok" for table in FACT_TABLES
)

NIGHTLY_LOAD_AND_REPORT = f"""
WITH actions AS MATERIALIZED ({FORECAST_FEED_MERGE}),
merged AS MATERIALIZED (
    SELECT stored.* REPLACE (if(action = 'update', actions.total_gross, stored.total_gross) AS total_gross)
    FROM predictions AS stored LEFT JOIN actions USING (restaurant, forecast_date, created_at)
    UNION ALL BY NAME
    SELECT restaurant, forecast_date, created_at, total_gross FROM actions WHERE action = 'insert'
),
copies AS MATERIALIZED (
    SELECT *, row_number() OVER (PARTITION BY {", ".join(SALES_LINE_COLUMNS)} ORDER BY created_at NULLS LAST) AS copy_no
    FROM sales_data
)
FROM (
    WITH {_LANDED_CTE}
    SELECT restaurant,
           (SELECT count(*) FROM sales_data WHERE restaurant = summary.restaurant) AS sales_rows,
           (SELECT count(*) FROM predictions WHERE restaurant = summary.restaurant) AS forecast_rows,
           (SELECT count(*) FROM copies WHERE restaurant = summary.restaurant AND copy_no > 1) AS surplus_rows,
           (SELECT count(*) FROM ({_QUARANTINED}) WHERE restaurant = summary.restaurant) AS quarantined_rows,
           * EXCLUDE (restaurant, ord)
    FROM ({reports.SITE_ALERT_SUMMARY}) AS summary
)
"""
