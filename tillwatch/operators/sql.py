"""SQL fragments (DuckDB dialect) shared by the ``sql`` modules of the other packages.

Those modules provide a simple reference implementation of each query, without regard to scale. The
tests run them on the source tables and compare the results with Spark's.
"""

from tillwatch.timetable import DEFAULT_FIRST_RUN, DEFAULT_RUN_DATE

RUN_DATE = f"DATE '{DEFAULT_RUN_DATE}'"

RUNS_CTE = f"""runs AS (
    SELECT morning::DATE AS run_date, morning::DATE + TIME '04:15' AS run_at
    FROM generate_series(DATE '{DEFAULT_FIRST_RUN}', {RUN_DATE}, INTERVAL 1 DAY) AS mornings(morning)
)"""

WATCHED_CTE = "watched AS (SELECT restaurant, min(ord) AS ord FROM watch_list GROUP BY restaurant)"

ACTUALS_CTE = """actuals AS (
    SELECT restaurant, gastronomic_day AS day, sum(total_net) AS actual
    FROM sales_data
    WHERE restaurant IS NOT NULL AND gastronomic_day IS NOT NULL
    GROUP BY ALL
)"""

VERSIONS_CTE = """versions AS (
    SELECT *, forecast_date AS day
    FROM predictions
    WHERE restaurant IS NOT NULL AND forecast_date IS NOT NULL AND created_at IS NOT NULL
)"""

FORECASTS_CTE = f"""{VERSIONS_CTE},
latest AS (
    SELECT * FROM versions QUALIFY created_at = max(created_at) OVER (PARTITION BY restaurant, day)
),
forecasts AS (SELECT restaurant, day, sum(total_gross) AS forecast FROM latest GROUP BY ALL)"""

SCORED_CTE = f"""{ACTUALS_CTE}, {FORECASTS_CTE},
scored AS (
    SELECT restaurant, day, actual, forecast, actual - forecast AS miss
    FROM actuals JOIN forecasts USING (restaurant, day)
    WHERE actual IS NOT NULL AND forecast IS NOT NULL
)"""

FIRST_LAST_CTE = """ends AS (
    SELECT restaurant, forecast_date, count(*) AS version_count,
           first(total_gross ORDER BY created_at NULLS LAST, id) AS first_total_gross,
           last(total_gross ORDER BY created_at NULLS LAST, id) AS last_total_gross
    FROM predictions
    WHERE restaurant IS NOT NULL AND forecast_date IS NOT NULL
    GROUP BY ALL
)"""

FAMILY_ROWS_CTE = """family_rows AS (
    SELECT 'daily' AS family, NULL::VARCHAR AS slot, restaurant, forecast_date, total_gross, created_at
    FROM predictions
    UNION ALL
    SELECT 'hourly', forecast_hour::VARCHAR, restaurant, forecast_date, total_gross, created_at
    FROM hourly_predictions
    UNION ALL
    SELECT 'supergroup', supergroup, restaurant, forecast_date, total_gross, created_at
    FROM supergroup_predictions
    UNION ALL
    SELECT 'product_mix', product_group, restaurant, forecast_date, total_gross, created_at
    FROM product_mix_predictions
    UNION ALL
    SELECT 'type', order_type, restaurant, forecast_date, total_gross, created_at
    FROM type_predictions
)"""

IS_MONITORED = "restaurant NOT IN ('Trial Kitchen A', 'Trial Kitchen B')"

IS_UNUSUAL = "(isnan(percentage_difference) OR abs(percentage_difference) > 50)"


def percent(numerator: str, denominator: str) -> str:
    """Build SQL for an unrounded percentage, which is null if ``denominator`` is zero."""
    return f"({numerator})::DOUBLE / nullif({denominator}, 0)::DOUBLE * 100"


def rounded_percent(
    numerator: str, denominator: str, *, half_even: bool = False
) -> str:
    """Build SQL for a percentage rounded to two decimals, using integer cents because DuckDB divides in doubles."""
    dividend = f"(abs({numerator}) * 1000000)::HUGEINT"
    divisor = f"nullif((abs({denominator}) * 100)::HUGEINT, 0)"
    basis_points = f"(2 * {dividend} + {divisor}) // (2 * {divisor})"
    if half_even:
        basis_points += f" - ((2 * {dividend}) % (4 * {divisor}) = {divisor})::INT"
    return f"((({basis_points}) * sign({numerator}) * sign({denominator}))::DECIMAL(26, 0) * 0.01)"


_FIRST_AMOUNT = "first_total_gross::DECIMAL(28, 2)"
DRIFT_PCT = rounded_percent(f"last_total_gross - {_FIRST_AMOUNT}", _FIRST_AMOUNT)
