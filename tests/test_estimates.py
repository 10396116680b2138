"""Tests that sketch-based estimates stay within their error bounds of the exact values."""

import math

import pytest

from tests.comparing import connect_duckdb
from tillwatch.analysis import queries
from tillwatch.operators.sql import ACTUALS_CTE, FAMILY_ROWS_CTE, VERSIONS_CTE

RANK_TOLERANCE = 0.002


@pytest.fixture(params=["awkward_dir", "sample_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(estimates, quantiles, values):
    values = sorted(values)
    assert list(estimates) == sorted(estimates)
    for estimate, quantile in zip(estimates, quantiles, strict=True):
        min_rank = max(math.floor((quantile - RANK_TOLERANCE) * len(values)), 1)
        max_rank = min(
            math.ceil((quantile + RANK_TOLERANCE) * len(values)) + 1, len(values)
        )
        assert values[min_rank - 1] - 1e-6 <= estimate <= values[max_rank - 1] + 1e-6


def test_error_percentiles(spark, data_dir):
    exact_sql = f"""
        WITH {ACTUALS_CTE}, {VERSIONS_CTE}
        SELECT day - created_at::DATE, list(abs(actual - total_gross) / abs(total_gross) * 100)
        FROM versions JOIN actuals USING (restaurant, day) WHERE actual IS NOT NULL AND total_gross <> 0 GROUP BY ALL
    """
    errors = dict(connect_duckdb(data_dir).execute(exact_sql).fetchall())
    rows = queries.approx_error_percentiles(spark, data_dir).collect()
    assert sorted(row.lead_days for row in rows) == sorted(errors)
    for lead_days, count, *estimates in rows:
        assert count == len(errors[lead_days])
        assert_quantiles(estimates, (0.5, 0.9, 0.99), errors[lead_days])


def test_delay_percentiles(spark, data_dir):
    exact_sql = """
        SELECT restaurant, list((epoch_us(created_at) - epoch_us(sold_at)) / 1e6)
        FROM sales_data WHERE restaurant IS NOT NULL AND created_at - sold_at IS NOT NULL GROUP BY ROLLUP (restaurant)
    """
    delays = dict(connect_duckdb(data_dir).execute(exact_sql).fetchall())
    rows = queries.approx_sales_delay_percentiles(spark, data_dir).collect()
    assert len(rows) == len(delays)
    for scope, restaurant, count, *estimates, max_delay in rows:
        assert scope == ("all" if restaurant is None else "restaurant")
        assert (count, max_delay) == (
            len(delays[restaurant]),
            pytest.approx(max(delays[restaurant]), rel=1e-15),
        )
        assert_quantiles(estimates, (0.5, 0.95, 0.99), delays[restaurant])


def test_distinct_counts(spark, data_dir):
    exact_sql = f"""
        WITH {FAMILY_ROWS_CTE},
        written AS (
            SELECT family, created_at::DATE AS day, restaurant, (restaurant, forecast_date) AS site_day
            FROM family_rows WHERE restaurant IS NOT NULL AND forecast_date IS NOT NULL
        )
        SELECT (family, run_day), [
            count(*) FILTER (day = run_day), count(DISTINCT restaurant) FILTER (day = run_day),
            count(DISTINCT site_day) FILTER (day = run_day), count(DISTINCT restaurant), count(DISTINCT site_day)
        ]
        FROM (SELECT DISTINCT family, day AS run_day FROM written) JOIN written USING (family)
        WHERE day BETWEEN run_day - 6 AND run_day GROUP BY family, run_day
    """
    counts = dict(connect_duckdb(data_dir).execute(exact_sql).fetchall())
    rows = queries.approx_forecast_coverage(spark, data_dir).collect()
    assert len(rows) == len(counts)
    for family, run_day, row_count, *estimates in rows:
        assert row_count == counts[family, run_day][0]
        assert estimates == pytest.approx(counts[family, run_day][1:], rel=0.05, abs=2)
