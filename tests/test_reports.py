"""Tests for the business rules of the seven daily reports, using datasets small enough to verify by hand."""

import math
import re
from datetime import date

import pytest

from tests.building import stringify_rows
from tests.comparing import assert_rows
from tests.plan_text import get_query_plan, count_table_scans
from tillwatch.analysis.queries import family_reconciliation, monthly_accuracy_scorecard
from tillwatch.operators.watch import create_watch_list
from tillwatch.reports import queries
from tillwatch.sources.folder import read_table, table_path

TODAY = date(2025, 3, 20)
SALES_COLUMNS = "restaurant gastronomic_day total_net"
FORECAST_COLUMNS = "restaurant forecast_date total_gross created_at"
EARLY = "2025-02-01 01:00"
LATE = "2025-02-02 01:00"


@pytest.fixture
def watch_list(spark):
    return create_watch_list(spark, ["Pier", "Loft", "Pier"])


def collect_ordered_rows(report, *columns):
    return stringify_rows(report.orderBy("place").drop("place"), *columns)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [
        (queries.month_to_date_error, "GreaterThanOrEqual(gastronomic_day,2025-03-01)"),
        (queries.month_to_date_error, "LessThanOrEqual(forecast_date,2025-03-19)"),
    ],
)
def test_date_filters_are_pushed_down_and_unused_columns_are_pruned(
    spark, sample_dir, query, pushed
):
    plan = get_query_plan(query(spark, sample_dir), "formatted")
    assert pushed in plan
    assert "parent_restaurant" not in plan and "sold_at" not in plan


def test_daily_alerts_prune_partitions_by_load_date(spark, awkward_dir, tmp_path):
    predictions = read_table(spark, awkward_dir, "predictions").selectExpr(
        "*", "date(created_at) AS load_date"
    )
    predictions.write.partitionBy("load_date").parquet(
        table_path(str(tmp_path), "predictions")
    )
    alerts = queries.unusual_forecast_alerts(
        spark, str(tmp_path), watch=["Pier", "Loft"]
    )
    assert re.search(
        r"PartitionFilters: .*load_date#\d+ >= 2025-03-20",
        get_query_plan(alerts, "formatted"),
    )
    assert_rows(
        alerts,
        queries.unusual_forecast_alerts(spark, awkward_dir, watch=["Pier", "Loft"]),
    )
    assert not alerts.isEmpty()


@pytest.mark.parametrize("query", [monthly_accuracy_scorecard, family_reconciliation])
def test_latest_forecast_queries_scan_each_table_once(spark, awkward_dir, query):
    assert set(count_table_scans(lambda: query(spark, awkward_dir)).values()) == {1}
