"""Entry points for running the daily reports and their supporting queries on a folder of source tables.

``watch`` is an ordered list of restaurants that overrides the folder's watch list.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT, TRIAL_KITCHENS
from tillwatch.operators.comparison import daily_actuals
from tillwatch.operators.versions import FORECAST_KEY, first_and_last, latest_rows
from tillwatch.operators.watch import filter_watched, read_tables_with_watch_list
from tillwatch.reports import catalog
from tillwatch.sources.folder import ReadFilter, read_table_list, read_table
from tillwatch.timetable import DEFAULT_RUN_DATE, days_after, month_to_date


def _run_report(
    report: catalog.Report,
    spark: SparkSession,
    data_dir: str,
    run_date: date,
    watch: Sequence[str] | None,
    **settings
) -> DataFrame:
    tables = read_tables_with_watch_list(
        spark, data_dir, report.tables, watch, report.reach(run_date)
    )
    return report.for_readers(
        report.rows(tables, run_date, catalog.Settings(**settings))
    )


def recent_user_overrides(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Return manual forecasts entered for watched restaurants since 01:01 on the day before the run."""
    return _run_report(catalog.OVERRIDES, spark, data_dir, run_date, watch)


def opening_hours_changes(
    spark: SparkSession, data_dir: str, watch: Sequence[str] | None = None
) -> DataFrame:
    """Return the watched restaurants' current opening-hour rules that are not in the baseline."""
    return _run_report(catalog.HOURS, spark, data_dir, DEFAULT_RUN_DATE, watch)


def forecast_freshness_matrix(
    spark: SparkSession, data_dir: str, excluded: Sequence[str] = TRIAL_KITCHENS
) -> DataFrame:
    """Return the latest run date of each forecast family per restaurant."""
    return _run_report(
        catalog.FRESHNESS, spark, data_dir, DEFAULT_RUN_DATE, None, excluded=excluded
    )


def month_to_date_error(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Return the month-to-date mean absolute percentage error (MAPE) of daily forecasts per watched restaurant."""
    return _run_report(catalog.MONTH_ERROR, spark, data_dir, run_date, watch)


def unusual_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = ALERT_THRESHOLD_PCT,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Return forecast versions created on the run date whose reported change exceeds ``threshold`` (default 50%)."""
    return _run_report(
        catalog.UNUSUAL, spark, data_dir, run_date, watch, threshold=threshold
    )


def forecast_drift_report(
    spark: SparkSession,
    data_dir: str,
    run_date: date = DEFAULT_RUN_DATE,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Compare the first and last forecasts for the next two weeks, with each watched restaurant's trend."""
    return _run_report(catalog.DRIFT, spark, data_dir, run_date, watch)


def latest_forecast_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest forecast version per restaurant and day, including ties."""
    return latest_rows(read_table(spark, data_dir, "predictions"), FORECAST_KEY)


def first_and_last_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the version count and the first and last forecast amounts per restaurant and day."""
    return first_and_last(read_table(spark, data_dir, "predictions"))


def watched_daily_sales(
    spark: SparkSession, data_dir: str, watch: Sequence[str] | None = None
) -> DataFrame:
    """Return net sales per watched restaurant and business day."""
    sales, watch_list = read_tables_with_watch_list(
        spark, data_dir, ["sales_data", "watch_list"], watch
    ).values()
    return filter_watched(daily_actuals(sales), watch_list)
