"""Entry points for running the daily monitoring pipelines on a folder of source tables.

If ``output_dir`` is omitted, they perform a trial run in a new temporary folder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT, TRIAL_KITCHENS
from tillwatch.operators.watch import read_tables_with_watch_list
from tillwatch.plans import backfill, catch_up, export, nightly
from tillwatch.plans.ledger import Ledger
from tillwatch.reports.catalog import (
    DRIFT,
    MONTH_ERROR,
    OVERRIDES,
    REPORT_TABLES,
    Settings,
)
from tillwatch.session import resolve_output_dir
from tillwatch.sources.folder import ReadFilter
from tillwatch.timetable import (
    DEFAULT_FIRST_MISSED_RUN,
    DEFAULT_FIRST_RUN,
    DEFAULT_RUN_DATE,
    DateRange,
    day_before,
)


def nightly_load_and_report(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = ALERT_THRESHOLD_PCT,
    excluded: Sequence[str] = TRIAL_KITCHENS,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Merge the forecast feed, clean and load the tables, and publish the resulting daily report."""
    tables = read_tables_with_watch_list(spark, data_dir, nightly.NIGHTLY_TABLES, watch)
    folder = resolve_output_dir(spark, output_dir, "nightly")
    return nightly.run_nightly_pipeline(
        spark, tables, run_date, Settings(threshold, excluded), folder
    )


def missed_runs_catch_up(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = DEFAULT_FIRST_MISSED_RUN,
    run_date: date = DEFAULT_RUN_DATE,
    threshold: float = ALERT_THRESHOLD_PCT,
    excluded: Sequence[str] = TRIAL_KITCHENS,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Publish the daily report as of each missed run date, and return row and restaurant counts per report."""
    folder = resolve_output_dir(spark, output_dir, "reports")
    runs = DateRange(first_run, run_date)
    tables = read_tables_with_watch_list(spark, data_dir, REPORT_TABLES, watch)
    catch_up.catch_up(spark, tables, runs, Settings(threshold, excluded), folder)
    return catch_up.report_sizes(spark, runs, folder)


def month_error_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = DEFAULT_FIRST_RUN,
    run_date: date = DEFAULT_RUN_DATE,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill the month-to-date error as of each past run, partitioned by run date."""
    runs = DateRange(first_run, run_date)
    tables = read_tables_with_watch_list(
        spark,
        data_dir,
        MONTH_ERROR.tables,
        watch,
        ReadFilter(days=backfill.error_days(runs)),
    )
    folder = resolve_output_dir(spark, output_dir, "month-error-history")
    return backfill.overwrite_runs(
        backfill.month_error_history(*tables.values(), runs), runs, folder
    )


def forecast_trend_backfill(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = DEFAULT_FIRST_RUN,
    run_date: date = DEFAULT_RUN_DATE,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill the two-week forecast trend as of each past run, partitioned by run date."""
    runs = DateRange(first_run, run_date)
    tables = read_tables_with_watch_list(
        spark, data_dir, DRIFT.tables, watch, ReadFilter(days=backfill.trend_days(runs))
    )
    folder = resolve_output_dir(spark, output_dir, "trend-history")
    return backfill.overwrite_runs(
        backfill.trend_history(*tables.values(), runs), runs, folder
    )


def override_notification_ledger(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    first_run: date = DEFAULT_FIRST_RUN,
    run_date: date = DEFAULT_RUN_DATE,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Backfill any missing earlier runs, record this run's manual forecasts, and return the ledger entries."""
    tables = read_tables_with_watch_list(
        spark, data_dir, OVERRIDES.tables, watch
    ).values()
    ledger = Ledger(spark, resolve_output_dir(spark, output_dir, "override-ledger"))
    last_recorded_run = ledger.last_run()
    if last_recorded_run is None or last_recorded_run < day_before(run_date):
        ledger.record(
            *tables, DateRange(last_recorded_run or first_run, day_before(run_date))
        )
    ledger.record(*tables, DateRange(run_date, run_date))
    return ledger.entries()
