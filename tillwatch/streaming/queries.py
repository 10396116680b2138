"""Entry points for running the streaming monitors on a folder of source tables.

Each processes all new rows, stops, and returns its result table. Reusing an ``output_dir`` resumes
from its checkpoint. Without one, the monitor starts from the beginning in a scratch folder.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.alerts import ALERT_THRESHOLD_PCT, TRIAL_KITCHENS
from tillwatch.operators.watch import read_tables_with_watch_list
from tillwatch.session import map_concurrently, resolve_output_dir
from tillwatch.sources.schemas import FAMILY_TABLES
from tillwatch.streaming import followups, forecasts, hourly_sales, runs
from tillwatch.streaming.monitor import read_results, run_available_now
from tillwatch.streaming.tables import stream_table
from tillwatch.timetable import DEFAULT_RUN_DATE


def stream_unusual_forecast_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: float = ALERT_THRESHOLD_PCT,
    watch: Sequence[str] | None = None,
) -> DataFrame:
    """Emit deduplicated alerts for unusual changes as forecast versions arrive."""
    folder = resolve_output_dir(spark, output_dir, "live-alerts")
    predictions = stream_table(spark, data_dir, "predictions", folder)
    watch_list = read_tables_with_watch_list(spark, data_dir, ["watch_list"], watch)[
        "watch_list"
    ]
    run_available_now(
        forecasts.monitor_alerts(predictions, watch_list, folder, threshold)
    )
    return read_results(spark, folder)


def stream_forecast_drift(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Track the first and last forecast per restaurant day, handling out-of-order versions."""
    folder = resolve_output_dir(spark, output_dir, "live-drift")
    run_available_now(
        forecasts.monitor_drift(
            stream_table(spark, data_dir, "predictions", folder), folder
        )
    )
    return read_results(spark, folder).drop("first_version", "last_version")


def stream_family_freshness(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
    excluded: Sequence[str] = TRIAL_KITCHENS,
) -> DataFrame:
    """Track the last run time and furthest forecast date per restaurant for all five forecast families."""
    folder = resolve_output_dir(spark, output_dir, "live-freshness")
    streams = dict(
        zip(
            FAMILY_TABLES,
            _read_streams(spark, data_dir, folder, *FAMILY_TABLES),
            strict=True,
        )
    )
    run_available_now(forecasts.monitor_freshness(streams, folder, excluded))
    return forecasts.with_staleness(read_results(spark, folder), run_date)


def stream_sales_vs_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Update the forecast error per restaurant day as sales and forecast versions arrive."""
    folder = resolve_output_dir(spark, output_dir, "live-errors")
    run_available_now(
        forecasts.monitor_forecast_errors(
            *_read_streams(spark, data_dir, folder, "sales_data", "predictions"), folder
        )
    )
    return read_results(spark, folder).drop("forecast_at")


def stream_hourly_sales(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate incoming sales lines and aggregate them per restaurant and hour."""
    folder = resolve_output_dir(spark, output_dir, "live-hourly-sales")
    run_available_now(
        hourly_sales.monitor_hourly_sales(
            stream_table(spark, data_dir, "sales_data", folder), folder
        )
    )
    return read_results(spark, folder)


def stream_forecast_runs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Reconstruct each restaurant's forecast runs by sessionizing its forecast versions."""
    folder = resolve_output_dir(spark, output_dir, "live-runs")
    run_available_now(
        runs.monitor_runs(stream_table(spark, data_dir, "predictions", folder), folder)
    )
    return read_results(spark, folder)


def stream_override_followups(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    threshold: int = ALERT_THRESHOLD_PCT,
) -> DataFrame:
    """Warn when the model deviates from a manual override by over ``threshold`` percent in the next 24 hours."""
    folder = resolve_output_dir(spark, output_dir, "live-followups")
    overrides, versions = _read_streams(
        spark, data_dir, folder, "user_predictions", "predictions"
    )
    run_available_now(
        followups.monitor_overrides(overrides, versions, folder, threshold)
    )
    return read_results(spark, folder)


def _read_streams(
    spark: SparkSession, data_dir: str, folder: str, *tables: str
) -> list[DataFrame]:
    return map_concurrently(
        spark, lambda table: stream_table(spark, data_dir, table, folder), tables
    )
