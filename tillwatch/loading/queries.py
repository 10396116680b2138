"""Entry points for running the loading jobs on a folder of source tables.

A job rerun with the same ``output_dir`` resumes from the state stored there. Without ``output_dir``, it does
a trial run in a new scratch folder. The ``output_dir`` of a landing or validation job is itself a folder of
source tables that any other query can use as input.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillwatch.loading import (
    archive,
    baseline,
    duplicates,
    feed,
    history,
    incremental,
    validation,
)
from tillwatch.session import map_concurrently, resolve_output_dir
from tillwatch.sources.folder import read_table_list, read_table, read_tables
from tillwatch.sources.schemas import FACT_TABLES, FACTS, FAMILIES, FAMILY_TABLES
from tillwatch.timetable import DEFAULT_RUN_DATE


def duplicate_sales_audit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Store deduplicated sales, and return how much the duplicates inflate each day's totals."""
    folder = resolve_output_dir(spark, output_dir, "deduplicated-sales")
    return duplicates.summarize_duplicates_by_day(
        duplicates.write_clean_and_duplicates(
            read_table(spark, data_dir, "sales_data"), folder
        )
    )


def forecast_feed_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest raw forecast lines as typed rows, quarantine invalid ones, and return each line's status."""
    return feed.ingest(
        read_table(spark, data_dir, "prediction_feed"),
        resolve_output_dir(spark, output_dir, "feed"),
    )


def forecast_feed_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert incoming forecast versions into the stored history, and return the merge action for each."""
    lines, predictions = read_table_list(
        spark, data_dir, "prediction_feed", "predictions"
    )
    folder = resolve_output_dir(spark, output_dir, "forecast-history")
    return history.merge_feed(lines, history.open_history(spark, folder, predictions))


def current_forecast_upsert(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = incremental.DEFAULT_BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Upsert new versions into the stored current forecast per restaurant and day."""
    folder = resolve_output_dir(spark, output_dir, "current-forecast")
    predictions = read_table(spark, data_dir, "predictions")
    return incremental.CURRENT_FORECAST.load(
        predictions, folder, batches, delivery, by_file=True
    )


def daily_sales_incremental(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    batches: int = incremental.DEFAULT_BATCHES,
    delivery: str | None = None,
) -> DataFrame:
    """Update the stored daily sales totals with newly loaded sales lines, including late-arriving ones."""
    folder = resolve_output_dir(spark, output_dir, "daily-sales")
    sales = read_table(spark, data_dir, "sales_data")
    return incremental.DAILY_SALES.load(sales, folder, batches, delivery, by_file=True)


def hours_baseline_refresh(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the stored baseline with the live opening hours, and return the change log."""
    live, initial_baseline = read_table_list(
        spark, data_dir, "opening_hours", "opening_hours_baseline"
    )
    return baseline.refresh_baseline(
        live, initial_baseline, resolve_output_dir(spark, output_dir, "hours-baseline")
    )


def forecast_history_archive(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Archive superseded forecast versions for past dates, and return the active and archived totals."""
    folder = resolve_output_dir(spark, output_dir, "forecast-archive")
    tables = read_tables(spark, data_dir, FAMILY_TABLES)
    map_concurrently(
        spark,
        lambda family: archive.archive(tables[family.table], family, run_date, folder),
        FAMILIES,
    )
    return archive.archive_totals(spark, folder)
