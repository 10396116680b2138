"""Catch up on missed runs, using the data as of each run date."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_distinct, count_if, date_sub, least, lit

from tillwatch.functions.dates import (
    explode_days,
    first_visible_run_date,
    timestamp_ntz_literal,
)
from tillwatch.functions.money import total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import SALES_DAY_KEY
from tillwatch.operators.sieve import Sieve
from tillwatch.operators.stacking import values_to_df, union_by_name
from tillwatch.operators.versions import FORECAST_KEY, VERSION_KEY, latest_rows
from tillwatch.plans.daily import publish_report, published_dates, read_reports
from tillwatch.reports.catalog import HOURS, REPORTS, Settings
from tillwatch.reports.trailing import window_days
from tillwatch.session import map_concurrently, materialize
from tillwatch.sources.folder import Tables
from tillwatch.sources.schemas import SLOT_FAMILIES
from tillwatch.timetable import WEEK_DAYS, DateRange, month_to_date, run_timestamp


def tables_as_of(tables: Tables, run_date: date) -> Tables:
    """Filter out rows created after the run on ``run_date``. Rows with a null ``created_at`` are always kept."""
    is_visible = col("created_at").isNull() | (
        col("created_at") <= timestamp_ntz_literal(run_timestamp(run_date))
    )
    return {
        name: df.filter(is_visible) if "created_at" in df.columns else df
        for name, df in tables.items()
    }


def catch_up(
    spark: SparkSession,
    tables: Tables,
    runs: DateRange,
    settings: Settings,
    folder: str,
) -> list[date]:
    """Publish a report for every run date that lacks a complete one, and return those dates."""
    missed_dates = sorted(set(runs.days()) - published_dates(spark, folder))
    if not missed_dates:
        return missed_dates
    tables = _compact_tables(spark, tables, missed_dates[0])
    hours_changes = materialize(
        HOURS.rows(tables, missed_dates[0], settings), "hours-changes"
    )

    def publish(run_date: date) -> None:
        snapshot = tables_as_of(tables, run_date)
        sections = {
            report: report.rows(snapshot, run_date, settings)
            for report in REPORTS
            if report is not HOURS
        }
        publish_report(
            spark, sections | {HOURS: hours_changes}, run_date, settings, folder
        )

    map_concurrently(spark, publish, missed_dates)
    return missed_dates


def report_sizes(spark: SparkSession, runs: DateRange, folder: str) -> DataFrame:
    """Count the rows and distinct restaurants in each published report. Empty reports get zero counts."""
    expected = values_to_df(
        spark, "section", (report.name for report in REPORTS)
    ).withColumn("run_date", explode_days(runs))
    return (
        union_by_name([read_reports(spark, folder, *runs.days()), expected])
        .groupBy("run_date", col("section").alias("report"))
        .agg(
            count_if(col("row_no") > 0).alias("row_count"),
            count_distinct("restaurant").alias("restaurant_count"),
        )
    )


def _compact_tables(spark: SparkSession, tables: Tables, first_run: date) -> Tables:
    """Pre-aggregate and prune the large tables to avoid a full scan per run date, without changing the reports.

    The reports need only daily totals from sales and the latest run timestamps from slot forecasts.
    Rows are aggregated together only if they first become visible in the same run.
    """
    compacted = {
        family.table: tables[family.table]
        .groupBy("restaurant", _first_visible_run(first_run))
        .agg(_max_created_at())
        for family in SLOT_FAMILIES
    }
    compacted["sales_data"] = _reported_sales(tables["sales_data"], first_run)
    materialized_dfs = map_concurrently(
        spark, lambda name: materialize(compacted[name], name), compacted
    )
    materialized_tables = dict(zip(compacted, materialized_dfs, strict=True))
    forecasts = _reported_forecasts(
        tables["predictions"], materialized_tables["sales_data"], first_run
    )
    return {
        **tables,
        **materialized_tables,
        "predictions": materialize(forecasts, "predictions"),
    }


def _reported_sales(sales: DataFrame, first_run: date) -> DataFrame:
    """Return daily sales totals from the first run's reporting month onward, plus older ones in a trailing window.

    ``from_day`` and ``to_day`` bound the window of the run in which a total first becomes visible.
    Later windows never start earlier.
    """
    daily_totals = (
        sales.filter(all_not_null(*SALES_DAY_KEY))
        .groupBy(*SALES_DAY_KEY, _first_visible_run(first_run))
        .agg(total("total_net").alias("total_net"), _max_created_at())
    )
    day = col("gastronomic_day")
    return (
        daily_totals.withColumn(
            "to_day",
            F.max(day).over(Window.partitionBy("restaurant").orderBy("first_seen")),
        )
        .withColumn("from_day", date_sub("to_day", WEEK_DAYS - 1))
        .filter(day >= least("from_day", lit(month_to_date(first_run).first)))
    )


def _reported_forecasts(
    versions: DataFrame, sales: DataFrame, first_run: date
) -> DataFrame:
    """Prune most of the daily forecast history before the first run. ``sales`` comes from ``_reported_sales``.

    From that history, reports need only each restaurant's latest timestamp and the latest version of each day
    that is in or after the first run's reporting month, or in one of the restaurant's trailing windows.
    """
    day = col("forecast_date")
    month_start = month_to_date(first_run).first
    is_historical = (
        all_not_null(*VERSION_KEY)
        & (day <= first_run)
        & (col("created_at") < timestamp_ntz_literal(first_run))
    )
    versions = versions.select(
        "id", *VERSION_KEY, "total_gross", "percentage_difference"
    )

    windows = window_days(sales.select("restaurant", "from_day", "to_day").distinct())
    older_window_days = windows.withColumnRenamed("day", "forecast_date").filter(
        day < month_start
    )
    candidates, unmatched = Sieve.of_keys(older_window_days, FORECAST_KEY).sift(
        versions.filter(is_historical), also=day >= month_start
    )
    latest_timestamps = unmatched.groupBy("restaurant").agg(_max_created_at())
    return union_by_name(
        [
            versions.filter(~is_historical),
            latest_rows(candidates, FORECAST_KEY),
            latest_timestamps,
        ]
    )


def _first_visible_run(first_run: date) -> Column:
    return first_visible_run_date(col("created_at"), lit(first_run)).alias("first_seen")


def _max_created_at() -> Column:
    return F.max("created_at").alias("created_at")
