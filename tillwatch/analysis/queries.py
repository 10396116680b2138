"""Entry points that run each analysis on a directory of source tables."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from tillwatch.analysis import (
    accuracy,
    conflicts,
    coverage,
    estimates,
    hours,
    incidents,
    overrides,
    ownership,
    reversals,
    revisions,
    sales,
    slots,
)
from tillwatch.functions.dates import start_of_month
from tillwatch.operators.comparison import scored_days
from tillwatch.session import resolve_output_dir, writing_by_folder
from tillwatch.sources.files import publishing
from tillwatch.sources.folder import (
    read_table_list,
    read_sales_and_forecasts,
    read_table,
    read_tables,
    table_path,
)
from tillwatch.sources.schemas import CATEGORY_FAMILIES, FAMILY_TABLES
from tillwatch.timetable import (
    DEFAULT_FIRST_DAY,
    DEFAULT_AS_OF_TIMESTAMP,
    DEFAULT_RUN_DATE,
    DateRange,
    day_before,
    days_after,
)


def monthly_accuracy_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute MAE, RMSE, MAPE, WAPE and bias of the latest forecast, per restaurant and month."""
    return accuracy.build_monthly_scorecard(
        scored_days(*read_sales_and_forecasts(spark, data_dir))
    )


def worst_forecast_misses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten restaurants with the largest absolute forecast error for each business day."""
    return accuracy.rank_largest_errors(
        scored_days(*read_sales_and_forecasts(spark, data_dir))
    )


def forecast_bias_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of consistent over- or under-forecasting that last at least a week."""
    return accuracy.find_bias_streaks(
        scored_days(*read_sales_and_forecasts(spark, data_dir))
    )


def rolling_week_sales_vs_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare rolling seven-day sales and forecast totals ending on each sales day."""
    return accuracy.compare_rolling_totals(*read_sales_and_forecasts(spark, data_dir))


def forecast_skill_vs_naive(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the forecast with a seasonal naive baseline (last week's sales), per restaurant and weekday."""
    return accuracy.compare_to_seasonal_naive(
        *read_sales_and_forecasts(spark, data_dir)
    )


def accuracy_by_lead_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each restaurant's forecast error at lead times of 0 to 14 days."""
    return accuracy.compute_lead_time_accuracy(
        *read_sales_and_forecasts(spark, data_dir)
    )


def hourly_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast error per restaurant and hour of day."""
    return slots.compute_hourly_accuracy(
        *read_table_list(spark, data_dir, "sales_data", "hourly_predictions")
    )


def category_forecast_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare supergroup, product-mix and order-type forecasts with the sales of each category."""
    table_names = ["sales_data", *(family.table for family in CATEGORY_FAMILIES)]
    return slots.compute_category_accuracy(read_tables(spark, data_dir, table_names))


def family_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile hourly and category forecast totals with the daily forecast."""
    return slots.reconcile_families(read_tables(spark, data_dir, FAMILY_TABLES))


def forecast_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every forecast version with its version number, previous amount and validity interval."""
    return revisions.build_version_history(read_table(spark, data_dir, "predictions"))


def forecast_as_known_at(
    spark: SparkSession, data_dir: str, moment: datetime = DEFAULT_AS_OF_TIMESTAMP
) -> DataFrame:
    """Return the forecast versions that were current as of ``moment``."""
    return revisions.get_versions_as_of(
        read_table(spark, data_dir, "predictions"), moment
    )


def stored_change_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find versions whose stored percentage change, which alerts rely on, does not match the history."""
    return revisions.audit_stored_changes(read_table(spark, data_dir, "predictions"))


def forecast_revision_value(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the errors of the first and last versions to measure whether revisions improve accuracy."""
    return revisions.compute_revision_value(*read_sales_and_forecasts(spark, data_dir))


def alert_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the alerts each candidate threshold would have raised, and how many were true positives."""
    return revisions.backtest_thresholds(*read_sales_and_forecasts(spark, data_dir))


def forecast_jump_reversals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each forecast jump of over 50 percent with the time it first reverted, if it did."""
    return reversals.find_jump_reversals(read_table(spark, data_dir, "predictions"))


def effective_forecast(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the effective forecast (latest manual override, else model forecast), partitioned by month."""
    effective = overrides.resolve_effective_forecasts(
        *read_table_list(spark, data_dir, "predictions", "user_predictions")
    )
    path = table_path(
        resolve_output_dir(spark, output_dir, "effective-forecast"),
        "effective_forecast",
    )
    with publishing(spark, path) as staging_path, writing_by_folder(spark):
        effective.withColumn(
            "month", start_of_month("forecast_date")
        ).write.partitionBy("month").parquet(staging_path)
    return spark.read.schema(effective.schema).parquet(path).drop("month")


def override_value_added(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the error of each manual override with that of the model forecast it overrode."""
    return overrides.value_added(
        *read_table_list(
            spark, data_dir, "sales_data", "predictions", "user_predictions"
        )
    )


def opening_hours_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of active rules that set different opening hours for the same restaurant and day."""
    return conflicts.find_conflicting_rules(
        read_table(spark, data_dir, "opening_hours")
    )


def forecast_calendar_mismatches(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find days in the next two weeks on which the forecast is inconsistent with the opening hours."""
    tables = read_table_list(
        spark, data_dir, "predictions", "opening_hours", "restaurants"
    )
    return hours.find_calendar_mismatches(*tables, days_after(run_date))


def hours_change_forecast_impact(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Return days in the next two weeks whose opening hours have changed, with the affected forecast."""
    tables = read_table_list(
        spark,
        data_dir,
        "predictions",
        "opening_hours",
        "opening_hours_baseline",
        "restaurants",
    )
    return hours.compute_hours_change_impact(*tables, days_after(run_date))


def sales_outside_opening_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days with sales outside the recorded opening hours, a sign that those hours are wrong."""
    return hours.find_sales_outside_hours(
        *read_table_list(spark, data_dir, "sales_data", "opening_hours", "restaurants")
    )


def missing_sales_days(
    spark: SparkSession,
    data_dir: str,
    first_day: date = DEFAULT_FIRST_DAY,
    run_date: date = DEFAULT_RUN_DATE,
) -> DataFrame:
    """Find days before ``run_date`` on which a restaurant was open but has no sales records."""
    tables = read_table_list(
        spark, data_dir, "sales_data", "opening_hours", "restaurants"
    )
    return hours.find_open_days_without_sales(
        *tables, DateRange(first_day, day_before(run_date))
    )


def late_sales_restatement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find daily sales totals restated by records that arrived after the morning report."""
    return sales.find_late_restatements(read_table(spark, data_dir, "sales_data"))


def sales_outlier_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose sales are outliers for that restaurant and weekday."""
    return sales.find_outlier_days(read_table(spark, data_dir, "sales_data"))


def forecast_run_outages(
    spark: SparkSession, data_dir: str, run_date: date = DEFAULT_RUN_DATE
) -> DataFrame:
    """Find past and ongoing date ranges in which a forecast family did not run for a restaurant."""
    return coverage.find_run_outages(
        read_tables(spark, data_dir, FAMILY_TABLES), run_date
    )


def watch_list_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which watch list names are unregistered, have no data, or have data under another spelling."""
    tables = read_table_list(
        spark, data_dir, "watch_list", "restaurants", "sales_data", "predictions"
    )
    return coverage.compute_watch_list_coverage(*tables)


def approx_error_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the percentage error across all forecast versions, by lead time."""
    return estimates.estimate_error_percentiles(
        *read_sales_and_forecasts(spark, data_dir)
    )


def approx_sales_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate percentiles of the ingestion delay of sales records."""
    return estimates.estimate_delay_percentiles(
        read_table(spark, data_dir, "sales_data")
    )


def approx_forecast_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many distinct restaurants and restaurant-days each forecast family refreshed."""
    return estimates.estimate_refresh_coverage(
        read_tables(spark, data_dir, FAMILY_TABLES)
    )


def alert_incident_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unusual-forecast alerts into incidents across consecutive days and restaurants of one company."""
    return incidents.group_incidents(read_table(spark, data_dir, "predictions"))


def company_accuracy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up sales, forecast and error by restaurant, parent and company, with a grand total."""
    return ownership.compute_company_accuracy(
        *read_sales_and_forecasts(spark, data_dir)
    )


def site_hierarchy_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each restaurant's hierarchy root and subtree sales; parent chains with a cycle have no root."""
    return ownership.build_parent_hierarchy(*read_sales_and_forecasts(spark, data_dir))
