"""Streaming versions of the daily forecast reports: alerts, drift, freshness and error."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, max_by
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.alerts import (
    ALERT_THRESHOLD_PCT,
    TRIAL_KITCHENS,
    is_monitored,
    is_unusual,
)
from tillwatch.functions.dates import start_of_month, timestamp_ntz_literal
from tillwatch.functions.money import abs_percent_error, percent, total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import SALES_DAY_KEY
from tillwatch.operators.diff import absent_from
from tillwatch.operators.stacking import union_by_name, union_families
from tillwatch.operators.versions import (
    FORECAST_KEY,
    VERSION_KEY,
    dated_versions,
    ranked_amount,
)
from tillwatch.operators.watch import filter_watched
from tillwatch.sources.folder import Tables
from tillwatch.streaming.monitor import (
    for_each_batch,
    is_batch_pending,
    merge_batches,
    overwrite_aggregates,
    open_result_table,
)


def monitor_alerts(
    predictions: DataFrame,
    watch_list: DataFrame,
    folder: str,
    threshold: float = ALERT_THRESHOLD_PCT,
) -> DataStreamWriter:
    """Append an alert for each unusual forecast version of a watched restaurant, deduplicated across batches."""
    anomalies = predictions.filter(
        all_not_null("created_at") & is_unusual(threshold)
    ).select(
        col("created_at").cast("date").alias("alert_date"),
        *VERSION_KEY,
        "total_gross",
        "percentage_difference",
    )

    def append_new_alerts(batch_df: DataFrame, batch_id: int) -> None:
        alerts_table = open_result_table(
            batch_df.sparkSession, folder, start_of_month("alert_date")
        )
        if is_batch_pending(alerts_table, batch_id):
            alerts = filter_watched(batch_df.distinct(), watch_list)
            if alerts_table.exists():
                alerts = absent_from(
                    alerts,
                    alerts_table.read(alerts_table.parts_of(batch_df)),
                    alerts.columns,
                )
            alerts_table.append(alerts, batch_id)

    return for_each_batch(anomalies, folder, append_new_alerts)


def monitor_drift(predictions: DataFrame, folder: str) -> DataStreamWriter:
    """Track the first and latest forecast amounts, and the drift between them, per restaurant and day."""
    versions = predictions.filter(all_not_null(*FORECAST_KEY)).select(
        *FORECAST_KEY,
        lit(1).alias("version_count"),
        ranked_amount().alias("first_version"),
        ranked_amount().alias("last_version"),
    )
    return merge_batches(
        versions, folder, start_of_month("forecast_date"), _aggregate_drift
    )


def monitor_freshness(
    streams: Tables, folder: str, excluded: Collection[str] = TRIAL_KITCHENS
) -> DataStreamWriter:
    """Track the last run time and furthest forecast date per forecast family and restaurant."""
    status = (
        union_families(streams)
        .filter(is_monitored(excluded))
        .groupBy("family", "restaurant")
        .agg(
            count("*").alias("row_count"),
            F.max("created_at").alias("last_created_at"),
            F.max("forecast_date").alias("furthest_date"),
        )
    )
    return overwrite_aggregates(status, folder)


def with_staleness(status: DataFrame, run_date: date) -> DataFrame:
    """Add a ``stale`` flag to the ``monitor_freshness`` output. It can change with the date, even without new rows."""
    ran_today = col("last_created_at") >= timestamp_ntz_literal(run_date)
    return status.withColumn("stale", ~coalesce(ran_today, lit(False)))


def monitor_forecast_errors(
    sales: DataFrame, predictions: DataFrame, folder: str
) -> DataStreamWriter:
    """Track actual sales, the latest forecast and its error per restaurant and day."""
    actuals = sales.filter(all_not_null(*SALES_DAY_KEY)).select(
        *SALES_DAY_KEY, col("total_net").alias("actual")
    )
    versions = dated_versions(predictions).select(
        "restaurant",
        col("forecast_date").alias("gastronomic_day"),
        col("total_gross").alias("forecast"),
        col("created_at").alias("forecast_at"),
    )
    return merge_batches(
        union_by_name([actuals, versions]),
        folder,
        start_of_month("gastronomic_day"),
        _aggregate_forecast_errors,
    )


def _aggregate_drift(rows: DataFrame) -> DataFrame:
    """Merge forecast versions and previous aggregates into one row per restaurant and day."""
    first_gross = col("first_version.total_gross")
    last_gross = col("last_version.total_gross")
    return (
        rows.groupBy(*FORECAST_KEY)
        .agg(
            F.sum("version_count").alias("version_count"),
            F.min("first_version").alias("first_version"),
            F.max("last_version").alias("last_version"),
        )
        .withColumns(
            {
                "first_total_gross": first_gross,
                "last_total_gross": last_gross,
                "drift_pct": percent(last_gross - first_gross, first_gross),
            }
        )
    )


def _aggregate_forecast_errors(rows: DataFrame) -> DataFrame:
    """Merge sales line items, forecast versions and previous aggregates into one row per restaurant and day."""
    return (
        rows.groupBy(*SALES_DAY_KEY, "forecast_at")
        .agg(total("actual").alias("actual"), total("forecast").alias("forecast"))
        .groupBy(*SALES_DAY_KEY)
        .agg(
            total("actual").alias("actual"),
            max_by("forecast", "forecast_at").alias("forecast"),
            F.max("forecast_at").alias("forecast_at"),
        )
        .withColumn("abs_pct_error", abs_percent_error(col("actual"), col("forecast")))
    )
