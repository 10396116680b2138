"""Aggregate sales and the latest forecast to one row per restaurant and day.

This step reduces the large tables to a daily grain, regardless of the number of till lines or forecast
versions, so downstream per-restaurant windows and arrays are bounded in size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from tillwatch.functions.money import TOTAL_TYPE, total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.versions import summarize_latest

SITE_DAY_KEY = ["restaurant", "day"]
SALES_DAY_KEY = ["restaurant", "gastronomic_day"]


def with_day(df: DataFrame) -> DataFrame:
    """Rename the sales or forecast date column to ``day`` and drop rows with a null restaurant or day."""
    renamed = df.withColumnsRenamed({"gastronomic_day": "day", "forecast_date": "day"})
    return renamed.filter(all_not_null(*SITE_DAY_KEY))


def daily_actuals(sales: DataFrame) -> DataFrame:
    """Sum net sales per restaurant and day as ``actual``. Days with only null amounts are omitted."""
    valid_sales = with_day(sales).filter(all_not_null("total_net"))
    return valid_sales.groupBy(*SITE_DAY_KEY).agg(total("total_net").alias("actual"))


def daily_forecasts(predictions: DataFrame) -> DataFrame:
    """Sum the latest version's amounts per restaurant and day as ``forecast``."""
    latest = summarize_latest(
        with_day(predictions), SITE_DAY_KEY, forecast=total("total_gross")
    )
    return latest.drop("created_at")


def compare_sales_to_forecasts(
    sales: DataFrame, forecasts: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return ``actual``, ``has_sales``, ``forecast`` and ``forecast_at`` for each key in either input.

    ``forecast_at`` is the latest version's timestamp, or null if there is none. Both aggregations leave
    their output partitioned by the join keys, so the join needs no extra shuffle.
    """
    actuals = sales.groupBy(*keys).agg(
        total("total_net").alias("actual"), lit(True).alias("has_sales")
    )
    latest = summarize_latest(forecasts, keys, forecast=total("total_gross"))
    joined = actuals.join(
        latest.withColumnRenamed("created_at", "forecast_at"), list(keys), "full"
    )
    return joined.withColumn("has_sales", col("has_sales").isNotNull())


def daily_comparison(sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Apply ``compare_sales_to_forecasts`` per restaurant and day."""
    return compare_sales_to_forecasts(
        with_day(sales), with_day(predictions), SITE_DAY_KEY
    )


def forecast_error() -> Column:
    """Return ``actual - forecast``, which is positive when the forecast was too low."""
    return (col("actual") - col("forecast")).cast(TOTAL_TYPE)


def scored_days(sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return the restaurant days that have both an ``actual`` and a ``forecast``, with their ``error``."""
    return (
        daily_comparison(sales, predictions)
        .filter(all_not_null("actual", "forecast"))
        .select(*SITE_DAY_KEY, "actual", "forecast", forecast_error().alias("error"))
    )
