"""Validate forecasts and sales against the recorded opening hours."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    coalesce,
    col,
    count,
    datediff,
    desc,
    greatest,
    hour,
    last,
    least,
    lit,
    struct,
    when,
)

from tillwatch.functions.dates import explode_days
from tillwatch.functions.money import total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import SITE_DAY_KEY, with_day, daily_forecasts
from tillwatch.operators.opening_hours import (
    hours_during,
    hours_on,
    is_open,
    registered_names,
)
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import materialize
from tillwatch.timetable import DateRange

_HOURS_PER_DAY = 24


def find_calendar_mismatches(
    predictions: DataFrame,
    rules: DataFrame,
    restaurants: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Find days with no opening-hour rule, open days without a positive forecast, and closed days with one."""
    expects_sales = coalesce(col("forecast") > 0, lit(False))
    issue = (
        when(col("rule_id").isNull(), "no_hours")
        .when(is_open() & ~expects_sales, "open_without_forecast")
        .when(~is_open() & expects_sales, "closed_with_forecast")
    )
    calendar = (
        registered_names(restaurants)
        .withColumn("day", explode_days(date_range))
        .join(hours_during(rules, restaurants, date_range), SITE_DAY_KEY, "left")
    )
    return (
        _with_forecast(calendar, predictions, date_range)
        .select(
            "restaurant", "forecast_date", issue.alias("issue"), "rule_id", "forecast"
        )
        .filter(all_not_null("issue"))
    )


def compute_hours_change_impact(
    predictions: DataFrame,
    live_rules: DataFrame,
    baseline_rules: DataFrame,
    restaurants: DataFrame,
    date_range: DateRange,
) -> DataFrame:
    """Return the days whose hours differ between the baseline and live rules, with their forecast."""
    old_hours, new_hours = (
        hours_during(rules, restaurants, date_range).select(
            *SITE_DAY_KEY, struct("start_hour", "end_hour").alias(side)
        )
        for side, rules in (("old", baseline_rules), ("new", live_rules))
    )
    changed = old_hours.join(new_hours, SITE_DAY_KEY, "full").filter(
        ~col("old").eqNullSafe(col("new"))
    )
    hour_columns = [
        col(side)[field].alias(f"{side}_{field}")
        for side in ("old", "new")
        for field in ("start_hour", "end_hour")
    ]
    return _with_forecast(changed, predictions, date_range).select(
        "restaurant", "forecast_date", *hour_columns, "forecast"
    )


def find_sales_outside_hours(
    sales: DataFrame, rules: DataFrame, restaurants: DataFrame
) -> DataFrame:
    """Find restaurant days with sales outside the effective opening hours.

    Rules have hourly granularity, so sales lines are scanned once and pre-aggregated by hour before the join.
    Hours are offsets from the start of the business day, clamped so that those no rule can cover share a bucket.
    """
    hour_offset = datediff(col("sold_at").cast("date"), "day").cast(
        "long"
    ) * _HOURS_PER_DAY + hour("sold_at")
    timestamped_sales = with_day(sales).filter(all_not_null("sold_at"))
    hourly_sales = timestamped_sales.groupBy(
        *SITE_DAY_KEY,
        greatest(least(hour_offset, lit(2 * _HOURS_PER_DAY)), lit(-1)).alias("hour"),
    ).agg(count("*").alias("lines"), total("total_net").alias("net"))
    hourly_sales = materialize(hourly_sales, "hourly-sales")
    effective_hours = hours_on(
        rules, restaurants, hourly_sales.select(*SITE_DAY_KEY).distinct()
    )

    start_hour = col("start_hour")
    end_hour = col("end_hour")
    end_hour = when(end_hour < start_hour, end_hour + _HOURS_PER_DAY).otherwise(
        end_hour
    )
    is_outside_hours = (col("hour") < start_hour) | (col("hour") >= end_hour)
    return (
        hourly_sales.join(effective_hours, SITE_DAY_KEY)
        .groupBy("restaurant", col("day").alias("gastronomic_day"), "rule_id")
        .agg(
            F.sum("lines").alias("judged_lines"),
            F.sum(when(is_outside_hours, col("lines"))).alias("outside_lines"),
            total(when(is_outside_hours, col("net"))).alias("outside_net"),
        )
        .filter(all_not_null("outside_lines"))
    )


def find_open_days_without_sales(
    sales: DataFrame, rules: DataFrame, restaurants: DataFrame, date_range: DateRange
) -> DataFrame:
    """Find days on which a restaurant was open but has no sales rows, with its previous and next sales days."""
    open_days = (
        hours_during(rules, restaurants, date_range)
        .filter(is_open())
        .select(*SITE_DAY_KEY)
    )
    sales_days = (
        with_day(sales)
        .select(*SITE_DAY_KEY)
        .distinct()
        .withColumn("sales_day", col("day"))
    )
    nearest_sales_days = {
        name: last("sales_day", ignorenulls=True).over(
            Window.partitionBy("restaurant").orderBy(order)
        )
        for name, order in (
            ("previous_sales_day", asc("day")),
            ("next_sales_day", desc("day")),
        )
    }
    return (
        union_by_name([open_days, sales_days])
        .withColumns(nearest_sales_days)
        .filter(~col("previous_sales_day").eqNullSafe(col("day")))
        .select("restaurant", col("day").alias("gastronomic_day"), *nearest_sales_days)
    )


def _with_forecast(
    site_days: DataFrame, predictions: DataFrame, date_range: DateRange
) -> DataFrame:
    forecasts = daily_forecasts(
        predictions.filter(col("forecast_date").between(*date_range))
    )
    return site_days.join(forecasts, SITE_DAY_KEY, "left").withColumnRenamed(
        "day", "forecast_date"
    )
