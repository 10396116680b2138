"""Accuracy metrics comparing the daily forecast with actual sales.

Functions that take ``scored`` expect the output of ``operators.comparison.scored_days``.
"""

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    bool_or,
    col,
    count,
    count_if,
    datediff,
    desc,
    first,
    lag,
    lead,
    max_by,
    posexplode,
    row_number,
    sqrt,
    trunc,
    unix_date,
    weekday,
    when,
)

from tillwatch.functions.money import (
    TOTAL_TYPE,
    abs_percent_error,
    percent,
    ratio,
    total,
    weighted_percent_error,
)
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import (
    SITE_DAY_KEY,
    with_day,
    daily_actuals,
    daily_comparison,
    forecast_error,
)
from tillwatch.operators.skew import repartition_unless_skewed, lookup
from tillwatch.timetable import HORIZON_DAYS, WEEK_DAYS


def build_monthly_scorecard(scored: DataFrame) -> DataFrame:
    """Compute MAE, RMSE, MAPE, WAPE and bias per restaurant and month."""
    error = col("error").cast("double")
    return scored.groupBy("restaurant", trunc("day", "month").alias("month_start")).agg(
        count("*").alias("scored_days"),
        total("actual").alias("actual_sum"),
        total("forecast").alias("forecast_sum"),
        avg(F.abs(error)).alias("mae"),
        sqrt(avg(error * error)).alias("rmse"),
        avg(abs_percent_error(col("actual"), col("forecast"))).alias("mape_pct"),
        weighted_percent_error("error", "actual").alias("wape_pct"),
        percent(F.sum("error"), F.sum("actual")).alias("bias_pct"),
    )


def rank_largest_errors(scored: DataFrame, top_n: int = 10) -> DataFrame:
    """Return each day's ``top_n`` restaurants by absolute error, with their share of the day's total error.

    For a top-N ranking like this, Spark keeps only each task's top rows per day before the shuffle.
    """
    errors = scored.withColumn("abs_error", F.abs("error"))
    rank_window = Window.partitionBy("day").orderBy(desc("abs_error"), "restaurant")
    top_errors = errors.withColumn("miss_rank", row_number().over(rank_window)).filter(
        col("miss_rank") <= top_n
    )
    day_totals = errors.groupBy("day").agg(F.sum("abs_error").alias("day_error"))
    return lookup(top_errors, day_totals, ["day"]).select(
        col("day").alias("gastronomic_day"),
        "miss_rank",
        "restaurant",
        "actual",
        "forecast",
        "abs_error",
        percent(col("abs_error"), col("day_error")).alias("error_share_pct"),
    )


def find_bias_streaks(scored: DataFrame, min_days: int = WEEK_DAYS) -> DataFrame:
    """Find streaks of scored days on which a restaurant's forecast error had the same sign.

    A zero error ends a streak. Unscored days neither end nor extend one.
    """
    restaurant_window = Window.partitionBy("restaurant")
    ordered_window = restaurant_window.orderBy("day")
    direction = when(col("error") < 0, "too_high").when(col("error") > 0, "too_low")
    direction_changed = ~col("direction").eqNullSafe(
        lag("direction").over(ordered_window)
    )
    return (
        scored.withColumn("direction", direction)
        .withColumns(
            {
                "turns": direction_changed,
                "is_last": lead("day").over(ordered_window).isNull(),
            }
        )
        .withColumn("streak", count_if("turns").over(ordered_window))
        .filter(all_not_null("direction"))
        .groupBy("restaurant", "streak", "direction")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            count("*").alias("scored_days"),
            total("error").alias("net_error"),
            bool_or("is_last").alias("ongoing"),
        )
        .filter(col("scored_days") >= min_days)
        .select(
            "restaurant",
            "first_day",
            "last_day",
            "direction",
            "scored_days",
            "net_error",
            "ongoing",
        )
    )


def compare_rolling_totals(
    sales: DataFrame, predictions: DataFrame, window_days: int = WEEK_DAYS
) -> DataFrame:
    """Compare sales and forecast totals over a calendar-day window ending on each of a restaurant's sales days."""
    window = _calendar_range_window(1 - window_days, 0)
    rolling_totals = daily_comparison(sales, predictions).select(
        "restaurant",
        col("day").alias("to_day"),
        count("actual").over(window).cast("int").alias("sales_days"),
        count("forecast").over(window).cast("int").alias("forecast_days"),
        F.sum("actual").over(window).cast(TOTAL_TYPE).alias("sales_sum"),
        F.sum("forecast").over(window).cast(TOTAL_TYPE).alias("prediction_sum"),
        "has_sales",
    )
    pct_change = percent(col("sales_sum") - col("prediction_sum"), col("sales_sum"))
    return (
        rolling_totals.filter("has_sales")
        .drop("has_sales")
        .withColumn("percentage_change", pct_change)
    )


def compare_to_seasonal_naive(sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Compare forecast error with a seasonal naive baseline (last week's sales) per restaurant and weekday."""
    prior_week_actual = first("actual").over(
        _calendar_range_window(-WEEK_DAYS, -WEEK_DAYS)
    )
    return (
        daily_comparison(sales, predictions)
        .filter(all_not_null("actual"))
        .withColumn("naive", prior_week_actual)
        .filter(all_not_null("forecast", "naive"))
        .groupBy("restaurant", weekday("day").alias("day_of_week"))
        .agg(
            count("*").alias("compared_days"),
            total(F.abs(forecast_error())).alias("forecast_abs_error"),
            total(F.abs(col("actual") - col("naive"))).alias("naive_abs_error"),
        )
        .withColumn(
            "error_ratio", ratio(col("forecast_abs_error"), col("naive_abs_error"))
        )
    )


def compute_lead_time_accuracy(
    sales: DataFrame, predictions: DataFrame, max_lead_days: int = HORIZON_DAYS
) -> DataFrame:
    """Compute each restaurant's error for the forecast version as of 0 to ``max_lead_days`` days before each day.

    Repartition by restaurant and day (unless skewed) before aggregating versions per lead time, and by restaurant
    before exploding the lead times. Otherwise the partial aggregates of either step would be larger than its input.
    """
    lead_time = datediff("day", col("created_at").cast("date"))
    on_time_forecasts = (
        with_day(predictions)
        .filter(lead_time >= 0)
        .select(*SITE_DAY_KEY, "created_at", "total_gross")
    )
    versions = (
        (
            repartition_unless_skewed(on_time_forecasts, SITE_DAY_KEY)
            or on_time_forecasts
        )
        .groupBy(*SITE_DAY_KEY, "created_at")
        .agg(total("total_gross").alias("total_gross"))
        .withColumn("notice", lead_time)
    )

    def get_forecast_at_lead(lead_days: int) -> Column:
        return max_by(
            "total_gross", when(col("notice") >= lead_days, col("created_at"))
        )

    per_day = (
        versions.groupBy(*SITE_DAY_KEY)
        .agg(
            array(*map(get_forecast_at_lead, range(max_lead_days + 1))).alias(
                "forecasts"
            )
        )
        .join(daily_actuals(sales), SITE_DAY_KEY)
        .repartition("restaurant")
    )
    return (
        per_day.select(
            "restaurant",
            "actual",
            posexplode("forecasts").alias("lead_days", "forecast"),
        )
        .filter(all_not_null("actual", "forecast"))
        .withColumn("error", forecast_error())
        .groupBy("restaurant", "lead_days")
        .agg(
            count("*").alias("scored_days"),
            total(F.abs("error")).alias("abs_error"),
            total("error").alias("net_error"),
            weighted_percent_error("error", "actual").alias("wape_pct"),
        )
    )


def _calendar_range_window(start_offset: int, end_offset: int) -> WindowSpec:
    """Return a per-restaurant range window bounded by inclusive calendar-day offsets from the current row."""
    return (
        Window.partitionBy("restaurant")
        .orderBy(unix_date("day"))
        .rangeBetween(start_offset, end_offset)
    )
