"""A challenger model trained only on sales history, used to benchmark the monitored forecast.

A restaurant's forecast is its median sales for the weekday, scaled by the ratio of recent sales to
their weekday medians. Medians make the model robust to refunds, missing uploads and one-off events.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    greatest,
    lit,
    map_from_entries,
    max_by,
    median,
    struct,
    try_element_at,
    weekday,
    when,
)

from tillwatch.functions.dates import explode_days
from tillwatch.functions.money import ratio
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import SITE_DAY_KEY
from tillwatch.timetable import DateRange

MIN_TRAINING_DAYS = 28

# Number of most recent sales days used to estimate a restaurant's current level.
LEVEL_DAYS = 14


def train(actuals: DataFrame, training_end: date) -> DataFrame:
    """Return one model row per restaurant with its ``level`` and its median and latest sales by weekday."""
    restaurant_window = Window.partitionBy("restaurant")
    weekday_window = Window.partitionBy("restaurant", "day_of_week")
    recency_window = restaurant_window.orderBy(desc("day"))
    recent_ratio = when(col("recency") <= LEVEL_DAYS, col("ratio"))
    weekday_stats = (
        actuals.filter(col("day") <= training_end)
        .withColumns(
            {
                "training_days": count("*").over(restaurant_window),
                "day_of_week": weekday("day"),
            }
        )
        .filter(col("training_days") >= MIN_TRAINING_DAYS)
        .withColumn("typical", median("actual").over(weekday_window))
        .withColumn(
            "ratio", when(col("typical") > 0, ratio(col("actual"), col("typical")))
        )
        .withColumn("recency", count("ratio").over(recency_window))
        .withColumn(
            "level", coalesce(median(recent_ratio).over(restaurant_window), lit(1.0))
        )
        .groupBy("restaurant", "level", "day_of_week", "typical")
        .agg(max_by("actual", "day").alias("latest"))
    )
    weekday_map = map_from_entries(
        collect_list(struct("day_of_week", struct("typical", "latest")))
    )
    return weekday_stats.groupBy("restaurant", "level").agg(
        weekday_map.alias("weekdays")
    )


def predict(model: DataFrame, horizon: DateRange) -> DataFrame:
    """Return daily challenger and naive forecasts. The challenger predicts zero for weekdays with no history."""
    weekday_stats = try_element_at("weekdays", weekday("forecast_date"))
    return model.withColumn("forecast_date", explode_days(horizon)).select(
        "restaurant",
        "forecast_date",
        greatest(weekday_stats["typical"] * col("level"), lit(0.0)).alias(
            "predicted_net"
        ),
        weekday_stats["latest"].alias("naive_net"),
    )


def evaluate(predictions: DataFrame, actuals: DataFrame) -> DataFrame:
    """Return one row with the mean absolute errors of the challenger and naive forecasts."""
    comparable = predictions.filter(all_not_null("naive_net")).withColumnRenamed(
        "forecast_date", "day"
    )
    return comparable.join(actuals, SITE_DAY_KEY).agg(
        count("*").alias("compared_days"),
        avg(F.abs(col("actual") - col("predicted_net"))).alias("challenger_mae"),
        avg(F.abs(col("actual") - col("naive_net")).cast("double")).alias("naive_mae"),
    )
