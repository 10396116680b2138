"""Compute a fallback forecast per restaurant and weekday using simple exponential smoothing."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    explode,
    lit,
    size,
    sort_array,
    struct,
    weekday,
    when,
)

ALPHAS = [tenths / 10 for tenths in range(1, 10)]

# Sums of squared errors within this tolerance are tied; ties go to the smaller, more stable alpha.
TIE_TOLERANCE = 0.001


def smoothed_baselines(actuals: DataFrame) -> DataFrame:
    """Return each weekday's final level, using the alpha that minimizes the restaurant's total squared error."""
    series = (
        actuals.repartition("restaurant")
        .groupBy("restaurant", weekday("day").alias("day_of_week"))
        .agg(
            sort_array(
                collect_list(struct("day", col("actual").cast("double").alias("net")))
            ).alias("days")
        )
    )
    fits = series.withColumn("alpha", explode(lit(ALPHAS))).select(
        "restaurant",
        "day_of_week",
        size("days").cast("long").alias("observations"),
        "alpha",
        _smooth(col("days.net"), col("alpha")).alias("fit"),
    )
    restaurant_window = Window.partitionBy("restaurant")
    candidate_alpha = when(
        col("loss") <= col("least_loss") + TIE_TOLERANCE, col("alpha")
    )
    return (
        fits.withColumn(
            "loss", F.sum("fit.loss").over(Window.partitionBy("restaurant", "alpha"))
        )
        .withColumn("least_loss", F.min("loss").over(restaurant_window))
        .withColumn("chosen", F.min(candidate_alpha).over(restaurant_window))
        .filter(col("alpha") == col("chosen"))
        .select(
            "restaurant",
            "day_of_week",
            "observations",
            "alpha",
            col("fit.level").alias("baseline_net"),
        )
    )


def _smooth(values: Column, alpha: Column) -> Column:
    """Return the final smoothed ``level`` and the sum of squared one-step-ahead errors as ``loss``."""

    def update_state(state: Column, value: Column) -> Column:
        error = value - state["level"]
        return struct(
            (state["level"] + alpha * error).alias("level"),
            (state["loss"] + error * error).alias("loss"),
        )

    return aggregate(
        values, struct(values[0].alias("level"), lit(0.0).alias("loss")), update_state
    )
