"""Calibrate each restaurant's gross forecast to its net sales using linear regression."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    first,
    least,
    regr_intercept,
    regr_slope,
    sqrt,
)

MIN_TRAINING_DAYS = 14


def fit_calibration(scored: DataFrame) -> DataFrame:
    """Fit a least-squares ``intercept`` and ``slope`` per restaurant, with the RMSE before and after calibration.

    The calibrated RMSE is computed directly from the residuals. Deriving it from the variances would
    leave mostly rounding error when the fit is close.
    """
    restaurant_window = Window.partitionBy("restaurant")
    actual = col("actual").cast("double")
    forecast = col("forecast").cast("double")
    coefficients = {
        "intercept": regr_intercept(actual, forecast).over(restaurant_window),
        "slope": regr_slope(actual, forecast).over(restaurant_window),
    }
    rmse_before = _root_mean_square(col("error").cast("double"))
    rmse_after = _root_mean_square(actual - col("intercept") - col("slope") * forecast)
    return (
        scored.filter(col("forecast") != 0)
        .withColumns(coefficients)
        .groupBy("restaurant")
        .agg(
            count("*").alias("training_days"),
            *(first(name).alias(name) for name in coefficients),
            rmse_before.alias("rmse_before"),
            least(rmse_after, rmse_before).alias("rmse_after"),
            (F.min("forecast") < F.max("forecast")).alias("varies"),
        )
        .filter((col("training_days") >= MIN_TRAINING_DAYS) & col("varies"))
        .drop("varies")
    )


def _root_mean_square(value: Column) -> Column:
    return sqrt(avg(value * value))
