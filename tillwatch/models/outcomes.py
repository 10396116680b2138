"""Build the training data for the forecast error models."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from tillwatch.functions.money import total
from tillwatch.operators.comparison import SITE_DAY_KEY, with_day, daily_actuals
from tillwatch.operators.versions import summarize_latest


def forecast_outcomes(sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Return each latest ``forecast`` that is positive, with ``tied_rows`` and the day's ``actual`` if available.

    A duplicated version doubles the forecast, so the number of tied rows is a strong predictor
    of forecast error.
    """
    forecasts = summarize_latest(
        with_day(predictions),
        SITE_DAY_KEY,
        forecast=total("total_gross"),
        tied_rows=count("total_gross"),
    )
    return (
        forecasts.filter(col("forecast") > 0)
        .drop("created_at")
        .join(daily_actuals(sales), SITE_DAY_KEY, "left")
    )
