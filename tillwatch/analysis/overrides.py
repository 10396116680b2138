"""Compare manual forecast overrides with model forecasts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, when

from tillwatch.functions.money import TOTAL_TYPE, total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import daily_actuals
from tillwatch.operators.skew import lookup
from tillwatch.operators.stacking import union_by_name
from tillwatch.operators.timeline import Timelines, last_non_null
from tillwatch.operators.versions import (
    FORECAST_KEY,
    VERSION_KEY,
    VERSION_ORDER,
    dated_versions,
    summarize_latest,
)


def resolve_effective_forecasts(
    predictions: DataFrame, user_predictions: DataFrame
) -> DataFrame:
    """Return the latest manual override per restaurant and day, falling back to the latest model forecast."""
    model_forecasts = summarize_latest(
        dated_versions(predictions), FORECAST_KEY, model_gross=total("total_gross")
    )
    latest_overrides = (
        dated_versions(user_predictions)
        .filter(all_not_null("total_gross"))
        .groupBy(*FORECAST_KEY)
        .agg(F.max(struct("created_at", "id", "total_gross")).alias("entry"))
    )
    user_gross = col("entry.total_gross")
    return model_forecasts.join(latest_overrides, FORECAST_KEY, "full").select(
        *FORECAST_KEY,
        "model_gross",
        user_gross.alias("user_gross"),
        coalesce(user_gross, "model_gross").alias("effective_gross"),
        when(user_gross.isNotNull(), "user").otherwise("model").alias("origin"),
        coalesce(col("created_at") > col("entry.created_at"), lit(False)).alias(
            "model_is_newer"
        ),
    )


def value_added(
    sales: DataFrame, predictions: DataFrame, user_predictions: DataFrame
) -> DataFrame:
    """Compute how much each manual override reduced the absolute error of the model version it overrode.

    This is an as-of join: overrides and model versions are unioned and ordered by time per restaurant
    and day, and each override takes the latest preceding version. Model versions sort first on ties,
    and overrides with a null timestamp sort before all other rows.
    """
    overrides = user_predictions.select(
        "id", *VERSION_KEY, col("total_gross").alias("user_gross")
    )
    overridden = lookup(
        dated_versions(predictions),
        overrides.select(*FORECAST_KEY).distinct(),
        FORECAST_KEY,
    )
    model_versions = overridden.groupBy(*VERSION_KEY).agg(
        struct(total("total_gross").alias("model_gross")).alias("version")
    )
    timelines = Timelines(
        union_by_name([overrides, predictions.select(*VERSION_KEY)]),
        FORECAST_KEY,
        VERSION_ORDER,
    )
    overrides_with_model = (
        timelines.scan(
            union_by_name([overrides, model_versions]),
            standing=last_non_null("version"),
        )
        .filter(all_not_null("id"))
        .select("id", *FORECAST_KEY, "user_gross", "standing.model_gross")
    )
    actuals = daily_actuals(sales).withColumnRenamed("day", "forecast_date")
    gain = F.abs(col("actual") - col("model_gross")) - F.abs(
        col("actual") - col("user_gross")
    )
    return lookup(overrides_with_model, actuals, FORECAST_KEY, "left").withColumn(
        "value_added", gain.cast(TOTAL_TYPE)
    )
