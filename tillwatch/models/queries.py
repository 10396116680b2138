"""Entry points for fitting the models on a directory of source tables.

Queries that persist a model write it to the ``model`` table in ``output_dir`` (a new temporary directory
by default) and predict from the persisted copy. Holdout metrics are written to the ``quality`` table.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.models import (
    bands,
    calibration,
    challenger,
    clusters,
    cusum,
    effects,
    level_shifts,
    miss_risk,
    smoothing,
    topics,
)
from tillwatch.models.outcomes import forecast_outcomes
from tillwatch.models.quality import report_quality
from tillwatch.operators.comparison import daily_actuals, scored_days
from tillwatch.session import materialize, resolve_output_dir
from tillwatch.sources.folder import read_sales_and_forecasts, read_table
from tillwatch.sources.stored import overwrite_table
from tillwatch.timetable import (
    DEFAULT_CHALLENGER_TRAINING_END,
    DEFAULT_TRAINING_END,
    days_after,
)


def error_cusum_alarms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return CUSUM alarms for moderate daily forecast errors that accumulate in one direction."""
    return cusum.cusum_alarms(scored_days(*read_sales_and_forecasts(spark, data_dir)))


def site_day_error_effects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose forecast error into restaurant effects and day effects shared by all restaurants."""
    return effects.fit_error_effects(
        scored_days(*read_sales_and_forecasts(spark, data_dir))
    )


def sales_level_shifts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the dates of sustained level shifts in each restaurant's sales."""
    return level_shifts.detect_level_shifts(
        daily_actuals(read_table(spark, data_dir, "sales_data"))
    )


def smoothed_sales_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a fallback forecast per restaurant and weekday, for when the primary forecast stops running."""
    return smoothing.smoothed_baselines(
        daily_actuals(read_table(spark, data_dir, "sales_data"))
    )


def override_comment_topics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize recurring topics in manual forecast comments to show what the model repeatedly misses."""
    return topics.summarize_topics(
        topics.with_topic(read_table(spark, data_dir, "user_predictions"))
    )


def forecast_calibration_fit(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Fit and persist a linear calibration from gross forecast to net sales for each restaurant."""
    coefficients = calibration.fit_calibration(
        scored_days(*read_sales_and_forecasts(spark, data_dir))
    )
    return overwrite_table(
        coefficients, f"{resolve_output_dir(spark, output_dir, 'calibration')}/model"
    )


def site_pattern_clusters(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Cluster restaurants by weekly sales profile and persist the centroids."""
    profiles = clusters.weekly_profiles(
        daily_actuals(read_table(spark, data_dir, "sales_data"))
    )
    profiles = materialize(profiles, "profiles")
    centroids = overwrite_table(
        clusters.fit_centroids(profiles),
        f"{resolve_output_dir(spark, output_dir, 'peer-groups')}/model",
    )
    return clusters.assign(profiles, centroids)


def challenger_sales_forecast(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = DEFAULT_CHALLENGER_TRAINING_END,
) -> DataFrame:
    """Train a challenger model on sales alone and forecast the two weeks after ``training_end``."""
    artifact_dir = resolve_output_dir(spark, output_dir, "challenger")
    actuals = daily_actuals(read_table(spark, data_dir, "sales_data"))
    horizon = days_after(training_end)
    predictions = challenger.predict(
        overwrite_table(
            challenger.train(actuals, training_end), f"{artifact_dir}/model"
        ),
        horizon,
    )
    report_quality(
        challenger.evaluate(predictions, actuals.filter(col("day").between(*horizon))),
        artifact_dir,
    )
    return predictions


def forecast_error_bands(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Fit 80% prediction intervals for sales and return one for each forecast after ``training_end``."""
    artifact_dir = resolve_output_dir(spark, output_dir, "error-bands")
    train_df, test_df = _train_test_split(
        forecast_outcomes(*read_sales_and_forecasts(spark, data_dir)), training_end
    )
    intervals = bands.predict(
        overwrite_table(bands.train(train_df), f"{artifact_dir}/model"), test_df
    )
    report_quality(bands.evaluate(intervals), artifact_dir)
    return _select_forecast_results(intervals, "lower_net", "upper_net")


def forecast_miss_risk(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    training_end: date = DEFAULT_TRAINING_END,
) -> DataFrame:
    """Train a classifier and return the probability that each forecast after ``training_end`` misses by over 20%."""
    artifact_dir = resolve_output_dir(spark, output_dir, "miss-risk")
    examples = miss_risk.with_features(
        forecast_outcomes(*read_sales_and_forecasts(spark, data_dir))
    )
    train_df, test_df = _train_test_split(examples, training_end)
    predictions = miss_risk.predict(
        overwrite_table(miss_risk.train(train_df), f"{artifact_dir}/model"), test_df
    )
    report_quality(miss_risk.evaluate(predictions), artifact_dir)
    return _select_forecast_results(predictions, "miss_probability", "missed")


def _train_test_split(
    days: DataFrame, training_end: date
) -> tuple[DataFrame, DataFrame]:
    """Split by date into train and test sets, materializing once for training, prediction and evaluation."""
    days = materialize(days, "examples")
    return days.filter(col("day") <= training_end), days.filter(
        col("day") > training_end
    )


def _select_forecast_results(days: DataFrame, *result_cols: str) -> DataFrame:
    return days.select(
        "restaurant", col("day").alias("forecast_date"), "forecast", *result_cols
    )
