"""Approximate percentiles and distinct counts over whole tables using fixed-size, mergeable sketches."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    percentile_approx,
    unix_date,
    when,
    xxhash64,
)

from tillwatch.functions.dates import interval_to_seconds
from tillwatch.functions.money import abs_percent_error
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.comparison import SITE_DAY_KEY, with_day, daily_actuals
from tillwatch.operators.skew import salted_join
from tillwatch.operators.stacking import union_families
from tillwatch.operators.versions import FORECAST_KEY, dated_versions
from tillwatch.sources.folder import Tables
from tillwatch.timetable import WEEK_DAYS

# A percentile's relative rank error is at most 1 / PERCENTILE_ACCURACY.
PERCENTILE_ACCURACY = 2_000

# 2^14 HyperLogLog registers estimate a distinct count with a standard error of 0.8 percent.
DISTINCT_REGISTER_BITS = 14

_ERROR_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
_DELAY_QUANTILES = {"p50_seconds": 0.5, "p95_seconds": 0.95, "p99_seconds": 0.99}


def estimate_error_percentiles(sales: DataFrame, predictions: DataFrame) -> DataFrame:
    """Estimate percentiles of absolute percentage error across all forecast versions, by lead time in days."""
    versions = with_day(dated_versions(predictions)).filter(col("total_gross") != 0)
    error = abs_percent_error(col("actual"), col("total_gross"))
    return (
        salted_join(versions, daily_actuals(sales), SITE_DAY_KEY, row_id="id")
        .groupBy(datediff("day", col("created_at").cast("date")).alias("lead_days"))
        .agg(
            count("*").alias("version_count"),
            *_percentile_columns(error, _ERROR_QUANTILES),
        )
    )


def estimate_delay_percentiles(sales: DataFrame) -> DataFrame:
    """Estimate percentiles of the delay from sale to ingestion, in seconds, per restaurant and overall."""
    delays = sales.filter(all_not_null("restaurant", "sold_at", "created_at")).select(
        "restaurant",
        interval_to_seconds(col("created_at") - col("sold_at"))
        .cast("double")
        .alias("delay"),
    )
    summary = delays.rollup("restaurant").agg(
        count("*").alias("line_count"),
        *_percentile_columns(col("delay"), _DELAY_QUANTILES),
        F.max("delay").alias("max_seconds"),
    )
    scope = when(col("restaurant").isNull(), "all").otherwise("restaurant")
    return summary.select(scope.alias("scope"), "*")


def estimate_refresh_coverage(tables: Tables) -> DataFrame:
    """Estimate how many distinct restaurants and restaurant days each family refreshed, per day and trailing week."""
    distinct_keys = {"restaurant_count": ["restaurant"], "site_day_count": FORECAST_KEY}
    sketches = [
        hll_sketch_agg(xxhash64(*columns), DISTINCT_REGISTER_BITS).alias(name)
        for name, columns in distinct_keys.items()
    ]
    daily_sketches = (
        dated_versions(union_families(tables))
        .groupBy("family", col("created_at").cast("date").alias("run_day"))
        .agg(count("*").alias("row_count"), *sketches)
    )
    week_window = (
        Window.partitionBy("family")
        .orderBy(unix_date("run_day"))
        .rangeBetween(1 - WEEK_DAYS, 0)
    )
    return daily_sketches.select(
        "family",
        "run_day",
        "row_count",
        *(hll_sketch_estimate(name).alias(name) for name in distinct_keys),
        *(
            hll_sketch_estimate(hll_union_agg(name).over(week_window)).alias(
                f"week_{name}"
            )
            for name in distinct_keys
        ),
    )


def _percentile_columns(value: Column, quantiles: Mapping[str, float]) -> list[Column]:
    """Return one aggregate column per quantile, all computed from the same sketch."""
    estimates = percentile_approx(value, list(quantiles.values()), PERCENTILE_ACCURACY)
    return [estimates[index].alias(name) for index, name in enumerate(quantiles)]
