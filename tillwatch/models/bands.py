"""Prediction intervals for sales, based on each restaurant's historical forecast error.

The bounds come from two quantiles of the restaurant's past actual-to-forecast ratios. The shorter
its history, the more these are shrunk towards the pooled quantiles of all restaurants.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asinh,
    avg,
    coalesce,
    col,
    count,
    lit,
    percentile,
    sinh,
)

from tillwatch.functions.money import ratio
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.stacking import union_by_name

COVERAGE = 0.8

# Weight of the pooled quantiles, in equivalent days of a restaurant's own history.
POOLED_WEIGHT_DAYS = 10

# Binning the pooled ratios bounds their cardinality and, unlike a sketch, gives quantiles that do not
# depend on partitioning. Bins widen with the ratio, so no values are clipped.
_BIN_DECIMALS = 3


def train(outcomes: DataFrame, coverage: float = COVERAGE) -> DataFrame:
    """Compute lower and upper ``quantiles`` per restaurant, plus a pooled row with a null restaurant."""
    quantile_levels = [(1 - coverage) / 2, (1 + coverage) / 2]
    ratios = outcomes.filter(all_not_null("actual")).withColumn(
        "ratio", ratio(col("actual"), _deduplicated_forecast())
    )
    day_count = count("*").alias("training_days")
    per_restaurant = ratios.groupBy("restaurant").agg(
        day_count, percentile("ratio", quantile_levels).alias("quantiles")
    )
    binned_ratio = sinh(F.round(asinh("ratio"), _BIN_DECIMALS))
    pooled = ratios.agg(
        day_count, percentile(binned_ratio, quantile_levels).alias("quantiles")
    )
    return union_by_name([per_restaurant, pooled])


def predict(model: DataFrame, outcomes: DataFrame) -> DataFrame:
    """Add ``lower_net`` and ``upper_net``. Without training data, both equal the deduplicated forecast."""
    pooled = model.filter(col("restaurant").isNull()).select("quantiles").scalar()
    restaurant_weight = col("training_days") / (
        col("training_days") + POOLED_WEIGHT_DAYS
    )

    def compute_bound(index: int) -> Column:
        blended = (
            restaurant_weight * col("quantiles")[index]
            + (1 - restaurant_weight) * col("pooled")[index]
        )
        return (
            coalesce(blended, col("pooled")[index], lit(1.0)) * _deduplicated_forecast()
        )

    joined = outcomes.join(model, "restaurant", "left").withColumn("pooled", pooled)
    return joined.select(
        *outcomes.columns,
        compute_bound(0).alias("lower_net"),
        compute_bound(1).alias("upper_net")
    )


def evaluate(intervals: DataFrame) -> DataFrame:
    """Return one row with the empirical coverage and mean relative width of the prediction intervals."""
    lower = col("lower_net")
    upper = col("upper_net")
    return intervals.filter(all_not_null("actual")).agg(
        count("*").alias("compared_days"),
        avg(col("actual").between(lower, upper).cast("double")).alias("coverage"),
        avg(ratio(upper - lower, col("forecast"))).alias("relative_width"),
    )


def _deduplicated_forecast() -> Column:
    return col("forecast").cast("double") / col("tied_rows")
