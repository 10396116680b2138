"""Detect late-arriving sales and outlier days, both of which inflate measured forecast error."""

from decimal import Decimal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    count_if,
    datediff,
    get,
    inline,
    lit,
    shiftright,
    sort_array,
    struct,
    transform,
    weekday,
    when,
)

from tillwatch.functions.dates import next_date_at
from tillwatch.functions.money import coalesce_zero, percent, ratio
from tillwatch.operators.comparison import with_day, daily_actuals
from tillwatch.timetable import RUN_TIME

OUTLIER_DEVIATIONS = 5
MIN_BASELINE_DAYS = 6


def find_late_restatements(sales: DataFrame) -> DataFrame:
    """Find daily totals restated by records that arrived after the next morning's run."""
    first_run_date = next_date_at(col("created_at"), RUN_TIME)
    is_late = coalesce(datediff(first_run_date, "day") > 1, lit(False))
    daily_totals = (
        with_day(sales)
        .withColumn("is_late", is_late)
        .groupBy("restaurant", col("day").alias("gastronomic_day"))
        .agg(
            count_if("is_late").alias("late_lines"),
            coalesce_zero(F.sum(when(~col("is_late"), col("total_net")))).alias(
                "reported_net"
            ),
            coalesce_zero(F.sum("total_net")).alias("final_net"),
            F.max("created_at").alias("settled_at"),
        )
    )
    restated_pct = percent(col("final_net") - col("reported_net"), col("final_net"))
    return daily_totals.filter(col("late_lines") > 0).select(
        *daily_totals.drop("settled_at").columns,
        restated_pct.alias("restated_pct"),
        "settled_at"
    )


def find_outlier_days(
    sales: DataFrame, mad_threshold: int = OUTLIER_DEVIATIONS
) -> DataFrame:
    """Find days with sales more than ``mad_threshold`` median absolute deviations from the weekday median.

    Each restaurant and weekday group collects one total per week of history. Medians use decimal
    arithmetic so that floating-point error cannot flag a day that is exactly on the threshold.
    """
    weekday_stats = (
        daily_actuals(sales)
        .groupBy("restaurant", weekday("day"))
        .agg(collect_list(struct("day", "actual")).alias("days"))
        .filter(F.size("days") >= MIN_BASELINE_DAYS)
        .withColumn("amounts", sort_array("days.actual"))
        .withColumn("median", _median("amounts"))
        .withColumn(
            "distances",
            sort_array(transform("amounts", lambda net: F.abs(net - col("median")))),
        )
        .withColumn("mad", _median("distances"))
    )
    deviation = col("actual") - col("median")
    mad = col("mad")
    return (
        weekday_stats.select("restaurant", "median", mad, inline("days"))
        .filter(F.abs(deviation) > when(mad > 0, mad * mad_threshold))
        .select(
            "restaurant",
            col("day").alias("gastronomic_day"),
            "actual",
            col("median").cast("double").alias("median_net"),
            mad.cast("double").alias("mad_net"),
            ratio(deviation, mad).alias("score"),
        )
    )


def _median(sorted_array_col: str) -> Column:
    size = F.size(sorted_array_col)
    lower, upper = (
        get(sorted_array_col, shiftright(index, 1)) for index in (size - 1, size)
    )
    return (lower + upper) * Decimal("0.5")
