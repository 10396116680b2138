"""Detect persistent level shifts (change points) in sales using binary segmentation.

Each iteration splits the active segments of all restaurants at once. Only segments that were split
continue to the next iteration, so the data shrinks quickly.
"""

from itertools import count

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, exp, least, lit, log, struct, weekday, when

from tillwatch.operators.stacking import union_by_name
from tillwatch.session import materialize

MIN_SEGMENT_DAYS = 14

# Minimum difference between two levels in log sales (about 22 percent).
MIN_SHIFT = 0.2

# Splits whose gains are within this relative tolerance are tied, to absorb floating-point noise.
_TIE_TOLERANCE = 1e-12


def detect_level_shifts(
    actuals: DataFrame,
    min_segment_days: int = MIN_SEGMENT_DAYS,
    min_shift: float = MIN_SHIFT,
) -> DataFrame:
    """Return each shift's first day, its segmentation ``depth``, and the ratio of the new level to the old."""
    log_sales = log("actual")
    weekday_mean = avg(log_sales).over(Window.partitionBy("restaurant", weekday("day")))
    points = (
        actuals.filter(col("actual") > 0)
        .repartition("restaurant")
        .select(
            "restaurant",
            "day",
            (log_sales - weekday_mean).alias("x"),
            lit(None).cast("date").alias("segment"),
        )
    )
    shifts = []
    for depth in count(1):
        segmented = materialize(
            _split_segments(points, min_segment_days, min_shift), "segments"
        )
        shifts.append(
            segmented.filter(col("day") == col("shift_day")).select(
                "restaurant",
                "shift_day",
                lit(depth).alias("depth"),
                exp("shift").alias("level_ratio"),
            )
        )
        points = segmented.filter(col("side_days") >= 2 * min_segment_days).select(
            *points.columns
        )
        if points.isEmpty():
            return union_by_name(shifts)


def _split_segments(
    points: DataFrame, min_segment_days: int, min_shift: float
) -> DataFrame:
    """Split each ``segment`` at its best change point, dropping those whose shift does not exceed ``min_shift``.

    Maximizing ``gain`` is equivalent to minimizing the within-segment sum of squared deviations.
    """
    ordered_window = Window.partitionBy("restaurant", "segment").orderBy("day")
    segment_window = ordered_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    split_stats = {
        "days_before": F.count("x").over(preceding_window),
        "days_after": F.count("x").over(segment_window)
        - F.count("x").over(preceding_window),
        "sum_before": F.sum("x").over(preceding_window),
        "sum_after": F.sum("x").over(segment_window)
        - F.sum("x").over(preceding_window),
    }
    n_before = col("days_before")
    n_after = col("days_after")
    shift = when(
        least(n_before, n_after) >= min_segment_days,
        col("sum_after") / n_after - col("sum_before") / n_before,
    )
    is_best_split = col("gain") >= col("best_gain") * (1 - _TIE_TOLERANCE)
    in_right_segment = col("day") >= col("cut.day")
    return (
        points.withColumns(split_stats)
        .withColumn("shift", shift)
        .withColumn("gain", n_before * n_after * col("shift") * col("shift"))
        .withColumn("best_gain", F.max("gain").over(segment_window))
        .withColumn(
            "cut",
            F.min(when(is_best_split, struct("day", "shift", n_before, n_after))).over(
                segment_window
            ),
        )
        .filter(F.abs("cut.shift") > min_shift)
        .select(
            "restaurant",
            "day",
            "x",
            when(in_right_segment, col("cut.day"))
            .otherwise(col("segment"))
            .alias("segment"),
            when(in_right_segment, col("cut.days_after"))
            .otherwise(col("cut.days_before"))
            .alias("side_days"),
            col("cut.day").alias("shift_day"),
            "cut.shift",
        )
    )
