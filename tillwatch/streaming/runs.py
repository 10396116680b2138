"""Reconstruct forecast runs by sessionizing the rows the forecaster writes.

Spark's session windows need a watermark to emit results, which would drop late rows. Instead, runs stay
open in the stored table, where a late row can still extend one or merge two. The table is partitioned
by each run's start and end day, so a batch reads only the partitions it can affect.
"""

from bisect import bisect_left, bisect_right

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count_if,
    explode,
    expr,
    lit,
    to_date,
    unix_date,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.nulls import all_not_null
from tillwatch.sources.stored import StoredTable
from tillwatch.streaming.monitor import (
    for_each_batch,
    is_batch_pending,
    open_result_table,
)

# An inactivity gap longer than this ends a run.
RUN_GAP = "5 minutes"


def monitor_runs(predictions: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain one row per restaurant and run, with its start and end times, row counts and forecast date range."""

    def update_runs(batch_df: DataFrame, batch_id: int) -> None:
        result_table = open_result_table(
            batch_df.sparkSession,
            folder,
            concat_ws("_", _epoch_day("started_at"), _epoch_day("ended_at")),
        )
        if is_batch_pending(result_table, batch_id):
            intervals = _aggregate_time_buckets(batch_df)
            partitions = []
            if result_table.exists():
                partitions = _find_affected_partitions(result_table, batch_df)
                intervals = intervals.unionByName(result_table.read(partitions))
            result_table.replace(
                result_table.clustered(_sessionize(intervals)),
                partitions,
                progress=batch_id,
            )

    single_row_intervals = predictions.filter(
        all_not_null("restaurant", "created_at")
    ).select(
        "restaurant",
        col("created_at").alias("started_at"),
        col("created_at").alias("ended_at"),
        lit(1).alias("row_count"),
        col("forecast_date").alias("first_date"),
        col("forecast_date").alias("last_date"),
        col("total_gross").isNull().cast("int").alias("null_amount_rows"),
    )
    return for_each_batch(single_row_intervals, folder, update_runs)


def _aggregate_time_buckets(df: DataFrame) -> DataFrame:
    """Pre-aggregate into tumbling windows of ``RUN_GAP`` to bound the rows sorted per restaurant."""
    return _merge_intervals_by_group(df, window("started_at", RUN_GAP)["start"])


def _sessionize(intervals: DataFrame) -> DataFrame:
    """Merge each restaurant's time intervals that are at most ``RUN_GAP`` apart."""
    window_spec = Window.partitionBy("restaurant").orderBy("started_at", "ended_at")
    previous_max_end = F.max("ended_at").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged_intervals = intervals.withColumn(
        "after_gap", col("started_at") > previous_max_end + _run_gap_interval()
    )
    return _merge_intervals_by_group(
        flagged_intervals, count_if("after_gap").over(window_spec)
    )


def _merge_intervals_by_group(intervals: DataFrame, group_key: Column) -> DataFrame:
    return (
        intervals.withColumn("group", group_key)
        .groupBy("restaurant", "group")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("row_count").alias("row_count"),
            F.min("first_date").alias("first_date"),
            F.max("last_date").alias("last_date"),
            F.sum("null_amount_rows").alias("null_amount_rows"),
        )
        .drop("group")
    )


def _find_affected_partitions(
    runs_table: StoredTable, batch_df: DataFrame
) -> list[str]:
    """Return the partitions whose day range includes a day within ``RUN_GAP`` of any row in the batch."""
    started_at = col("started_at")
    days_df = batch_df.select(
        explode(
            array(
                _epoch_day(started_at - _run_gap_interval()),
                _epoch_day(started_at + _run_gap_interval()),
            )
        )
    )
    days = sorted(day for (day,) in days_df.distinct().collect())
    day_ranges = {
        partition: map(int, partition.split("_"))
        for partition in runs_table.commit.folders
    }
    return [
        partition
        for partition, (first, last) in day_ranges.items()
        if bisect_left(days, first) < bisect_right(days, last)
    ]


def _epoch_day(timestamp: Column | str) -> Column:
    """Convert a timestamp to the number of days since 1970-01-01."""
    return unix_date(to_date(timestamp))


def _run_gap_interval() -> Column:
    return expr(f"INTERVAL {RUN_GAP}")
