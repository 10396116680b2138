"""Hourly sales totals that count each sales line once, however often or late it arrives.

Deduplicating with unbounded lateness requires retaining every line. Lines are kept in a Parquet table
rather than in Spark's state store. Lines and totals are partitioned by day, and each batch reads only the
partitions it affects. In large partitions, only lines with a repeated hash are shuffled and compared in full.
"""

from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.dates import start_of_hour
from tillwatch.functions.money import total
from tillwatch.functions.nulls import all_not_null
from tillwatch.operators.sieve import Sieve
from tillwatch.operators.stacking import union_by_name
from tillwatch.session import writing_unsorted
from tillwatch.sources.schemas import SALES_LINE_COLUMNS
from tillwatch.sources.stored import StoredTable, large_partition_group_filters
from tillwatch.streaming.monitor import (
    for_each_batch,
    is_batch_pending,
    open_result_table,
)

# Each group of large partitions costs one scan of the batch. Six groups cover a year; any remaining
# partitions are shuffled like small ones.
_MAX_PARTITION_GROUPS = 6


def monitor_hourly_sales(sales: DataFrame, folder: str) -> DataStreamWriter:
    """Maintain the count and net amount of distinct sales lines per restaurant and hour."""

    def update_hourly_totals(batch_df: DataFrame, batch_id: int) -> None:
        day = col("hour_start").cast("date")
        state_table = StoredTable(batch_df.sparkSession, f"{folder}/lines", day)
        partitions = state_table.parts_of(batch_df)
        large_group_filters = large_partition_group_filters(
            batch_df, day, _MAX_PARTITION_GROUPS
        )
        in_large_partition = reduce(or_, large_group_filters, lit(False))
        if is_batch_pending(state_table, batch_id):
            candidates = batch_df.withColumn("batch_no", lit(batch_id).cast("long"))
            unique_dfs = []
            if state_table.exists():
                candidates = candidates.unionByName(state_table.read(partitions))
            if large_group_filters:
                duplicate_filter = Sieve.of_repeats(candidates, SALES_LINE_COLUMNS)
                candidates = duplicate_filter.sift(
                    candidates, also=~in_large_partition & (col("batch_no") == batch_id)
                ).caught
                unique_lines = duplicate_filter.sift(batch_df).passed.withColumn(
                    "batch_no", lit(batch_id).cast("long")
                )
                unique_dfs = [
                    unique_lines.filter(group_filter)
                    for group_filter in large_group_filters
                ]
            with writing_unsorted(batch_df.sparkSession):
                state_table.append(
                    union_by_name(
                        [
                            *unique_dfs,
                            state_table.clustered(
                                _get_new_distinct_lines(candidates, batch_id)
                            ),
                        ]
                    ),
                    batch_id,
                )

        result_table = open_result_table(batch_df.sparkSession, folder, day)

        def aggregate_totals(df: DataFrame) -> DataFrame:
            """Sum hourly sales. Only small partitions justify a second shuffle to compact them into one file."""
            return _sum_hourly_sales(df.filter(in_large_partition)).union(
                result_table.clustered(
                    _sum_hourly_sales(df.filter(~in_large_partition))
                )
            )

        if is_batch_pending(result_table, batch_id):
            new_lines = state_table.read(partitions).filter(col("batch_no") == batch_id)
            increments = new_lines.select(
                "restaurant", "hour_start", lit(1).alias("line_count"), "total_net"
            )
            result_table.merge(
                increments, aggregate_totals, partitions, progress=batch_id
            )

    sales_with_hour = sales.filter(all_not_null("restaurant", "sold_at")).select(
        *SALES_LINE_COLUMNS, start_of_hour(col("sold_at")).alias("hour_start")
    )
    return for_each_batch(sales_with_hour, folder, update_hourly_totals)


def _get_new_distinct_lines(lines: DataFrame, batch_id: int) -> DataFrame:
    """Return the distinct lines first seen in this batch."""
    distinct_lines = lines.groupBy(*SALES_LINE_COLUMNS, "hour_start").agg(
        F.min("batch_no").alias("batch_no")
    )
    return distinct_lines.filter(col("batch_no") == batch_id)


def _sum_hourly_sales(df: DataFrame) -> DataFrame:
    return df.groupBy("restaurant", "hour_start").agg(
        F.sum("line_count").alias("line_count"), total("total_net").alias("total_net")
    )
