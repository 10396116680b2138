"""Helpers for writing streams to stored tables with exactly-once semantics."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.sources.stored import StoredTable


def open_result_table(
    spark: SparkSession, folder: str, partition_expr: Column | None = None
) -> StoredTable:
    """Return the result table of the monitor in ``folder``."""
    return StoredTable(spark, f"{folder}/table", partition_expr)


def read_results(spark: SparkSession, folder: str) -> DataFrame:
    """Read a monitor's results as of its last committed batch. Safe to call while the monitor runs."""
    return open_result_table(spark, folder).read()


def is_batch_pending(table: StoredTable, batch_id: int) -> bool:
    """Return whether a batch has yet to be committed. Spark may replay the last batch after a restart."""
    last_batch_id = table.commit.progress
    if last_batch_id is not None and batch_id < last_batch_id:
        raise RuntimeError(
            f"{table.folder} is ahead of its stream; the checkpoint does not belong to it"
        )
    return last_batch_id != batch_id


def for_each_batch(
    stream_df: DataFrame, folder: str, process_batch: Callable[[DataFrame, int], None]
) -> DataStreamWriter:
    """Return a writer that calls ``process_batch`` on each batch and checkpoints in the monitor's folder."""
    return stream_df.writeStream.foreachBatch(process_batch).option(
        "checkpointLocation", f"{folder}/checkpoint"
    )


def merge_batches(
    stream_df: DataFrame,
    folder: str,
    partition_expr: Column,
    combine: Callable[[DataFrame], DataFrame],
) -> DataStreamWriter:
    """Return a writer that merges each batch into the affected partitions. The table is the only state."""

    def merge_batch(batch_df: DataFrame, batch_id: int) -> None:
        result_table = open_result_table(batch_df.sparkSession, folder, partition_expr)
        if is_batch_pending(result_table, batch_id):
            result_table.merge(batch_df, combine, progress=batch_id)

    return for_each_batch(stream_df, folder, merge_batch)


def overwrite_aggregates(aggregates: DataFrame, folder: str) -> DataStreamWriter:
    """Return a complete-mode writer that overwrites the result table with a streaming aggregation.

    Use this only when key cardinality is bounded. Spark manages the state, so replaying a batch is idempotent.
    """

    def overwrite_table(batch_df: DataFrame, batch_id: int) -> None:
        open_result_table(batch_df.sparkSession, folder).replace(
            batch_df, progress=batch_id
        )

    return for_each_batch(aggregates, folder, overwrite_table).outputMode("complete")


def run_available_now(writer: DataStreamWriter) -> None:
    """Run a monitor until it has processed all available rows, then stop it."""
    query = writer.trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
