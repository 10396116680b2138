"""Read source tables as streams."""

import math

from pyspark.sql import DataFrame, SparkSession

from tillwatch.session import materialize
from tillwatch.sources.files import FileSystem
from tillwatch.sources.folder import read_table, table_path
from tillwatch.sources.schemas import SCHEMAS

# The initial backlog is processed in roughly this many batches, each of which checkpoints
# its progress. A single-file table is split into enough chunks to allow that.
BACKLOG_BATCHES = 3
MAX_FILES_PER_BATCH = 10_000
_NUM_CHUNKS = 2 * BACKLOG_BATCHES


def stream_table(
    spark: SparkSession, data_dir: str, table: str, monitor_folder: str
) -> DataFrame:
    """Read a source table as a stream with its declared schema, which the stored schema must match.

    A table stored as a folder is streamed in place, including files added later. A single file would be
    processed in one batch with no intermediate checkpoints, so it is first split into chunks in the
    monitor's folder. If the file has changed by the next start, its new rows are appended as more chunks.
    """
    df = read_table(spark, data_dir, table)
    source_path = table_path(data_dir, table)
    if not FileSystem(spark, source_path).is_folder(source_path):
        source_path = _append_missing_chunks(
            df, source_path, f"{monitor_folder}/input/{table}"
        )
    file_count = len(
        spark.read.schema(SCHEMAS[table]).parquet(source_path).inputFiles()
    )
    files_per_batch = min(
        max(1, math.ceil(file_count / BACKLOG_BATCHES)), MAX_FILES_PER_BATCH
    )
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_path)
    )


def _append_missing_chunks(df: DataFrame, source_path: str, folder: str) -> str:
    """Append the source rows that are missing from ``folder`` as new chunks.

    Existing chunks are preserved because the monitor's checkpoint tracks them by file name.
    """
    spark = df.sparkSession
    source_fs = FileSystem(spark, source_path)
    chunks_fs = FileSystem(spark, folder)
    marker_path = f"{folder}/_cut-{source_fs.modified_at(source_path)}-{source_fs.size(source_path)}"
    if not chunks_fs.exists(marker_path):
        if chunks_fs.exists(folder):
            df = materialize(
                df.exceptAll(spark.read.schema(df.schema).parquet(folder)), "new-rows"
            )
        df.write.option(
            "maxRecordsPerFile", math.ceil(df.count() / _NUM_CHUNKS)
        ).parquet(folder, mode="append")
        chunks_fs.create(marker_path, b"")
    return folder
