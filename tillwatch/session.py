"""Helpers for Spark session configuration, shared temporary storage and concurrent jobs."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"
MAX_CONCURRENT_JOBS = 8
MOST_OPEN_FILES = 64

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_MAX_FILE_WRITERS_CONF = "spark.sql.maxConcurrentOutputFileWriters"

# Per-session stack of config values saved by active ``writing_by_folder`` blocks. The last exit restores the original.
_previous_max_file_writers: dict[SparkSession, list[str]] = {}
_max_file_writers_lock = threading.Lock()

Item = TypeVar("Item")
Result = TypeVar("Result")


def session_builder(app_name: str = "tillwatch") -> SparkSession.Builder:
    """Return a session builder with the recommended settings, none of which affect results."""
    return (
        SparkSession.builder.appName(app_name)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.sql.codegen.cache.maxEntries", "2000")
        .config("spark.python.sql.dataFrameDebugging.enabled", "false")
    )


def local_session_builder(
    cores: int | str = "*", memory: str = "4g"
) -> SparkSession.Builder:
    """Return a local-mode session builder tuned for small tables, where per-task overhead dominates."""
    return (
        session_builder()
        .master(f"local[{cores}]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", memory)
        .config(
            "spark.driver.extraJavaOptions",
            "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m",
        )
        .config("spark.buffer.pageSize", "2m")
        .config("spark.sql.sources.parallelPartitionDiscovery.threshold", "1024")
        .config("spark.sql.artifact.isolation.enabled", "false")
        .config("spark.sql.ui.explainMode", "simple")
        .config("spark.sql.ui.retainedExecutions", "10")
        .config("spark.ui.showConsoleProgress", "false")
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors, configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"Set {CHECKPOINT_DIR_CONF} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tillwatch-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def new_temp_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory for data needed only while this application runs."""
    return f"{get_checkpoint_dir(spark)}/tillwatch/{spark.sparkContext.applicationId}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, output_dir: str | None, prefix: str) -> str:
    """Return ``output_dir`` if given, or a new temporary path for a trial run."""
    return output_dir.rstrip("/") if output_dir else new_temp_dir(spark, prefix)


def checkpoint(df: DataFrame) -> DataFrame:
    """Checkpoint a DataFrame to shared storage, preserving its rows, ordering and partitioning."""
    get_checkpoint_dir(df.sparkSession)
    return df.checkpoint()


def materialize(df: DataFrame, prefix: str) -> DataFrame:
    """Truncate lineage by writing a DataFrame to shared storage as Parquet and reading it back.

    Unlike a checkpoint, the copy is columnar and gives Spark accurate size statistics, which keeps
    join planning reliable in iterative jobs.
    """
    spark = df.sparkSession
    temp_dir = new_temp_dir(spark, prefix)
    df.write.parquet(temp_dir)
    return spark.read.schema(df.schema).parquet(temp_dir)


@contextmanager
def releasing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files as each job in the block finishes, instead of waiting for garbage collection.

    Intended for a chain of ``materialize`` steps, which are never recomputed.
    """
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_CONF)
    spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


@contextmanager
def writing_by_folder(spark: SparkSession) -> Iterator[None]:
    """Prevent other threads from resetting the ``writing_unsorted`` config during a partitioned write.

    Spark reads the config at both planning and execution. A write planned without a sort would fail after a reset.
    """
    with _max_file_writers_lock:
        saved_values = _previous_max_file_writers.setdefault(spark, [])
        saved_values.append(spark.conf.get(_MAX_FILE_WRITERS_CONF))
    try:
        yield
    finally:
        with _max_file_writers_lock:
            previous_value = saved_values.pop()
            if not saved_values:
                del _previous_max_file_writers[spark]
                spark.conf.set(_MAX_FILE_WRITERS_CONF, previous_value)


@contextmanager
def writing_unsorted(spark: SparkSession) -> Iterator[None]:
    """Enable concurrent output file writers so that partitioned writes in the block skip the sort.

    A task that reaches ``MOST_OPEN_FILES`` partitions sorts its remaining rows. Blocks may overlap across threads.
    """
    with writing_by_folder(spark):
        spark.conf.set(_MAX_FILE_WRITERS_CONF, MOST_OPEN_FILES)
        yield


def map_concurrently(
    spark: SparkSession, func: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run one Spark job per item concurrently, so that small jobs do not leave the cluster idle."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(func), item) for item in items
        ]
        return [future.result() for future in futures]
