"""Parquet tables with atomic, partition-level updates.

Overwriting Parquet in place loses data if the job fails midway, and cannot atomically record which
input has been processed. Each update is therefore written to a new directory, followed by a small
commit file that lists the table's directories and records the job's progress.
"""

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection
from dataclasses import asdict, dataclass, field
from itertools import batched

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit
from pyspark.sql.types import StructType

from tillwatch.session import MOST_OPEN_FILES, writing_by_folder
from tillwatch.sources.files import FileSystem

# When an append takes a partition past this many directories, its smaller ones are compacted into one.
MOST_FOLDERS_PER_PART = 16

# Partitions below this row count are worth shuffling so that each is written as a single file.
LARGE_PART_ROWS = 10_000

UNKNOWN_PART = "unknown"

_PART = "part"
_NULL_FOLDER = "__HIVE_DEFAULT_PARTITION__"

Progress = int | str | dict | None


@dataclass(frozen=True)
class Commit:
    """A table version: its schema, the directories of each partition and the job's progress."""

    version: int = 0
    schema: dict | None = None
    folders: dict[str, list[str]] = field(default_factory=dict)
    progress: Progress = None


class StoredTable:
    """A snapshot of the table in ``folder`` taken when opened, plus any updates made through this instance.

    ``part`` is the partition expression, such as a row's month. Partitions are named after its string
    value, or ``unknown`` for null. Only one writer is supported at a time; a writer with a stale snapshot
    fails with ``FileExistsError``.
    """

    def __init__(self, spark: SparkSession, folder: str, part: Column | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._part = (lit("all") if part is None else part).alias(_PART)
        self._files = FileSystem(spark, folder)
        latest_version = self._latest_version()
        self.commit = self._load(latest_version) if latest_version else Commit()

    def exists(self) -> bool:
        """Return whether the table has at least one commit, even an empty one."""
        return self.commit.version > 0

    def history(self) -> list[Commit]:
        """Return all commits, oldest first."""
        return [self._load(version) for version in range(1, self.commit.version + 1)]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read the given partitions, or all by default. Files in other partitions are never listed."""
        if not self.exists():
            raise FileNotFoundError(f"No table has been stored in {self.folder}")
        selected_partitions = self.commit.folders if partitions is None else partitions
        dirs = [
            directory
            for partition in selected_partitions
            for directory in self.commit.folders.get(partition, [])
        ]
        return self._scan(dirs, StructType.fromJson(self.commit.schema))

    def parts_of(self, rows: DataFrame) -> list[str]:
        """Return the names of the partitions that ``rows`` belong to."""
        names_df = rows.select(self._part).distinct().select(col(_PART).cast("string"))
        return [name or UNKNOWN_PART for (name,) in names_df.collect()]

    def replace(
        self,
        rows: DataFrame,
        partitions: Collection[str] | None = None,
        *,
        progress: Progress = None,
        check: Callable[[DataFrame], None] | None = None,
    ) -> None:
        """Overwrite the given partitions, or the whole table by default, with ``rows``.

        ``check`` validates the written data and can abort the commit by raising.
        """
        new_dirs = self._write(rows)
        if check:
            check(self._scan(new_dirs.values(), rows.schema))
        replaced_partitions = self.commit.folders if partitions is None else partitions
        retained_dirs = {
            partition: dirs
            for partition, dirs in self.commit.folders.items()
            if partition not in replaced_partitions
        }
        self._commit(
            rows.schema, _append_partition_dirs(retained_dirs, new_dirs), progress
        )

    def merge(
        self,
        rows: DataFrame,
        combine: Callable[[DataFrame], DataFrame],
        partitions: Collection[str] | None = None,
        *,
        progress: Progress = None,
    ) -> None:
        """Rewrite the affected partitions by applying ``combine`` to the union of their existing and new rows.

        Pass ``partitions`` if they are already known, to avoid an extra scan of ``rows``.
        """
        if self.exists():
            partitions = self.parts_of(rows) if partitions is None else partitions
            rows = rows.unionByName(self.read(partitions).select(*rows.columns))
        self.replace(combine(rows), partitions, progress=progress)

    def append(self, rows: DataFrame, progress: Progress = None) -> None:
        """Append rows, compacting if needed. Partitions with no new rows are neither read nor rewritten."""
        previous_dirs = self.commit.folders
        self.replace(rows, [], progress=progress)
        updated_partition_dirs = [
            dirs
            for partition, dirs in self.commit.folders.items()
            if dirs != previous_dirs.get(partition)
        ]
        dirs_to_compact = {
            directory
            for dirs in updated_partition_dirs
            if len(dirs) > MOST_FOLDERS_PER_PART
            for directory in self._small_folders(dirs)
        }
        if dirs_to_compact:
            retained_dirs = {
                partition: [d for d in dirs if d not in dirs_to_compact]
                for partition, dirs in self.commit.folders.items()
            }
            compacted_dirs = self._write(
                self.clustered(self._scan(dirs_to_compact, rows.schema))
            )
            self._commit(
                rows.schema, _append_partition_dirs(retained_dirs, compacted_dirs), None
            )

    def clustered(self, rows: DataFrame) -> DataFrame:
        """Rebalance rows so that small partitions produce one file each and large ones are written in parallel."""
        return rows.select("*", self._part).hint("rebalance", _PART).drop(_PART)

    def unused_folders(self) -> list[str]:
        """List unreferenced directories left by overwrites and failed updates, for retention cleanup."""
        referenced_dirs = {
            directory for dirs in self.commit.folders.values() for directory in dirs
        }
        update_dirs = self._files.names_in(f"{self.folder}/data")
        all_dirs = [
            directory
            for update_dir in update_dirs
            for directory in self._parts_in(f"data/{update_dir}").values()
        ]
        return [
            f"{self.folder}/{directory}"
            for directory in all_dirs
            if directory not in referenced_dirs
        ]

    def _small_folders(self, dirs: list[str]) -> list[str]:
        """Select directories to compact, skipping the largest while it exceeds all smaller ones combined.

        This limits write amplification: rows are rewritten only as a directory doubles in size.
        """
        dirs_by_size = sorted(
            (self._files.size(f"{self.folder}/{directory}"), directory)
            for directory in dirs
        )
        while len(dirs_by_size) > 2 and dirs_by_size[-1][0] > sum(
            size for size, _ in dirs_by_size[:-1]
        ):
            dirs_by_size.pop()
        return [directory for _, directory in dirs_by_size]

    def _commit(
        self,
        schema: StructType,
        partition_dirs: dict[str, list[str]],
        progress: Progress,
    ) -> None:
        progress = self.commit.progress if progress is None else progress
        commit = Commit(
            self.commit.version + 1, schema.jsonValue(), partition_dirs, progress
        )
        self._files.create_text(
            self._commit_file(commit.version), json.dumps(asdict(commit))
        )
        self.commit = commit

    def _write(self, rows: DataFrame) -> dict[str, str]:
        """Write rows to a new directory without repartitioning, so large partitions are written in parallel."""
        update_dir = f"data/{self.commit.version + 1:08d}-{uuid.uuid4().hex}"
        with writing_by_folder(rows.sparkSession):
            rows.select("*", self._part).write.partitionBy(_PART).parquet(
                f"{self.folder}/{update_dir}", compression="zstd"
            )
        return self._parts_in(update_dir)

    def _parts_in(self, update_dir: str) -> dict[str, str]:
        return {
            name.removeprefix(f"{_PART}=").replace(
                _NULL_FOLDER, UNKNOWN_PART
            ): f"{update_dir}/{name}"
            for name in self._files.names_in(f"{self.folder}/{update_dir}")
            if name.startswith(f"{_PART}=")
        }

    def _scan(self, dirs: Collection[str], schema: StructType) -> DataFrame:
        paths = [f"{self.folder}/{directory}" for directory in dirs]
        if not paths:
            null_columns = [
                lit(None).cast(column.dataType).alias(column.name) for column in schema
            ]
            return self.spark.range(0).select(null_columns)
        return self.spark.read.schema(schema).parquet(*paths)

    def _commit_file(self, version: int) -> str:
        return f"{self.folder}/_commits/{version:08d}.json"

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, to avoid listing a long-running stream's many commits."""

        def is_missing(version: int) -> bool:
            return not self._files.exists(self._commit_file(version))

        upper_bound = 1
        while not is_missing(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_missing)

    def _load(self, version: int) -> Commit:
        return Commit(**json.loads(self._files.read_text(self._commit_file(version))))


def _append_partition_dirs(
    partition_dirs: dict[str, list[str]], new_dirs: dict[str, str]
) -> dict[str, list[str]]:
    return partition_dirs | {
        partition: [*partition_dirs.get(partition, []), directory]
        for partition, directory in new_dirs.items()
    }


def large_partition_group_filters(
    rows: DataFrame, part: Column, max_groups: int
) -> list[Column]:
    """Group the largest partitions, which are best written without a shuffle, and return a filter per group.

    Each group is small enough for a task to keep one file open per partition, plus one for excluded rows.
    """
    group_size = MOST_OPEN_FILES - 2
    counts_df = (
        rows.groupBy(F.hash(part).alias(_PART))
        .count()
        .filter(col("count") >= LARGE_PART_ROWS)
    )
    largest_partitions = (
        counts_df.orderBy(desc("count"), _PART).limit(max_groups * group_size).collect()
    )
    return [
        F.hash(part).isin([row[_PART] for row in group])
        for group in batched(largest_partitions, group_size)
    ]


def in_large_partition(rows: DataFrame, part: Column) -> Column | None:
    """Return the first filter from ``large_partition_group_filters``, or None if no partition is large."""
    return next(iter(large_partition_group_filters(rows, part, 1)), None)


def overwrite_table(
    rows: DataFrame, folder: str, part: Column | None = None
) -> DataFrame:
    """Overwrite the table in ``folder`` with ``rows`` and read it back."""
    table = StoredTable(rows.sparkSession, folder, part)
    table.replace(rows)
    return table.read()
