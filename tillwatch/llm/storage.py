"""Direct access to shared storage for tasks that read and write custom file formats."""

import io
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.session import get_shuffle_partitions
from tillwatch.sources.files import FileSystem

_BUFFER_BYTES = 1 << 20


@dataclass(frozen=True)
class SharedFolder:
    """A directory accessible to all executors, on a shared mount, HDFS or an object store."""

    uri: str

    @classmethod
    def at(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Resolve ``path`` to a fully qualified directory, as Spark's readers do."""
        return cls(FileSystem(spark, path).qualified(path))

    @classmethod
    def unused(cls, spark: SparkSession, path: str) -> "SharedFolder":
        """Resolve an output directory. Raise ``FileExistsError`` if it is not empty, to prevent overwrites."""
        if FileSystem(spark, path).names_in(path):
            raise FileExistsError(path)
        return cls.at(spark, path)

    def list_files(self, spark: SparkSession, suffixes: tuple[str, ...]) -> DataFrame:
        """List non-hidden files matching any of ``suffixes`` as ``file_no`` and ``file``, numbered in name order."""
        filesystem, dir_path = self._locate()
        names = (
            entry.base_name
            for entry in filesystem.get_file_info(fs.FileSelector(dir_path))
            if entry.is_file
        )
        matches = sorted(
            name
            for name in names
            if name.endswith(suffixes) and not name.startswith(("_", "."))
        )
        columns = {
            "file_no": pa.array(range(len(matches)), pa.int32()),
            "file": pa.array(matches, pa.string()),
        }
        return spark.createDataFrame(pa.table(columns))

    def open_stream(self, name: str) -> io.BufferedReader:
        """Open a file for sequential reading, inferring compression from its extension."""
        filesystem, dir_path = self._locate()
        return io.BufferedReader(
            filesystem.open_input_stream(posixpath.join(dir_path, name)), _BUFFER_BYTES
        )

    def open_seekable(self, name: str) -> pa.NativeFile:
        """Open a file for random-access reading."""
        filesystem, dir_path = self._locate()
        return filesystem.open_input_file(posixpath.join(dir_path, name))

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Write to a hidden temporary file and rename it to ``name`` on success.

        A failed task leaves only the temporary file, and a retried task commits the same file again.
        """
        filesystem, dir_path = self._locate()
        filesystem.create_dir(dir_path)
        temp_path = posixpath.join(dir_path, f"_draft-{uuid.uuid4().hex}")
        with filesystem.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as stream:
            yield stream
        filesystem.move(temp_path, posixpath.join(dir_path, name))

    def _locate(self) -> tuple[fs.FileSystem, str]:
        if self.uri.startswith("file:"):
            return fs.LocalFileSystem(), re.sub("^file:/*", "/", self.uri)
        return fs.FileSystem.from_uri(re.sub("^s3[an]:", "s3:", self.uri))


def repartition_by_file(df: DataFrame) -> DataFrame:
    """Repartition round-robin by ``file_no``, since Spark cannot estimate processing cost from a file name."""
    return df.repartitionById(get_shuffle_partitions(df.sparkSession), col("file_no"))
