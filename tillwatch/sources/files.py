"""File system operations that Spark's readers and writers do not cover.

They use the Hadoop FileSystem API, so they work on any storage the cluster supports. None of them deletes data.
"""

import json
import posixpath
import uuid
from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for ``location``."""

    def __init__(self, spark: SparkSession, location: str):
        self._path = spark._jvm.org.apache.hadoop.fs.Path
        self._system = self._path(location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        """Return whether a file or directory exists at ``path``."""
        return self._system.exists(self._path(path))

    def qualified(self, path: str) -> str:
        """Return the fully qualified path, including its scheme, so it resolves the same way on every node."""
        return self._system.makeQualified(self._path(path)).toString()

    def is_folder(self, path: str) -> bool:
        """Return whether ``path`` is a directory."""
        return self._system.isDirectory(self._path(path))

    def names_in(self, folder: str) -> list[str]:
        """Return the sorted entry names of a directory, or an empty list if it does not exist."""
        if not self.exists(folder):
            return []
        return sorted(
            status.getPath().getName()
            for status in self._system.listStatus(self._path(folder))
        )

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def modified_at(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._system.getFileStatus(self._path(path)).getModificationTime()

    def read_text(self, path: str) -> str:
        """Read a small UTF-8 file."""
        with closing(self._system.open(self._path(path))) as stream:
            return stream.readAllBytes().decode()

    def create_text(self, path: str, text: str) -> None:
        """Atomically create a small UTF-8 file."""
        self.create(path, text.encode())

    def create(self, path: str, content: bytes) -> None:
        """Atomically create a small file."""
        temp_path = posixpath.join(
            posixpath.dirname(path), f"_draft-{uuid.uuid4().hex}"
        )
        with closing(self._system.create(self._path(temp_path), False)) as stream:
            stream.write(content)
        self.move(temp_path, path)

    def move(self, source: str, target: str) -> None:
        """Move a file or directory to ``target``, which must not already exist."""
        if self.exists(target):
            raise FileExistsError(target)
        parent = posixpath.dirname(target)
        if parent and not self.exists(parent):
            self._system.mkdirs(self._path(parent))
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"Could not move {source} to {target}")


@contextmanager
def publishing(spark: SparkSession, folder: str) -> Iterator[str]:
    """Yield a staging directory that replaces ``folder`` if the block succeeds.

    On object stores a rename is a non-atomic copy, so an existing directory may be incomplete. The commit
    marker is a manifest of its entries, written last to ``_published``. The previous version is archived in
    ``_replaced``. Spark ignores both because their names start with an underscore.
    """
    folder = folder.rstrip("/")
    staging_dir = f"{_hidden_sibling_path(folder, '_drafts')}/{uuid.uuid4().hex}"
    yield staging_dir
    fs = FileSystem(spark, folder)
    manifest = [
        name for name in fs.names_in(staging_dir) if not name.startswith(("_", "."))
    ]
    if fs.exists(folder):
        fs.move(
            folder, f"{_hidden_sibling_path(folder, '_replaced')}/{uuid.uuid4().hex}"
        )
    fs.move(staging_dir, folder)
    manifest_dir = _hidden_sibling_path(folder, "_published")
    fs.create_text(
        f"{manifest_dir}/{len(fs.names_in(manifest_dir)) + 1:08d}.json",
        json.dumps(manifest),
    )


def is_published(spark: SparkSession, folder: str) -> bool:
    """Return whether ``folder`` has been published and contains every entry in its latest manifest."""
    fs = FileSystem(spark, folder)
    manifest = _read_latest_manifest(fs, folder)
    return manifest is not None and set(manifest) <= set(fs.names_in(folder))


def list_published_files(spark: SparkSession, folder: str) -> list[str]:
    """List the files of the latest table version successfully published to ``folder``.

    If a later publish was interrupted, the files are looked up in the archive. Spark gives every output
    file a unique name, so files from different versions cannot collide.
    """
    fs = FileSystem(spark, folder)
    archive_dir = _hidden_sibling_path(folder, "_replaced")
    manifest, paths_by_name = _read_latest_manifest(fs, folder), {}
    for search_dir in (
        []
        if manifest is None
        else [folder, *(f"{archive_dir}/{name}" for name in fs.names_in(archive_dir))]
    ):
        paths_by_name = {
            name: f"{search_dir}/{name}" for name in fs.names_in(search_dir)
        } | paths_by_name
        if set(manifest) <= paths_by_name.keys():
            return [paths_by_name[name] for name in manifest]
    raise FileNotFoundError(f"Nothing has been published as {folder}")


def _read_latest_manifest(fs: FileSystem, folder: str) -> list[str] | None:
    manifest_dir = _hidden_sibling_path(folder, "_published")
    names = [name for name in fs.names_in(manifest_dir) if name.endswith(".json")]
    return json.loads(fs.read_text(f"{manifest_dir}/{names[-1]}")) if names else None


def _hidden_sibling_path(path: str, hidden_dir: str) -> str:
    """Return the path corresponding to ``path`` under a hidden sibling directory."""
    parent, name = posixpath.split(path.rstrip("/"))
    return posixpath.join(parent, hidden_dir, name.replace("=", "-"))
