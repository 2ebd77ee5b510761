"""Directory operations via the Hadoop FileSystem API, supporting any path Spark can write to."""

from __future__ import annotations

from collections import deque
from functools import lru_cache

from pyspark import SparkContext
from pyspark.sql import SparkSession


@lru_cache(maxsize=1)
def _get_hadoop_path_class(context: SparkContext):
    return context._jvm.org.apache.hadoop.fs.Path


class HadoopPath:
    """A file or directory on the Hadoop file system resolved from its path."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        context = spark.sparkContext
        self.path = path
        self._path = _get_hadoop_path_class(context)(path)
        self._system = self._path.getFileSystem(context._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._system.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_file(self) -> bool:
        return self._system.isFile(self._path)

    def is_on_local_disk(self) -> bool:
        return self._system.getUri().getScheme() == "file"

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._system.getContentSummary(self._path).getLength()

    def child_names(self) -> list[str]:
        """Return the names of direct children, or an empty list if the directory is missing."""
        if not self.exists():
            return []
        return [
            entry.getPath().getName() for entry in self._system.listStatus(self._path)
        ]

    def read_bytes(self) -> bytes:
        """Read the entire file into memory. Intended for small files."""
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, content: bytes) -> None:
        """Write ``content`` to a new file, failing if it exists. Intended for small files."""
        stream = self._system.create(self._path, False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"could not create {self.path}")

    def move_to(self, target: HadoopPath) -> None:
        """Move to ``target`` with a single rename, failing if it already exists."""
        if target.exists():
            raise FileExistsError(target.path)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"could not rename {self.path} to {target.path}")

    def make_temporary_folder(self) -> None:
        """Create a directory that is deleted on application exit. Fail if it already exists."""
        if self.exists():
            raise FileExistsError(self.path)
        self.make_folder()
        self._system.deleteOnExit(self._path)


class FolderRetention:
    """Retention policy that keeps the latest ``keep`` snapshot directories written by this run.

    Only directories passed to ``add`` are deleted, never those from earlier runs.
    """

    def __init__(self, keep: int) -> None:
        if keep < 1:
            raise ValueError(f"at least one folder must be kept, not {keep}")
        self._keep = keep
        self._written: deque[HadoopPath] = deque()

    def add(self, directory: HadoopPath) -> None:
        """Track a newly written directory and delete the oldest if over the retention limit."""
        self._written.append(directory)
        if len(self._written) > self._keep:
            oldest = self._written.popleft()
            oldest._system.delete(oldest._path, True)
