"""Lightweight metadata operations on any Hadoop-compatible file system."""

from __future__ import annotations

from uuid import uuid4

from pyspark.sql import SparkSession


class Folder:
    """A directory on HDFS, an object store or the local disk. It need not exist yet."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm = spark._jvm
        self._path_of = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        hadoop_path = self._path_of(str(path))
        self._files = hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration())
        self.path: str = self._files.makeQualified(hadoop_path).toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.path}/{name}"

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._files.isDirectory(self._path_of(self.path))

    def has(self, name: str) -> bool:
        return self._files.exists(self._path_of(self / name))

    def names(self) -> list[str]:
        """Return the sorted names of this directory's immediate children."""
        if not self.exists():
            return []
        entries = self._files.listStatus(self._path_of(self.path))
        return sorted(entry.getPath().getName() for entry in entries)

    def size_of(self, name: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path_of(self / name)).getLength()

    def read_text(self, name: str) -> str:
        stream = self._files.open(self._path_of(self / name))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str) -> None:
        self.create_bytes(name, text.encode())

    def create_bytes(self, name: str, content: bytes) -> None:
        """Create a file atomically by renaming a temporary file. Never overwrites."""
        temp_path = self / f"_pending-{uuid4().hex}"
        stream = self._files.create(self._path_of(temp_path), False)
        try:
            stream.write(bytearray(content))
        finally:
            stream.close()
        self.move_in(temp_path, name)

    def move_in(self, source: str, name: str) -> None:
        """Move ``source`` into this directory as ``name``, which must not already exist."""
        self.create()
        target = self._path_of(self / name)
        if self._files.exists(target) or not self._files.rename(
            self._path_of(source), target
        ):
            raise FileExistsError(self / name)

    def create(self) -> None:
        self._files.mkdirs(self._path_of(self.path))


class ScratchFolder(Folder):
    """A unique temporary directory under ``parent``. This library deletes no other directories.

    It is deleted on application exit, or at the end of the block if used as a context manager.
    Spark's readers ignore it if ``hidden`` is set.
    """

    def __init__(
        self, spark: SparkSession, parent: str, purpose: str, hidden: bool = False
    ):
        name = f"tillworks-{purpose}-{uuid4().hex}"
        super().__init__(spark, f"{parent}/_{name}" if hidden else f"{parent}/{name}")
        self.create()
        self._files.deleteOnExit(self._path_of(self.path))

    def __enter__(self) -> ScratchFolder:
        return self

    def __exit__(self, *_exc_info: object) -> None:
        self._files.delete(self._path_of(self.path), True)
