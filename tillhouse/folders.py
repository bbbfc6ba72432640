"""Lightweight metadata operations on any file system accessible through the cluster's Hadoop configuration."""

import uuid

from pyspark.sql import SparkSession


class FileSystemClient:
    """Hadoop FileSystem wrapper for existence checks, listings and marker files. Not used for table data."""

    def __init__(self, spark: SparkSession, base_path: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._fs = self._path(base_path).getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self, path: str) -> str:
        """Return ``path`` as a fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def count(self, folder: str) -> int:
        return len(self._entries(folder))

    def names(self, folder: str) -> list[str]:
        return sorted(entry.getPath().getName() for entry in self._entries(folder))

    def size_bytes(self, folder: str) -> int:
        return self._fs.getContentSummary(self._path(folder)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._fs.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Write a small new file. Never overwrites an existing file."""
        stream = self._fs.create(self._path(path), False)
        try:
            stream.write(content)
        finally:
            stream.close()

    def publish_text(self, path: str, text: str, temp_path: str) -> None:
        """Create ``path`` atomically by writing and renaming ``temp_path``. Never overwrites an existing file."""
        self.create(temp_path, text.encode())
        target = self._path(path)
        self._fs.mkdirs(target.getParent())
        if self._fs.exists(target) or not self._fs.rename(
            self._path(temp_path), target
        ):
            raise FileExistsError(f"{path} was written by another job")

    def scratch(self, parent: str) -> "ScratchFolder":
        return ScratchFolder(self._fs, self._path, parent)

    def _entries(self, folder: str):
        return self._fs.listStatus(self._path(folder)) if self.exists(folder) else []


class ScratchFolder:
    """A uniquely named temporary folder for intermediate results. Only scratch folders are ever deleted."""

    def __init__(self, fs, path_class, parent: str):
        self.path = f"{parent}/scratch-{uuid.uuid4().hex}"
        self._fs = fs
        self._made = path_class(self.path)
        fs.mkdirs(self._made)
        fs.deleteOnExit(self._made)

    def discard(self) -> None:
        self._fs.delete(self._made, True)
        self._fs.cancelDeleteOnExit(self._made)
