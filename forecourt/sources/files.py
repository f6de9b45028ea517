"""File utilities for any Hadoop-compatible file system that Spark can access."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A file or folder on HDFS, an object store or the local disk."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves the same way on every node."""
        return self._fs.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def names(self) -> list[str]:
        """List entry names. A file returns its own name and a missing path an empty list."""
        if not self.exists():
            return []
        return [entry.getPath().getName() for entry in self._fs.listStatus(self._path)]

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_with_text(self, text: str) -> None:
        """Create this file atomically. It must not already exist."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        self._write(temp_path, text, overwrite=False)
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())

    def set_text(self, text: str) -> None:
        """Create or overwrite this file with ``text``."""
        self._write(self._path, text, overwrite=True)

    def change_endings(self, old_ext: str, new_ext: str) -> None:
        """Change the extension of files in this folder from ``old_ext`` to ``new_ext``."""
        for entry in self._fs.listStatus(self._path):
            path = entry.getPath()
            if path.getName().endswith(old_ext):
                new_path = self._path.suffix(
                    f"/{path.getName().removesuffix(old_ext)}{new_ext}"
                )
                if not self._fs.rename(path, new_path):
                    raise OSError(f"Could not rename {path.toString()}")

    def _write(self, path, text: str, overwrite: bool) -> None:
        stream = self._fs.create(path, overwrite)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()


class TemporaryFolder(SharedPath):
    """A new, uniquely named folder under ``parent``, deleted on Spark shutdown at the latest."""

    def __init__(self, spark: SparkSession, parent: str):
        self.path = f"{parent.rstrip('/')}/forecourt-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)
        self._fs.mkdirs(self._path)
        self._fs.deleteOnExit(self._path)

    def remove(self) -> None:
        self._fs.delete(self._path, True)
        self._fs.cancelDeleteOnExit(self._path)
