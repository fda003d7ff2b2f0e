"""Small-file access through Hadoop, so that paths work wherever Spark's readers work."""

from __future__ import annotations

import threading
import uuid

from pyspark.sql import SparkSession

# HDFS rejects a rename onto an existing file but local file systems do not, so serialize renames within the process.
_RENAME_LOCK = threading.Lock()


class SharedPath:
    """A file or directory on any file system that the session is configured for."""

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self._location = location
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(location)
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def child_names(self) -> list[str]:
        """Return the names of a directory's entries, or an empty list if it does not exist."""
        return (
            [status.getPath().getName() for status in self._fs.listStatus(self._path)]
            if self.exists()
            else []
        )

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files in a directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def move_to(self, target: SharedPath) -> None:
        """Rename a directory created by this run."""
        self._fs.mkdirs(target._path.getParent())
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Could not move {self._location} to {target._location}")

    def remove(self) -> None:
        """Delete a directory recursively. Use only on directories created by this run."""
        self._fs.delete(self._path, True)

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> bool:
        return self.create(text.encode())

    def create(self, content: bytes) -> bool:
        """Create the file atomically. Return True if it was created, or False if it already exists."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        with _RENAME_LOCK:
            if not self.exists() and self._fs.rename(temp_path, self._path):
                return True
        self._fs.delete(temp_path, False)
        if not self.exists():
            raise OSError(f"Could not create {self._location}")
        return False
