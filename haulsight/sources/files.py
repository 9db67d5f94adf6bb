"""Paths on any file system that Spark supports: local, HDFS or an object store."""

import uuid

from pyspark.sql import SparkSession


class SharedPath:
    """A minimal Hadoop FileSystem wrapper for marker files and incoming folders, not row data."""

    def __init__(self, spark: SparkSession, path: str):
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._hadoop_path(str(path))
        self._fs = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute(self) -> str:
        """Return the fully qualified path, including its scheme."""
        return self._fs.makeQualified(self._path).toString()

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def make_folder(self) -> None:
        self._fs.mkdirs(self._path)

    def remove(self) -> None:
        """Delete recursively. Use only on temporary folders created by the running job."""
        self._fs.delete(self._path, True)

    def matches(self) -> list[str]:
        """Expand this path as a glob pattern and return the matching paths."""
        return [
            status.getPath().toString()
            for status in self._fs.globStatus(self._path) or ()
        ]

    def sizes(self) -> list[int]:
        """Return the size in bytes of each file matching this path as a glob pattern."""
        return [status.getLen() for status in self._fs.globStatus(self._path) or ()]

    def total_size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified_at(self) -> int:
        return self._fs.getFileStatus(self._path).getModificationTime()

    def move_to(self, target: str) -> None:
        """Rename this file or folder to a path that does not exist yet."""
        self._fs.mkdirs(self._hadoop_path(target).getParent())
        if not self._fs.rename(self._path, self._hadoop_path(target)):
            raise OSError(f"Could not move {self._path.toString()} to {target}")

    def read_text(self) -> str:
        stream = self._fs.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Atomically create a small file containing `text`."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.exists() or not self._fs.rename(temp_path, self._path):
            raise FileExistsError(self._path.toString())
