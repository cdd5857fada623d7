"""Minimal wrapper around the Hadoop FileSystem API for table storage."""

import uuid
from contextlib import closing

from pyspark.sql import SparkSession


class Folder:
    """A directory on local disk, HDFS or an object store. File names are relative to it."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = str(path).rstrip("/")
        self._jvm = spark._jvm
        self._hadoop_path = self._java("org.apache.hadoop.fs.Path")
        self._files = self._at("").getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def address(self) -> str:
        """The fully qualified URI of the directory."""
        return self._files.makeQualified(self._at("")).toString()

    def write(self, name: str, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._files.create(self._at(name), False)) as stream:
            stream.write(content)

    def publish(self, name: str, content: bytes) -> bool:
        """Write a small file atomically via a rename. Return False if it already exists."""
        temp_name = f"{name}.{uuid.uuid4().hex}.draft"
        self.write(temp_name, content)
        return not self.has(name) and self._files.rename(
            self._at(temp_name), self._at(name)
        )

    def read(self, name: str) -> bytes:
        """Read a small file into memory."""
        with closing(self._files.open(self._at(name))) as stream:
            return bytes(stream.readAllBytes())

    def create(self, name: str) -> None:
        """Create an empty subdirectory."""
        self._files.mkdirs(self._at(name))

    def has(self, name: str) -> bool:
        """Return whether a file or directory exists."""
        return self._files.exists(self._at(name))

    def find(self, pattern: str) -> list[str]:
        """Return the sorted relative paths that match a glob pattern. Paths must not contain commas."""
        statuses = self._files.globStatus(self._at(pattern))
        if not statuses:
            return []
        # Fetch all paths as one "{a,b}" string, since a Py4J call per path would take seconds for a large listing.
        paths = self._java("org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        listing = self._java("org.apache.commons.lang3.ArrayUtils").toString(paths)
        return sorted(listing[1:-1].replace(f"{self.address}/", "").split(","))

    def size(self, name: str) -> int:
        """Return the total size of a file or directory in bytes."""
        return self._files.getContentSummary(self._at(name)).getLength()

    def _at(self, name: str):
        return self._hadoop_path(f"{self.path}/{name}")

    def _java(self, class_name: str):
        return getattr(self._jvm, class_name)
