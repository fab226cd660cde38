"""File operations that the DataFrame API lacks, for any Hadoop-compatible file system."""

import uuid

from pyspark.sql import SparkSession


class Location:
    """A file or directory identified by a path or URI."""

    def __init__(self, spark: SparkSession, path: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._files = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def absolute_path(self) -> str:
        """Return the absolute path, without scheme or host."""
        return self._files.makeQualified(self._path).toUri().getPath()

    def names(self) -> list[str]:
        """Return the names of the directory's immediate children, or an empty list if it does not exist."""
        if not self._files.exists(self._path):
            return []
        return [
            status.getPath().getName() for status in self._files.listStatus(self._path)
        ]

    def exists(self) -> bool:
        """Return whether the path exists. Glob patterns are supported."""
        return bool(self._files.globStatus(self._path))

    def size(self) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._files.getContentSummary(self._path).getLength()

    def read_text(self) -> str:
        """Read a small UTF-8 file into a string."""
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create_text(self, text: str) -> None:
        """Atomically create a small text file. Raise ``FileExistsError`` rather than overwrite an existing one."""
        temp_path = self._path.suffix(f".{uuid.uuid4().hex}.draft")
        stream = self._files.create(temp_path, False)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        if self._files.exists(self._path) or not self._files.rename(
            temp_path, self._path
        ):
            raise FileExistsError(self._path.toString())


class ManagedFolder(Location):
    """A directory with a unique random name. This is the only location type that supports deletion."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        self.path = f"{parent.rstrip('/')}/{label}-{uuid.uuid4().hex}"
        super().__init__(spark, self.path)

    def remove(self) -> None:
        """Recursively delete the directory."""
        self._files.delete(self._path, True)
