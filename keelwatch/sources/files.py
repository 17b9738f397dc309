"""File operations missing from the DataFrame API, for any file system Spark supports."""

import uuid

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """Wrapper around the Hadoop file system that contains `directory`."""

    def __init__(self, spark: SparkSession, directory: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(directory).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    def qualified(self, path: str) -> str:
        """Return the path as a fully qualified URI, independent of the working directory."""
        return self._system.makeQualified(self._path(path)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._system.getContentSummary(self._path(path)).getLength()

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def make_folder(self, path: str) -> None:
        self._system.mkdirs(self._path(path))

    def publish(self, staging_path: str, path: str) -> bool:
        """Atomically rename a staged file or directory to `path`. Return False if `path` already exists."""
        return not self.exists(path) and self._system.rename(
            self._path(staging_path), self._path(path)
        )

    def publish_text(self, path: str, text: str) -> bool:
        staging_path = f"{path}.{uuid.uuid4().hex}.draft"
        stream = self._system.create(self._path(staging_path), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        return self.publish(staging_path, path)
