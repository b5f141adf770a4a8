"""Basic file operations on any Hadoop-compatible filesystem available to the Spark session."""

from pyspark.sql import SparkSession


class StoragePath:
    """A path on shared storage, resolved with the session's Hadoop configuration and credentials."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._filesystem = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    def __truediv__(self, name: str) -> "StoragePath":
        return StoragePath(self._spark, f"{self._path.toString()}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same location on every cluster node."""
        return self._filesystem.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._filesystem.exists(self._path)

    def size(self) -> int:
        return self._filesystem.getFileStatus(self._path).getLen()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        entries = self._filesystem.listStatus(self._path) if self.exists() else []
        return sorted(entry.getPath().getName() for entry in entries)

    def make_folder(self) -> None:
        self._filesystem.mkdirs(self._path)

    def write(self, content: bytes) -> None:
        stream = self._filesystem.create(self._path)
        try:
            stream.write(content)
        finally:
            stream.close()

    def remove(self) -> None:
        """Delete this directory recursively. Only use this on a directory the caller has just created."""
        self._filesystem.delete(self._path, True)
