"""File utilities for any storage accessible through the cluster's Hadoop configuration."""

from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import unix_millis

_CHUNK_BYTES = 2**24


class FileSystemClient:
    """Hadoop FileSystem wrapper for directory listings and marker files. Data I/O always goes through Spark jobs."""

    def __init__(self, spark: SparkSession, location: str):
        self._jvm = spark.sparkContext._jvm
        self._path = self._jvm.org.apache.hadoop.fs.Path
        self._fs = self._path(location).getFileSystem(
            spark.sparkContext._jsc.hadoopConfiguration()
        )

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self.exists(path) and self._fs.getFileStatus(self._path(path)).isFile()

    def names_in(self, directory: str) -> list[str]:
        """Return the entry names in a directory, or an empty list if it does not exist."""
        if not self.exists(directory):
            return []
        return [
            status.getPath().getName()
            for status in self._fs.listStatus(self._path(directory))
        ]

    def size(self, path: str) -> int:
        """Return the size in bytes of a file, or of all files under a directory."""
        return self._fs.getContentSummary(self._path(path)).getLength()

    def modified(self, path: str) -> int:
        """Return a file's modification time in epoch milliseconds."""
        return self._fs.getFileStatus(self._path(path)).getModificationTime()

    def read(self, path: str) -> bytes:
        stream = self._fs.open(self._path(path))
        try:
            return b"".join(iter(lambda: bytes(stream.readNBytes(_CHUNK_BYTES)), b""))
        finally:
            stream.close()

    def create(self, path: str, content: bytes) -> None:
        """Create a file atomically by writing a temporary file and renaming it."""
        temp_path = self._path(f"{path}.draft")
        stream = self._fs.create(temp_path, False)
        try:
            stream.write(content)
        finally:
            stream.close()
        if not self._fs.rename(temp_path, self._path(path)):
            raise OSError(f"could not create {path}")

    def remove(self, directory: str) -> None:
        """Delete a directory recursively. Use only for directories created by this run."""
        self._fs.delete(self._path(directory), True)

    def remove_at_exit(self, directory: str) -> None:
        """Delete a directory when the application exits. Use only for directories created by this run."""
        self._fs.deleteOnExit(self._path(directory))


def list_data_files(spark: SparkSession, path: str) -> DataFrame:
    """Recursively list the current ``path``, ``length`` and ``modified`` time of data files, without reading them."""
    files = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    return files.select(
        "path", "length", unix_millis("modificationTime").alias("modified")
    )


def broadcast_file(spark: SparkSession, path: str, max_bytes: int) -> Broadcast:
    """Broadcast the contents of a file whose size does not grow with the data, such as a vocabulary."""
    fs = FileSystemClient(spark, path)
    if fs.size(path) > max_bytes:
        raise ValueError(f"{path} is larger than {max_bytes:,} bytes")
    return spark.sparkContext.broadcast(fs.read(path))
