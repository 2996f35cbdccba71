"""Hadoop FileSystem helpers for file operations that the DataFrame API does not provide."""

from pyspark.sql import SparkSession


def _resolve_path(spark: SparkSession, location: str):
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def exists(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.exists(path)


def list_folder(spark: SparkSession, location: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if it does not exist."""
    filesystem, path = _resolve_path(spark, location)
    if not filesystem.exists(path):
        return []
    return [status.getPath().getName() for status in filesystem.listStatus(path)]


def is_file(spark: SparkSession, location: str) -> bool:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.isFile(path)


def make_folder(spark: SparkSession, location: str) -> None:
    filesystem, path = _resolve_path(spark, location)
    filesystem.mkdirs(path)


def file_size(spark: SparkSession, location: str) -> int:
    filesystem, path = _resolve_path(spark, location)
    return filesystem.getFileStatus(path).getLen()


class TemporaryFolder:
    """A new folder that is deleted on application exit unless removed earlier."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = location
        self._filesystem, self._path = _resolve_path(spark, location)
        if self._filesystem.exists(self._path):
            raise FileExistsError(location)
        self._filesystem.mkdirs(self._path)
        self._filesystem.deleteOnExit(self._path)

    def remove(self) -> None:
        self._filesystem.delete(self._path, True)
        self._filesystem.cancelDeleteOnExit(self._path)
