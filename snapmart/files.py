"""Basic file operations on any file system that Spark can access."""

from collections.abc import Iterator
from contextlib import closing, contextmanager

from pyspark.sql import DataFrame, SparkSession

from snapmart.session import make_unique_path


class FileSystem:
    """Wrapper for a location's Hadoop ``FileSystem``, using the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, location: str) -> None:
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._fs = self._path(location).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._fs.exists(self._path(path))

    def is_folder(self, path: str) -> bool:
        return self._fs.isDirectory(self._path(path))

    def has_match(self, pattern: str) -> bool:
        """Return whether a path or glob pattern matches any file or directory."""
        return bool(self._fs.globStatus(self._path(pattern)))

    def matches(self, pattern: str) -> list[str]:
        """List the files and directories that match a path or glob pattern."""
        return [
            str(status.getPath())
            for status in self._fs.globStatus(self._path(pattern)) or []
        ]

    def read_text(self, path: str) -> str:
        with closing(self._fs.open(self._path(path))) as stream:
            return bytes(stream.readAllBytes()).decode()

    def create(self, path: str, content: bytes) -> None:
        """Write a new file, failing if it already exists."""
        with closing(self._fs.create(self._path(path), False)) as stream:
            stream.write(content)

    def create_text(self, path: str, text: str) -> None:
        self.create(path, text.encode())

    def rename_unless_taken(self, source: str, target: str) -> bool:
        """Move ``source`` to ``target`` in a single rename. Return False if ``target`` exists."""
        return not self.exists(target) and self._fs.rename(
            self._path(source), self._path(target)
        )

    def remove(self, path: str) -> None:
        """Delete a path recursively. Use only on randomly named paths that the caller created."""
        self._fs.delete(self._path(path), True)


@contextmanager
def staged(rows: DataFrame, label: str) -> Iterator[DataFrame]:
    """Stage rows in the shared directory and read them back. The files are deleted on exit."""
    spark = rows.sparkSession
    staging_path = make_unique_path(spark, label)
    try:
        rows.write.parquet(staging_path)
        yield spark.read.schema(rows.schema).parquet(staging_path)
    finally:
        FileSystem(spark, staging_path).remove(staging_path)
