"""File operations that Spark has no API for, on any Hadoop-compatible file system."""

from __future__ import annotations

from pyspark.sql import SparkSession


class HadoopFileSystem:
    """A wrapper around the Hadoop ``FileSystem`` for ``root``. It never deletes anything."""

    def __init__(self, spark: SparkSession, root: str):
        self._jvm = spark._jvm
        self._path = getattr(self._jvm, "org.apache.hadoop.fs.Path")
        self._system = self._path(root).getFileSystem(spark._jsc.hadoopConfiguration())
        self.root = self._system.makeQualified(self._path(root)).toString()

    def exists(self, path: str) -> bool:
        return self._system.exists(self._path(path))

    def is_file(self, path: str) -> bool:
        return self._system.isFile(self._path(path))

    def glob(self, pattern: str) -> list[str]:
        """Return the paths matching ``pattern``, fetched from the JVM in a single batch."""
        statuses = self._system.globStatus(self._path(pattern))
        if not statuses:
            return []
        paths = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(statuses)
        return (
            getattr(self._jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString("\0")
            .split("\0")
        )

    def holds_data(self, path: str) -> bool:
        """Return whether ``path`` is a file, or a directory with any entry that Spark does not treat as hidden."""
        return self.exists(path) and (
            self.is_file(path) or bool(self.glob(f"{path}/[^_.]*"))
        )

    def read_text(self, path: str) -> str:
        stream = self._system.open(self._path(path))
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, path: str, text: str) -> None:
        stream = self._system.create(self._path(path))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def move(self, source: str, target: str) -> None:
        """Rename a directory, failing if ``target`` already exists."""
        if self.exists(target):
            raise FileExistsError(f"{target} was created by another writer")
        self._system.mkdirs(self._path(target).getParent())
        if not self._system.rename(self._path(source), self._path(target)):
            raise OSError(f"{source} could not be renamed to {target}")
