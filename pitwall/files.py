"""Lightweight metadata operations on any Hadoop-compatible file system."""

from typing import NamedTuple

from pyspark.sql import SparkSession


class Entry(NamedTuple):
    """A file or folder in a directory listing."""

    name: str
    is_folder: bool
    size: int


class Folder:
    """A local, HDFS or object-store folder, which need not exist yet."""

    def __init__(self, spark: SparkSession, location: str):
        jvm = spark.sparkContext._jvm
        self._path_class = getattr(jvm, "org.apache.hadoop.fs.Path")
        path = self._path_class(str(location))
        self._fs = path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
        self._path = self._fs.makeQualified(path)
        self.location: str = self._path.toString()

    def __truediv__(self, name: str) -> str:
        return f"{self.location}/{name}"

    def depth(self) -> int:
        """Return the number of components in the folder's absolute path."""
        return self._path.depth()

    @property
    def name(self) -> str:
        return self._path.getName()

    def entries(self) -> list[Entry]:
        """List the folder's direct children, including hidden ones, sorted by name."""
        statuses = self._fs.listStatus(self._path)
        return sorted(
            Entry(status.getPath().getName(), status.isDirectory(), status.getLen())
            for status in statuses
        )

    def exists(self) -> bool:
        """Return whether the folder exists."""
        return self._fs.exists(self._path)

    def holds(self, name: str) -> bool:
        """Return whether this folder contains a file or folder called ``name``."""
        return self._fs.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read the contents of a small UTF-8 file."""
        stream = self._fs.open(self._child(name))
        try:
            return stream.readAllBytes().decode()
        finally:
            stream.close()

    def create_text(self, name: str, text: str, draft: str) -> None:
        """Write a small temp file ``draft``, then rename it so readers never see a partial write.

        Raises ``FileExistsError`` instead of overwriting an existing file.
        """
        stream = self._fs.create(self._child(draft), False)
        try:
            stream.write(text.encode())
        finally:
            stream.close()
        if self.holds(name) or not self._fs.rename(
            self._child(draft), self._child(name)
        ):
            raise FileExistsError(self / name)

    def _child(self, name: str):
        return self._path_class(self._path, name)
