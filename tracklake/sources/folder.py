"""Folder operations on any file system accessible to the Spark session."""

import re
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from uuid import uuid4

from py4j.java_gateway import JavaObject
from pyspark.sql import SparkSession

from tracklake.logs import logger


class Folder:
    """A Hadoop FileSystem wrapper with the metadata operations for publishing. Names are relative to `location`."""

    def __init__(self, spark: SparkSession, location: str):
        self.location = str(location).rstrip("/")
        self._path_class = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._files = self._path_class(self.location).getFileSystem(
            spark._jsc.hadoopConfiguration()
        )

    @property
    def uri(self) -> str:
        """The fully qualified URI, as it appears in Spark's file listings."""
        return self._files.makeQualified(self._path_class(self.location)).toString()

    def path(self, name: str) -> str:
        return f"{self.location}/{name}"

    def pattern(self, glob: str) -> str:
        """Append `glob` to the location, escaping any glob characters in the location itself."""
        return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", self.location) + "/" + glob

    def exists(self, name: str) -> bool:
        return self._files.exists(self._resolve(name))

    def names(self, glob: str) -> list[str]:
        """Return the sorted basenames of the entries that match `glob`."""
        statuses = self._files.globStatus(self._path_class(self.pattern(glob))) or []
        return sorted(status.getPath().getName() for status in statuses)

    def size(self, name: str) -> int:
        """Return the total size in bytes of all files under a folder."""
        return self._files.getContentSummary(self._resolve(name)).getLength()

    def create(self, name: str = "") -> None:
        """Create a folder and its parents if they do not exist."""
        self._files.mkdirs(self._resolve(name))

    @contextmanager
    def temporary(self) -> Iterator[str]:
        """Yield the path of a randomly named temporary folder, and delete it on exit."""
        name = f"temporary-{uuid4().hex}"
        self.create(name)
        try:
            yield self.path(name)
        finally:
            self._files.delete(self._resolve(name), True)

    def publish(self, name: str, write: Callable[[str], None]) -> None:
        """Publish a folder atomically by calling `write` on a hidden temporary path, then renaming it to `name`."""
        temp_name = f"_incoming/{uuid4().hex}"
        target = self._resolve(name)
        write(self.path(temp_name))
        if self._files.exists(target):
            raise FileExistsError(
                f"{self.path(name)} was written by another job in the meantime"
            )
        self._files.mkdirs(target.getParent())
        if not self._files.rename(self._resolve(temp_name), target):
            raise OSError(
                f"could not rename {self.path(temp_name)} to {self.path(name)}"
            )
        logger.info("published %s", self.path(name))

    def _resolve(self, name: str) -> JavaObject:
        return self._path_class(self.path(name))
