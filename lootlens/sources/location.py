"""Path utilities for any file system accessible to the Spark session."""

import json
import uuid
from functools import cached_property
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import SparkSession

_PATH_LIST_SEPARATOR = "\0"


class Location:
    """A file or directory accessed through the Hadoop FileSystem API with the session's config and credentials."""

    def __init__(self, spark: SparkSession, uri: str, within: "Location | None" = None):
        self.spark = spark
        self.uri = str(uri).rstrip("/")
        self._within = within

    def __truediv__(self, name: str) -> "Location":
        return Location(self.spark, f"{self.uri}/{name}", within=self)

    def __str__(self) -> str:
        return self.uri

    def absolute(self) -> str:
        """Return the fully qualified URI, including the scheme."""
        return self._fs.makeQualified(self._path).toString()

    def mounted_path(self) -> str | None:
        """Return the OS path for a ``file:`` URI, or ``None`` for any other scheme."""
        uri = self._fs.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    def exists(self) -> bool:
        return self._fs.exists(self._path)

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, excluding those Spark treats as hidden."""
        if not self.exists():
            return []
        # Logs have one directory per day, so fetch the listing as one string to avoid several Py4J calls per entry.
        jvm = self.spark._jvm
        paths = getattr(jvm, "org.apache.hadoop.fs.FileUtil").stat2Paths(
            self._fs.listStatus(self._path)
        )
        listing = (
            getattr(jvm, "scala.Predef")
            .genericWrapArray(paths)
            .mkString(_PATH_LIST_SEPARATOR)
        )
        names = (
            path.rpartition("/")[2] for path in listing.split(_PATH_LIST_SEPARATOR)
        )
        return sorted(
            name for name in names if name and not name.startswith((".", "_"))
        )

    def folder_names(self) -> list[str]:
        """Return the sorted subdirectory names, including hidden ones."""
        entries = self._fs.listStatus(self._path) if self.exists() else []
        return sorted(
            status.getPath().getName() for status in entries if status.isDirectory()
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self._fs.getContentSummary(self._path).getLength()

    def modified(self) -> int:
        """Return the last modification time in milliseconds since the epoch."""
        return self._fs.getFileStatus(self._path).getModificationTime()

    def make_folder(self) -> None:
        """Create this directory if it does not exist. Raise ``OSError`` on failure."""
        try:
            succeeded = self._fs.mkdirs(self._path)
        except (Py4JJavaError, PySparkException) as error:
            raise OSError(f"Cannot reach {self}") from error
        if not succeeded:
            raise OSError(f"Cannot reach {self}")

    def move_to(self, target: "Location") -> None:
        if not self._fs.rename(self._path, target._path):
            raise OSError(f"Cannot move {self} to {target}")

    def read_json(self) -> Any:
        stream = self._fs.open(self._path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Write JSON to a temporary file, then rename it into place so readers never see a partial file."""
        temp_file = Location(
            self.spark,
            f"{self.uri.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}",
            self._within,
        )
        stream = self._fs.create(temp_file._path, False)
        try:
            stream.write(json.dumps(value, indent=1).encode())
        finally:
            stream.close()
        temp_file.move_to(self)

    @cached_property
    def _path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.uri)

    @cached_property
    def _fs(self):
        if self._within is not None:
            return self._within._fs
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())


class StagingFolder(Location):
    """A new, uniquely named staging directory. This is the only kind of location that supports deletion."""

    def __init__(self, parent: Location):
        self.name = f"_staging-{uuid.uuid4().hex}"
        super().__init__(parent.spark, f"{parent}/{self.name}", within=parent)
        self.make_folder()

    def remove(self) -> None:
        self._fs.delete(self._path, True)
