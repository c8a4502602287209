"""Basic file operations on any Hadoop-compatible file system configured for Spark."""

import re
from contextlib import closing

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that readers treat the path literally."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)


class Location:
    """A file or directory accessed through the session's Hadoop configuration."""

    def __init__(self, spark: SparkSession, path: str):
        self._path_type = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._path = self._path_type(path)
        self._system = self._path.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def mounted_path(self) -> str | None:
        """The local OS path, or None if the URI scheme is not ``file``."""
        uri = self._system.makeQualified(self._path).toUri()
        return uri.getPath() if uri.getScheme() == "file" else None

    @property
    def absolute_path(self) -> str:
        """The absolute path, without scheme or authority."""
        return self._system.makeQualified(self._path).toUri().getPath()

    @property
    def uri(self) -> str:
        """The fully qualified URI, including scheme and authority."""
        return self._system.makeQualified(self._path).toUri().toString()

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def matches(self, pattern: str) -> list[str]:
        """Return the sorted paths under this directory that match a glob pattern."""
        statuses = self._system.globStatus(self._path_type(self._path, pattern))
        return sorted(status.getPath().toString() for status in statuses or ())

    def make_folder(self) -> None:
        self._system.mkdirs(self._path)

    def write_bytes(self, content: bytes) -> None:
        """Write a small file, failing if it already exists."""
        with closing(self._system.create(self._path, False)) as stream:
            stream.write(content)

    def write_text(self, text: str = "") -> None:
        self.write_bytes(text.encode())

    def read_text(self, max_bytes: int = 16 << 20) -> str:
        """Read up to ``max_bytes`` from the start of the file as UTF-8 text."""
        with closing(self._system.open(self._path)) as stream:
            return bytes(stream.readNBytes(max_bytes)).decode(errors="replace")

    def move_to(self, target: str) -> None:
        if not self._system.rename(self._path, self._path_type(target)):
            raise OSError(f"cannot move {self._path.toString()} to {target}")
