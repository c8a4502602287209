"""Versioned Parquet tables with atomic writes.

Overwriting a folder in place deletes the old rows before the new ones exist. Instead, each write
goes to a new subfolder, which becomes visible only once it contains a commit marker::

    reservations/v00000001.<id>/                    superseded
    reservations/v00000002.<id>/                    the current version
    reservations/v00000002.<id>/add00000001.<id>/   rows appended to it

An interrupted job leaves an uncommitted folder that readers ignore. Nothing is deleted, so
in-flight queries on an old version can finish. Each table supports one writer at a time.
"""

import posixpath
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, rank
from pyspark.sql.types import StructType

from seatledger.operators.frames import union_all
from seatledger.operators.joins import lookup_join
from seatledger.sources.filesystem import Location

COMMIT_MARKER = "_COMMITTED"
PART_NO = "_part_no"

_NUMBERED_FOLDER_GLOB = "[0-9]" * 8 + ".*"
_FOLDER_NAME_PATTERN = re.compile(
    r"(?:v|add)(?P<number>\d+)\.\w+(?:\.(?P<tag>[\w-]+))?"
)


def _parse_folder_name(folder: str) -> re.Match:
    return _FOLDER_NAME_PATTERN.fullmatch(posixpath.basename(folder))


class StoredTable:
    """A Parquet table that is replaced or appended to atomically.

    A write may carry a ``tag``, such as a micro-batch ID, as an idempotency key. A write whose
    tag already exists in the current version is a no-op, which makes restarts safe.
    """

    def __init__(
        self, spark: SparkSession, path: str, schema: StructType | None = None
    ):
        self.spark = spark
        self.path = path
        self.schema = schema

    def parts(self) -> list[str]:
        """List the current version's folder, followed by its appended folders, oldest first."""
        versions = self._committed(self.path, "v")
        return [versions[-1], *self._committed(versions[-1], "add")] if versions else []

    def folder(self) -> str:
        """Return the current version's folder, for tools that read its files directly."""
        return self._existing_parts()[0]

    def superseded(self) -> list[str]:
        """List the folders of earlier versions, which a retention policy may expire."""
        return self._committed(self.path, "v")[:-1]

    def exists(self) -> bool:
        return bool(self.parts())

    def was_started(self) -> bool:
        """Return whether any version folder exists, committed or not."""
        return bool(
            Location(self.spark, self.path).matches(f"v{_NUMBERED_FOLDER_GLOB}")
        )

    def part_tagged(self, tag: str | None) -> str | None:
        """Return the part of the current version written with ``tag``, if any."""
        parts = self.parts() if tag else []
        return next(
            (part for part in parts if _parse_folder_name(part)["tag"] == tag), None
        )

    def read(self) -> DataFrame:
        """Read a snapshot of the table. Later writes do not change the returned DataFrame."""
        return self.read_parts(*self._existing_parts())

    def read_parts(self, *folders: str) -> DataFrame:
        reader = self.spark.read.schema(self.schema) if self.schema else self.spark.read
        return reader.parquet(*folders)

    def stage(self, df: DataFrame, tag: str | None = None) -> str:
        """Write the next version without committing it, so it can be validated first."""
        versions = self._committed(self.path, "v")
        next_version = (
            int(_parse_folder_name(versions[-1])["number"]) + 1 if versions else 1
        )
        return self._write_new(df, f"{self.path}/v{next_version:08d}", tag)

    def commit(self, folder: str) -> str:
        Location(self.spark, f"{folder}/{COMMIT_MARKER}").write_text()
        return folder

    def replace(self, df: DataFrame, tag: str | None = None) -> str:
        """Overwrite the table with ``df`` and return its folder. ``df`` may read this table."""
        return self.part_tagged(tag) or self.commit(self.stage(df, tag))

    def append(self, df: DataFrame, tag: str | None = None) -> str:
        """Append rows without rewriting existing data and return their folder."""
        parts = self.parts()
        if not parts:
            return self.replace(df, tag)
        path_prefix = f"{parts[0]}/add{len(parts):08d}"
        return self.part_tagged(tag) or self.commit(
            self._write_new(df, path_prefix, tag)
        )

    def _write(self, df: DataFrame, folder: str) -> None:
        df.write.parquet(folder)
        self.schema = df.schema

    def _write_new(self, df: DataFrame, path_prefix: str, tag: str | None) -> str:
        folder = f"{path_prefix}.{uuid.uuid4().hex[:8]}" + (f".{tag}" if tag else "")
        if not _parse_folder_name(folder):
            raise ValueError(f"a tag may hold letters, digits, _ and - only: {tag!r}")
        self._write(df, folder)
        return folder

    def _existing_parts(self) -> list[str]:
        parts = self.parts()
        if not parts:
            raise FileNotFoundError(f"no finished table at {self.path}")
        return parts

    def _committed(self, parent: str, prefix: str) -> list[str]:
        markers = Location(self.spark, parent).matches(
            f"{prefix}{_NUMBERED_FOLDER_GLOB}/{COMMIT_MARKER}"
        )
        return [posixpath.dirname(marker) for marker in markers]


class AppendOnlyTable(StoredTable):
    """An append-only streaming sink stored in at most ``max_parts`` parts.

    The limit bounds file listing for each batch and reader. Once it is reached, the table is
    compacted before the next append. This keeps the latest batch, the only one a stream can
    replay, in its own part.
    """

    def __init__(self, spark: SparkSession, path: str, max_parts: int = 512):
        super().__init__(spark, path)
        self.max_parts = max_parts

    def append(self, df: DataFrame, tag: str | None = None) -> str:
        if len(self.parts()) >= self.max_parts and not self.part_tagged(tag):
            self.replace(self.read())
        return super().append(df, tag)


class MergeOnReadTable(StoredTable):
    """A keyed merge-on-read table whose write cost is proportional to the size of the change.

    ``merge`` appends the changed rows as a delta. Reads combine the deltas with existing rows
    that share their keys, and the table is compacted after ``max_parts`` merges.

    ``combine`` receives all rows for the changed keys, with their write order in ``PART_NO``, and
    returns the merged rows. By default, rows from the latest merge replace earlier ones.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        combine: Callable[[DataFrame], DataFrame] | None = None,
        max_parts: int = 16,
    ):
        super().__init__(spark, path)
        self.key = list(key)
        self.combine = combine or self._latest
        self.max_parts = max_parts

    def read(self) -> DataFrame:
        return self._combined()

    def merge(self, changes: DataFrame, tag: str | None = None) -> str:
        """Merge ``changes``, which must already be combined per key, and return their folder."""
        folder = self.append(changes, tag)
        if len(self.parts()) > self.max_parts:
            self.commit(self.stage(self._combined(), tag))
        return folder

    def _combined(self) -> DataFrame:
        base, *deltas = map(self.read_parts, self._existing_parts())
        if not deltas:
            return base
        changed_keys = union_all(deltas).select(self.key).distinct()
        matched = lookup_join(
            base, changed_keys, self.key, "left_semi", nulls_match=True
        )
        unchanged = lookup_join(
            base, changed_keys, self.key, "left_anti", nulls_match=True
        )
        history = union_all(
            part.withColumn(PART_NO, lit(part_no))
            for part_no, part in enumerate([matched, *deltas])
        )
        return unchanged.unionByName(self.combine(history).select(base.columns))

    def _latest(self, history: DataFrame) -> DataFrame:
        window = Window.partitionBy(self.key).orderBy(desc(PART_NO))
        return history.withColumn("_age", rank().over(window)).filter("_age = 1")
