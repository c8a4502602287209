"""A set of stored tables that can also be queried in SQL as ``<namespace>.<table>``."""

import posixpath

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull

from seatledger.functions.literals import string_literal
from seatledger.functions.temporal import (
    TimestampLike,
    to_calendar_date,
    timestamp_literal,
)
from seatledger.functions.text import quote_identifier
from seatledger.schemas import TableDefinition
from seatledger.sources.filesystem import Location
from seatledger.sources.tables import StoredTable

_DEFINITION_FILE = "_definition.json"
_DROPPED = "dropped"
_TRAVEL_DAY_COLUMN = "_travel_day"


class _DayClusteredTable(StoredTable):
    """A table whose files are clustered and sorted by day if it has a ``travel_date`` column.

    Spark cannot use TIMESTAMP_NTZ for data skipping, so the date is stored in an extra column
    hidden from readers. Adaptive query execution splits skewed days across several files.
    """

    def read_parts(self, *paths: str) -> DataFrame:
        return super().read_parts(*paths).drop(_TRAVEL_DAY_COLUMN)

    def _write(self, df: DataFrame, path: str) -> None:
        if ("travel_date", "timestamp_ntz") in df.dtypes:
            with_day_df = df.withColumn(
                _TRAVEL_DAY_COLUMN, to_calendar_date(col("travel_date"))
            )
            df = with_day_df.hint("rebalance", _TRAVEL_DAY_COLUMN).sortWithinPartitions(
                _TRAVEL_DAY_COLUMN
            )
        super()._write(df, path)


class Namespace:
    """Tables in subdirectories of ``location``, registered in the catalog if ``name`` is set.

    Each table version stores its definition alongside its data files, because the catalog does not
    track primary keys and may not outlive the session. Catalog entries are external tables, so
    replacing or dropping one never deletes files.
    """

    def __init__(self, spark: SparkSession, name: str | None, location: str):
        self.spark = spark
        self.name = name
        self.location = location

    def table(self, name: str) -> StoredTable:
        return _DayClusteredTable(self.spark, f"{self.location}/{name}")

    def refusals(self, name: str) -> StoredTable:
        """Return the quarantine table for rows rejected by a table's latest load."""
        return self.table(f"{name}/refused")

    def table_names(self) -> list[str]:
        """List the tables that have a committed version and have not been dropped."""
        names = map(
            posixpath.basename, Location(self.spark, self.location).matches("*")
        )
        tables = {name: self.table(name) for name in names}
        return [
            name
            for name, t in tables.items()
            if t.exists() and not t.part_tagged(_DROPPED)
        ]

    def definition(self, name: str) -> TableDefinition:
        definition_file = Location(
            self.spark, f"{self.table(name).folder()}/{_DEFINITION_FILE}"
        )
        return TableDefinition.from_json(definition_file.read_text())

    def read(self, name: str) -> DataFrame:
        schema = self.definition(name).schema
        return StoredTable(self.spark, self.table(name).path, schema).read()

    def read_days(
        self, name: str, start: TimestampLike, end: TimestampLike
    ) -> DataFrame:
        """Read rows with a travel day from ``start`` to ``end`` inclusive, using data skipping."""
        schema = self.definition(name).schema.add(_TRAVEL_DAY_COLUMN, "date")
        df = StoredTable(self.spark, self.table(name).path, schema).read()
        date_range = to_calendar_date(timestamp_literal(start)), to_calendar_date(
            timestamp_literal(end)
        )
        pushdown_filter = isnull(_TRAVEL_DAY_COLUMN) | col(_TRAVEL_DAY_COLUMN).between(
            *date_range
        )
        return df.filter(
            pushdown_filter & to_calendar_date(col("travel_date")).between(*date_range)
        ).drop(_TRAVEL_DAY_COLUMN)

    def read_all(self) -> dict[str, DataFrame]:
        return {name: self.read(name) for name in self.table_names()}

    def publish(self, name: str, staging_dir: str, definition: TableDefinition) -> None:
        """Commit a staged version as the table's current version and register it."""
        Location(self.spark, f"{staging_dir}/{_DEFINITION_FILE}").write_text(
            definition.to_json()
        )
        self.table(name).commit(staging_dir)
        self.register(name)

    def drop(self, name: str) -> None:
        """Drop a table from the namespace by committing an empty tombstone version."""
        self.table(name).replace(self.read(name).limit(0), _DROPPED)
        if self.name:
            self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(name)}")

    def register(self, name: str) -> None:
        """Register a table's current version in the catalog, with its declared types."""
        if not self.name:
            return
        version_dir = self.table(name).folder()
        database_dir = posixpath.dirname(posixpath.dirname(version_dir))
        types = self.definition(name).types
        columns_ddl = ", ".join(
            f"{quote_identifier(c)} {dtype.simpleString()}"
            for c, dtype in types.items()
        )
        self.spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quote_identifier(self.name)} LOCATION {string_literal(database_dir)}"
        )
        self.spark.sql(f"DROP TABLE IF EXISTS {self._catalog_name(name)}")
        self.spark.sql(
            f"CREATE TABLE {self._catalog_name(name)} ({columns_ddl}) USING parquet "
            f"OPTIONS (recursiveFileLookup true) LOCATION {string_literal(version_dir)}"
        )

    def _catalog_name(self, name: str) -> str:
        return f"{quote_identifier(self.name)}.{quote_identifier(name)}"
