"""Readers for a dataset directory, which stores each table as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from seatledger import schemas
from seatledger.sources.namespace import Namespace

DECLARED_TABLES = {
    **schemas.OPERATIONAL_TABLES,
    "booking_requests": schemas.BOOKING_REQUESTS,
    "pnr_workbooks": schemas.ARCHIVED_FILES,
    "airport_lines": schemas.AIRPORT_LINES,
    "reservation_changes": schemas.RESERVATION_CHANGES,
    "wide_seats": schemas.WIDE_SEATS,
    "export_files": schemas.ARCHIVED_FILES,
}

# The four booking tables. Manual edits may have left strings that exceed the VARCHAR lengths.
STORED_DEFINITIONS = {
    name: schemas.OPERATIONAL_TABLES[name].without_lengths()
    for name in ("passenger", "flights", "reservations", "check_in")
}


def read_with_stored_schema(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its Parquet file schema, for validation against the declared schema."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, or with the stored schema if none is declared."""
    if name not in DECLARED_TABLES:
        return read_with_stored_schema(spark, data_dir, name)
    return spark.read.schema(DECLARED_TABLES[name].schema).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_stored_database(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read the four booking tables from a job's output directory or a dataset directory."""
    namespace = Namespace(spark, None, f"{data_dir}/tables")
    if namespace.table_names():
        return {name: namespace.read(name) for name in STORED_DEFINITIONS}
    return {name: read_table(spark, data_dir, name) for name in STORED_DEFINITIONS}
