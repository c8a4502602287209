"""Shared parameters and input helpers for the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.cleaning import clean_bookings
from seatledger.operators.decomposition import Fragment, decompose
from seatledger.schemas import NORMALIZED_NAMES, WIDE, WIDE_RELATION
from seatledger.sources.airports import unpack_airport_list
from seatledger.sources.archives import unpack_files
from seatledger.sources.dataset import read_table
from seatledger.sources.namespace import Namespace
from seatledger.sources.scratch import new_scratch_path, generate_unique_name
from seatledger.sources.tables import StoredTable

# Route and date range used by the standard reports.
SOURCE = "EWR"
DEST = "LAX"
START = "2100-01-01 00:00:00"
END = "2100-01-07 00:00:00"


def bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read and clean the booking requests."""
    return clean_bookings(read_table(spark, data_dir, "booking_requests"))


def read_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the sixteen columns of the wide table, excluding line numbers."""
    return read_table(spark, data_dir, "wide_seats").select(WIDE.columns)


def build_normalized_tables(spark: SparkSession, data_dir: str) -> dict[str, Fragment]:
    """Decompose the wide table using its declared functional dependencies."""
    wide_df = read_table(spark, data_dir, "wide_seats")
    return decompose(wide_df, WIDE_RELATION, ["line_no"], NORMALIZED_NAMES)


def unpack_workbooks(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived workbooks to a scratch directory and return its path."""
    archive = read_table(spark, data_dir, "pnr_workbooks")
    return unpack_files(archive, new_scratch_path(spark, "workbooks"))


def unpack_export(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived CSV export to a scratch directory and return its path."""
    archive = read_table(spark, data_dir, "export_files")
    return unpack_files(archive, new_scratch_path(spark, "export"))


def airport_folder(spark: SparkSession, data_dir: str) -> str:
    """Unpack the archived airport list to a text file and return its directory."""
    lines = read_table(spark, data_dir, "airport_lines")
    return unpack_airport_list(lines, new_scratch_path(spark, "airports"))


def create_scratch_table(spark: SparkSession, label: str) -> StoredTable:
    return StoredTable(spark, new_scratch_path(spark, label))


def create_scratch_namespace(spark: SparkSession, label: str) -> Namespace:
    return Namespace(spark, generate_unique_name(label), new_scratch_path(spark, label))
