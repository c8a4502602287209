"""Data profiling, key validation and integrity audit queries."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators import integrity, profiling
from seatledger.operators.foreign_keys import discover_foreign_keys
from seatledger.operators.frames import union_with_label
from seatledger.schemas import PASSENGER, WIDE_RELATION
from seatledger.sources.dataset import read_table, read_tables

STORED_TABLES = ("passenger", "flights", "reservations", "check_in")
DECLARED_KEYS = {
    "wide_seats": WIDE_RELATION.key,
    "passenger": PASSENGER.key,
    "lineitem": ("l_orderkey", "l_linenumber"),
    "embeddings": ("vec_id",),
}
SUPERKEY_CANDIDATES = {
    "wide_seats": [WIDE_RELATION.key, ("passenger_id",)],
    "reservations": [("res_id",), ("res_id", "seat_num"), ("flight_id", "seat_num")],
    "flights": [("source", "destination", "travel_date")],
}


def dataset_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the wide table's shape and each column's type, null count and distinct count."""
    return profiling.profile_dataset(read_table(spark, data_dir, "wide_seats"))


def key_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find primary key values in the wide table that contain nulls or are duplicated."""
    wide_df = read_table(spark, data_dir, "wide_seats")
    return profiling.find_key_violations(wide_df, WIDE_RELATION.key, "line_no")


def atomic_value_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each column of a flat table and a nested table for non-atomic values."""
    checks = {
        name: profiling.check_atomic_values(read_table(spark, data_dir, name))
        for name in ("wide_seats", "embeddings")
    }
    return union_with_label(checks, "relation")


def first_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check four tables for first normal form, reporting the first failure reason for each."""
    checks = {
        name: profiling.check_first_normal_form(read_table(spark, data_dir, name), key)
        for name, key in DECLARED_KEYS.items()
    }
    return union_with_label(checks, "relation")


def superkey_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each candidate column set uniquely identifies the rows of its table."""
    checks = {
        name: profiling.superkey_check(read_table(spark, data_dir, name), column_sets)
        for name, column_sets in SUPERKEY_CANDIDATES.items()
    }
    return union_with_label(checks, "relation")


def referential_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find orphaned rows and rows that are inconsistent with their flight."""
    return integrity.check_referential_integrity(
        *read_tables(spark, data_dir, *STORED_TABLES)
    )


def double_booked_seats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find seats with more than one stored reservation."""
    return integrity.find_double_booked_seats(
        read_table(spark, data_dir, "reservations")
    )


def reseat_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign an available seat to each reservation with an already sold or nonexistent seat."""
    return integrity.reseat_conflicts(
        *read_tables(spark, data_dir, "flights", "reservations")
    )


def duplicate_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find flights that are duplicated under a different ID."""
    return integrity.find_duplicate_flights(read_table(spark, data_dir, "flights"))


def allocation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored bookings whose seats differ from those assigned by the allocation rule."""
    return integrity.audit_allocation(
        *read_tables(spark, data_dir, "passenger", "reservations")
    )


def foreign_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer foreign keys between the stored tables and count their orphaned rows."""
    tables = {name: read_table(spark, data_dir, name) for name in STORED_TABLES}
    return discover_foreign_keys(
        tables, {name: df.columns[0] for name, df in tables.items()}
    )


def unknown_airport_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find codes in raw requests that are missing from the airport list, flagging near matches."""
    requests, airport_lines = read_tables(
        spark, data_dir, "booking_requests", "airport_lines"
    )
    return integrity.find_unknown_airport_codes(
        requests, airport_lines.selectExpr("line AS iata_code")
    )
