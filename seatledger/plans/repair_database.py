"""Repair job: restore consistency to a manually edited database, accounting for every row."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, coalesce, col, expr, struct, when

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.concurrency import run_together
from seatledger.functions.literals import constant_array
from seatledger.operators import integrity
from seatledger.operators.joins import lookup_join
from seatledger.plans.bulk_load import load_tables
from seatledger.schemas import CHECK_IN, RESERVATIONS, SOLD_SEAT_KEY
from seatledger.sources.dataset import STORED_DEFINITIONS, read_stored_database
from seatledger.sources.namespace import Namespace
from seatledger.sources.scratch import materialize
from seatledger.sources.tables import StoredTable

_RETAINED_CONDITION = "outcome IN ('kept', 'reseated')"


class RepairError(RuntimeError):
    """Raised when the repaired tables are still inconsistent. Nothing is published."""


class RepairedDatabase:
    """The output tables of ``repair_database``, stored under one directory."""

    def __init__(self, spark: SparkSession, database_dir: str):
        self.tables = Namespace(spark, None, f"{database_dir}/tables")
        self.merged_flights = StoredTable(spark, f"{database_dir}/merged_flights")
        self.lost_reservations = StoredTable(
            spark, f"{database_dir}/quarantine/reservations"
        )
        self.lost_check_ins = StoredTable(spark, f"{database_dir}/quarantine/check_in")
        self.outcomes = StoredTable(spark, f"{database_dir}/outcomes")


def _remap_flight_ids(df: DataFrame, flight_id_mapping: DataFrame) -> DataFrame:
    joined = df.join(
        flight_id_mapping.select("flight_id", "kept_flight_id"), "flight_id", "left"
    )
    canonical_id = coalesce("kept_flight_id", "flight_id")
    return joined.withColumn("flight_id", canonical_id).select(df.columns)


def _get_seat_cabin(seat: Column, layout: Layout) -> Column:
    labels = {
        cabin.name: constant_array(cabin.labels, "string") for cabin in layout.cabins
    }
    return coalesce(
        *(when(array_contains(labels[name], seat), name) for name in labels)
    )


def _classify_reservations(
    tables: Mapping[str, DataFrame], layout: Layout
) -> DataFrame:
    """Add each reservation's ``outcome`` and, if retained, its corrected values in ``mended``."""
    flights = tables["flights"].selectExpr(
        "flight_id", "travel_date AS departs", "true AS flies"
    )
    bookings = tables["passenger"].selectExpr("passenger_id", "true AS booked")
    joined = tables["reservations"].join(flights, "flight_id", "left")
    joined = materialize(joined.join(bookings, "passenger_id", "left"))
    resolved = integrity.resolve_seat_claims(joined.filter("flies AND booked"), layout)
    orphans = joined.filter("flies IS NULL OR booked IS NULL")
    outcome_expr = """
        CASE WHEN flies IS NULL THEN 'no_flight' WHEN booked IS NULL THEN 'no_booking'
            WHEN keeps THEN 'kept' WHEN new_seat_num IS NOT NULL THEN 'reseated'
            ELSE 'no_seat' END"""
    seat = coalesce("new_seat_num", "seat_num")
    corrected_values = struct(
        _get_seat_cabin(seat, layout).alias("class"),
        col("departs").alias("travel_date"),
        seat.alias("seat_num"),
    )
    classified = resolved.unionByName(orphans, True).withColumn(
        "outcome", expr(outcome_expr)
    )
    corrected_if_retained = when(expr(_RETAINED_CONDITION), corrected_values).alias(
        "mended"
    )
    return classified.select(*RESERVATIONS.columns, "outcome", corrected_if_retained)


def _match_check_ins_to_reservations(
    check_in: DataFrame, classified: DataFrame
) -> DataFrame:
    """Add ``res_id`` and ``mended`` from the matching retained reservation with the lowest id."""
    retained_by_seat = classified.filter(_RETAINED_CONDITION).groupBy(*SOLD_SEAT_KEY)
    retained_by_seat = retained_by_seat.agg(
        F.min("res_id").alias("res_id"), expr("min_by(mended, res_id) mended")
    )
    return lookup_join(check_in, retained_by_seat, SOLD_SEAT_KEY)


def _apply_repairs(df: DataFrame) -> DataFrame:
    corrected_values = {
        name: col("mended")[name] for name in df.schema["mended"].dataType.names
    }
    return df.filter("mended IS NOT NULL").withColumns(corrected_values)


def _require_consistency(tables: Mapping[str, DataFrame]) -> None:
    violations = integrity.check_referential_integrity(**tables).filter(
        "rule != 'passenger_flight'"
    )
    double_booked = integrity.find_double_booked_seats(
        tables["reservations"]
    ).selectExpr("'sold_twice'")
    if violation_counts := dict(
        violations.select("rule").union(double_booked).groupBy("rule").count().collect()
    ):
        raise RepairError(f"the repaired tables still break rules: {violation_counts}")


def repair_database(
    spark: SparkSession,
    source_dir: str,
    output_dir: str,
    layout: Layout = STANDARD_LAYOUT,
) -> RepairedDatabase:
    """Write a copy of the database at ``source_dir`` with consistent reservations and check-ins.

    Flights are deduplicated, keeping the lowest id. Reservations with no flight or booking are
    quarantined. Those with a taken or invalid seat are reseated, or quarantined if the flight is
    full. Retained reservations take their flight's date and their seat's class, and check-ins are
    updated to match. The repair is idempotent. A rerun overwrites every output, ``outcomes`` last.
    """
    repaired = RepairedDatabase(spark, output_dir)
    stored_tables = read_stored_database(spark, source_dir)
    flight_id_mapping = materialize(
        integrity.find_duplicate_flights(stored_tables["flights"])
    )
    tables = {
        name: _remap_flight_ids(df, flight_id_mapping)
        for name, df in stored_tables.items()
    }
    tables["flights"] = stored_tables["flights"].join(
        flight_id_mapping, "flight_id", "left_anti"
    )
    classified = materialize(_classify_reservations(tables, layout))
    check_ins = materialize(
        _match_check_ins_to_reservations(tables["check_in"], classified)
    )
    tables["reservations"] = _apply_repairs(classified).select(RESERVATIONS.columns)
    tables["check_in"] = _apply_repairs(check_ins).select(CHECK_IN.columns)
    _require_consistency(tables)

    rejected_reservations = classified.filter("mended IS NULL").selectExpr(
        *RESERVATIONS.columns, "outcome AS reason"
    )
    unmatched_check_ins = check_ins.filter("mended IS NULL").selectExpr(
        *CHECK_IN.columns, "'no_reservation' reason"
    )
    run_together(
        spark,
        lambda: load_tables(repaired.tables, tables, STORED_DEFINITIONS),
        lambda: repaired.merged_flights.replace(flight_id_mapping),
        lambda: repaired.lost_reservations.replace(rejected_reservations),
        lambda: repaired.lost_check_ins.replace(unmatched_check_ins),
    )
    check_in_counts = check_ins.groupBy("res_id").count()
    outcomes = classified.select("res_id", "outcome").join(
        tables["reservations"], "res_id", "left"
    )
    repaired.outcomes.replace(
        outcomes.join(check_in_counts, "res_id", "left").selectExpr(
            *RESERVATIONS.columns, "outcome", "coalesce(count, 0) AS check_ins"
        )
    )
    return repaired
