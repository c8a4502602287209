"""Streaming jobs, backfilled from the dataset in several batches with a restart for each batch."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.relations import group_by_determinant
from seatledger.schemas import PASSENGER, RESERVATIONS, WIDE_RELATION
from seatledger.sources.dataset import read_table
from seatledger.sources.scratch import new_scratch_path
from seatledger.streaming import boarding, intake, upserts
from seatledger.streaming.replay import TableReplay, WorkbookReplay, backfill


def _replay_as_stream(
    spark: SparkSession, data_dir: str, table_name: str
) -> TableReplay:
    """Replay a table as a stream, ordered by its first column."""
    df = read_table(spark, data_dir, table_name)
    return TableReplay(df, order=df[0])


def stream_workbook_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest and clean bookings from incoming workbooks, processing each file exactly once."""
    files = WorkbookReplay(read_table(spark, data_dir, "pnr_workbooks"))
    return backfill(
        intake.ingest_workbooks(files.stream, new_scratch_path(spark, "ingest")), files
    )


def stream_route_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain running totals of bookings and requested seats per route and travel day."""
    requests = _replay_as_stream(spark, data_dir, "booking_requests")
    job = intake.track_route_demand(requests.stream, new_scratch_path(spark, "demand"))
    return backfill(job, requests)


def stream_seat_allocation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allocate seats to requests in arrival order."""
    requests = _replay_as_stream(spark, data_dir, "booking_requests")
    job = intake.allocate_on_arrival(
        requests.stream, new_scratch_path(spark, "seating")
    )
    return backfill(job, requests)


def stream_seat_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track the number of available seats per flight as reservations arrive."""
    reservations = _replay_as_stream(spark, data_dir, "reservations")
    flights = read_table(spark, data_dir, "flights")
    job = boarding.track_seat_availability(
        reservations.stream, flights, new_scratch_path(spark, "board")
    )
    return backfill(job, reservations)


def stream_check_in_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count check-ins per airport and hour, including events that arrive days late."""
    check_ins = _replay_as_stream(spark, data_dir, "check_in")
    flights = read_table(spark, data_dir, "flights")
    job = boarding.count_check_ins(
        check_ins.stream, flights, new_scratch_path(spark, "check_ins")
    )
    return backfill(job, check_ins)


def stream_check_in_match(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join the reservation and check-in streams to find seats confirmed for boarding."""
    reservations = _replay_as_stream(spark, data_dir, "reservations")
    check_ins = _replay_as_stream(spark, data_dir, "check_in")
    job = boarding.match_check_ins(
        reservations.stream, check_ins.stream, new_scratch_path(spark, "boarding")
    )
    return backfill(job, reservations, check_ins)


def stream_reservation_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply CDC inserts and deletes to reservations, handling late and duplicate events."""
    change_log = _replay_as_stream(spark, data_dir, "reservation_changes")
    snapshot = read_table(spark, data_dir, "reservations")
    output_path = new_scratch_path(spark, "changes")
    return backfill(
        upserts.apply_changes(
            snapshot, change_log.stream, RESERVATIONS.key, output_path
        ),
        change_log,
    )


def stream_normalized_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert wide-table rows into the normalized bookings table and flag conflicts."""
    wide_rows = _replay_as_stream(spark, data_dir, "wide_seats")
    output_path = new_scratch_path(spark, "passengers")
    dependents = group_by_determinant(WIDE_RELATION.dependencies)[PASSENGER.key]
    job = upserts.upsert_first_lines(
        wide_rows.stream, PASSENGER.key, dependents, "line_no", output_path
    )
    return backfill(job, wide_rows).drop("line_no")
