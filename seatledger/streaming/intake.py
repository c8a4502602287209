"""Streaming jobs for workbook ingestion, route demand aggregation and seat allocation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.functions.temporal import to_calendar_date
from seatledger.operators.allocation import allocate_seats, requested_seat_count
from seatledger.operators.cleaning import accepted, clean_bookings, select_rejected
from seatledger.operators.frames import no_rows
from seatledger.schemas import FLIGHT_KEY, ROUTE_KEY
from seatledger.sources.spreadsheets import parse_micro_batch
from seatledger.sources.tables import AppendOnlyTable, MergeOnReadTable
from seatledger.sources.workbooks import validate_workbooks
from seatledger.streaming.jobs import StreamJob, combine_writers


def ingest_workbooks(files: DataFrame, output: str) -> StreamJob:
    """Append valid bookings from ``read_workbook_stream`` and quarantine invalid files and rows."""
    bookings = AppendOnlyTable(files.sparkSession, f"{output}/bookings")
    quarantine = AppendOnlyTable(files.sparkSession, f"{output}/quarantine")
    write_batch = combine_writers(
        lambda validated, tag: bookings.append(accepted(validated), tag),
        lambda validated, tag: quarantine.append(select_rejected(validated), tag),
    )

    def validate(batch: DataFrame) -> DataFrame:
        return validate_workbooks(parse_micro_batch(batch))

    if not bookings.exists():
        bookings.replace(
            accepted(validate(no_rows(files.sparkSession, files.schema))).limit(0)
        )
    return StreamJob(
        files, output, bookings, lambda batch, tag: write_batch(validate(batch), tag)
    )


def track_route_demand(requests: DataFrame, output: str) -> StreamJob:
    """Maintain counts of bookings and requested seats per route and travel day.

    No watermark is set, so late requests are never dropped.
    """
    totals = (
        clean_bookings(requests)
        .groupBy(*ROUTE_KEY, to_calendar_date(col("travel_date")).alias("travel_day"))
        .agg(
            count("*").alias("bookings"),
            F.sum(requested_seat_count()).alias("seats_requested"),
        )
    )
    table = MergeOnReadTable(
        requests.sparkSession, f"{output}/demand", key=[*ROUTE_KEY, "travel_day"]
    )
    return StreamJob(totals, output, table, table.merge, mode="update")


def allocate_on_arrival(
    requests: DataFrame, output: str, layout: Layout = STANDARD_LAYOUT
) -> StreamJob:
    """Allocate seats for each micro-batch in ``row_ord`` order. Allocations are never revoked.

    Seats sold per cabin are tracked in a stored table rather than in per-key streaming state,
    which would send all requests for a hot flight to one task.
    """
    sold_cols = [f"sold_{i}" for i in range(len(layout.cabins))]

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(*FLIGHT_KEY).agg(
            *(F.sum(column).alias(column) for column in sold_cols)
        )

    seats = AppendOnlyTable(requests.sparkSession, f"{output}/seats")
    cabin_counts = MergeOnReadTable(
        requests.sparkSession, f"{output}/cabins", FLIGHT_KEY, sum_counts
    )
    vacant_sql = ", ".join(
        f"slice(sequence(1, {cabin.seats}), int({column}) + 1, {cabin.seats})"
        for cabin, column in zip(layout.cabins, sold_cols)
    )
    count_exprs = [
        count_if(col("class") == name).alias(c)
        for name, c in zip(layout.names, sold_cols)
    ]

    def write_batch(bookings: DataFrame, tag: str) -> None:
        vacancies = None
        if cabin_counts.exists():
            vacancies = cabin_counts.read().selectExpr(
                *FLIGHT_KEY, f"array({vacant_sql}) AS vacant"
            )
        allocated = allocate_seats(bookings, layout, ["row_ord"], vacancies)
        # Count the committed seats so the tables stay consistent if the job fails between writes.
        part_path = seats.append(
            allocated.select(*FLIGHT_KEY, "seat_num", "class", "row_ord"), tag
        )
        cabin_counts.merge(
            seats.read_parts(part_path).groupBy(*FLIGHT_KEY).agg(*count_exprs), tag
        )

    bookings = clean_bookings(requests).select(*FLIGHT_KEY, "class", "npass", "row_ord")
    return StreamJob(bookings, output, seats, write_batch)
