"""Streaming jobs for seat availability, hourly check-in counts and check-in matching."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.concurrency import run_together
from seatledger.functions.temporal import (
    SECONDS_PER_DAY,
    seconds_between,
    start_of_hour,
    subtract_seconds,
)
from seatledger.operators.availability import seats_sold
from seatledger.operators.frames import union_all
from seatledger.schemas import FLIGHTS, SOLD_SEAT_KEY
from seatledger.sources.tables import AppendOnlyTable, MergeOnReadTable
from seatledger.streaming.day_log import DayPartitionedLog
from seatledger.streaming.jobs import StreamJob, parse_batch_number


def track_seat_availability(
    reservations: DataFrame,
    flights: DataFrame,
    output: str,
    layout: Layout = STANDARD_LAYOUT,
) -> StreamJob:
    """Maintain a table of available seats for each flight in the static ``flights`` table."""

    def compute_availability(sales: DataFrame) -> DataFrame:
        return sales.selectExpr(
            *FLIGHTS.columns,
            "seats_sold",
            f"{layout.capacity} - seats_sold AS seats_available",
            "seats_available <= 0 AS sold_out",
        )

    table = MergeOnReadTable(flights.sparkSession, f"{output}/board", key=FLIGHTS.key)
    if not table.exists():
        table.replace(compute_availability(flights.selectExpr("*", "0L AS seats_sold")))

    def write_batch(totals: DataFrame, tag: str) -> None:
        table.merge(compute_availability(totals.join(flights, "flight_id")), tag)

    return StreamJob(
        seats_sold(reservations), output, table, write_batch, mode="update"
    )


def count_check_ins(check_ins: DataFrame, flights: DataFrame, output: str) -> StreamJob:
    """Maintain check-in counts per airport and clock hour, including arbitrarily late data.

    Each batch is pre-aggregated by flight before the airport lookup, so a hot flight does not
    skew the join. Its counts are then added to the stored totals.
    """
    key = ["airport", "hour_start"]

    def sum_counts(counts: DataFrame) -> DataFrame:
        return counts.groupBy(key).agg(
            F.sum("check_ins").alias("check_ins"),
            F.sum("after_departure").alias("after_departure"),
        )

    table = MergeOnReadTable(flights.sparkSession, f"{output}/counts", key, sum_counts)

    def write_batch(batch: DataFrame, tag: str) -> None:
        hour = start_of_hour(col("check_in_date")).alias("hour_start")
        flight_counts = batch.groupBy("flight_id", hour).agg(
            count("*").alias("check_ins"),
            expr("count_if(check_in_date > travel_date) AS after_departure"),
        )
        airports = flights.selectExpr("flight_id", "source AS airport")
        table.merge(sum_counts(flight_counts.join(airports, "flight_id", "left")), tag)

    events = check_ins.select("flight_id", "travel_date", "check_in_date")
    return StreamJob(
        events.filter("check_in_date IS NOT NULL"), output, table, write_batch
    )


def _join_seats_to_check_ins(seats: DataFrame, check_ins: DataFrame) -> DataFrame:
    """Join reservation events in ``seats`` to ``check_ins`` events in the day before travel."""
    seats = seats.filter("res_id IS NOT NULL").selectExpr(
        "res_id", *SOLD_SEAT_KEY, "at AS travel"
    )
    check_ins = check_ins.filter("res_id IS NULL").select(
        "check_in_id", *SOLD_SEAT_KEY, "at"
    )
    travel_ts = col("travel")
    check_in_ts = col("at")
    return (
        seats.join(check_ins, list(SOLD_SEAT_KEY))
        .filter(
            check_in_ts.between(
                subtract_seconds(travel_ts, lit(SECONDS_PER_DAY - 1)), travel_ts
            )
        )
        .withColumn("lead_seconds", seconds_between(check_in_ts, travel_ts))
        .select("res_id", "check_in_id", "flight_id", "seat_num", "lead_seconds")
    )


def _get_matching_partitions(partition: str) -> list[str]:
    """List the other join side's partitions. Check-in is on the travel day or the day before."""
    side, _, day = partition.partition("_")
    other_side, day_offset = ("scans", -1) if side == "seats" else ("seats", 1)
    return [f"{other_side}_{day}", f"{other_side}_{int(day) + day_offset}"]


def match_check_ins(
    reservations: DataFrame, check_ins: DataFrame, output: str
) -> StreamJob:
    """Append each match between a reserved seat and a check-in in the day before travel.

    Either side may arrive arbitrarily late, so no watermark could safely evict the state of a
    stream-stream join. Events are instead stored partitioned by join side and day, which also
    lets hot keys be split. Each batch reads only the other side's partitions that it can match.
    """
    seat_events = reservations.selectExpr(
        "res_id", *SOLD_SEAT_KEY, "travel_date AS at"
    ).dropna()
    check_in_events = check_ins.selectExpr(
        "check_in_id", *SOLD_SEAT_KEY, "check_in_date AS at"
    ).dropna()
    partition_sql = (
        "concat(if(res_id IS NULL, 'scans_', 'seats_'), unix_date(date(at))) AS shelf"
    )
    stream = union_all([seat_events, check_in_events]).selectExpr("*", partition_sql)
    event_log = DayPartitionedLog(
        stream.sparkSession, f"{output}/arrivals", stream.schema
    )
    matches = AppendOnlyTable(stream.sparkSession, f"{output}/matches")

    def write_batch(batch: DataFrame, tag: str) -> None:
        partitions = [row.shelf for row in batch.select("shelf").distinct().collect()]
        matching_partitions = {
            other for p in partitions for other in _get_matching_partitions(p)
        }
        history = event_log.read(matching_partitions, parse_batch_number(tag))
        pairs = _join_seats_to_check_ins(batch, batch.union(history)).union(
            _join_seats_to_check_ins(history, batch)
        )
        run_together(
            batch.sparkSession,
            lambda: event_log.add(batch, partitions, parse_batch_number(tag)),
            lambda: matches.append(pairs, tag),
        )

    return StreamJob(stream, output, matches, write_batch)
