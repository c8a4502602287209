"""Reports, searches and joined views over the stored database."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from seatledger.operators import availability, network, reports, seat_views
from seatledger.operators.frames import union_with_label
from seatledger.operators.ordering import preview, top_k
from seatledger.plans import report_suite
from seatledger.queries.inputs import DEST, END, SOURCE, START
from seatledger.schemas import FLIGHT_KEY, PASSENGER
from seatledger.sources.dataset import read_with_stored_schema, read_table, read_tables
from seatledger.sources.scratch import new_scratch_path


def _read_flights_and_reservations(
    spark: SparkSession, data_dir: str
) -> list[DataFrame]:
    return read_tables(spark, data_dir, "flights", "reservations")


def route_date_filter(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter stored bookings by route and date range."""
    passenger = read_table(spark, data_dir, "passenger")
    return reports.filter_bookings(passenger, SOURCE, DEST, START, END)


def flight_schedule(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the flights on a route within a date range."""
    passenger = read_table(spark, data_dir, "passenger")
    return reports.flight_schedule(passenger, SOURCE, DEST, START, END)


def top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three routes by booking request count for one week."""
    return reports.top_routes(read_table(spark, data_dir, "passenger"), START, END)


def weekly_top_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top three routes per week with their share of that week's requests."""
    return reports.weekly_top_routes(
        read_table(spark, data_dir, "passenger"), week_anchor=START
    )


def seat_availability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count available seats on each of the earliest 100 flights on a route."""
    return availability.seat_availability(
        *_read_flights_and_reservations(spark, data_dir), SOURCE, DEST
    )


def next_available_flight(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next flight on a route with an available seat."""
    return availability.next_available_flight(
        *_read_flights_and_reservations(spark, data_dir), SOURCE, DEST
    )


def next_available_by_cabin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the next flight with an available seat for each route and cabin."""
    return availability.next_available_by_cabin(
        *_read_flights_and_reservations(spark, data_dir), START
    )


def flight_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the occupancy rate of each flight."""
    return reports.flight_occupancy(read_table(spark, data_dir, "reservations"))


def route_avg_occupancy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the average occupancy across all flights on each route."""
    return reports.route_occupancy(*_read_flights_and_reservations(spark, data_dir))


def no_show_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the count and share of sold seats with no check-in, per route and cabin."""
    tables = read_tables(spark, data_dir, "flights", "reservations", "check_in")
    return reports.no_show_rates(*tables)


def seat_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every seat on each flight with the number of times it was sold."""
    return availability.seat_inventory(*_read_flights_and_reservations(spark, data_dir))


def rebooking_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each booking with missing seats, find the next flight on its route with enough capacity."""
    tables = read_tables(spark, data_dir, "passenger", "flights", "reservations")
    return availability.find_rebooking_options(*tables)


def route_reachability(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each airport reachable from the origin with the minimum number of legs."""
    return network.route_reachability(read_table(spark, data_dir, "flights"), SOURCE)


def earliest_connection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the earliest connection from the origin to each airport, excluding sold-out flights."""
    return network.earliest_connection(
        *_read_flights_and_reservations(spark, data_dir), SOURCE, START
    )


def booking_seat_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bookings to their seats, including both the requested and assigned class."""
    return seat_views.join_booking_seats(
        *read_tables(spark, data_dir, "passenger", "reservations")
    )


def wide_seat_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join bookings, reservations and check-ins into the sixteen-column wide table."""
    tables = read_tables(spark, data_dir, "passenger", "reservations", "check_in")
    return seat_views.wide_seats(*tables)


def flight_reservation_join(spark: SparkSession, data_dir: str) -> DataFrame:
    """Left join flights to reservations, keeping flights with no seats sold."""
    return seat_views.join_flight_seats(
        *_read_flights_and_reservations(spark, data_dir)
    )


def table_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first five bookings in primary key order."""
    return preview(read_table(spark, data_dir, "passenger"), order=PASSENGER.key)


def top_k_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the first and last five reservations by key, in numeric and lexicographic order."""
    seats = read_table(spark, data_dir, "reservations").select("res_id", "seat_num")
    numeric_key = col("res_id")
    string_key = col("res_id").cast("string")
    sort_orders = {
        "number_asc": numeric_key.asc(),
        "number_desc": numeric_key.desc(),
        "text_asc": string_key.asc(),
        "text_desc": string_key.desc(),
    }
    return union_with_label(
        {name: top_k(seats, [order], 5) for name, order in sort_orders.items()},
        "ordering",
    )


def run_report_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the four standard reports, read them back and union them."""
    tables = {
        name: read_with_stored_schema(spark, data_dir, name)
        for name in report_suite.INPUT_TABLES
    }
    output_path = new_scratch_path(spark, "reports")
    published = report_suite.run_report_suite(
        tables, output_path, SOURCE, DEST, START, END
    )
    del published[report_suite.PREVIEW_NAME]
    return union_with_label(
        {name: table.read() for name, table in published.items()}, "report"
    ).selectExpr(
        "report",
        "flight_id",
        *FLIGHT_KEY,
        "coalesce(total_requests, seats_available, percent_full) AS measure",
    )
