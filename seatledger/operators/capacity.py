"""Capacity analysis: cabin overflow, full cabins, unmet demand and backlogs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    col,
    count,
    count_if,
    expr,
    row_number,
    size,
    zeroifnull,
)

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.functions.temporal import to_calendar_date
from seatledger.functions.text import prefixed_label
from seatledger.operators.allocation import (
    BY_BOOKING_TIME,
    allocate_seat_blocks,
    requested_seat_count,
)
from seatledger.operators.frames import union_all
from seatledger.operators.operational import cabin_size
from seatledger.schemas import FLIGHT_KEY, ROUTE_KEY
from seatledger.sources.scratch import materialize


def class_overflow(
    blocks: DataFrame, booking_cols: Sequence[str] = ("row_ord",)
) -> DataFrame:
    """Summarize seats allocated outside the requested cabin, one row per booking and cabin."""
    prefix = col("prefix")
    return blocks.filter("class != wanted_class").select(
        *booking_cols,
        "wanted_class",
        col("class").alias("assigned_class"),
        size("numbers").alias("seats"),
        prefixed_label(prefix, array_min("numbers")).alias("first_seat"),
        prefixed_label(prefix, array_max("numbers")).alias("last_seat"),
        expr("granted > size(numbers) AS is_split"),
    )


def cabin_fill_points(
    blocks: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    booking_cols: Sequence[str] = ("row_ord", "booking_time"),
) -> DataFrame:
    """Return the booking that took the last seat of each full cabin, and when the cabin filled."""
    overflow_seats = expr("sum(if(class != wanted_class, size(numbers), 0))")
    last_blocks = blocks.withColumns(
        {
            "seats_sold_then": expr("first_unit + size(numbers) - 1"),
            "spilled_in": overflow_seats.over(
                Window.partitionBy(*FLIGHT_KEY, "class")
            ).cast("int"),
        }
    ).filter(array_max("numbers") == cabin_size(col("class"), layout))
    fill_order = row_number().over(
        Window.partitionBy(*FLIGHT_KEY).orderBy("seats_sold_then")
    )
    return last_blocks.select(
        *FLIGHT_KEY,
        "class",
        *booking_cols,
        "seats_sold_then",
        fill_order.alias("fill_order"),
        "spilled_in",
    )


def unmet_demand_by_route(
    bookings: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    priority: Sequence[str] = BY_BOOKING_TIME,
) -> DataFrame:
    """Aggregate, per route, the demand that was seated, moved to another cabin or turned away."""
    demand = bookings.groupBy(*FLIGHT_KEY).agg(
        count("*").alias("bookings"),
        expr("count_if(npass > 0) AS asking"),
        F.sum(requested_seat_count()).alias("requested"),
    )
    # Only the booking that takes a flight's last seat can be partially seated.
    allocations = (
        allocate_seat_blocks(bookings, layout, priority)
        .groupBy(*FLIGHT_KEY)
        .agg(
            expr("sum(size(numbers)) AS granted"),
            expr("sum(if(class != wanted_class, size(numbers), 0)) AS moved"),
            F.max("turn").alias("seated"),
            expr("bool_or(granted < npass) AS ends_in_part"),
        )
    )
    flights = demand.join(allocations, list(FLIGHT_KEY), "left").fillna(
        0, ["granted", "moved", "seated"]
    )
    return flights.groupBy(*ROUTE_KEY).agg(
        count("*").alias("flights"),
        count_if(col("granted") == layout.capacity).alias("sold_out_flights"),
        F.sum("bookings").alias("bookings"),
        F.sum("requested").alias("seats_requested"),
        F.sum("granted").alias("seats_granted"),
        F.sum("moved").alias("seats_moved"),
        count_if("ends_in_part").alias("partly_seated"),
        expr("sum(asking - seated) AS turned_away"),
    )


def waitlist_rollover(
    bookings: DataFrame, layout: Layout = STANDARD_LAYOUT
) -> DataFrame:
    """Roll unmet demand over to the next flight on the route and compute the backlog.

    The backlog is the route's running sum of demand minus capacity, less the running minimum of
    that sum. Both are computed within each day first and then across days, so a busy route's
    flights are not all shuffled to one task.
    """
    day_key = [*ROUTE_KEY, "day"]
    intraday_window = Window.partitionBy(*day_key).orderBy("travel_date")
    prior_days_window = (
        Window.partitionBy(*ROUTE_KEY)
        .orderBy("day")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    flights = materialize(
        bookings.groupBy(*FLIGHT_KEY)
        .agg(F.sum(requested_seat_count()).alias("demand"))
        .withColumns(
            {
                "day": to_calendar_date(col("travel_date")),
                "excess": col("demand") - layout.capacity,
            }
        )
        .withColumn("level", F.sum("excess").over(intraday_window) - col("excess"))
        .withColumn("low", F.min("level").over(intraday_window))
    )
    opening_backlogs = (
        flights.groupBy(day_key)
        .agg(F.sum("excess").alias("excess"), F.min("low").alias("low"))
        .withColumn("level", zeroifnull(F.sum("excess").over(prior_days_window)))
        .withColumn("lowest", expr("min(level + low)").over(prior_days_window))
        .select(*day_key, expr("greatest(level - lowest, 0) AS overnight"))
    )
    return flights.join(opening_backlogs, day_key).selectExpr(
        *FLIGHT_KEY,
        "demand",
        "level + greatest(overnight, -low) AS carried_in",
        f"least(carried_in + demand, {layout.capacity}) AS seated",
        "carried_in + demand - seated AS carried_out",
    )


def diff_seat_allocations(
    before: DataFrame, after: DataFrame, booking_cols: Sequence[str]
) -> DataFrame:
    """Return bookings whose seats differ between two sets of blocks, with the count of seats kept."""
    combined_blocks = union_all(
        blocks.select(*booking_cols, "class", col("numbers").alias(side))
        for side, blocks in {"old": before, "new": after}.items()
    )
    seats_by_cabin = (
        combined_blocks.repartition(*booking_cols)
        .groupBy(*booking_cols, "class")
        .agg(
            *(
                expr(f"coalesce(max({side}), array()) AS {side}")
                for side in ("old", "new")
            )
        )
    )
    return (
        seats_by_cabin.groupBy(*booking_cols)
        .agg(
            expr("int(sum(size(old))) AS seats_before"),
            expr("int(sum(size(new))) AS seats_after"),
            expr("int(sum(size(array_intersect(old, new)))) AS seats_kept"),
        )
        .filter("seats_kept < greatest(seats_before, seats_after)")
    )
