"""First come, first served seat allocation, with overflow between cabins.

A booking gets the lowest free seats of its requested cabin, then of the first cabin with room.
This needs no loop over each flight's queue, because cabin occupancy after a set of bookings does
not depend on their order. Each cabin serves its own demand up to its capacity, and excess demand
fills the remaining seats in layout order. One running sum per cabin therefore gives the occupancy
before and after each booking, and the booking gets the seats in that range.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    expr,
    get,
    least,
    lit,
    posexplode_outer,
    when,
)

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.functions.literals import constant_array
from seatledger.functions.text import prefixed_label
from seatledger.operators.ordering import (
    RANGE_PARTITION_ID,
    materialize_range_partitions,
    top_n_per_group,
    with_preceding_aggregates,
    running_sum,
)
from seatledger.schemas import FLIGHT_KEY

BY_BOOKING_TIME = ("booking_time", "row_ord")


def requested_seat_count() -> Column:
    """Return the number of seats requested, treating a negative party size as zero."""
    return expr("greatest(npass, 0)")


def wanted_class(layout: Layout) -> Column:
    """Return the cabin that exactly matches the booking's ``class``, or the default cabin."""
    return when(col("class").isin(layout.names), col("class")).otherwise(layout.default)


def _seat_numbers(layout: Layout) -> Column:
    """Return all seat numbers per cabin, i.e. the vacancies of an empty flight."""
    numbers = [list(range(1, cabin.seats + 1)) for cabin in layout.cabins]
    return constant_array(numbers, "array<int>")


def _occupancy_sql(demand_exprs: Sequence[str], size_exprs: Sequence[str]) -> list[str]:
    """Build SQL for each cabin's occupancy from SQL expressions for its demand and size."""
    overflow = " + ".join(
        f"greatest({d} - {s}, 0)" for d, s in zip(demand_exprs, size_exprs)
    )
    occupancy_exprs = []
    for demand, size in zip(demand_exprs, size_exprs):
        occupancy_exprs.append(
            f"int(least({size}, {demand} + greatest({overflow}, 0)))"
        )
        overflow += f" - greatest({size} - {demand}, 0)"
    return occupancy_exprs


def _cumulative_window(
    priority: Sequence[str], flight_key: Sequence[str] = FLIGHT_KEY
) -> WindowSpec:
    return (
        Window.partitionBy(*flight_key)
        .orderBy(*priority)
        .rowsBetween(Window.unboundedPreceding, 0)
    )


def _with_cumulative_demand(
    bookings: DataFrame,
    layout: Layout,
    priority: Sequence[str],
    flight_key: Sequence[str],
) -> DataFrame:
    """Return the bookings that may get a seat, with an inclusive running sum of demand per cabin.

    Each booking takes at least one seat, so only the first ``layout.capacity`` per flight matter.
    This bounds the window size regardless of how many requests a flight has.
    """
    cabin_index = (
        array_position(constant_array(layout.names, "string"), wanted_class(layout)) - 1
    )
    eligible = (
        bookings.filter("npass > 0")
        .withColumn("_wanted", cabin_index.cast("int"))
        .drop("class")
    )
    window = _cumulative_window(priority, flight_key)
    return top_n_per_group(
        eligible, flight_key, priority, layout.capacity, "turn"
    ).withColumns(
        {
            f"_demand_{c}": expr(f"sum(if(_wanted = {c}, npass, 0))").over(window)
            for c in range(len(layout.cabins))
        }
    )


def allocate_seat_blocks(
    bookings: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    priority: Sequence[str] = BY_BOOKING_TIME,
    vacancies: DataFrame | None = None,
    flight_key: Sequence[str] = FLIGHT_KEY,
) -> DataFrame:
    """Allocate seats and return one row per booking and assigned cabin.

    Booking columns are preserved, except that ``class`` becomes the assigned cabin. Added columns
    are ``turn`` (rank among the flight's seated bookings), ``wanted_class``, ``granted`` (total
    seats across all cabins), the cabin's ``prefix``, the seat ``numbers`` in this cabin, and
    ``first_unit`` (position of the block's first seat in allocation order).

    ``priority`` must order the bookings of a flight without ties. ``vacancies`` has one row for
    each flight that is not empty, with the free seat numbers of each cabin in ``vacant``.
    ``flight_key`` lists the columns that identify a flight.
    """
    cabins = range(len(layout.cabins))
    queue = _with_cumulative_demand(bookings, layout, priority, flight_key)
    if vacancies is None:
        vacant = _seat_numbers(layout)
    else:
        queue = queue.join(vacancies, list(flight_key), "left")
        vacant = coalesce("vacant", _seat_numbers(layout))

    size_cols = [f"_size_{c}" for c in cabins]
    before_sql = _occupancy_sql(
        [f"(_demand_{c} - if(_wanted = {c}, npass, 0))" for c in cabins], size_cols
    )
    after_sql = _occupancy_sql([f"_demand_{c}" for c in cabins], size_cols)
    allocations = queue.withColumns(
        {size_cols[c]: F.size(vacant[c]) for c in cabins}
    ).selectExpr(
        "*",
        *(f"{before_sql[c]} AS _before_{c}" for c in cabins),
        *(f"{after_sql[c]} - _before_{c} AS _share_{c}" for c in cabins),
    )

    def build_offset_sql(cabin: int) -> str:
        """Build SQL for the booking's seat count in the cabins it tries before this one."""
        terms = (f"if(_wanted = {c} OR {c} < {cabin}, _share_{c}, 0)" for c in cabins)
        return f"if(_wanted = {cabin}, 0, {' + '.join(terms)})"

    stack_args = ", ".join(
        f"{c}, _before_{c}, _share_{c}, {build_offset_sql(c)}" for c in cabins
    )
    blocks = allocations.selectExpr(
        "*",
        f"stack({len(cabins)}, {stack_args}) AS (_cabin, _before, _share, _earlier)",
    ).filter("_share > 0")
    cabin_names = constant_array(layout.names, "string")
    prefixes = constant_array([cabin.prefix for cabin in layout.cabins], "string")
    return blocks.select(
        *(column for column in bookings.columns if column != "class"),
        "turn",
        get(cabin_names, "_wanted").alias("wanted_class"),
        expr(" + ".join(f"_share_{c}" for c in cabins)).alias("granted"),
        get(cabin_names, "_cabin").alias("class"),
        get(prefixes, "_cabin").alias("prefix"),
        F.slice(get(vacant, "_cabin"), expr("_before + 1"), "_share").alias("numbers"),
        expr(" + ".join(f"_before_{c}" for c in cabins) + " + _earlier + 1").alias(
            "first_unit"
        ),
    )


def explode_seat_blocks(blocks: DataFrame) -> DataFrame:
    """Explode blocks into one row per seat, with its ``seat_num`` and ``unit``."""
    seats = blocks.select("*", posexplode_outer("numbers").alias("_offset", "_number"))
    return seats.select(
        *(
            column
            for column in blocks.columns
            if column not in ("prefix", "numbers", "first_unit")
        ),
        prefixed_label(col("prefix"), col("_number")).alias("seat_num"),
        expr("first_unit + _offset AS unit"),
    )


def allocate_seats(
    bookings: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    priority: Sequence[str] = BY_BOOKING_TIME,
    vacancies: DataFrame | None = None,
    flight_key: Sequence[str] = FLIGHT_KEY,
) -> DataFrame:
    """Return one row per allocated seat. See ``allocate_seat_blocks`` for the arguments."""
    return explode_seat_blocks(
        allocate_seat_blocks(bookings, layout, priority, vacancies, flight_key)
    )


def seats_granted(
    bookings: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    priority: Sequence[str] = BY_BOOKING_TIME,
) -> DataFrame:
    """Add each booking's ``queue_place`` on its flight and the number of seats ``granted``.

    Every booking needs a position, so each flight's queue is range-partitioned to run in parallel.
    """
    queued = with_preceding_aggregates(
        materialize_range_partitions(bookings, [*FLIGHT_KEY, *priority]),
        FLIGHT_KEY,
        RANGE_PARTITION_ID,
        priority,
        _ahead=running_sum(lit(1)),
        _asked=running_sum(requested_seat_count()),
    )
    remaining_seats = expr(f"greatest({layout.capacity} - _asked, 0)")
    return queued.select(
        *bookings.columns,
        expr("_ahead + 1 AS queue_place"),
        least(requested_seat_count(), remaining_seats).cast("int").alias("granted"),
    )


def find_first_unfulfilled_bookings(
    bookings: DataFrame,
    layout: Layout = STANDARD_LAYOUT,
    priority: Sequence[str] = BY_BOOKING_TIME,
) -> DataFrame:
    """Return the first booking on each overbooked flight that does not get all its seats.

    Later bookings on that flight get no seats.
    """
    return (
        top_n_per_group(
            bookings.filter("npass > 0"), FLIGHT_KEY, priority, layout.capacity + 1
        )
        .withColumn("_asked", F.sum("npass").over(_cumulative_window(priority)))
        .filter(f"_asked - npass <= {layout.capacity} AND {layout.capacity} < _asked")
        .select(bookings.columns)
    )
