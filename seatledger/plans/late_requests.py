"""Merge late-arriving bookings into a stored seat allocation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seatledger.cabins import STANDARD_LAYOUT, Layout
from seatledger.operators.allocation import (
    allocate_seat_blocks,
    explode_seat_blocks,
    wanted_class,
)
from seatledger.operators.capacity import diff_seat_allocations
from seatledger.schemas import FLIGHT_KEY
from seatledger.sources.scratch import materialize
from seatledger.sources.tables import MergeOnReadTable

FIRST_DELIVERY = 0

BOOKING_KEY = ("delivery", "file_name", "row_no")
_PRIORITY_COLUMNS = ("booking_time", *BOOKING_KEY)
_REQUEST_COLUMNS = (*FLIGHT_KEY, *_PRIORITY_COLUMNS, "npass")


class StoredAllocation:
    """Stored seat blocks for all flights, upserted by flight key.

    A late booking can only move others down the queue, so an unseated booking never gains a seat
    or affects other bookings. The stored blocks are therefore sufficient to reallocate a flight.
    """

    def __init__(
        self, spark: SparkSession, path: str, layout: Layout = STANDARD_LAYOUT
    ):
        self.blocks = MergeOnReadTable(spark, path, key=FLIGHT_KEY)
        self.layout = layout

    def seats(self) -> DataFrame:
        """Return one row per allocated seat, with its booking key."""
        return explode_seat_blocks(self.blocks.read()).select(
            *FLIGHT_KEY, "seat_num", "class", *BOOKING_KEY
        )

    def start(self, bookings: DataFrame) -> None:
        """Allocate the initial batch, using each booking's ``row_ord`` as its ``row_no``."""
        initial_batch = bookings.selectExpr(
            "*", f"{FIRST_DELIVERY} AS delivery", "'' AS file_name", "row_ord AS row_no"
        )
        self.blocks.replace(self._allocate(initial_batch))

    def merge(self, late_bookings: DataFrame, delivery: int = 1) -> DataFrame:
        """Merge workbook bookings in booking time order and return those whose allocation changed.

        The lower ``delivery`` wins ties. Bookings are keyed by ``delivery``, ``file_name`` and
        ``row_no``, so merging a delivery is idempotent.
        """
        late_requests = late_bookings.withColumn("delivery", lit(delivery))
        late_requests = materialize(
            late_requests.select(
                *_REQUEST_COLUMNS, wanted_class(self.layout).alias("class")
            )
        )
        affected_flights = late_requests.select(*FLIGHT_KEY).distinct()
        previous_blocks = self.blocks.read().join(
            affected_flights, list(FLIGHT_KEY), "left_semi"
        )
        seated_requests = previous_blocks.selectExpr(
            *_REQUEST_COLUMNS, "wanted_class AS class"
        )
        new_part = self.blocks.merge(
            self._allocate(seated_requests.union(late_requests).distinct())
        )
        return diff_seat_allocations(
            previous_blocks, self.blocks.read_parts(new_part), BOOKING_KEY
        )

    def _allocate(self, bookings: DataFrame) -> DataFrame:
        return allocate_seat_blocks(
            bookings.select(*_REQUEST_COLUMNS, "class"), self.layout, _PRIORITY_COLUMNS
        )
