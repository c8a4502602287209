"""Declared schemas, keys and dependencies of the booking tables."""

import json
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql.types import (
    DataType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    VarcharType,
)

from seatledger.relations import Relation

BIGINT = LongType()
INT = IntegerType()
TEXT = StringType()
TIMESTAMP = TimestampNTZType()

TRAVELLER_COLUMNS = ("firstname", "lastname", "address")
ROUTE_KEY = ("source", "dest")
FLIGHT_KEY = (*ROUTE_KEY, "travel_date")
SOLD_SEAT_KEY = ("flight_id", "passenger_id", "seat_num")


@dataclass(frozen=True)
class TableDefinition:
    """A table's column types, including VARCHAR lengths, and its optional primary key."""

    types: Mapping[str, DataType]
    key: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        return list(self.types)

    @property
    def lengths(self) -> dict[str, int]:
        return {
            name: dtype.length
            for name, dtype in self.types.items()
            if isinstance(dtype, VarcharType)
        }

    @property
    def schema(self) -> StructType:
        """The DataFrame schema, with VARCHAR columns widened to STRING."""
        return StructType(
            [StructField(*field) for field in self.without_lengths().types.items()]
        )

    def to_json(self) -> str:
        fields = [StructField(*field).jsonValue() for field in self.types.items()]
        return json.dumps({"fields": fields, "key": self.key})

    @classmethod
    def from_json(cls, text: str) -> "TableDefinition":
        parsed = json.loads(text)
        types = {field.name: field.dataType for field in StructType.fromJson(parsed)}
        return cls(types, tuple(parsed["key"]))

    def without_lengths(self) -> "TableDefinition":
        return TableDefinition(
            {**self.types, **dict.fromkeys(self.lengths, TEXT)}, self.key
        )


# The seven operational tables, with VARCHAR lengths matching the booking database.
PASSENGER = TableDefinition(
    {
        "passenger_id": BIGINT,
        "firstname": VarcharType(50),
        "lastname": VarcharType(50),
        "address": VarcharType(50),
        "age": INT,
        "source": VarcharType(20),
        "dest": VarcharType(20),
        "travel_date": TIMESTAMP,
        "class": VarcharType(20),
        "booking_time": VarcharType(20),
        "npass": BIGINT,
        "flight_id": VarcharType(20),
    },
    key=("passenger_id",),
)
CLASS = TableDefinition({"class_type": VarcharType(50)}, key=("class_type",))
SEATS = TableDefinition(
    {"class_type": VarcharType(50), "max_seats": INT}, key=("class_type",)
)
AIRPORTS = TableDefinition({"iata_code": VarcharType(10)})
FLIGHTS = TableDefinition(
    {
        "flight_id": VarcharType(20),
        "source": VarcharType(20),
        "destination": VarcharType(20),
        "travel_date": TIMESTAMP,
    },
    key=("flight_id",),
)
RESERVATIONS = TableDefinition(
    {
        "res_id": BIGINT,
        "flight_id": VarcharType(20),
        "passenger_id": BIGINT,
        "class": VarcharType(20),
        "travel_date": TIMESTAMP,
        "seat_num": VarcharType(20),
    },
    key=("res_id",),
)
CHECK_IN = TableDefinition(
    {
        "check_in_id": BIGINT,
        "flight_id": VarcharType(20),
        "passenger_id": BIGINT,
        "travel_date": TIMESTAMP,
        "check_in_date": TIMESTAMP,
        "class": VarcharType(20),
        "seat_num": VarcharType(20),
    },
    key=("check_in_id",),
)
OPERATIONAL_TABLES = {
    "passenger": PASSENGER,
    "class": CLASS,
    "seats": SEATS,
    "airports": AIRPORTS,
    "flights": FLIGHTS,
    "reservations": RESERVATIONS,
    "check_in": CHECK_IN,
}

# The ten booking request columns, mapped to their workbook header names.
REQUEST_HEADER = {
    "firstname": "firstname",
    "lastname": "lastname",
    "address": "address",
    "age": "age",
    "source": "source",
    "dest": "dest",
    "travel_date": "travelDate",
    "class": "class",
    "booking_time": "bookingTime",
    "npass": "npass",
}
REQUEST_COLUMNS = tuple(REQUEST_HEADER)
BOOKING_REQUESTS = TableDefinition(
    {"row_ord": BIGINT, **dict.fromkeys(REQUEST_COLUMNS, TEXT)}, key=("row_ord",)
)

# The sixteen columns of the wide table, mapped to their CSV export header names.
EXPORT_HEADER = {
    "passenger_id": "PassengerID",
    **REQUEST_HEADER,
    "flight_id": "Flight_ID",
    "res_id": "res_ID",
    "seat_num": "seat_num",
    "check_in_id": "check_in_ID",
    "check_in_date": "checkInDate",
}
WIDE = TableDefinition(
    {
        **PASSENGER.without_lengths().types,
        "res_id": BIGINT,
        "seat_num": TEXT,
        "check_in_id": BIGINT,
        "check_in_date": TIMESTAMP,
    }
)

# The wide table's key and dependencies, and the normalized table name for each determinant.
WIDE_RELATION = Relation.declare(
    key=("passenger_id", "flight_id", "res_id", "check_in_id"),
    dependencies={
        "passenger_id": (
            "firstname",
            "lastname",
            "address",
            "age",
            "class",
            "booking_time",
            "npass",
        ),
        "flight_id": ("source", "dest", "travel_date"),
        "res_id": "seat_num",
        "check_in_id": "check_in_date",
    },
)
NORMALIZED_NAMES = {
    ("passenger_id",): "Passengers",
    ("flight_id",): "Flights",
    ("res_id",): "Reservations",
    ("check_in_id",): "check_ins",
}

WIDE_SEATS = TableDefinition({"line_no": BIGINT, **WIDE.types}, key=("line_no",))
RESERVATION_CHANGES = TableDefinition(
    {"change_id": BIGINT, "issued_at": TIMESTAMP, "verb": TEXT, **RESERVATIONS.types}
)
AIRPORT_LINES = TableDefinition({"line_no": BIGINT, "line": TEXT}, key=("line_no",))
ARCHIVED_FILES = TableDefinition(
    {"file_name": TEXT, "content": TEXT}, key=("file_name",)
)
