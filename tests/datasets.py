"""Generate and read test datasets. All names, addresses and corrupt files here are synthetic."""

import csv
import io
import random
from datetime import datetime, timedelta
from pathlib import Path
from xml.sax.saxutils import escape

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema

from seatledger.schemas import EXPORT_HEADER, REQUEST_HEADER
from seatledger.sources.dataset import DECLARED_TABLES

OTHER_SCHEMAS = {
    "lineitem": pa.schema({"l_orderkey": pa.int64(), "l_linenumber": pa.int32()}),
    "embeddings": pa.schema(
        {"vec_id": pa.int64(), "embedding": pa.list_(pa.float32()), "label": pa.int32()}
    ),
}

# DST in New York: 2:30 on 14 March 2100 does not exist, and 1:30 on 7 November occurs twice.
DEPARTURES = [
    datetime(2099, 12, 24),
    datetime(2099, 12, 31, 23, 59, 59),
    datetime(2100, 1, 1),
    datetime(2100, 1, 2),
    datetime(2100, 1, 2, 8, 45),
    datetime(2100, 1, 7),
    datetime(2100, 1, 7, 6),
    datetime(2100, 1, 8),
    datetime(2100, 1, 26),
    datetime(2100, 3, 14, 2, 30),
    datetime(2100, 11, 7, 1, 30),
]
ROUTES = [("EWR", "LAX")] * 3 + [
    ("LAX", "SFO"),
    ("SFO", "ORD"),
    ("ORD", "EWR"),
    ("ORD", "MIA"),
]
CLASSES = ["economy", "economy", "business", "first"]
EDGE_CASE_TEXT = [
    *(
        None,
        "",
        " ",
        " padded ",
        "NA",
        "null",
        "007",
        "#1",
        "Zoë",
        "Zoe\u0308",
        "李雷",
        "\uff5e",
    ),
    *(
        "a,b",
        '"',
        'say "hi"',
        "back\\",
        '\\"',
        "two\nlines",
        "cr\rlf\r\n",
        "<&>",
        "tab\t",
    ),
    *("🛫" * 50, "x" * 51, "long " * 8_000),
]
EDGE_CASE_CODES = [None, "", " ", "ewr", "LAX ", "ſfo", "QQQ", "\uff5e", "🛫", "A" * 21]
EDGE_CASE_CLASSES = [None, "", "First", "premium", " first", "économie"]
EDGE_CASE_CELLS = {
    "age": [
        None,
        "",
        "-1",
        " 041 ",
        "+7",
        "3.5",
        "adult",
        "1234567890",
        "٤",
        "5\n",
        "\t5",
    ],
    "npass": [
        None,
        "0",
        "-0",
        "-3",
        " 2 ",
        "+1",
        "2.0",
        "two",
        "900000000",
        "301",
        "1 1",
        "4\n",
    ],
    "booking_time": [
        None,
        "9:5:3",
        "0:0:0",
        "24:00:00",
        "12:60:00",
        "1:2",
        " 1:2:3",
        "1:2:3\n",
    ],
    "travel_date": [
        *(None, "open", "2100-02-29", "2096-02-29", "2100-1-5", "2100-01-05T24:00:00"),
        *(
            "2100-01-05T08:45:00.001",
            "2100-01-05T08:45:60",
            "2100-01-05\n",
            "1582-10-10",
        ),
        "2100-01-05 ",
    ],
    "class": EDGE_CASE_CLASSES,
    "source": EDGE_CASE_CODES,
    "dest": EDGE_CASE_CODES,
}
EDGE_CASE_SEATS = [None, "", "e12", "F07", "F51", "E0", "E1 ", "X1"]
FLOAT_UNSAFE_INT = 2**53 + 1


class Dataset:
    """A directory of Parquet tables that can be read as Python rows or queried with DuckDB."""

    def __init__(self, folder):
        self.folder = str(folder)
        self._duckdb = duckdb.connect()
        for file in Path(folder).glob("*.parquet"):
            self._duckdb.read_parquet(str(file)).create_view(file.stem)

    def sql(self, query):
        result = self._duckdb.sql(query)
        columns = result.columns
        return [dict(zip(columns, row)) for row in result.fetchall()]

    def rows(self, table):
        return self.sql(f"SELECT * FROM {table}")


def write(folder, tables):
    for name, rows in tables.items():
        schema = OTHER_SCHEMAS.get(name) or to_arrow_schema(
            DECLARED_TABLES[name].schema
        )
        pq.write_table(pa.Table.from_pylist(rows, schema), f"{folder}/{name}.parquet")
    return Dataset(folder)


def make_workbook(*sheets, prefix=""):
    """Build workbook XML from sheets of rows. Each row is a list of values or a raw XML string."""

    def cell_xml(value):
        data = (
            "" if value is None else f"<Data>{escape(value, {chr(13): '&#13;'})}</Data>"
        )
        return f"<Cell>{data}</Cell>"

    def row_xml(row):
        return (
            row
            if isinstance(row, str)
            else f"<Row>{''.join(map(cell_xml, row))}</Row>\n"
        )

    ns = "urn:schemas-microsoft-com:office:spreadsheet"
    tables = (
        f"<Worksheet><Table>{''.join(map(row_xml, rows))}</Table></Worksheet>"
        for rows in sheets
    )
    body = f'<Workbook xmlns="{ns}" xmlns:ss="{ns}">{"".join(tables)}</Workbook>'
    for tag in ("Workbook", "Worksheet", "Table", "Row", "Cell", "Data"):
        body = body.replace(f"<{tag}", f"<{prefix}{tag}").replace(
            f"</{tag}", f"</{prefix}{tag}"
        )
    return f'<?xml version="1.0" encoding="UTF-8"?>\n{body}\n'


def format_csv_line(fields, line_ending="\n"):
    buffer = io.StringIO()
    csv.writer(buffer, lineterminator="\r\n").writerow(fields)
    return buffer.getvalue().removesuffix("\r\n") + line_ending


class _DataGenerator(random.Random):
    def rarely(self, default, edge_cases, probability=0.03):
        return self.choice(edge_cases) if self.random() < probability else default

    def ids(self, count):
        """Sample distinct IDs, including negatives and values beyond double precision."""
        return self.sample(
            [
                *range(-3, count),
                *range(FLOAT_UNSAFE_INT, FLOAT_UNSAFE_INT + count // 4),
            ],
            count,
        )

    def request(self):
        source, dest = self.choice(ROUTES)
        departure = self.choice(DEPARTURES + DEPARTURES[3:4] * 6)
        date_strings = [
            str(departure),
            f"{departure.isoformat()}.000",
            str(departure.date()),
        ]
        cells = {
            "firstname": self.choice(["Ada", "Bo", "Cy"]),
            "lastname": self.choice(["Nix", "Orr"]),
            "address": f"{self.randrange(9)} Elm St, Town",
            "age": str(self.randrange(5, 90)),
            "source": source,
            "dest": dest,
            "travel_date": self.choice(date_strings),
            "class": self.choice(CLASSES + [CLASSES[departure.day % 4]] * 3),
            "booking_time": f"{self.randrange(24):02}:{self.choice(['00', '30'])}:00",
            "npass": str(self.choice([1, 1, 2, 3, 5, 9, 40, 70])),
        }
        return {
            name: self.rarely(v, EDGE_CASE_CELLS.get(name, EDGE_CASE_TEXT))
            for name, v in cells.items()
        }

    def workbooks(self):
        def make_rows(column_order, count):
            return [
                [request[c] for c in column_order]
                for request in self.many(self.request, count)
            ]

        columns = list(REQUEST_HEADER)
        header = list(REQUEST_HEADER.values())
        shuffled_columns = self.sample(columns, len(columns))
        shuffled_header = [REQUEST_HEADER[column] for column in shuffled_columns]
        irregular_rows = [
            "<Row/>",
            "<Row> </Row>",
            '<Row><Cell ss:Index="10"><Data ss:Type="Number">007</Data></Cell></Row>',
            '<Row><Cell/><Cell ss:Index="4"><Data/></Cell><Cell ss:Index="2"/></Row>',
            '<Row><Cell ss:Index="x"><Data> </Data></Cell><Cell ss:Index="-5"/></Row>',
            '<Row><Cell ss:Index=""/><Cell ss:Index="4.5"/><Cell ss:Index="16"/></Row>',
            "<Row><Cell><Data>a<![CDATA[</Workbook> <b>]]><!-- note -->&#233;</Data></Cell></Row>",
            header[:9],
            [*header, "extra"],
        ]
        valid_xml = make_workbook([header, *make_rows(columns, 150)])
        files = {
            "plain.xml": valid_xml,
            "Prefixed.xml": make_workbook(
                [shuffled_header, *make_rows(shuffled_columns, 120), *irregular_rows],
                prefix="ss:",
            ),
            "two sheets+%41.xml": make_workbook(
                [header, *irregular_rows], [], [header, *make_rows(columns, 60)]
            ),
            "_hidden: [é].gz": make_workbook([header, *make_rows(columns, 30)])
            + "<!-- done -->",
            "header_only.xml": make_workbook([header]),
            "no_rows.xml": make_workbook([]),
            "no_sheets.xml": make_workbook(),
            "misspelt.xml": make_workbook(
                [["Firstname", *header[1:]], *make_rows(columns, 3)]
            ),
            "repeated.xml": make_workbook(
                [[header[1], *header[1:]], *make_rows(columns, 3)]
            ),
            "eleven.xml": make_workbook([[*header, None], *make_rows(columns, 3)]),
            "cut_in_a_row.xml": valid_xml[:5_000],
            "cut_after_rows.xml": valid_xml[: valid_xml.index("</Table>")],
            "runs_on.xml": valid_xml + "more",
            "twice.xml": valid_xml + "<Workbook/>",
            "bare_ampersand.xml": valid_xml.replace("Elm", "&", 1),
            "empty.xml": "",
            "other.xml": "<note/>",
        }
        return [
            {"file_name": name, "content": content} for name, content in files.items()
        ]

    def many(self, factory, count):
        return [factory() for _ in range(count)]

    def flights(self):
        return [
            {
                "flight_id": f"F{flight_no}",
                "source": self.rarely(source, EDGE_CASE_CODES, 0.05),
                "destination": self.rarely(dest, EDGE_CASE_CODES, 0.05),
                "travel_date": self.rarely(self.choice(DEPARTURES), [None], 0.05),
            }
            for flight_no, (source, dest) in enumerate(
                self.choices(ROUTES, k=70), start=1
            )
        ]

    def passengers(self, flights):
        booked_flights = self.choices(flights + flights[:4] * 30, k=300)
        return [
            {
                "passenger_id": passenger_id,
                "firstname": self.rarely(
                    f"Name{passenger_id % 37}", EDGE_CASE_TEXT, 0.1
                ),
                "lastname": self.rarely(
                    f"Family{passenger_id % 11}", EDGE_CASE_TEXT, 0.1
                ),
                "address": self.rarely(
                    f"{passenger_id % 90} Elm St", EDGE_CASE_TEXT, 0.2
                ),
                "age": self.rarely(self.randrange(90), [None, -1]),
                "source": flight["source"],
                "dest": flight["destination"],
                "travel_date": flight["travel_date"],
                "class": self.rarely(self.choice(CLASSES), EDGE_CASE_CLASSES),
                "booking_time": self.rarely(
                    f"{self.randrange(24):02}:15:00", [None, "soon"]
                ),
                "npass": self.rarely(
                    self.randrange(1, 20),
                    [None, -2, 0, 290, 305, FLOAT_UNSAFE_INT],
                    0.1,
                ),
                "flight_id": self.rarely(flight["flight_id"], [None, "f1", "F999", ""]),
            }
            for passenger_id, flight in zip(self.ids(300), booked_flights)
        ]

    def reservation(self, booking):
        cabin = self.choice(CLASSES)
        return {
            "flight_id": self.rarely(booking["flight_id"], [None, "F999"]),
            "passenger_id": self.rarely(booking["passenger_id"], [None, 777_777]),
            "class": self.rarely(cabin, EDGE_CASE_CLASSES),
            "travel_date": self.rarely(booking["travel_date"], [None, *DEPARTURES]),
            "seat_num": self.rarely(
                f"{cabin[0].upper()}{self.randrange(1, 51)}", EDGE_CASE_SEATS
            ),
        }

    def check_in(self, reservation):
        edge_case_seconds = [
            0,
            86_399,
            86_399.5,
            86_400,
            -0.5,
            -1.5,
            0.25,
            3_600,
            1_800,
            -300_000,
        ]
        lead_time = timedelta(
            seconds=self.rarely(self.randrange(86_400), edge_case_seconds, 0.3)
        )
        checked_in_at = (
            reservation["travel_date"] and reservation["travel_date"] - lead_time
        )
        seat_num = self.rarely(reservation["seat_num"], EDGE_CASE_SEATS)
        return {
            **reservation,
            "seat_num": seat_num,
            "check_in_date": self.rarely(checked_in_at, [None]),
        }

    def changes(self, reservations):
        keys = [row["res_id"] for row in reservations[:25]] + [
            *range(9_000, 9_025),
            None,
        ]
        edge_case_verbs = [
            None,
            "insert",
            "Delete",
            " INSERT",
            "ınsert",
            "inſert",
            "UPDATE",
        ]
        change_log = [
            {
                **self.choice(reservations),
                "change_id": change_id,
                "issued_at": self.choice(DEPARTURES),
                "verb": self.rarely(
                    self.choice(["INSERT", "DELETE"]), edge_case_verbs, 0.2
                ),
                "res_id": self.choice(keys + keys[:1] * 25),
            }
            for change_id in self.ids(240)
        ]
        return change_log + self.choices(change_log, k=40)

    def wide_lines(self, passengers):
        rows = []
        for booking in passengers:
            for _ in range(self.randrange(4)):
                check_in = self.check_in({**self.reservation(booking), **booking})
                res_id = self.rarely(len(rows), [None, 5, FLOAT_UNSAFE_INT])
                row = {
                    **check_in,
                    "res_id": res_id,
                    "check_in_id": self.rarely(res_id, [None, 6]),
                }
                rows.append(
                    {
                        **row,
                        "address": self.rarely(row["address"], EDGE_CASE_TEXT, 0.01),
                    }
                )
        return rows + self.choices(rows, k=15)

    def export_files(self, rows):
        edge_cases = {
            "passenger_id": [
                "12.0",
                "-0",
                "+1",
                "1.5",
                " 1",
                "9" * 19,
                "0" * 25 + "7",
                "1e3",
            ],
            "age": ["30.0", "2147483648", "NA"],
            "travel_date": ["2100-01-05", "2100-02-30", "2100-01-05T00:00:00"],
            "booking_time": ["0 days 10:15:00", "1 days 00:00:00", "0 days 0 days 1"],
        }

        def make_record(row, eol):
            fields = [
                self.rarely(row[c], edge_cases.get(c, [None])) for c in EXPORT_HEADER
            ]
            text = format_csv_line(
                self.rarely(fields, [fields[:9], [*fields, ""], ["  "], [""]]), eol
            )
            return text + self.rarely("", [eol, eol * 2])

        def make_csv(eols, count):
            body = (
                make_record(row, self.choice(eols))
                for row in self.choices(rows, k=count)
            )
            return format_csv_line(EXPORT_HEADER.values(), eols[0]) + "".join(body)

        files = {
            "unix.csv": make_csv(["\n"], 200),
            "Windows.csv": "\r\n" + make_csv(["\r\n"], 200),
            ".mixed é.csv": make_csv(["\r\n", "\n"], 100).rstrip("\r\n"),
            "header_only.csv": make_csv(["\n"], 0),
            "empty.csv": "",
        }
        return [
            {"file_name": name, "content": content} for name, content in files.items()
        ]

    def numbered(self, id_column, rows):
        return [
            {**row, id_column: row_id} for row_id, row in zip(self.ids(len(rows)), rows)
        ]


def generate_edge_case_tables(seed):
    """Generate small tables with many nulls, ties, hot keys, unusual strings and corrupt files."""
    generator = _DataGenerator(seed)
    flights = generator.flights()
    passengers = generator.passengers(flights)
    reservations = generator.numbered(
        "res_id",
        list(map(generator.reservation, generator.choices(passengers, k=2_000))),
    )
    check_ins = list(map(generator.check_in, generator.choices(reservations, k=2_500)))
    wide_rows = generator.wide_lines(passengers)
    codes = [
        "EWR",
        "LAX",
        "LAX",
        "sfo ",
        "ORD",
        "",
        " ",
        "\t ",
        "NA",
        'a,"b',
        "closed for repairs",
    ]
    return {
        "booking_requests": generator.numbered(
            "row_ord", generator.many(generator.request, 1_500)
        ),
        "pnr_workbooks": generator.workbooks(),
        "airport_lines": generator.numbered(
            "line_no", [{"line": code} for code in codes]
        ),
        "flights": flights,
        "passenger": passengers,
        "reservations": reservations,
        "check_in": generator.numbered("check_in_id", check_ins),
        "reservation_changes": generator.changes(reservations),
        "wide_seats": generator.numbered("line_no", wide_rows),
        "export_files": generator.export_files(wide_rows),
        "lineitem": [
            {"l_orderkey": 1, "l_linenumber": line_no} for line_no in (1, 1, 2)
        ],
        "embeddings": generator.numbered(
            "vec_id", [{"embedding": v} for v in ([1.0], [], None)]
        ),
    }
