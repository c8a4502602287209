"""End-to-end tests for batch jobs: outputs, reruns and failure recovery."""

from collections import defaultdict

import pytest
from pyspark.sql.functions import lit
from pyspark.sql.types import VarcharType
from seatledger.operators.seat_views import wide_seats
from seatledger.plans.report_suite import INPUT_TABLES, SchemaError, run_report_suite
from seatledger.queries import inputs
from seatledger.schemas import INT, OPERATIONAL_TABLES, TableDefinition
from seatledger.sources.dataset import read_table
from seatledger.sources.namespace import Namespace
from tests import brute_force


def expected_export(dataset):
    requests = brute_force.workbook_requests(dataset.rows("pnr_workbooks"))
    return brute_force.build_wide_export(brute_force.clean_requests(requests))


def expected_loads(dataset):
    by_flight = defaultdict(list)
    for row in expected_export(dataset):
        by_flight[row["flight_id"]].append(row)
    for rows in by_flight.values():
        party_sizes = {row["passenger_id"]: max(row["npass"], 0) for row in rows}
        yield rows[0] | {
            "bookings": len(party_sizes),
            "seats_requested": sum(party_sizes.values()),
            "seats_sold": sum(row["res_id"] is not None for row in rows),
        }


def deliveries(spark, dataset):
    folder = dataset.folder
    return inputs.unpack_workbooks(spark, folder), inputs.airport_folder(spark, folder)


CODES = TableDefinition({"id": INT, "code": VarcharType(3)}, key=("id",))


def make_codes_df(spark, *rows):
    return spark.createDataFrame(rows, CODES.schema)


def test_report_suite_rejects_schema_mismatch(spark, awkward, tmp_path):
    tables = {name: read_table(spark, awkward.folder, name) for name in INPUT_TABLES}
    tables["flights"] = (
        tables["flights"].drop("source").withColumn("travel_date", lit("soon"))
    )
    with pytest.raises(SchemaError, match="source is missing.*travel_date is string"):
        run_report_suite(
            tables, str(tmp_path), "EWR", "LAX", "2100-01-01", "2100-01-07"
        )
    assert not list(tmp_path.iterdir())
