"""Tests for workbook and CSV I/O against Python's standard library XML and CSV parsers."""

from collections import Counter
from datetime import datetime
from itertools import product
from pathlib import Path

import pytest

from seatledger.queries import files, inputs
from seatledger.schemas import EXPORT_HEADER, REQUEST_HEADER, WIDE
from seatledger.sources import exports, spreadsheets, workbooks
from seatledger.sources.spreadsheets import parse_workbooks, read_workbooks
from tests import brute_force
from tests.datasets import make_workbook
from tests.helpers import assert_rows, get_final_plan, collect_records


def extract_cells(parsed_df):
    return spreadsheets.explode_workbook_cells(
        parsed_df, spreadsheets.find_unreadable_workbooks(parsed_df)
    )


def test_xml_scan_preserves_cell_positions(spark, dataset):
    expected = [
        {
            "file_name": file["file_name"],
            "row_no": row_no,
            "cell_no": cell_no,
            "cell_value": value,
        }
        for file in dataset.rows("pnr_workbooks")
        for row_no, row in enumerate(
            brute_force.parse_sheet_rows(file["content"]) or []
        )
        for cell_no, value in enumerate(row, start=1)
    ]
    assert_rows(files.spreadsheet_xml_scan(spark, dataset.folder), expected)


def test_request_columns_are_mapped_by_workbook_header(spark, dataset):
    expected = brute_force.workbook_requests(dataset.rows("pnr_workbooks"))
    assert_rows(files.workbook_requests(spark, dataset.folder), expected)


def test_intake_report_accounts_for_every_file(spark, dataset):
    expected = []
    for file in dataset.rows("pnr_workbooks"):
        rows = brute_force.parse_sheet_rows(file["content"])
        status = brute_force.get_workbook_status(rows)
        widths = [len(row) for row in rows[1:]] if status == "ok" else []
        expected.append(
            {
                "file_name": file["file_name"],
                "status": status,
                "short_rows": sum(width < 10 for width in widths),
                "kept_rows": widths.count(10),
                "long_rows": sum(width > 10 for width in widths),
                "bookings": len(
                    brute_force.clean_requests(brute_force.workbook_requests([file]))
                ),
            }
        )
    assert_rows(files.workbook_intake_report(spark, dataset.folder), expected)
    parsed_df = read_workbooks(spark, inputs.unpack_workbooks(spark, dataset.folder))
    assert_rows(workbooks.build_intake_report(parsed_df), expected)


def test_workbooks_are_parsed_once_and_never_shuffled(spark, awkward):
    parsed_df = read_workbooks(spark, inputs.unpack_workbooks(spark, awkward.folder))
    plan = get_final_plan(
        workbooks.validate_workbooks(parsed_df).filter("reason IS NULL")
    )
    assert sum("MapInArrow" in operator for operator in plan.splitlines()) == 1
    assert "Exchange" not in plan


@pytest.mark.parametrize(
    ("old", "new", "status", "rows"),
    [
        ("", "", "ok", 15_000),
        ("ss:Table", "Table", "ok", 15_000),
        ("</ss:Table>", "", "malformed", 0),
    ],
    ids=["plain", "mixed prefixes", "damaged"],
)
def test_large_workbook_preserves_row_order(spark, tmp_path, old, new, status, rows):
    data_rows = [[str(row_no)] * 10 for row_no in range(1, 15_001)]
    content = make_workbook([list(REQUEST_HEADER.values()), *data_rows], prefix="ss:")
    (tmp_path / "large.xml").write_text(content.replace(old, new))
    df = workbooks.promote_header(read_workbooks(spark, str(tmp_path)))
    summary = df.selectExpr(
        "max(status)", "count_if(npass = string(row_no))", "count(*) - 1"
    )
    assert tuple(summary.first()) == (status, rows, rows)


def test_chunked_workbook_read_matches_whole_file_read(spark, dataset, settings):
    folder = inputs.unpack_workbooks(spark, dataset.folder)
    unchunked_df = read_workbooks(spark, folder)
    cells = collect_records(extract_cells(unchunked_df))
    validated = collect_records(workbooks.validate_workbooks(unchunked_df))
    settings({"spark.sql.files.maxPartitionBytes": "30000"})
    chunked_df = read_workbooks(spark, folder, chunk_above=0)
    assert_rows(extract_cells(chunked_df), cells)
    assert_rows(workbooks.validate_workbooks(chunked_df), validated)


def test_out_of_range_cell_index_only_counts_as_long_row(spark):
    # Synthetic malformed row.
    rows = [list(REQUEST_HEADER.values()), '<Row><Cell ss:Index="9000000000"/></Row>']
    archive = spark.createDataFrame(
        [("a.xml", make_workbook(rows))], ["file_name", "content"]
    )
    report = workbooks.build_intake_report(parse_workbooks(archive))
    assert tuple(report.first()) == ("a.xml", "ok", 0, 0, 1, 0)


def test_export_records_are_numbered_and_typed(spark, dataset):
    expected = brute_force.parse_export_rows(dataset.rows("export_files"))
    assert_rows(files.export_csv_scan(spark, dataset.folder), expected)


def test_records_with_wrong_field_count_are_flagged_malformed(spark, awkward):
    scanned_df = exports.scan_export(spark, inputs.unpack_export(spark, awkward.folder))
    expected = [
        {"file_name": name, "record_no": record_no}
        for name, record_no, fields in brute_force.parse_csv_records(
            awkward.rows("export_files")
        )
        if len(fields) != 16
    ]
    assert expected
    assert_rows(
        exports.filter_malformed_records(scanned_df).select("file_name", "record_no"),
        expected,
    )


def test_types_are_inferred_from_all_records(spark, dataset):
    records = brute_force.parse_csv_records(dataset.rows("export_files"))
    by_column = zip(*(fields for _, _, fields in records if len(fields) == 16))
    expected = [
        {
            "column_no": column_no,
            "column_name": name,
            "n_records": len(values),
            "empty_fields": values.count(""),
            "inferred_type": brute_force.inferred_type(values),
        }
        for column_no, (name, values) in enumerate(
            zip(WIDE.columns, by_column), start=1
        )
    ]
    assert_rows(files.csv_type_inference(spark, dataset.folder), expected)


def test_reads_export_with_header_and_inferred_schema(spark, sample):
    records = [
        r
        for r in brute_force.parse_csv_records(sample.rows("export_files"))
        if len(r[2]) == 16
    ]
    parsers = {
        "integer": int,
        "float": float,
        "timestamp": brute_force.export_timestamp,
    }
    dtypes = [
        brute_force.inferred_type(values) for values in zip(*(r[2] for r in records))
    ]
    expected = [
        {"file_name": name, "record_no": record_no}
        | {
            column: parsers.get(dtype, str)(value) if value else None
            for column, dtype, value in zip(EXPORT_HEADER.values(), dtypes, fields)
        }
        for name, record_no, fields in records
    ]
    assert_rows(files.csv_scan_inferred(spark, sample.folder), expected)


def test_infers_schema_of_arbitrary_csv(spark, tmp_path):
    text = "id,unit price,a.b,none,seen\r\n1,2,x,,2100-01-05\r\n2,2.5,7,,\r\n"
    (tmp_path / "orders.csv").write_bytes(text.encode())
    valid_df = exports.filter_valid_records(exports.scan_inferred(spark, str(tmp_path)))
    assert sorted(map(tuple, valid_df.drop(*exports.FILE_ORDER).collect())) == [
        (1, 2.0, "x", None, datetime(2100, 1, 5)),
        (2, 2.5, "7", None, None),
    ]
    assert valid_df.columns[2:] == ["id", "unit price", "a.b", "none", "seen"]


def test_export_writes_standard_csv_and_overwrites_on_rerun(spark, awkward, tmp_path):
    wide_df = inputs.read_wide_table(spark, awkward.folder)
    export = exports.WideExport(spark, str(tmp_path))
    export.replace(wide_df.limit(3))
    paths = Path(export.replace(wide_df.repartition(2))).glob("*.csv")

    parts = [{"file_name": p.name, "content": p.read_bytes().decode()} for p in paths]
    assert all(
        part["content"].startswith(",".join(EXPORT_HEADER.values())) for part in parts
    )
    written = Counter(
        (fields[0], fields[3]) for _, _, fields in brute_force.parse_csv_records(parts)
    )
    assert written == Counter(
        (str(r["passenger_id"]), r["address"] or "") for r in collect_records(wide_df)
    )
    assert (
        export.read().count()
        == exports.scan_export(spark, export.path).count()
        == wide_df.count()
    )


def test_export_round_trips_special_characters(spark, tmp_path):
    values = [
        "".join(chars)
        for size in (1, 2, 3, 4)
        for chars in product('a,"\\\n\r \0', repeat=size)
    ]
    rows = [
        dict.fromkeys(WIDE.columns) | {"firstname": value, "lastname": value}
        for value in values
    ]
    export = exports.WideExport(spark, str(tmp_path))
    export.replace(spark.createDataFrame(rows, WIDE.schema))
    assert_rows(export.read(), rows)
    assert_rows(exports.scan_export(spark, export.path).select(WIDE.columns), rows)


def test_uncommitted_export_is_not_read(spark, awkward, tmp_path):
    exports.WideExport(spark, str(tmp_path)).stage(
        inputs.read_wide_table(spark, awkward.folder)
    )
    with pytest.raises(FileNotFoundError):
        exports.scan_export(spark, str(tmp_path))
