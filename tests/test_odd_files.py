"""Tests for file format edge cases. All files are synthetic, and some are deliberately malformed."""

from decimal import Decimal

import pytest

from seatledger.operators.discovery import discover_dependencies
from seatledger.schemas import REQUEST_HEADER
from seatledger.sources import exports, spreadsheets
from seatledger.sources.scratch import materialize
from seatledger.sources.workbooks import build_intake_report
from seatledger.streaming.intake import ingest_workbooks
from tests.datasets import make_workbook

REQUEST = [
    "Ada",
    "Lee",
    "1 Elm St",
    "30",
    "EWR",
    "LAX",
    "2100-01-05",
    "first",
    "9:5:3",
    "2",
]
BASE_WORKBOOK = make_workbook([list(REQUEST_HEADER.values()), *[REQUEST] * 40])
VALID_WORKBOOKS = {
    "plain": BASE_WORKBOOK,
    "mixed prefixes": BASE_WORKBOOK.replace("Worksheet>", "ss:Worksheet>"),
    "spaced end tag": BASE_WORKBOOK.replace("</Row>", "</Row >"),
    "comment": BASE_WORKBOOK.replace("</Row>", "</Row><!-- </Row><Row> -->"),
    "cdata": BASE_WORKBOOK.replace("1 Elm St", "<![CDATA[</Row>Row>]]>"),
    "grouped rows": BASE_WORKBOOK.replace("<Table>", "<Table><G>").replace(
        "</Table>", "</G></Table>"
    ),
    "rich text": BASE_WORKBOOK.replace("EWR", "<B>E<I>W</I></B>R").replace(
        "Lee", "&lt;B&gt;"
    ),
    "note": BASE_WORKBOOK.replace(
        "<Data>EWR", "<Comment><Data>note</Data></Comment><Data>EWR"
    ),
    "byte order mark": "\ufeff" + BASE_WORKBOOK,
}
MALFORMED_WORKBOOKS = {
    "no character": BASE_WORKBOOK.replace("Lee", "\ufffe"),
    "undeclared prefix": BASE_WORKBOOK.replace("Table>", "zz:Table>"),
    "cut between rows": BASE_WORKBOOK[: BASE_WORKBOOK.rindex("<Row>")],
    "runs on": BASE_WORKBOOK + "Row>",
    "unknown encoding": BASE_WORKBOOK.replace("UTF-8", "UTF-88"),
}


def write(folder, files):
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content.encode())
    return str(folder)


@pytest.mark.parametrize("chunk_above", [0, spreadsheets.CHUNK_ABOVE_BYTES])
def test_file_archive_and_stream_reads_match_regardless_of_chunking(
    spark, tmp_path, settings, monkeypatch, chunk_above
):
    settings({"spark.sql.files.maxPartitionBytes": "7000"})
    monkeypatch.setattr(spreadsheets, "CHUNK_ABOVE_BYTES", chunk_above)
    input_dir = write(tmp_path / "inbox", VALID_WORKBOOKS | MALFORMED_WORKBOOKS)
    parsed_df = materialize(spreadsheets.read_workbooks(spark, input_dir, chunk_above))
    archive = spark.createDataFrame(
        list((VALID_WORKBOOKS | MALFORMED_WORKBOOKS).items()), ["file_name", "content"]
    )
    expected = dict.fromkeys(VALID_WORKBOOKS, ("ok", 40)) | dict.fromkeys(
        MALFORMED_WORKBOOKS, ("malformed", 0)
    )
    for workbooks_df in (parsed_df, spreadsheets.parse_workbooks(archive)):
        report = build_intake_report(workbooks_df).collect()
        assert {row.file_name: (row.status, row.bookings) for row in report} == expected

    job = ingest_workbooks(
        spreadsheets.read_workbook_stream(spark, input_dir), str(tmp_path / "out")
    )
    job.catch_up()
    streamed = (
        job.table.read().groupBy("file_name", "source", "lastname").count().collect()
    )
    assert sorted(streamed) == sorted(
        (name, "EWR", "<B>" if name == "rich text" else "Lee", 40)
        for name in VALID_WORKBOOKS
    )


def test_reads_all_rows_from_workbook_over_32_mb(spark, tmp_path):
    rows = [
        list(REQUEST_HEADER.values()),
        *[[*REQUEST[:2], "x" * 4000, *REQUEST[3:]]] * 8000,
    ]
    content = (
        make_workbook(rows).replace("Worksheet>", "ss:Worksheet>") + "<!-- </Row> -->"
    )
    assert len(content) > 32 << 20
    report = build_intake_report(
        spreadsheets.read_workbooks(spark, write(tmp_path, {"a.xml": content}))
    )
    assert report.collect() == [("a.xml", "ok", 0, 8000, 0, 8000)]


def test_out_of_range_cell_index_rejects_only_affected_file(spark, tmp_path):
    indexes = {"wide": 70_000, "absurd": 9_000_000_000, "beyond": 10**30}
    row_template = '<Row><Cell ss:Index="{}"><Data>x</Data></Cell></Row>'
    folder = write(
        tmp_path,
        {name: make_workbook([row_template.format(n)]) for name, n in indexes.items()},
    )
    parsed_df = materialize(spreadsheets.read_workbooks(spark, folder))
    unreadable_df = spreadsheets.find_unreadable_workbooks(parsed_df)
    assert dict(unreadable_df.collect()) == dict.fromkeys(
        ["absurd", "beyond"], "index_out_of_range"
    )
    agg_exprs = (
        "count(*)",
        "count(DISTINCT cell_no)",
        "min(if(cell_value = 'x', cell_no, NULL))",
    )
    cells_df = spreadsheets.explode_workbook_cells(parsed_df, unreadable_df)
    assert cells_df.selectExpr(*agg_exprs).first() == (70_000,) * 3


def test_valid_and_malformed_records_keep_source_record_numbers(spark, tmp_path):
    text = "\r\n\na,b\r\n1,x\r\n\r\n\r2,y\n" + "," * 21_000 + '\n"\r"\n3,z'
    folder = write(
        tmp_path / "in box", {"mon/a+b c.csv": text, "tue/a+b c.csv": "a,b\n4,w\n"}
    )
    records = exports.scan_records(spark, folder, ["a", "b"])
    assert sorted(exports.filter_valid_records(records).collect()) == [
        ("mon/a+b c.csv", 1, "1", "x"),
        ("mon/a+b c.csv", 2, "\r2", "y"),
        ("mon/a+b c.csv", 5, "3", "z"),
        ("tue/a+b c.csv", 1, "4", "w"),
    ]
    assert sorted(
        row.record_no for row in exports.filter_malformed_records(records).collect()
    ) == [3, 4]
    for path, name in (("tue/a+b c.csv", "a+b c.csv"), ("t*/*.csv", "tue/a+b c.csv")):
        assert (
            exports.scan_records(spark, f"{folder}/{path}", ["a", "b"])
            .first()
            .file_name
            == name
        )


def test_record_with_over_a_million_fields_is_flagged_malformed(spark, tmp_path):
    folder = write(tmp_path, {"long.csv": "a,b\n" + "," * 1_100_000 + "\n#x,1\n"})
    records = exports.scan_inferred(spark, folder)
    assert exports.filter_valid_records(records).collect() == [("long.csv", 2, "#x", 1)]
    assert [
        row.record_no for row in exports.filter_malformed_records(records).collect()
    ] == [1]


def test_inferred_numeric_types_preserve_precision(spark, tmp_path):
    text = f"id,amount\n{2**53},{2**53}\n{2**53 + 1},{2**53 + 1}\n12.0,0.5\n"
    df = exports.scan_inferred(spark, write(tmp_path, {"ids.csv": text})).select(
        "id", "amount"
    )
    assert sorted(df.collect()) == [
        (12, Decimal("0.5")),
        (2**53,) * 2,
        (2**53 + 1,) * 2,
    ]
