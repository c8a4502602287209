"""File I/O queries for workbooks, the airport list and the CSV export."""

from pyspark.sql import DataFrame, SparkSession

from seatledger.operators.frames import ensure_parallelism
from seatledger.queries import inputs
from seatledger.schemas import WIDE
from seatledger.session import small_files_together
from seatledger.sources import exports, spreadsheets, workbooks
from seatledger.sources.airports import read_airport_list
from seatledger.sources.dataset import read_table
from seatledger.sources.scratch import materialize, new_scratch_path


def _load_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spreadsheets.read_workbooks(spark, inputs.unpack_workbooks(spark, data_dir))


def spreadsheet_xml_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all workbook cells with their positions, recording unreadable files separately."""
    with small_files_together(spark):
        parsed = materialize(_load_workbooks(spark, data_dir))
    unreadable_table = inputs.create_scratch_table(spark, "unreadable")
    unreadable_table.replace(spreadsheets.find_unreadable_workbooks(parsed))
    return spreadsheets.explode_workbook_cells(parsed, unreadable_table.read())


def workbook_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract raw requests from all workbooks, write them to a table and read it back."""
    table = inputs.create_scratch_table(spark, "requests")
    with small_files_together(spark):
        table.replace(
            workbooks.extract_workbook_requests(_load_workbooks(spark, data_dir))
        )
    return table.read()


def workbook_intake_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the validity and row-level ingestion outcomes of each delivered workbook."""
    archive = ensure_parallelism(read_table(spark, data_dir, "pnr_workbooks"))
    return workbooks.build_intake_report(spreadsheets.parse_workbooks(archive))


def airport_list_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read airport codes from the headerless airport file."""
    return read_airport_list(spark, inputs.airport_folder(spark, data_dir))


def export_csv_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read typed records from the CSV export, quarantining those with the wrong field count."""
    records = exports.scan_export(spark, inputs.unpack_export(spark, data_dir))
    inputs.create_scratch_table(spark, "quarantine").replace(
        exports.filter_malformed_records(records)
    )
    return exports.filter_valid_records(records)


def csv_type_inference(spark: SparkSession, data_dir: str) -> DataFrame:
    """Infer the column types of the CSV export from all of its valid records."""
    records = exports.scan_export_text(spark, inputs.unpack_export(spark, data_dir))
    return exports.infer_types(
        exports.filter_valid_records(records).select(WIDE.columns)
    )


def csv_scan_inferred(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the CSV export with a schema inferred from its header and values."""
    records = exports.scan_inferred(spark, inputs.unpack_export(spark, data_dir))
    return exports.filter_valid_records(records)


def csv_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the wide table to CSV and read it back."""
    export = exports.WideExport(spark, new_scratch_path(spark, "export"))
    export.replace(inputs.read_wide_table(spark, data_dir))
    return export.read()
