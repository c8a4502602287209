"""Extract booking requests from parsed workbooks without shuffling workbook rows."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_min,
    array_position,
    col,
    count_if,
    isnull,
    posexplode_outer,
    size,
    when,
)

from seatledger.operators.cleaning import validate_requests
from seatledger.operators.frames import compute_once
from seatledger.schemas import REQUEST_COLUMNS, REQUEST_HEADER
from seatledger.sources.spreadsheets import densify_cells

OK = "ok"
MALFORMED = "malformed"
BAD_HEADER = "bad_header"
SHORT_ROW = "short_row"
LONG_ROW = "long_row"


def promote_header(workbooks: DataFrame) -> DataFrame:
    """Map each row's cells to named columns using its workbook's header.

    Returns ``file_name``, the file's ``status``, ``row_no``, the row's ``width`` and the ten
    request columns. Row 0 represents the file: it is always present, and is the only row of an
    invalid file.
    """
    # One extra position is enough to flag a row as too long. The cap stops a huge Index causing OOM.
    max_index = len(REQUEST_COLUMNS) + 1
    with_header = densify_cells(
        workbooks.withColumnRenamed("header", "cells"), max_index, "header"
    )
    positions = array(
        *(array_position("header", name) for name in REQUEST_HEADER.values())
    )
    has_valid_header = (size("header") == len(REQUEST_HEADER)) & (
        array_min(positions) > 0
    )
    files = compute_once(
        with_header,
        status=when(~col("well_formed"), MALFORMED)
        .when(has_valid_header, OK)
        .otherwise(BAD_HEADER),
        places=positions.cast("array<int>"),
    )
    valid_file_rows = when(col("status") == OK, col("rows"))
    rows = files.filter(f"status = '{OK}' OR first_row_no = 0").select(
        "*", posexplode_outer(valid_file_rows).alias("place", "cells")
    )
    return densify_cells(rows, max_index=max_index).selectExpr(
        "file_name",
        "status",
        "first_row_no + coalesce(place, 0) AS row_no",
        "size(values) AS width",
        *(
            f"get(values, places[{i}] - 1) AS {column}"
            for i, column in enumerate(REQUEST_COLUMNS)
        ),
    )


def _has_request_shape() -> Column:
    return (col("row_no") > 0) & (col("width") == len(REQUEST_COLUMNS))


def extract_workbook_requests(workbooks: DataFrame) -> DataFrame:
    """Return the raw requests: rows exactly ten columns wide below a valid header."""
    return (
        promote_header(workbooks).filter(_has_request_shape()).drop("status", "width")
    )


def validate_workbooks(workbooks: DataFrame) -> DataFrame:
    """Run ``validate_requests``, also setting ``reason`` for invalid files and wrong row widths."""
    rows = promote_header(workbooks).filter((col("row_no") > 0) | (col("status") != OK))
    reason = (
        when(col("status") != OK, col("status"))
        .when(col("width") < len(REQUEST_COLUMNS), SHORT_ROW)
        .when(col("width") > len(REQUEST_COLUMNS), LONG_ROW)
        .otherwise(col("reason"))
    )
    return validate_requests(rows).withColumn("reason", reason).drop("status", "width")


def build_intake_report(workbooks: DataFrame) -> DataFrame:
    """Report each file's status and its counts of short, kept and long rows and valid bookings."""
    is_data_row = col("row_no") > 0
    width = col("width")
    return (
        validate_requests(promote_header(workbooks))
        .groupBy("file_name", "status")
        .agg(
            count_if(is_data_row & (width < len(REQUEST_COLUMNS))).alias("short_rows"),
            count_if(_has_request_shape()).alias("kept_rows"),
            count_if(is_data_row & (width > len(REQUEST_COLUMNS))).alias("long_rows"),
            count_if(_has_request_shape() & isnull("reason")).alias("bookings"),
        )
    )
