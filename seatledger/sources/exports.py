"""Read and write the wide CSV export, and read CSV exports from other tools."""

from collections.abc import Callable, Sequence

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    expr,
    isnotnull,
    isnull,
    length,
    lit,
    monotonically_increasing_id,
    nullif,
    posexplode,
    regexp_replace,
    substring_index,
    translate,
    when,
)
from pyspark.sql.types import StructField, StructType

from seatledger.functions import parsing
from seatledger.functions.text import quote_identifiers, quote_identifier
from seatledger.operators.column_sets import SET_NO, set_label, sum_per_set
from seatledger.operators.joins import lookup_join
from seatledger.schemas import BIGINT, EXPORT_HEADER, INT, TIMESTAMP, WIDE
from seatledger.session import limit_listing_parallelism
from seatledger.sources.archives import get_source_file_name
from seatledger.sources.scratch import materialize
from seatledger.sources.tables import StoredTable

FILE_ORDER = ("file_name", "record_no")
UNREADABLE_REASON = "unreadable_record"

# Values of maxColumns to try, from a typical limit up to roughly the JVM's maximum array length.
_FIELD_SIZE_LIMITS = (1 << 14, 1 << 20, 1 << 24, 1 << 27, (1 << 31) - 16)
_BUFFER_OVERFLOW_ERROR = (
    "TextParsingException: java.lang.ArrayIndexOutOfBoundsException"
)

_FILE_PATH_COLUMN = "_file_address"
_SEQUENCE_COLUMN = "_serial"

# Quotes are escaped by doubling and backslashes are literal. Setting lineSep stops Spark from
# normalizing line breaks inside quoted fields.
_DIALECT = {"header": True, "escape": '"', "lineSep": "\n", "encoding": "UTF-8"}
# charToEscapeQuoteEscaping defaults to NUL, which would strip NUL characters from quoted fields.
_READ_OPTIONS = {**_DIALECT, "multiLine": True, "charToEscapeQuoteEscaping": '"'}
_WRITE_OPTIONS = {
    **_DIALECT,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    # Multiline CSV files are not splittable, so keep each small enough for one task.
    "maxRecordsPerFile": 1_000_000,
}

_INTEGER_PATTERN = r"-?\d{1,18}"
_DOUBLE_DIGITS = 15
_DECIMAL_PLACES = 20


class WideExport(StoredTable):
    """The wide table stored as a directory of CSV files with headers, overwritten in full.

    All values round-trip, except that empty strings become null.
    """

    def read_parts(self, *paths: str) -> DataFrame:
        reader = self.spark.read.options(**_READ_OPTIONS, mode="FAILFAST")
        csv_schema = StructType(
            [StructField(EXPORT_HEADER[f.name], f.dataType) for f in WIDE.schema]
        )
        return reader.csv(list(paths), csv_schema).toDF(*WIDE.columns)

    def _write(self, df: DataFrame, path: str) -> None:
        select_exprs = (
            f"string({column}) AS {header}" for column, header in EXPORT_HEADER.items()
        )
        df.selectExpr(*select_exprs).write.options(**_WRITE_OPTIONS).csv(path)


def _resolve_export_path(spark: SparkSession, path: str) -> str:
    """Return the committed version's path if ``path`` is a ``WideExport``, otherwise ``path``."""
    export = WideExport(spark, path)
    return export.folder() if export.was_started() else path


def _retry_with_larger_field_limit(read: Callable[[int], DataFrame]) -> DataFrame:
    """Call ``read`` with increasing ``maxColumns`` limits until the parser no longer overflows.

    Spark's CSV parser fails on a record that exceeds the limit, but preallocates a buffer of that
    size for every file. A limit of a million fields makes a typical scan several times slower.
    """
    for max_columns in _FIELD_SIZE_LIMITS[:-1]:
        try:
            return read(max_columns)
        except (Py4JJavaError, PySparkException) as error:
            if _BUFFER_OVERFLOW_ERROR not in str(error):
                raise
    return read(_FIELD_SIZE_LIMITS[-1])


def _read_raw_records(
    spark: SparkSession, path: str, columns: Sequence[str], max_columns: int
) -> DataFrame:
    """Read all records, including headers, as strings with consecutive IDs within each file."""
    first_column = quote_identifier(columns[0])
    last_column = quote_identifier(columns[-1])
    schema = ", ".join(
        f"{field} string" for field in quote_identifiers([*columns, UNREADABLE_REASON])
    )
    options = {
        "header": False,
        "maxColumns": max_columns,
        "columnNameOfCorruptRecord": UNREADABLE_REASON,
    }
    reader = spark.read.options(**_READ_OPTIONS | options)
    with limit_listing_parallelism(spark):
        raw_df = reader.csv(path, schema, recursiveFileLookup=True)
    # With LF as the separator, an empty CRLF line is a bare CR and other CRLF lines end in CR.
    is_empty = rf"""{first_column} <=> '\r' AND coalesce({UNREADABLE_REASON}, '') NOT RLIKE '[,"]'"""
    return raw_df.filter(f"NOT ({is_empty})").select(
        col("_metadata.file_path").alias(_FILE_PATH_COLUMN),
        monotonically_increasing_id().alias(_SEQUENCE_COLUMN),
        *quote_identifiers(columns[:-1]),
        nullif(regexp_replace(last_column, r"\r\z", ""), lit("")).alias(columns[-1]),
        UNREADABLE_REASON,
    )


def _locate_headers(records_df: DataFrame, path: str) -> DataFrame:
    """Compute the header's sequence ID and the expensive ``file_name`` once per file."""
    headers_df = records_df.groupBy(_FILE_PATH_COLUMN).agg(
        F.min(_SEQUENCE_COLUMN).alias("_header")
    )
    files_df = headers_df.withColumn(
        "file_name",
        get_source_file_name(records_df.sparkSession, path, _FILE_PATH_COLUMN),
    )
    first_header_id = F.min("_header").over(Window.partitionBy("file_name"))
    return materialize(files_df.withColumn("_header", first_header_id))


def scan_records(
    spark: SparkSession,
    path: str,
    columns: Sequence[str],
    parse_column: Callable[[str], Column] | None = None,
) -> DataFrame:
    """Read the records after each CSV file's header, adding ``file_name`` and ``record_no``.

    Fields map to ``columns`` by position and stay strings unless ``parse_column`` converts them.
    A record with the wrong field count keeps its raw text in the ``UNREADABLE_REASON`` column.
    LF and CRLF may be mixed within a file, and only empty lines are skipped. The files are read
    eagerly, and reread only if a record exceeds the ``maxColumns`` limit.
    """
    export_path = _resolve_export_path(spark, path)
    parsed_columns = {name: parse_column(name) for name in columns if parse_column}
    records_df = _retry_with_larger_field_limit(
        lambda max_columns: materialize(
            _read_raw_records(spark, export_path, columns, max_columns).withColumns(
                parsed_columns
            )
        )
    )
    numbered_df = lookup_join(
        records_df, _locate_headers(records_df, export_path), [_FILE_PATH_COLUMN]
    ).selectExpr(
        "file_name",
        f"{_SEQUENCE_COLUMN} - _header AS record_no",
        *quote_identifiers(columns),
        UNREADABLE_REASON,
    )
    return numbered_df.filter("record_no > 0")


def filter_valid_records(records_df: DataFrame) -> DataFrame:
    """Return the scanned records that have the expected number of fields."""
    return records_df.filter(isnull(UNREADABLE_REASON)).drop(UNREADABLE_REASON)


def filter_malformed_records(records_df: DataFrame) -> DataFrame:
    """Return the records with the wrong number of fields, as raw text for quarantine."""
    malformed_df = records_df.filter(isnotnull(UNREADABLE_REASON))
    return malformed_df.selectExpr(
        "file_name", "record_no", UNREADABLE_REASON, "'wrong_field_count' AS reason"
    )


def _parse_field(column: str) -> Column:
    text, dtype = col(column), WIDE.types[column]
    if dtype in (BIGINT, INT):
        return parsing.parse_export_integer(text, dtype.simpleString())
    if dtype == TIMESTAMP:
        return parsing.parse_export_timestamp(text)
    return parsing.parse_export_clock_time(text) if column == "booking_time" else text


def scan_export_text(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide export as strings with ``scan_records``, mapping fields by position."""
    return scan_records(spark, path, WIDE.columns)


def scan_export(spark: SparkSession, path: str) -> DataFrame:
    """Read the wide export with typed columns. Values that fail to parse become null."""
    return scan_records(spark, path, WIDE.columns, _parse_field)


def _profile_column_types(df: DataFrame) -> DataFrame:
    """Count each string column's values by type and derive its ``inferred_type``."""
    text = col("text")
    value_type = (
        when(text.isNull(), "empty")
        .when(parsing.is_full_match(text, _INTEGER_PATTERN), "integer")
        .when(parsing.is_full_match(text, rf"{_INTEGER_PATTERN}\.\d+"), "float")
        .when(parsing.parse_export_timestamp(text).isNotNull(), "timestamp")
    )
    values_df = df.select(
        posexplode(array(*quote_identifiers(df.columns))).alias(SET_NO, "text")
    )
    flags = {
        "fractions": text.rlike(r"\.0*[1-9]"),
        "too_long_for_double": length(translate(text, "-.", "")) > _DOUBLE_DIGITS,
        "too_long_for_decimal": length(substring_index(text, ".", -1))
        > _DECIMAL_PLACES,
    }
    is_number = col("kind").isin("integer", "float")
    classified_df = values_df.withColumn("kind", value_type)
    classified_df = classified_df.withColumns(
        {name: is_number & flag for name, flag in flags.items()}
    )
    totals_df = sum_per_set(
        classified_df.groupBy(SET_NO, "kind", *flags).count(),
        len(df.columns),
        n_records=col("count"),
        **{name: when(col(name), col("count")) for name in flags},
        **{
            f"{name}_fields": when(col("kind") == name, col("count"))
            for name in ("empty", "integer", "float", "timestamp")
        },
    )
    inferred_type_sql = """
        CASE n_records - empty_fields
            WHEN 0 THEN 'empty'
            WHEN integer_fields THEN 'integer'
            WHEN integer_fields + float_fields THEN 'float'
            WHEN timestamp_fields THEN 'timestamp'
            ELSE 'text'
        END"""
    return totals_df.withColumns(
        {"column_name": set_label(df.columns), "inferred_type": expr(inferred_type_sql)}
    )


def infer_types(df: DataFrame) -> DataFrame:
    """Infer the narrowest type that fits every value of each string column, without sampling."""
    return _profile_column_types(df).selectExpr(
        f"{SET_NO} + 1 AS column_no",
        "column_name",
        "n_records",
        "empty_fields",
        "inferred_type",
    )


def _cast_lossless(column: Row) -> Column:
    """Cast a column, given its profile row, to a type that preserves all distinct values."""
    text = col(quote_identifier(column.column_name))
    if column.inferred_type not in ("integer", "float"):
        return (
            text.try_cast("timestamp_ntz")
            if column.inferred_type == "timestamp"
            else text
        )
    if not column.fractions:
        return substring_index(text, ".", 1).try_cast("bigint")
    if not column.too_long_for_double:
        return text.try_cast("double")
    return (
        text
        if column.too_long_for_decimal
        else text.try_cast(f"decimal(38, {_DECIMAL_PLACES})")
    )


def scan_inferred(spark: SparkSession, path: str) -> DataFrame:
    """Read arbitrary CSV files with ``scan_records``, using header names and inferred types.

    Whole numbers become 64-bit integers, even when written as ``12.0``. Other numbers become
    doubles if precision allows, falling back to decimals and then strings.
    """
    header_reader = spark.read.options(
        header=True, multiLine=True, escape='"', recursiveFileLookup=True
    )
    export_path = _resolve_export_path(spark, path)
    with limit_listing_parallelism(spark):
        columns = _retry_with_larger_field_limit(
            lambda max_columns: header_reader.csv(export_path, maxColumns=max_columns)
        ).columns
    records_df = scan_records(spark, path, columns)
    profiles = _profile_column_types(
        filter_valid_records(records_df).select(quote_identifiers(columns))
    ).collect()
    return records_df.withColumns(
        {profile.column_name: _cast_lossless(profile) for profile in profiles}
    )
