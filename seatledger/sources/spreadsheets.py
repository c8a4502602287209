"""Read SpreadsheetML 2003 files into rows of cells.

All files, regardless of size and whether archived or streamed, go through the same incremental
parser on the executors. Spark's built-in XML source is unsuitable: it accepts truncated or
otherwise malformed files, and includes rich text markup in cell values.

A *parsed* workbook consists of one or more row batches of bounded size. Each holds the
``file_name``, a ``well_formed`` flag, the cells of the ``header`` row, and ``rows`` of cells
starting at ``first_row_no``. A malformed workbook yields a single batch with no rows.
"""

from collections.abc import Iterable, Iterator
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    explode,
    expr,
    lit,
    monotonically_increasing_id,
    posexplode,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatledger.operators.frames import compute_once
from seatledger.operators.joins import anti_join
from seatledger.session import limit_listing_parallelism
from seatledger.shipping import ship_package
from seatledger.sources.archives import get_source_file_name
from seatledger.sources.sheet_xml import is_well_formed, iter_row_batches

CHUNK_ABOVE_BYTES = 16 << 20

_CELLS_TYPE = "array<struct<Index: string, Data: string>>"
ROW_BATCH_SCHEMA = (
    f"file_name string, well_formed boolean, header {_CELLS_TYPE}, rows array<{_CELLS_TYPE}>, "
    "first_row_no bigint"
)

_FILE_SCHEMA = "path string, modificationTime timestamp, length bigint, content binary"
_CHUNK_DELIMITER = b"Row>"
# File extensions that Spark's text source would decompress instead of returning the raw bytes.
_COMPRESSED_SUFFIX_PATTERN = r"(?i)\.(bz2|deflate|gz|gzip|lz4|snappy|zst|zstd)\z"
_MAX_CELL_INDEX = 2**31 - 1
_GAP_STEP = 1 << 15


def _read_chunks(
    spark: SparkSession, path: str, chunk_above: int, streaming: bool = False
) -> tuple[DataFrame, DataFrame]:
    """Read the files under ``path`` as bytes: one row per small file, many per large file."""

    def read_files(
        file_format: str, schema: str, content_col: str, **options: str
    ) -> DataFrame:
        reader = spark.readStream if streaming else spark.read
        with limit_listing_parallelism(spark):
            files = reader.load(
                path, file_format, schema, recursiveFileLookup="true", **options
            )
        return files.select(
            col("_metadata.file_path").alias("file"),
            get_source_file_name(spark, path).alias("file_name"),
            col("_metadata.file_size").alias("size"),
            col("_metadata.file_block_start").alias("block"),
            col(content_col).cast("binary").alias("bytes"),
        )

    is_large = (col("size") > chunk_above) & ~col("file").rlike(
        _COMPRESSED_SUFFIX_PATTERN
    )
    return (
        read_files("binaryFile", _FILE_SCHEMA, "content").where(~is_large),
        read_files(
            "text", "value string", "value", lineSep=_CHUNK_DELIMITER.decode()
        ).where(is_large),
    )


def _duplicate_for_two_passes(chunks: DataFrame) -> DataFrame:
    """Emit chunks twice, to validate and then parse, so rows need not be buffered until EOF."""
    return chunks.withColumn("checked", explode(array(lit(False), lit(True))))


def _duplicate_and_sort_chunks(chunks: DataFrame) -> DataFrame:
    """Co-locate and order each file's chunks. The sort spills, so a file need not fit in memory."""
    by_file = chunks.withColumn("serial", monotonically_increasing_id()).repartition(
        "file"
    )
    return (
        _duplicate_for_two_passes(by_file)
        .sortWithinPartitions("file", "checked", "block", "serial")
        .drop("serial")
    )


def _restore_delimiters(chunks: Iterable[dict]) -> Iterator[bytes]:
    """Yield a file's bytes, reinserting the delimiters it was split on."""
    restored_size = 0
    for i, chunk in enumerate(chunks):
        yield (content := _CHUNK_DELIMITER + chunk["bytes"] if i else chunk["bytes"])
        restored_size += len(content)
    if restored_size + len(_CHUNK_DELIMITER) <= chunk["size"]:
        yield _CHUNK_DELIMITER


def _parse_row_batches(file_name: str, chunks: Iterable[dict]) -> Iterator[dict]:
    passes = (
        _restore_delimiters(group)
        for _, group in groupby(chunks, itemgetter("checked"))
    )
    file_info = {"file_name": file_name, "well_formed": is_well_formed(next(passes))}
    row_no = 0
    for rows in iter_row_batches(next(passes)) if file_info["well_formed"] else ():
        file_info.setdefault("header", rows[0])
        yield {**file_info, "rows": rows, "first_row_no": row_no}
        row_no += len(rows)
    if not row_no:
        yield {**file_info, "first_row_no": 0}


def _parse_chunks(chunks: DataFrame) -> DataFrame:
    ship_package(chunks.sparkSession)
    schema = to_arrow_schema(StructType.fromDDL(ROW_BATCH_SCHEMA))

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        records = (chunk for batch in batches for chunk in batch.to_pylist())
        for (_, file_name), file_chunks in groupby(
            records, itemgetter("file", "file_name")
        ):
            for row_batch in _parse_row_batches(file_name, file_chunks):
                yield pa.RecordBatch.from_pylist([row_batch], schema)

    return chunks.mapInArrow(parse_partition, ROW_BATCH_SCHEMA)


def read_workbooks(
    spark: SparkSession, path: str, chunk_above: int = CHUNK_ABOVE_BYTES
) -> DataFrame:
    """Read and parse the workbooks at a file or folder path.

    ``chunk_above`` only controls how bytes reach the parser: files up to that size are passed as
    a single value with no shuffle, and larger files are split into chunks.
    """
    whole_files, chunks = _read_chunks(spark, path, chunk_above)
    return _parse_chunks(
        _duplicate_for_two_passes(whole_files).union(_duplicate_and_sort_chunks(chunks))
    )


def parse_workbooks(archive: DataFrame) -> DataFrame:
    """Parse the workbooks in a table with ``file_name`` (unique) and ``content`` columns."""
    chunks = archive.selectExpr(
        "file_name AS file",
        "file_name",
        "0L AS size",
        "binary(coalesce(content, '')) AS bytes",
    )
    return _parse_chunks(_duplicate_for_two_passes(chunks))


def read_workbook_stream(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the files arriving under a folder. Parse each batch with ``parse_micro_batch``."""
    whole_files, chunks = _read_chunks(spark, folder, CHUNK_ABOVE_BYTES, streaming=True)
    return whole_files.union(chunks)


def parse_micro_batch(batch: DataFrame) -> DataFrame:
    """Parse the workbooks in one micro-batch of ``read_workbook_stream``."""
    return _parse_chunks(_duplicate_and_sort_chunks(batch))


def _cell_index_sql(cell: str, max_index: int) -> str:
    """Build SQL for a cell's ``Index`` capped at ``max_index``, or 0 if not an unsigned integer."""
    is_number = rf"{cell}.Index RLIKE r'\A *\+?\d+ *\z'"
    return f"if({is_number}, least(try_cast({cell}.Index AS bigint), {max_index}L), 0)"


def densify_cells(rows: DataFrame, max_index: int, name: str = "values") -> DataFrame:
    """Convert sparse ``cells`` to a dense array with each value at its column position.

    When a cell's ``Index`` skips ahead, the gap is filled with nulls. Any other ``Index`` is
    ignored, empty cells become null, and no trailing padding is added. ``Index`` values are
    capped at ``max_index``.
    """
    dense_sql = f"""
        CASE WHEN exists(cells.Index, index -> index IS NOT NULL)
            THEN aggregate(cells, cast(array() AS array<string>), (placed, cell) -> concat(
                placed,
                array_repeat(NULL, int({_cell_index_sql("cell", max_index)}) - size(placed) - 1),
                array(nullif(cell.Data, ''))))
            ELSE coalesce(transform(cells.Data, text -> nullif(text, '')), array())
        END"""
    return compute_once(rows, **{name: expr(dense_sql)}).drop("cells")


def _resolve_cell_positions(workbooks: DataFrame) -> DataFrame:
    """Return ``file_name``, ``row_no``, ``cells`` and ``places`` (0, then each cell's position)."""
    index_sql = _cell_index_sql("cell", _MAX_CELL_INDEX + 1)
    positions_sql = f"""
        CASE WHEN exists(cells.Index, index -> index IS NOT NULL)
            THEN aggregate(cells, array(0L), (placed, cell) ->
                array_append(placed, greatest(element_at(placed, -1) + 1, {index_sql})))
            ELSE sequence(0L, size(cells))
        END AS places"""
    rows = workbooks.select("*", posexplode("rows").alias("place", "cells"))
    return rows.selectExpr(
        "file_name", "first_row_no + place AS row_no", "cells", positions_sql
    )


def find_unreadable_workbooks(workbooks: DataFrame) -> DataFrame:
    """Return the files that are malformed or would overflow ``cell_no``, with a ``reason``."""
    out_of_range = _resolve_cell_positions(workbooks).where(
        f"element_at(places, -1) > {_MAX_CELL_INDEX}"
    )
    malformed = workbooks.where("NOT well_formed").selectExpr(
        "file_name", "'malformed' AS reason"
    )
    return malformed.union(
        out_of_range.selectExpr("file_name", "'index_out_of_range'").distinct()
    )


def explode_workbook_cells(workbooks: DataFrame, unreadable: DataFrame) -> DataFrame:
    """Explode the readable workbooks into one row per cell position, with a 1-based ``cell_no``.

    Gaps are expanded in bounded steps, so a large ``Index`` cannot create an equally large array.
    """
    cells = _resolve_cell_positions(
        anti_join(workbooks, unreadable, ["file_name"])
    ).select(
        "file_name",
        "row_no",
        "places",
        posexplode("cells.Data").alias("number", "text"),
    )
    end_sql = "places[number + 1]"
    steps_sql = f"explode(sequence(places[number] + 1, {end_sql}, {_GAP_STEP})) AS step"
    positions_sql = (
        f"explode(sequence(step, least(step + {_GAP_STEP - 1}, {end_sql}))) AS position"
    )
    exploded = cells.selectExpr("*", steps_sql).selectExpr("*", positions_sql)
    return exploded.selectExpr(
        "file_name",
        "row_no",
        "int(position) AS cell_no",
        f"if(position = {end_sql}, nullif(text, ''), NULL) AS cell_value",
    )
