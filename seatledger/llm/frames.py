"""Shared DataFrame helpers for the corpus operators."""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    struct,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from seatledger.functions.text import quote_identifiers
from seatledger.llm.arrays import text_slices
from seatledger.shipping import ship_package

Columns = Mapping[str, object]


def text_or_empty() -> Column:
    return coalesce(col("text").cast("string"), lit(""))


def select_id_and_text(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Select ``doc_id``, ``text`` and ``extra_columns``, replacing null text with an empty string."""
    return docs.select(
        col("doc_id").cast("long"), text_or_empty().alias("text"), *extra_columns
    )


def row_as_struct(df: DataFrame) -> Column:
    """Pack all columns into a ``row`` struct to avoid name collisions with intermediate columns."""
    return struct(*quote_identifiers(df.columns)).alias("row")


def map_batches(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches. It must yield arrays keyed by column name."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(dict(columns), arrow_schema)

    return df.mapInArrow(process_partition, schema)


def split_batches(
    batches: Iterator[pa.RecordBatch], batch_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of about ``batch_bytes`` of ``text`` to bound memory usage."""
    for batch in batches:
        for row_slice in text_slices(batch["text"], batch_bytes):
            yield batch[row_slice]


def map_text_batches(
    df: DataFrame,
    func: Callable[[pa.RecordBatch], Columns],
    schema: str,
    batch_bytes: int,
) -> DataFrame:
    """Apply ``func`` to batches containing about ``batch_bytes`` of ``text``."""
    return map_batches(
        df, lambda batches: map(func, split_batches(batches, batch_bytes)), schema
    )


def map_groups(
    df: DataFrame,
    group_keys: list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group. The caller is responsible for bounding group size."""
    ship_package(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return df.groupBy(group_keys).applyInArrow(
        lambda group: pa.Table.from_pydict(dict(func(group)), arrow_schema), schema
    )


def hash_range_bucket(df: DataFrame, hash_column: str) -> Column:
    """Map a 64-bit hash to an order-preserving range bucket, with a few per shuffle partition."""
    num_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return floor((col(hash_column) / 2.0**64 + 0.5) * 4 * num_partitions)


def replicate_to_tiles(df: DataFrame, num_blocks: Column) -> DataFrame:
    """Replicate each row to the tiles, or (``low``, ``high``) block pairs, that include its ``block``.

    The row's block is paired with every block from 0 up to but excluding ``num_blocks``.
    """
    other_block = explode(sequence(lit(0), num_blocks - 1)).alias("other")
    tile_columns = {"low": least("block", "other"), "high": greatest("block", "other")}
    return df.select("*", other_block).withColumns(tile_columns).drop("other")


def split_tile(tile: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    """Return the row indices of a tile's low and high blocks, which may be the same block."""
    blocks = np.asarray(tile["block"])
    low, high = (
        np.flatnonzero(blocks == tile[side][0].as_py()) for side in ("low", "high")
    )
    return low, high
