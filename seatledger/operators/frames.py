"""Utilities for building DataFrames and controlling their query plans."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, col, inline, lit, struct
from pyspark.sql.types import StructType

from seatledger.functions.literals import constant_array
from seatledger.functions.text import as_text, quote_identifier

_SPLIT_BYTES = 128 << 20


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def union_with_label(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Union DataFrames, prepending a ``label_column`` with the name of each row's source."""
    return union_all(
        df.select(lit(name).alias(label_column), "*") for name, df in dfs.items()
    )


def compute_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns that are evaluated once per row, regardless of downstream use.

    Catalyst inlines a regular column's expression into every filter on it. It cannot do that
    with the output of a generator.
    """
    record = struct(*(value.alias(name) for name, value in columns.items()))
    return df.select("*", inline(array(record)))


def ensure_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a small table with few files across all cores before expensive per-row work.

    A table with at least one file or full input split per core is returned unchanged.
    """
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    size_bytes = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    is_parallel = (
        size_bytes >= n_cores * _SPLIT_BYTES or len(df.inputFiles()) >= n_cores
    )
    return df if is_parallel else df.repartition(n_cores)


def from_records(
    spark: SparkSession, records: Sequence[Mapping], columns: str
) -> DataFrame:
    """Create a DataFrame from literal records, for small results bounded by schema size."""
    return spark.range(0, 1, 1, 1).select(
        inline(constant_array(records, f"struct<{columns}>"))
    )


def no_rows(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], schema).limit(0)


def cast_columns_to_string(df: DataFrame) -> DataFrame:
    """Cast every column to string for text-only sinks, preserving nulls."""
    return df.select(
        [
            as_text(col(quote_identifier(f.name)), f.dataType).alias(f.name)
            for f in df.schema.fields
        ]
    )
