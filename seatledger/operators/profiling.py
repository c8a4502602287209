"""Table profiling, key and first normal form checks, and row diffs. Comparisons are null-safe."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, explode, lit, when
from pyspark.sql.types import ArrayType, IntegralType, MapType, StructType

from seatledger.functions.literals import string_literal
from seatledger.functions.text import quote_identifiers, quote_identifier
from seatledger.operators.column_sets import (
    SET_NO,
    ColumnSets,
    repartition_by_row_count,
    materialize_in_small_partitions,
    replicate_per_set,
    set_label,
    shared_key_columns,
    format_column_set,
    sum_per_set,
)
from seatledger.operators.frames import union_with_label

# Maps each first normal form violation count column to its message, in order of precedence.
FIRST_NORMAL_FORM_VIOLATIONS = {
    "null_key_rows": "Primary key has null values.",
    "duplicate_rows": "Found duplicate values in keys.",
    "non_atomic_rows": "Non-regular values found.",
}


class PrimaryKeyError(ValueError):
    """Raised when rows have a null or duplicate primary key."""


def has_null(columns: Sequence[str]) -> Column:
    return F.expr(
        " OR ".join(f"{column} IS NULL" for column in quote_identifiers(columns))
    )


def aggregate_per_column(df: DataFrame, struct_exprs: Mapping[str, str]) -> DataFrame:
    """Evaluate a SQL struct of aggregates for each column name and return one row per column."""
    entries = ", ".join(
        f"{string_literal(name)}, {expr}" for name, expr in struct_exprs.items()
    )
    exploded = df.selectExpr(f"map({entries}) AS by_name").select(explode("by_name"))
    return exploded.selectExpr("key AS column_name", "value.*")


def table_shape(df: DataFrame) -> DataFrame:
    """Return the table dimensions and each column's type and null count, without a shuffle."""
    struct_exprs = {
        column: f"""struct(
            {position} AS column_no,
            {string_literal(dtype)} AS data_type,
            count(*) AS n_rows,
            {len(df.columns)} AS n_columns,
            count(*) - count({quote_identifier(column)}) AS null_rows)"""
        for position, (column, dtype) in enumerate(df.dtypes, start=1)
    }
    return aggregate_per_column(df, struct_exprs)


def _value_counts(
    df: DataFrame, column_sets: ColumnSets, n_rows: int
) -> tuple[DataFrame, list[str]]:
    """Return the ``count`` of each value in each column set, and the value column names."""
    key_exprs = shared_key_columns(df, column_sets)
    replicated = replicate_per_set(
        repartition_by_row_count(df, n_rows), len(column_sets), n_rows
    ).withColumns(key_exprs)
    return replicated.groupBy(SET_NO, *key_exprs).count(), list(key_exprs)


def profile_dataset(df: DataFrame) -> DataFrame:
    """Return the ``table_shape`` statistics plus each column's exact distinct count."""
    n_rows = df.count()
    counts, value_cols = _value_counts(df, [[column] for column in df.columns], n_rows)
    is_null = F.expr(" AND ".join(f"{column} IS NULL" for column in value_cols))
    totals = sum_per_set(
        counts,
        len(df.columns),
        n_rows=col("count"),
        null_rows=when(is_null, col("count")),
        distinct_values=~is_null,
    )
    return materialize_in_small_partitions(totals, n_rows * len(df.columns)).select(
        (col(SET_NO) + 1).alias("column_no"),
        set_label(df.columns).alias("column_name"),
        set_label([dtype for _, dtype in df.dtypes]).alias("data_type"),
        "n_rows",
        lit(len(df.columns)).alias("n_columns"),
        "null_rows",
        "distinct_values",
    )


def superkey_check(df: DataFrame, column_sets: ColumnSets) -> DataFrame:
    """Check whether each column set uniquely identifies the rows of the table."""
    n_rows = df.count()
    counts, _ = _value_counts(df, column_sets, n_rows)
    totals = sum_per_set(
        counts, len(column_sets), n_rows=col("count"), n_distinct=lit(1)
    )
    return materialize_in_small_partitions(totals, n_rows * len(column_sets)).select(
        set_label([format_column_set(columns) for columns in column_sets]).alias(
            "attributes"
        ),
        "n_rows",
        "n_distinct",
        F.expr("n_rows = n_distinct AS is_superkey"),
    )


def find_key_violations(df: DataFrame, key: Sequence[str], order_col: str) -> DataFrame:
    """Return keys that contain a null or are duplicated, with the first occurrence of each."""
    return (
        df.groupBy(quote_identifiers(key))
        .agg(
            count("*").alias("n_rows"),
            F.min(quote_identifier(order_col)).alias(f"first_{order_col}"),
        )
        .withColumns({"has_null": has_null(key), "is_repeated": col("n_rows") > 1})
        .filter("has_null OR is_repeated")
    )


def _collection_columns(df: DataFrame) -> list[str]:
    return [
        f.name
        for f in df.schema
        if isinstance(f.dataType, (ArrayType, MapType, StructType))
    ]


def check_atomic_values(df: DataFrame) -> DataFrame:
    """Count the array, map or struct values in each column. Scalar columns are not read."""
    collection_cols = _collection_columns(df)
    count_exprs = (
        f"count({quote_identifier(c)})" if c in collection_cols else "0L"
        for c in df.columns
    )
    struct_exprs = (
        f"struct(count(*) AS n_rows, {expr} AS non_atomic_rows)" for expr in count_exprs
    )
    return aggregate_per_column(df, dict(zip(df.columns, struct_exprs)))


def _count_violations(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with ``n_rows`` and the counts named in ``FIRST_NORMAL_FORM_VIOLATIONS``.

    If the key has an integer column, each range of 64 consecutive values is packed into one
    bitmap, which greatly reduces the shuffle size for sequential ids.
    """
    group_exprs = {column: quote_identifier(column) for column in key}
    distinct_keys_expr = "1"
    integer_col = next(
        (c for c in key if isinstance(df.schema[c].dataType, IntegralType)), None
    )
    if integer_col:
        group_exprs[integer_col] = f"bigint({quote_identifier(integer_col)}) >> 6"
        distinct_keys_expr = f"coalesce(bit_count(bit_or(1L << int({quote_identifier(integer_col)} & 63))), 1)"
    is_non_atomic = " OR ".join(
        f"{column} IS NOT NULL" for column in quote_identifiers(_collection_columns(df))
    )
    return (
        df.groupBy(
            *(F.expr(expr).alias(column) for column, expr in group_exprs.items())
        )
        .agg(
            count("*").alias("_rows"),
            F.expr(f"{distinct_keys_expr} AS _keys"),
            F.expr(f"count_if({is_non_atomic or 'false'}) AS _nested"),
        )
        .agg(
            F.sum("_rows").alias("n_rows"),
            F.sum(when(has_null(key), col("_rows"))).alias("null_key_rows"),
            F.expr("sum(_rows - _keys) AS duplicate_rows"),
            F.sum("_nested").alias("non_atomic_rows"),
        )
        .fillna(0)
    )


def check_first_normal_form(df: DataFrame, key: Sequence[str]) -> DataFrame:
    """Return one row with the 1NF violation counts, an ``ok`` flag and the first failure reason."""
    messages = (
        when(col(count_col) > 0, message)
        for count_col, message in FIRST_NORMAL_FORM_VIOLATIONS.items()
    )
    reason = coalesce(*messages)
    return _count_violations(df, key).select(
        *FIRST_NORMAL_FORM_VIOLATIONS,
        reason.isNull().alias("ok"),
        reason.alias("reason"),
    )


def require_primary_key(df: DataFrame, key: Sequence[str], table_name: str) -> int:
    """Return the row count, or raise on null or duplicate keys. An empty ``key`` skips the check."""
    if not key:
        return df.count()
    counts = _count_violations(df.select(quote_identifiers(key)), key).first()
    if counts.null_key_rows or counts.duplicate_rows:
        raise PrimaryKeyError(
            f"{table_name}: the key ({', '.join(key)}) is null in {counts.null_key_rows} "
            f"and repeated in {counts.duplicate_rows} of {counts.n_rows} rows"
        )
    return counts.n_rows


def compare_rows(
    original: DataFrame, rebuilt: DataFrame, by: Sequence[str] = ()
) -> DataFrame:
    """Count distinct missing and spurious rows in ``rebuilt``, overall or grouped by ``by``."""
    columns = quote_identifiers(rebuilt.columns)
    combined = union_with_label(
        {"original": original.select(columns), "rebuilt": rebuilt}, "_side"
    )
    distinct_rows = combined.groupBy(columns).agg(
        F.expr("any(_side = 'original') AS _original"),
        F.expr("any(_side = 'rebuilt') AS _rebuilt"),
    )
    return distinct_rows.groupBy(quote_identifiers(by)).agg(
        F.expr("count_if(_original) AS original_rows"),
        F.expr("count_if(_rebuilt) AS rebuilt_rows"),
        F.expr("count_if(NOT _rebuilt) AS lost_rows"),
        F.expr("count_if(NOT _original) AS spurious_rows"),
        F.expr("count_if(_original != _rebuilt) = 0 AS lossless"),
    )
