"""Helpers for identifier quoting, labels, case folding, string conversion and hashing."""

from collections.abc import Iterable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column
from pyspark.sql.functions import concat, expr, lit, substring_index, translate
from pyspark.sql.types import (
    AtomicType,
    DataType,
    StructField,
    TimestampNTZType,
    TimestampType,
)


def quote_identifier(name: str) -> str:
    """Backtick-quote a column or table name so Spark treats dots and spaces literally."""
    return "`" + name.replace("`", "``") + "`"


def quote_identifiers(names: Iterable[str]) -> list[str]:
    return [quote_identifier(name) for name in names]


def prefixed_label(prefix: Column | str, number: Column) -> Column:
    """Build a flight or seat label such as ``F12``, without zero padding."""
    return concat(lit(prefix), number.cast("string"))


def ascii_upper(text: Column) -> Column:
    """Uppercase only a-z, so Unicode characters such as dotless i or long s never map to ASCII."""
    return translate(text, ascii_lowercase, ascii_uppercase)


def as_text(value: Column, data_type: DataType) -> Column:
    """Cast to string, with integers in plain decimal and timestamps truncated to the second."""
    text = value.cast("string")
    is_timestamp = isinstance(data_type, (TimestampNTZType, TimestampType))
    return substring_index(text, ".", 1) if is_timestamp else text


def fingerprint(field: StructField, seed: int = 0) -> Column:
    """Compute a null-safe 64-bit hash of a column.

    Complex types are serialized to JSON first because Spark's built-in hash skips nested nulls.
    """
    column_sql = quote_identifier(field.name)
    if not isinstance(field.dataType, AtomicType):
        column_sql = f"to_json(array({column_sql}))"
    return expr(f"xxhash64({seed}, {column_sql})")
