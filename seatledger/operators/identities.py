"""Entity resolution: match rows for the same person, allowing one differing or missing field."""

import unicodedata
from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    make_valid_utf8,
    nullif,
    regexp_replace,
    size,
    trim,
)

from seatledger.operators.components import connected_components, with_component
from seatledger.operators.frames import ensure_parallelism
from seatledger.operators.joins import lookup_join
from seatledger.sources.scratch import materialize


def normalize_text(text: Column) -> Column:
    """Lowercase, NFC-normalize and trim text, and collapse whitespace. Blank text becomes null."""

    @arrow_udf("string")
    def to_lowercase_nfc(texts: pa.Array) -> pa.Array:
        encoded = texts.dictionary_encode()
        normalized = [
            unicodedata.normalize("NFC", t.lower())
            for t in encoded.dictionary.to_pylist()
        ]
        return pa.array(normalized, pa.string()).take(encoded.indices)

    trimmed = trim(regexp_replace(make_valid_utf8(text), r"[ \t\r\n]+", " "))
    return to_lowercase_nfc(nullif(trimmed, lit("")))


def resolve_identities(
    df: DataFrame, id_column: str, match_columns: Sequence[str]
) -> DataFrame:
    """Return each row's id with its cluster's lowest id (``person``) and row count (``rows``).

    Two rows match if they agree on all but at most one of ``match_columns``, and each connected
    component of matches is one person. To avoid pairwise comparison, rows that agree on a subset
    of the columns share a match key, and each is linked to the lowest id with that key.
    """
    values = array(*(normalize_text(col(name)) for name in match_columns)).alias(
        "details"
    )
    normalized = materialize(ensure_parallelism(df).select(id_column, values))
    is_matchable = size(array_compact("details")) >= len(match_columns) - 1
    deduplicated = (
        normalized.filter(is_matchable)
        .groupBy("details")
        .agg(F.min(id_column).alias("node"))
    )

    leave_one_out_sql = (
        "transform(details, (_, left_out) -> filter(details, (d, n) -> n != left_out))"
    )
    match_keys = deduplicated.selectExpr(
        "node", f"posexplode({leave_one_out_sql}) AS (left_out, agreed)"
    )
    match_keys = match_keys.filter("forall(agreed, detail -> detail IS NOT NULL)")
    match_groups = match_keys.groupBy("left_out", "agreed").agg(
        F.min("node").alias("first"), count("*").alias("spellings")
    )
    edges = lookup_join(
        match_keys,
        match_groups.filter("spellings > 1"),
        ["left_out", "agreed"],
        "inner",
    )
    components = connected_components(edges.select("node", "first"))

    nodes = lookup_join(normalized, deduplicated, ["details"]).withColumn(
        "node", coalesce("node", id_column)
    )
    members = materialize(
        with_component(nodes, components).selectExpr(id_column, "component AS person")
    )
    return lookup_join(
        members, members.groupBy("person").agg(count("*").alias("rows")), ["person"]
    )
