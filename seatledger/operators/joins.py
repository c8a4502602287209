"""Joins that preserve parallelism when join keys are skewed."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    count,
    desc,
    explode,
    expr,
    isnotnull,
    isnull,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from seatledger.functions.text import quote_identifier

_BYTES_PER_ROW = 64
_SAMPLES_PER_TASK = 200
_MAX_HOT_KEYS = 10_000


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    join_keys: Sequence[str],
    how: str = "left",
    nulls_match: bool = False,
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has been aggregated to one row per key.

    Adaptive query execution (AQE) splits a hot key in ``df`` across tasks, but only if both sides
    come directly from a shuffle. A plain join would reuse the aggregate's partitioning and prevent
    the split. Null-safe equality hashes differently, which forces a separate shuffle of the lookup
    table; Spark then also sees its actual size and broadcasts it only if it is small.
    """
    key_aliases = {column: f"_key_{i}" for i, column in enumerate(join_keys)}
    lookup_df = lookup_df.withColumnsRenamed(key_aliases)
    if not nulls_match:
        lookup_df = lookup_df.filter(
            " AND ".join(f"{name} IS NOT NULL" for name in key_aliases.values())
        )
    join_condition = " AND ".join(
        f"{quote_identifier(column)} <=> {name}" for column, name in key_aliases.items()
    )
    return df.join(lookup_df, expr(join_condition), how).drop(*key_aliases.values())


def flag_matches(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str], flag_column: str
) -> DataFrame:
    """Add ``flag_column``, true if the row's key exists in ``other_df``. Null keys never match."""
    distinct_keys = (
        other_df.select(*join_keys).distinct().withColumn(flag_column, lit(True))
    )
    return lookup_join(df, distinct_keys, join_keys).withColumn(
        flag_column, isnotnull(flag_column)
    )


def anti_join(
    df: DataFrame, other_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows whose key does not exist in ``other_df``. Null keys never match."""
    return lookup_join(
        df, other_df.select(*join_keys).distinct(), join_keys, "left_anti"
    )


def _find_hot_keys(
    df: DataFrame, join_keys: Sequence[str], id_column: str
) -> DataFrame:
    """Estimate from a sample which keys are too large for one task, and each one's salt count."""
    spark = df.sparkSession
    java_utils = getattr(spark._jvm, "org.apache.spark.network.util.JavaUtils")
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    rows_per_task = max(
        java_utils.byteStringAsBytes(advisory_size) // _BYTES_PER_ROW, 1
    )
    sample_modulus = max(rows_per_task // _SAMPLES_PER_TASK, 1)
    sample = df.filter(pmod(xxhash64(id_column), lit(sample_modulus)) == 0).dropna(
        subset=list(join_keys)
    )
    salt_counts = sample.groupBy(*join_keys).agg(
        ceil(count("*") * sample_modulus / rows_per_task).alias("_salts")
    )
    return (
        salt_counts.filter("_salts > 1")
        .orderBy(desc("_salts"), *join_keys)
        .limit(_MAX_HOT_KEYS)
    )


def salted_left_join(
    parents: DataFrame, children: DataFrame, join_keys: Sequence[str], child_id: str
) -> DataFrame:
    """Left join ``parents`` to ``children``, salting keys with very many child rows.

    AQE cannot split a hot key on the right side of a left join. Instead, child rows with the
    hottest keys are salted by ``child_id``, which must be non-null, and their parents are
    replicated per salt. Each side is shuffled once, and hot key selection never affects the result.
    """
    hot_keys = broadcast(_find_hot_keys(children, join_keys, child_id))
    n_salts = coalesce("_salts", lit(1))
    parent_salt = explode(sequence(lit(0), n_salts - 1))
    child_salt = pmod(F.hash(child_id), n_salts)
    replicated_parents = parents.join(hot_keys, list(join_keys), "left").withColumn(
        "_salt", parent_salt
    )
    salted_children = (
        children.join(hot_keys, list(join_keys), "left")
        .withColumn("_salt", child_salt)
        .drop("_salts")
    )
    joined = replicated_parents.join(salted_children, [*join_keys, "_salt"], "left")
    return joined.filter(isnull("_salts") | isnotnull(child_id)).drop("_salt", "_salts")
