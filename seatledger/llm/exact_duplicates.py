"""Exact deduplication behind a two-pass Bloom filter, in built-in functions alone.

The first pass finds the hashes that may occur twice. In the second, only their rows are shuffled
and compared by SHA-256; all other rows are unique for certain and pass straight through.

Texts are equal when they are identical after lower-casing A-Z. Null counts as empty. Of equal
texts the row with the largest ``doc_id`` stays. A null id loses against any other, and of rows
that tie, exactly one stays. Texts of any length are hashed whole, other columns may have any name,
and an empty table gives no rows.
"""

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    length,
    lit,
    lower,
    max_by,
    monotonically_increasing_id,
    octet_length,
    sha2,
    struct,
    translate,
    when,
)

from seatledger.llm.bloom import MAX_WORDS, BloomFilter
from seatledger.llm.frames import text_or_empty, row_as_struct
from seatledger.operators.joins import lookup_join
from seatledger.sources.scratch import materialize


def normalised_sha256(text: Column) -> Column:
    """The hex SHA-256 of a text with A-Z in lower case."""
    # lower() is several times faster than translate(), but folds other letters too.
    is_ascii = octet_length(text) == length(text)
    folded = translate(text, ascii_uppercase, ascii_lowercase)
    return sha2(when(is_ascii, lower(text)).otherwise(folded), 256)


def find_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """One row per input row: ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``text_sha256``.

    The texts are read once. Groups are reduced inside each task before they are shuffled, and
    adaptive execution splits the join that hands a huge group its verdict.
    """
    hashes = materialize(
        docs.select(
            col("doc_id").cast("long"),
            normalised_sha256(text_or_empty()).alias("text_sha256"),
            monotonically_increasing_id().alias("serial"),
        )
    )
    key = col("text_sha256")
    suspects, unique = BloomFilter.of_repeats(hashes, key, max_filter_words).split(
        hashes, key
    )
    groups = suspects.groupBy(key).agg(
        F.max(struct("doc_id", "serial")).alias("keeper"),
        count("*").alias("group_size"),
    )
    judged = lookup_join(suspects, groups, ["text_sha256"]).unionByName(
        unique.withColumns({"keeper": struct("doc_id", "serial"), "group_size": lit(1)})
    )
    return judged.select(
        "doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        (col("serial") == col("keeper.serial")).alias("kept"),
        key,
    )


def drop_exact_duplicates(
    docs: DataFrame, max_filter_words: int = MAX_WORDS
) -> DataFrame:
    """The rows that stay, with all their columns. A task sends at most one row per text."""
    rows = docs.select(
        row_as_struct(docs), normalised_sha256(text_or_empty()).alias("text_sha256")
    )
    key = col("text_sha256")
    suspects, unique = BloomFilter.of_repeats(rows, key, max_filter_words).split(
        rows, key
    )
    keepers = suspects.groupBy(key).agg(
        max_by("row", struct("row.doc_id")).alias("row")
    )
    return unique.unionByName(keepers).select("row.*")
