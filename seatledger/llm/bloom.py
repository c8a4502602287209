"""Bloom filters implemented with DataFrame operations.

Each key sets three bits in a single 64-bit word. A filter is stored as a table of its non-zero
words, so it is built with a regular aggregation and probed with a broadcast join.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    bit_xor,
    bitwise_not,
    broadcast,
    call_function,
    count,
    lit,
    pmod,
    when,
    xxhash64,
    zeroifnull,
)

from seatledger.operators.frames import compute_once
from seatledger.sources.scratch import materialize_narrow

MAX_WORDS = 1 << 23
_BITS_PER_KEY = 3
_LANE_BITS = 64 // _BITS_PER_KEY


def _next_power_of_two(minimum: int) -> int:
    return 1 << max(minimum - 1, 0).bit_length()


def _word_index(hash_col: str, num_words: int) -> Column:
    return pmod(hash_col, lit(num_words)).alias("word")


def _bit_mask(hash_col: str) -> Column:
    """Build a mask with one bit per lane of the word, so a key never sets the same bit twice."""
    positions = (
        pmod(F.hash(hash_col, lit(lane)), lit(_LANE_BITS)) + lane * _LANE_BITS
        for lane in range(_BITS_PER_KEY)
    )
    bits = (
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    )
    return reduce(lambda left, right: left.bitwiseOR(right), bits)


def _compute_probes(df: DataFrame, key: Column, num_words: int) -> DataFrame:
    hashed_df = df.select(xxhash64(key).alias("hashed"))
    return hashed_df.select(
        _word_index("hashed", num_words), _bit_mask("hashed").alias("bits")
    )


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic set that allows false positives but no false negatives.

    The filter holds at most ``max_words`` words, rounded up to a power of two, which caps the
    broadcast size. Exceeding its key capacity only increases the false positive rate.
    """

    table: DataFrame
    words: int

    @classmethod
    def _merging(cls, probes_df: DataFrame, num_words: int) -> "BloomFilter":
        merged_df = probes_df.groupBy(_word_index("word", num_words)).agg(
            bit_or("bits").alias("bits")
        )
        return cls(materialize_narrow(merged_df), num_words)

    @classmethod
    def of(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter containing all keys in ``df``."""
        num_words = _next_power_of_two(min(df.count() // 4, max_words))
        return cls._merging(_compute_probes(df, key, num_words), num_words)

    @classmethod
    def of_repeats(
        cls, df: DataFrame, key: Column, max_words: int = MAX_WORDS
    ) -> "BloomFilter":
        """Build a filter of duplicate keys without grouping by key.

        First builds a distributed filter sized at one word per row, tracking each word's per-bit
        parity and total number of bit sets. If the even-parity bits account for all excess sets,
        exactly those bits were set twice; otherwise any set bit may have been. Only these
        candidate bits are kept and folded into a much smaller filter.
        """
        num_words = _next_power_of_two(df.count())
        set_bits = bit_or("bits")
        even_parity_bits = set_bits.bitwiseXOR(bit_xor("bits"))
        excess_count = count("*") * _BITS_PER_KEY - bit_count(set_bits)
        repeated_bits = when(
            excess_count == bit_count(even_parity_bits), even_parity_bits
        ).otherwise(set_bits)
        repeated_df = (
            _compute_probes(df, key, num_words)
            .groupBy("word")
            .agg(repeated_bits.alias("bits"))
        )
        repeated_df = materialize_narrow(
            repeated_df.filter(bit_count("bits") >= _BITS_PER_KEY)
        )
        return cls._merging(
            repeated_df, _next_power_of_two(min(repeated_df.count() // 2, max_words))
        )

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle.

        ``df`` must not contain columns named ``hashed``, ``word`` or ``bits``.
        """
        hashed_df = compute_once(df, hashed=xxhash64(key)).select(
            "*", _word_index("hashed", self.words)
        )
        joined_df = hashed_df.join(broadcast(self.table), "word", "left")
        missing_bits = _bit_mask("hashed").bitwiseAND(bitwise_not(zeroifnull("bits")))
        return (
            joined_df.filter(missing_bits == 0).select(df.columns),
            joined_df.filter(missing_bits != 0).select(df.columns),
        )
