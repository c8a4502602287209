"""Find counterexamples to candidate functional dependencies and keys with Spark.

An *agree set* is the set of columns on which a group of rows has equal values, as a bitmask. None
of its subsets is a key or determines a column outside it. Only these masks, never the rows, are
collected to the driver.

Rows are grouped by their exact values. Within a group, values are compared by 64-bit
fingerprints: two distinct values collide with probability 1 in 2^64, regardless of table size.
"""

from collections.abc import Iterable, Sequence
from functools import cached_property, reduce
from itertools import batched, chain, combinations, islice
from operator import and_
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Row
from pyspark.sql.functions import bit_and, broadcast, count, expr, get, pmod

from seatledger.functions.literals import constant_array
from seatledger.functions.text import fingerprint
from seatledger.operators.column_sets import (
    SET_NO,
    materialize_in_small_partitions,
    replicate_per_set,
    shared_key_columns,
)
from seatledger.operators.frames import ensure_parallelism
from seatledger.operators.ordering import top_n_per_group
from seatledger.sources.scratch import materialize

# In Spark, a mask is stored as several bigint words, each covering this many columns.
_WORD_BITS = 63

# These limits only affect pruning. Lower values mean more candidates to check but the same result.
_ROWS_PER_TASK = 8_000
_SORTS_PER_TASK = 512
_MAX_WIDEST_AGREE_SETS = 4_096
_AGREE_SETS_PER_CANDIDATE = 128
_GROUPS_PER_CANDIDATE = 4_096


class Claim(NamedTuple):
    """A candidate dependency ``lhs -> rhs``. With ``is_key``, ``lhs`` must also be unique."""

    lhs: int
    rhs: int
    is_key: bool = False

    def despite(self, agree_sets: Iterable[int]) -> "Claim":
        """Return the candidate without the parts that the agree sets refute."""
        counterexamples = [
            agree_set for agree_set in agree_sets if not self.lhs & ~agree_set
        ]
        return Claim(
            self.lhs,
            reduce(and_, counterexamples, self.rhs),
            self.is_key and not counterexamples,
        )


class FingerprintedTable:
    """A table with a fingerprint for each value. Bit ``i`` of a mask represents column ``i``."""

    def __init__(self, df: DataFrame):
        self.columns = df.columns
        self._given = df
        self._table = ensure_parallelism(df)
        self._prints = {
            f"_print_{i}": fingerprint(field, i) for i, field in enumerate(df.schema)
        }
        self._words = {
            f"_word_{i}": hash_cols
            for i, hash_cols in enumerate(batched(self._prints, _WORD_BITS))
        }

    @cached_property
    def _n_rows(self) -> int:
        return self._given.count()

    def names(self, mask: int) -> tuple[str, ...]:
        return tuple(column for i, column in enumerate(self.columns) if mask >> i & 1)

    def mask(self, names: Sequence[str]) -> int:
        return sum(1 << self.columns.index(name) for name in set(names))

    def hints(self) -> set[int]:
        """Return agree sets of adjacent rows in per-task samples sorted by one or two columns."""
        word_cols = list(self._words)
        indices = range(len(self.columns))
        pairs = list(
            islice(
                chain(zip(indices, indices), combinations(indices, 2)), _SORTS_PER_TASK
            )
        )
        bit_weights = np.zeros((len(indices), len(word_cols)), np.int64)
        for index in indices:
            bit_weights[index, index // _WORD_BITS] = 1 << index % _WORD_BITS

        def compare_adjacent_rows(batches):
            for batch in batches:
                rows = np.column_stack(batch.columns)
                masks = []
                for a, b in pairs:
                    sorted_rows = rows[np.argsort(rows[:, a] * 2 + rows[:, b])]
                    masks.append((sorted_rows[1:] == sorted_rows[:-1]) @ bit_weights)
                mask_table = pa.table(list(np.concatenate(masks).T), word_cols)
                yield from mask_table.group_by(word_cols, use_threads=False).aggregate(
                    []
                ).to_batches()

        row_index_sql = (
            "monotonically_increasing_id() - (bigint(spark_partition_id()) << 33)"
        )
        masks = (
            self._table.filter(f"{row_index_sql} < {_ROWS_PER_TASK}")
            .select(*(value.alias(name) for name, value in self._prints.items()))
            .mapInArrow(
                compare_adjacent_rows, ", ".join(f"{word} bigint" for word in word_cols)
            )
            .distinct()
        )
        widest = masks.orderBy(self._width().desc()).limit(_MAX_WIDEST_AGREE_SETS)
        return set(map(self._joined, widest.collect()))

    def rows_against(self, candidates: Sequence[Claim]) -> DataFrame | None:
        """Return all rows of violating groups, with the candidate index in ``SET_NO``, or None.

        The table is first reduced to two hashes per row and candidate, one for each side. Full
        rows are then fetched only for the few groups whose hashes show a violation.
        """
        violations = self._exposed_groups(candidates)
        return (
            None
            if violations.isEmpty()
            else self._rows_in(violations.select("_group"), candidates)
        )

    def refute(
        self, candidates: Sequence[Claim], groups: int = _GROUPS_PER_CANDIDATE
    ) -> set[int]:
        """Return agree sets that refute every invalid part of the candidates.

        One violating group is enough as a counterexample, so only about ``groups`` are sampled per
        candidate. If there are more, the candidate's unrefuted part is revalidated on all rows.
        """
        violations = self._exposed_groups(candidates)
        counts = dict(violations.groupBy(SET_NO).count().collect())
        if not counts:
            return set()
        strides = [
            counts.get(set_no, 0) // groups + 1 for set_no in range(len(candidates))
        ]
        is_sampled = pmod("_group", get(constant_array(strides, "bigint"), SET_NO)) == 0
        sampled_groups = broadcast(violations.filter(is_sampled).select("_group"))
        agree_sets = self._agreements(
            self._rows_in(sampled_groups, candidates), candidates
        )
        pruned = (
            candidate.despite(agree_sets)
            for candidate, stride in zip(candidates, strides)
            if stride > 1
        )
        remaining = [
            candidate for candidate in pruned if candidate.rhs or candidate.is_key
        ]
        return (
            agree_sets | self.refute(remaining, 2 * groups) if remaining else agree_sets
        )

    def _with_claim(
        self, replicated: DataFrame, candidates: Sequence[Claim]
    ) -> DataFrame:
        """Add the fields of the candidate selected by ``SET_NO`` and the LHS hash as ``_group``."""
        candidate_array = constant_array(
            [
                {"_lhs": self._flags(lhs), "_rhs": self._flags(rhs), "_is_key": is_key}
                for lhs, rhs, is_key in candidates
            ],
            "struct<_lhs: array<boolean>, _rhs: array<boolean>, _is_key: boolean>",
        )
        fields = {
            name: get(candidate_array[name], SET_NO)
            for name in ("_lhs", "_rhs", "_is_key")
        }
        return replicated.withColumns(fields).withColumn(
            "_group", self._combined("_lhs")
        )

    def _exposed_groups(self, candidates: Sequence[Claim]) -> DataFrame:
        """Return ``SET_NO`` and ``_group`` for every group that violates a candidate."""
        rows = replicate_per_set(
            self._table.withColumns(self._prints), len(candidates), self._n_rows
        )
        violations = (
            self._with_claim(rows, candidates)
            .withColumn("_value", self._combined("_rhs"))
            .groupBy(SET_NO, "_group")
            .agg(expr("min(_value) != max(_value) OR count_if(_is_key) > 1 AS breaks"))
            .filter("breaks")
            .select(SET_NO, "_group")
        )
        return materialize(
            materialize_in_small_partitions(violations, self._n_rows * len(candidates))
        )

    def _rows_in(self, groups: DataFrame, candidates: Sequence[Claim]) -> DataFrame:
        rows = replicate_per_set(self._table.withColumns(self._prints), len(candidates))
        return self._with_claim(rows, candidates).join(groups, "_group", "left_semi")

    def _agreements(self, rows: DataFrame, candidates: Sequence[Claim]) -> set[int]:
        """Return, per candidate, the intersection of its groups' agree sets and the widest ones."""
        key_cols = shared_key_columns(
            rows, [self.names(candidate.lhs) for candidate in candidates]
        )
        mask_sql = {
            word: " + ".join(
                f"if(min({c}) = max({c}), {1 << i}L, 0L)"
                for i, c in enumerate(hash_cols)
            )
            for word, hash_cols in self._words.items()
        }
        masks = (
            rows.withColumns(key_cols)
            .groupBy(SET_NO, *key_cols)
            .agg(
                count("*").alias("size"),
                *(expr(f"{mask_sql[w]} AS {w}") for w in mask_sql),
            )
            .filter("size > 1")
            .select(SET_NO, *mask_sql)
            .distinct()
        )
        common = masks.groupBy(SET_NO).agg(
            *(bit_and(word).alias(word) for word in mask_sql)
        )
        widest = top_n_per_group(
            masks, [SET_NO], [self._width().desc()], _AGREE_SETS_PER_CANDIDATE
        )
        return set(
            map(self._joined, common.unionByName(widest.drop("place")).collect())
        )

    def _flags(self, mask: int) -> list[bool]:
        return [bool(mask >> i & 1) for i in range(len(self.columns))]

    def _width(self) -> Column:
        return expr(" + ".join(f"bit_count({word})" for word in self._words))

    def _joined(self, row: Row) -> int:
        return sum(row[word] << i * _WORD_BITS for i, word in enumerate(self._words))

    def _combined(self, flags_col: str) -> Column:
        """Return a combined fingerprint of the columns selected by a boolean array column."""
        selected = (
            f"if({flags_col}[{i}], {c}, NULL)" for i, c in enumerate(self._prints)
        )
        return expr(f"xxhash64({', '.join(selected)})")
