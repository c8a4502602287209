"""Discover functional dependencies and keys from the data, without relying on declarations.

Testing every column set would shuffle a table hundreds of times. A single counterexample rules out
most sets, so the search first collects counterexamples cheaply, then uses Spark to validate only
the remaining candidates against the full table. Each pass yields new counterexamples for larger
sets (Papenbrock and Naumann, "A Hybrid Approach to Functional Dependency Discovery", 2016).
"""

from collections.abc import Callable, Iterable, Sequence
from fractions import Fraction
from functools import reduce
from itertools import permutations
from operator import and_

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, get

from seatledger.functions.literals import constant_array
from seatledger.functions.text import quote_identifiers
from seatledger.operators.agreements import Claim, FingerprintedTable
from seatledger.operators.column_sets import (
    SET_NO,
    ColumnSets,
    replicate_per_set,
    format_column_set,
)
from seatledger.operators.dependencies import measure_dependencies
from seatledger.operators.frames import from_records, ensure_parallelism
from seatledger.relations import Dependency, group_by_determinant


def _split_bits(mask: int) -> list[int]:
    return [1 << i for i in range(mask.bit_length()) if mask >> i & 1]


def _minimal_uncovered_sets(
    masks: Iterable[int], scope: int, max_size: int
) -> list[int]:
    """Return the minimal non-empty subsets of ``scope`` that are not contained in any mask."""
    candidates = _split_bits(scope)
    for mask in sorted(
        {mask & scope for mask in masks}, key=int.bit_count, reverse=True
    ):
        uncovered = [s for s in candidates if s & ~mask]
        covered = [s for s in candidates if not s & ~mask and s.bit_count() < max_size]
        extended = {s | bit for s in covered for bit in _split_bits(scope & ~mask)}
        candidates = uncovered + [e for e in extended if all(s & ~e for s in uncovered)]
    return sorted(candidates, key=lambda s: (s.bit_count(), s))


class DependencySearch:
    """Dependency discovery state for one table. Column sets are represented as bitmasks."""

    def __init__(self, df: DataFrame):
        self.table = FingerprintedTable(df)
        self.everything = self.table.mask(df.columns)
        self._agreements = self.table.hints()
        self._checked: set[int] = set()

    def closure(self, mask: int) -> int:
        """Return an upper bound on a set's attribute closure, exact once the set is checked."""
        return reduce(and_, self._agreements_on(mask), self.everything)

    def check(self, masks: Iterable[int]) -> None:
        """Validate each column set's closure and uniqueness against the full table."""
        claims = [
            Claim(lhs, self.closure(lhs) & ~lhs, is_key=not self._agreements_on(lhs))
            for lhs in sorted(set(masks) - self._checked)
        ]
        if claims:
            self._agreements |= self.table.refute(claims)
            self._checked.update(claim.lhs for claim in claims)

    def minimal_dependencies(
        self, scopes: Sequence[int], max_size: int
    ) -> list[tuple[int, int]]:
        """Return the (minimal determinant, dependent column) pairs contained in any one scope."""

        def get_candidates(size: int) -> set[tuple[int, int]]:
            return {
                (lhs, rhs)
                for scope in scopes
                for rhs in _split_bits(scope)
                for lhs in _minimal_uncovered_sets(
                    (a for a in self._agreements if not a & rhs), scope & ~rhs, size
                )
            }

        self._settle(lambda size: (lhs for lhs, _ in get_candidates(size)), max_size)
        return sorted(get_candidates(max_size))

    def key_within(self, scope: int) -> int:
        """Return a minimal key for ``scope``. All its dependencies must be discovered first."""
        key = scope
        for bit in reversed(_split_bits(scope)):
            if key != bit and not scope & ~self.closure(key & ~bit):
                key &= ~bit
        return key

    def minimal_keys(self) -> list[int]:
        """Return the minimal column sets that uniquely identify every row."""

        def get_candidates(size: int) -> list[int]:
            return _minimal_uncovered_sets(self._agreements, self.everything, size)

        self._settle(get_candidates, len(self.table.columns))
        return get_candidates(len(self.table.columns))

    def _settle(
        self, get_candidates: Callable[[int], Iterable[int]], max_size: int
    ) -> None:
        """Validate small candidates first, since their counterexamples prune many larger ones."""
        for size in range(1, max_size + 1):
            self.check(get_candidates(size))

    def _agreements_on(self, mask: int) -> list[int]:
        return [agree_set for agree_set in self._agreements if not mask & ~agree_set]


def attribute_closure(df: DataFrame, start_sets: ColumnSets) -> DataFrame:
    """Return the columns that each column set determines in the data, one row per ``attribute``."""
    search = DependencySearch(df)
    masks = {
        format_column_set(columns): search.table.mask(columns) for columns in start_sets
    }
    search.check(masks.values())
    records = [
        {"start_set": start_set, "attribute": attribute}
        for start_set, mask in masks.items()
        for attribute in search.table.names(search.closure(mask))
    ]
    return from_records(df.sparkSession, records, "start_set string, attribute string")


def discover_dependencies(df: DataFrame, max_size: int = 2) -> DataFrame:
    """Find the minimal functional dependencies with determinants of one to ``max_size`` columns."""
    search = DependencySearch(df)
    records = [
        {
            "lhs": format_column_set(search.table.names(lhs)),
            "rhs": format_column_set(search.table.names(rhs)),
            "lhs_size": lhs.bit_count(),
        }
        for lhs, rhs in search.minimal_dependencies([search.everything], max_size)
    ]
    return from_records(
        df.sparkSession, records, "lhs string, rhs string, lhs_size int"
    )


def discover_keys(df: DataFrame) -> DataFrame:
    """Find all minimal keys of any size. A key flagged ``has_nulls`` cannot be the primary key."""
    search = DependencySearch(df)
    has_nulls = df.selectExpr(
        *(f"any({c} IS NULL) AS {c}" for c in quote_identifiers(df.columns))
    ).first()
    records = [
        {
            "key_columns": format_column_set(key),
            "key_size": len(key),
            "has_nulls": any(has_nulls[column] for column in key),
        }
        for key in map(search.table.names, search.minimal_keys())
    ]
    schema = "key_columns string, key_size int, has_nulls boolean"
    return from_records(df.sparkSession, records, schema)


def _rows_to_fix_lower_bound(df: DataFrame) -> DataFrame:
    """Compute a lower bound on ``rows_to_fix`` per ordered column pair, without shuffling by value.

    Any repair of the table also repairs each batch, so the sum of the per-batch counts cannot
    exceed the count for the full table.
    """

    def compute_batch_bounds(batches):
        for batch in batches:
            codes = [
                column.dictionary_encode(null_encoding="encode")
                .indices.to_numpy()
                .astype("int64")
                for column in batch.columns
            ]
            n_rows, n_columns = batch.num_rows, len(codes)
            rows_to_fix = np.zeros((n_columns, n_columns), dtype="int64")
            for a, b in zip(*np.triu_indices(n_columns, 1)):
                pairs, counts = np.unique(
                    codes[a] * n_rows + codes[b], return_counts=True
                )
                for direction, lhs_codes in zip(
                    [(a, b), (b, a)], np.divmod(pairs, n_rows)
                ):
                    max_counts = np.zeros(n_rows, dtype="int64")
                    np.maximum.at(max_counts, lhs_codes, counts)
                    rows_to_fix[direction] = n_rows - max_counts.sum()
            lhs, rhs = np.nonzero(~np.eye(n_columns, dtype=bool))
            yield pa.record_batch(
                {
                    "a": lhs,
                    "b": rhs,
                    "size": np.full(len(lhs), n_rows),
                    "to_fix": rows_to_fix[lhs, rhs],
                }
            )

    return (
        ensure_parallelism(df)
        .mapInArrow(
            compute_batch_bounds, "a bigint, b bigint, size bigint, to_fix bigint"
        )
        .groupBy("a", "b")
        .agg(F.sum("size").alias("n_rows"), F.sum("to_fix").alias("rows_to_fix"))
    )


def find_approximate_dependencies(df: DataFrame, tolerance: float = 0.01) -> DataFrame:
    """Find single-column dependencies violated by at most a ``tolerance`` fraction of the rows.

    ``rows_to_fix`` is the minimum number of rows to remove for the dependency to hold. Candidates
    are pruned with a cheap lower bound, then the exact count is computed on the violating groups.
    """
    bounds = sorted(_rows_to_fix_lower_bound(df).collect())
    n_rows = bounds[0].n_rows if bounds else 0
    max_rows_to_fix = int(Fraction(str(tolerance)) * n_rows)
    pruned_pairs = {
        (pair.a, pair.b) for pair in bounds if pair.rows_to_fix > max_rows_to_fix
    }
    candidates = [
        Dependency((df.columns[a],), df.columns[b])
        for a, b in permutations(range(len(df.columns)), 2)
        if (a, b) not in pruned_pairs
    ]
    table = FingerprintedTable(df)
    groups = group_by_determinant(candidates)
    claims = [Claim(table.mask(lhs), table.mask(rhs)) for lhs, rhs in groups.items()]
    conflicting_rows = table.rows_against(claims) if claims else None
    if conflicting_rows is None:
        conflicting_rows = replicate_per_set(df, 0)
    indices_by_group = [
        [candidates.index((lhs, rhs)) for rhs in groups[lhs]] for lhs in groups
    ]
    candidate_index = explode(
        get(constant_array(indices_by_group, "array<int>"), SET_NO)
    )
    metrics = measure_dependencies(
        conflicting_rows.withColumn(SET_NO, candidate_index), candidates
    )
    return metrics.filter(col("rows_to_fix") <= max_rows_to_fix).selectExpr(
        "lhs", "rhs", f"{n_rows}L AS n_rows", "rows_to_fix"
    )
