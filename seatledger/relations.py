"""User-declared candidate keys and functional dependencies of a table."""

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

ColumnNames = str | Sequence[str]

FULL = "full"
PARTIAL = "partial"
TRANSITIVE = "transitive"


def as_columns(names: ColumnNames) -> tuple[str, ...]:
    """Normalize one or more column names to a deduplicated tuple."""
    return (names,) if isinstance(names, str) else tuple(dict.fromkeys(names))


class Dependency(NamedTuple):
    """A functional dependency: the ``lhs`` columns determine the ``rhs`` column."""

    lhs: tuple[str, ...]
    rhs: str


def group_by_determinant(
    dependencies: Iterable[Dependency],
) -> dict[tuple[str, ...], list[str]]:
    """Group dependent columns by determinant, merging determinants with the same column set."""
    canonical_lhs: dict[frozenset[str], tuple[str, ...]] = {}
    dependents_by_lhs: dict[tuple[str, ...], list[str]] = {}
    for lhs, rhs in dependencies:
        dependents = dependents_by_lhs.setdefault(
            canonical_lhs.setdefault(frozenset(lhs), lhs), []
        )
        if rhs not in dependents:
            dependents.append(rhs)
    return dependents_by_lhs


@dataclass(frozen=True)
class Relation:
    """The declared keys and dependencies of a table. The first key is the primary key."""

    keys: tuple[tuple[str, ...], ...]
    dependencies: tuple[Dependency, ...] = ()

    @classmethod
    def declare(
        cls,
        key: ColumnNames,
        dependencies: (
            Mapping[ColumnNames, ColumnNames]
            | Iterable[tuple[ColumnNames, ColumnNames]]
        ) = (),
        alternate_keys: Sequence[ColumnNames] = (),
    ) -> "Relation":
        """Build a relation from (determinant, dependents) pairs, dropping trivial dependencies."""
        pairs = (
            dependencies.items() if isinstance(dependencies, Mapping) else dependencies
        )
        grouped = group_by_determinant(
            Dependency(as_columns(lhs), rhs)
            for lhs, dependents in pairs
            for rhs in as_columns(dependents)
            if rhs not in as_columns(lhs)
        )
        keys = tuple(as_columns(names) for names in (key, *alternate_keys))
        if not all((*keys, *grouped)):
            raise ValueError("a key or determinant needs at least one column")
        return cls(
            keys, tuple(Dependency(lhs, rhs) for lhs in grouped for rhs in grouped[lhs])
        )

    @property
    def key(self) -> tuple[str, ...]:
        return self.keys[0]

    @property
    def prime_columns(self) -> tuple[str, ...]:
        """The columns that belong to at least one candidate key."""
        return as_columns([column for key in self.keys for column in key])

    @property
    def columns(self) -> tuple[str, ...]:
        """All columns referenced by a key or dependency."""
        dependency_columns = [
            column for lhs, rhs in self.dependencies for column in (*lhs, rhs)
        ]
        return as_columns([*self.prime_columns, *dependency_columns])

    def kinds(self) -> dict[Dependency, str]:
        """Classify each dependency of a non-key column as full, partial or transitive."""
        return {
            dependency: self._kind(set(dependency.lhs))
            for dependency in self.dependencies
            if dependency.rhs not in self.prime_columns
        }

    @property
    def in_third_normal_form(self) -> bool:
        return all(kind == FULL for kind in self.kinds().values())

    def _kind(self, determinant: set[str]) -> str:
        if any(determinant >= set(key) for key in self.keys):
            return FULL
        return (
            PARTIAL if any(determinant < set(key) for key in self.keys) else TRANSITIVE
        )
