"""Run SELECT, INSERT and DELETE statements on stored tables with primary key enforcement.

Spark SQL does not enforce keys and cannot delete from Parquet. Once Spark has parsed the original
DML statement, this module extracts the target and submits the values or predicate as a query.
"""

import logging
import re
from collections.abc import Iterable, Iterator, Mapping
from dataclasses import dataclass

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from seatledger.functions.text import quote_identifiers, quote_identifier
from seatledger.operators.profiling import PrimaryKeyError, require_primary_key
from seatledger.operators.sql import (
    COMMENT_PATTERN,
    StatementError,
    run_select,
    parse_statement_kind,
    strip_terminator,
)
from seatledger.plans.bulk_load import overlong_column
from seatledger.sources.namespace import Namespace
from seatledger.sources.scratch import materialize

log = logging.getLogger(__name__)

_SEPARATOR_PATTERN = rf"(?>\s|{COMMENT_PATTERN})*+"
_TABLE_PATTERN = r"`?(?P<table>\w++)`?"
_INSERT_PATTERN = re.compile(
    rf"(?is){_SEPARATOR_PATTERN}INSERT{_SEPARATOR_PATTERN}INTO{_SEPARATOR_PATTERN}(?:TABLE\b{_SEPARATOR_PATTERN})?{_TABLE_PATTERN}{_SEPARATOR_PATTERN}"
    rf"(?:\((?!{_SEPARATOR_PATTERN}(?:SELECT|VALUES|WITH|TABLE|FROM)\b)(?P<columns>[^()]*)\))?(?P<query>.*)"
)
_DELETE_PATTERN = re.compile(
    rf"(?is){_SEPARATOR_PATTERN}DELETE{_SEPARATOR_PATTERN}FROM{_SEPARATOR_PATTERN}{_TABLE_PATTERN}{_SEPARATOR_PATTERN}(?:AS\b{_SEPARATOR_PATTERN})?"
    rf"(?P<alias>(?!WHERE\b)\w++|`[^`]*`|){_SEPARATOR_PATTERN}(?:WHERE\b(?P<condition>.+))?"
)


@dataclass(frozen=True)
class StatementResult:
    """Result of a statement: query ``rows``, an ``affected`` row count, or an ``error``."""

    statement: str
    rows: DataFrame | None = None
    affected: int | None = None
    error: str | None = None

    @property
    def accepted(self) -> bool:
        return self.error is None


def _resolve_identifier(name: str, candidates: Iterable[str], object_type: str) -> str:
    """Resolve a case-insensitive SQL identifier to its declared name."""
    canonical_names = {candidate.lower(): candidate for candidate in candidates}
    name = name.strip().strip("`")
    if name.lower() not in canonical_names:
        raise StatementError(f"there is no {object_type} {name}")
    return canonical_names[name.lower()]


class StatementSession:
    """Executes SQL statements against the tables in a namespace.

    Accepted changes are persisted before ``execute`` returns. Rejected statements have no effect.
    ``titles`` maps stored column names to the aliases used in statements, such as export headers.
    """

    def __init__(self, namespace: Namespace, titles: Mapping[str, str] | None = None):
        self.namespace = namespace
        self.titles = dict(titles or {})
        self.definitions = {
            name: namespace.definition(name) for name in namespace.table_names()
        }

    def run(self, statements: Iterable[str]) -> Iterator[StatementResult]:
        """Lazily execute each non-blank statement, continuing past any that are rejected."""
        return (
            self.execute(statement) for statement in statements if statement.strip()
        )

    def execute(self, statement: str) -> StatementResult:
        try:
            kind = parse_statement_kind(self.namespace.spark, statement)
            sql_text = strip_terminator(statement)
            if kind == "InsertIntoStatement" and (
                insert_match := _INSERT_PATTERN.fullmatch(sql_text)
            ):
                return StatementResult(
                    statement, affected=self._insert(**insert_match.groupdict())
                )
            if kind == "DeleteFromTable" and (
                delete_match := _DELETE_PATTERN.fullmatch(sql_text)
            ):
                return StatementResult(
                    statement, affected=self._delete(**delete_match.groupdict())
                )
            return StatementResult(statement, rows=self._select(statement))
        except (
            StatementError,
            PrimaryKeyError,
            PySparkException,
            Py4JJavaError,
        ) as error:
            log.info("refused %r: %s", statement, error)
            return StatementResult(statement, error=str(error))

    def _select(self, query: str) -> DataFrame:
        tables = {
            name: self.namespace.read(name).withColumnsRenamed(self.titles)
            for name in self.definitions
        }
        return run_select(self.namespace.spark, tables, query)

    def _insert(self, table: str, columns: str | None, query: str) -> int:
        name = _resolve_identifier(table, self.definitions, "table")
        definition = self.definitions[name]
        columns_by_alias = {
            self.titles.get(column, column): column for column in definition.columns
        }
        target_aliases = (
            re.sub(f"(?s){COMMENT_PATTERN}", "", columns).split(",")
            if columns
            else columns_by_alias
        )
        target_columns = [
            columns_by_alias[_resolve_identifier(alias, columns_by_alias, "column")]
            for alias in target_aliases
        ]
        values_df = self._select(query)
        if (
            not len(values_df.columns)
            == len(target_columns)
            == len(set(target_columns))
        ):
            raise StatementError(
                f"give one value each for different columns: {', '.join(target_columns)}"
            )
        null_defaults = {
            column: lit(None)
            for column in definition.columns
            if column not in target_columns
        }
        cast_exprs = [
            col(quote_identifier(field.name)).cast(field.dataType)
            for field in definition.schema
        ]
        insert_df = materialize(
            values_df.toDF(*target_columns)
            .withColumns(null_defaults)
            .select(cast_exprs)
        )

        row_count, oversized_column = insert_df.agg(
            count("*"), F.min(overlong_column(definition))
        ).first()
        if oversized_column:
            raise StatementError(f"a value is too long for {name}.{oversized_column}")
        if definition.key:
            new_keys = insert_df.select(quote_identifiers(definition.key))
            conflicts_df = self.namespace.read(name).join(
                new_keys, list(definition.key), "left_semi"
            )
            combined_keys = new_keys.union(
                conflicts_df.select(quote_identifiers(definition.key))
            )
            require_primary_key(combined_keys, definition.key, name)
        self.namespace.table(name).append(insert_df)
        self.namespace.register(name)
        return row_count

    def _delete(self, table: str, alias: str, condition: str | None) -> int:
        name = _resolve_identifier(table, self.definitions, "table")
        retain_predicate = (
            f"CASE WHEN ({condition or 'true'}\n) THEN false ELSE true END"
        )
        retain_query = (
            f"SELECT * FROM {quote_identifier(name)} {alias} WHERE {retain_predicate}"
        )
        original_df = self.namespace.read(name)
        staged = self.namespace.table(name).stage(
            self._select(retain_query).toDF(*original_df.columns)
        )
        self.namespace.publish(name, staged, self.definitions[name])
        return original_df.count() - self.namespace.read(name).count()
