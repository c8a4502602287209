"""Run a user-supplied SELECT statement against a set of named tables."""

import re
from collections.abc import Mapping

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from seatledger.functions.text import quote_identifier

COMMENT_PATTERN = r"--[^\n]*+|/\*.*?\*/"
_QUOTED_PATTERN = (
    r"""\b[rR](?:'[^']*'|"[^"]*")|'(?:\\.|[^'\\])*'|"(?:\\.|[^"\\])*"|`[^`]*`"""
)
_STATEMENT_PATTERN = re.compile(rf"(?s)(?:{COMMENT_PATTERN}|{_QUOTED_PATTERN}|[^;])*+")


class StatementError(ValueError):
    """Raised when a statement is rejected. No table is modified."""


def parse_statement_kind(spark: SparkSession, statement: str) -> str:
    """Parse a standalone statement without executing it and return its root plan node's name."""
    try:
        return (
            spark._jsparkSession.sessionState()
            .sqlParser()
            .parsePlan(statement)
            .nodeName()
        )
    except AnalysisException as error:
        raise StatementError(error.getMessage() or str(error)) from error


def strip_terminator(statement: str) -> str:
    """Remove a statement's trailing semicolons and any comments that follow them."""
    return _STATEMENT_PATTERN.match(statement)[0]


def run_select(
    spark: SparkSession, tables: Mapping[str, DataFrame], statement: str
) -> DataFrame:
    """Return a DataFrame for a query that can reference each of ``tables`` by name.

    The statement must parse on its own. It is then wrapped in a query that exposes the tables as
    common table expressions (CTEs). These do not shadow session views afterwards, and the wrapper
    accepts only queries, so the statement cannot modify a table.
    """
    parse_statement_kind(spark, statement)
    bindings = {f"table_{i}": df for i, df in enumerate(tables.values())}
    ctes = ", ".join(
        f"{quote_identifier(name)} AS (TABLE {{{placeholder}}})"
        for name, placeholder in zip(tables, bindings)
    )
    query = strip_terminator(statement)
    if tables:
        query = query.replace("{", "{{").replace("}", "}}")
    try:
        return spark.sql(f"{'WITH' if tables else ''} {ctes} (\n{query}\n)", **bindings)
    except AnalysisException as error:
        raise StatementError(error.getMessage() or str(error)) from error
