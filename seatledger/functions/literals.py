"""Helpers for converting Python values to Spark literals."""

import json
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import from_json, lit


def string_literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def constant_array(values: Sequence, element_type: str) -> Column:
    """Build an array literal from numbers, strings, lists or dicts (structs).

    The values are passed as a single JSON string and constant-folded at planning time. Calling
    ``F.lit`` on the list would make one JVM call per element.
    """
    return from_json(lit(json.dumps(list(values))), f"array<{element_type}>")
