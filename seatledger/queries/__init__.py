"""Predefined queries over a dataset directory, each taking ``(spark, data_dir)``.

Each ``*_sql`` module holds the DuckDB reference SQL used to test the matching query module.
Queries that persist data write to a new directory under ``spark.checkpoint.dir``.
"""

from collections.abc import Callable
from importlib import import_module
from inspect import getmembers, isfunction

from pyspark.sql import DataFrame, SparkSession

TOPICS = (
    "files",
    "bookings",
    "seating",
    "reports",
    "audits",
    "normalization",
    "changes",
    "estimates",
    "streams",
)


def all_queries() -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return all predefined queries, keyed by name."""
    return {
        name: function
        for module in (import_module(f"{__name__}.{topic}") for topic in TOPICS)
        for name, function in getmembers(module, isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
