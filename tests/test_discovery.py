"""Tests for functional dependency and key discovery against a brute-force search."""

import random

import pytest
from seatledger.operators.discovery import discover_dependencies, discover_keys
from seatledger.queries import normalization
from seatledger.schemas import WIDE
from tests import brute_force
from tests.helpers import assert_rows, collect_records


def expected_dependency_rows(rows, columns, max_size):
    return [
        {"lhs": ",".join(lhs), "rhs": rhs, "lhs_size": len(lhs)}
        for lhs, rhs in brute_force.minimal_dependencies(rows, columns, max_size)
    ]


def expected_key_rows(rows, columns):
    return [
        {
            "key_columns": ",".join(key),
            "key_size": len(key),
            "has_nulls": any(None in brute_force.values_of(row, key) for row in rows),
        }
        for key in brute_force.minimal_keys(rows, columns)
    ]


def assert_lossless_bcnf(tables, rows, columns):
    """Assert that the (rows, key) pairs in ``tables`` form a lossless BCNF decomposition."""
    for table, key in tables:
        table_columns = list(table[0])
        assert key in brute_force.minimal_keys(table, table_columns)
        for lhs, _ in brute_force.minimal_dependencies(
            table, table_columns, len(table_columns)
        ):
            assert brute_force.count_distinct(table, lhs) == len(table)
    joined = brute_force.natural_join([table for table, _ in tables])
    assert len(joined) == brute_force.count_distinct(rows, columns)
    assert brute_force.count_distinct(joined + rows, columns) == len(joined)


def test_discovers_wide_table_dependencies(spark, dataset):
    expected = expected_dependency_rows(dataset.rows("wide_seats"), WIDE.columns, 2)
    assert_rows(normalization.fd_discovery(spark, dataset.folder), expected)


def test_discovers_candidate_keys_of_stored_tables(spark, dataset):
    expected = [
        {"relation": name, **key}
        for name in ("flights", "reservations", "check_in")
        for rows in [dataset.rows(name)]
        for key in expected_key_rows(rows, list(rows[0]))
    ]
    assert_rows(normalization.candidate_key_discovery(spark, dataset.folder), expected)


def test_wide_table_bcnf_decomposition_is_lossless(spark, sample):
    tables = {}
    for row in collect_records(normalization.bcnf_decomposition(spark, sample.folder)):
        key = tuple(row["key_columns"].split(","))
        projected_row = {
            column: row[column] for column in row["table_columns"].split(",")
        }
        tables.setdefault(row["table_name"], ([], key))[0].append(projected_row)
    assert len(tables) > 3
    assert_lossless_bcnf(tables.values(), sample.rows("wide_seats"), WIDE.columns)


def test_table_with_duplicate_rows_has_no_key(spark):
    assert discover_keys(
        spark.createDataFrame([(1, 2), (1, 2), (3, 4)], "a int, b int")
    ).isEmpty()
