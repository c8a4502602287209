"""Tests for declared relations and normal form checks on tables other than the wide table."""

import pytest

from seatledger import Dependency, Relation
from seatledger.operators import dependencies, profiling
from seatledger.operators.profiling import compare_rows

ORDERS = Relation.declare(
    key=("OrderID", "item"),
    dependencies=[
        ("OrderID", "customer_id"),
        ("customer_id", "home town"),
        (("OrderID", "item"), "amount"),
        ("OrderID", "day"),
    ],
)


@pytest.fixture
def orders(spark):
    rows = [
        (0, 1, "pen", 7, "Oslo", 3, 1, "gift"),
        (1, 1, "ink", 7, "Oslo", 1, 1, None),
        (2, 2, "pen", 8, None, 5, 2, None),
        (3, 3, "pad", 7, "Oslo", 2, 2, None),
    ]
    schema = """line int, OrderID int, item string, customer_id int, `home town` string,
        amount int, day int, note string"""
    return spark.createDataFrame(rows, schema)


def test_dependencies_are_classified_against_the_key():
    assert ORDERS.kinds() == {
        Dependency(("OrderID",), "customer_id"): "partial",
        Dependency(("OrderID",), "day"): "partial",
        Dependency(("customer_id",), "home town"): "transitive",
        Dependency(("OrderID", "item"), "amount"): "full",
    }


def test_prime_attribute_dependent_does_not_violate_3nf():
    addresses = Relation.declare(
        ("city", "street"), {"zip": "city"}, [("zip", "street")]
    )
    assert addresses.in_third_normal_form


def test_validates_dependencies_with_composite_determinants(orders):
    declared = [
        Dependency(("customer_id", "day"), "OrderID"),
        Dependency(("day",), "home town"),
    ]
    assert sorted(
        map(tuple, dependencies.validate_dependencies(orders, declared).collect())
    ) == [
        ("customer_id,day", "OrderID", 3, 0, 1, True),
        ("day", "home town", 2, 1, 1, False),
    ]
    violations_df = dependencies.find_violating_rows(orders, declared, "line")
    assert [tuple(row) for row in violations_df.collect()] == [
        (3, "day", "home town", 2)
    ]


def test_arrays_maps_and_structs_are_not_atomic(spark):
    df = spark.sql(
        """VALUES (1, array(), map('a', 1), named_struct('x', 1), '[1, 2]'),
            (2, array(1), NULL, NULL, 'a,b'), (3, NULL, NULL, NULL, NULL) AS t(id, l, m, r, text)"""
    )
    result = profiling.check_atomic_values(df).select("column_name", "non_atomic_rows")
    assert dict(result.collect()) == {"id": 0, "l": 2, "m": 1, "r": 1, "text": 0}
    summary = profiling.check_first_normal_form(df, ["id"]).first()
    assert tuple(summary) == (0, 0, 2, False, "Non-regular values found.")
