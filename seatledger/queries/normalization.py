"""Queries for functional dependencies, normal forms and decomposition."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from seatledger.concurrency import run_together
from seatledger.operators import decomposition, dependencies, discovery, profiling
from seatledger.operators.column_sets import format_column_set
from seatledger.operators.frames import union_with_label
from seatledger.operators.majorities import repair_dependencies
from seatledger.queries import inputs
from seatledger.relations import Relation
from seatledger.schemas import FLIGHT_KEY, NORMALIZED_NAMES, WIDE, WIDE_RELATION
from seatledger.sources.dataset import read_table, read_tables

DECLARED_RELATIONS = {
    "wide_seats": WIDE_RELATION,
    "reservations": Relation.declare(
        key=("flight_id", "seat_num"),
        dependencies={
            "flight_id": "travel_date",
            "seat_num": "class",
            "passenger_id": ("flight_id", "travel_date"),
        },
    ),
    "passenger": Relation.declare(
        key="passenger_id",
        dependencies={"passenger_id": "flight_id", "flight_id": FLIGHT_KEY},
    ),
    "flights": Relation.declare(
        key="flight_id",
        dependencies={"flight_id": ("source", "destination", "travel_date")},
    ),
}
CLOSURE_START_SETS = [
    *((column,) for column in WIDE_RELATION.key),
    FLIGHT_KEY,
    WIDE_RELATION.key,
]


def _audit_declared_relations(
    spark: SparkSession,
    data_dir: str,
    audit: Callable[[DataFrame, Relation], DataFrame],
) -> DataFrame:
    results = {
        name: audit(read_table(spark, data_dir, name), relation)
        for name, relation in DECLARED_RELATIONS.items()
    }
    return union_with_label(results, "relation")


def fd_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the wide table against each of its declared functional dependencies."""
    wide_df = inputs.read_wide_table(spark, data_dir)
    return dependencies.validate_dependencies(wide_df, WIDE_RELATION.dependencies)


def fd_violation_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find rows that conflict with the first row sharing their determinant value."""
    wide_df = read_table(spark, data_dir, "wide_seats")
    return dependencies.find_violating_rows(
        wide_df, WIDE_RELATION.dependencies, "line_no"
    )


def attribute_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the closure of each ID, the flight key and the full key in the wide table."""
    return discovery.attribute_closure(
        inputs.read_wide_table(spark, data_dir), CLOSURE_START_SETS
    )


def partial_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the declared partial dependencies with their validation metrics."""
    return _audit_declared_relations(spark, data_dir, dependencies.partial_dependencies)


def transitive_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each declared dependency of a non-key column as full, partial or transitive."""
    return _audit_declared_relations(
        spark, data_dir, dependencies.classify_dependencies
    )


def second_and_third_normal_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each relation for 2NF and 3NF and count the violations confirmed by the data."""
    return _audit_declared_relations(spark, data_dir, dependencies.higher_normal_forms)


def fd_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover minimal dependencies in the wide table with one- or two-column determinants."""
    return discovery.discover_dependencies(
        inputs.read_wide_table(spark, data_dir), max_size=2
    )


def near_dependencies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find approximate dependencies between column pairs, with at most 1% violating rows."""
    return discovery.find_approximate_dependencies(
        inputs.read_wide_table(spark, data_dir), tolerance=0.01
    )


def candidate_key_discovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Discover all candidate keys of the flights, reservations and check-in tables."""
    table_names = ("flights", "reservations", "check_in")
    tasks = (
        partial(discovery.discover_keys, df)
        for df in read_tables(spark, data_dir, *table_names)
    )
    return union_with_label(
        dict(zip(table_names, run_together(spark, *tasks))), "relation"
    )


def decompose_relation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decompose the wide table into one table per determinant plus a link table, and union them."""
    tables = {
        name: df
        for name, (df, _) in inputs.build_normalized_tables(spark, data_dir).items()
    }
    return union_with_label(tables, "table_name").select("table_name", *WIDE.columns)


def lossless_join_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count lost and spurious rows per flight after decomposing and rejoining the wide table."""
    rejoined_df = decomposition.rejoin(inputs.build_normalized_tables(spark, data_dir))
    return profiling.compare_rows(
        inputs.read_wide_table(spark, data_dir), rejoined_df, by=["flight_id"]
    )


def bcnf_decomposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Losslessly decompose the wide table into Boyce-Codd normal form and union the results.

    Each row is labeled with its table's name, columns and key. Columns outside that table are null.
    """
    fragments = decomposition.decompose_to_bcnf(
        inputs.read_wide_table(spark, data_dir), NORMALIZED_NAMES
    )
    tables = {
        name: df.withColumns(
            {
                "table_columns": lit(format_column_set(df.columns)),
                "key_columns": lit(format_column_set(key)),
            }
        )
        for name, (df, key) in fragments.items()
    }
    combined_df = union_with_label(tables, "table_name")
    return combined_df.select(
        "table_name", "table_columns", "key_columns", *WIDE.columns
    )


def fd_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the wide table's dependent columns using the most frequent value per determinant."""
    # A booking may be split across cabins, so its rows can have different classes.
    enforced_fds = [
        dependency
        for dependency in WIDE_RELATION.dependencies
        if dependency.rhs != "class"
    ]
    result = repair_dependencies(
        read_table(spark, data_dir, "wide_seats"), enforced_fds, "line_no"
    )
    inputs.create_scratch_table(spark, "changed_cells").replace(result.changed_cells)
    return result.rows
