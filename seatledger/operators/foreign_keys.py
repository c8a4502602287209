"""Foreign key discovery for databases with no declared foreign keys."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, expr, get

from seatledger.functions.literals import constant_array
from seatledger.functions.text import quote_identifiers
from seatledger.operators.frames import ensure_parallelism, union_all


def discover_foreign_keys(
    tables: Mapping[str, DataFrame],
    primary_keys: Mapping[str, str],
    tolerance: float = 0.05,
    min_coverage: float = 0.5,
) -> DataFrame:
    """Find the columns that reference another table's primary key.

    ``primary_keys`` maps each table to its key column. Up to a ``tolerance`` fraction of a column's
    non-null rows may be orphans. Small integers can match any id range by chance, so a column must
    also reference at least a ``min_coverage`` fraction of the keys.

    To avoid pairwise joins, all values are grouped once into an inverted index from value to
    columns (Kruse et al., "Scaling Out the Discovery of Inclusion Dependencies", 2015).
    """
    key_types = {
        dict(tables[name].dtypes)[column] for name, column in primary_keys.items()
    }
    columns, unpivoted_dfs = [], []
    for name, df in tables.items():
        table_columns = [
            (name, column, dtype) for column, dtype in df.dtypes if dtype in key_types
        ]
        values_sql = ", ".join(
            f"string({c})"
            for c in quote_identifiers(column for _, column, _ in table_columns)
        )
        exploded = ensure_parallelism(df).selectExpr(
            f"posexplode(array({values_sql})) AS (place, value)"
        )
        unpivoted_dfs.append(
            exploded.selectExpr(f"place + {len(columns)} AS column_no", "value")
        )
        columns += table_columns
    target_indices = [
        [
            index
            for index, (key_table, key, key_type) in enumerate(columns)
            if primary_keys.get(key_table) == key
            and key_table != table
            and key_type == dtype
        ]
        for table, _, dtype in columns
    ]

    inverted_index = (
        union_all(unpivoted_dfs)
        .filter("value IS NOT NULL")
        .groupBy("value", "column_no")
        .count()
        .groupBy("value")
        .agg(
            expr("map_from_entries(collect_list(struct(column_no, count))) AS rows_in")
        )
    )
    # Also pair each column with itself to get its distinct count.
    paired_indices = constant_array(
        [[i, *targets] for i, targets in enumerate(target_indices)], "array<int>"
    )
    pair_stats = (
        inverted_index.select(
            "rows_in", explode("rows_in").alias("column_no", "n_rows")
        )
        .withColumn("key_no", explode(get(paired_indices, "column_no")))
        .groupBy("column_no", "key_no")
        .agg(
            expr("sum(n_rows) AS filled_rows"),
            expr("sum(if(rows_in[key_no] IS NULL, n_rows, 0)) AS orphan_rows"),
            expr("count(rows_in[key_no]) AS keys_used"),
        )
        .selectExpr("*", "max(keys_used) OVER (PARTITION BY key_no) AS n_keys")
        .selectExpr("*", "try_divide(keys_used, n_keys) AS share")
    )
    qualified_names = constant_array(
        [[table, column] for table, column, _ in columns], "array<string>"
    )
    column = get(qualified_names, "column_no")
    key = get(qualified_names, "key_no")
    return pair_stats.filter(
        f"column_no != key_no AND orphan_rows <= {tolerance} * filled_rows "
        f"AND share >= {min_coverage}"
    ).select(
        column[0].alias("relation"),
        column[1].alias("column_name"),
        key[0].alias("key_relation"),
        key[1].alias("key_column"),
        "filled_rows",
        "orphan_rows",
        col("share").alias("key_coverage"),
    )
