"""Quarantine tables that hold rejected input so it can be corrected and resubmitted."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from seatledger.sources.tables import StoredTable


class Quarantine:
    """Rejected ``rows``, each with a ``reason``, and the ``counts`` per reason."""

    def __init__(self, spark: SparkSession, quarantine_dir: str):
        self.rows = StoredTable(spark, f"{quarantine_dir}/rows")
        self.counts = StoredTable(spark, f"{quarantine_dir}/counts")

    def replace(self, rejected: DataFrame) -> None:
        self.rows.replace(rejected)
        self.counts.replace(
            self.rows.read().groupBy("reason").agg(count("*").alias("n_rows"))
        )
