"""Scratch space for intermediate results, on storage that survives executor loss."""

import tempfile
import uuid
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

SCRATCH_CONFIG_KEY = "spark.checkpoint.dir"


def get_scratch_root(spark: SparkSession) -> str:
    """Return this application's scratch directory under the shared checkpoint directory.

    A checkpoint directory must be configured unless Spark is running in local mode.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(SCRATCH_CONFIG_KEY, None) or sc.getCheckpointDir()
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                f"set {SCRATCH_CONFIG_KEY} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="seatledger-"))
        checkpoint_dir = sc.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/seatledger-{sc.applicationId}"


def generate_unique_name(prefix: str) -> str:
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the scratch directory."""
    return f"{get_scratch_root(spark)}/{generate_unique_name(prefix)}"


def materialize(df: DataFrame) -> DataFrame:
    """Write a DataFrame to Parquet in the scratch directory and read it back.

    This truncates the lineage and freezes nondeterministic values. Unlike a cache, the result
    survives executor loss and gives downstream plans column pruning and accurate size statistics.
    """
    spark = df.sparkSession
    path = new_scratch_path(spark, "step")
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_settings(
    df: DataFrame, settings: Mapping[str, object]
) -> DataFrame:
    """Materialize a DataFrame with config overrides isolated from the session's other actions."""
    spark = df.sparkSession
    view_name = generate_unique_name("step")
    path = new_scratch_path(spark, "step")
    isolated_session = spark.newSession()
    inherited_settings = dict(
        spark.conf.getAll.items() - isolated_session.conf.getAll.items()
    )
    for config_key, value in {**inherited_settings, **settings}.items():
        isolated_session.conf.set(config_key, str(value))
    df.createGlobalTempView(view_name)
    try:
        global_temp_db = spark.conf.get("spark.sql.globalTempDatabase")
        isolated_session.table(f"{global_temp_db}.{view_name}").write.parquet(path)
    finally:
        spark.catalog.dropGlobalTempView(view_name)
    return spark.read.schema(df.schema).parquet(path)


def materialize_narrow(df: DataFrame) -> DataFrame:
    """Materialize a narrow DataFrame, such as IDs and counts, as one file per core.

    Shuffle partitions are sized for wide rows. Without repartitioning, a narrow table would produce
    thousands of small files, each costing more to commit and open than to read.
    """
    return materialize(df.repartition(df.sparkSession.sparkContext.defaultParallelism))
