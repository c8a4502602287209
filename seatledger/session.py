"""Spark session creation and tuning helpers."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import SparkSession

SETTINGS = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Split skewed join partitions even if the next aggregation then needs an extra shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # The jobs share many stages, whose generated code would overflow the default codegen cache.
    "spark.sql.codegen.cache.maxEntries": "1000",
    # Recording a Python call site for every column expression dominates planning time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
}

_ARROW_BATCH_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
_MAX_ARROW_BATCH_BYTES = 2 << 20


def create_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. These settings affect only performance, never results."""
    builder = SparkSession.builder.appName("seatledger")
    if master:
        builder = builder.master(master)
    return builder.config(map={**SETTINGS, **(settings or {})}).getOrCreate()


@contextmanager
def default_setting(
    spark: SparkSession, config_key: str, value: object
) -> Iterator[None]:
    """Temporarily set a Spark config value, unless the session already sets it."""
    if spark.conf.get(config_key, None) is not None:
        yield
        return
    spark.conf.set(config_key, str(value))
    try:
        yield
    finally:
        spark.conf.unset(config_key)


def limit_arrow_batch_size(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily cap Arrow batches at a few megabytes. A single larger value is not split.

    The executor and its Python worker hold several off-heap copies of each batch.
    The Spark action must run inside this context.
    """
    return default_setting(spark, _ARROW_BATCH_CONFIG_KEY, _MAX_ARROW_BATCH_BYTES)


def set_session_arrow_batch_limit(spark: SparkSession) -> None:
    """Apply ``limit_arrow_batch_size`` session-wide, for when the caller triggers the action."""
    if spark.conf.get(_ARROW_BATCH_CONFIG_KEY, None) is None:
        spark.conf.set(_ARROW_BATCH_CONFIG_KEY, str(_MAX_ARROW_BATCH_BYTES))


def limit_listing_parallelism(spark: SparkSession) -> AbstractContextManager[None]:
    """Limit file listing to one task per core instead of Spark's default of one per path."""
    config_key = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    return default_setting(spark, config_key, spark.sparkContext.defaultParallelism)


@contextmanager
def small_files_together(spark: SparkSession) -> Iterator[None]:
    """Pack small files into scan partitions by actual size by lowering Spark's 4 MB open cost.

    Each task then reads many files, so ``limit_arrow_batch_size`` is applied too. The action that
    reads the files must run inside this context.
    """
    with default_setting(
        spark, "spark.sql.files.openCostInBytes", 16 << 10
    ), limit_arrow_batch_size(spark):
        yield
