"""SparkSession configuration and partition sizing."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

# Target number of narrow rows for one task to sort or aggregate in memory.
ROWS_PER_TASK = 500_000

_SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"
_DEFAULT_CONFIG = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.checkpoint.compress": "true",
    # Without this, a long-running stream would accumulate checkpoints indefinitely.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # Capturing a Python call site per column expression makes plan building several times slower.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Model training and streams rerun the same plans. With a larger codegen cache and a class
    # loader shared by all streams, each generated class is compiled and warmed up only once.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
}


def build_session(
    master: str | None = None, config: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession. The library also works with any caller-provided session."""
    builder = SparkSession.builder.appName("tremorcast")
    if master:
        builder = builder.master(master)
    return builder.config(map={**_DEFAULT_CONFIG, **(config or {})}).getOrCreate()


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured shuffle partition count, falling back to the default parallelism."""
    configured = spark.conf.get(_SHUFFLE_PARTITIONS, None)
    if configured and configured.isdigit():
        return int(configured)
    return spark.sparkContext.defaultParallelism


def get_partition_count(spark: SparkSession, row_count: int) -> int:
    """Return a partition count that gives each task at most `ROWS_PER_TASK` rows.

    The result is the smallest sufficient multiple of `get_shuffle_partitions`.
    """
    shuffle_partitions = get_shuffle_partitions(spark)
    return shuffle_partitions * max(
        1, -(-row_count // (shuffle_partitions * ROWS_PER_TASK))
    )
