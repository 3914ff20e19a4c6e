"""Checkpointing and caching of intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which all executors must be able to access.

    It may be unset only in local mode, in which case a temporary directory is created.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="tremorcast-")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir.rstrip("/")


def fresh_folder(spark: SparkSession) -> str:
    """Return a unique, unused path under the shared directory."""
    return f"{get_shared_folder(spark)}/run-{uuid.uuid4().hex}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint `rows` to the shared directory, truncating the lineage."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_aggregates(rows: DataFrame, *agg_exprs: Column) -> tuple:
    """Checkpoint `rows` and return the DataFrame followed by the values of `agg_exprs`."""
    # An `Observation` would avoid the extra job, but in Spark 4.1 it makes the session
    # unserialisable, which breaks scoring for newly fitted MLlib models with a training summary.
    checkpointed_df = checkpoint(rows)
    return checkpointed_df, *checkpointed_df.agg(*agg_exprs).first()


def drop_size_estimates(checkpointed_df: DataFrame) -> DataFrame:
    """Drop a checkpointed DataFrame's size estimate, for use in iterative self-joins.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    The number of digits would therefore grow exponentially until planning outlasted execution.
    """
    spark = checkpointed_df.sparkSession
    jdf = checkpointed_df._jdf
    internal_rdd = jdf.queryExecution().toRdd()
    rebuilt_jdf = spark._jsparkSession.internalCreateDataFrame(
        internal_rdd, jdf.schema(), False
    )
    return DataFrame(rebuilt_jdf, spark)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist `rows` for the duration of a `with` block, e.g. to write to multiple sinks.

    Lineage is preserved, so partitions cached on a lost executor are recomputed.
    """
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
