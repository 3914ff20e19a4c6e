"""Publish scored months to the serving table, and export and import key-value cells."""

from collections.abc import Iterator
from contextlib import contextmanager, nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators.cells import Decoding, decode_rows, encode_cells
from tremorcast.operators.serving import (
    filter_consistent_rows,
    range_partition_by_key,
    compute_key_stats,
    key_unique_rows,
    merge_by_key,
    find_rejected_rows,
    build_serving_rows,
)
from tremorcast.schema import (
    COUNT,
    EXPORTED_CELLS,
    KEY,
    LABEL,
    MAX_MAG,
    MEASURES,
    PROB,
    SERVING,
)
from tremorcast.session import get_partition_count
from tremorcast.sources.batched import KeyedTable
from tremorcast.sources.catalog import (
    get_bucket_count,
    validate_schema,
    conform,
    get_current_version,
    replace_table,
)
from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.local import create_local_dataframe
from tremorcast.sources.scratch import cached


def create_serving_table(spark: SparkSession, table: str) -> None:
    """Create an empty five-column serving table if it does not exist.

    The table is bucketed by row key, so a point lookup reads one file and a join with search
    requests does not shuffle it.
    """
    if not spark.catalog.tableExists(table):
        replace_table(
            create_local_dataframe(spark, [], SERVING), table, bucketed_by="rowkey"
        )


def publish(
    spark: SparkSession, scored_table: str, serving_table: str, quarantine_table: str
) -> None:
    """Overwrite an existing serving table with the keyed rows of a scored table.

    The target's definition is preserved, so it can use any format that Spark can insert into. Its
    schema is validated before anything is written. Rejected rows go to the quarantine table.
    Tables written by this library keep their old rows until the new version is complete; other
    tables are overwritten in place. Rerun an interrupted load to complete it.
    """
    scored = spark.table(scored_table)
    if missing_columns := [
        name for name in (*KEY, *MEASURES) if name not in scored.columns
    ]:
        raise ValueError(f"{scored_table} lacks the columns {missing_columns}")
    target_schema = spark.table(serving_table).schema
    validate_schema(build_serving_rows(scored), target_schema)
    num_buckets = get_bucket_count(spark, serving_table)
    with _validated_serving_rows(scored, quarantine_table) as (df, _):
        partitioned = (
            df.repartition(num_buckets, "rowkey")
            if num_buckets
            else range_partition_by_key(df)
        )
        conformed = conform(partitioned, target_schema)
        if get_current_version(spark, serving_table):
            replace_table(
                conformed, serving_table, "rowkey" if num_buckets else None, num_buckets
            )
        else:
            conformed.write.insertInto(serving_table, overwrite=True)


def replace_serving_table(
    scored: DataFrame, serving_table: str, quarantine_table: str | None = None
) -> None:
    """Create or replace a Parquet serving table. Readers see it only after the write completes.

    The bucket count scales with the row count so that a task can always sort a bucket in memory.
    """
    with _validated_serving_rows(scored, quarantine_table) as (df, num_buckets):
        replace_table(df, serving_table, "rowkey", num_buckets)


def write_cells(serving: DataFrame, folder: str) -> None:
    """Export serving rows as cells sorted for bulk loading, replacing the previous export."""
    # Sort before encoding rows as cells to shuffle a quarter as many keys.
    cells = encode_cells(range_partition_by_key(serving))
    CommitFolder(serving.sparkSession, folder).replace(cells.write.parquet)


def read_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Read the latest cell export from the folder."""
    return spark.read.schema(EXPORTED_CELLS).parquet(
        CommitFolder(spark, folder).current()
    )


def import_cells(
    write_log: DataFrame, table: str, decoding: Decoding = Decoding.DECLARED
) -> DataFrame:
    """Create or replace a typed table with the current rows of a write log."""
    replace_table(decode_rows(write_log, decoding), table)
    return write_log.sparkSession.table(table)


class ReleaseStore:
    """A store of serving rows with key-value upsert semantics.

    A release overwrites only the measures it provides. Other measures, and keys missing from the
    release, are left unchanged. Use `publish` for a full overwrite.
    """

    _SCHEMA = (
        f"rowkey string, {COUNT} bigint, {MAX_MAG} double, {LABEL} double, {PROB} double, "
        "first_release bigint, last_release bigint"
    )
    _INHERITED = 0

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self._SCHEMA, self._merge)

    def inherit(self, write_log: DataFrame) -> None:
        """Bootstrap from the current rows of an existing store's write log."""
        self._write(decode_rows(write_log), self._INHERITED)

    def load(self, serving: DataFrame, release: int) -> None:
        """Upsert a release, numbered from 1. Reloading the same release number is a no-op."""
        if release <= self._INHERITED:
            raise ValueError("releases are numbered from 1")
        self._write(serving, release)

    def read(self) -> DataFrame:
        """Return all rows with their `outcome` in the latest release."""
        release = max(self._table.last_batch(), self._INHERITED + 1)
        first = F.col("first_release")
        last = F.col("last_release")
        outcome = F.when(first == release, "inserted").when(last == release, "updated")
        # Unwritten cells default to 0. Inherited nulls are kept because they mark undecodable cells.
        default_value = F.when(first != self._INHERITED, 0)
        return self._table.read().select(
            "rowkey",
            *(F.coalesce(name, default_value).alias(name) for name in MEASURES),
            outcome.otherwise("stale").alias("outcome"),
        )

    def _write(self, df: DataFrame, release: int) -> None:
        release_columns = {
            "first_release": F.lit(release),
            "last_release": F.lit(release),
        }
        self._table.write(df.withColumns(release_columns), release)

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        def latest_non_null(name: str):
            return F.max_by(
                name, F.when(F.isnotnull(name), F.col("last_release"))
            ).alias(name)

        return df.groupBy("rowkey").agg(
            *map(latest_non_null, MEASURES),
            F.min("first_release").alias("first_release"),
            F.max("last_release").alias("last_release"),
        )


@contextmanager
def _validated_serving_rows(
    scored: DataFrame, quarantine_table: str | None
) -> Iterator[tuple[DataFrame, int]]:
    """Yield valid serving rows and a bucket count, first quarantining rejects if configured."""
    key_stats = compute_key_stats(scored)
    num_buckets = get_partition_count(scored.sparkSession, key_stats.rows)
    num_partitions = None if key_stats.may_be_hot else num_buckets
    merged = (
        merge_by_key(scored, num_partitions)
        if key_stats.may_repeat
        else key_unique_rows(scored)
    )
    if quarantine_table is None:
        yield filter_consistent_rows(merged), num_buckets
        return
    with cached(merged) if key_stats.may_repeat else nullcontext():
        replace_table(
            find_rejected_rows(scored, merged, num_partitions), quarantine_table
        )
        yield filter_consistent_rows(merged), num_buckets
