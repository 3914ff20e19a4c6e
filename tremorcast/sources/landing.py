"""Streaming file sources over landing zones, with backfill and replay helpers."""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

# Maximum rows per file when a backfill splits a log that has too few files.
_ROWS_PER_FILE = 100_000


@dataclass(frozen=True)
class Landing:
    """A directory of incoming Parquet files and the streaming options for one consumer.

    `progress_folder` is the checkpoint location. It tracks the files in each micro-batch, so a
    restarted consumer reprocesses an unfinished batch under the same ID. With a trigger `interval`
    such as "1 minute" the stream keeps running; without one it reads the available files and stops.

    `remember_files` sets `maxFileAge`: files within that age of the newest file are tracked by
    name, and older ones are skipped. The default skips nothing; lower it if files are never late.
    """

    spark: SparkSession
    folder: str
    progress_folder: str
    interval: str | None = None
    files_per_batch: int | None = None
    remember_files: str = "36500d"

    def read(self, schema: str) -> DataFrame:
        """Read incoming files as a streaming DataFrame."""
        reader = self.spark.readStream.schema(schema).option(
            "maxFileAge", self.remember_files
        )
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return reader.parquet(self.folder)

    def start(
        self, stream_df: DataFrame, on_batch: Callable[[DataFrame, int], None]
    ) -> StreamingQuery:
        """Start an update-mode query that calls `on_batch` with each micro-batch and its ID."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream_df.writeStream.outputMode("update")
            .foreachBatch(on_batch)
            .option("checkpointLocation", self.progress_folder)
            .trigger(**trigger)
            .start()
        )

    def deliver(self, df: DataFrame) -> None:
        """Append `df` to the landing zone as new Parquet files."""
        df.write.mode("append").parquet(self.folder)


class StreamingJob(Protocol):
    """A job that incrementally updates an output table from a landing zone."""

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start the streaming query, or resume it from its checkpoint."""

    def read(self) -> DataFrame:
        """Return the current contents of the output table."""


def backfill(
    job: StreamingJob,
    log_df: DataFrame,
    log_path: str,
    work_dir: str,
    num_batches: int = 3,
) -> None:
    """Run a job over `log_df`, stored at `log_path`, in roughly `num_batches` micro-batches.

    Files are read in place, so a large log is never copied. Only a log with too few files is split
    first. The split files and the streaming checkpoint go under `work_dir`, which must be new.
    """
    spark = log_df.sparkSession
    if len(log_df.inputFiles()) < num_batches:
        log_path = f"{work_dir}/landing"
        rows_per_file = min(math.ceil(log_df.count() / num_batches), _ROWS_PER_FILE)
        log_df.write.option("maxRecordsPerFile", rows_per_file).parquet(log_path)
        log_df = spark.read.schema(log_df.schema).parquet(log_path)
    files_per_batch = round(len(log_df.inputFiles()) / num_batches)
    landing = Landing(
        spark, log_path, f"{work_dir}/progress", files_per_batch=files_per_batch
    )
    job.follow(landing).awaitTermination()


def replay(
    job: StreamingJob,
    log_df: DataFrame,
    arrival_col: str,
    work_dir: str,
    num_batches: int = 3,
) -> None:
    """Backfill an order-sensitive job by delivering batches in `arrival_col` order.

    Rows pass through a landing zone unchanged, and the job is restarted for each batch to
    simulate scheduled runs.
    """
    landing = Landing(
        log_df.sparkSession, f"{work_dir}/landing", f"{work_dir}/progress"
    )
    for batch_df in split_into_batches(log_df, arrival_col, num_batches):
        landing.deliver(batch_df)
        job.follow(landing).awaitTermination()


def split_into_batches(
    log_df: DataFrame, arrival_col: str, num_batches: int = 3
) -> Iterator[DataFrame]:
    """Split a stored log into consecutive, equal-width ranges of `arrival_col`.

    The column must be numeric or temporal. Each row belongs to exactly one batch, with nulls going
    to the first. The range filters are simple comparisons, which allows predicate pushdown.
    """
    column = F.col(arrival_col)
    min_value, max_value = log_df.agg(F.min(column), F.max(column)).first()
    if min_value == max_value or num_batches == 1:
        yield log_df
        return
    data_type = log_df.schema[arrival_col].dataType
    boundaries = [
        F.lit(str(min_value + (max_value - min_value) * i // num_batches)).cast(
            data_type
        )
        for i in range(1, num_batches)
    ]
    yield log_df.filter(column.isNull() | (column <= boundaries[0]))
    for lower_bound, upper_bound in zip(boundaries, boundaries[1:]):
        yield log_df.filter((column > lower_bound) & (column <= upper_bound))
    yield log_df.filter(column > boundaries[-1])
