"""Incremental Parquet tables with exactly-once writes keyed by batch ID.

Each batch is stored as a separate part, so write cost depends on the batch size rather than the
table size. Consecutive parts are compacted periodically to keep reads cheap.
"""

import posixpath
from collections.abc import Callable
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tremorcast.sources.commits import CommitFolder
from tremorcast.sources.local import create_local_dataframe


class BatchedTable:
    """An append-only table with tiered compaction.

    Every `compact_every` parts that span the same number of batches are compacted into one.
    Filters on the `sorted_by` column skip row groups and pages in every part, and filters on the
    `partitioned_by` column prune partitions.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        compact_every: int = 16,
        *,
        sorted_by: str | None = None,
        partitioned_by: str | None = None,
    ):
        if compact_every < 2:
            raise ValueError("compact_every must be at least 2")
        self._spark = spark
        self._folder = CommitFolder(spark, path)
        self._schema = StructType.fromDDL(schema)
        self._compact_every = compact_every
        self._order = [name for name in (partitioned_by, sorted_by) if name]
        self._partitioned_by = partitioned_by

    def has(self, batch_id: int) -> bool:
        """Return whether the batch has been committed."""
        return any(batch_id in batch_range for batch_range in self._live_parts())

    def last_batch(self) -> int:
        """Return the highest committed batch ID, or -1 if there is none."""
        return (
            max((batch_range.stop for batch_range in self._live_parts()), default=0) - 1
        )

    def write(self, df: DataFrame, batch_id: int, *, merged: bool = False) -> None:
        """Append a batch. Batch IDs start at 0, and writes are idempotent per ID.

        Set `merged` if `df` already has one row per key. This skips the shuffle, so each task
        sorts and writes its own partition.
        """
        if batch_id < 0:
            raise ValueError("batches are numbered from 0")
        if not self.has(batch_id):
            part_df = df.to(self._schema) if merged else self._arrange(df)
            self._commit(part_df, range(batch_id, batch_id + 1))
        self._compact_through(batch_id)

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later batches."""
        paths = list(self._live_parts().values())
        df = self._read_parts(paths)
        return self._merge(df) if len(paths) > 1 else df

    def compact(self) -> None:
        """Compact all parts into one to avoid merging on read. No-op if any batch is missing."""
        self._compact(range(self.last_batch() + 1))

    def stored_rows(self) -> DataFrame:
        """Return the unmerged rows of all live parts, so callers can filter before merging."""
        return self._read_parts(list(self._live_parts().values()))

    def superseded(self) -> list[str]:
        """List the directories replaced by compaction, for a retention policy to expire."""
        superseded_paths = set(self._folder.parts().values()) - set(
            self._live_parts().values()
        )
        return sorted(map(posixpath.dirname, superseded_paths))

    def _merge(self, df: DataFrame) -> DataFrame:
        return df

    def _read_parts(self, paths: list[str]) -> DataFrame:
        if not paths:
            return create_local_dataframe(self._spark, [], self._schema.toDDL())
        reader = self._spark.read.schema(self._schema)
        if not self._partitioned_by:
            return reader.parquet(*paths)
        # Spark's partition discovery supports only one root path per read.
        return reduce(DataFrame.union, map(reader.parquet, paths)).select(
            *self._schema.names
        )

    def _arrange(self, df: DataFrame) -> DataFrame:
        merged_df = self._merge(df.to(self._schema))
        return merged_df.repartitionByRange(*self._order) if self._order else merged_df

    def _commit(self, df: DataFrame, batch_range: range) -> None:
        if self._order:
            df = df.sortWithinPartitions(*self._order)
        write_fn = partial(df.write.parquet, partitionBy=self._partitioned_by)
        self._folder.commit(
            f"batches-{batch_range.start:010d}-{batch_range.stop:010d}", write_fn
        )

    def _live_parts(self) -> dict[range, str]:
        parts = {
            range(*map(int, name.split("-")[1:])): path
            for name, path in self._folder.parts().items()
        }
        live_parts, next_batch_id = {}, 0
        for batch_range in sorted(parts, key=lambda r: (r.start, -r.stop)):
            if batch_range.start >= next_batch_id:
                live_parts[batch_range], next_batch_id = (
                    parts[batch_range],
                    batch_range.stop,
                )
        return live_parts

    def _compact_through(self, batch_id: int) -> None:
        num_batches = 1
        while (batch_id + 1) % (num_batches * self._compact_every) == 0:
            num_batches *= self._compact_every
        if num_batches > 1:
            self._compact(range(batch_id + 1 - num_batches, batch_id + 1))

    def _compact(self, batch_range: range) -> None:
        parts = {
            r: path for r, path in self._live_parts().items() if r.start in batch_range
        }
        # Skip ranges with a missing batch so that it can still be written later.
        if len(parts) > 1 and sum(map(len, parts)) == len(batch_range):
            self._commit(
                self._arrange(self._read_parts(list(parts.values()))), batch_range
            )


class KeyedTable(BatchedTable):
    """A merge-on-read table with one row per key, maintained by upserts.

    `merge_fn` must reduce rows to one per key and preserve their columns. It runs on each batch,
    during compaction and on read, so its result must not depend on how rows are batched.
    Deletes are stored as tombstone rows, which readers filter out.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        merge_fn: Callable[[DataFrame], DataFrame],
        compact_every: int = 16,
        **layout_options: str,
    ):
        super().__init__(spark, path, schema, compact_every, **layout_options)
        self._merge_keys = merge_fn

    def _merge(self, df: DataFrame) -> DataFrame:
        return self._merge_keys(df).select(*self._schema.names)
