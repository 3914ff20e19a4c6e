"""Streaming replication of the key-value store from its write log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tremorcast.operators.cells import current_cells
from tremorcast.schema import SERVING_CELLS
from tremorcast.sources.batched import KeyedTable
from tremorcast.sources.landing import Landing


class CellReplica:
    """Maintains the current version of each cell, even when writes arrive out of order."""

    def __init__(self, spark: SparkSession, folder: str):
        self._cells = KeyedTable(spark, folder, SERVING_CELLS, current_cells)

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start streaming write log entries from the landing zone."""
        return landing.start(landing.read(SERVING_CELLS), self._cells.write)

    def read(self) -> DataFrame:
        """Return the current cells in the write log schema, which every cell operator accepts."""
        return self._cells.read()
