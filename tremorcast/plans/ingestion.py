"""Ingest quakes and monthly history into tables and update them incrementally."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import feed
from tremorcast.operators.history import with_rejection_reason, with_numeric_magnitude
from tremorcast.operators.joins import prune_to_batch_keys
from tremorcast.operators.panel import build_quake_panel, zero_fill
from tremorcast.operators.reports import QUAKE_ATTRIBUTES, is_withdrawal
from tremorcast.operators.rows import latest_per_key
from tremorcast.schema import FEED_LINES, KEY, OBSERVED, PANEL
from tremorcast.sources.batched import BatchedTable, KeyedTable
from tremorcast.sources.catalog import replace_table
from tremorcast.sources.scratch import cached, checkpoint


def ingest_files(
    spark: SparkSession, lines_folder: str, quake_table: str, quarantine_table: str
) -> None:
    """Run `ingest_lines` on a folder of Parquet files containing the lines and their ids."""
    lines = spark.read.schema(FEED_LINES).parquet(lines_folder)
    ingest_lines(lines, quake_table, quarantine_table)


def ingest_lines(lines: DataFrame, quake_table: str, quarantine_table: str) -> None:
    """Parse catalog lines into a typed table and a quarantine table, overwriting both."""
    with cached(feed.parse_lines(lines)) as parsed:
        replace_table(feed.bad_lines(parsed), quarantine_table)
        replace_table(feed.filter_valid_lines(parsed), quake_table)


def build_state_history(
    valid_lines: DataFrame, states: DataFrame, history_table: str, unmatched_table: str
) -> None:
    """Overwrite the dense state-by-month history. Quakes with no state go to `unmatched_table`."""
    quakes = feed.deduplicate_quakes(
        valid_lines.select("quake_id", "line_id", "event_time", "mag", "place")
    )
    quakes_with_state = checkpoint(feed.with_state(quakes, states))
    replace_table(
        quakes_with_state.filter(F.isnull("state")).drop("state"), unmatched_table
    )
    panel = build_quake_panel(quakes_with_state.withColumnRenamed("state", "area"))
    replace_table(zero_fill(panel), history_table)


def validate_and_quarantine_history(
    history: DataFrame, valid_table: str, quarantine_table: str
) -> None:
    """Write the valid history rows with a numeric magnitude, and quarantine the rest."""
    validated = with_rejection_reason(history)
    replace_table(validated.filter(F.isnotnull("reason")), quarantine_table)
    replace_table(
        with_numeric_magnitude(validated.filter(F.isnull("reason"))), valid_table
    )


class QuakeCatalog:
    """The latest report for each quake, merged from batches of reports in any order.

    A withdrawn quake is kept as a tombstone, hidden from readers, so that a late-arriving older
    report cannot restore it. A ledger of report ids prevents double-counting redelivered reports.
    """

    _QUAKES = (
        "event_id bigint, report_id bigint, area string, event_time timestamp_ntz, mag double, "
        "status string, versions bigint, first_received_at timestamp_ntz"
    )
    _LEDGER = "report_id bigint, event_id bigint, batch bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self._quakes = KeyedTable(spark, f"{folder}/quakes", self._QUAKES, self._merge)
        self._ledger = BatchedTable(
            spark, f"{folder}/ledger", self._LEDGER, sorted_by="report_id"
        )

    def merge(self, reports: DataFrame, batch: int) -> None:
        """Merge a batch of reports, numbered from 0. Idempotent, even after a partial write."""
        if self._quakes.has(batch):
            return
        existing_reports = prune_to_batch_keys(
            self._ledger.read(), reports, ["report_id"]
        )
        new_reports = (
            reports.groupBy("report_id")
            .agg(F.max("event_id").alias("event_id"), F.lit(batch).alias("batch"))
            .join(existing_reports, "report_id", "left_anti")
        )
        self._ledger.write(new_reports, batch)

        # Any delivery may update the quake's attributes, but only a first delivery adds a version.
        batch_entries = self._ledger.read().filter(F.col("batch") == batch)
        version_increments = batch_entries.select(
            "event_id", F.lit(1).alias("versions")
        )
        updates = reports.select(
            "event_id",
            "report_id",
            *QUAKE_ATTRIBUTES,
            F.col("received_at").alias("first_received_at"),
        )
        self._quakes.write(
            updates.unionByName(version_increments, allowMissingColumns=True), batch
        )

    def read(self) -> DataFrame:
        """Return the non-withdrawn quakes, with their `versions` count and first delivery time."""
        return self._quakes.read().filter(~is_withdrawal())

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        aggregates = {
            "versions": F.sum("versions"),
            "first_received_at": F.min("first_received_at"),
        }
        return latest_per_key(df, ["event_id"], "report_id", **aggregates)


class HistoryStore:
    """A monthly panel maintained by upserts; each month keeps the values of its latest batch."""

    _SCHEMA = f"{PANEL}, first_batch bigint, last_batch bigint"

    def __init__(self, spark: SparkSession, folder: str):
        self._table = KeyedTable(spark, folder, self._SCHEMA, self._merge)

    def upsert(self, panel: DataFrame, batch: int) -> None:
        """Upsert a batch of months, numbered from 0. Idempotent, even after a partial write."""
        batch_columns = {"first_batch": F.lit(batch), "last_batch": F.lit(batch)}
        self._table.write(panel.withColumns(batch_columns), batch)

    def read(self) -> DataFrame:
        """Return every month with its `outcome` in the latest batch: inserted, updated or kept."""
        batch = self._table.last_batch()
        outcome = (
            F.when(F.col("first_batch") == batch, "inserted")
            .when(F.col("last_batch") == batch, "updated")
            .otherwise("kept")
        )
        return self._table.read().select(*KEY, *OBSERVED, outcome.alias("outcome"))

    @staticmethod
    def _merge(df: DataFrame) -> DataFrame:
        measures = (F.max_by(name, "last_batch").alias(name) for name in OBSERVED)
        return df.groupBy(*KEY).agg(
            *measures,
            F.min("first_batch").alias("first_batch"),
            F.max("last_batch").alias("last_batch"),
        )
