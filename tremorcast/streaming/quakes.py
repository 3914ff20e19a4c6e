"""Streaming consumers for catalog downloads and the live report feed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tremorcast.functions.keys import row_key
from tremorcast.functions.months import (
    to_month_number,
    split_month_number,
    extract_year_and_month,
)
from tremorcast.operators import feed
from tremorcast.operators.joins import prune_to_batch_keys, find_hot_values, lookup_join
from tremorcast.operators.reports import QUAKE_ATTRIBUTES, is_countable
from tremorcast.operators.rows import first_per_key, latest_per_key
from tremorcast.schema import (
    COUNT,
    FEED_LINES,
    KEY,
    LABEL,
    MAX_MAG,
    PANEL,
    PROB,
    QUAKE_REPORTS,
    THRESHOLD,
)
from tremorcast.sources.batched import BatchedTable, KeyedTable
from tremorcast.sources.catalog import read_current_table
from tremorcast.sources.landing import Landing
from tremorcast.sources.scratch import cached, checkpoint


class QuakeCatalogIngest:
    """Parses overlapping catalog downloads, deduplicates by quake and quarantines invalid lines."""

    _QUAKES = (
        "quake_id string, line_id bigint, event_time timestamp_ntz, mag double, place string, "
        "times_seen bigint"
    )

    def __init__(self, spark: SparkSession, folder: str):
        self._quakes = KeyedTable(
            spark,
            f"{folder}/quakes",
            self._QUAKES,
            lambda df: latest_per_key(
                df, ["quake_id"], "line_id", times_seen=F.sum("times_seen")
            ),
        )
        self._bad_lines = BatchedTable(
            spark, f"{folder}/bad_lines", f"{FEED_LINES}, problem string"
        )

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start streaming catalog lines from the landing zone."""
        return landing.start(feed.parse_lines(landing.read(FEED_LINES)), self._store)

    def read(self) -> DataFrame:
        """Return the latest record for each quake, with its count of valid lines."""
        return self._quakes.read()

    def quarantine(self) -> DataFrame:
        """Return the invalid lines, with the rejection reason in `problem`."""
        return self._bad_lines.read()

    def _store(self, parsed_df: DataFrame, batch: int) -> None:
        with cached(parsed_df):
            self._bad_lines.write(feed.bad_lines(parsed_df), batch)
            self._quakes.write(
                feed.filter_valid_lines(parsed_df).withColumn("times_seen", F.lit(1)),
                batch,
            )


class LivePanel:
    """Incrementally maintains the live feed's monthly panel, handling revisions and withdrawals.

    The state holds the latest report per quake, sorted by event ID, and quake counts per area,
    month and magnitude, partitioned by month. A newer report increments its own count and retracts
    the report it supersedes. A maximum cannot be retracted arithmetically, so each batch then
    recomputes the affected area-months. State reads are pruned to the quakes and months that the
    batch affects.
    """

    _CLAIMS = "event_id bigint, report_id bigint, area string, month_number bigint, mag double"
    _MAGNITUDES = "area string, month_number bigint, mag double, quakes bigint"

    def __init__(self, spark: SparkSession, folder: str, threshold: float = THRESHOLD):
        self._threshold = threshold
        self._claims = KeyedTable(
            spark,
            f"{folder}/claims",
            self._CLAIMS,
            lambda df: latest_per_key(df, ["event_id"], "report_id"),
            sorted_by="event_id",
        )
        self._magnitudes = KeyedTable(
            spark,
            f"{folder}/magnitudes",
            self._MAGNITUDES,
            self._still_standing,
            sorted_by="area",
            partitioned_by="month_number",
        )
        self._months = KeyedTable(
            spark,
            f"{folder}/months",
            f"{PANEL}, batch bigint",
            lambda df: latest_per_key(df, KEY, "batch"),
        )

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start streaming reports from the landing zone."""
        reports_df = landing.read(QUAKE_REPORTS).select(
            "event_id", "report_id", *QUAKE_ATTRIBUTES
        )
        return landing.start(reports_df, self.apply)

    def apply(self, reports_df: DataFrame, batch: int) -> None:
        """Process the next micro-batch. Retries are idempotent, even after a partial write."""
        if self._claims.has(batch):
            return
        changelog_df = checkpoint(self._entries(reports_df))
        deltas_df = checkpoint(
            self._net_changes(changelog_df.filter(F.isnotnull("area")))
        )
        self._magnitudes.write(deltas_df, batch, merged=True)
        recomputed_df = self._restated_months(deltas_df).withColumn(
            "batch", F.lit(batch)
        )
        self._months.write(recomputed_df, batch, merged=True)
        # Write the report state last so that retrying a partial batch yields the same changelog.
        self._claims.write(
            changelog_df.filter(F.col("quakes") == 1), batch, merged=True
        )

    def read(self) -> DataFrame:
        """Return the six-column panel for area-months with at least one quake."""
        return self._months.read().filter(F.col(COUNT) > 0).drop("batch")

    def _entries(self, reports_df: DataFrame) -> DataFrame:
        """Build a changelog: `quakes` is 1 for a new latest report, -1 for the one it replaces."""
        # Keep non-countable reports with a null area, since they still supersede older reports.
        incoming_df = reports_df.select(
            "event_id",
            "report_id",
            F.when(is_countable(), F.col("area")).alias("area"),
            to_month_number("event_time").alias("month_number"),
            "mag",
        )
        incoming_df = checkpoint(incoming_df)
        existing_df = prune_to_batch_keys(
            self._claims.stored_rows(), incoming_df, ["event_id"]
        )
        existing_df = existing_df.withColumn("is_entered", F.lit(True))
        report = F.struct("report_id", "area", "month_number", "mag")
        report_id = F.col("report_id")
        reports_by_delta = F.create_map(F.lit(1), "newest", F.lit(-1), "standing")
        return (
            incoming_df.unionByName(existing_df, allowMissingColumns=True)
            .groupBy("event_id")
            .agg(
                F.max_by(report, report_id).alias("newest"),
                F.max_by(report, F.when(F.col("is_entered"), report_id)).alias(
                    "standing"
                ),
            )
            .filter(~F.col("newest.report_id").eqNullSafe(F.col("standing.report_id")))
            .select("event_id", F.explode(reports_by_delta).alias("quakes", "claim"))
            .filter(F.isnotnull("claim"))
            .select("event_id", "claim.*", "quakes")
        )

    def _net_changes(self, changelog_df: DataFrame) -> DataFrame:
        """Sum the changelog into net deltas, range-partitioned by month, area and magnitude.

        A single shuffle serves both the aggregation and the month-partitioned write, and colocates
        each area-month for later steps. Pre-aggregation only pays off when there is a hot key.
        """
        key_cols = ["month_number", "area", "mag"]
        if find_hot_values(
            changelog_df.select(F.xxhash64(*key_cols).alias("key")), "key"
        ):
            changelog_df = self._still_standing(changelog_df)
        return self._still_standing(changelog_df.repartitionByRange(*key_cols))

    def _restated_months(self, deltas_df: DataFrame) -> DataFrame:
        """Recompute the aggregates of every affected area-month, including those now empty."""
        key_cols = ["month_number", "area"]
        counts = prune_to_batch_keys(
            self._magnitudes.stored_rows(), deltas_df, key_cols, small_tasks=True
        )
        net_counts_df = self._still_standing(counts)
        return (
            net_counts_df.unionByName(
                deltas_df.select(*key_cols), allowMissingColumns=True
            )
            .groupBy("area", *split_month_number(F.col("month_number")))
            .agg(
                F.zeroifnull(F.sum("quakes")).alias(COUNT),
                F.max("mag").alias(MAX_MAG),
                (F.max("mag") >= self._threshold).cast("int").alias(LABEL),
            )
        )

    @staticmethod
    def _still_standing(counts: DataFrame) -> DataFrame:
        totals_df = counts.groupBy("area", "month_number", "mag").agg(
            F.sum("quakes").alias("quakes")
        )
        return totals_df.filter(F.col("quakes") != 0)


class ThresholdAlerts:
    """Raises one alert per area and month, on the first report that reaches the threshold."""

    _ALERTS = (
        "area string, year int, month int, report_id bigint, mag double, "
        f"received_at timestamp_ntz, {PROB} double, rowkey string"
    )

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        serving_table: str,
        threshold: float = THRESHOLD,
    ):
        self._serving_table = serving_table
        self._threshold = threshold
        self._alerts = KeyedTable(spark, folder, self._ALERTS, self._first_reports)

    def follow(self, landing: Landing) -> StreamingQuery:
        """Start streaming reports from the landing zone."""
        strong_quakes_df = (
            landing.read(QUAKE_REPORTS)
            .filter(is_countable() & (F.col("mag") >= self._threshold))
            .select(
                "area",
                *extract_year_and_month("event_time"),
                "report_id",
                "mag",
                "received_at",
            )
        )
        return landing.start(
            strong_quakes_df.withColumn("rowkey", row_key()), self._store
        )

    def read(self) -> DataFrame:
        """Return the alerts, each with the probability being served when its report arrived."""
        return self._alerts.read().drop("rowkey")

    def _store(self, strong_quakes_df: DataFrame, batch: int) -> None:
        forecast_df = read_current_table(
            strong_quakes_df.sparkSession, self._serving_table
        ).select("rowkey", PROB)
        alerts_df = lookup_join(
            strong_quakes_df,
            forecast_df,
            "rowkey",
            spread_by="report_id",
            prepare=self._first_reports,
        )
        self._alerts.write(alerts_df, batch)

    @staticmethod
    def _first_reports(df: DataFrame) -> DataFrame:
        return first_per_key(df, ["rowkey"], ["received_at", "report_id"])
