"""Queries that backfill the streaming jobs from stored logs and return each job's final table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.sources.catalog import Workspace
from tremorcast.sources.dataset import read_table, table_path
from tremorcast.sources.landing import StreamingJob, backfill, replay
from tremorcast.sources.scratch import fresh_folder
from tremorcast.streaming.quakes import QuakeCatalogIngest, LivePanel, ThresholdAlerts
from tremorcast.streaming.releases import ContinuousRelease
from tremorcast.streaming.replica import CellReplica
from tremorcast.streaming.searches import SearchAnswers, SearchDemand


def stream_feed_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally ingest overlapping catalog downloads into a typed quake table."""
    return _backfill(
        spark, data_dir, "feed_lines", QuakeCatalogIngest(spark, fresh_folder(spark))
    )


STREAM_FEED_INGEST_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT quake_id, line_id, event_time, mag, place, times_seen FROM downloaded
"""


def stream_monthly_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain the monthly panel from the live feed, applying revisions and deletions."""
    return _backfill(
        spark, data_dir, "quake_reports", LivePanel(spark, fresh_folder(spark))
    )


STREAM_MONTHLY_PANEL_SQL = f"WITH {sql.MONTHLY_ROLLUP_CTE} SELECT * FROM rolled_up"


def stream_threshold_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Emit an alert with the forecast probability for the first M4.0+ quake per area-month."""
    job = ThresholdAlerts(
        spark, fresh_folder(spark), inputs.write_serving_table(spark, data_dir)
    )
    return _backfill(spark, data_dir, "quake_reports", job)


STREAM_THRESHOLD_ALERTS_SQL = f"""
WITH {sql.SERVING_CTE},
alerts AS (
    SELECT area, year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
           report_id, mag, received_at
    FROM quake_reports
    WHERE area IS NOT NULL AND event_time IS NOT NULL AND mag >= 4 AND NOT isnan(mag)
      AND status IS DISTINCT FROM 'deleted'
    QUALIFY row_number() OVER (PARTITION BY area, year, month ORDER BY received_at, report_id) = 1
)
SELECT alerts.*, pred_prob_ge_4 FROM alerts LEFT JOIN serving USING (area, year, month)
"""


def stream_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Answer each incoming search request exactly once from the serving table."""
    rules = inputs.search_rules(spark, data_dir)
    job = SearchAnswers(
        spark, fresh_folder(spark), inputs.write_serving_table(spark, data_dir), rules
    )
    return _backfill(spark, data_dir, "search_requests", job)


STREAM_SEARCH_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE}
SELECT request_id,
       CASE WHEN c.rowkey IS NULL THEN 'invalid' WHEN s.rowkey IS NULL THEN 'missing'
            ELSE 'ok' END AS status,
       c.rowkey, {sql.MEASURES}
FROM checked c LEFT JOIN serving s USING (rowkey)
"""


def stream_cell_replica(spark: SparkSession, data_dir: str) -> DataFrame:
    """Maintain a compacted replica of the key-value store from its write log."""
    replica_df = _backfill(
        spark, data_dir, "serving_cells", CellReplica(spark, fresh_folder(spark))
    )
    value_hex = F.hex("cell_value").alias("value_hex")
    return replica_df.select("rowkey", "cell_name", "seq", value_hex, "written_at")


STREAM_CELL_REPLICA_SQL = """
SELECT rowkey, cell_name, seq, hex(cell_value) AS value_hex, written_at
FROM serving_cells
QUALIFY row_number() OVER (PARTITION BY rowkey, cell_name ORDER BY seq DESC) = 1
"""


def stream_search_demand(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid searches per state in one-hour windows that slide every 30 minutes."""
    job = SearchDemand(spark, fresh_folder(spark), inputs.search_rules(spark, data_dir))
    return _backfill(spark, data_dir, "search_requests", job)


STREAM_SEARCH_DEMAND_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}
SELECT time_bucket(INTERVAL 30 MINUTE, requested_at) - to_minutes(back) AS window_start,
       {sql.STATE} AS state, count(*) AS requests,
       count(*) FILTER (make_date(year, month, 1) > requested_at) AS future_requests
FROM (SELECT *, unnest([0, 30]) AS back FROM valid)
GROUP BY ALL
"""


def stream_retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain whenever the live feed completes new months and return the final serving table."""
    workspace = Workspace.scratch(spark)
    job = ContinuousRelease(workspace, inputs.materialise_panel(workspace, data_dir))
    replay(
        job,
        read_table(spark, data_dir, "quake_reports"),
        "received_at",
        fresh_folder(spark),
    )
    return job.read()


def _backfill(
    spark: SparkSession, data_dir: str, table: str, job: StreamingJob
) -> DataFrame:
    backfill(
        job,
        read_table(spark, data_dir, table),
        table_path(data_dir, table),
        fresh_folder(spark),
    )
    return job.read()
