"""Queries that build quakes and monthly history from catalog files, reports and event logs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import reports, seismicity, spatial
from tremorcast.operators.panel import build_event_panel, build_quake_panel
from tremorcast.plans.ingestion import (
    HistoryStore,
    QuakeCatalog,
    build_state_history,
    ingest_files,
)
from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.sources.catalog import Workspace, replace_table
from tremorcast.sources.dataset import read_table, table_path
from tremorcast.sources.landing import split_into_batches
from tremorcast.sources.scratch import checkpoint, fresh_folder


def ingest_feed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest catalog lines into a typed table and a quarantine table, and return their union."""
    workspace = Workspace.scratch(spark)
    quakes_table = workspace.table("quakes")
    quarantine_table = workspace.table("bad_lines")
    ingest_files(
        spark, table_path(folder, "feed_lines"), quakes_table, quarantine_table
    )
    quarantined_df = spark.table(quarantine_table).select("line_id", "problem")
    return quarantined_df.unionByName(
        spark.table(quakes_table), allowMissingColumns=True
    )


INGEST_FEED_FILES_SQL = f"""
WITH {sql.PARSED_LINES_CTE}
SELECT line_id, problem FROM parsed_lines WHERE problem IS NOT NULL
UNION ALL BY NAME
SELECT * FROM parsed_lines WHERE problem IS NULL
"""


def feed_state_months(spark: SparkSession, folder: str) -> DataFrame:
    """Build a dense state-by-month history from the downloaded catalog."""
    table_name = Workspace.scratch(spark).table
    quakes_table = table_name("quakes")
    history_table = table_name("history")
    ingest_files(
        spark, table_path(folder, "feed_lines"), quakes_table, table_name("bad_lines")
    )
    states_df = read_table(spark, folder, "us_states")
    build_state_history(
        spark.table(quakes_table),
        states_df,
        history_table,
        table_name("unplaced_quakes"),
    )
    return spark.table(history_table).withColumnRenamed("area", "state")


FEED_STATE_MONTHS_SQL = f"""
WITH {sql.PARSED_LINES_CTE},
placed AS (
    SELECT min(state) AS state, date_trunc('month', event_time) AS first_day, mag
    FROM downloaded JOIN us_states
      ON lower(trim(split_part(place, ',', -1), ' ')) IN (lower(state), lower(state_name))
    GROUP BY quake_id, event_time, mag
),
calendar AS (
    SELECT state, unnest(
        (SELECT generate_series(min(first_day), max(first_day), INTERVAL 1 MONTH) FROM placed)
    ) AS first_day
    FROM (SELECT DISTINCT state FROM placed)
)
SELECT state, year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
       count(mag) AS quake_count, coalesce(max(mag), 0) AS max_mag,
       (max_mag >= 4)::INTEGER AS label_quake_ge_4
FROM calendar LEFT JOIN placed USING (state, first_day)
GROUP BY state, first_day
"""


def upsert_quake_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert all reports into the quake catalog in batches and return the current quakes."""
    catalog = QuakeCatalog(spark, fresh_folder(spark))
    batches = split_into_batches(
        read_table(spark, folder, "quake_reports"), "received_at"
    )
    for batch_id, batch_df in enumerate(batches):
        catalog.merge(batch_df, batch_id)
    return catalog.read()


UPSERT_QUAKE_CATALOG_SQL = """
SELECT event_id, report_id, area, event_time, mag, status,
       count(DISTINCT report_id) OVER quake AS versions,
       min(received_at) OVER quake AS first_received_at
FROM quake_reports
WINDOW quake AS (PARTITION BY event_id)
QUALIFY row_number() OVER (quake ORDER BY report_id DESC) = 1 AND status IS DISTINCT FROM 'deleted'
"""


def locate_unassigned_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Locate reports with a null area using a point-in-polygon lookup on the epicentre."""
    unassigned_df = (
        read_table(spark, folder, "quake_reports")
        .filter(F.isnull("area"))
        .select("report_id", "event_id", "longitude", "latitude")
        .distinct()
    )
    return spatial.locate_points(
        checkpoint(unassigned_df), read_table(spark, folder, "areas")
    )


LOCATE_UNASSIGNED_REPORTS_SQL = """
WITH points AS (
    SELECT DISTINCT report_id, event_id, longitude AS x, latitude AS y
    FROM quake_reports
    WHERE area IS NULL
),
edges AS (
    SELECT area, unnest(outline) AS a, unnest(outline[2:] || outline[:1]) AS b
    FROM areas
    WHERE len(outline) >= 3
      AND len([c FOR c IN outline IF isfinite(c.lon) AND isfinite(c.lat)]) = len(outline)
),
inside AS (
    SELECT report_id, area
    FROM points JOIN edges ON y >= least(a.lat, b.lat) AND y < greatest(a.lat, b.lat)
    WHERE isfinite(x) AND x > a.lon + (b.lon - a.lon) * (y - a.lat) / (b.lat - a.lat)
    GROUP BY ALL
    HAVING count(*) % 2 = 1
)
SELECT report_id, event_id, min(area) AS located_area
FROM points LEFT JOIN inside USING (report_id)
GROUP BY ALL
"""


def monthly_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate the live feed into a table of count, maximum magnitude and label per area-month."""
    panel_table = Workspace.scratch(spark).table("panel")
    replace_table(build_quake_panel(inputs.quakes(spark, folder)), panel_table)
    return spark.table(panel_table)


MONTHLY_PANEL_SQL = f"WITH {sql.MONTHLY_ROLLUP_CTE} SELECT * FROM rolled_up"


def merge_months_into_history(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the live feed's monthly aggregates into the stored history and return the result."""
    store = HistoryStore(spark, fresh_folder(spark))
    store.upsert(inputs.panel(spark, folder), batch=0)
    store.upsert(build_quake_panel(inputs.quakes(spark, folder)), batch=1)
    return store.read()


MERGE_MONTHS_INTO_HISTORY_SQL = f"""
WITH {sql.PANEL_CTE}, {sql.MONTHLY_ROLLUP_CTE}
SELECT rolled_up.*, if(first_day IS NULL, 'inserted', 'updated') AS outcome
FROM rolled_up LEFT JOIN panel USING (area, year, month)
UNION ALL
SELECT * EXCLUDE (first_day), 'kept' FROM panel ANTI JOIN rolled_up USING (area, year, month)
"""


def restate_late_months(spark: SparkSession, folder: str) -> DataFrame:
    """Find area-months whose aggregates were changed by reports arriving after month end."""
    return reports.find_restated_months(read_table(spark, folder, "quake_reports"))


RESTATE_LATE_MONTHS_SQL = f"""
WITH timely AS (
    SELECT * FROM quake_reports
    WHERE received_at < date_trunc('month', event_time) + INTERVAL 1 MONTH
),
closed AS (
    SELECT area, year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month,
           count(*) AS quake_count, max(mag) AS max_mag
    FROM ({sql.quakes("timely")})
    GROUP BY ALL
),
{sql.MONTHLY_ROLLUP_CTE}
SELECT area, year, month,
       coalesce(closed.quake_count, 0) AS closed_count,
       coalesce(rolled_up.quake_count, 0) AS final_count,
       closed.max_mag AS closed_max_mag, rolled_up.max_mag AS final_max_mag,
       coalesce(closed_max_mag >= 4, false) <> coalesce(final_max_mag >= 4, false) AS label_flipped
FROM closed FULL JOIN rolled_up USING (area, year, month)
WHERE closed_count <> final_count OR closed_max_mag IS DISTINCT FROM final_max_mag
"""


def closing_delay(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the share of quakes finalised by days past month end, to set a late-data cutoff."""
    return reports.compute_final_report_delays(
        read_table(spark, folder, "quake_reports")
    )


CLOSING_DELAY_SQL = """
SELECT greatest(received_at::DATE - last_day(event_time), 0)::INTEGER AS days_waited,
       count(*) AS quakes,
       sum(count(*)) OVER (ORDER BY days_waited) / sum(count(*)) OVER () AS settled_share
FROM (
    SELECT arg_max(event_time, report_id) AS event_time,
           arg_max(received_at, report_id) AS received_at
    FROM quake_reports
    GROUP BY event_id
)
GROUP BY days_waited
"""


def exceedance_by_threshold(spark: SparkSession, folder: str) -> DataFrame:
    """Count and label exceedances of magnitudes 3, 4, 5 and 6 for each area-month with a quake."""
    return reports.count_exceedances(inputs.quakes(spark, folder), (3, 4, 5, 6))


EXCEEDANCE_BY_THRESHOLD_SQL = f"""
SELECT area, year(event_time)::INTEGER AS year, month(event_time)::INTEGER AS month, threshold,
       count(*) FILTER (mag >= threshold) AS quakes_reaching,
       bool_or(mag >= threshold)::INTEGER AS label
FROM (SELECT *, unnest([3, 4, 5, 6]) AS threshold FROM ({sql.quakes()}))
GROUP BY ALL
"""


def approx_magnitude_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate magnitude quantiles per state and year."""
    return reports.magnitude_quantiles(inputs.quakes(spark, folder))


def magnitude_frequency(spark: SparkSession, folder: str) -> DataFrame:
    """Fit the Gutenberg-Richter b-value per state and derive the expected M4.0+ quake count."""
    return seismicity.fit_gutenberg_richter(inputs.quakes(spark, folder))


MAGNITUDE_FREQUENCY_SQL = f"""
WITH sized AS (
    SELECT {sql.STATE} AS state, mag, if(mag BETWEEN -3 AND 10, floor(mag * 10), NULL) AS tenth,
           count(tenth) OVER (PARTITION BY state, tenth) AS alike
    FROM ({sql.quakes()})
)
SELECT state, mode / 10 AS complete_from, count(*) FILTER (tenth >= mode) AS complete_quakes,
       10 * log10(1 + 1 / nullif(avg(tenth - mode) FILTER (tenth >= mode), 0)) AS b_value,
       CASE WHEN mode <= 40 THEN complete_quakes * pow(10, b_value * (complete_from - 4)) END
           AS expected_reaching,
       count(*) FILTER (mag >= 4) AS observed_reaching,
       count(*) FILTER (tenth IS NULL) AS left_out
FROM (
    SELECT *, first(tenth) OVER (PARTITION BY state ORDER BY alike DESC, tenth) AS mode FROM sized
)
GROUP BY state, mode
"""


def flag_mainshocks(spark: SparkSession, folder: str) -> DataFrame:
    """Classify each quake as a mainshock or as a foreshock/aftershock of a stronger quake."""
    output_cols = ("event_id", "area", "event_time", "mag")
    quakes_df = reports.get_active_quakes(read_table(spark, folder, "quake_reports"))
    quakes_df = quakes_df.select(*output_cols, "longitude", "latitude")
    return seismicity.with_mainshocks(quakes_df).select(
        *output_cols, "strongest_nearby", "is_mainshock"
    )


FLAG_MAINSHOCKS_SQL = """
WITH placed AS (
    SELECT *, CASE WHEN abs(longitude) <= 180 THEN (floor(longitude * 8) + 2880) % 2880 END AS x,
           CASE WHEN abs(latitude) <= 90 THEN floor(latitude * 8) END AS y
    FROM quake_reports
    QUALIFY row_number() OVER (PARTITION BY event_id ORDER BY report_id DESC) = 1
        AND status IS DISTINCT FROM 'deleted' AND event_time IS NOT NULL AND NOT isnan(mag)
)
SELECT own.event_id, own.area, own.event_time, own.mag, max(other.mag) AS strongest_nearby,
       own.mag = strongest_nearby AS is_mainshock
FROM (SELECT *, unnest([2879, 0, 1]) AS eastwards FROM placed) own LEFT JOIN placed other
  ON other.x = (own.x + eastwards) % 2880 AND other.y BETWEEN own.y - 1 AND own.y + 1
 AND other.event_time::DATE BETWEEN own.event_time::DATE - 15 AND own.event_time::DATE + 15
GROUP BY own.event_id, own.area, own.event_time, own.mag
"""


def generic_event_panel(spark: SparkSession, folder: str) -> DataFrame:
    """Build a monthly event panel from customer orders, labelled by a price threshold."""
    orders_df = read_table(spark, folder, "orders")
    return build_event_panel(
        orders_df, "o_custkey", "o_orderdate", "o_totalprice", threshold=480_000
    )


GENERIC_EVENT_PANEL_SQL = """
SELECT o_custkey AS entity, year(o_orderdate)::INTEGER AS year,
       month(o_orderdate)::INTEGER AS month, count(*) AS event_count,
       max(o_totalprice) AS max_value, (max(o_totalprice) >= 480000)::INTEGER AS label
FROM orders
WHERE o_custkey IS NOT NULL AND o_orderdate IS NOT NULL AND NOT isnan(o_totalprice)
GROUP BY ALL
"""
