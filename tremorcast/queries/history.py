"""Queries that validate, extend and split the monthly history."""

from pyspark.sql import DataFrame, SparkSession

from tremorcast.operators import profile
from tremorcast.operators.history import extend_history, build_future_grid, with_split
from tremorcast.operators.panel import fill_gaps
from tremorcast.operators.rows import PREVIEW_ROWS, preview
from tremorcast.plans.ingestion import validate_and_quarantine_history
from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import HORIZON, KEY
from tremorcast.sources.catalog import Workspace
from tremorcast.sources.dataset import read_table, table_path


def extend_to_horizon(spark: SparkSession, folder: str) -> DataFrame:
    """Extend the cleaned history with a placeholder row for each future area-month through 2040."""
    return extend_history(inputs.clean(spark, folder))


EXTEND_TO_HORIZON_SQL = f"""
WITH {sql.GRID_CTE}
SELECT *, false AS is_future FROM clean UNION ALL SELECT *, true FROM grid
"""


def future_grid_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first rows of the future grid for inspection before a run."""
    # Every area has at least one row, so the preview only needs the first PREVIEW_ROWS areas.
    return preview(
        build_future_grid(inputs.clean(spark, folder), first_areas=PREVIEW_ROWS), KEY
    )


FUTURE_GRID_PREVIEW_SQL = f"""
WITH {sql.GRID_CTE}
SELECT row_number() OVER (ORDER BY area, year, month)::INTEGER AS ordinal, *
FROM grid
QUALIFY ordinal <= 20
"""


def train_test_split(spark: SparkSession, folder: str) -> DataFrame:
    """Assign the cleaned history an 80/20 train/test split, deterministic across clusters."""
    return with_split(inputs.clean(spark, folder))


def fill_history_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Zero-fill missing months in the history so that training includes months without quakes."""
    return fill_gaps(inputs.panel(spark, folder))


FILL_HISTORY_GAPS_SQL = f"""
WITH {sql.PANEL_CTE},
calendar AS (
    SELECT area, unnest(generate_series(
        min(first_day), (SELECT make_date(max(year), 12, 1) FROM panel), INTERVAL 1 MONTH
    ))::DATE AS first_day
    FROM panel
    GROUP BY area
)
SELECT area, year(first_day)::INTEGER AS year, month(first_day)::INTEGER AS month,
       coalesce(quake_count, 0) AS quake_count, coalesce(max_mag, 0) AS max_mag,
       coalesce(label_quake_ge_4, 0) AS label_quake_ge_4,
       CASE WHEN panel.year IS NOT NULL THEN 'observed'
            WHEN first_day > (SELECT max(first_day) FROM panel) THEN 'pending'
            ELSE 'gap' END AS origin
FROM calendar LEFT JOIN panel USING (area, first_day)
"""


def history_schema_report(spark: SparkSession, folder: str) -> DataFrame:
    """Profile the history's stored schema and the completeness of each column."""
    return profile.profile_columns(
        spark.read.parquet(table_path(folder, "area_months"))
    )


HISTORY_SCHEMA_REPORT_SQL = f"""
WITH columns AS (
    SELECT column_name, row_number() OVER ()::INTEGER AS ordinal,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                ELSE lower(column_type) END AS data_type
    FROM (DESCRIBE area_months)
),
cells AS (
    FROM (SELECT COLUMNS(*)::VARCHAR FROM area_months)
    UNPIVOT (value FOR column_name IN (COLUMNS(*)))
)
SELECT column_name, ordinal, data_type, (SELECT count(*) FROM area_months) AS total_rows,
       (SELECT count(*) FROM area_months) - count(value) AS null_rows,
       count(value) FILTER (
           column_name = 'max_mag' AND {sql.parse_decimal(sql.trimmed("value"))} IS NULL
       ) AS unreadable_rows,
       count(DISTINCT value) AS distinct_values
FROM columns LEFT JOIN cells USING (column_name)
GROUP BY column_name, ordinal, data_type
"""


def history_run_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Compute a run's row counts for a past, the default and a long-range forecast horizon."""
    return profile.compute_run_sizes(
        read_table(spark, folder, "area_months"), (2020, HORIZON, 2100)
    )


HISTORY_RUN_SUMMARY_SQL = f"""
WITH {sql.CLEAN_CTE},
sizes AS (
    SELECT unnest([2020, 2040, 2100]) AS horizon, count(*) AS raw_rows,
           min(year) AS raw_min_year, max(year) AS raw_max_year,
           (SELECT count(*) FROM clean) AS clean_rows,
           (SELECT count(DISTINCT area) FROM clean) AS area_count,
           (SELECT max(year) FROM clean) AS last_year
    FROM area_months
)
SELECT *, area_count * 12 * greatest(horizon - last_year, 0) AS future_rows,
       clean_rows + future_rows AS total_rows, future_rows > 0 AS has_future
FROM sizes
"""


def validate_history(spark: SparkSession, folder: str) -> DataFrame:
    """Split the history into valid and quarantined rows, and return the quarantined rows."""
    workspace = Workspace.scratch(spark)
    quarantine_table = workspace.table("quarantine")
    validate_and_quarantine_history(
        read_table(spark, folder, "area_months"),
        workspace.table("history"),
        quarantine_table,
    )
    return spark.table(quarantine_table)


VALIDATE_HISTORY_SQL = f"""
SELECT * EXCLUDE (mag), CASE
    WHEN area IS NULL OR year IS NULL OR month IS NULL OR quake_count IS NULL
      OR max_mag IS NULL OR label_quake_ge_4 IS NULL THEN 'null_field'
    WHEN mag IS NULL THEN 'bad_mag'
    WHEN year NOT BETWEEN 1900 AND 2040 OR month NOT BETWEEN 1 AND 12 THEN 'bad_period'
    WHEN quake_count < 0 THEN 'negative_count'
    WHEN label_quake_ge_4 <> if(mag >= 4, 1, 0) THEN 'label_mismatch'
END AS reason
FROM (SELECT *, {sql.parse_decimal(sql.trimmed("max_mag"))} AS mag FROM area_months)
WHERE reason IS NOT NULL
"""


def history_key_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate area-months, which are overweighted in training and cause key collisions."""
    return profile.find_key_conflicts(inputs.clean(spark, folder))


HISTORY_KEY_CONFLICTS_SQL = f"""
WITH {sql.CLEAN_CTE}
SELECT area, year, month, count(*) AS row_count,
       count(DISTINCT (quake_count, max_mag, label_quake_ge_4)) AS variants,
       min(quake_count) AS min_count, max(quake_count) AS max_count,
       count(DISTINCT label_quake_ge_4) > 1 AS labels_differ
FROM clean
GROUP BY ALL
HAVING count(*) > 1
"""


def area_coverage(spark: SparkSession, folder: str) -> DataFrame:
    """Report the date range of each area's history and its present and missing month counts."""
    return profile.compute_area_coverage(
        inputs.panel(spark, folder), read_table(spark, folder, "areas")
    )


AREA_COVERAGE_SQL = f"""
WITH {sql.PANEL_CTE}
SELECT area, count(areas.area) > 0 AS registered,
       min(first_day) AS first_month, max(first_day) AS last_month,
       count(first_day) AS months_present,
       coalesce(date_diff('month', first_month, last_month) + 1 - months_present, 0)
           AS months_missing
FROM panel FULL JOIN areas USING (area)
GROUP BY 1
"""
