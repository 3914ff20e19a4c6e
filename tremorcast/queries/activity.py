"""Reports on historical earthquake activity."""

from pyspark.sql import DataFrame, SparkSession

from tremorcast.operators import activity, spatial
from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import OBSERVED
from tremorcast.sources.dataset import read_table


def trailing_activity(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity over the preceding twelve months for each area-month."""
    return activity.with_trailing_activity(inputs.panel(spark, folder)).drop(*OBSERVED)


TRAILING_ACTIVITY_SQL = f"""
WITH {sql.PANEL_CTE},
earlier AS (
    SELECT now.area, now.year, now.month, past.quake_count, past.max_mag,
           past.label_quake_ge_4 = 1 AS positive,
           date_diff('month', past.first_day, now.first_day) AS age
    FROM panel now LEFT JOIN panel past ON past.area = now.area AND past.first_day < now.first_day
)
SELECT area, year, month, (count(*) FILTER (age <= 12))::INTEGER AS months_seen,
       coalesce(sum(quake_count) FILTER (age <= 12), 0)::BIGINT AS prior_quakes,
       (count(*) FILTER (age <= 12 AND positive))::INTEGER AS prior_positives,
       max(max_mag) FILTER (age <= 12) AS prior_max_mag,
       (min(age) FILTER (positive))::INTEGER AS months_since_positive
FROM earlier
GROUP BY ALL
"""


def state_activity_rollup(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate activity by state and month, with yearly, per-state and overall totals."""
    return activity.rollup_state_activity(inputs.panel(spark, folder))


STATE_ACTIVITY_ROLLUP_SQL = f"""
WITH {sql.PANEL_CTE}
SELECT CASE grouping(state, year, month)
           WHEN 0 THEN 'month' WHEN 1 THEN 'year' WHEN 3 THEN 'state' ELSE 'all' END AS grain,
       state, year, month, count(DISTINCT area) AS area_count,
       sum(quake_count)::BIGINT AS quake_count, max(max_mag) AS max_mag,
       count(*) FILTER (label_quake_ge_4 = 1) AS positive_months
FROM (SELECT *, {sql.STATE} AS state FROM panel)
GROUP BY ROLLUP (state, year, month)
HAVING count(*) > 0
"""


def seasonal_base_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the historical positive rate by state and calendar month."""
    return activity.compute_seasonal_rates(inputs.panel(spark, folder))


SEASONAL_BASE_RATES_SQL = f"""
WITH {sql.PANEL_CTE},
outcomes AS (
    SELECT {sql.STATE} AS state, month, (label_quake_ge_4 = 1)::INTEGER AS outcome,
           avg(outcome) OVER (PARTITION BY state) AS state_rate
    FROM panel
)
SELECT state, month, count(*) AS observed, sum(outcome)::BIGINT AS positives,
       avg(outcome) AS base_rate, base_rate / nullif(max(state_rate), 0) AS seasonal_lift
FROM outcomes
GROUP BY state, month
"""


def quiet_spells(spark: SparkSession, folder: str) -> DataFrame:
    """Find each area's runs of consecutive months with no quake of magnitude 4.0 or higher."""
    return activity.find_quiet_runs(inputs.panel(spark, folder))


QUIET_SPELLS_SQL = f"""
WITH {sql.PANEL_CTE},
spells AS (
    SELECT area, min(first_day) AS first_month, count(*)::INTEGER AS quiet_months,
           sum(quake_count)::BIGINT AS quake_count, max(first_day) + INTERVAL 1 MONTH AS next_month
    FROM (
        SELECT *,
               year * 12 + month - row_number() OVER (PARTITION BY area ORDER BY first_day) AS run
        FROM panel
        WHERE label_quake_ge_4 <> 1
    )
    GROUP BY area, run
)
SELECT spells.* EXCLUDE (next_month), if(panel.area IS NULL, 'no_data', 'quake') AS ended_by
FROM spells LEFT JOIN panel ON panel.area = spells.area AND panel.first_day = next_month
"""


def high_risk_regions(spark: SparkSession, folder: str) -> DataFrame:
    """Group adjacent high-risk areas into regions (connected components) for a hazard map."""
    areas = read_table(spark, folder, "areas")
    return spatial.group_into_regions(
        spatial.find_high_risk_areas(inputs.panel(spark, folder), areas)
    )


HIGH_RISK_REGIONS_SQL = f"""
WITH RECURSIVE {sql.PANEL_CTE},
risky AS (
    SELECT * FROM areas
    WHERE area IN (
        SELECT area FROM panel GROUP BY area
        HAVING 10 * count(*) FILTER (label_quake_ge_4 = 1) >= count(*)
    )
),
corners AS (SELECT area, unnest(outline, recursive := true) FROM risky),
touching AS (
    SELECT DISTINCT a.area, b.area AS neighbour FROM corners a JOIN corners b USING (lon, lat)
),
reach(area, member) AS (
    SELECT area, area FROM risky
    UNION
    SELECT reach.area, neighbour FROM reach JOIN touching ON touching.area = member
)
SELECT area, min(member) AS region_code, count(*) AS region_areas FROM reach GROUP BY area
"""
