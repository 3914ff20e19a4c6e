"""Queries that publish the stored scores and derive risk metrics from them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import outlook
from tremorcast.operators.borrowing import completed_forecast
from tremorcast.operators.demand import top_key_per_state
from tremorcast.operators.joins import lookup_join
from tremorcast.operators.rows import preview
from tremorcast.operators.search import MISSING, OK
from tremorcast.operators.serving import format_for_display, fetch
from tremorcast.plans.publishing import (
    create_serving_table,
    publish,
    replace_serving_table,
)
from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import KEY, MEASURES, PROB
from tremorcast.sources.catalog import Workspace, register_table, replace_table
from tremorcast.sources.dataset import read_table, table_path
from tremorcast.sources.scratch import checkpoint


def publish_serving_table(spark: SparkSession, folder: str) -> DataFrame:
    """Add row keys to the scored rows, load them into the serving table, and return the table."""
    workspace = Workspace.scratch(spark)
    scored_table = workspace.table("scored")
    serving_table = workspace.table("serving")
    register_table(spark, scored_table, table_path(folder, "scored_months"))
    create_serving_table(spark, serving_table)
    publish(spark, scored_table, serving_table, workspace.table("refused_months"))
    return spark.table(serving_table)


PUBLISH_SERVING_TABLE_SQL = (
    f"WITH {sql.SERVING_CTE} SELECT rowkey, {sql.MEASURES} FROM serving"
)


def point_lookup(
    spark: SparkSession, folder: str, area: str = "ca", year: int = 2030, month: int = 3
) -> DataFrame:
    """Write the serving table and fetch one area-month from it by key."""
    return fetch(
        spark.table(inputs.write_serving_table(spark, folder)), area, year, month
    )


POINT_LOOKUP_SQL = f"""
WITH {sql.SERVING_CTE}
SELECT rowkey, area, year, month, {sql.MEASURES} FROM serving WHERE rowkey = 'CA#2030#03'
"""


def warm_cache_after_restart(spark: SparkSession, folder: str) -> DataFrame:
    """Reopen the published table from its folder, and fetch each state's most searched key."""
    workspace = Workspace.scratch(spark)
    replace_serving_table(
        read_table(spark, folder, "scored_months"), workspace.table("serving")
    )
    serving_df = spark.table(workspace.reopened().table("serving")).withColumn(
        "status", F.lit(OK)
    )
    top_keys_df = checkpoint(top_key_per_state(inputs.valid_searches(spark, folder)))
    joined_df = lookup_join(
        top_keys_df, serving_df, "rowkey", spread_by="state"
    ).fillna(MISSING, "status")
    return joined_df.select(*top_keys_df.columns, "status", *MEASURES)


WARM_CACHE_AFTER_RESTART_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE},
wanted AS (
    SELECT {sql.STATE} AS state, rowkey, count(*) AS requests
    FROM valid
    GROUP BY state, rowkey
    QUALIFY row_number() OVER (PARTITION BY state ORDER BY requests DESC, rowkey) = 1
)
SELECT wanted.*, if(area IS NULL, 'missing', 'ok') AS status, {sql.MEASURES}
FROM wanted LEFT JOIN serving USING (rowkey)
"""


def forecast_uncovered_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Store a forecast per registered area, imputing from neighbour, state or global means."""
    forecast_table = Workspace.scratch(spark).table("completed_forecast")
    areas_df = read_table(spark, folder, "areas")
    replace_table(
        completed_forecast(inputs.forecast(spark, folder), areas_df), forecast_table
    )
    return spark.table(forecast_table)


FORECAST_UNCOVERED_AREAS_SQL = f"""
WITH {sql.FORECAST_CTE},
corners AS (SELECT area, unnest(outline, recursive := true) FROM areas),
touching AS (
    SELECT DISTINCT a.area AS borrower, b.area FROM corners a JOIN corners b USING (lon, lat)
),
offers AS (
    SELECT area, year, month, 1 AS choice, p AS mean, 1 AS donors
    FROM forecast SEMI JOIN areas USING (area)
    UNION ALL
    SELECT borrower, year, month, 2, avg(p), count(*)
    FROM forecast JOIN touching USING (area)
    GROUP BY borrower, year, month
    UNION ALL
    SELECT area, year, month, if(state IS NULL, 4, 3), mean, donors
    FROM areas JOIN (
        SELECT year, month, {sql.STATE} AS state, avg(p) AS mean, count(*) AS donors
        FROM forecast
        GROUP BY year, month, ROLLUP (state)
    ) ON coalesce(state = {sql.STATE}, true)
)
SELECT area, year, month, mean AS pred_prob_ge_4,
       ['own', 'neighbours', 'state', 'all'][choice] AS basis, donors
FROM offers
QUALIFY choice = min(choice) OVER (PARTITION BY area, year, month)
"""


def format_results(spark: SparkSession, folder: str) -> DataFrame:
    """Format each serving row as display strings for the results page."""
    return format_for_display(inputs.serving(spark, folder))


FORMAT_RESULTS_SQL = f"""
WITH {sql.SERVING_CTE}
SELECT rowkey, {sql.format_half_up("mag")} AS max_mag_text,
       if(label_quake_ge_4 = 1, 'Yes', 'No') AS quake_occurred,
       {sql.format_half_up("share")} || ' %' AS percent_half_up,
       {sql.format_half_even("share")} || ' %' AS percent_half_even
FROM (
    SELECT *, coalesce(max_mag, 0) AS mag, coalesce(pred_prob_ge_4, 0) * 100 AS share FROM serving
)
"""


def forecast_preview(spark: SparkSession, folder: str) -> DataFrame:
    """Return the first scored future rows for manual review before publishing."""
    future_df = (
        read_table(spark, folder, "scored_months")
        .filter(F.col("year") > inputs.LAST_OBSERVED_YEAR)
        .na.drop(subset=KEY)
    )
    return preview(future_df.select(*KEY, PROB), ["year", "area", "month", PROB])


FORECAST_PREVIEW_SQL = """
SELECT row_number() OVER (ORDER BY year, area, month, pred_prob_ge_4 NULLS FIRST)::INTEGER
           AS ordinal,
       area, year, month, pred_prob_ge_4
FROM scored_months
WHERE year > 2020 AND area IS NOT NULL AND month IS NOT NULL
QUALIFY ordinal <= 20
"""


def annual_area_risk(spark: SparkSession, folder: str) -> DataFrame:
    """Compute each area's annual and cumulative probability of at least one M4.0+ quake."""
    return outlook.compute_yearly_risk(inputs.forecast(spark, folder))


ANNUAL_AREA_RISK_SQL = f"""
WITH {sql.FORECAST_CTE}
SELECT area, year, count(*)::INTEGER AS months_found, 1 - product(1 - p) AS year_prob,
       1 - product(product(1 - p)) OVER (PARTITION BY area ORDER BY year) AS cumulative_prob
FROM forecast
GROUP BY area, year
"""


def top_risk_areas(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ten highest-risk searchable areas for each forecast month."""
    is_searchable = inputs.search_rules(spark, folder).allows_area()
    return outlook.rank_riskiest_areas(
        inputs.forecast(spark, folder).filter(is_searchable)
    )


TOP_RISK_AREAS_SQL = f"""
WITH {sql.FORECAST_CTE}
SELECT year, month,
       row_number() OVER (PARTITION BY year, month ORDER BY p DESC, area)::INTEGER AS risk_rank,
       area, p AS pred_prob_ge_4
FROM forecast
WHERE {sql.STATE} IN {sql.CONTIGUOUS_STATES}
QUALIFY risk_rank <= 10
"""


def state_risk_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Combine area forecasts into each state's monthly probability of at least one M4.0+ quake."""
    return outlook.compute_state_risk(inputs.forecast(spark, folder))


STATE_RISK_OUTLOOK_SQL = f"""
WITH {sql.FORECAST_CTE}
SELECT {sql.STATE} AS state, year, month, count(*) AS area_count, sum(p) AS expected_areas,
       1 - product(1 - p) AS any_prob, first(area ORDER BY p DESC, area) AS top_area
FROM forecast
GROUP BY ALL
"""
