"""Queries that read, write and audit the cells of the key-value store."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tremorcast.operators import audits, cells
from tremorcast.operators.cells import Decoding
from tremorcast.plans.publishing import (
    ReleaseStore,
    import_cells,
    read_cells,
    write_cells,
)
from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import COUNT, LABEL, MAX_MAG, PROB
from tremorcast.sources.catalog import Workspace
from tremorcast.sources.dataset import read_table
from tremorcast.sources.scratch import fresh_folder


def export_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Export the serving rows as cells for a bulk load, then read back and return the cells."""
    export_folder = fresh_folder(spark)
    write_cells(inputs.serving(spark, folder), export_folder)
    return read_cells(spark, export_folder).select(
        "rowkey",
        "cell_name",
        F.hex("cell_value").alias("value_hex"),
        cells.decode_cell_value(Decoding.DECLARED).alias("decoded_value"),
    )


def fold_cells(spark: SparkSession, folder: str) -> DataFrame:
    """Pivot the write log to one row per key, with each measure's latest value hex-encoded."""
    hex_names = {
        COUNT: "count_hex",
        MAX_MAG: "mag_hex",
        LABEL: "label_hex",
        PROB: "prob_hex",
    }
    df = cells.raw_rows(read_table(spark, folder, "serving_cells"))
    return df.withColumns({name: F.hex(name) for name in hex_names}).withColumnsRenamed(
        hex_names
    )


FOLD_CELLS_SQL = f"""
WITH {sql.RAW_ROWS_CTE}
SELECT rowkey, hex(count_cell) AS count_hex, hex(mag_cell) AS mag_hex,
       hex(label_cell) AS label_hex, hex(prob_cell) AS prob_hex,
       count(DISTINCT cell_name) FILTER (cell_name NOT IN (
           's:quake_count', 's:max_mag', 's:label_quake_ge_4', 's:pred_prob_ge_4'
       )) AS other_cells,
       count(DISTINCT seq) AS writes
FROM raw_rows JOIN serving_cells USING (rowkey)
GROUP BY ALL
"""


def decode_cells_declared(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the store into a typed table using each column's declared encoding."""
    table = Workspace.scratch(spark).table("decoded")
    return import_cells(
        read_table(spark, folder, "serving_cells"), table, Decoding.DECLARED
    )


DECODE_CELLS_DECLARED_SQL = (
    f"WITH {sql.RAW_ROWS_CTE}, {sql.DECLARED} SELECT * FROM declared"
)


def decode_cells_lenient(spark: SparkSession, folder: str) -> DataFrame:
    """Decode the store into a typed table, inferring binary or text encoding from cell length."""
    table = Workspace.scratch(spark).table("decoded")
    return import_cells(
        read_table(spark, folder, "serving_cells"), table, Decoding.LENIENT
    )


DECODE_CELLS_LENIENT_SQL = (
    f"WITH {sql.RAW_ROWS_CTE}, {sql.LENIENT} SELECT * FROM lenient"
)


def decoder_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find cells where declared and lenient decoding differ, such as eight-character text."""
    return cells.find_ambiguous_cells(read_table(spark, folder, "serving_cells"))


DECODER_DISAGREEMENTS_SQL = f"""
WITH {sql.RAW_ROWS_CTE}, {sql.DECLARED}, {sql.LENIENT},
declared_cells AS (
    FROM (SELECT rowkey, COLUMNS(* EXCLUDE (rowkey))::DOUBLE FROM declared)
    UNPIVOT INCLUDE NULLS (declared_value FOR measure IN ({sql.MEASURES}))
),
lenient_cells AS (
    FROM (SELECT rowkey, COLUMNS(* EXCLUDE (rowkey))::DOUBLE FROM lenient)
    UNPIVOT (lenient_value FOR measure IN ({sql.MEASURES}))
)
SELECT * FROM (
    SELECT rowkey, 's:' || measure AS cell_name, declared_value, lenient_value
    FROM declared_cells JOIN lenient_cells USING (rowkey, measure)
    WHERE declared_value IS DISTINCT FROM lenient_value
)
SEMI JOIN serving_cells USING (rowkey, cell_name)
"""


def unreachable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find stored row keys that no valid search can match, with the reason for each."""
    write_log = read_table(spark, folder, "serving_cells")
    return audits.find_unreachable_keys(write_log, inputs.search_rules(spark, folder))


UNREACHABLE_KEYS_SQL = rf"""
SELECT rowkey, CASE
           WHEN len(string_split(rowkey, '#')) <> 3 THEN 'bad_shape'
           WHEN area <> upper({sql.trimmed("area")}) THEN 'unnormalised_area'
           WHEN {sql.STATE} NOT IN {sql.CONTIGUOUS_STATES} THEN 'invalid_state'
           WHEN NOT regexp_matches(rowkey, '#(19\d\d|20[0-3]\d|2040)#(0[1-9]|1[0-2])$')
               THEN 'bad_period'
       END AS reason,
       cell_count, last_written_at
FROM (
    SELECT rowkey, split_part(rowkey, '#', 1) AS area, count(DISTINCT cell_name) AS cell_count,
           max(written_at) AS last_written_at
    FROM serving_cells
    GROUP BY rowkey
)
WHERE reason IS NOT NULL
"""


def upsert_release(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the scored months into the store and return its updated, inserted and stale rows."""
    store = ReleaseStore(spark, fresh_folder(spark))
    store.inherit(read_table(spark, folder, "serving_cells"))
    store.load(inputs.serving(spark, folder), release=1)
    return store.read()


UPSERT_RELEASE_SQL = f"""
WITH {sql.SERVING_CTE}, {sql.RAW_ROWS_CTE}, {sql.DECLARED}
SELECT rowkey,
       coalesce(s.quake_count, if(d.rowkey IS NULL, 0, d.quake_count)) AS quake_count,
       coalesce(s.max_mag, d.max_mag, 0) AS max_mag,
       coalesce(s.label_quake_ge_4, d.label_quake_ge_4, 0) AS label_quake_ge_4,
       coalesce(s.pred_prob_ge_4, d.pred_prob_ge_4, 0) AS pred_prob_ge_4,
       CASE WHEN d.rowkey IS NULL THEN 'inserted' WHEN s.rowkey IS NULL THEN 'stale'
            ELSE 'updated' END AS outcome
FROM serving s FULL JOIN declared d USING (rowkey)
"""


def release_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Compute per-state drift between the scored months and the store's current rows."""
    return audits.compute_release_drift(
        inputs.serving(spark, folder), read_table(spark, folder, "serving_cells")
    )


RELEASE_DRIFT_SQL = f"""
WITH {sql.SERVING_CTE}, {sql.RAW_ROWS_CTE},
matched AS (
    SELECT regexp_extract(rowkey, '^[^#-]*') AS state,
           s.rowkey IS NOT NULL AS released, r.rowkey IS NOT NULL AS live,
           {sql.parse_decimal(sql.cell_text("prob_cell"))} AS live_prob,
           CASE WHEN {sql.is_probability()} AND {sql.is_probability("live_prob")}
                THEN abs(pred_prob_ge_4 - live_prob) END AS change
    FROM serving s FULL JOIN raw_rows r USING (rowkey)
)
SELECT state, count(*) FILTER (NOT live) AS new_keys, count(*) FILTER (NOT released) AS stale_keys,
       count(*) FILTER (live AND released) AS shared_keys, count(change) AS compared_keys,
       avg(change) AS mean_abs_change, max(change) AS max_abs_change
FROM matched
GROUP BY state
"""


def release_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the puts and deletes that sync the store with the scores without a full reload."""
    write_log = read_table(spark, folder, "serving_cells")
    changes = cells.diff_cells(inputs.serving(spark, folder), write_log)
    new_value = F.when(
        F.isnotnull("cell_value"), cells.decode_cell_value(Decoding.DECLARED)
    )
    return changes.select("rowkey", "cell_name", "action", new_value.alias("new_value"))


RELEASE_CHANGES_SQL = f"""
WITH {sql.SERVING_CTE}, {sql.RAW_ROWS_CTE}, {sql.DECLARED}, {sql.LENIENT},
wanted AS ({sql.unpivot_measures("serving")}),
stored AS (FROM ({sql.unpivot_measures("lenient")}) SEMI JOIN serving_cells USING (rowkey, cell_name)),
unambiguous AS (FROM stored INTERSECT {sql.unpivot_measures("declared")})
SELECT rowkey, cell_name, 'put' AS action, value AS new_value
FROM (FROM wanted EXCEPT FROM unambiguous)
UNION ALL
SELECT rowkey, cell_name, 'delete', NULL
FROM stored SEMI JOIN serving USING (rowkey) ANTI JOIN wanted USING (rowkey, cell_name)
UNION ALL
SELECT rowkey, NULL, 'delete_row', NULL FROM raw_rows ANTI JOIN serving USING (rowkey)
"""
