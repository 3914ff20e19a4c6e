"""Queries that answer search requests and report on search traffic."""

from pyspark.sql import DataFrame, SparkSession

from tremorcast.operators import audits, demand, outlook, search
from tremorcast.operators.requests import validate
from tremorcast.operators.serving import select_servable_months
from tremorcast.queries import inputs
from tremorcast.queries import shared_sql as sql
from tremorcast.schema import KEY
from tremorcast.sources.dataset import read_table

_ASCII_SPACE = r"[\s\x{0B}]"
_PARSED_CTE = f"""parsed AS (
    SELECT *, {sql.key()} AS rowkey
    FROM (
        SELECT request_id, upper(area) AS area,
               {sql.parse_integer(sql.trimmed("year", _ASCII_SPACE))} AS year,
               {sql.parse_integer(sql.trimmed("month", _ASCII_SPACE))} AS month
        FROM search_requests
    )
    WHERE COLUMNS(*) IS NOT NULL
)"""
_AS_TEXT_CTE = f"""{sql.VALIDATED_REQUESTS_CTE},
as_text AS (SELECT *, CASE WHEN refusal IS NULL THEN {sql.key()} END AS rowkey FROM screened)"""


def validate_requests(spark: SparkSession, folder: str) -> DataFrame:
    """Normalise and validate each search request, adding a row key if it is valid."""
    validated_df = validate(
        _read_search_requests(spark, folder), inputs.search_rules(spark, folder)
    )
    return validated_df.select("request_id", *KEY, "status", "rowkey")


VALIDATE_REQUESTS_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}
SELECT request_id, area, year, month, status, rowkey FROM checked
"""


def search_validated(spark: SparkSession, folder: str) -> DataFrame:
    """Fully validate each search and answer it from the serving rows, with a status message."""
    serving_df = inputs.serving(spark, folder)
    return search.answer(
        _read_search_requests(spark, folder),
        serving_df,
        inputs.search_rules(spark, folder),
    )


SEARCH_VALIDATED_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE}
SELECT request_id,
       CASE WHEN status <> 'valid' THEN status WHEN s.rowkey IS NULL THEN 'missing'
            ELSE 'ok' END AS status,
       c.rowkey, {sql.MEASURES},
       CASE c.status
           WHEN 'incomplete' THEN 'Give an area, a year and a month'
           WHEN 'invalid_state' THEN 'No covered state matches ' || c.area
           WHEN 'invalid_period'
               THEN 'Give a year from 1900 to 2040 and a month from 1 to 12 to search ' || c.area
           ELSE if(s.rowkey IS NULL, 'Nothing is published for ', 'Activity and risk for ')
               || c.area || ' in ' || c.year || '/' || c.month
       END AS message
FROM checked c LEFT JOIN serving s USING (rowkey)
"""


def search_formatted(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each search from the store using the text front end's display format."""
    rules = inputs.search_rules(spark, folder)
    return search.answer_as_text(
        _read_search_requests(spark, folder), _log(spark, folder), rules
    )


SEARCH_FORMATTED_SQL = f"""
WITH {_AS_TEXT_CTE}, {sql.RAW_ROWS_CTE}, {sql.DECLARED},
shown AS (
    SELECT rowkey, quake_count, {sql.format_half_up("max_mag")} AS max_mag_text,
           if(label_quake_ge_4 = 1, 'Yes', 'No') AS quake_occurred,
           {sql.format_half_up("(pred_prob_ge_4 * 100)")} || ' %' AS percent_text
    FROM declared
)
SELECT request_id, coalesce(refusal, if(shown.rowkey IS NULL, 'missing', 'ok')) AS status,
       shown.* EXCLUDE (rowkey)
FROM as_text LEFT JOIN shown USING (rowkey)
"""


def search_records(spark: SparkSession, folder: str) -> DataFrame:
    """Answer each search from the store using the parsed front end's typed record format."""
    return search.answer_as_records(
        _read_search_requests(spark, folder), _log(spark, folder)
    )


SEARCH_RECORDS_SQL = f"""
WITH {_PARSED_CTE}, {sql.RAW_ROWS_CTE}, {sql.LENIENT}
SELECT request_id,
       CASE WHEN p.rowkey IS NULL THEN 'bad_request' WHEN l.rowkey IS NULL THEN 'missing'
            ELSE 'ok' END AS status,
       p.area, p.year, p.month, {sql.MEASURES}
FROM search_requests LEFT JOIN parsed p USING (request_id) LEFT JOIN lenient l USING (rowkey)
"""


def unanswered_searches(spark: SparkSession, folder: str) -> DataFrame:
    """Find valid searches with no matching serving row, to retry after the next release."""
    serving_df = inputs.serving(spark, folder)
    unanswered_df = search.find_unanswered_requests(
        _read_search_requests(spark, folder),
        serving_df,
        inputs.search_rules(spark, folder),
    )
    return unanswered_df.select("request_id", "requested_at", "visitor_id", "rowkey")


UNANSWERED_SEARCHES_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE}
SELECT request_id, requested_at, visitor_id, rowkey FROM valid ANTI JOIN serving USING (rowkey)
"""


def lookup_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Replay each valid search as a point-in-time lookup in the store at its request time."""
    rules = inputs.search_rules(spark, folder)
    return search.counts_as_of(
        _read_search_requests(spark, folder), _log(spark, folder), rules
    )


LOOKUP_AS_OF_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE},
writes AS (
    SELECT rowkey, written_at, max(seq) AS seq, arg_max(cell_value, seq) AS cell
    FROM serving_cells
    WHERE cell_name = 's:quake_count'
    GROUP BY ALL
)
SELECT request_id, v.rowkey, seq,
       CASE WHEN seq IS NOT NULL THEN {sql.decode_declared_count("cell")} END AS quake_count,
       coalesce(
           (SELECT max(written_at) FROM writes WHERE rowkey = v.rowkey) > requested_at, false
       ) AS written_later
FROM valid v ASOF LEFT JOIN writes w ON v.rowkey = w.rowkey AND requested_at >= written_at
"""


def audit_answers_against_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Flag false negatives in answers to valid searches, using the live feed as of request time."""
    valid_requests_df = inputs.valid_searches(spark, folder)
    serving_df = inputs.serving(spark, folder)
    return search.audit_answers(
        valid_requests_df, read_table(spark, folder, "quake_reports"), serving_df
    )


AUDIT_ANSWERS_AGAINST_FEED_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE},
known AS (
    SELECT request_id, count(DISTINCT event_id) AS quakes, max(mag) AS known_max_mag
    FROM valid v JOIN quake_reports r
      ON r.area = v.area AND year(event_time) = year AND month(event_time) = month
    WHERE received_at <= requested_at AND NOT isnan(mag) AND r.status IS DISTINCT FROM 'deleted'
      AND NOT EXISTS (
          FROM quake_reports newer
          WHERE newer.event_id = r.event_id AND newer.report_id > r.report_id
            AND newer.received_at <= requested_at
      )
    GROUP BY request_id
)
SELECT request_id, v.rowkey, coalesce(quakes, 0) AS known_quakes, known_max_mag,
       CASE WHEN s.rowkey IS NULL THEN 'missing' WHEN label_quake_ge_4 = 1 THEN 'yes'
            WHEN known_max_mag >= 4 THEN 'false_no' ELSE 'no' END AS verdict
FROM valid v LEFT JOIN known USING (request_id) LEFT JOIN serving s USING (rowkey)
"""


def twelve_month_outlook(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the twelve-month forward risk and the peak-risk month for each valid search."""
    scored_df = read_table(spark, folder, "scored_months")
    return outlook.compute_twelve_month_risk(
        _read_search_requests(spark, folder),
        scored_df,
        inputs.search_rules(spark, folder),
    )


TWELVE_MONTH_OUTLOOK_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE},
usable AS (
    SELECT area, year * 12 + month AS place, rowkey, pred_prob_ge_4 AS p
    FROM serving
    WHERE {sql.is_probability()}
)
SELECT request_id, count(p)::INTEGER AS months_found, sum(p) AS expected_positives,
       1 - product(1 - p) AS any_prob, first(rowkey ORDER BY p DESC, place) AS peak_rowkey
FROM (SELECT request_id, area, year * 12 + month + unnest(range(12)) AS place FROM valid)
LEFT JOIN usable USING (area, place)
GROUP BY request_id
"""


def missing_keys_report(spark: SparkSession, folder: str) -> DataFrame:
    """Report unpublished keys requested by valid searches, with the reason each is missing."""
    servable_df = select_servable_months(
        read_table(spark, folder, "scored_months"), by_area=True
    )
    return demand.find_missing_keys(inputs.valid_searches(spark, folder), servable_df)


MISSING_KEYS_REPORT_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE},
spans AS (
    SELECT area, min([year, month]) AS low, max([year, month]) AS high FROM serving GROUP BY area
)
SELECT rowkey, count(*) AS requests, count(DISTINCT visitor_id) AS visitors,
       CASE WHEN low IS NULL THEN 'unknown_area' WHEN [year, month] < low THEN 'too_early'
            WHEN [year, month] > high THEN 'too_late' ELSE 'gap' END AS reason
FROM valid ANTI JOIN serving USING (rowkey) LEFT JOIN spans USING (area)
GROUP BY ALL
"""


def search_outcomes_daily(spark: SparkSession, folder: str) -> DataFrame:
    """Count searches per day by outcome: invalid, missing or answered."""
    serving_df = inputs.serving(spark, folder)
    return demand.count_daily_outcomes(
        _read_search_requests(spark, folder),
        serving_df,
        inputs.search_rules(spark, folder),
    )


SEARCH_OUTCOMES_DAILY_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE}
SELECT requested_at::DATE AS request_date, count(*) AS requests,
       count(*) - count(c.rowkey) AS invalid, count(c.rowkey) - count(s.rowkey) AS missing,
       count(s.rowkey) AS answered, count(DISTINCT visitor_id) AS visitors,
       count(s.rowkey) / nullif(count(c.rowkey), 0) AS hit_rate
FROM checked c LEFT JOIN serving s USING (rowkey)
GROUP BY 1
"""


def search_visits(spark: SparkSession, folder: str) -> DataFrame:
    """Sessionise each visitor's searches to identify sessions with no answered search."""
    serving_df = inputs.serving(spark, folder)
    return demand.sessionise_searches(
        _read_search_requests(spark, folder),
        serving_df,
        inputs.search_rules(spark, folder),
    )


SEARCH_VISITS_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}, {sql.SERVING_CTE},
marked AS (
    SELECT visitor_id, requested_at, s.rowkey AS answer,
           requested_at - lag(requested_at) OVER (PARTITION BY visitor_id ORDER BY requested_at)
               >= INTERVAL 30 MINUTE AS resumed
    FROM checked LEFT JOIN serving s USING (rowkey)
    WHERE visitor_id IS NOT NULL
)
SELECT visitor_id, min(requested_at) AS started_at, max(requested_at) AS ended_at,
       count(*) AS searches, count(answer) AS answered
FROM (
    SELECT *, count(*) FILTER (resumed) OVER (PARTITION BY visitor_id ORDER BY requested_at) AS n
    FROM marked
)
GROUP BY visitor_id, n
"""


def front_end_disagreements(spark: SparkSession, folder: str) -> DataFrame:
    """Find searches that only one of the two front ends answers."""
    rules = inputs.search_rules(spark, folder)
    return audits.find_front_end_mismatches(
        _read_search_requests(spark, folder), _log(spark, folder), rules
    )


FRONT_END_DISAGREEMENTS_SQL = f"""
WITH {_AS_TEXT_CTE}, {_PARSED_CTE},
hits AS (
    SELECT request_id, t.rowkey AS text_key, p.rowkey AS parsed_key,
           EXISTS (SELECT 1 FROM serving_cells WHERE rowkey = t.rowkey) AS text_hit,
           EXISTS (SELECT 1 FROM serving_cells WHERE rowkey = p.rowkey) AS parsed_hit
    FROM as_text t LEFT JOIN parsed p USING (request_id)
)
SELECT request_id, text_key, parsed_key, if(text_hit, 'text', 'parsed') AS answered_by
FROM hits
WHERE text_hit <> parsed_hit
"""


def approx_search_reach(spark: SparkSession, folder: str) -> DataFrame:
    """Compute approximate distinct counts of visitors and searched keys per state and week."""
    return demand.estimate_weekly_reach(inputs.valid_searches(spark, folder))


def approx_hot_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find hot row keys worth caching: those requested by at least 0.5% of valid searches."""
    return demand.find_hot_keys(inputs.valid_searches(spark, folder))


APPROX_HOT_KEYS_SQL = f"""
WITH {sql.VALIDATED_REQUESTS_CTE}
SELECT rowkey, count(*) AS requests
FROM valid
GROUP BY rowkey
HAVING 200 * count(*) >= (SELECT count(*) FROM valid)
"""


def _read_search_requests(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "search_requests")


def _log(spark: SparkSession, folder: str) -> DataFrame:
    return read_table(spark, folder, "serving_cells")
