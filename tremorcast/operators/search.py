"""Batch lookup of search requests with a single join. Every request gets exactly one response."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.codecs import declared_count
from tremorcast.functions.display import percent, two_decimals, yes_no
from tremorcast.functions.keys import key_period, row_key
from tremorcast.functions.months import extract_year_and_month
from tremorcast.operators import requests as forms
from tremorcast.operators.cells import Decoding, cell_name, decode_rows
from tremorcast.operators.intervals import aggregate_active_intervals
from tremorcast.operators.joins import find_hot_values, lookup_join
from tremorcast.operators.reports import build_validity_intervals
from tremorcast.operators.requests import SearchRules
from tremorcast.operators.running import running_maxima
from tremorcast.schema import COUNT, KEY, LABEL, MAX_MAG, MEASURES, PROB, THRESHOLD
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

OK = "ok"
MISSING = "missing"
INVALID = "invalid"


def look_up(
    requests: DataFrame, validate: Callable[[DataFrame], DataFrame], serving: DataFrame
) -> DataFrame:
    """Validate requests and join their serving rows; status `valid` becomes `ok` or `missing`."""
    stored = serving.withColumn("_stored", F.lit(True))
    joined = lookup_join(
        requests, stored, "rowkey", spread_by="request_id", prepare=validate
    )
    status = (
        F.when(F.col("status") != forms.VALID, F.col("status"))
        .when(F.col("_stored"), OK)
        .otherwise(MISSING)
    )
    return joined.withColumn("status", status).drop("_stored")


def answer(requests: DataFrame, serving: DataFrame, rules: SearchRules) -> DataFrame:
    """Answer search requests from a serving table, with a `status` and a user-facing `message`."""
    results = look_up(requests, partial(forms.validate, rules=rules), serving)
    return results.select(
        "request_id", "status", "rowkey", *MEASURES, _status_message(rules)
    )


def answer_status_only(
    requests: DataFrame, serving: DataFrame, rules: SearchRules
) -> DataFrame:
    """Like `answer`, for API clients: omit the message and report every rejection as `invalid`."""
    status = F.when(F.col("status").isin(OK, MISSING), F.col("status")).otherwise(
        INVALID
    )
    return answer(requests, serving, rules).withColumn("status", status).drop("message")


def find_unanswered_requests(
    requests: DataFrame, serving: DataFrame, rules: SearchRules
) -> DataFrame:
    """Return the valid requests whose key is not in the serving table."""
    results = look_up(
        requests, partial(forms.validate, rules=rules), serving.select("rowkey")
    )
    return results.filter(F.col("status") == MISSING).drop("status")


def answer_as_text(
    requests: DataFrame, write_log: DataFrame, rules: SearchRules
) -> DataFrame:
    """Return the text front end's display values for each request, from the store's write log."""
    stored = decode_rows(write_log, Decoding.DECLARED)
    results = look_up(requests, partial(forms.read_as_text, rules=rules), stored)
    return results.select(
        "request_id",
        "status",
        COUNT,
        two_decimals(F.col(MAX_MAG)).alias("max_mag_text"),
        F.when(F.col("status") == OK, yes_no(F.col(LABEL))).alias("quake_occurred"),
        percent(F.col(PROB)).alias("percent_text"),
    )


def answer_as_records(requests: DataFrame, write_log: DataFrame) -> DataFrame:
    """Return the parsed front end's typed record for each request."""
    results = look_up(
        requests, forms.read_as_parsed, decode_rows(write_log, Decoding.LENIENT)
    )
    is_well_formed = F.col("status") != forms.BAD_REQUEST
    key_columns = [F.when(is_well_formed, F.col(name)).alias(name) for name in KEY]
    return results.select("request_id", "status", *key_columns, *MEASURES)


def counts_as_of(
    requests: DataFrame, write_log: DataFrame, rules: SearchRules
) -> DataFrame:
    """Return the stored quake count as of the time of each valid request.

    This as-of join unions writes and requests into one timeline per key and forward-fills the
    latest write. Rows are never joined pairwise, so a key that is hot on both sides costs the sum
    of its writes and requests, distributed over many tasks.
    """
    count_cells = write_log.filter(F.col("cell_name") == cell_name(COUNT))
    filter_valid = partial(forms.valid_requests, rules=rules)
    decoded_count = declared_count(F.col("cell_value")).alias(COUNT)
    writes = (
        count_cells.select("rowkey", "written_at", "seq", decoded_count)
        .groupBy("rowkey", F.col("written_at").alias("at"))
        .agg(F.max("seq").alias("seq"), F.max_by(COUNT, "seq").alias(COUNT))
        .select("rowkey", "at", F.struct("at", "seq", COUNT).alias("write"))
    )
    searches = filter_valid(requests).select(
        "rowkey", F.col("requested_at").alias("at"), "request_id"
    )
    # Writes have a null request id, so they sort before requests with the same timestamp.
    timeline = running_maxima(
        writes.unionByName(searches, allowMissingColumns=True),
        ["write"],
        order=["at", F.asc_nulls_first("request_id")],
        by=["rowkey"],
        hot=[
            *find_hot_values(count_cells, "rowkey"),
            *find_hot_values(requests, "rowkey", filter_valid),
        ],
    )
    return timeline.filter(F.isnotnull("request_id")).select(
        "request_id",
        "rowkey",
        "running_write.seq",
        f"running_write.{COUNT}",
        (F.col("total_write.at") > F.col("at")).eqNullSafe(True).alias("written_later"),
    )


def audit_answers(
    valid_requests: DataFrame, reports: DataFrame, serving: DataFrame
) -> DataFrame:
    """Return the live feed's quake stats for each requested month as of the request time.

    The added `verdict` is `missing` or `yes` when that is the serving table's answer, `false_no`
    if it says no although a quake at or above the threshold had already been reported, and `no`
    otherwise.
    """
    known_quakes = _quakes_known_as_of(valid_requests, reports)
    answers = serving.select("rowkey", F.col(LABEL).eqNullSafe(1).alias("said_yes"))
    verdict = (
        F.when(F.isnull("said_yes"), MISSING)
        .when(F.col("said_yes"), "yes")
        .when(F.col("known_max_mag") >= THRESHOLD, "false_no")
        .otherwise("no")
    )
    joined = lookup_join(known_quakes, answers, "rowkey", spread_by="request_id")
    return joined.select(*known_quakes.columns, verdict.alias("verdict"))


def _quakes_known_as_of(valid_requests: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the active quake count and max magnitude of each request's area-month at request time.

    Only reports and requests that could match are sorted by time. They are prefiltered by the
    time range of the requests and by lists of months, which are bounded by the searchable range.
    """
    period = key_period("key")
    request_times, min_time, max_time, requested_periods = checkpoint_with_aggregates(
        valid_requests.select("request_id", "rowkey", "requested_at").toDF(
            "id", "key", "at"
        ),
        # Cast to string, because a Python datetime would come back with the session time zone.
        F.min("at").cast("string"),
        F.max("at").cast("string"),
        F.collect_set(period),
    )
    keyed_reports = reports.withColumn(
        "key", row_key("area", *extract_year_and_month("event_time"))
    )
    intervals, reported_periods = checkpoint_with_aggregates(
        build_validity_intervals(keyed_reports.filter(F.col("received_at") <= max_time))
        .filter(
            period.isin(requested_periods)
            & (F.isnull("until") | (F.col("until") > min_time))
        )
        .select("report_id", "key", "received_at", "until", "mag")
        .toDF("id", "key", "start", "stop", "value"),
        F.collect_set(period),
    )
    is_reported = period.isin(reported_periods).eqNullSafe(True)
    matched = checkpoint(
        aggregate_active_intervals(request_times.filter(is_reported), intervals)
    )
    unmatched = request_times.filter(~is_reported).select(
        "id", "key", F.lit(0), F.lit(None)
    )
    # Deduplicate requests logged twice. Check ids first: they shuffle far more cheaply than rows.
    (has_duplicates,) = unmatched.agg(F.count("*") > F.count_distinct("id")).first()
    known_quakes = matched.union(unmatched.distinct() if has_duplicates else unmatched)
    return known_quakes.toDF("request_id", "rowkey", "known_quakes", "known_max_mag")


def _status_message(rules: SearchRules) -> Column:
    status = F.col("status")
    query_text = F.concat("area", F.lit(" in "), F.concat_ws("/", "year", "month"))
    limits = (
        f"a year from {rules.first_year} to {rules.last_year} and a month from 1 to 12"
    )
    return (
        F.when(status == OK, F.concat(F.lit("Activity and risk for "), query_text))
        .when(
            status == MISSING, F.concat(F.lit("Nothing is published for "), query_text)
        )
        .when(
            status == forms.INVALID_PERIOD,
            F.concat(F.lit(f"Give {limits} to search "), "area"),
        )
        .when(
            status == forms.INVALID_STATE,
            F.concat(F.lit("No covered state matches "), "area"),
        )
        .otherwise("Give an area, a year and a month")
        .alias("message")
    )
