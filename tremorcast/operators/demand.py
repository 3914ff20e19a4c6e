"""Metrics for search demand and serving table coverage."""

from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.functions.keys import row_key, state_of
from tremorcast.functions.months import (
    month_number,
    to_month_number,
    split_month_number,
)
from tremorcast.operators.requests import SearchRules, validate
from tremorcast.operators.search import MISSING, OK, look_up

# HyperLogLog sketches with 2**14 registers have a relative standard error below 1%.
_SKETCH_BITS = 14


def count_daily_outcomes(
    requests: DataFrame, serving: DataFrame, rules: SearchRules
) -> DataFrame:
    """Count invalid, missed and answered requests per day."""
    status = F.col("status")
    answered = F.col("answered")
    missing = F.col("missing")
    return (
        look_up(requests, partial(validate, rules=rules), serving.select("rowkey"))
        .groupBy(F.col("requested_at").cast("date").alias("request_date"))
        .agg(
            F.count("*").alias("requests"),
            F.count_if(~status.isin(OK, MISSING)).alias("invalid"),
            F.count_if(status == MISSING).alias("missing"),
            F.count_if(status == OK).alias("answered"),
            F.count_distinct("visitor_id").alias("visitors"),
        )
        .withColumn("hit_rate", F.try_divide(answered, answered + missing))
    )


def sessionise_searches(
    requests: DataFrame, serving: DataFrame, rules: SearchRules, gap_minutes: int = 30
) -> DataFrame:
    """Group identified visitors' searches into sessions, with total and answered search counts.

    A gap of at least `gap_minutes` starts a new session. A tumbling window of that length cannot
    contain such a gap, so searches are pre-aggregated by window. This bounds the rows per visitor
    by the number of windows, even for crawlers.
    """
    identified_requests = requests.filter(F.isnotnull("visitor_id"))
    time_buckets = (
        look_up(
            identified_requests,
            partial(validate, rules=rules),
            serving.select("rowkey"),
        )
        .groupBy("visitor_id", F.window("requested_at", f"{gap_minutes} minutes"))
        .agg(
            F.min("requested_at").alias("started_at"),
            F.max("requested_at").alias("ended_at"),
            F.count("*").alias("searches"),
            F.count_if(F.col("status") == OK).alias("answered"),
        )
    )
    visitor_window = Window.partitionBy("visitor_id").orderBy("started_at")
    gap = F.col("started_at") - F.lag("ended_at").over(visitor_window)
    return (
        time_buckets.withColumn(
            "resumed", gap >= F.make_dt_interval(mins=F.lit(gap_minutes))
        )
        .withColumn("visit", F.count_if("resumed").over(visitor_window))
        .groupBy("visitor_id", "visit")
        .agg(
            F.min("started_at").alias("started_at"),
            F.max("ended_at").alias("ended_at"),
            F.sum("searches").alias("searches"),
            F.sum("answered").alias("answered"),
        )
        .drop("visit")
    )


def find_missing_keys(valid_requests: DataFrame, served_months: DataFrame) -> DataFrame:
    """Find requested keys that are missing from `served_months`, with the reason for each.

    An area's coverage is fully described by its first month and the last row of each contiguous
    range, so `served_months` is scanned once and only those boundaries are unioned with the demand.
    """
    month_index = F.col("number")
    area_window = Window.partitionBy("area").orderBy("number")
    demand = valid_requests.groupBy("area", month_number().alias("number")).agg(
        F.count("*").alias("requests"), F.count_distinct("visitor_id").alias("visitors")
    )
    boundaries = (
        served_months.select("area", month_number().alias("number"))
        .withColumns(
            {
                "prior": F.lag(month_index).over(area_window),
                "next": F.lead(month_index).over(area_window),
            }
        )
        .filter(F.isnull("prior") | ~F.col("next").eqNullSafe(month_index + 1))
        .select("area", "number", month_index.alias("served"), "next")
    )
    preceding_window = area_window.rangeBetween(Window.unboundedPreceding, -1)
    unbounded_window = area_window.rangeBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    # Demand is pre-aggregated, so each area's window partition is bounded by the number of months.
    with_coverage = demand.unionByName(
        boundaries, allowMissingColumns=True
    ).withColumns(
        {
            "first": F.min("served").over(unbounded_window),
            "last": F.max("served").over(unbounded_window),
            "resumes": F.max("next").over(preceding_window),
        }
    )
    reason = (
        F.when(F.isnull("first"), "unknown_area")
        .when(month_index < F.col("first"), "too_early")
        .when(month_index > F.col("last"), "too_late")
        .when(month_index < F.col("resumes"), "gap")
    )
    rowkey = row_key("area", *split_month_number(month_index))
    return with_coverage.filter(reason.isNotNull()).select(
        rowkey.alias("rowkey"), "requests", "visitors", reason.alias("reason")
    )


def top_key_per_state(valid_requests: DataFrame) -> DataFrame:
    """Return each state's most requested key and its request count; ties go to the lowest key."""
    top_key = F.min(F.struct((-F.col("count")).alias("rank"), "rowkey"))
    return (
        valid_requests.groupBy(state_of().alias("state"), "rowkey")
        .count()
        .groupBy("state")
        .agg(top_key["rowkey"].alias("rowkey"), F.max("count").alias("requests"))
    )


def count_requests_by_window(
    valid_requests: DataFrame, window_duration: str, slide_duration: str
) -> DataFrame:
    """Count valid requests, and those for future months, per state and sliding window."""
    is_future_month = month_number() > to_month_number("requested_at")
    return (
        valid_requests.groupBy(
            F.window("requested_at", window_duration, slide_duration),
            state_of().alias("state"),
        )
        .agg(
            F.count("*").alias("requests"),
            F.count_if(is_future_month).alias("future_requests"),
        )
        .select(
            F.col("window.start").alias("window_start"),
            "state",
            "requests",
            "future_requests",
        )
    )


def estimate_weekly_reach(valid_requests: DataFrame) -> DataFrame:
    """Count valid requests and estimate distinct visitors and keys, per state and week."""

    def estimate_distinct(name: str) -> Column:
        return F.hll_sketch_estimate(F.hll_sketch_agg(name, _SKETCH_BITS))

    request_date = F.col("requested_at").cast("date")
    week_start = F.date_sub(request_date, F.weekday(request_date))
    return valid_requests.groupBy(
        state_of().alias("state"), week_start.alias("week_start")
    ).agg(
        F.count("*").alias("requests"),
        estimate_distinct("visitor_id").alias("visitors"),
        estimate_distinct("rowkey").alias("keys_searched"),
    )


def find_hot_keys(valid_requests: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find keys that account for at least `min_share` of valid requests, with their counts.

    A frequent-items sketch returns at most `2 / min_share` candidates, with no false negatives.
    Only those are counted individually, so the long tail of keys is never shuffled.
    """
    candidates = valid_requests.stat.freqItems(["rowkey"], min_share / 2).first()[0]
    candidate_key = F.when(F.col("rowkey").isin(candidates), F.col("rowkey"))
    counts = valid_requests.groupBy(candidate_key.alias("rowkey")).agg(
        F.count("*").alias("requests")
    )
    return (
        counts.agg(
            F.sum("requests").alias("total"),
            F.collect_list(F.struct("rowkey", "requests")).alias("candidates"),
        )
        .select("total", F.inline("candidates"))
        .filter(
            F.isnotnull("rowkey") & (F.col("requests") / F.col("total") >= min_share)
        )
        .drop("total")
    )
