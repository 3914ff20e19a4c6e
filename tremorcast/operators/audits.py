"""Key-value store audits: unreachable keys, front-end mismatches and release drift."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.codecs import try_parse_double
from tremorcast.functions.keys import SEPARATOR, key_area, row_key, state_of
from tremorcast.functions.probability import has_probability
from tremorcast.functions.text import parse_integer, strip
from tremorcast.operators.cells import latest_cell_value
from tremorcast.operators.joins import lookup_join
from tremorcast.operators.requests import SearchRules, read_as_parsed, read_as_text
from tremorcast.operators.rows import with_parsed
from tremorcast.schema import KEY, PROB


def find_unreachable_keys(log: DataFrame, rules: SearchRules) -> DataFrame:
    """Find stored keys that no valid search can produce, with the first failed check as `reason`.

    Keys are validated before grouping, so only the few invalid ones are shuffled.
    """
    parts, area = F.col("parts"), F.get("parts", 0)
    parsed_keys = with_parsed(
        log.withColumn("parts", F.split("rowkey", SEPARATOR, limit=len(KEY) + 1)),
        year=parse_integer(F.get(parts, 1)),
        month=parse_integer(F.get(parts, 2)),
    )
    reason = (
        F.when(F.size(parts) != len(KEY), "bad_shape")
        .when(area != F.upper(strip(area)), "unnormalised_area")
        .when(~rules.allows_area(area), "invalid_state")
        .when(~rules.allows_period() | (row_key(area) != F.col("rowkey")), "bad_period")
    )
    return (
        parsed_keys.withColumn("reason", reason)
        .filter(F.isnotnull("reason"))
        .groupBy("rowkey", "reason")
        .agg(
            F.count_distinct("cell_name").alias("cell_count"),
            F.max("written_at").alias("last_written_at"),
        )
    )


def find_front_end_mismatches(
    requests: DataFrame, log: DataFrame, rules: SearchRules
) -> DataFrame:
    """Find requests that match a stored key in exactly one of the text and parsed front ends."""
    stored_keys = log.select("rowkey").distinct().withColumn("stored", F.lit(True))
    build_lookup_keys = partial(_find_key_mismatches, rules=rules)
    return (
        lookup_join(
            requests,
            stored_keys,
            "rowkey",
            spread_by="request_id",
            prepare=build_lookup_keys,
        )
        .filter("stored")
        .groupBy("request_id", "text_key", "parsed_key")
        .agg(F.count("*").alias("hits"), F.min("front_end").alias("answered_by"))
        .filter(F.col("hits") == 1)
        .drop("hits")
    )


def compute_release_drift(release: DataFrame, log: DataFrame) -> DataFrame:
    """Count a release's new, stale and shared keys and measure probability drift, per state."""
    live_rows = log.groupBy("rowkey").agg(
        latest_cell_value(PROB, try_parse_double(F.col("cell_value"))).alias(
            "live_prob"
        ),
        F.lit(True).alias("live"),
    )
    release_rows = release.select("rowkey", PROB, F.lit(True).alias("released"))
    is_comparable = has_probability() & F.col("live_prob").between(0, 1)
    abs_change = F.when(is_comparable, F.abs(F.col(PROB) - F.col("live_prob")))
    return (
        release_rows.join(live_rows, "rowkey", "full")
        .groupBy(state_of(key_area()).alias("state"))
        .agg(
            F.count_if(F.isnull("live")).alias("new_keys"),
            F.count_if(F.isnull("released")).alias("stale_keys"),
            F.count_if(F.col("live") & F.col("released")).alias("shared_keys"),
            F.count(abs_change).alias("compared_keys"),
            F.avg(abs_change).alias("mean_abs_change"),
            F.max(abs_change).alias("max_abs_change"),
        )
    )


def _find_key_mismatches(requests: DataFrame, rules: SearchRules) -> DataFrame:
    """Return a row per `front_end` and `rowkey` for requests whose text and parsed keys differ.

    Identical keys give the same lookup result, so most requests can skip the join.
    """
    with_raw_input = requests.select("request_id", *KEY, F.struct(*KEY).alias("typed"))
    with_text_key = read_as_text(with_raw_input, rules).select(
        "request_id", F.col("rowkey").alias("text_key"), "typed.*"
    )
    keys_by_front_end = F.create_map(
        F.lit("text"), "text_key", F.lit("parsed"), "parsed_key"
    )
    return (
        read_as_parsed(with_text_key)
        .select("request_id", "text_key", F.col("rowkey").alias("parsed_key"))
        .filter(~F.col("text_key").eqNullSafe(F.col("parsed_key")))
        .select("*", F.explode(keys_by_front_end).alias("front_end", "rowkey"))
        .filter(F.isnotnull("rowkey"))
    )
