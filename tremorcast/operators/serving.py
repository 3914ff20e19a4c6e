"""Transform scored rows into the keyed serving rows that searches read."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.display import RoundingMode, percent, two_decimals, yes_no
from tremorcast.functions.keys import row_key
from tremorcast.functions.text import strip
from tremorcast.operators import joins
from tremorcast.schema import KEY, LABEL, MAX_MAG, MEASURES, PROB
from tremorcast.session import ROWS_PER_TASK, get_partition_count


class KeyStats(NamedTuple):
    """The area-month row count, and whether a key may be duplicated or hot enough to fill a task."""

    rows: int
    may_repeat: bool
    may_be_hot: bool


def compute_key_stats(months: DataFrame) -> KeyStats:
    """Compute key statistics in one scan, grouping by year to shuffle a twelfth of the keys."""
    # One bit per month. A null or invalid month may set none or collide: at worst a false positive.
    month_bit = F.call_function(
        "shiftleft", F.lit(1).cast("bigint"), F.col("month").try_cast("int")
    )
    yearly_counts = months.groupBy("area", "year").agg(
        F.count("*").alias("rows"), F.bit_count(F.bit_or(month_bit)).alias("keys")
    )
    row_count, key_count, max_rows = (
        yearly_counts.agg(F.sum("rows"), F.sum("keys"), F.max("rows")).fillna(0).first()
    )
    return KeyStats(
        row_count, may_repeat=row_count > key_count, may_be_hot=max_rows > ROWS_PER_TASK
    )


def select_servable_months(scored: DataFrame, *, by_area: bool = False) -> DataFrame:
    """Return one scored row per area and calendar month.

    Identical rows are deduplicated. Months with conflicting rows are dropped, because there is no
    way to tell which is correct. Rows with an incomplete key or a month outside 1-12 are also
    dropped.

    `by_area` partitions the result by area, so a window per area needs no further shuffle.
    """
    df = _repartition_by_area(scored) if by_area else scored
    return filter_consistent_rows(_merge(df.filter(_is_usable()), *KEY))


def build_serving_rows(scored: DataFrame) -> DataFrame:
    """Return the servable months in the five-column schema of the serving table."""
    return filter_consistent_rows(merge_by_key(scored))


def merge_by_key(scored: DataFrame, num_partitions: int | None = None) -> DataFrame:
    """Return one row per valid `rowkey`, with `agreed` true if all its rows are identical.

    The result is partitioned by key, so a join or a bucketed write needs no further shuffle.
    If `num_partitions` is given, the rows are repartitioned first, which bounds the keys per task.
    Otherwise partial aggregation runs before the shuffle, which reduces skew from hot keys.
    """
    keyed = _key_usable_rows(scored).select("rowkey", *MEASURES)
    return _merge(
        keyed.repartition(num_partitions, "rowkey") if num_partitions else keyed,
        "rowkey",
    )


def key_unique_rows(scored: DataFrame) -> DataFrame:
    """Like `merge_by_key` without a shuffle, if `compute_key_stats` has ruled out duplicates."""
    return _key_usable_rows(scored).select(
        "rowkey", *MEASURES, F.lit(True).alias("agreed")
    )


def filter_consistent_rows(merged: DataFrame) -> DataFrame:
    """Keep the merged rows that have no conflicts and can be served."""
    return merged.filter("agreed").drop("agreed")


def find_rejected_rows(
    scored: DataFrame, merged: DataFrame, num_partitions: int | None = None
) -> DataFrame:
    """Return the unservable scored rows with a `reason`, given their `merge_by_key` result."""
    keyed = _key_usable_rows(scored)
    conflict_keys = merged.filter(~F.col("agreed")).select("rowkey")
    conflict_count = conflict_keys.count()
    if num_partitions and conflict_count > joins.BROADCAST_ROWS:
        conflict_keys = conflict_keys.repartition(num_partitions, "rowkey").hint(
            "shuffle_hash"
        )
        conflicting_rows = keyed.repartition(num_partitions, "rowkey").join(
            conflict_keys, "rowkey"
        )
    else:
        conflicting_rows = joins.skew_join(
            keyed,
            conflict_keys,
            ["rowkey"],
            "inner",
            spread_by=MEASURES,
            table_rows=conflict_count,
        )
    reason = F.when(_has_key(), "bad_month").otherwise("null_key")
    invalid_rows = scored.filter(~_is_usable()).select(
        *KEY, *MEASURES, reason.alias("reason")
    )
    return invalid_rows.union(
        conflicting_rows.select(*KEY, *MEASURES, F.lit("conflicting_rows"))
    )


def range_partition_by_key(df: DataFrame) -> DataFrame:
    """Range-partition by `rowkey` and sort within each partition."""
    return df.repartitionByRange("rowkey").sortWithinPartitions("rowkey")


def fetch(serving: DataFrame, area: str, year: int, month: int) -> DataFrame:
    """Return the serving row for one area and month, if any. Only its bucket is read."""
    area_code = F.upper(strip(F.lit(area)))
    year_value = F.lit(year)
    month_value = F.lit(month)
    return serving.filter(
        F.col("rowkey") == row_key(area_code, year_value, month_value)
    ).select(
        "rowkey",
        area_code.alias("area"),
        year_value.alias("year"),
        month_value.alias("month"),
        *MEASURES,
    )


def format_for_display(serving: DataFrame) -> DataFrame:
    """Format serving rows for the result page, with both half-up and half-even percentages."""
    probability = F.zeroifnull(PROB)
    return serving.select(
        "rowkey",
        two_decimals(F.zeroifnull(MAX_MAG)).alias("max_mag_text"),
        yes_no(F.col(LABEL)).alias("quake_occurred"),
        percent(probability, RoundingMode.HALF_UP).alias("percent_half_up"),
        percent(probability, RoundingMode.HALF_EVEN).alias("percent_half_even"),
    )


def _has_key() -> Column:
    return F.isnotnull("area") & F.isnotnull("year") & F.isnotnull("month")


def _is_usable() -> Column:
    return _has_key() & F.col("month").between(1, 12)


def _key_usable_rows(scored: DataFrame) -> DataFrame:
    return scored.filter(_is_usable()).withColumn("rowkey", row_key())


def _repartition_by_area(scored: DataFrame) -> DataFrame:
    """Repartition by area, first pre-aggregating hot areas to one row per month."""
    df = scored.select(*KEY, *MEASURES)
    if hot_areas := joins.find_hot_values(scored, "area"):
        is_hot = F.col("area").isin(hot_areas)
        df = df.filter(~is_hot).unionByName(select_servable_months(df.filter(is_hot)))
    # The merge's partial and final aggregation will share a task, so halve the rows per partition.
    return df.repartition(
        2 * get_partition_count(scored.sparkSession, scored.count()), "area"
    )


def _merge(valid_rows: DataFrame, *keys: str) -> DataFrame:
    # Comparing min and max needs one shuffle and a fixed-size buffer per key, whereas a distinct
    # count would need two shuffles. Min and max ignore nulls, so a null bitmask is compared too.
    null_mask = sum(
        F.isnull(name).cast("int") * 2**i for i, name in enumerate(MEASURES)
    )
    is_consistent = F.min(null_mask) == F.max(null_mask)
    for name in MEASURES:
        is_consistent &= F.min(name).eqNullSafe(F.max(name))
    measures = (F.max(name).alias(name) for name in MEASURES)
    return valid_rows.groupBy(*keys).agg(*measures, is_consistent.alias("agreed"))
