"""Point-in-time aggregation over intervals, without materialising every point-interval pair.

Each key's points are indexed in time order, which maps each interval to an index range. As in a
segment tree, each range is decomposed into a few aligned power-of-two (dyadic) blocks. Points with
no interval endpoint between them form a segment and share one result, so only the first of them
probes its enclosing block at each level. The cost per key is therefore
O((points + intervals) * log(points)), distributed across all tasks.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.operators.joins import skew_join
from tremorcast.operators.running import running_sums
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates


def aggregate_active_intervals(points: DataFrame, intervals: DataFrame) -> DataFrame:
    """Aggregate the intervals with the same key that are active at each point `(id, key, at)`.

    An interval `(id, key, start, stop, value)` is active over `[start, stop)`, and is open-ended
    if `stop` is null. Ids must be unique within each input. Returns each point's `id` and `key`,
    with the `count` and the `largest` value of its active intervals.
    """
    times = F.array_compact(F.array("start", "stop"))
    endpoints = intervals.select(
        "id",
        "key",
        "value",
        (F.size(times) == 1).alias("endless"),
        F.explode(times).alias("at"),
    )
    timeline = endpoints.withColumns(
        {"moments": F.lit(0), "ends": F.lit(1)}
    ).unionByName(points.withColumn("moments", F.lit(1)), allowMissingColumns=True)
    order = [F.asc_nulls_last("at"), "moments", "id"]
    running_points = F.col("running_moments")
    total_points = F.col("total_moments")
    segment = F.when(F.isnotnull("at"), F.col("running_ends")).alias("stretch")
    indexed_df = checkpoint(
        running_sums(timeline, ["moments", "ends"], order, by=["key"])
        .filter(total_points > 0)
        .select(
            "id",
            "key",
            "value",
            "endless",
            "moments",
            running_points,
            total_points,
            segment,
        )
    )

    # An open-ended interval needs no stop row in the timeline: it extends to its key's last point.
    upper_bound = F.when(F.col("endless"), total_points).otherwise(running_points)
    ranges = (
        indexed_df.filter(F.col("moments") == 0)
        .groupBy("id", "key", "value")
        .agg(F.min(running_points).alias("low"), F.max(upper_bound).alias("high"))
    )
    blocks, block_count = checkpoint_with_aggregates(
        _split_into_dyadic_blocks(ranges)
        .groupBy("key", "level", "block")
        .agg(F.count("*").alias("count"), F.max("value").alias("largest")),
        F.count("*"),
    )
    indexed_points = indexed_df.filter(F.col("moments") == 1)
    probes = (
        indexed_points.filter(F.isnotnull("stretch"))
        .groupBy("key", "stretch", total_points)
        .agg(F.min(running_points - 1).alias("number"))
        .select("key", "stretch", "number", _explode_levels(total_points))
        .select("key", "stretch", "level", F.expr("shiftright(number, level) AS block"))
    )
    agg_exprs = F.zeroifnull(F.sum("count")).alias("count"), F.max("largest").alias(
        "largest"
    )
    segment_stats = (
        skew_join(
            probes,
            blocks,
            ["key", "level", "block"],
            spread_by=["stretch"],
            table_rows=block_count,
        )
        .groupBy("key", "stretch")
        .agg(*agg_exprs)
    )
    joined_df = skew_join(
        indexed_points, segment_stats, ["key", "stretch"], spread_by=["id"]
    )
    return joined_df.groupBy("id", "key").agg(*agg_exprs)


def _explode_levels(length: Column) -> Column:
    """Generate a row for each `level` whose block size, `2 ** level`, is at most `length`."""
    return F.explode(F.sequence(F.lit(0), F.length(F.bin(length)) - 1)).alias("level")


def _split_into_dyadic_blocks(ranges: DataFrame) -> DataFrame:
    """Decompose each `[low, high)` range into its maximal aligned power-of-two blocks."""
    first = F.expr("-shiftright(-low, level)")
    last = F.expr("shiftright(high, level) - 1")
    boundary_blocks = F.array(
        F.when(first % 2 == 1, first), F.when(last % 2 == 0, last)
    )
    return (
        ranges.select("*", _explode_levels(F.col("high") - F.col("low")))
        .filter(first <= last)
        .withColumn("block", F.explode(boundary_blocks))
        .filter(F.isnotnull("block"))
    )
