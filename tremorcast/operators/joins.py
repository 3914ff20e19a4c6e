"""Joins that handle skewed join keys.

Adaptive query execution (AQE) splits a skewed partition only when both sides come directly from a
shuffle. Here the lookup side is usually bucketed or aggregated on the join key, so hot keys are
handled explicitly. They are detected by sampling, which affects performance but never the result.
"""

import math
from collections.abc import Callable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.session import get_shuffle_partitions, get_partition_count
from tremorcast.sources.local import create_local_dataframe

# A table known to have at most this many rows is broadcast.
BROADCAST_ROWS = 200_000
# A key with fewer rows than this fits in one task, regardless of its share of the data.
HOT_ROWS = 50_000
# Up to this many rows, keys are pushed down as an IN filter so that the scan can skip data.
LISTED_ROWS = 1_000

_SAMPLED_SHARE = 0.01
# Salt buckets are hash-partitioned, so each task needs many of them for the load to even out.
_PIECES_PER_TASK = 16
_MOST_RANGES = 256


def skew_join(
    df: DataFrame,
    table: DataFrame,
    on: Sequence[str],
    how: str = "left",
    *,
    spread_by: Sequence[str],
    table_rows: int | None = None,
) -> DataFrame:
    """Compute `df.join(table, on, how)`, salting the hot keys of `df` across tasks.

    Rows with a hot key, including the null key, are salted with a hash of `spread_by` and their
    input partition id. This also spreads exact duplicates and is stable across task retries. Only
    hot keys are replicated in `table`. Pass `table_rows` if the row count is known, so that a
    small table is broadcast instead.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a {how} join would return the replicated rows of the table")
    on = list(on)
    if table_rows is not None and table_rows <= BROADCAST_ROWS:
        return df.join(F.broadcast(table), on, how)
    _check_key_types(df, table, on)

    salt_counts = _estimate_salt_counts(_sample(df), F.xxhash64(*on))
    if not salt_counts:
        return df.join(table, on, how)
    salt_counts_df = create_local_dataframe(
        df.sparkSession, salt_counts.items(), "_key bigint, _pieces bigint"
    )

    def with_salt(side: DataFrame, salt: Column) -> DataFrame:
        return (
            side.join(
                F.broadcast(salt_counts_df), F.xxhash64(*on) == F.col("_key"), "left"
            )
            .withColumn("_salt", salt)
            .drop("_key", "_pieces")
        )

    num_salts = F.coalesce("_pieces", F.lit(1))
    salted_df = with_salt(
        df, F.pmod(F.xxhash64(F.spark_partition_id(), *spread_by), num_salts)
    )
    replicated_df = with_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def lookup_join(
    df: DataFrame,
    table: DataFrame,
    key: str,
    *,
    spread_by: str,
    prepare: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Left-join `prepare(df)` to a large lookup table that has one row per string `key`.

    Avoids salting, which would shuffle the table even if it is bucketed on the key. For a small
    input, the keys are pushed down to the table scan to prune buckets and row groups. For a medium
    input, they are broadcast to filter the table. For a large input, hot keys are resolved by
    broadcasting their lookup rows, and rows with a hot or null key are partitioned by their
    `spread_by` value in the main join, where they match nothing.

    `prepare` derives the join key and must return at most a few rows per input row. It is applied
    after counting and sampling to keep those steps cheap.
    """
    keyed_df = prepare(df)
    value_cols = [name for name in table.columns if name != key]
    row_count = df.count()
    if row_count <= BROADCAST_ROWS:
        if row_count <= LISTED_ROWS:
            keys = {value for (value,) in keyed_df.select(key).dropna().collect()}
            pruned_df = F.broadcast(table.filter(F.col(key).isin(sorted(keys))))
        else:
            pruned_df = _filter_by_key_hash(table, keyed_df, [key])
        return keyed_df.join(pruned_df, key, "left").select(
            *keyed_df.columns, *value_cols
        )

    is_hot = F.col(key).isin(find_hot_values(df, key, prepare))
    is_cold = F.isnotnull(key) & ~is_hot
    hot_df = table.filter(is_hot).toDF(*(f"_hot_{name}" for name in table.columns))
    cold_df = table.filter(is_cold).toDF(*(f"_cold_{name}" for name in table.columns))

    join_key = F.when(is_cold, F.col(key)).otherwise(F.col(spread_by).cast("string"))
    return (
        keyed_df.join(cold_df, (join_key == F.col(f"_cold_{key}")) & is_cold, "left")
        .join(F.broadcast(hot_df), F.col(key) == F.col(f"_hot_{key}"), "left")
        .withColumns(
            {name: F.coalesce(f"_cold_{name}", f"_hot_{name}") for name in value_cols}
        )
        .select(*keyed_df.columns, *value_cols)
    )


def find_hot_values(
    df: DataFrame, key: str, prepare: Callable[[DataFrame], DataFrame] = lambda df: df
) -> list:
    """Return the hot values of `key` in `prepare(df)`, from a sample; at most a few per task."""
    return list(
        _estimate_salt_counts(prepare(_sample(df)).filter(F.isnotnull(key)), F.col(key))
    )


def prune_to_batch_keys(
    table: DataFrame, batch: DataFrame, on: Sequence[str], *, small_tasks: bool = False
) -> DataFrame:
    """Semi-join a large table to the `on` keys of a materialised batch.

    The first key column must be an integer by which the table is sorted or partitioned. The ranges
    of it that the batch covers are pushed down to the scan, so one old key in a batch of new keys
    reads only its own range rather than everything in between.

    AQE sizes a join's tasks by compressed bytes. Set `small_tasks` when those tasks go on to
    aggregate narrow rows, so that the partition count scales with the batch's row count instead.
    """
    range_col = F.col(on[0])
    row_count, min_key, max_key = batch.agg(
        F.count(range_col), F.min(range_col), F.max(range_col)
    ).first()
    if not row_count:
        return table.limit(0)
    bin_width = (max_key - min_key) // _MOST_RANGES + 1
    bins = (
        batch.groupBy(F.floor(range_col / bin_width))
        .agg(F.min(range_col), F.max(range_col))
        .dropna()
    )
    key_ranges = []
    for _, start, end in sorted(bins.collect()):
        if key_ranges and start - key_ranges[-1][1] <= bin_width:
            start = key_ranges.pop()[0]
        key_ranges.append((start, end))
    range_filter = reduce(or_, (range_col.between(*bounds) for bounds in key_ranges))
    keys = batch.select(*on).distinct()
    if small_tasks and row_count > BROADCAST_ROWS:
        keys = keys.repartition(
            2 * get_partition_count(batch.sparkSession, row_count), *on
        )
    return skew_join(
        table.filter(range_filter),
        keys,
        on,
        "left_semi",
        spread_by=table.columns,
        table_rows=row_count,
    )


def _filter_by_key_hash(
    table: DataFrame, small_df: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Semi-join on the key hashes of `small_df`, keeping the broadcast small even for long keys."""
    _check_key_types(table, small_df, on)
    hashes = F.broadcast(small_df.select(F.xxhash64(*on).alias("_hash")))
    return table.join(hashes, F.xxhash64(*on) == F.col("_hash"), "left_semi")


def _check_key_types(left: DataFrame, right: DataFrame, on: Sequence[str]) -> None:
    # Equal numbers of different types have different hashes.
    if left.select(*on).dtypes != right.select(*on).dtypes:
        raise TypeError(f"the key columns {on} must have the same types on both sides")


def _sample(df: DataFrame) -> DataFrame:
    return df.sample(fraction=_SAMPLED_SHARE, seed=0)


def _estimate_salt_counts(sample: DataFrame, key: Column) -> dict:
    """Map each hot value of a non-null key to its salt count; at most a few entries per task."""
    max_salts = _PIECES_PER_TASK * get_shuffle_partitions(sample.sparkSession)
    counts = dict(
        sample.select(key.alias("key"))
        .rollup("key")
        .count()
        .filter(F.col("count") >= HOT_ROWS * _SAMPLED_SHARE)
        .orderBy(F.desc("count"))
        .take(max_salts + 1)
    )
    rows_per_salt = counts.pop(None, 0) / max_salts
    return {
        value: math.ceil(count / rows_per_salt)
        for value, count in counts.items()
        if count > rows_per_salt
    }
