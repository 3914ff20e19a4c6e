"""Isotonic (order-preserving) calibration of forecast probabilities against observed outcomes.

Fitting uses the pool adjacent violators algorithm (PAVA). Pooling order does not matter, so range
partitions are pooled in parallel and then merged, several at a time, until one remains. Pools in a
partition have distinct positive rates, which keeps their number below about `pairs ** (2 / 3)`.
"""

from collections.abc import Iterator
from itertools import pairwise
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tremorcast.operators.running import running_maxima
from tremorcast.schema import PROB
from tremorcast.session import get_shuffle_partitions
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

CALIBRATED_PROB = "calibrated_prob"

_SLICES_PER_MERGE = 16
_POOLS_SCHEMA = "low double, high double, positives long, pairs long, next_low double, next_rate double"


class _Pool(NamedTuple):
    low: float
    high: float
    positives: int
    pairs: int


def recalibrate(forecast_df: DataFrame, pairs_df: DataFrame) -> DataFrame:
    """Add `calibrated_prob` from an isotonic regression of `outcome` on probability in `pairs_df`.

    Values are linearly interpolated between observed probabilities, constant outside their range,
    and null if `pairs_df` is empty. The fitted steps stay in a DataFrame and are forward-filled
    over the sorted forecast.
    """
    rate = (F.col("positives") / F.col("pairs")).alias("rate")
    pools_df, min_rate = checkpoint_with_aggregates(
        _fit_isotonic_pools(pairs_df), F.min(rate)
    )
    step = F.struct("high", rate, "next_low", "next_rate").alias("step")
    combined_df = pools_df.select(F.col("low").alias(PROB), step).unionByName(
        forecast_df, True
    )
    sort_keys = [PROB, F.isnull("step"), F.xxhash64(*forecast_df.columns)]

    step = F.col("running_step")
    fraction = F.try_divide(F.col(PROB) - step["high"], step["next_low"] - step["high"])
    interpolated = step["rate"] + F.greatest(fraction, F.lit(0)) * (
        step["next_rate"] - step["rate"]
    )
    return (
        running_maxima(combined_df, ["step"], sort_keys)
        .filter(F.isnull("step"))
        .select(
            *forecast_df.columns,
            F.coalesce(interpolated, F.lit(min_rate)).alias(CALIBRATED_PROB)
        )
    )


def _fit_isotonic_pools(pairs_df: DataFrame) -> DataFrame:
    """Fit the PAVA pools. Ties are aggregated first, so a frequent probability is a single row."""
    pools_df = pairs_df.groupBy(F.col(PROB).alias("low")).agg(
        F.max(PROB).alias("high"),
        F.sum("outcome").alias("positives"),
        F.count("*").alias("pairs"),
    )
    num_partitions = get_shuffle_partitions(pairs_df.sparkSession)
    while True:
        sorted_df = pools_df.repartitionByRange(
            num_partitions, "low"
        ).sortWithinPartitions("low")
        pools_df = sorted_df.select(*_Pool._fields).mapInArrow(
            _pool_adjacent_violators, _POOLS_SCHEMA
        )
        if num_partitions == 1:
            return pools_df
        pools_df = checkpoint(pools_df)
        num_partitions = -(-num_partitions // _SLICES_PER_MERGE)


def _pool_adjacent_violators(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    stack: list[_Pool] = []
    for batch in batches:
        for low, high, positives, pairs in zip(*batch.to_pydict().values()):
            while stack and stack[-1].positives * pairs >= positives * stack[-1].pairs:
                last = stack.pop()
                low = last.low
                positives = last.positives + positives
                pairs = last.pairs + pairs
            stack.append(_Pool(low, high, positives, pairs))
    if stack:
        rows = (
            (*pool, next_pool.low, next_pool.positives / next_pool.pairs)
            for pool, next_pool in pairwise([*stack, stack[-1]])
        )
        yield pa.record_batch(
            list(zip(*rows)), names=[*_Pool._fields, "next_low", "next_rate"]
        )
