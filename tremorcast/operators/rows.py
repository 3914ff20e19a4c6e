"""Row-level helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

PREVIEW_ROWS = 20


def with_parsed(df: DataFrame, **columns: Column) -> DataFrame:
    """Like `withColumns`, for expensive expressions that downstream filters depend on.

    Catalyst pushes a filter below a projection by inlining the projected expression at every
    reference, which evaluates a regular expression several times per row. It does not inline
    generator output, so the values are wrapped in a one-element array and exploded.
    """
    parsed = F.struct(*(column.alias(name) for name, column in columns.items()))
    return (
        df.withColumn("_parsed", F.explode(F.array(parsed)))
        .withColumns({name: F.col("_parsed")[name] for name in columns})
        .drop("_parsed")
    )


def latest_per_key(
    df: DataFrame, keys: Sequence[str], by: str, **aggregates: Column
) -> DataFrame:
    """Return the row with the highest `by` per key, with `aggregates` over all the key's rows.

    Uses an aggregation instead of a window, so a hot key is partially aggregated before the
    shuffle. Rows that tie on `by` should be exact duplicates.
    """
    latest_values = {
        name: F.max_by(name, by) for name in df.columns if name not in keys
    }
    columns = latest_values | {by: F.max(by)} | aggregates
    return df.groupBy(*keys).agg(
        *(column.alias(name) for name, column in columns.items())
    )


def first_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the first row per key when sorted by `order`."""
    other_columns = [name for name in df.columns if name not in (*keys, *order)]
    first_row = F.min(F.struct(*order, *other_columns)).alias("_first")
    return df.groupBy(*keys).agg(first_row).select(*keys, "_first.*")


def preview(
    df: DataFrame, order: Sequence[str], limit: int = PREVIEW_ROWS
) -> DataFrame:
    """Return the first `limit` rows by `order`, with a 1-based `ordinal`. Planned as a top-k."""
    sort_struct = F.struct(*order, *(name for name in df.columns if name not in order))
    return (
        df.orderBy(*order)
        .limit(limit)
        .select(F.posexplode(F.sort_array(F.collect_list(sort_struct))))
        .select(
            (F.col("pos") + 1).alias("ordinal"), *(f"col.{name}" for name in df.columns)
        )
    )
