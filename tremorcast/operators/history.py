"""Clean the monthly history, extend it with future months and split it into train and test sets."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.months import explode_range, in_period, month_number
from tremorcast.functions.text import is_decimal, strip
from tremorcast.schema import COUNT, HORIZON, KEY, LABEL, MAX_MAG, OBSERVED, THRESHOLD
from tremorcast.session import get_shuffle_partitions
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

TRAIN_FRACTION = 0.8
SEED = 42


def is_clean() -> Column:
    """Return whether a history row has no nulls and a decimal magnitude, ignoring padding."""
    text = _magnitude_text()
    # Padding is rare, so checking the raw string first skips the trim for nearly every row.
    return _is_complete() & (is_decimal(text) | is_decimal(strip(text)))


def clean_history(history: DataFrame) -> DataFrame:
    """Keep the rows that pass `is_clean` and cast `max_mag` to double. Does not deduplicate."""
    return with_numeric_magnitude(history.filter(is_clean()))


def with_numeric_magnitude(clean_df: DataFrame) -> DataFrame:
    """Select the six history columns from already clean rows, casting `max_mag` to double."""
    return clean_df.select(*KEY, COUNT, _parse_magnitude().alias(MAX_MAG), LABEL)


def build_history_panel(history: DataFrame) -> DataFrame:
    """Deduplicate to one row per area and valid calendar month, keeping each measure's maximum.

    Rows per area are bounded by the number of months, so windows partitioned by area stay small.
    """
    return (
        clean_history(history.filter(in_period()))
        .groupBy(*KEY)
        .agg(*(F.max(name).alias(name) for name in OBSERVED))
    )


def with_rejection_reason(
    history: DataFrame, threshold: float = THRESHOLD
) -> DataFrame:
    """Add a `reason` column naming the first failed validation check, or null for a valid row."""
    reason = (
        F.when(~_is_complete(), "null_field")
        .when(~is_clean(), "bad_mag")
        .when(~in_period(), "bad_period")
        .when(F.col(COUNT) < 0, "negative_count")
        .when(
            F.col(LABEL) != (_parse_magnitude() >= threshold).cast("int"),
            "label_mismatch",
        )
    )
    return history.withColumn("reason", reason)


def zero_measures() -> dict[str, Column]:
    """Return the measures for a month without quakes, also used as future-month placeholders."""
    return {COUNT: F.lit(0).cast("bigint"), MAX_MAG: F.lit(0.0), LABEL: F.lit(0)}


def build_month_grid(
    areas: DataFrame, first_year: Column, last_year: Column
) -> DataFrame:
    """Build a zero-filled row per area and month in the year range. `areas` must be distinct."""
    # Spark sizes partitions by the small input, not the exploded output. Repartition by a hash,
    # because a repartition by `area` itself would be optimised away after the upstream groupBy.
    return (
        areas.repartition(
            get_shuffle_partitions(areas.sparkSession), F.xxhash64("area")
        )
        .select("area", explode_range(first_year, last_year).alias("year"))
        .withColumn("month", explode_range(F.lit(1), F.lit(12)))
        .withColumns(zero_measures())
    )


def build_month_grid_between(
    areas: DataFrame, first_month: int, last_month: int
) -> DataFrame:
    """Like `build_month_grid`, but for an inclusive range of month numbers."""
    grid = build_month_grid(areas, F.lit(first_month // 12), F.lit(last_month // 12))
    return grid.filter(month_number().between(first_month, last_month))


def build_future_grid(
    clean_df: DataFrame, horizon: int | None = HORIZON, first_areas: int | None = None
) -> DataFrame:
    """Build placeholder rows per area from the year after the history ends through `horizon`.

    If `horizon` is None, only that one year is built. The grid is empty if the history is empty or
    already reaches the horizon. For previews, `first_areas` limits it to the first N areas in code
    point order.
    """
    areas, last_year = checkpoint_with_aggregates(
        clean_df.groupBy("area").agg(F.max("year").alias("year")), F.max("year")
    )
    if first_areas is not None:
        areas = areas.orderBy("area").limit(first_areas)
    return build_grid_after_year(areas, last_year, horizon)


def build_grid_after_year(
    areas: DataFrame, last_year: int | None, horizon: int | None = HORIZON
) -> DataFrame:
    """Like `build_future_grid`, but with the distinct areas and the last year precomputed."""
    first_year = F.try_add(F.lit(last_year).cast("int"), F.lit(1))
    return build_month_grid(
        areas, first_year, first_year if horizon is None else F.lit(horizon)
    )


def extend_history(clean_df: DataFrame, horizon: int = HORIZON) -> DataFrame:
    """Union the history with its future grid, flagging the added rows with `is_future`."""
    future_grid = build_future_grid(clean_df, horizon).withColumn(
        "is_future", F.lit(True)
    )
    return clean_df.withColumn("is_future", F.lit(False)).unionByName(future_grid)


def with_split(
    clean_df: DataFrame,
    train_share: float = TRAIN_FRACTION,
    seed: int = SEED,
    method: str = "hash",
) -> DataFrame:
    """Add a `split` column: `train` with probability `train_share`, otherwise `test`.

    The `hash` method assigns by area-month, so it is deterministic on any cluster and keeps
    restated months in the same split. The `random` method assigns by row, depends on the input's
    partitioning and order, and is checkpointed so that downstream steps see the same assignment.
    """

    def assign_split(draw: Column) -> DataFrame:
        return clean_df.withColumn(
            "split", F.when(draw < train_share, "train").otherwise("test")
        )

    if method == "hash":
        return assign_split(
            F.shiftrightunsigned(F.xxhash64(F.lit(seed), *KEY), 11) / 2.0**53
        )
    if method == "random":
        return checkpoint(assign_split(F.rand(seed)))
    raise ValueError(f"unknown split method {method!r}; use 'hash' or 'random'")


def _is_complete() -> Column:
    all_not_null = F.lit(True)
    for name in (*KEY, *OBSERVED):
        all_not_null &= F.col(name).isNotNull()
    return all_not_null


def _magnitude_text() -> Column:
    # The source column may be either a string or a numeric type.
    return F.col(MAX_MAG).cast("string")


def _parse_magnitude() -> Column:
    text = _magnitude_text()
    return F.coalesce(text.try_cast("double"), strip(text).try_cast("double"))
