"""Diagnostics for the forecast's assumptions about quakes.

The labels assume that the catalog is complete at the threshold, and the yearly and statewide
probabilities assume that quakes are independent.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tremorcast.functions.keys import state_of
from tremorcast.operators.joins import skew_join
from tremorcast.schema import THRESHOLD
from tremorcast.sources.scratch import checkpoint

# Magnitudes outside this range are transmission errors rather than real quakes.
VALID_MAGNITUDE_RANGE = (-3, 10)


def fit_gutenberg_richter(
    quakes: DataFrame,
    threshold: float = THRESHOLD,
    valid_range: tuple[float, float] = VALID_MAGNITUDE_RANGE,
) -> DataFrame:
    """Fit the Gutenberg-Richter law per state: each magnitude unit is `10 ** b_value` times rarer.

    Magnitudes are grouped into bins of 0.1, and the most frequent bin is the magnitude of
    completeness. From there up the counts are geometric, so the slope is estimated from the mean.
    `expected_reaching` and `observed_reaching` are the fitted and actual counts at or above the
    threshold. The former is null if the catalog is incomplete at the threshold or has only one
    bin to fit. Quakes outside `valid_range` count as observed but are excluded from the fit, and
    are counted in `left_out`.
    """
    mag_bin = F.col("tenth")
    completeness_bin = F.col("complete_from")
    binned_mag = F.floor(F.when(F.col("mag").between(*valid_range), F.col("mag") * 10))
    bin_counts = quakes.groupBy(
        state_of().alias("state"), binned_mag.alias("tenth")
    ).agg(
        F.count("*").alias("quakes"),
        F.count_if(F.col("mag") >= threshold).alias("reaching"),
    )
    rank_key = F.when(mag_bin.isNotNull(), F.struct("quakes", -mag_bin))
    modal_bin = F.max_by(mag_bin, rank_key).over(Window.partitionBy("state"))
    complete_count = F.when(mag_bin >= completeness_bin, F.col("quakes"))
    mean_bin_offset = F.sum(complete_count * (mag_bin - completeness_bin)) / F.sum(
        complete_count
    )
    b_value = 10 * F.log1p(F.try_divide(F.lit(1), mean_bin_offset)) / math.log(10)
    mag_offset = threshold - completeness_bin / 10
    expected_count = F.when(
        mag_offset >= 0, F.sum(complete_count) / 10 ** (b_value * mag_offset)
    )
    return (
        bin_counts.withColumn("complete_from", modal_bin)
        .groupBy("state", "complete_from")
        .agg(
            F.zeroifnull(F.sum(complete_count)).alias("complete_quakes"),
            b_value.alias("b_value"),
            expected_count.alias("expected_reaching"),
            F.sum("reaching").alias("observed_reaching"),
            F.zeroifnull(F.sum(F.when(mag_bin.isNull(), F.col("quakes")))).alias(
                "left_out"
            ),
        )
        .withColumn("complete_from", completeness_bin / 10)
    )


def with_mainshocks(
    quakes: DataFrame, cell_degrees: float = 0.125, days: int = 15
) -> DataFrame:
    """Add the `strongest_nearby` magnitude, and `is_mainshock` if the quake's magnitude equals it.

    Nearby means within `days` calendar days, in the same or an adjacent grid cell of size
    `cell_degrees`. The grid wraps at the date line. Both columns are null for a quake with missing
    or out-of-range coordinates.

    To avoid a pairwise self-join, each cell's daily maximum is exploded to its neighbours and
    aggregated over a sliding window, so a swarm costs no more than as many scattered quakes.
    """
    has_valid_coords = F.col("longitude").between(-180, 180) & F.col(
        "latitude"
    ).between(-90, 90)

    def to_cell_index(coordinate: str) -> Column:
        return F.floor(F.when(has_valid_coords, F.col(coordinate) / cell_degrees))

    def explode_adjacent(index_column: str) -> Column:
        return F.explode(F.sequence(F.col(index_column) - 1, F.col(index_column) + 1))

    def wrap_index(lon_index: Column) -> Column:
        return F.pmod(lon_index, F.lit(math.ceil(360 / cell_degrees)))

    day = F.unix_date(F.col("event_time").cast("date"))
    grid_keys = {
        "_column": wrap_index(to_cell_index("longitude")),
        "_row": to_cell_index("latitude"),
        "_day": day,
    }
    gridded_quakes = checkpoint(quakes.withColumns(grid_keys))
    time_window = (
        Window.partitionBy("_column", "_row").orderBy("_day").rangeBetween(-days, days)
    )
    nearby_maxima = (
        gridded_quakes.filter(has_valid_coords)
        .groupBy(*grid_keys)
        .agg(F.max("mag").alias("mag"))
        .withColumn("_column", explode_adjacent("_column"))
        .withColumn("_column", wrap_index(F.col("_column")))
        .withColumn("_row", explode_adjacent("_row"))
        .groupBy(*grid_keys)
        .agg(F.max("mag").alias("mag"))
        .select(*grid_keys, F.max("mag").over(time_window).alias("strongest_nearby"))
    )
    return (
        skew_join(
            gridded_quakes, nearby_maxima, list(grid_keys), spread_by=["event_id"]
        )
        .withColumn("is_mainshock", F.col("mag") == F.col("strongest_nearby"))
        .drop(*grid_keys)
    )
