"""Imputation of missing area forecasts from the nearest areas that have one."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.keys import state_of
from tremorcast.functions.months import month_number, split_month_number
from tremorcast.operators.joins import skew_join
from tremorcast.schema import PROB
from tremorcast.session import get_shuffle_partitions
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

# Corners shared by more areas than this are hot keys, excluded from the pairwise area self-join.
CROWDED_CORNER = 8


def completed_forecast(forecast: DataFrame, areas: DataFrame) -> DataFrame:
    """Return a probability for every registered area and forecast month, imputing missing values.

    The value is the mean of the first group with a forecast for that month, recorded in `basis`:
    the area's `own`, its `neighbours` (areas sharing a corner), its `state`, or `all` areas.
    `donors` is the number of forecasts averaged. Imputed values are never used to impute others.
    """
    own_totals = F.struct(
        F.col(PROB).alias("total"), F.lit(1).cast("long").alias("donors")
    )
    area_forecasts, periods = checkpoint_with_aggregates(
        forecast.select(
            "area", month_number().alias("period"), own_totals.alias("own")
        ),
        F.collect_set("period"),
    )
    state_totals, state_row_count = checkpoint_with_aggregates(
        area_forecasts.groupBy(state_of().alias("code"), "period").agg(
            _sum_pool("own").alias("state")
        ),
        F.count("*"),
    )
    overall_totals = state_totals.groupBy("period").agg(_sum_pool("state").alias("all"))
    shared_corners = checkpoint(_find_shared_corners(areas))
    hot_totals, hot_row_count = checkpoint_with_aggregates(
        _aggregate_hot_corner_neighbours(shared_corners, area_forecasts), F.count("*")
    )

    grid = (
        areas.select("area", state_of().alias("code"))
        .repartition(get_shuffle_partitions(areas.sparkSession), "area")
        .join(shared_corners.select("area", "crowded"), "area", "left")
        .withColumn("period", F.explode(F.lit(periods).cast("array<bigint>")))
        .join(area_forecasts, ["area", "period"], "left")
        .join(
            _aggregate_pairwise_neighbours(shared_corners, area_forecasts),
            ["area", "period"],
            "left",
        )
    )
    for totals, join_keys, row_count in (
        (hot_totals, ["crowded", "period"], hot_row_count),
        (state_totals, ["code", "period"], state_row_count),
        (overall_totals, ["period"], len(periods)),
    ):
        grid = skew_join(
            grid, totals, join_keys, spread_by=["area"], table_rows=row_count
        )

    def build_estimate(basis: str, *pool_columns: str) -> Column:
        total, donor_count = (
            sum(F.zeroifnull(f"{name}.{field}") for name in pool_columns)
            for field in ("total", "donors")
        )
        mean = (total / donor_count).alias(PROB)
        basis_column = F.lit(basis).alias("basis")
        return F.when(
            donor_count > 0, F.struct(mean, basis_column, donor_count.alias("donors"))
        )

    estimate = F.coalesce(
        build_estimate("own", "own"),
        build_estimate("neighbours", "paired", "crowd"),
        build_estimate("state", "state"),
        build_estimate("all", "all"),
    )
    imputed = grid.withColumn("first", estimate)
    return imputed.select("area", *split_month_number(F.col("period")), "first.*")


def _sum_pool(pool_column: str) -> Column:
    return F.struct(
        *(F.sum(f"{pool_column}.{field}").alias(field) for field in ("total", "donors"))
    )


def _find_shared_corners(areas: DataFrame) -> DataFrame:
    """List the hot (`crowded`) and other (`quiet`) shared corners of each area with a neighbour."""
    corners = areas.select("area", F.explode("outline").alias("corner"))
    corners = corners.filter(
        F.isnotnull("corner.lon") & F.isnotnull("corner.lat")
    ).distinct()
    shared_corner_counts = corners.groupBy("corner").count().filter(F.col("count") > 1)
    is_hot = F.col("count") > CROWDED_CORNER
    corner_key = F.col("corner").cast("string")
    return (
        skew_join(
            corners, shared_corner_counts, ["corner"], "inner", spread_by=["area"]
        )
        .groupBy("area")
        .agg(
            F.sort_array(F.collect_list(F.when(is_hot, corner_key))).alias("crowded"),
            F.collect_list(F.when(~is_hot, corner_key)).alias("quiet"),
        )
    )


def _aggregate_pairwise_neighbours(
    shared_corners: DataFrame, area_forecasts: DataFrame
) -> DataFrame:
    """Aggregate, per area and month, the forecasts of neighbours sharing no hot corner with it."""
    area_corners = shared_corners.select(
        F.explode("quiet").alias("corner"), "area", "crowded"
    )
    return (
        area_corners.join(
            area_corners.toDF("corner", "donor", "donor_crowded"), "corner"
        )
        .filter(
            (F.col("area") != F.col("donor"))
            & ~F.arrays_overlap("crowded", "donor_crowded")
        )
        .select("area", "donor")
        .distinct()
        .join(area_forecasts.withColumnRenamed("area", "donor"), "donor")
        .groupBy("area", "period")
        .agg(_sum_pool("own").alias("paired"))
    )


def _aggregate_hot_corner_neighbours(
    shared_corners: DataFrame, area_forecasts: DataFrame
) -> DataFrame:
    """Aggregate, per set of hot corners and month, the forecasts of areas at any of those corners.

    Areas with the same set are pre-aggregated and share one result. This includes an area among its
    own donors, which is harmless because it is only imputed in months where it has no forecast.
    """
    hot_areas = shared_corners.filter(F.size("crowded") > 0).select("area", "crowded")
    corner_set_totals = (
        hot_areas.join(area_forecasts, "area")
        .groupBy("crowded", "period")
        .agg(_sum_pool("own").alias("pool"))
    )
    hot_corners = hot_areas.select(
        "crowded", F.explode("crowded").alias("corner")
    ).distinct()
    return (
        hot_corners.join(hot_corners.toDF("donor_crowded", "corner"), "corner")
        .select("crowded", "donor_crowded")
        .distinct()
        .join(
            corner_set_totals.withColumnRenamed("crowded", "donor_crowded"),
            "donor_crowded",
        )
        .groupBy("crowded", "period")
        .agg(_sum_pool("pool").alias("crowd"))
    )
