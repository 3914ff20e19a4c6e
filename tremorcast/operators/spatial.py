"""Spatial joins: point-in-polygon lookup and grouping of adjacent areas."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tremorcast.functions.geometry import contains, is_finite, is_polygon
from tremorcast.functions.months import explode_range
from tremorcast.functions.probability import is_positive
from tremorcast.operators.components import connected_components
from tremorcast.operators.joins import skew_join
from tremorcast.sources.scratch import checkpoint, checkpoint_with_aggregates

# A level-n grid has square cells of 2**n degrees. Beyond the coarsest level a double overflows.
_FINEST_LEVEL = -30
_COARSEST_LEVEL = 1023
_CELL = ["level", "column", "row"]
_OUTLINES_PER_PILE = 256


def locate_points(points: DataFrame, areas: DataFrame) -> DataFrame:
    """Replace `longitude` and `latitude` with the `located_area` whose polygon contains the point.

    The other columns must uniquely identify a point. Where polygons overlap, the lowest area code
    is used, and a point outside all of them gets null.

    This is an equi-join on grid cells. Each polygon is indexed at the grid level whose cells are
    about half its size, so it covers at most nine cells regardless of size, and each point is
    looked up once per level in use. Cells with many points are salted and cells with many polygons
    are split into buckets, so that neither kind of skew overloads a single task.
    """
    id_columns = [
        name for name in points.columns if name not in ("longitude", "latitude")
    ]
    lon, lat = F.col("longitude"), F.col("latitude")

    polygons, levels = checkpoint_with_aggregates(
        _polygons_with_bounds(areas), F.collect_set("level")
    )
    polygon_cells = polygons.withColumn("column", _cells("west", "east")).withColumn(
        "row", _cells("south", "north")
    )
    has_coords = is_finite(lon) & is_finite(lat)
    point_cells = points.withColumn(
        "level", F.explode(F.lit(sorted(levels) or [0]))
    ).withColumns(
        {
            "column": F.when(has_coords, _grid_cell_index(lon)),
            "row": F.when(has_coords, _grid_cell_index(lat)),
        }
    )
    candidates = _join_on_grid_cell(point_cells, polygon_cells, id_columns)

    in_bbox = lon.between(F.col("west"), F.col("east")) & lat.between(
        F.col("south"), F.col("north")
    )
    containing_area = F.when(
        in_bbox & contains(F.col("outline"), lon, lat), F.col("located_area")
    )
    return (
        candidates.select(*id_columns, containing_area.alias("holder"))
        .groupBy(*id_columns)
        .agg(F.min("holder").alias("located_area"))
    )


def find_high_risk_areas(
    panel: DataFrame, areas: DataFrame, recurrence_months: int = 10
) -> DataFrame:
    """Return the registered areas where at least 1 / `recurrence_months` of months are positive."""
    high_risk_areas = (
        panel.groupBy("area")
        .agg(
            (F.count_if(is_positive()) * recurrence_months >= F.count("*")).alias(
                "risky"
            )
        )
        .filter("risky")
    )
    return areas.join(high_risk_areas, "area", "left_semi")


def group_into_regions(areas: DataFrame) -> DataFrame:
    """Group areas connected by shared vertices into regions, named by their lowest area code."""
    areas = checkpoint(areas.select("area", "outline"))
    vertices = areas.select("area", F.inline("outline")).filter(
        F.isnotnull("lon") & F.isnotnull("lat")
    )
    # Linking each area to the lowest one at a vertex gives the same components as all pairs would.
    hubs = (
        vertices.groupBy("lon", "lat")
        .agg(F.min("area").alias("hub"), F.max("area").alias("last"))
        .filter(F.col("hub") != F.col("last"))
    )
    edges = skew_join(vertices, hubs, ["lon", "lat"], "inner", spread_by=["area"])
    components = connected_components(edges.select("area", "hub").toDF("a", "b"))

    members = checkpoint(
        areas.join(components.toDF("area", "component"), "area", "left").select(
            "area", F.coalesce("component", "area").alias("component")
        )
    )
    regions = members.groupBy("component").agg(
        F.min("area").alias("region_code"), F.count("*").alias("region_areas")
    )
    return skew_join(members, regions, ["component"], "inner", spread_by=["area"]).drop(
        "component"
    )


def _join_on_grid_cell(
    points: DataFrame, polygons: DataFrame, id_columns: list[str]
) -> DataFrame:
    """Left-join points to polygons on grid cell, splitting cells with many polygons into buckets."""
    num_buckets = F.ceil(F.count("*") / _OUTLINES_PER_PILE).alias("piles")
    hot_cells = polygons.groupBy(*_CELL).agg(num_buckets).filter(F.col("piles") > 1)
    hot_cell_count = hot_cells.count()
    if not hot_cell_count:
        return skew_join(points, polygons, _CELL, spread_by=id_columns)

    num_buckets = F.coalesce("piles", F.lit(1))
    polygons = skew_join(
        polygons,
        hot_cells,
        _CELL,
        spread_by=["located_area"],
        table_rows=hot_cell_count,
    )
    points = skew_join(
        points, hot_cells, _CELL, spread_by=id_columns, table_rows=hot_cell_count
    )
    return skew_join(
        points.withColumn(
            "pile", F.explode(F.sequence(F.lit(0), num_buckets - 1))
        ).drop("piles"),
        polygons.withColumn(
            "pile", F.pmod(F.xxhash64("located_area"), num_buckets)
        ).drop("piles"),
        [*_CELL, "pile"],
        spread_by=id_columns,
    )


def _polygons_with_bounds(areas: DataFrame) -> DataFrame:
    """Return each distinct valid polygon with its lowest area code, bounding box and grid level."""
    lons = F.col("outline.lon")
    lats = F.col("outline.lat")
    extent = F.greatest(F.col("east") - F.col("west"), F.col("north") - F.col("south"))
    level = F.least(F.ceil(F.log2(extent)) - 1, F.lit(_COARSEST_LEVEL))
    return (
        areas.filter(is_polygon(F.col("outline")))
        # Spark compares strings many times faster than arrays of doubles.
        .groupBy(F.col("outline").cast("string").alias("text"))
        .agg(F.min("area").alias("located_area"), F.first("outline").alias("outline"))
        .drop("text")
        .withColumns(
            {
                "west": F.array_min(lons),
                "east": F.array_max(lons),
                "south": F.array_min(lats),
                "north": F.array_max(lats),
            }
        )
        .filter(extent > 0)
        .withColumn("level", F.greatest(level, F.lit(_FINEST_LEVEL)).cast("int"))
    )


def _grid_cell_index(degrees: Column) -> Column:
    return F.floor(degrees / F.pow(2.0, F.col("level")))


def _cells(min_column: str, max_column: str) -> Column:
    return explode_range(
        _grid_cell_index(F.col(min_column)), _grid_cell_index(F.col(max_column))
    )
