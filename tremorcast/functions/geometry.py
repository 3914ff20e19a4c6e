"""Planar geometry on polygons represented as arrays of `(lon, lat)` vertices."""

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_finite(number: Column) -> Column:
    """Check that a double is not null, NaN or infinite."""
    return F.coalesce(F.abs(number) < float("inf"), F.lit(False))


def is_polygon(vertices: Column) -> Column:
    """Check that there are at least three vertices, all with finite coordinates."""
    return (F.size(vertices) >= 3) & F.forall(
        vertices, lambda vertex: is_finite(vertex["lon"]) & is_finite(vertex["lat"])
    )


def contains(vertices: Column, lon: Column, lat: Column) -> Column:
    """Check whether a polygon contains a point, using ray casting.

    The point is inside if a ray cast east from it crosses an odd number of edges.
    """

    def ray_crosses_edge(start: Column, index: Column) -> Column:
        end = F.get(vertices, (index + 1) % F.size(vertices))
        edge_fraction = F.try_divide(lat - start["lat"], end["lat"] - start["lat"])
        spans_lat = (start["lat"] > lat) != (end["lat"] > lat)
        return spans_lat & (
            lon < start["lon"] + edge_fraction * (end["lon"] - start["lon"])
        )

    return F.size(F.filter(vertices, ray_crosses_edge)) % 2 == 1
