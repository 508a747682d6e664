"""Geospatial column expressions.

Distances are computed between points on the unit sphere (columns ``x``, ``y`` and ``z``). This
avoids special cases at the antimeridian and the poles, and keeps trigonometry out of join
conditions.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

EARTH_RADIUS_KM = 6371.0
AXES = ("x", "y", "z")

# Maps each axis name to its coordinate column.
Point = Mapping[str, Column]


def split_coordinates(coordinates: Column) -> dict[str, Column]:
    """Split a GeoJSON position into longitude, latitude and depth; missing elements are null."""
    names = ("longitude", "latitude", "depth")
    return {name: F.get(coordinates, index) for index, name in enumerate(names)}


def has_valid_coordinates() -> Column:
    """Check that ``longitude`` and ``latitude`` are in range; may be null if either is null."""
    return F.col("longitude").between(-180, 180) & F.col("latitude").between(-90, 90)


def grid_cell(cell_degrees: Column | float) -> dict[str, Column]:
    """Return the square-grid indices ``cell_x`` and ``cell_y``, treating longitude 180 as -180."""
    longitude = F.when(F.col("longitude") == 180, -180.0).otherwise(F.col("longitude"))
    return {
        "cell_x": F.floor(longitude / cell_degrees).cast("int"),
        "cell_y": F.floor(F.col("latitude") / cell_degrees).cast("int"),
    }


def wrap_cell_x(cell_x: Column, cell_degrees: float) -> Column:
    """Wrap a grid column index around the antimeridian into the valid range."""
    num_columns = int(360 / cell_degrees)
    return F.pmod(cell_x + num_columns // 2, F.lit(num_columns)) - num_columns // 2


def unit_vector() -> dict[str, Column]:
    """Convert ``longitude`` and ``latitude`` to Cartesian coordinates on the unit sphere."""
    longitude = F.radians("longitude")
    latitude = F.radians("latitude")
    return {
        "x": F.cos(latitude) * F.cos(longitude),
        "y": F.cos(latitude) * F.sin(longitude),
        "z": F.sin(latitude),
    }


def squared_chord(point_a: Point, point_b: Point) -> Column:
    """Return the squared Euclidean distance between two points on the unit sphere."""
    dx, dy, dz = (point_a[axis] - point_b[axis] for axis in AXES)
    return dx * dx + dy * dy + dz * dz


def km_to_squared_chord(distance_km: Column) -> Column:
    """Convert a great-circle distance in km to a squared chord length on the unit sphere."""
    return F.pow(2 * F.sin(distance_km / (2 * EARTH_RADIUS_KM)), 2)


def distance_km(point_a: Point, point_b: Point) -> Column:
    """Return the great-circle distance in km between two locations given as unit vectors."""
    half_chord = F.sqrt(squared_chord(point_a, point_b)) / 2
    return 2 * EARTH_RADIUS_KM * F.asin(F.least(half_chord, F.lit(1.0)))
