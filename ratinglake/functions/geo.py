"""Geospatial helpers based on Earth-centred Cartesian coordinates.

A point is a struct of x, y and z in metres from the Earth's centre. Chord distance gives the same
ordering as great-circle distance, and a 3D grid needs no special handling at the poles or the
antimeridian.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    asin,
    col,
    cos,
    flatten,
    floor,
    getbit,
    greatest,
    lit,
    radians,
    sequence,
    sin,
    sqrt,
    struct,
    transform,
)

EARTH_RADIUS_METRES = 6_371_000.0
AXES = ("x", "y", "z")


def has_valid_coordinates() -> Column:
    """Check whether ``latitude`` and ``longitude`` are both in range."""
    return col("latitude").between(-90, 90) & col("longitude").between(-180, 180)


def cartesian_point() -> Column:
    """Convert ``latitude`` and ``longitude`` to a Cartesian point."""
    latitude = radians("latitude")
    longitude = radians("longitude")
    unit_vector = (
        cos(latitude) * cos(longitude),
        cos(latitude) * sin(longitude),
        sin(latitude),
    )
    return struct(
        *(
            (EARTH_RADIUS_METRES * value).alias(axis)
            for axis, value in zip(AXES, unit_vector)
        )
    )


def arc_to_chord(arc_metres: float) -> float:
    """Convert a great-circle distance to a chord length, in metres."""
    return 2 * EARTH_RADIUS_METRES * math.sin(arc_metres / (2 * EARTH_RADIUS_METRES))


def chord_to_arc(chord_metres: Column) -> Column:
    """Convert a chord length to a great-circle distance; the inverse of ``arc_to_chord``."""
    return 2 * EARTH_RADIUS_METRES * asin(chord_metres / (2 * EARTH_RADIUS_METRES))


def _euclidean_norm(components: list[Column]) -> Column:
    x, y, z = components
    return sqrt(x * x + y * y + z * z)


def chord_distance(left: str, right: str) -> Column:
    """Return the Euclidean distance between two point columns."""
    return _euclidean_norm(
        [col(f"{left}.{axis}") - col(f"{right}.{axis}") for axis in AXES]
    )


def bounding_box(point_column: str) -> Column:
    """Aggregate points into their axis-aligned bounding box, a struct of ``low`` and ``high`` corners."""
    corner_aggs = {"low": F.min, "high": F.max}
    return struct(
        *(
            struct(
                *(agg_func(f"{point_column}.{axis}").alias(axis) for axis in AXES)
            ).alias(name)
            for name, agg_func in corner_aggs.items()
        )
    )


def point_to_box(point_column: str) -> Column:
    """Return the zero-size bounding box of a single point."""
    return struct(col(point_column).alias("low"), col(point_column).alias("high"))


def min_box_distance(left: Column, right: Column) -> Column:
    """Return the minimum Euclidean distance between two bounding boxes."""
    return _euclidean_norm(
        [
            greatest(
                left["low"][axis] - right["high"][axis],
                right["low"][axis] - left["high"][axis],
                lit(0.0),
            )
            for axis in AXES
        ]
    )


def max_box_distance(left: Column, right: Column) -> Column:
    """Return the maximum Euclidean distance between two bounding boxes."""
    return _euclidean_norm(
        [
            greatest(
                left["high"][axis] - right["low"][axis],
                right["high"][axis] - left["low"][axis],
            )
            for axis in AXES
        ]
    )


def grid_cell(point_column: str, cell_size: float) -> Column:
    """Return a point's cell index along each axis, in a 3D grid with cells ``cell_size`` metres wide."""
    return struct(
        *(floor(col(f"{point_column}.{axis}") / cell_size).alias(axis) for axis in AXES)
    )


def z_order(point_column: str, cell_size: float, bits: int = 16) -> Column:
    """Return a point's Z-order (Morton) code within its grid cell. Close codes usually mean nearby points."""

    def append_octant(acc: Column, level: Column) -> Column:
        x, y, z = (
            getbit(floor(col(point_column)[axis] / cell_size * 2**bits), bits - level)
            for axis in AXES
        )
        return 8 * acc + 4 * x + 2 * y + z

    return aggregate(sequence(lit(1), lit(bits)), lit(0).cast("bigint"), append_octant)


def grid_cells_near(box: Column, radius: float, cell_size: float) -> Column:
    """Return the ``grid_cell`` indices that cover every point within ``radius`` of a bounding box."""
    xs, ys, zs = (
        sequence(
            floor((box["low"][axis] - radius) / cell_size),
            floor((box["high"][axis] + radius) / cell_size),
        )
        for axis in AXES
    )

    def cells_in_plane(x: Column) -> Column:
        return flatten(transform(ys, lambda y: cells_in_line(x, y)))

    def cells_in_line(x: Column, y: Column) -> Column:
        return transform(zs, lambda z: struct(x.alias("x"), y.alias("y"), z.alias("z")))

    return flatten(transform(xs, cells_in_plane))
