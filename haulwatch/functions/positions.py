"""Spherical geometry using Cartesian vectors, avoiding edge cases at the poles and antimeridian."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import atan2, col, cos, radians, sin, sqrt, struct

EARTH_RADIUS_KM = 6371.0

AXES = ("x", "y", "z")


def is_valid_coordinate(lat: str, lon: str) -> Column:
    return col(lat).between(-90, 90) & col(lon).between(-180, 180)


def to_cartesian(lat: str, lon: str) -> Column:
    """Convert coordinates in degrees to an Earth-centred (x, y, z) struct in kilometres."""
    lat_rad, lon_rad = radians(lat), radians(lon)
    unit = cos(lat_rad) * cos(lon_rad), cos(lat_rad) * sin(lon_rad), sin(lat_rad)
    return struct(
        *((coord * EARTH_RADIUS_KM).alias(axis) for coord, axis in zip(unit, AXES))
    )


def vector_norm(parts: Iterable[Column]) -> Column:
    return sqrt(sum(coord * coord for coord in parts))


def great_circle_distance_km(point_a: Column, point_b: Column) -> Column:
    """Return the great-circle distance. Numerically stable for both nearby and antipodal points."""
    diff_norm = vector_norm(point_a[axis] - point_b[axis] for axis in AXES)
    sum_norm = vector_norm(point_a[axis] + point_b[axis] for axis in AXES)
    return 2 * EARTH_RADIUS_KM * atan2(diff_norm, sum_norm)
