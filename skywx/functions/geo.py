"""Spherical geometry. Coordinates are in degrees and distances in kilometres."""

import math
from typing import NamedTuple

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywx.rules import EARTH_RADIUS_KM


class Point(NamedTuple):
    """A pair of latitude and longitude columns."""

    lat: Column
    lon: Column


def point(struct_col: str | None = None) -> Point:
    """Build a point from the top-level ``lat`` and ``lon`` columns, or from those fields of a struct column."""
    prefix = f"{struct_col}." if struct_col else ""
    return Point(F.col(f"{prefix}lat"), F.col(f"{prefix}lon"))


def has_valid_coordinates(location: Point) -> Column:
    """Check that latitude and longitude are within their valid ranges."""
    return location.lat.between(-90, 90) & location.lon.between(-180, 180)


def distance_km(start: Point, end: Point) -> Column:
    """Return the great-circle distance using the haversine formula, or null if any coordinate is null."""
    lat_term = F.pow(F.sin(F.radians(end.lat - start.lat) / 2), 2)
    lon_term = F.pow(F.sin(F.radians(end.lon - start.lon) / 2), 2)
    haversine = (
        lat_term + F.cos(F.radians(start.lat)) * F.cos(F.radians(end.lat)) * lon_term
    )
    # Floating-point error can push the value just outside [0, 1]; abs and nanvl handle this while preserving nulls.
    return (
        2
        * EARTH_RADIUS_KM
        * F.nanvl(F.asin(F.sqrt(F.abs(haversine))), F.lit(math.pi / 2))
    )


def bearing_deg(start: Point, end: Point) -> Column:
    """Return the initial great-circle bearing in degrees clockwise from north, in the range [0, 360)."""
    start_lat = F.radians(start.lat)
    end_lat = F.radians(end.lat)
    delta_lon = F.radians(end.lon - start.lon)
    east = F.sin(delta_lon) * F.cos(end_lat)
    north = F.cos(start_lat) * F.sin(end_lat) - F.sin(start_lat) * F.cos(
        end_lat
    ) * F.cos(delta_lon)
    return F.pmod(F.degrees(F.atan2(east, north)), 360.0)


def angle_difference_deg(start: Column, end: Column) -> Column:
    """Return the shortest signed angle from ``start`` to ``end`` in degrees, in the range (-180, 180]."""
    delta = end - start
    return (
        F.when(delta > 180, delta - 360)
        .when(delta <= -180, delta + 360)
        .otherwise(delta)
    )


def unit_vector(location: Point) -> tuple[Column, Column, Column]:
    """Convert a location to an Earth-centred Cartesian unit vector."""
    lat = F.radians(location.lat)
    lon = F.radians(location.lon)
    return F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)


def vector_to_point(x: Column, y: Column, z: Column) -> Point:
    """Convert an Earth-centred vector of any magnitude to latitude and longitude."""
    return Point(F.degrees(F.atan2(z, F.hypot(x, y))), F.degrees(F.atan2(y, x)))
