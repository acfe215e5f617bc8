"""A 3D spatial grid index that turns distance searches into equi-joins.

Cubic cells partition Earth-centred Cartesian space, so the poles and the antimeridian need no special handling.
Chord distance never exceeds great-circle distance and preserves its ordering, so no candidate is missed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.functions.geo import Point, point, unit_vector
from skywx.rules import EARTH_RADIUS_KM

# Columns holding the Earth-centred Cartesian coordinates of a point and of a site, in km.
POINT_AXES = ("_x", "_y", "_z")
SITE_AXES = ("_site_x", "_site_y", "_site_z")
# Edge length of the grid's bounding cube, which contains the whole Earth.
SPACE_KM = 16_384
# Padding added to every search radius, well above any floating-point error.
TOLERANCE_KM = 0.001


def with_point_xyz(points: DataFrame) -> DataFrame:
    """Add the ``POINT_AXES`` coordinates computed from ``lat`` and ``lon``."""
    return points.withColumns(_to_cartesian(point(), POINT_AXES))


def with_site_xyz(sites: DataFrame) -> DataFrame:
    """Add the ``SITE_AXES`` coordinates computed from ``site.lat`` and ``site.lon``."""
    return sites.withColumns(_to_cartesian(point("site"), SITE_AXES))


def chord_distance_km() -> Column:
    """Return the straight-line (chord) distance between a row's point and its site."""
    return length(
        [
            F.col(point_axis) - F.col(site_axis)
            for point_axis, site_axis in zip(POINT_AXES, SITE_AXES)
        ]
    )


def length(vector: Sequence[Column]) -> Column:
    """Return the Euclidean norm of a 3D vector."""
    x, y, z = vector
    return F.sqrt(x * x + y * y + z * z)


def grid_cell_id(axes: Sequence[str], cell_size_km: Column | float) -> Column:
    """Return the ID of the grid cell containing the coordinates in ``axes``."""
    return _encode_cell_id(
        [F.floor((F.col(axis) + SPACE_KM / 2) / cell_size_km) for axis in axes]
    )


def replicate_to_cells(
    df: DataFrame,
    axes: Sequence[str],
    radius_km: Column | float,
    cell_size_km: Column | float,
) -> DataFrame:
    """Replicate each row to every cell within ``radius_km`` along all axes, adding the cell ID as ``_cube``."""
    grid_coords = [F.col(axis) + SPACE_KM / 2 for axis in axes]
    lower_bound = F.lit(0.0)
    upper_bound = F.lit(SPACE_KM - 1.0)
    min_indices = [
        F.floor(F.greatest(coord - radius_km, lower_bound) / cell_size_km)
        for coord in grid_coords
    ]
    max_indices = [
        F.floor(F.least(coord + radius_km, upper_bound) / cell_size_km)
        for coord in grid_coords
    ]
    spans = {
        f"_span{axis}": last - first + 1
        for axis, first, last in zip(axes, min_indices, max_indices)
    }
    width, depth, height = map(F.col, spans)
    replica_index = F.col("_copy")
    offset = _encode_cell_id(
        [
            F.floor(replica_index / (depth * height)),
            F.floor(replica_index / height) % depth,
            replica_index % height,
        ]
    )
    return (
        df.withColumns({"_corner": _encode_cell_id(min_indices), **spans})
        .withColumn(
            "_copy", F.explode(F.sequence(F.lit(0), width * depth * height - 1))
        )
        .withColumn("_cube", F.col("_corner") + offset)
        .drop("_corner", "_copy", *spans)
    )


def group_sites_by_cell(sites: DataFrame) -> DataFrame:
    """Return one row per ``_cube`` with ``_candidates``: structs of a ``site`` and its coordinates, sorted by site."""
    return sites.groupBy("_cube").agg(
        F.sort_array(F.collect_list(F.struct("site", *SITE_AXES))).alias("_candidates")
    )


def _to_cartesian(location: Point, axes: Sequence[str]) -> dict[str, Column]:
    return {
        axis: component * EARTH_RADIUS_KM
        for axis, component in zip(axes, unit_vector(location))
    }


def _encode_cell_id(indices: Sequence[Column]) -> Column:
    x, y, z = indices
    return F.shiftleft(x, 40) + F.shiftleft(y, 20) + z
