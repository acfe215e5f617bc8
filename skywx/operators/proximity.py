"""Exact distance joins, implemented as equi-joins on a 3D grid.

Points have ``lat`` and ``lon`` columns, while sites store their coordinates in a ``site`` struct. There is no
broadcast hint on either side: Spark broadcasts a small site table and shuffles a large one by grid cell.
"""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.geo import distance_km, has_valid_coordinates, point
from skywx.operators import grid
from skywx.operators.grid import POINT_AXES, SITE_AXES, TOLERANCE_KM
from skywx.operators.keyed_joins import join_where
from skywx.operators.ranking import top_per_group
from skywx.sources.workspace import materialize


def within_km(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    keys: Sequence[str] = (),
    *,
    edge_km: float | None = None,
    how: str = "inner",
    copy_points: bool = False,
) -> DataFrame:
    """Join points with valid coordinates to sites with matching ``keys`` within ``radius_km``, adding ``distance_km``.

    Each site is replicated to the grid cells in range: eight with the default ``edge_km`` of twice the radius.
    Larger cells mean less replication but more comparisons, which suits a large site table. If there are fewer
    points than sites, an inner join can set ``copy_points`` to replicate the points and shuffle each site only once.
    """
    if copy_points and how != "inner":
        raise ValueError("points can be copied only in an inner join")
    return pairs_in_cubes(
        *assign_grid_cells(points, sites, radius_km, edge_km, copy_points),
        radius_km,
        keys,
        how,
    )


def nearest_within(
    points: DataFrame,
    id_col: str,
    sites: DataFrame,
    k: int,
    radii_km: Sequence[float],
    keys: Sequence[str] = (),
) -> DataFrame:
    """Return up to ``k`` nearest sites per point within the last radius, as :func:`within_km` pairs with a ``rank``.

    Ties are broken by ascending ``site``. Radii are tried in order, each only for points that still have fewer
    than ``k`` matches, which limits the number of pairs in dense areas. Each pass replicates the smaller side to
    its neighbouring grid cells. Both sides may be large, so neither is broadcast.
    """
    sites, results = materialize(sites), []
    points = materialize(points.where(has_valid_coordinates(point())))
    site_count = sites.count()
    nearest_first = [F.asc_nulls_last("distance_km"), "site"]
    for radius_km in radii_km:
        has_fewer_points = points.count() < site_count
        pairs = within_km(
            points,
            sites.hint("merge"),
            radius_km,
            keys,
            edge_km=3 * radius_km,
            copy_points=has_fewer_points,
        )
        if radius_km == radii_km[-1]:
            results.append(top_per_group(pairs, [id_col], nearest_first, k))
        else:
            # Add a placeholder row with a null site so that unmatched points carry over to the next radius.
            top_k = top_per_group(
                pairs.unionByName(points, allowMissingColumns=True),
                [id_col],
                nearest_first,
                k,
            )
            match_count = F.count("distance_km").over(Window.partitionBy(id_col))
            top_k = materialize(top_k.withColumn("_done", match_count == k))
            results.append(top_k.where("_done").drop("_done"))
            points = top_k.where("NOT _done AND rank = 1").select(*points.columns)
    return reduce(DataFrame.unionByName, results)


def assign_grid_cells(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    edge_km: float | None = None,
    copy_points: bool = False,
) -> tuple[DataFrame, DataFrame]:
    """Assign a grid cell (``_cube``) to each point with valid coordinates and replicate sites to all cells in range.

    With ``copy_points``, the points are replicated instead and each site is assigned only to its own cell.
    """
    padded_radius_km = radius_km + TOLERANCE_KM
    edge_km = max(edge_km or 2 * padded_radius_km, 1.0)
    points = grid.with_point_xyz(points.where(has_valid_coordinates(point())))
    sites = grid.with_site_xyz(sites)
    if copy_points:
        return (
            grid.replicate_to_cells(points, POINT_AXES, padded_radius_km, edge_km),
            sites.withColumn("_cube", grid.grid_cell_id(SITE_AXES, edge_km)),
        )
    return (
        points.withColumn("_cube", grid.grid_cell_id(POINT_AXES, edge_km)),
        grid.replicate_to_cells(sites, SITE_AXES, padded_radius_km, edge_km),
    )


def salt_grid_cells(
    points: DataFrame,
    sites: DataFrame,
    keys: Sequence[str],
    id_col: str,
    points_per_salt: int,
) -> tuple[DataFrame, DataFrame]:
    """Salt the output of :func:`assign_grid_cells` to reduce skew.

    Points are hashed to a salt (``lane``) in groups of about ``points_per_salt``, and sites are replicated to
    every salt value in their cell.
    """
    cell_keys = [*keys, "_cube"]
    salt_counts = materialize(
        points.groupBy(*cell_keys).agg(
            F.ceil(F.count("*") / points_per_salt).alias("_lanes")
        )
    )
    salt = F.pmod(F.xxhash64(id_col), F.col("_lanes"))
    all_salts = F.explode(F.sequence(F.lit(0), F.col("_lanes") - 1))
    return (
        points.join(salt_counts, cell_keys).withColumn("lane", salt).drop("_lanes"),
        sites.join(salt_counts, cell_keys).withColumn("lane", all_salts).drop("_lanes"),
    )


def pairs_in_cubes(
    points: DataFrame,
    sites: DataFrame,
    radius_km: float,
    keys: Sequence[str],
    how: str = "inner",
) -> DataFrame:
    """Join the outputs of :func:`assign_grid_cells` on ``keys`` and grid cell, matching pairs within ``radius_km``."""
    distance = distance_km(point(), point("site"))
    is_within_radius = (grid.chord_distance_km() <= radius_km + TOLERANCE_KM) & (
        distance <= radius_km
    )
    pairs = join_where(points, sites, [*keys, "_cube"], is_within_radius, how)
    return pairs.withColumn("distance_km", distance).drop(
        "_cube", *POINT_AXES, *SITE_AXES
    )
