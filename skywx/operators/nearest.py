"""Exact k-nearest-neighbour (kNN) search from points to sites, for any distance and any number of sites.

Points have ``lat`` and ``lon`` columns. Sites have a ``site`` struct column with ``lat`` and ``lon`` fields.
"""

from collections.abc import Callable, Iterator, Sequence
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from skywx.functions.geo import Point, distance_km, has_valid_coordinates, point
from skywx.operators import grid
from skywx.operators.columns import with_pushdown_barrier
from skywx.operators.grid import POINT_AXES, SITE_AXES, TOLERANCE_KM
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.operators.ranking import top_per_group
from skywx.operators.site_search import (
    STEPS_PER_KM,
    TIE_TOLERANCE,
    shortlist_nearest_sites,
)
from skywx.sources.workspace import materialize

# About 10 MB, and more than the number of airports worldwide.
MAX_BROADCAST_SITES = 100_000
# Combine Arrow batches so that each search covers more points than there are sites.
_BATCHES_PER_SEARCH = 30

# Cell size at each grid level. Each is _EDGE_FACTOR times the previous one; the next would cover the whole Earth.
_EDGES_KM = (16, 64, 256, 1024, 4096)
_EDGE_FACTOR = 4

_BOX_LOW = ("_low_x", "_low_y", "_low_z")
_BOX_HIGH = ("_high_x", "_high_y", "_high_z")


def with_nearest(
    points: DataFrame,
    sites: DataFrame,
    k: int = 1,
    max_km: float | None = None,
    *,
    max_broadcast_sites: int = MAX_BROADCAST_SITES,
    before_rereading: Callable[[DataFrame], DataFrame] = lambda points: points,
) -> DataFrame:
    """Add ``nearest``: the ``k`` closest sites as an array of ``(site, distance_km)``, closest first.

    Ties go to the smallest ``site``, so its first field is the tie-breaker. Entries are null if too few sites are
    within ``max_km`` or the point has invalid coordinates. Point rows are never replicated or regrouped:

    - With ``max_km``, points are joined to a per-cell list of the sites in range.
    - Otherwise, up to ``max_broadcast_sites`` sites are broadcast and the points are not shuffled.
    - Above that limit, points are read twice: to build a candidate list for each occupied cell, and to
      join to it. Use ``before_rereading`` to materialize points that are expensive to recompute.

    Each strategy only generates candidates, which are ranked here, so all strategies return the same result.
    """
    sites = grid.with_site_xyz(
        top_per_group(sites, ["site.lat", "site.lon"], ["site"], k).select("site")
    )
    if max_km is not None:
        cell_size_km = max(2 * max_km, _EDGES_KM[0])
        cell_candidates = grid.group_sites_by_cell(
            grid.replicate_to_cells(
                sites, SITE_AXES, max_km + TOLERANCE_KM, cell_size_km
            )
        )
        shortlisted = _search_cell_candidates(points, cell_candidates, cell_size_km, k)
    elif collected_sites := _collect_if_few(sites, max_broadcast_sites):
        shortlisted = _search_broadcast_sites(
            points,
            collected_sites,
            ArrayType(sites.schema["site"].dataType),
            min(k, len(collected_sites)),
        )
    else:
        points = before_rereading(points)
        cell_candidates = materialize(
            grid.group_sites_by_cell(
                _find_candidate_sites(_summarize_point_cells(points), sites, k)
            )
        )
        shortlisted = _search_cell_candidates(points, cell_candidates, _EDGES_KM[0], k)

    def distance_to(site: Column) -> Column:
        return distance_km(point(), Point(site.lat, site.lon))

    def sort_key(site: Column) -> Column:
        return F.struct(
            F.rint(distance_to(site) * STEPS_PER_KM).alias("steps"), site.alias("site")
        )

    def get_match(rank: int) -> Column:
        site = F.get("_ranked", rank)
        is_match = site.isNotNull() if max_km is None else distance_to(site) <= max_km
        return F.when(
            is_match,
            F.struct(site.alias("site"), distance_to(site).alias("distance_km")),
        )

    sorted_sites = F.sort_array(F.transform("_shortlist", sort_key))["site"]
    ranked = shortlisted.withColumn(
        "_ranked",
        F.when(F.size("_shortlist") > 1, sorted_sites).otherwise(F.col("_shortlist")),
    )
    return with_pushdown_barrier(
        ranked, nearest=F.array(*map(get_match, range(k)))
    ).select(*points.columns, "nearest")


def _collect_if_few(sites: DataFrame, max_sites: int) -> pa.Table | None:
    """Collect and sort the sites, or return ``None`` if there are too many. Fetches at most ``max_sites + 1`` rows."""
    collected_sites = sites.limit(max_sites + 1).toArrow()
    return (
        collected_sites.sort_by("site") if len(collected_sites) <= max_sites else None
    )


def _search_broadcast_sites(
    points: DataFrame, sites: pa.Table, result_type: ArrayType, k: int
) -> DataFrame:
    """Add ``_shortlist``, the nearest-site candidates, by searching a broadcast table of all sites."""
    site_coords = np.column_stack([sites[axis] for axis in SITE_AXES])
    broadcast_sites = points.sparkSession.sparkContext.broadcast(
        (sites["site"].combine_chunks(), site_coords)
    )

    @F.arrow_udf(result_type)
    def shortlist_sites(
        batches: Iterator[tuple[pa.Array, pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        site_structs, site_coords = broadcast_sites.value
        while batch_group := list(islice(batches, _BATCHES_PER_SEARCH)):
            point_coords = np.column_stack(
                [pa.chunked_array(axis) for axis in zip(*batch_group)]
            )
            valid_indices = np.flatnonzero(~np.isnan(point_coords[:, 0]))
            point_indices, site_indices = shortlist_nearest_sites(
                point_coords[valid_indices], site_coords, k
            )
            offsets = np.searchsorted(
                valid_indices[point_indices], np.arange(len(point_coords) + 1)
            )
            yield pa.ListArray.from_arrays(offsets, site_structs.take(site_indices))

    axes = [F.when(has_valid_coordinates(point()), F.col(axis)) for axis in POINT_AXES]
    return grid.with_point_xyz(points).withColumn("_shortlist", shortlist_sites(*axes))


def _search_cell_candidates(
    points: DataFrame, cell_candidates: DataFrame, cell_size_km: float, k: int
) -> DataFrame:
    """Add ``_shortlist``, the nearest-site candidates, by searching the candidate list of each point's grid cell."""

    def dot_product(candidate: Column) -> Column:
        x, y, z = (
            candidate[site_axis] * F.col(point_axis)
            for site_axis, point_axis in zip(SITE_AXES, POINT_AXES)
        )
        return x + y + z

    cell_id = F.when(
        has_valid_coordinates(point()), grid.grid_cell_id(POINT_AXES, cell_size_km)
    )
    kth_dot_product = (
        F.array_max("_products")
        if k == 1
        else F.array_min(F.slice(F.sort_array("_products", asc=False), 1, k))
    )
    top_candidates = F.filter(
        "_candidates", lambda _, index: F.get("_products", index) >= F.col("_least")
    )
    joined = skew_join_aggregate(
        grid.with_point_xyz(points).withColumn("_cube", cell_id),
        cell_candidates,
        ["_cube"],
        "left",
    )
    scored = joined.withColumn("_products", F.transform("_candidates", dot_product))
    return with_pushdown_barrier(
        scored, _least=kth_dot_product - TIE_TOLERANCE
    ).withColumn("_shortlist", top_candidates["site"])


def _summarize_point_cells(points: DataFrame) -> DataFrame:
    """Return each occupied finest-level cell's ID as ``_patch``, with the centre and ``_diameter`` of its points."""
    lower_bounds = list(map(F.col, _BOX_LOW))
    upper_bounds = list(map(F.col, _BOX_HIGH))
    return (
        grid.with_point_xyz(points.where(has_valid_coordinates(point())))
        .groupBy(grid.grid_cell_id(POINT_AXES, _EDGES_KM[0]).alias("_patch"))
        .agg(*_bounding_box(POINT_AXES))
        .select(
            "_patch",
            *[
                ((lo + hi) / 2).alias(axis)
                for axis, lo, hi in zip(POINT_AXES, lower_bounds, upper_bounds)
            ],
            (
                grid.length([hi - lo for lo, hi in zip(lower_bounds, upper_bounds)])
                + TOLERANCE_KM
            ).alias("_diameter"),
        )
    )


def _find_candidate_sites(
    point_cells: DataFrame, sites: DataFrame, k: int
) -> DataFrame:
    """For each occupied cell (``_cube``), find the sites that can be among the ``k`` nearest to any of its points.

    If ``k`` sites lie within some distance of the points' centre, sites beyond that plus ``_diameter`` are pruned.
    """
    cell_size = F.col("_edge")
    radius = F.col("_reach")
    sites_by_level = sites.withColumn("_edge", F.explode(F.lit(list(_EDGES_KM))))
    search_cell_size = F.coalesce(
        *[F.when(radius <= size, size) for size in _EDGES_KM], F.lit(_EDGES_KM[-1])
    )
    range_queries = _with_search_radius(point_cells, sites_by_level, k).withColumn(
        "_edge", search_cell_size
    )
    kth_distance_km = F.nth_value("_km", k).over(
        Window.partitionBy("_patch").orderBy("_km")
    )
    return (
        grid.replicate_to_cells(range_queries, POINT_AXES, radius, cell_size)
        .join(
            sites_by_level.withColumn("_cube", grid.grid_cell_id(SITE_AXES, cell_size)),
            ["_edge", "_cube"],
        )
        .withColumn("_km", grid.chord_distance_km())
        .where(F.col("_km") <= radius)
        .withColumn("_limit", F.coalesce(kth_distance_km + F.col("_diameter"), radius))
        .where(F.col("_km") <= F.col("_limit"))
        .withColumn("_cube", F.col("_patch"))
    )


def _with_search_radius(
    point_cells: DataFrame, sites_by_level: DataFrame, k: int
) -> DataFrame:
    """Add ``_reach``, a radius around the centre of a cell's points that is guaranteed to cover all its candidates.

    The sites in each cell are summarized as a bounding box. At each grid level, a point cell is joined to the few
    boxes in the same parent cell; the farthest corner of any box with at least ``k`` sites gives an upper bound.
    """
    cell_size = F.col("_edge")
    bounding_boxes = (
        sites_by_level.groupBy(
            "_edge",
            grid.grid_cell_id(SITE_AXES, cell_size),
            grid.grid_cell_id(SITE_AXES, cell_size * _EDGE_FACTOR).alias("_larger"),
        )
        .agg(F.count("*").alias("_sites"), *_bounding_box(SITE_AXES))
        .where(F.col("_sites") >= k)
    )
    extents = zip(*(map(F.col, axes) for axes in (POINT_AXES, _BOX_LOW, _BOX_HIGH)))
    farthest_corner_km = grid.length(
        [F.greatest(coord - lo, hi - coord) for coord, lo, hi in extents]
    )
    return (
        point_cells.withColumn("_edge", F.explode(F.lit(list(_EDGES_KM))))
        .withColumn("_larger", grid.grid_cell_id(POINT_AXES, cell_size * _EDGE_FACTOR))
        .join(bounding_boxes, ["_edge", "_larger"], "left")
        .groupBy(*point_cells.columns)
        .agg(
            F.coalesce(
                F.min(farthest_corner_km) + F.col("_diameter"), F.lit(grid.SPACE_KM)
            ).alias("_reach")
        )
    )


def _bounding_box(axes: Sequence[str]) -> list[Column]:
    lower_bounds = [F.min(axis).alias(name) for axis, name in zip(axes, _BOX_LOW)]
    return lower_bounds + [
        F.max(axis).alias(name) for axis, name in zip(axes, _BOX_HIGH)
    ]
