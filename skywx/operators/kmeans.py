"""Spherical k-means for centroid sets too large to broadcast.

Points are sorted once into blocks of nearby points. Each iteration finds the few candidate sites for each block
and assigns all of its points in one vectorized step, so only per-site partial sums are shuffled.
"""

import math
from functools import reduce
from operator import add

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.geo import has_valid_coordinates, point, vector_to_point
from skywx.operators import grid
from skywx.operators.grid import POINT_AXES, SITE_AXES, TOLERANCE_KM
from skywx.operators.site_search import nearest_site
from skywx.rules import EARTH_RADIUS_KM
from skywx.session import register_module_by_value
from skywx.sources.workspace import materialize

register_module_by_value(__name__)

_POINTS_PER_BLOCK = 1024
_BLOCK_EDGE_KM = 200
# Bits per axis used to Z-order the points within a grid cell, giving a resolution of about 200 metres.
_Z_ORDER_BITS = 10


def fit_centroids(
    points: DataFrame, id_col: str, sites: DataFrame, radius_km: float, iterations: int
) -> DataFrame:
    """Iteratively assign points to the nearest site within ``radius_km`` and move each site to its cluster centroid.

    ``sites`` must contain distinct ``site`` structs; ties go to the smallest. The result contains each final
    ``site``, its initial value as ``start``, and the number of ``points`` assigned to it in the last iteration.
    """
    blocks = materialize(build_point_blocks(points, id_col))
    centroid = vector_to_point(*[F.sum(axis) for axis in POINT_AXES])
    updated_site = (
        F.col("site").withField("lat", centroid.lat).withField("lon", centroid.lon)
    )
    sites = sites.select(
        "site", F.col("site").alias("start"), F.lit(0).cast("long").alias("points")
    )
    for _ in range(iterations):
        updates = (
            _compute_cluster_sums(blocks, sites, radius_km)
            .groupBy("site")
            .agg(updated_site.alias("moved"), F.sum("drawn").alias("drawn"))
        )
        sites = materialize(
            sites.join(updates, "site", "left").select(
                F.coalesce("moved", "site").alias("site"),
                "start",
                F.coalesce("drawn", F.lit(0)).alias("points"),
            )
        )
    return sites


def build_point_blocks(points: DataFrame, id_col: str) -> DataFrame:
    """Group points into blocks keyed by ``_cube`` and ``_number``.

    Each block has a ``pack`` struct with one coordinate array per axis, a centre and a ``_diameter``.
    Blocks are contiguous runs along the cell's Z-order curve, so they cover less space in denser regions.
    """
    points_xyz = grid.with_point_xyz(points.where(has_valid_coordinates(point())))
    quantized = [
        F.floor((F.col(axis) + grid.SPACE_KM / 2) * (2**_Z_ORDER_BITS / _BLOCK_EDGE_KM))
        for axis in POINT_AXES
    ]
    interleaved_bits = [
        F.shiftleft(quantized[axis].bitwiseAND(1 << n), 2 * n + axis)
        for axis in range(3)
        for n in range(_Z_ORDER_BITS)
    ]
    sort_cols = ["_cube", "_curve", id_col]
    return (
        points_xyz.withColumns(
            {
                "_cube": grid.grid_cell_id(POINT_AXES, _BLOCK_EDGE_KM),
                "_curve": reduce(add, interleaved_bits),
            }
        )
        .select(*sort_cols, *POINT_AXES)
        .sort(*sort_cols)
        .withColumn(
            "_number", F.floor(F.monotonically_increasing_id() / _POINTS_PER_BLOCK)
        )
        .groupBy("_cube", "_number")
        .agg(
            F.struct(
                *[
                    F.collect_list(F.struct(*POINT_AXES))[axis].alias(axis)
                    for axis in POINT_AXES
                ]
            ).alias("pack"),
            grid.length([F.max(axis) - F.min(axis) for axis in POINT_AXES]).alias(
                "_diameter"
            ),
            *[((F.min(axis) + F.max(axis)) / 2).alias(axis) for axis in POINT_AXES],
        )
    )


def find_candidate_sites(
    blocks: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Find each block's ``_candidates``: sites no farther from its centre than the nearest site plus its diameter."""
    replicated_sites = grid.replicate_to_cells(
        grid.with_site_xyz(sites), SITE_AXES, radius_km + TOLERANCE_KM, _BLOCK_EDGE_KM
    )
    nearest_km = F.min(grid.chord_distance_km()).over(
        Window.partitionBy("_cube", "_number")
    )
    return (
        blocks.drop("pack")
        .join(replicated_sites, "_cube")
        .withColumn(
            "_limit",
            F.least(nearest_km, F.lit(radius_km)) + F.col("_diameter") + TOLERANCE_KM,
        )
        .where(grid.chord_distance_km() <= F.col("_limit"))
        .groupBy("_cube", "_number")
        .agg(
            F.sort_array(F.collect_list(F.struct("site", *SITE_AXES))).alias(
                "_candidates"
            )
        )
    )


def _compute_cluster_sums(
    blocks: DataFrame, sites: DataFrame, radius_km: float
) -> DataFrame:
    """Return the coordinate sums and count (``drawn``) of assigned points per block and ``site``, if it has any."""
    min_dot_product = EARTH_RADIUS_KM**2 * math.cos(radius_km / EARTH_RADIUS_KM)

    @F.pandas_udf(
        ", ".join(f"{axis} ARRAY<DOUBLE>" for axis in POINT_AXES)
        + ", drawn ARRAY<BIGINT>"
    )
    def sums_by_site(blocks: pd.DataFrame, candidates: pd.DataFrame) -> pd.DataFrame:
        pairs = zip(blocks.itertuples(index=False), candidates.itertuples(index=False))
        sums = [
            _sum_by_nearest(
                np.column_stack(block), np.column_stack(site_coords), min_dot_product
            )
            for block, site_coords in pairs
        ]
        return pd.DataFrame(sums, columns=[*POINT_AXES, "drawn"])

    sums = sums_by_site(
        "pack",
        F.struct(*[F.col("_candidates")[axis].alias(axis) for axis in SITE_AXES]),
    )
    return (
        blocks.join(
            find_candidate_sites(blocks, sites, radius_km), ["_cube", "_number"]
        )
        .select("_candidates.site", sums.alias("sums"))
        .select(
            F.inline(
                F.arrays_zip(
                    "site",
                    *[
                        F.col("sums")[name].alias(name)
                        for name in (*POINT_AXES, "drawn")
                    ],
                )
            )
        )
        .where(F.col("drawn") > 0)
    )


def _sum_by_nearest(
    points: np.ndarray, sites: np.ndarray, min_dot_product: float
) -> tuple[np.ndarray, ...]:
    """Assign each point to its nearest site, if in range, and return per-site coordinate sums and point counts."""
    assignments = nearest_site(points, sites)
    in_range = (points * sites[assignments]).sum(axis=1) >= min_dot_product
    return tuple(
        np.bincount(assignments[in_range], weights, len(sites))
        for weights in (*points[in_range].T, None)
    )
