"""Exact nearest-neighbour search within a single task, on ``(n, 3)`` arrays of Cartesian coordinates."""

import math

import numpy as np

from skywx.operators.grid import TOLERANCE_KM
from skywx.rules import EARTH_RADIUS_KM
from skywx.session import register_module_by_value

register_module_by_value(__name__)

# Maximum number of point-site distances to compute in one matrix multiplication.
_MAX_PRODUCTS = 50_000
# Dot products within this tolerance (in square kilometres) cannot reliably rank sites and are treated as ties.
TIE_TOLERANCE = 1e-5
# Distances are quantized to this resolution before ranking so that floating-point error does not break true ties.
STEPS_PER_KM = 1e9


def shortlist_nearest_sites(
    points: np.ndarray, sites: np.ndarray, k: int = 1
) -> tuple[np.ndarray, np.ndarray]:
    """Return point and site indices for each point's ``k`` nearest sites and any near ties, sorted by point index.

    Requires at least ``k`` sites. Points are split at the median until each group has few candidates left. Every split
    scans the group's candidates once, so the search is most efficient with at least as many points as sites.
    """
    pairs = [np.empty((2, 0), np.int64)]
    stack = (
        [(np.arange(len(points)), np.arange(len(sites)), sites)] if len(points) else []
    )
    while stack:
        group_idx, candidate_idx, candidate_coords = stack.pop()
        group_coords = np.asfortranarray(points.take(group_idx, axis=0))
        bbox_min = group_coords.min(axis=0)
        bbox_max = group_coords.max(axis=0)
        in_range_idx = _find_candidate_sites(candidate_coords, bbox_min, bbox_max, k)
        candidate_idx, candidate_coords = candidate_idx.take(
            in_range_idx
        ), candidate_coords.take(in_range_idx, axis=0)
        if len(group_idx) == 1 or len(group_idx) * len(candidate_idx) <= _MAX_PRODUCTS:
            dot_products = group_coords @ candidate_coords.T
            cutoff = (
                dot_products.max(axis=1)
                if k == 1
                else np.partition(dot_products, -k, axis=1)[:, -k]
            )
            rows, cols = np.divmod(
                np.flatnonzero(dot_products >= cutoff[:, None] - TIE_TOLERANCE),
                len(candidate_idx),
            )
            pairs.append(np.stack([group_idx[rows], candidate_idx[cols]]))
        else:
            mid = len(group_idx) // 2
            partitioned_idx = group_idx[
                np.argpartition(group_coords[:, np.argmax(bbox_max - bbox_min)], mid)
            ]
            stack += [
                (half, candidate_idx, candidate_coords)
                for half in (partitioned_idx[:mid], partitioned_idx[mid:])
            ]
    point_idx, site_idx = np.concatenate(pairs, axis=1)
    order = np.argsort(point_idx, kind="stable")
    return point_idx[order], site_idx[order]


def nearest_site(points: np.ndarray, sites: np.ndarray) -> np.ndarray:
    """Return the index of each point's nearest site, breaking ties by lowest index."""
    point_idx, site_idx = shortlist_nearest_sites(points, sites)
    quantized_dist = np.rint(
        np.linalg.norm(points[point_idx] - sites[site_idx], axis=1) * STEPS_PER_KM
    )
    return site_idx[np.lexsort((site_idx, quantized_dist, point_idx))][
        np.searchsorted(point_idx, np.arange(len(points)))
    ]


def _find_candidate_sites(
    sites: np.ndarray, bbox_min: np.ndarray, bbox_max: np.ndarray, k: int
) -> np.ndarray:
    """Return the indices of sites that could be among the ``k`` nearest to any point in a bounding box.

    If ``k`` sites lie within distance d of the box's centre, sites beyond d plus the box's diagonal can be pruned.
    """
    centre = (bbox_min + bbox_max) / 2
    squared_dist = EARTH_RADIUS_KM**2 + centre @ centre - sites @ (2 * centre)
    radius_km = (
        math.sqrt(abs(np.partition(squared_dist, k - 1)[k - 1]))
        + math.dist(bbox_min, bbox_max)
        + TOLERANCE_KM
    )
    return np.flatnonzero(squared_dist <= radius_km**2)
