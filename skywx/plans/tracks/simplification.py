"""Simplify tracks while keeping the error at every reported position within a tolerance.

Uses the Douglas-Peucker algorithm with time-synchronized distance (Meratnia and de By, 2004):
between two retained positions, retain the one that deviates most from its linearly interpolated position,
and repeat until no deviation exceeds the tolerance.
"""

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import Point, distance_km, point, angle_difference_deg
from skywx.functions.times import DAY_S, period_number, add_seconds, seconds_between
from skywx.operators.tracks import (
    LEG_KEY,
    join_legs,
    get_leg_endpoints,
    get_track_points,
)
from skywx.rules import EARTH_RADIUS_KM
from skywx.session import register_module_by_value
from skywx.sources.tables import read_table
from skywx.sources.workspace import materialize_with_metrics

register_module_by_value(__name__)

TOLERANCE_KM = 1.0
# Tracks have at most one position per second, so a segment of this length easily fits in a single task.
MAX_SEGMENT_S = 7 * DAY_S

_POINT_COLUMNS = ("aviation_time", "position_id", "lat", "lon")
_SEGMENT_KEY = [*LEG_KEY, "from_time", "to_time"]


def simplify_tracks(
    positions: DataFrame,
    tolerance_km: float = TOLERANCE_KM,
    max_stretch_s: int = MAX_SEGMENT_S,
) -> DataFrame:
    """Simplify each leg and return the retained positions.

    Each segment is simplified in a single task. Legs longer than ``max_stretch_s`` are first split by the same
    algorithm using joins and aggregations, so the result does not depend on that limit.
    """
    is_long = seconds_between("from_time", "to_time") > max_stretch_s
    legs = get_leg_endpoints(positions).select(
        *LEG_KEY,
        "end_time",
        F.col("start_time").alias("from_time"),
        F.col("end_time").alias("to_time")
    )
    legs, metrics = materialize_with_metrics(legs, F.bool_or(is_long).alias("long"))
    points = join_legs(get_track_points(positions), legs).select(
        *_SEGMENT_KEY, *_POINT_COLUMNS
    )
    short_segment_points = points.where(~is_long)
    while metrics["long"]:
        split_points = _split_at_max_deviation(points.where(is_long), tolerance_km)
        points, metrics = materialize_with_metrics(
            split_points, F.bool_or(is_long).alias("long")
        )
        short_segment_points = short_segment_points.unionByName(points.where(~is_long))

    @F.pandas_udf("array<int>")
    def get_retained_indexes(
        seconds: pd.Series, lats: pd.Series, lons: pd.Series
    ) -> pd.Series:
        end_offsets = np.cumsum([len(segment) for segment in seconds])
        keep_mask = _compute_keep_mask(
            *(np.concatenate(series.to_list()) for series in (seconds, lats, lons)),
            end_offsets,
            tolerance_km
        )
        return pd.Series(
            [
                np.flatnonzero(segment_mask)
                for segment_mask in np.split(keep_mask, end_offsets[:-1])
            ]
        )

    point_fields = F.struct(
        F.unix_seconds("aviation_time").alias("second"), *_POINT_COLUMNS
    )
    # Adjacent segments share a boundary position. Only the earlier segment emits it, to avoid duplicates.
    should_emit = (F.col("aviation_time") > F.col("from_time")) | (
        F.col("aviation_time") == F.col("start_time")
    )
    return (
        short_segment_points.groupBy(*_SEGMENT_KEY)
        .agg(F.sort_array(F.collect_list(point_fields)).alias("points"))
        .withColumn(
            "retained",
            get_retained_indexes("points.second", "points.lat", "points.lon"),
        )
        .select(
            *_SEGMENT_KEY,
            F.inline(F.transform("retained", lambda index: F.get("points", index)))
        )
        .where(should_emit)
        .select("position_id", *LEG_KEY, "aviation_time", "lat", "lon")
    )


def track_simplification(spark: SparkSession, data_dir: str) -> DataFrame:
    """Simplify the archived tracks with a tolerance of one kilometre."""
    return simplify_tracks(read_table(spark, data_dir, "aircraft_positions"))


def _split_at_max_deviation(points: DataFrame, tolerance_km: float) -> DataFrame:
    """Split each segment at its point of maximum deviation, or reduce it to its endpoints if within tolerance."""
    time = F.col("aviation_time")
    timed_point = F.struct("aviation_time", "lat", "lon")
    endpoints = points.groupBy(*_SEGMENT_KEY).agg(
        F.min(timed_point).alias("first"), F.max(timed_point).alias("last")
    )
    first, last = point("first"), point("last")
    fraction = seconds_between("from_time", time) / seconds_between(
        "from_time", "to_time"
    )
    expected = Point(
        first.lat + (last.lat - first.lat) * fraction,
        first.lon + angle_difference_deg(first.lon, last.lon) * fraction,
    )
    split_times = (
        _join_by_day(points, endpoints, "inner")
        .withColumn("error_km", distance_km(point(), expected))
        .where(
            (F.col("error_km") > tolerance_km)
            & (time > F.col("from_time"))
            & (time < F.col("to_time"))
        )
        .groupBy(*_SEGMENT_KEY)
        .agg(F.min(F.struct(-F.col("error_km"), time)).aviation_time.alias("cut"))
    )

    def build_segment(condition: Column, start: Column, end: Column) -> Column:
        return F.when(
            condition, F.struct(start.alias("from_time"), end.alias("to_time"))
        )

    split_time = F.col("cut")
    from_time = F.col("from_time")
    to_time = F.col("to_time")
    segments = F.array(
        build_segment(time <= split_time, from_time, split_time),
        build_segment(time >= split_time, split_time, to_time),
        build_segment(
            split_time.isNull() & time.isin(F.col("start_time"), to_time),
            add_seconds(time, -1),
            time,
        ),
    )
    return _join_by_day(points, split_times, "left").select(
        *LEG_KEY, F.inline(F.array_compact(segments)), *_POINT_COLUMNS
    )


def _join_by_day(points: DataFrame, segments: DataFrame, how: str) -> DataFrame:
    """Join points to one row per segment, adding the day to the join key to avoid skew from long segments."""
    days = F.sequence(
        period_number("from_time", DAY_S), period_number("to_time", DAY_S)
    )
    points_with_day = points.withColumn("day", period_number("aviation_time", DAY_S))
    return points_with_day.join(
        segments.withColumn("day", F.explode(days)), [*_SEGMENT_KEY, "day"], how
    )


def _compute_keep_mask(
    seconds: np.ndarray,
    lats: np.ndarray,
    lons: np.ndarray,
    end_offsets: np.ndarray,
    tolerance_km: float,
) -> np.ndarray:
    """Return a boolean mask of the positions to retain in a batch of concatenated segments.

    Each iteration splits all unfinished segments in one vectorized pass.
    """
    keep_mask = np.zeros(len(seconds), dtype=bool)
    keep_mask[np.concatenate(([0], end_offsets[:-1], end_offsets - 1))] = True
    candidates = np.flatnonzero(~keep_mask)
    anchors = np.flatnonzero(keep_mask)
    next_anchor = np.searchsorted(anchors, candidates)
    left = anchors[next_anchor - 1]
    right = anchors[next_anchor]
    while len(candidates):
        fraction = (seconds[candidates] - seconds[left]) / (
            seconds[right] - seconds[left]
        )
        lon_delta = lons[right] - lons[left]
        lon_delta -= 360 * (lon_delta > 180) - 360 * (lon_delta <= -180)
        expected_lats = lats[left] + (lats[right] - lats[left]) * fraction
        errors = _distance_km(
            lats[candidates],
            lons[candidates],
            expected_lats,
            lons[left] + lon_delta * fraction,
        )

        starts = np.flatnonzero(np.diff(left, prepend=-1))
        sizes = np.diff(starts, append=len(candidates))
        max_errors = np.repeat(np.maximum.reduceat(errors, starts), sizes)
        splits = np.repeat(
            np.minimum.reduceat(
                np.where(errors == max_errors, candidates, len(seconds)), starts
            ),
            sizes,
        )
        keep_mask[splits[max_errors > tolerance_km]] = True

        is_pending = (max_errors > tolerance_km) & (candidates != splits)
        left = np.where(candidates > splits, splits, left)[is_pending]
        right = np.where(candidates < splits, splits, right)[is_pending]
        candidates = candidates[is_pending]
    return keep_mask


def _distance_km(
    lats: np.ndarray, lons: np.ndarray, to_lats: np.ndarray, to_lons: np.ndarray
) -> np.ndarray:
    lat_term = np.sin(np.radians(to_lats - lats) / 2) ** 2
    lon_term = np.sin(np.radians(to_lons - lons) / 2) ** 2
    haversine = (
        lat_term + np.cos(np.radians(lats)) * np.cos(np.radians(to_lats)) * lon_term
    )
    return 2 * EARTH_RADIUS_KM * np.arcsin(np.sqrt(np.clip(haversine, 0, 1)))
