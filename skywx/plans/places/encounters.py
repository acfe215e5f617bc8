"""Detect close encounters between airborne aircraft."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import period_number, seconds_between, utc_date
from skywx.operators.proximity import salt_grid_cells, assign_grid_cells, pairs_in_cubes
from skywx.operators.tracks import get_track_points
from skywx.sources.tables import read_table
from skywx.sources.workspace import materialize

AIRBORNE_FT = (3000, 60_000)
CLOSE_KM = 5
CLOSE_FT = 1000
CLOSE_S = 10

# A grid cell with more positions than this is treated as dense.
DENSE_CELL_THRESHOLD = 128
CELL_KEYS = ("moment", "level", "lane")


class _CellSize(NamedTuple):
    km: int
    ft: int
    seconds: int


# Wide cells limit row replication across cell boundaries. Narrow cells, about twice the proximity
# thresholds, limit pairwise comparisons in dense areas.
_WIDE = _CellSize(40, 8000, 40)
_NARROW = _CellSize(10, 2000, 10)


def find_encounters(
    positions: DataFrame, density_threshold: int = DENSE_CELL_THRESHOLD
) -> DataFrame:
    """Count position pairs close in location, altitude and time per call sign pair and day, with minimum separation."""
    event_time = F.col("aviation_time")
    altitude = F.col("alt_baro")
    call_sign = F.col("call_sign")
    other_call_sign = F.col("site.call_sign")
    time_gap = seconds_between("site.aviation_time", event_time)
    is_ordered_pair = (
        time_gap.between(1, CLOSE_S) & (other_call_sign != call_sign)
    ) | ((time_gap == 0) & (other_call_sign < call_sign))
    altitude_gap = F.abs(altitude - F.col("site.alt_baro"))
    return (
        pairs_in_cubes(
            *build_encounter_join_sides(positions, density_threshold),
            CLOSE_KM,
            CELL_KEYS,
        )
        .where(
            is_ordered_pair
            & (altitude_gap < CLOSE_FT)
            & (F.col("distance_km") < CLOSE_KM)
        )
        .groupBy(
            F.least(call_sign, other_call_sign).alias("call_sign_a"),
            F.greatest(call_sign, other_call_sign).alias("call_sign_b"),
            utc_date("site.aviation_time").alias("encounter_date"),
        )
        .agg(
            F.count("*").alias("close_pairs"),
            F.min("site.aviation_time").alias("first_time"),
            F.min("distance_km").alias("min_km"),
            F.min(altitude_gap).alias("min_alt_gap"),
        )
    )


def close_encounters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the close encounters in the position archive."""
    return find_encounters(read_table(spark, data_dir, "aircraft_positions"))


def build_encounter_join_sides(
    positions: DataFrame, density_threshold: int = DENSE_CELL_THRESHOLD
) -> tuple[DataFrame, DataFrame]:
    """Build both sides of the encounter self-join, keyed by a grid over location, altitude and time.

    The left side assigns each airborne position to one cell. The right side replicates it as a ``site`` to
    every cell where it could match. To mitigate skew, positions in dense wide cells are reassigned to narrow
    cells, which are salted as needed (``lane`` holds the salt).
    """
    airborne = get_track_points(positions).where(
        F.col("alt_baro").between(*AIRBORNE_FT)
    )
    airborne = materialize(
        airborne.select(
            "position_id", "call_sign", "aviation_time", "lat", "lon", "alt_baro"
        )
    )
    left, right = (
        side.withColumn("lane", F.lit(-1))
        for side in _assign_cells(airborne, airborne, _WIDE)
    )
    cell_columns = ["moment", "level", "_cube"]
    dense_cells = materialize(
        left.groupBy(*cell_columns).count().where(F.col("count") > density_threshold)
    )
    if dense_cells.isEmpty():
        return left, right

    dense_left = left.join(dense_cells, cell_columns, "left_semi").select(
        *airborne.columns
    )
    dense_right = (
        right.join(dense_cells, cell_columns, "left_semi").select("site.*").distinct()
    )
    salted_sides = salt_grid_cells(
        *_assign_cells(dense_left, dense_right, _NARROW),
        ["moment", "level"],
        "position_id",
        density_threshold,
    )
    return tuple(
        side.join(dense_cells, cell_columns, "left_anti").unionByName(salted)
        for side, salted in zip((left, right), salted_sides)
    )


def _assign_cells(
    left: DataFrame, right: DataFrame, size: _CellSize
) -> tuple[DataFrame, DataFrame]:
    event_time = F.col("aviation_time")
    altitude = F.col("alt_baro")
    time_buckets = F.sequence(
        period_number(event_time, size.seconds),
        period_number(event_time, size.seconds, CLOSE_S),
    )
    altitude_buckets = F.sequence(
        *[
            F.floor((altitude + offset_ft) / size.ft)
            for offset_ft in (-CLOSE_FT, CLOSE_FT)
        ]
    )
    bucketed = left.withColumns(
        {
            "moment": period_number(event_time, size.seconds),
            "level": F.floor(altitude / size.ft),
        }
    )
    site = F.struct(*right.columns).alias("site")
    sites = right.select(
        site,
        F.explode(time_buckets).alias("moment"),
        F.explode(altitude_buckets).alias("level"),
    )
    return assign_grid_cells(bucketed, sites, CLOSE_KM, size.km)
