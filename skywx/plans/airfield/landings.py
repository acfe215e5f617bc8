"""Build the landing log, which records the runway, headwind and crosswind for each landing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.functions.geo import bearing_deg, point
from skywx.functions.times import utc_date
from skywx.functions.values import snap_to_zero
from skywx.operators.keyed_joins import join_where
from skywx.operators.ranking import first_per_group
from skywx.plans.airfield.radar import TRACK_KEY, clean_radar_points, with_airport_wind
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_tables
from skywx.sources.workspace import create_scratch_folder

MAX_MISALIGNMENT_DEG = 20


def find_landings(points: DataFrame) -> DataFrame:
    """Return tracks that end on the ground after at least two airborne points, with ``landed_at`` and ``course``.

    The course is the bearing between the last two airborne points, or null if their coordinates are identical.
    """
    track_window = Window.partitionBy(*TRACK_KEY)
    is_airborne = F.col("height_ft") > 0
    ordered_window = track_window.orderBy("point_time")
    point_time = F.col("point_time")
    coords = F.struct("lat", "lon")
    preceding_window = ordered_window.rowsBetween(Window.unboundedPreceding, -1)
    window_cols = {
        "previous": F.last(F.when(is_airborne, coords), ignorenulls=True).over(
            preceding_window
        ),
        "landed_at": F.lead(point_time).over(ordered_window),
        "last_airborne": F.max(F.when(is_airborne, point_time)).over(track_window),
        "last_height": F.max_by("height_ft", point_time).over(track_window),
    }
    course = F.when(
        F.col("previous") != coords, bearing_deg(point("previous"), point())
    )
    return (
        clean_radar_points(points)
        .withColumns(window_cols)
        .where(
            (point_time == F.col("last_airborne"))
            & (F.col("last_height") == 0)
            & F.col("previous").isNotNull()
        )
        .select(*TRACK_KEY, "landed_at", course.alias("course"))
    )


def log_landings(
    points: DataFrame, runways: DataFrame, winds: DataFrame, target: str
) -> StoredTable:
    """Write each landing with its runway, headwind and crosswind, overwriting the affected date partitions.

    Selects the runway best aligned with the course, breaking ties by lowest id. Undetermined values are null.
    """
    misalignment = F.abs(
        F.pmod(F.col("course") - F.col("heading_deg") % 360 + 180, 360.0) - 180
    )
    candidates = join_where(
        find_landings(points),
        runways,
        ["airport_id"],
        misalignment <= MAX_MISALIGNMENT_DEG,
        "left",
    )
    landings = first_per_group(candidates, TRACK_KEY, [misalignment, "runway_id"])
    wind_angle = F.radians(F.col("direction_deg") - F.col("heading_deg"))
    wind_speed = F.col("velocidad_viento")
    table = StoredTable(points.sparkSession, target, "landing_date")
    table.replace(
        with_airport_wind(landings, "landed_at", winds).select(
            *TRACK_KEY,
            "landed_at",
            "runway_id",
            "wind_id",
            snap_to_zero(wind_speed * F.cos(wind_angle)).alias("headwind"),
            snap_to_zero(wind_speed * F.abs(F.sin(wind_angle))).alias("crosswind"),
            utc_date("landed_at").alias("landing_date"),
        )
    )
    return table


def landing_crosswind_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the landings detected in the radar data and return the stored log."""
    inputs = read_tables(spark, data_dir, "radar_points", "runways", "airport_winds")
    return (
        log_landings(*inputs, create_scratch_folder(spark, "landings"))
        .read()
        .drop("landing_date")
    )
