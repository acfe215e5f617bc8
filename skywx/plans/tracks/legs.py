"""Flight leg summaries, kinematics and weather exposure."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import bearing_deg, distance_km, point
from skywx.operators.readings import with_recent_weather
from skywx.operators.sequences import Measure
from skywx.operators.tracks import (
    LEG_KEY,
    leg_endpoint_measures,
    summarize_legs,
    get_track_points,
    with_step_metrics,
)
from skywx.rules import HIGH_WIND_KMH, MAX_SPEED_KMH
from skywx.sources.tables import read_table, read_tables

# The course of a shorter step would only reflect the noise in its coordinates.
MIN_COURSE_STEP_KM = 0.1


def split_into_legs(positions: DataFrame) -> DataFrame:
    """Return one row per leg with its first and last city, distance flown, direct distance and maximum altitude."""
    legs = summarize_legs(
        with_step_metrics(get_track_points(positions)),
        **leg_endpoint_measures("ciudad", "lat", "lon"),
        path_km=(F.sum, F.coalesce("step_km", F.lit(0.0))),
        max_alt=(F.max, "alt_baro"),
    )
    return legs.select(
        *LEG_KEY,
        "end_time",
        "positions",
        F.col("first.ciudad").alias("first_city"),
        F.col("last.ciudad").alias("last_city"),
        "path_km",
        distance_km(point("first"), point("last")).alias("direct_km"),
        "max_alt",
    )


def flight_legs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize the archived positions into flight legs."""
    return split_into_legs(read_table(spark, data_dir, "aircraft_positions"))


def derive_kinematics(positions: DataFrame) -> DataFrame:
    """Compute speed, course and climb rate per step of a leg; ``is_jump`` flags speeds implausible for an airliner."""
    course = F.when(
        F.col("step_km") >= MIN_COURSE_STEP_KM, bearing_deg(point("previous"), point())
    )
    return (
        with_step_metrics(get_track_points(positions))
        .where(F.col("previous").isNotNull())
        .select(
            "position_id",
            "call_sign",
            "aviation_time",
            "step_s",
            "step_km",
            "speed_kmh",
            course.alias("course_deg"),
            "climb_fpm",
            (F.col("speed_kmh") > MAX_SPEED_KMH).alias("is_jump"),
        )
    )


def track_kinematics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the kinematics between consecutive archived positions."""
    return derive_kinematics(read_table(spark, data_dir, "aircraft_positions"))


def measure_exposure(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Count each leg's positions with recent weather, high wind or frost, and find its max wind and min temperature."""

    def count_where(condition: Column) -> Measure:
        return F.sum, F.when(condition, 1).otherwise(0)

    return summarize_legs(
        with_recent_weather(get_track_points(positions), readings),
        with_weather=count_where(F.col("weather_time").isNotNull()),
        high_wind=count_where(F.col("velocidad_viento") >= HIGH_WIND_KMH),
        freezing=count_where(F.col("temperatura") <= 0),
        max_wind=(F.max, "velocidad_viento"),
        min_temperature=(F.min, "temperatura"),
    ).drop("end_time")


def leg_weather_exposure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the weather along each archived flight leg."""
    return measure_exposure(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )
