"""Spatial analyses of aircraft and polling sites against the full airport table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import distance_km, point
from skywx.operators.airports import airport_sites, polling_sites
from skywx.operators.nearest import with_nearest
from skywx.operators.proximity import within_km
from skywx.operators.ranking import exact_percentile, value_ranks
from skywx.operators.sequences import summarize_sessions
from skywx.operators.tracks import get_track_points
from skywx.rules import LEG_GAP_S
from skywx.sources.tables import read_tables

ZONE_KM = 15
PROFILE_KM = 50
RING_KM = 5
PROFILE_PERCENTILES = (10, 50, 90)
_ALTITUDE_BLOCK_FT = 1000


def find_two_nearest_airports(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each position's two nearest airports at any distance, or nulls if its coordinates are invalid."""
    nearest = F.get("nearest", 0)
    second_nearest = F.get("nearest", 1)
    return with_nearest(positions, airport_sites(airports), k=2).select(
        "position_id",
        nearest.site.airport_id.alias("airport_id"),
        nearest.site.ciudad.alias("airport_city"),
        nearest.distance_km.alias("distance_km"),
        second_nearest.site.airport_id.alias("second_airport_id"),
        second_nearest.distance_km.alias("second_distance_km"),
    )


def nearest_airport_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the two nearest airports for every archived position."""
    return find_two_nearest_airports(
        *read_tables(spark, data_dir, "aircraft_positions", "airports")
    )


def check_weather_sites(airports: DataFrame, poll_cities: DataFrame) -> DataFrame:
    """Compute each airport's distance to its city's polling site and flag whether another site is closer."""
    sites = polling_sites(poll_cities)
    nearest = F.get("nearest", 0)
    return (
        with_nearest(airports, sites)
        .join(sites, F.col("ciudad") == F.col("site.ciudad"), "left")
        .select(
            "airport_id",
            "ciudad",
            distance_km(point(), point("site")).alias("own_km"),
            nearest.site.ciudad.alias("nearest_city"),
            nearest.distance_km.alias("nearest_km"),
        )
        .withColumn(
            "better_site",
            F.col("own_km").isNull() | (F.col("nearest_km") < F.col("own_km")),
        )
    )


def airport_weather_site_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check every airport against the configured polling sites."""
    return check_weather_sites(*read_tables(spark, data_dir, "airports", "poll_cities"))


def find_zone_visits(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Sessionize each flight's positions within ``ZONE_KM`` of an airport, with minimum distance and altitude."""
    in_zone = within_km(get_track_points(positions), airport_sites(airports), ZONE_KM)
    return summarize_sessions(
        in_zone.withColumn("airport_id", F.col("site.airport_id")),
        ["airport_id", "call_sign"],
        "aviation_time",
        LEG_GAP_S,
        positions=(F.sum, F.lit(1)),
        closest_km=(F.min, "distance_km"),
        lowest_alt=(F.min, "alt_baro"),
    ).withColumnsRenamed({"start_time": "entered_at", "end_time": "left_at"})


def airport_zone_visits(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the airport zone visits in the position archive."""
    return find_zone_visits(
        *read_tables(spark, data_dir, "aircraft_positions", "airports")
    )


def profile_altitudes(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute exact altitude percentiles per airport and distance ring, using positions assigned to its city."""
    sites = airport_sites(airports).withColumn("ciudad", F.col("site.ciudad"))
    altitudes = (
        within_km(
            positions.where(F.col("alt_baro").isNotNull()),
            sites,
            PROFILE_KM,
            ["ciudad"],
        )
        .where(F.col("distance_km") < PROFILE_KM)
        .select(
            "site.airport_id",
            (F.floor(F.col("distance_km") / RING_KM) * RING_KM)
            .cast("int")
            .alias("ring_km"),
            "alt_baro",
        )
    )
    percentiles = [
        exact_percentile("alt_baro", percent).alias(f"alt_p{percent}")
        for percent in PROFILE_PERCENTILES
    ]
    return (
        value_ranks(
            altitudes, ["airport_id", "ring_km"], "alt_baro", _ALTITUDE_BLOCK_FT
        )
        .groupBy("airport_id", "ring_km")
        .agg(F.max("total").alias("positions"), *percentiles)
    )


def altitude_profile_by_distance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the altitude distribution of archived positions by distance from each airport."""
    return profile_altitudes(
        *read_tables(spark, data_dir, "aircraft_positions", "airports")
    )
