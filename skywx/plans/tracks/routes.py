"""Departures, arrivals and the routes between them."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import seconds_between
from skywx.operators.ranking import exact_median, value_ranks
from skywx.operators.readings import with_recent_weather
from skywx.operators.tracks import (
    leg_endpoint_measures,
    get_leg_endpoints,
    summarize_legs,
    get_track_points,
    with_airport_at,
)
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize

MIN_MOVEMENT_POSITIONS = 3
_DURATION_BLOCK_S = 3600


def count_routes(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return leg and distinct call sign counts, and minimum and median duration, per origin-destination pair."""
    route_key = ["origin_id", "destination_id"]
    legs = get_leg_endpoints(positions, "lat", "lon", "alt_baro")
    route_legs = materialize(
        with_airport_at(
            with_airport_at(legs, "first", airports, "origin"),
            "last",
            airports,
            "destination",
        )
        .select(
            F.col("origin.airport_id").alias("origin_id"),
            F.col("destination.airport_id").alias("destination_id"),
            "call_sign",
            seconds_between("start_time", "end_time").alias("duration_s"),
        )
        .where(F.col("origin_id") != F.col("destination_id"))
    )
    counts = route_legs.groupBy(*route_key).agg(
        F.count("*").alias("legs"),
        F.count_distinct("call_sign").alias("call_signs"),
        F.min("duration_s").alias("min_duration_s"),
    )
    medians = (
        value_ranks(route_legs, route_key, "duration_s", _DURATION_BLOCK_S)
        .groupBy(*route_key)
        .agg(exact_median("duration_s").alias("median_duration_s"))
    )
    return counts.join(medians, route_key)


def route_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the archived flights for each origin-destination pair."""
    return count_routes(*read_tables(spark, data_dir, "aircraft_positions", "airports"))


def find_movements(
    positions: DataFrame, airports: DataFrame, readings: DataFrame
) -> DataFrame:
    """Return a departure or arrival, with the wind speed, for each leg endpoint located at an airport.

    Legs with too few positions or no altitude are treated as ground traffic and excluded.
    """
    legs = summarize_legs(
        get_track_points(positions),
        **leg_endpoint_measures("lat", "lon", "alt_baro"),
        max_alt=(F.max, "alt_baro")
    )
    endpoints = legs.where(
        F.col("max_alt").isNotNull() & (F.col("positions") >= MIN_MOVEMENT_POSITIONS)
    ).select(
        "call_sign",
        F.explode(
            F.create_map(F.lit("departure"), "first", F.lit("arrival"), "last")
        ).alias("movement", "end"),
    )
    movements = (
        with_airport_at(endpoints, "end", airports, "airport")
        .where(F.col("airport").isNotNull())
        .select(
            "call_sign",
            F.col("end.aviation_time").alias("movement_time"),
            "movement",
            "airport.*",
        )
    )
    return with_recent_weather(movements, readings, "movement_time").select(
        "call_sign", "movement_time", "movement", "airport_id", "velocidad_viento"
    )


def airport_movements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive the log of departures and arrivals from the archives."""
    return find_movements(
        *read_tables(
            spark, data_dir, "aircraft_positions", "airports", "weather_readings"
        )
    )
