"""Evaluate the nearest airport as a predictor of an aircraft's destination."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import seconds_between
from skywx.operators.airports import with_nearest_airport
from skywx.operators.tracks import (
    LEG_KEY,
    join_legs,
    find_landed_legs,
    filter_valid_positions,
    with_previous_point,
    deduplicate_positions,
)
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize

COUNTDOWN_STEP_MINUTES = 5


def find_destination_changes(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the positions where the nearest airport's city has changed since the leg's previous position."""
    return (
        with_previous_point(_with_assumed_city(positions, airports), "assumed_city")
        .where(F.col("previous.assumed_city") != F.col("assumed_city"))
        .select(
            "position_id",
            "call_sign",
            "aviation_time",
            F.col("previous.assumed_city").alias("from_city"),
            F.col("assumed_city").alias("to_city"),
            "distance_km",
        )
    )


def assumed_destination_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the changes of assumed destination in the position archive."""
    return find_destination_changes(
        *read_tables(spark, data_dir, "aircraft_positions", "airports")
    )


def score_destination_guesses(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Compute how often the nearest airport's city matches a landed leg's destination, by minutes to landing."""
    landed_legs = find_landed_legs(positions, airports).select(
        *LEG_KEY, "end_time", F.col("airport.ciudad").alias("destination")
    )
    time_left_bucket = F.floor(
        seconds_between("aviation_time", "end_time") / (60 * COUNTDOWN_STEP_MINUTES)
    )
    minutes_left = (
        (time_left_bucket * COUNTDOWN_STEP_MINUTES).cast("int").alias("minutes_left")
    )
    is_correct = F.col("airport.ciudad") == F.col("destination")
    leg_positions = join_legs(
        deduplicate_positions(filter_valid_positions(positions)), landed_legs
    )
    labeled_positions = leg_positions.select("lat", "lon", "destination", minutes_left)
    return (
        with_nearest_airport(labeled_positions, airports, before_rereading=materialize)
        .groupBy("minutes_left")
        .agg(F.count("*").alias("positions"), F.count_if(is_correct).alias("correct"))
        .withColumn("accuracy", F.col("correct") / F.col("positions"))
    )


def destination_guess_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate nearest-airport predictions against the actual destinations of the archived flights."""
    return score_destination_guesses(
        *read_tables(spark, data_dir, "aircraft_positions", "airports")
    )


def _with_assumed_city(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return track points with ``assumed_city``. Deduplication runs last so the airport lookup reads a plain scan."""
    enriched_positions = with_nearest_airport(
        filter_valid_positions(positions), airports
    )
    return deduplicate_positions(
        enriched_positions.withColumn("assumed_city", F.col("airport.ciudad"))
    )
