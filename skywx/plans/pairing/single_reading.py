"""Alternatives to the band join that return a single set of weather values per position."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywx.functions.times import delta_t, seconds_between
from skywx.functions.values import snap_to_zero
from skywx.operators.readings import (
    READING_KEY,
    deduplicate_readings,
    filter_valid_keys,
)
from skywx.operators.sequences import with_bounded_window_columns
from skywx.operators.time_joins import asof_join, band_join
from skywx.rules import RECENT_WEATHER_BAND
from skywx.schemas import MEASURES
from skywx.sources.tables import read_tables


def with_latest_weather(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """As-of join each position to its city's latest reading of any age, flagged ``stale`` if over 30 minutes old."""
    return asof_join(
        positions.select("position_id", "ciudad", "aviation_time"),
        deduplicate_readings(readings),
    ).select(
        "position_id",
        "ciudad",
        "aviation_time",
        "reading_id",
        "weather_time",
        *MEASURES,
        delta_t(),
        (delta_t() > RECENT_WEATHER_BAND.greatest_s).alias("stale"),
    )


def latest_weather_per_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrich every archived position with the most recent weather reading for its city."""
    return with_latest_weather(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def with_closest_weather(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the band join match closest in time to each position, with the match count in ``candidates``.

    Ties are broken by the earliest reading time, then by the latest ingest time for duplicates and corrections.
    """
    latest_readings = (
        filter_valid_keys(readings)
        .groupBy(*READING_KEY)
        .agg(
            F.max(F.struct("ingest_time", "reading_id", *MEASURES)).alias("last"),
            F.count("*").alias("readings"),
        )
    )
    closest = F.min(
        F.struct(
            F.abs(delta_t()),
            "weather_time",
            "last.reading_id",
            *_measure_field_paths("last"),
            delta_t(),
        )
    )
    return (
        band_join(positions, latest_readings)
        .groupBy("position_id", "ciudad")
        .agg(closest.alias("closest"), F.sum("readings").alias("candidates"))
        .select(
            "position_id",
            "ciudad",
            "closest.reading_id",
            *_measure_field_paths("closest"),
            "closest.deltaT",
            "candidates",
        )
    )


def closest_weather_in_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the closest reading within the join band for each archived position."""
    return with_closest_weather(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def interpolate_weather(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Interpolate linearly between the complete readings before and after a position, each within 30 minutes."""
    tolerance_s = RECENT_WEATHER_BAND.greatest_s
    reading = F.struct("weather_time", *MEASURES)

    def build_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {"following": F.lead(reading).over(window)}

    complete_readings = deduplicate_readings(readings).dropna(subset=list(MEASURES))
    intervals = with_bounded_window_columns(
        complete_readings,
        ["ciudad"],
        "weather_time",
        build_lead_columns,
        ahead_s=2 * tolerance_s,
    )

    elapsed_s = seconds_between("weather_time", "aviation_time")
    fraction = F.when(elapsed_s == 0, 0.0).otherwise(
        elapsed_s / seconds_between("weather_time", "after.weather_time")
    )
    interpolated_measures = [
        snap_to_zero(
            F.col(name) + (F.col("after")[name] - F.col(name)) * fraction
        ).alias(name)
        for name in MEASURES
    ]
    return (
        asof_join(positions, intervals, tolerance_s)
        .withColumn(
            "after", F.when(elapsed_s == 0, reading).otherwise(F.col("following"))
        )
        .where(seconds_between("aviation_time", "after.weather_time") <= tolerance_s)
        .select(
            "position_id",
            "ciudad",
            F.col("weather_time").alias("before_time"),
            F.col("after.weather_time").alias("after_time"),
            *interpolated_measures,
        )
    )


def interpolated_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the weather at the timestamp of each archived position."""
    return interpolate_weather(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def _measure_field_paths(struct_name: str) -> list[str]:
    return [f"{struct_name}.{name}" for name in MEASURES]
