"""High-wind episodes and the number of flights during each."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import QUARTER_HOUR_S, add_seconds
from skywx.operators.presence import join_flights_in_periods
from skywx.operators.readings import deduplicate_readings
from skywx.operators.sequences import summarize_runs
from skywx.rules import HIGH_WIND_KMH, RECENT_WEATHER_BAND
from skywx.sources.tables import read_tables


def find_wind_episodes(readings: DataFrame, positions: DataFrame) -> DataFrame:
    """Group each city's consecutive high-wind readings into episodes and count the distinct flights in each.

    An episode ends at a reading below the threshold or a gap of more than 30 minutes. Flights are counted until
    15 minutes after its last reading.
    """
    wind = F.col("velocidad_viento")
    episodes = summarize_runs(
        deduplicate_readings(readings).where(wind.isNotNull()),
        ["ciudad"],
        "weather_time",
        wind >= HIGH_WIND_KMH,
        RECENT_WEATHER_BAND.greatest_s,
        readings=(F.sum, F.lit(1)),
        peak_wind=(F.max, wind),
    )
    episode_flights = join_flights_in_periods(
        episodes,
        F.col("start_time"),
        add_seconds(F.col("end_time"), QUARTER_HOUR_S),
        positions,
    )
    return episode_flights.groupBy(*episodes.columns).agg(
        F.count_distinct("call_sign").alias("flights")
    )


def high_wind_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the high-wind episodes in the archives."""
    return find_wind_episodes(
        *read_tables(spark, data_dir, "weather_readings", "aircraft_positions")
    )
