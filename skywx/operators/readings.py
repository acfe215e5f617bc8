"""Prepare the weather archive for analysis by deduplicating it to one reading per city and timestamp."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.functions.times import QUARTER_HOUR_S
from skywx.operators.ranking import first_per_group
from skywx.operators.time_joins import asof_join
from skywx.rules import RECENT_WEATHER_BAND

READING_KEY = ("ciudad", "weather_time")


def filter_valid_keys(readings: DataFrame) -> DataFrame:
    """Return readings with a non-null city and timestamp."""
    return readings.where(
        F.col("ciudad").isNotNull() & F.col("weather_time").isNotNull()
    )


def deduplicate_readings(readings: DataFrame) -> DataFrame:
    """Keep the last ingested reading per city and timestamp, breaking ties by highest id.

    This removes duplicates and readings superseded by a correction.
    """
    newest_first = [F.desc("ingest_time"), F.desc("reading_id")]
    return first_per_group(filter_valid_keys(readings), READING_KEY, newest_first).drop(
        "ingest_time"
    )


def get_quarter_hour_readings(readings: DataFrame) -> DataFrame:
    """Return the deduplicated readings taken exactly on a 15-minute boundary."""
    return deduplicate_readings(
        readings.where(F.pmod(F.unix_seconds("weather_time"), QUARTER_HOUR_S) == 0)
    )


def with_recent_weather(
    df: DataFrame, readings: DataFrame, time_col: str = "aviation_time"
) -> DataFrame:
    """As-of join each row to the latest deduplicated reading for its ``ciudad`` in the 30 minutes up to ``time_col``."""
    return asof_join(
        df,
        deduplicate_readings(readings),
        RECENT_WEATHER_BAND.greatest_s,
        left_time=time_col,
    )
