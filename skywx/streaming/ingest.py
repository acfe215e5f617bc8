"""Decode the feeds as they arrive. These jobs are stateless apart from their source offsets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.operators.airports import with_home_city
from skywx.operators.decoding import (
    decode_reports,
    decode_weather,
    decode_weather_leniently,
)
from skywx.schemas import AIRCRAFT, WEATHER_MESSAGE
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.streaming.jobs import StreamJob
from skywx.streaming.replay import replay


def lenient_weather_rows(messages: DataFrame) -> DataFrame:
    """Parse each message into a typed row, accepting quoted numbers. A malformed message yields null fields."""
    return decode_weather_leniently(messages).select(
        "message_id", *WEATHER_MESSAGE.names
    )


def tagged_reports(lines: DataFrame) -> DataFrame:
    """Return one row per report, enriched with its distance to each home airport and the nearest airport's city."""
    return with_home_city(
        decode_reports(lines).select(
            "line_id", "ac_index", *AIRCRAFT.names, "aviation_time"
        )
    )


def weather_rows(messages: DataFrame) -> DataFrame:
    """Parse each message into a row, strictly following the declared schema."""
    return decode_weather(messages).select("message_id", *WEATHER_MESSAGE.names)


def report_rows(lines: DataFrame) -> DataFrame:
    """Parse feed lines into one row per report, strictly following the declared schema."""
    return decode_reports(lines).select("line_id", "ac_index", *AIRCRAFT.names)


WEATHER_INGEST = StreamJob(
    "weather-ingest", (WEATHER,), lenient_weather_rows, interval=None
)
FLIGHT_CITY = StreamJob("flight-city", (FLIGHTS,), tagged_reports, interval=None)
# Two independent, concurrent queries: weather triggers every ten seconds, flights as soon as data arrives.
DUAL_FEED = (
    StreamJob(WEATHER.name, (WEATHER,), weather_rows),
    StreamJob(FLIGHTS.name, (FLIGHTS,), report_rows, interval=None),
)


def weather_ingest_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured weather topic into typed rows."""
    return replay(spark, data_dir, WEATHER_INGEST)[0]


def flight_city_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the captured feed lines into reports with their assumed destination."""
    return replay(spark, data_dir, FLIGHT_CITY)[0]


def dual_feed_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream both captured feeds concurrently to separate sinks and return the union of their output."""
    weather, flights = replay(spark, data_dir, *DUAL_FEED)
    weather = weather.withColumns(
        {
            "feed": F.lit(WEATHER.name),
            "source_id": F.col("message_id"),
            "ac_index": F.lit(0),
        }
    )
    flights = flights.withColumns(
        {"feed": F.lit(FLIGHTS.name), "source_id": F.col("line_id")}
    )
    return weather.unionByName(flights, allowMissingColumns=True).select(
        "feed", "source_id", "ac_index", *WEATHER_MESSAGE.names, *AIRCRAFT.names
    )
