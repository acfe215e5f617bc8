"""Streaming upserts that maintain the latest-state tables (boards) for cities and aircraft."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.operators.decoding import decode_reports, decode_weather
from skywx.operators.readings import filter_valid_keys
from skywx.operators.tracks import filter_valid_positions
from skywx.schemas import MEASURES
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.streaming.jobs import UpsertJob
from skywx.streaming.replay import replay


def weather_updates(messages: DataFrame) -> DataFrame:
    """Convert each message that has a city and timestamp into a weather board update."""
    return filter_valid_keys(decode_weather(messages)).withColumn("messages", F.lit(1))


def combine_weather(rows: DataFrame) -> DataFrame:
    """Return each city's latest message (by event time, then arrival order) and message count."""
    latest = F.max(F.struct("weather_time", "ingest_time", "message_id", *MEASURES))
    return (
        rows.groupBy("ciudad")
        .agg(latest.alias("newest"), F.sum("messages").alias("messages"))
        .select("ciudad", "newest.*", "messages")
    )


def aircraft_updates(lines: DataFrame) -> DataFrame:
    """Convert each report that has a call sign, timestamp and position into an aircraft board update."""
    event_time = F.col("aviation_time")
    return filter_valid_positions(decode_reports(lines)).withColumns(
        {"first_seen": event_time, "last_seen": event_time, "reports": F.lit(1)}
    )


def combine_aircraft(rows: DataFrame) -> DataFrame:
    """Return each call sign's latest report (by event time, then arrival order), first-seen time and report count."""
    latest = F.max(
        F.struct(
            "last_seen",
            "ingest_time",
            "line_id",
            "ac_index",
            "lat",
            "lon",
            "alt_baro",
            "category",
        )
    )
    return (
        rows.groupBy("call_sign")
        .agg(
            latest.alias("newest"),
            F.min("first_seen").alias("first_seen"),
            F.sum("reports").alias("reports"),
        )
        .select("call_sign", "first_seen", "newest.*", "reports")
    )


WEATHER_BOARD = UpsertJob(
    "weather-board", (WEATHER,), weather_updates, combine=combine_weather
)
AIRCRAFT_BOARD = UpsertJob(
    "aircraft-board", (FLIGHTS,), aircraft_updates, combine=combine_aircraft
)


def current_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured weather topic and return each city's current weather."""
    board = replay(spark, data_dir, WEATHER_BOARD)[0]
    return board.select("ciudad", "message_id", "weather_time", *MEASURES, "messages")


def aircraft_board_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured flight feeds and return each aircraft's last known position."""
    board = replay(spark, data_dir, AIRCRAFT_BOARD)[0]
    return board.select(
        "call_sign",
        "first_seen",
        "last_seen",
        "reports",
        "lat",
        "lon",
        "alt_baro",
        "category",
    )
