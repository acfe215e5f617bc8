"""Join flights and weather in batch, for all cities."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import has_valid_coordinates, point
from skywx.functions.times import DAY_S, delta_t, utc_date
from skywx.operators.airports import (
    JOINED_COLUMNS,
    with_home_city,
    with_nearest_airport,
)
from skywx.operators.decoding import decode_reports, decode_weather
from skywx.operators.time_joins import band_join
from skywx.plans.delivery.publishing import publish_weather
from skywx.rules import HOME_AIRPORTS, JOIN_BAND
from skywx.schemas import AIRCRAFT, MEASURES
from skywx.sources.feeds import WEATHER
from skywx.sources.sinks import write_to_sink, sink_folder_exists
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize, create_scratch_folder


def pair_with_weather(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each position to every reading for the same city whose time is within the join band."""
    return band_join(
        positions.drop("ingest_time"), readings.drop("ingest_time")
    ).select(
        "position_id",
        "reading_id",
        utc_date("aviation_time").alias("flight_date"),
        "ciudad",
        *AIRCRAFT.names,
        "aviation_time",
        "weather_time",
        *MEASURES,
        delta_t(),
    )


def backfill(
    positions: DataFrame,
    readings: DataFrame,
    target: str,
    first_day: date | None = None,
    last_day: date | None = None,
) -> StoredTable:
    """Rebuild the joined table for a UTC date range (all dates by default), leaving other partitions unchanged.

    Both archives are read only for that range, padded by the join band for the weather readings.
    """
    positions = positions.where(
        _date_range_filter("aviation_time", first_day, last_day)
    )
    readings = readings.where(
        _date_range_filter(
            "weather_time",
            first_day,
            last_day,
            JOIN_BAND.greatest_s,
            -JOIN_BAND.least_s,
        )
    )
    table = StoredTable(positions.sparkSession, target, "flight_date")
    table.replace(
        pair_with_weather(positions, readings),
        covers=lambda day: str(first_day or date.min)
        <= day
        <= str(last_day or date.max),
    )
    return table


def flight_weather_backfill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all dates from the archives and return the stored table."""
    archives = read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    return backfill(*archives, create_scratch_folder(spark, "backfill")).read()


def enrich_by_home_city(weather_messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each report to the weather readings for its nearest home city within the join band."""
    weather = decode_weather(weather_messages).where(
        F.col("ciudad").isin(*HOME_AIRPORTS)
    )
    return band_join(with_home_city(decode_reports(lines)), weather).select(
        *JOINED_COLUMNS, delta_t()
    )


def flight_weather_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the streaming join's output from the captures in a single stateless batch."""
    return enrich_by_home_city(
        *read_tables(spark, data_dir, "weather_messages", "flight_messages")
    )


def enrich_by_nearest_airport(
    weather_messages: DataFrame, lines: DataFrame, airports: DataFrame
) -> DataFrame:
    """Join each report to the weather readings for its nearest airport's city within the join band."""
    reports = (
        decode_reports(lines)
        .where(has_valid_coordinates(point()) & F.col("aviation_time").isNotNull())
        .select("line_id", "ac_index", "flight", "lat", "lon", "aviation_time")
    )
    with_airport = with_nearest_airport(
        reports, airports, before_rereading=materialize
    ).select(
        "line_id",
        "ac_index",
        "flight",
        "airport.airport_id",
        "airport.ciudad",
        "distance_km",
        "aviation_time",
    )
    weather = decode_weather(weather_messages).select(
        "ciudad", "weather_time", *MEASURES
    )
    return band_join(with_airport, weather).select(
        *with_airport.columns, "weather_time", *MEASURES, delta_t()
    )


def enrich_from_responses(
    responses: DataFrame,
    lines: DataFrame,
    airports: DataFrame,
    topic: str,
    rejects: str,
    target: str,
) -> None:
    """Run the full pipeline: publish the weather, read it back from the topic and write the enriched reports."""
    if sink_folder_exists(responses.sparkSession, target):
        raise FileExistsError(f"{target} already exists; nothing was published")
    publish_weather(responses, topic, rejects)
    write_to_sink(
        enrich_by_nearest_airport(
            WEATHER.read(responses.sparkSession, topic), lines, airports
        ),
        target,
    )


def responses_to_enriched_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the full pipeline on the captures and read back the enriched reports."""
    inputs = read_tables(
        spark, data_dir, "weather_responses", "flight_messages", "airports"
    )
    folder = create_scratch_folder(spark, "enrich")
    enrich_from_responses(
        *inputs, f"{folder}/topic", f"{folder}/rejects", f"{folder}/enriched"
    )
    return spark.read.parquet(f"{folder}/enriched")


def _date_range_filter(
    time_column: str,
    first_day: date | None,
    last_day: date | None,
    before_s: int = 0,
    after_s: int = 0,
) -> Column:
    """Build a date range filter on the raw timestamp column, allowing predicate pushdown to the Parquet scan."""

    def offset_from_midnight(day: date, seconds: int) -> Column:
        return F.timestamp_seconds(
            F.unix_date(F.lit(day)).cast("long") * DAY_S + seconds
        )

    start_filter = (
        F.col(time_column) >= offset_from_midnight(first_day, -before_s)
        if first_day
        else F.lit(True)
    )
    end_filter = (
        F.col(time_column) < offset_from_midnight(last_day, DAY_S + after_s)
        if last_day
        else F.lit(True)
    )
    return start_filter & end_filter
