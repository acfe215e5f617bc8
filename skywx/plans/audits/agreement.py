"""Cross-source consistency checks for city names and weather readings."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import parse_weather_time
from skywx.operators.decoding import decode_weather
from skywx.operators.readings import READING_KEY, filter_valid_keys
from skywx.plans.delivery.publishing import check_responses, weather_fields
from skywx.schemas import MEASURES
from skywx.sources.tables import read_tables


def find_misspelled_cities(
    positions: DataFrame,
    readings: DataFrame,
    airports: DataFrame,
    poll_cities: DataFrame,
) -> DataFrame:
    """Find archived city names that are missing from both reference tables and so silently drop out of joins.

    ``likely_city`` is the reference name that matches after trimming and lowercasing, or null if there is none.
    """
    normalized_city = F.lower(F.trim("ciudad")).alias("folded")
    known_cities = airports.select("ciudad").unionByName(poll_cities.select("ciudad"))
    return (
        positions.select("ciudad", F.lit(True).alias("is_position"))
        .unionByName(readings.select("ciudad", F.lit(False).alias("is_position")))
        .where(F.col("ciudad").isNotNull())
        .groupBy("ciudad")
        .agg(
            F.count_if("is_position").alias("positions"),
            F.count_if(~F.col("is_position")).alias("readings"),
        )
        .join(known_cities, "ciudad", "left_anti")
        .select("*", normalized_city)
        .join(
            known_cities.groupBy(normalized_city).agg(
                F.min("ciudad").alias("likely_city")
            ),
            "folded",
            "left",
        )
        .select("ciudad", "likely_city", "positions", "readings")
    )


def city_spelling_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """List archived city names that fail exact-match joins, with suggested corrections."""
    tables = read_tables(
        spark,
        data_dir,
        "aircraft_positions",
        "weather_readings",
        "airports",
        "poll_cities",
    )
    return find_misspelled_cities(*tables)


def compare_weather_sources(responses: DataFrame, messages: DataFrame) -> DataFrame:
    """Count observation times found in polls, the topic or both, with mean absolute measure differences per city.

    Each source is deduplicated by city and observation time, keeping the latest arrival.
    """

    def build_arrival_struct(time_column: str, id_column: str) -> Column:
        return F.struct(
            F.col(time_column).alias("time"), F.col(id_column).alias("id"), *MEASURES
        )

    polled_df = (
        check_responses(responses)
        .where(F.col("reason").isNull())
        .select("polled_at", "response_id", *weather_fields())
        .withColumn("weather_time", parse_weather_time(F.col("timestamp")))
        .select(
            *READING_KEY,
            build_arrival_struct("polled_at", "response_id").alias("polled")
        )
    )
    topic_df = decode_weather(messages).select(
        *READING_KEY, build_arrival_struct("ingest_time", "message_id").alias("sent")
    )
    temperature_diff, wind_diff = (
        F.abs(F.col("polled")[name] - F.col("sent")[name]) for name in MEASURES
    )
    return (
        filter_valid_keys(polled_df.unionByName(topic_df, allowMissingColumns=True))
        .groupBy(*READING_KEY)
        .agg(F.max("polled").alias("polled"), F.max("sent").alias("sent"))
        .groupBy("ciudad")
        .agg(
            F.count_if(F.col("polled").isNotNull() & F.col("sent").isNotNull()).alias(
                "in_both"
            ),
            F.count_if(F.col("sent").isNull()).alias("only_polled"),
            F.count_if(F.col("polled").isNull()).alias("only_on_topic"),
            F.avg(temperature_diff).alias("mean_temperature_gap"),
            F.avg(wind_diff).alias("mean_wind_gap"),
        )
    )


def weather_source_agreement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the captured weather topic against responses captured by an independent poller."""
    return compare_weather_sources(
        *read_tables(spark, data_dir, "weather_responses", "weather_messages")
    )
