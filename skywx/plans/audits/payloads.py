"""Profile the raw message payloads."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType, VariantType

from skywx.functions.times import (
    parse_date_space_seconds,
    parse_epoch_millis,
    parse_iso_minutes,
)
from skywx.functions.values import parse_decimal
from skywx.operators.decoding import decode_headers, with_payload
from skywx.schemas import MEASURES, WEATHER_MESSAGE
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.sources.tables import read_table, read_tables

_TIME_FORMAT_PARSERS = {
    "date_space_seconds": parse_date_space_seconds,
    "iso_minutes": parse_iso_minutes,
    "epoch_millis": parse_epoch_millis,
}


def check_headers(lines: DataFrame) -> DataFrame:
    """Return each line's envelope fields and whether its declared ``total`` equals the length of its aircraft list."""
    count_matches = (F.col("total") == F.col("aircraft")).alias("count_matches")
    return decode_headers(lines).select(
        "line_id",
        "feed_id",
        "readable",
        "ctime",
        "msg",
        "now",
        "ptime",
        "total",
        "aircraft",
        count_matches,
    )


def flight_envelope_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check the envelope of every captured feed line."""
    return check_headers(read_table(spark, data_dir, "flight_messages"))


def find_quoted_measures(messages: DataFrame) -> DataFrame:
    """Return one row per measure encoded as a JSON string, which schema-based decoding drops.

    ``lenient_value`` is the value parsed by the lenient decoder, or null if that also fails.
    """
    schema = StructType(
        [
            WEATHER_MESSAGE["ciudad"],
            *[StructField(name, VariantType()) for name in MEASURES],
        ]
    )
    text = F.col("measure").cast("string")
    return (
        with_payload(messages, schema)
        .select("message_id", "payload.*")
        .unpivot(["message_id", "ciudad"], list(MEASURES), "field", "measure")
        .where(F.schema_of_variant("measure") == "STRING")
        .select(
            "message_id",
            "field",
            "ciudad",
            text.alias("raw_text"),
            parse_decimal(text).alias("lenient_value"),
        )
    )


def weather_decoder_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find captured string-encoded measures that one or both weather decoders fail to parse."""
    return find_quoted_measures(read_table(spark, data_dir, "weather_messages"))


def count_time_formats(weather_messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Count each feed's parseable messages by timestamp format. Check this first when a join returns no rows."""

    def extract_raw_timestamps(messages: DataFrame, feed: str, field: str) -> DataFrame:
        parsed = with_payload(messages, StructType().add(field, StringType())).where(
            F.col("payload").isNotNull()
        )
        return parsed.select(
            F.lit(feed).alias("feed"), F.col("payload")[field].alias("text")
        )

    time_format = F.when(F.col("text").isNull(), "missing")
    for name in _TIME_FORMAT_PARSERS:
        time_format = time_format.when(F.col(name).isNotNull(), name)
    timestamp = F.coalesce(*_TIME_FORMAT_PARSERS)
    share = F.col("messages") / F.sum("messages").over(Window.partitionBy("feed"))
    return (
        extract_raw_timestamps(weather_messages, WEATHER.name, "timestamp")
        .unionByName(extract_raw_timestamps(lines, FLIGHTS.name, "now"))
        .withColumns(
            {name: parse(F.col("text")) for name, parse in _TIME_FORMAT_PARSERS.items()}
        )
        .groupBy("feed", time_format.otherwise("other").alias("time_form"))
        .agg(
            F.count("*").alias("messages"),
            F.min(timestamp).alias("first_time"),
            F.max(timestamp).alias("last_time"),
        )
        .select(
            "feed",
            "time_form",
            "messages",
            share.alias("share"),
            "first_time",
            "last_time",
        )
    )


def event_time_format_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the timestamp formats found in the weather and flight captures."""
    return count_time_formats(
        *read_tables(spark, data_dir, "weather_messages", "flight_messages")
    )
