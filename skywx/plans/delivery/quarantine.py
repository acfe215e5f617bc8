"""Forward valid messages and quarantine invalid ones with their original payload and a rejection reason."""

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import parse_weather_time
from skywx.operators.decoding import decode_headers, with_payload
from skywx.schemas import WEATHER_MESSAGE
from skywx.sources.feeds import FLIGHTS, WEATHER, Feed
from skywx.sources.sinks import write_to_sink
from skywx.sources.tables import read_tables
from skywx.sources.workspace import create_scratch_folder


def validate_weather(messages: DataFrame) -> DataFrame:
    """Add each weather message's first rejection ``reason``, or null if valid. Bad measures do not cause rejection."""
    reason = _first_rejection_reason(
        unreadable=F.col("payload").isNull(),
        no_city=F.coalesce(F.trim("payload.ciudad"), F.lit("")) == "",
        no_time=F.col("payload.timestamp").isNull(),
        bad_time=parse_weather_time(F.col("payload.timestamp")).isNull(),
    )
    return with_payload(messages, WEATHER_MESSAGE).select(*messages.columns, reason)


def validate_flights(lines: DataFrame) -> DataFrame:
    """Add each feed line's first rejection ``reason``, or null if valid. An empty aircraft list is valid."""
    reason = _first_rejection_reason(
        unreadable=~F.col("readable"),
        no_aircraft_list=F.col("aircraft").isNull(),
        no_time=F.col("now").isNull(),
        bad_time=F.col("aviation_time").isNull(),
    )
    return decode_headers(lines).select(*lines.columns, reason)


def quarantine_messages(
    weather_messages: DataFrame, lines: DataFrame, target: str
) -> None:
    """Sort each feed into ``<feed>/verdict=accepted`` and ``<feed>/verdict=rejected`` below ``target``, in one pass.

    The accepted folders keep their feed's columns, so the stream jobs can read them. The rejects
    of both feeds are then gathered in one table, ``quarantine``.
    """
    validated = {
        WEATHER: validate_weather(weather_messages),
        FLIGHTS: validate_flights(lines),
    }
    status = F.when(F.col("reason").isNull(), "accepted").otherwise("rejected")
    rejects = []
    for feed, messages in validated.items():
        labeled = messages.withColumn("verdict", status)
        folder = f"{target}/{feed.name}"
        labeled.write.partitionBy("verdict").parquet(folder)
        rejects.append(
            _get_rejected_messages(
                feed, labeled.sparkSession.read.schema(labeled.schema).parquet(folder)
            )
        )
    write_to_sink(reduce(DataFrame.unionByName, rejects), f"{target}/quarantine")


def message_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate both captures and list the quarantined messages."""
    folder = create_scratch_folder(spark, "quarantine")
    quarantine_messages(
        *read_tables(spark, data_dir, "weather_messages", "flight_messages"), folder
    )
    size = (
        F.coalesce(F.octet_length("payload"), F.lit(0))
        .cast("long")
        .alias("payload_bytes")
    )
    return spark.read.parquet(f"{folder}/quarantine").select(
        "feed", "source_id", "ingest_time", "reason", size
    )


def _first_rejection_reason(**checks: Column) -> Column:
    reason = F.when(F.col("value").isNull() | (F.octet_length("value") == 0), "empty")
    for name, condition in checks.items():
        reason = reason.when(condition, name)
    return reason.alias("reason")


def _get_rejected_messages(feed: Feed, messages: DataFrame) -> DataFrame:
    return messages.where(F.col("verdict") == "rejected").select(
        F.lit(feed.name).alias("feed"),
        F.col(feed.id_column).alias("source_id"),
        "ingest_time",
        "reason",
        F.col("value").cast("binary").alias("payload"),
    )
