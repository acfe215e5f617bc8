"""Deduplicate the weather stream, since both the poller and the topic can produce duplicate readings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.operators.readings import READING_KEY, filter_valid_keys
from skywx.schemas import MEASURES
from skywx.sources.feeds import WEATHER
from skywx.sources.sinks import update_writer
from skywx.streaming.jobs import StreamJob
from skywx.streaming.lateness import timely_weather
from skywx.streaming.replay import replay_in_order


def first_messages(messages: DataFrame) -> DataFrame:
    """Emit the first on-time message per city and event time, in the micro-batch in which it arrives.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. An update-mode aggregation
    keeps the first, but re-emits the key for every later duplicate. To prevent that, it also tracks the
    timestamp of the micro-batch that first saw the key and emits the row only in that batch.
    """
    return (
        filter_valid_keys(timely_weather(messages))
        .withColumn("batch", F.current_timestamp())
        .groupBy(*READING_KEY)
        .agg(
            F.min(F.struct("ingest_time", "message_id", *MEASURES)).alias("first"),
            F.min("batch").alias("first_batch"),
        )
        .where(F.col("first_batch") == F.current_timestamp())
        .select(*READING_KEY, "first.*")
    )


WEATHER_DEDUP = StreamJob(
    "weather-dedup", (WEATHER,), first_messages, ordered=True, sink=update_writer
)


def weather_dedup_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured weather topic, dropping duplicate and late messages."""
    return replay_in_order(spark, data_dir, WEATHER_DEDUP).select(
        *READING_KEY, "message_id", "ingest_time", *MEASURES
    )
