"""Weather table: one row per city and time, holding the most recently ingested values."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import utc_date
from skywx.operators.decoding import decode_weather
from skywx.operators.readings import READING_KEY, filter_valid_keys
from skywx.schemas import MEASURES
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_tables
from skywx.sources.workspace import create_scratch_folder


def merge_weather(readings: DataFrame, messages: DataFrame, target: str) -> StoredTable:
    """Upsert topic messages into the weather table, initializing it from the archive on the first run.

    The latest ingest time wins; ties prefer messages over archived readings, then the highest id. These ordering
    columns are stored with each row, so the upsert is idempotent and independent of message order and batching.
    """
    table = StoredTable(readings.sparkSession, target, "weather_date")
    if not table.version:
        table.merge(
            _candidates(readings, "reading_id", from_topic=False), _get_latest_readings
        )
    table.merge(
        _candidates(decode_weather(messages), "message_id", from_topic=True),
        _get_latest_readings,
    )
    return table


def with_upsert_outcome(stored: DataFrame) -> DataFrame:
    """Label the stored values as ``inserted`` or ``updated`` from the topic, or ``kept`` from the archive."""
    outcome = (
        F.when(~F.col("in_archive"), "inserted")
        .when(F.col("from_topic"), "updated")
        .otherwise("kept")
    )
    return stored.select(
        *READING_KEY, *MEASURES, "ingest_time", outcome.alias("outcome")
    )


def weather_archive_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the captured topic into the archive and return the stored table."""
    inputs = read_tables(spark, data_dir, "weather_readings", "weather_messages")
    return with_upsert_outcome(
        merge_weather(*inputs, create_scratch_folder(spark, "weather")).read()
    )


def _candidates(df: DataFrame, id_column: str, from_topic: bool) -> DataFrame:
    return filter_valid_keys(df).select(
        *READING_KEY,
        utc_date("weather_time").alias("weather_date"),
        *MEASURES,
        "ingest_time",
        F.lit(from_topic).alias("from_topic"),
        F.col(id_column).alias("source_id"),
        F.lit(not from_topic).alias("in_archive"),
    )


def _get_latest_readings(candidates: DataFrame) -> DataFrame:
    latest = F.max(F.struct("ingest_time", "from_topic", "source_id", *MEASURES))
    return (
        candidates.groupBy(*READING_KEY, "weather_date")
        .agg(latest.alias("winner"), F.bool_or("in_archive").alias("in_archive"))
        .select(*READING_KEY, "weather_date", "winner.*", "in_archive")
    )
