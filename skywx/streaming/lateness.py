"""Drop late records and set each feed's watermark.

A single future-dated record would advance an event-time watermark too far, and Spark would then drop
on-time records. Instead, the watermark tracks the ingest time of all messages, valid or not, minus the
delay limit. No on-time record can have an earlier event time, so none is ever dropped and results do
not depend on micro-batch boundaries.
"""

from pyspark.sql import DataFrame, SparkSession

from skywx.functions.times import seconds_between
from skywx.operators.decoding import decode_envelopes, decode_reports, decode_weather
from skywx.rules import FLIGHT_DELAY_LIMIT_S, WEATHER_DELAY_LIMIT_S

# Out-of-order tolerance: how far a message may lag the latest ingest time across all feeds of a job.
ARRIVAL_DISORDER_SETTING = "spark.skywx.arrivalDisorderSeconds"
DEFAULT_ARRIVAL_DISORDER_S = 120


def arrival_disorder_s(spark: SparkSession) -> int:
    """Return the session's out-of-order tolerance (``ARRIVAL_DISORDER_SETTING``) in seconds."""
    return int(
        spark.conf.get(ARRIVAL_DISORDER_SETTING, str(DEFAULT_ARRIVAL_DISORDER_S))
    )


def with_ingest_watermark(messages: DataFrame, delay_s: int = 0) -> DataFrame:
    """Set a watermark on ``ingest_time``, delayed by ``delay_s`` seconds plus the out-of-order tolerance."""
    # Add one second because delays are measured in whole seconds and Spark also drops rows exactly at the watermark.
    return messages.withWatermark(
        "ingest_time",
        f"{delay_s + arrival_disorder_s(messages.sparkSession) + 1} seconds",
    )


def timely_weather(
    messages: DataFrame, max_delay_s: int = WEATHER_DELAY_LIMIT_S, hold_s: int = 0
) -> DataFrame:
    """Return the weather rows that arrived at most ``max_delay_s`` seconds after their ``weather_time``.

    ``hold_s`` adds to the watermark delay, for jobs in which a reading affects earlier event times.
    """
    return _drop_late_rows(
        decode_weather(with_ingest_watermark(messages, max_delay_s + hold_s)),
        "weather_time",
        max_delay_s,
    )


def timely_reports(
    lines: DataFrame, max_delay_s: int = FLIGHT_DELAY_LIMIT_S
) -> DataFrame:
    """Return the reports that arrived at most ``max_delay_s`` seconds after their ``aviation_time``."""
    return _drop_late_rows(
        decode_reports(with_ingest_watermark(lines, max_delay_s)),
        "aviation_time",
        max_delay_s,
    )


def timely_envelopes(
    lines: DataFrame, max_delay_s: int = FLIGHT_DELAY_LIMIT_S
) -> DataFrame:
    """Like :func:`timely_reports`, but without exploding each line's reports into separate rows."""
    return _drop_late_rows(
        decode_envelopes(with_ingest_watermark(lines, max_delay_s)),
        "aviation_time",
        max_delay_s,
    )


def _drop_late_rows(
    df: DataFrame, event_time_column: str, max_delay_s: int
) -> DataFrame:
    # Stateful operators find the watermark column by its metadata, so move that metadata to the event-time column.
    watermark_metadata = df.schema["ingest_time"].metadata
    return (
        df.where(seconds_between(event_time_column, "ingest_time") <= max_delay_s)
        .withMetadata(event_time_column, watermark_metadata)
        .withMetadata("ingest_time", {})
    )
