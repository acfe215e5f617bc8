"""Event-time parsing and arithmetic. All functions use UTC, regardless of the session time zone."""

from pyspark.sql import Column
from pyspark.sql import functions as F

QUARTER_HOUR_S = 900
HOUR_S = 3600
DAY_S = 86_400

# Timestamp formats used by the feeds: yyyy-MM-dd HH:mm:ss, yyyy-MM-ddTHH:mm and epoch milliseconds.
_DATETIME_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d\z"
_ISO_MINUTES_PATTERN = r"\A(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d\z"
_EPOCH_MILLIS_PATTERN = r"\A\d{13}\z"


def parse_date_space_seconds(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-dd HH:mm:ss``, returning null for other formats and invalid timestamps."""
    return F.when(
        text.rlike(_DATETIME_PATTERN),
        F.concat(text, F.lit("Z")).try_cast("timestamp_ltz"),
    )


def parse_iso_minutes(text: Column) -> Column:
    """Strictly parse ``yyyy-MM-ddTHH:mm``, returning null for other formats and invalid timestamps."""
    return F.when(
        text.rlike(_ISO_MINUTES_PATTERN),
        F.concat(text, F.lit(":00Z")).try_cast("timestamp_ltz"),
    )


def parse_epoch_millis(text: Column) -> Column:
    """Parse exactly 13 digits as epoch milliseconds, floored to the second."""
    return F.when(
        text.rlike(_EPOCH_MILLIS_PATTERN),
        F.timestamp_seconds(F.floor(text.try_cast("long") / 1000)),
    )


def parse_weather_time(text: Column) -> Column:
    """Parse a weather message's event time in either format used by the weather feed."""
    return F.coalesce(parse_iso_minutes(text), parse_date_space_seconds(text))


def parse_aviation_time(text: Column) -> Column:
    """Parse a flight envelope's event time in either format used by the aircraft feeds."""
    return F.coalesce(parse_epoch_millis(text), parse_date_space_seconds(text))


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return ``end`` minus ``start`` in seconds, after flooring each to the second."""
    return F.unix_seconds(end) - F.unix_seconds(start)


def add_seconds(timestamp: Column, seconds: int) -> Column:
    """Add seconds to a timestamp as an interval literal, which lets Spark bound the state of a stream-stream join."""
    return timestamp + F.expr(f"INTERVAL {seconds} SECONDS")


def delta_t() -> Column:
    """Return the ``deltaT`` column for joined rows: ``aviation_time`` minus ``weather_time`` in seconds."""
    return (
        seconds_between("weather_time", "aviation_time").cast("double").alias("deltaT")
    )


def period_number(timestamp: Column | str, period_s: int, offset_s: int = 0) -> Column:
    """Return the index, counted from the epoch, of the ``period_s``-second bucket for ``timestamp + offset_s``."""
    epoch_seconds = F.unix_seconds(timestamp)
    return F.floor((epoch_seconds + offset_s if offset_s else epoch_seconds) / period_s)


def period_start(timestamp: Column | str, period_s: int) -> Column:
    """Floor a timestamp to a multiple of ``period_s`` seconds."""
    return F.timestamp_seconds(period_number(timestamp, period_s) * period_s)


def utc_date(timestamp: Column | str) -> Column:
    """Return the UTC date of a timestamp."""
    return F.date_from_unix_date(period_number(timestamp, DAY_S).cast("int"))


def format_utc_timestamp(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM-dd HH:mm:ss`` in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(timestamp), epoch).cast("string")
