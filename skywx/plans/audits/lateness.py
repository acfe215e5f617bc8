"""Metrics on late and out-of-order records, used to tune the delay limits."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.functions.times import (
    HOUR_S,
    period_number,
    period_start,
    seconds_between,
    utc_date,
)
from skywx.operators.decoding import decode_headers, decode_weather
from skywx.rules import FLIGHT_DELAY_LIMIT_S, WEATHER_DELAY_LIMIT_S
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize

WATERMARK_DELAYS_S = (0, 10, 60, 300, 1800, 7200)
DELAY_PERCENTILES = (50, 95, 99)
_ARRIVAL_BLOCK_S = 60


def count_delays(weather_messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Count messages with no event time, over the delay limit, on time or early, per feed and ingest hour."""
    delay = F.col("delay_s")
    limit = F.when(F.col("feed") == WEATHER.name, WEATHER_DELAY_LIMIT_S).otherwise(
        FLIGHT_DELAY_LIMIT_S
    )
    return (
        _union_arrivals(decode_headers(lines), decode_weather(weather_messages))
        .groupBy("feed", period_start("ingest_time", HOUR_S).alias("hour_start"))
        .agg(
            F.count("*").alias("messages"),
            F.count_if(delay.isNull()).alias("untimed"),
            F.count_if(delay > limit).alias("delayed"),
            F.count_if(delay <= limit).alias("timely"),
            F.count_if(delay < 0).alias("early"),
            F.max(delay).alias("max_delay_s"),
        )
    )


def delayed_message_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many messages in each capture are dropped by the delay limits."""
    return count_delays(
        *read_tables(spark, data_dir, "weather_messages", "flight_messages")
    )


def delay_percentiles(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Compute the maximum delay and approximate percentiles (rank error at most 0.05%) per feed and event date."""
    percentiles = F.percentile_approx(
        "delay_s", [percent / 100 for percent in DELAY_PERCENTILES], 2000
    )
    return (
        _union_arrivals(positions, readings)
        .where(F.col("event_time").isNotNull())
        .groupBy("feed", utc_date("event_time").alias("event_date"))
        .agg(
            F.count("*").alias("records"),
            F.max("delay_s").alias("max_delay_s"),
            percentiles.alias("percentiles"),
        )
        .withColumns(
            {
                f"p{percent}_s": F.get("percentiles", i)
                for i, percent in enumerate(DELAY_PERCENTILES)
            }
        )
        .drop("percentiles")
    )


def ingest_delay_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate typical and worst-case ingest delays in the archives."""
    return delay_percentiles(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def count_out_of_order(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Count the rows that an event-time watermark would drop, per feed and watermark delay.

    A row is dropped if its event time lags the maximum event time of earlier arrivals by more than the delay.
    """
    events = _union_arrivals(positions, readings).where(F.col("event_time").isNotNull())
    arrivals = materialize(events.groupBy("feed", "ingest_time", "event_time").count())
    lag_s = seconds_between("event_time", "newest_before")

    def count_late(delay_s: int) -> Column:
        return F.sum(F.when(lag_s > delay_s, F.col("count")).otherwise(0)).alias(
            "behind"
        )

    late_counts = [
        F.struct(F.lit(delay_s).alias("allowance_s"), count_late(delay_s))
        for delay_s in WATERMARK_DELAYS_S
    ]
    return (
        arrivals.join(_compute_prior_max_event_time(arrivals), ["feed", "ingest_time"])
        .groupBy("feed")
        .agg(F.sum("count").alias("records"), F.array(*late_counts).alias("losses"))
        .select("feed", "records", F.inline("losses"))
        .select(
            "feed",
            "allowance_s",
            "records",
            "behind",
            (F.col("behind") / F.col("records")).alias("behind_share"),
        )
    )


def out_of_order_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how far out of order the archived records arrived."""
    return count_out_of_order(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def _compute_prior_max_event_time(arrivals: DataFrame) -> DataFrame:
    """Compute ``newest_before``, the maximum event time of all earlier arrivals, per feed and ingest time.

    The running maximum is computed in two levels: within each minute and across minutes. Even if most of a table
    arrives in one burst, a window partition is bounded by the number of distinct timestamps in a minute.
    """

    def running_max(order_column: str, *extra_keys: str) -> Column:
        window = (
            Window.partitionBy("feed", *extra_keys)
            .orderBy(order_column)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        return F.max("newest").over(window)

    max_time = F.max("event_time").alias("newest")
    bucket = period_number("ingest_time", _ARRIVAL_BLOCK_S).alias("block")
    per_timestamp = arrivals.groupBy("feed", bucket, "ingest_time").agg(max_time)
    per_bucket = (
        arrivals.groupBy("feed", bucket)
        .agg(max_time)
        .select("feed", "block", running_max("block").alias("before_block"))
    )
    return (
        per_timestamp.withColumn("in_block", running_max("ingest_time", "block"))
        .join(per_bucket, ["feed", "block"])
        .select(
            "feed",
            "ingest_time",
            F.greatest("before_block", "in_block").alias("newest_before"),
        )
    )


def _union_arrivals(flights: DataFrame, weather: DataFrame) -> DataFrame:
    def select_delays(df: DataFrame, feed: str, time_column: str) -> DataFrame:
        delay = seconds_between(time_column, "ingest_time").alias("delay_s")
        return df.select(
            F.lit(feed).alias("feed"),
            F.col(time_column).alias("event_time"),
            "ingest_time",
            delay,
        )

    return select_delays(flights, FLIGHTS.name, "aviation_time").unionByName(
        select_delays(weather, WEATHER.name, "weather_time")
    )
