"""Streaming event-time window aggregations. Each window is emitted once, when no on-time record can change it."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import HOUR_S, period_number
from skywx.functions.values import call_sign
from skywx.operators.airports import with_home_city
from skywx.operators.tracks import filter_identified_reports
from skywx.rules import HOME_AIRPORTS, JOIN_BAND, LOW_ALTITUDE_FT
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.streaming.jobs import StreamJob
from skywx.streaming.lateness import timely_reports, timely_weather
from skywx.streaming.replay import replay_in_order

LOAD_WINDOW = "15 minutes"
LOAD_REFRESH = "5 minutes"
CONTACT_GAP_S = 300
AIRBORNE_FROM_FT = 3000

# Partial sums and counts per second of weather, used later to compute means over report-weather pairs.
_WEATHER_AGGREGATE_COLUMNS = (
    "readings",
    "temperature_sum",
    "temperatures",
    "wind_sum",
    "winds",
)


def hourly_city_figures(messages: DataFrame, lines: DataFrame) -> DataFrame:
    """Count on-time report-weather pairs and average their weather and ``deltaT``, per home city and report hour.

    The join is never materialized. Both feeds are pre-aggregated by city and second, with weather replicated to
    each hour whose reports it can match, and the partial aggregates are multiplied when the window closes. State
    is therefore a few thousand rows per city and open window, regardless of traffic volume.
    """
    reports = with_home_city(timely_reports(lines)).select(
        "ciudad",
        F.col("aviation_time").alias("hour_mark"),
        F.unix_seconds("aviation_time").alias("second"),
        F.lit(1).alias("reports"),
    )
    # A reading also matches earlier reports within the join band, so delay the watermark to keep their window open.
    weather = timely_weather(messages, hold_s=-JOIN_BAND.least_s)
    hours = F.sequence(
        *[period_number("weather_time", HOUR_S, shift_s) for shift_s in JOIN_BAND]
    )
    last_second = F.timestamp_seconds(F.col("hour") * HOUR_S + (HOUR_S - 1))
    readings = weather.withColumn("hour", F.explode(hours)).select(
        "ciudad",
        last_second.alias("hour_mark"),
        F.unix_seconds("weather_time").alias("second"),
        F.lit(1).alias("readings"),
        F.col("temperatura").alias("temperature_sum"),
        F.col("temperatura").isNotNull().cast("int").alias("temperatures"),
        F.col("velocidad_viento").alias("wind_sum"),
        F.col("velocidad_viento").isNotNull().cast("int").alias("winds"),
    )
    per_second = (
        reports.unionByName(readings, allowMissingColumns=True)
        .where(F.col("ciudad").isin(*HOME_AIRPORTS))
        .groupBy("ciudad", F.window("hour_mark", "1 hour"), "second")
        .agg(
            *[
                F.coalesce(F.sum(name), F.lit(0)).alias(name)
                for name in ("reports", *_WEATHER_AGGREGATE_COLUMNS)
            ]
        )
    )
    per_hour = per_second.groupBy("ciudad", "window").agg(
        F.collect_list(
            F.when(F.col("reports") > 0, F.struct("second", "reports"))
        ).alias("traffic"),
        F.collect_list(
            F.when(
                F.col("readings") > 0, F.struct("second", *_WEATHER_AGGREGATE_COLUMNS)
            )
        ).alias("weather"),
    )

    def sum_over_pairs(field: str, weight: str = "reports") -> Column:
        zero = F.lit(0).cast("double" if field.endswith("_sum") else "long")
        return F.aggregate(
            "weather",
            zero,
            lambda acc, weather_agg: acc + weather_agg[field] * weather_agg.met[weight],
        )

    return (
        per_hour.withColumn(
            "weather",
            F.transform(
                "weather", lambda x: x.withField("met", _aggregate_traffic_in_band(x))
            ),
        )
        .select(
            "ciudad",
            F.col("window.start").alias("window_start"),
            sum_over_pairs("readings").alias("pairs"),
            F.try_divide(
                sum_over_pairs("temperature_sum"), sum_over_pairs("temperatures")
            ).alias("mean_temperature"),
            F.try_divide(sum_over_pairs("wind_sum"), sum_over_pairs("winds")).alias(
                "mean_wind"
            ),
            F.try_divide(
                sum_over_pairs("readings", "delta_t_sum"), sum_over_pairs("readings")
            ).alias("mean_delta_t"),
        )
        .where(F.col("pairs") > 0)
    )


def feed_load(lines: DataFrame) -> DataFrame:
    """Count on-time reports, exact distinct flights and low-altitude reports per feed and sliding window."""
    per_flight = (
        timely_reports(lines)
        .groupBy(
            "feed_id", F.window("aviation_time", LOAD_WINDOW, LOAD_REFRESH), call_sign()
        )
        .agg(
            F.count("*").alias("reports"),
            F.count_if(F.col("alt_baro") < LOW_ALTITUDE_FT).alias("low_reports"),
        )
    )
    return (
        per_flight.groupBy("feed_id", "window")
        .agg(
            F.sum("reports").alias("reports"),
            F.count("call_sign").alias("flights"),
            F.sum("low_reports").alias("low_reports"),
        )
        .select(
            "feed_id",
            F.col("window.start").alias("window_start"),
            "reports",
            "flights",
            "low_reports",
        )
    )


def contact_sessions(lines: DataFrame) -> DataFrame:
    """Sessionize each flight's reports at gaps of over five minutes, and flag sessions that end while airborne."""
    # Timestamps are whole seconds, so an extra half second keeps a gap of exactly the limit in the same session.
    session = F.session_window("aviation_time", f"{CONTACT_GAP_S}.5 seconds")
    return (
        filter_identified_reports(timely_reports(lines))
        .groupBy("call_sign", session)
        .agg(
            F.min("aviation_time").alias("first_seen"),
            F.max("aviation_time").alias("last_seen"),
            F.count("*").alias("reports"),
            F.max(F.struct("aviation_time", "alt_baro")).alt_baro.alias("last_alt"),
        )
        .withColumn(
            "lost_airborne",
            F.coalesce(F.col("last_alt") >= AIRBORNE_FROM_FT, F.lit(False)),
        )
        .drop("session_window")
    )


CITY_HOURS = StreamJob(
    "city-hours",
    (WEATHER, FLIGHTS),
    hourly_city_figures,
    ordered=True,
    waits_for_watermark=True,
)
FEED_LOAD = StreamJob(
    "feed-load", (FLIGHTS,), feed_load, ordered=True, waits_for_watermark=True
)
CONTACT_SESSIONS = StreamJob(
    "contact-sessions",
    (FLIGHTS,),
    contact_sessions,
    ordered=True,
    waits_for_watermark=True,
)


def city_window_stats_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the weather and flight captures and return hourly statistics per home city."""
    return replay_in_order(spark, data_dir, CITY_HOURS)


def sliding_traffic_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured feeds and return each one's load over 15-minute windows sliding every five minutes."""
    return replay_in_order(spark, data_dir, FEED_LOAD)


def contact_sessions_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured feeds and return the contact sessions of each aircraft."""
    return replay_in_order(spark, data_dir, CONTACT_SESSIONS)


def _aggregate_traffic_in_band(weather_agg: Column) -> Column:
    """Count the hour's ``reports`` within the join band of a per-second weather aggregate, and sum their ``deltaT``."""

    def make_accumulator(reports: Column, delta_t_sum: Column) -> Column:
        return F.struct(reports.alias("reports"), delta_t_sum.alias("delta_t_sum"))

    def merge(acc: Column, traffic: Column) -> Column:
        delta_t = traffic.second - weather_agg.second
        return make_accumulator(
            acc.reports + traffic.reports, acc.delta_t_sum + traffic.reports * delta_t
        )

    in_band = F.filter(
        "traffic",
        lambda traffic: (traffic.second - weather_agg.second).between(*JOIN_BAND),
    )
    zero = F.lit(0).cast("long")
    return F.aggregate(in_band, make_accumulator(zero, zero), merge)
