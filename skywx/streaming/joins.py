"""Stream-stream joins between aircraft reports and weather readings."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import delta_t
from skywx.operators.airports import (
    JOINED_COLUMNS,
    airport_sites,
    home_distance_columns,
    split_by_home_city,
)
from skywx.operators.decoding import decode_envelopes, decode_weather
from skywx.operators.proximity import within_km
from skywx.operators.time_joins import band_join
from skywx.rules import (
    HIGH_WIND_KMH,
    HOME_AIRPORTS,
    JOIN_BAND,
    RECENT_WEATHER_BAND,
    Band,
)
from skywx.schemas import AIRCRAFT, MEASURES
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.sources.tables import read_table
from skywx.streaming.jobs import StreamJob
from skywx.streaming.lanes import replicate_across_salt_buckets, assign_salt_bucket
from skywx.streaming.lateness import timely_envelopes, timely_reports, timely_weather
from skywx.streaming.replay import replay, replay_in_order

ALERT_BELOW_FT = 5000
ALERT_WITHIN_KM = 20
# Alerts have a join key for every city, so a few salt buckets split the hot keys without over-replicating weather.
_MAX_ALERT_SALT_BUCKETS = 64

_PAIR_IDS = ("line_id", "ac_index", "message_id")


def join_all(messages: DataFrame, lines: DataFrame, lanes: int = 1) -> DataFrame:
    """Join each report to the weather of its nearest home city within the join band, including late records.

    State is unbounded, because every row is kept so that no match is lost. Use :func:`join_timely` for long-running jobs.
    """
    joined = _join_by_home_city(
        decode_weather(messages), decode_envelopes(lines), AIRCRAFT.names, lanes
    )
    return joined.withColumns(home_distance_columns()).select(
        *JOINED_COLUMNS, delta_t()
    )


def join_timely(messages: DataFrame, lines: DataFrame, lanes: int = 1) -> DataFrame:
    """Join on-time records only. Rows are evicted from state once no on-time match can arrive."""
    return _join_by_home_city(
        timely_weather(messages), timely_envelopes(lines), ["flight", "alt_baro"], lanes
    ).select(
        *_PAIR_IDS,
        "ciudad",
        "flight",
        "alt_baro",
        "aviation_time",
        "weather_time",
        *MEASURES,
        delta_t()
    )


def join_keeping_reports(
    messages: DataFrame, lines: DataFrame, lanes: int = 1
) -> DataFrame:
    """Left outer variant of :func:`join_timely`: an unmatched report is emitted once on eviction, with null weather."""
    return _join_by_home_city(
        timely_weather(messages), timely_envelopes(lines), ["flight"], lanes, "left"
    ).select(*_PAIR_IDS, "ciudad", "flight", "aviation_time", *MEASURES, delta_t())


def alert_low_flights(
    messages: DataFrame, lines: DataFrame, airports: DataFrame, lanes: int = 1
) -> DataFrame:
    """Join on-time, low-altitude reports near any airport to its city's high-wind readings of the prior 30 minutes."""
    low_flights = timely_reports(lines).where(F.col("alt_baro") < ALERT_BELOW_FT)
    near_airport = within_km(
        low_flights, airport_sites(airports), ALERT_WITHIN_KM
    ).select("*", "site.airport_id", "site.ciudad")
    high_wind = timely_weather(messages).where(
        F.col("velocidad_viento") >= HIGH_WIND_KMH
    )
    return _salted_band_join(
        high_wind,
        near_airport,
        RECENT_WEATHER_BAND,
        min(lanes, _MAX_ALERT_SALT_BUCKETS),
    ).select(
        "line_id",
        "ac_index",
        "airport_id",
        "message_id",
        "ciudad",
        "flight",
        "aviation_time",
        "alt_baro",
        "distance_km",
        "velocidad_viento",
    )


_BOTH_FEEDS = (WEATHER, FLIGHTS)
FLIGHT_WEATHER = StreamJob("flight-weather", _BOTH_FEEDS, join_all, has_lanes=True)
FLIGHT_WEATHER_TIMELY = StreamJob(
    "flight-weather-timely", _BOTH_FEEDS, join_timely, has_lanes=True, ordered=True
)
FLIGHT_WEATHER_OUTER = StreamJob(
    "flight-weather-outer",
    _BOTH_FEEDS,
    join_keeping_reports,
    has_lanes=True,
    ordered=True,
    waits_for_watermark=True,
)
LOW_FLIGHT_ALERTS = StreamJob(
    "low-flight-alerts",
    _BOTH_FEEDS,
    alert_low_flights,
    ("airports",),
    interval=None,
    has_lanes=True,
    ordered=True,
)


def flight_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and join the captured flight and weather feeds, including late records."""
    return replay(spark, data_dir, FLIGHT_WEATHER)[0]


def flight_weather_timely_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and join the captured flight and weather feeds, dropping late records."""
    return replay_in_order(spark, data_dir, FLIGHT_WEATHER_TIMELY)


def flight_weather_outer_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay and left join the captured flight and weather feeds, keeping unmatched on-time reports."""
    return replay_in_order(spark, data_dir, FLIGHT_WEATHER_OUTER)


def low_flight_wind_alert_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured flight and weather feeds and return the high-wind alerts for low flights."""
    return replay_in_order(
        spark,
        data_dir,
        LOW_FLIGHT_ALERTS.with_tables(read_table(spark, data_dir, "airports")),
    )


def _join_by_home_city(
    weather: DataFrame,
    envelopes: DataFrame,
    fields: Sequence[str],
    lanes: int,
    how: str = "inner",
) -> DataFrame:
    """Join a line's reports for each home city as one array and explode it afterwards, since state cost is per row."""
    home_city_weather = weather.where(F.col("ciudad").isin(*HOME_AIRPORTS))
    joined = _salted_band_join(
        home_city_weather, split_by_home_city(envelopes, *fields), JOIN_BAND, lanes, how
    )
    return joined.select("*", F.inline_outer("reports"))


def _salted_band_join(
    weather: DataFrame, reports: DataFrame, band: Band, lanes: int, how: str = "inner"
) -> DataFrame:
    return band_join(
        assign_salt_bucket(reports, lanes),
        replicate_across_salt_buckets(weather, lanes),
        band,
        keys=("ciudad", "lane"),
        how=how,
    )
