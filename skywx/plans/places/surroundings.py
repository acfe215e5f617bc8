"""Weather at sites near an aircraft, including those outside its assigned city."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import has_valid_coordinates, point
from skywx.functions.times import QUARTER_HOUR_S, period_start
from skywx.operators.airports import airport_sites, polling_sites
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.operators.proximity import nearest_within, within_km
from skywx.operators.readings import READING_KEY, get_quarter_hour_readings
from skywx.rules import CALM_WIND_KMH, HIGH_WIND_KMH, LOW_ALTITUDE_FT
from skywx.schemas import MEASURES
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize

SITE_RADIUS_KM = 100
ALTERNATE_RADIUS_KM = 200
MAX_ALTERNATES = 3
_SEARCH_RADII_KM = (
    ALTERNATE_RADIUS_KM / 16,
    ALTERNATE_RADIUS_KM / 4,
    ALTERNATE_RADIUS_KM,
)


def estimate_surface_weather(
    positions: DataFrame, readings: DataFrame, poll_cities: DataFrame
) -> DataFrame:
    """Average the quarter hour's readings within ``SITE_RADIUS_KM``, weighted by inverse squared distance."""
    site_readings = (
        get_quarter_hour_readings(readings)
        .dropna(subset=list(MEASURES))
        .join(polling_sites(poll_cities), F.col("ciudad") == F.col("site.ciudad"))
        .select(
            "weather_time", F.struct("site.lat", "site.lon").alias("site"), *MEASURES
        )
    )
    points = _bucket_by_quarter_hour(positions).select(
        "position_id", "lat", "lon", "weather_time"
    )
    weight = F.when(F.col("distance_km") < 1, 1.0).otherwise(
        1 / (F.col("distance_km") * F.col("distance_km"))
    )
    weighted_means = [
        (F.sum(F.col(name) * weight) / F.sum(weight)).alias(name) for name in MEASURES
    ]
    return (
        within_km(
            points,
            site_readings,
            SITE_RADIUS_KM,
            ["weather_time"],
            edge_km=3 * SITE_RADIUS_KM,
            how="left",
        )
        .groupBy("position_id")
        .agg(F.count("distance_km").alias("sites"), *weighted_means)
    )


def weather_at_position(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the surface weather at every archived position."""
    return estimate_surface_weather(
        *read_tables(
            spark, data_dir, "aircraft_positions", "weather_readings", "poll_cities"
        )
    )


def find_calm_alternates(
    positions: DataFrame, readings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Find the nearest calm-wind airports within range of each low-altitude position in a city with high wind."""
    wind_readings = materialize(
        get_quarter_hour_readings(readings).select(
            *READING_KEY, F.col("velocidad_viento").alias("wind")
        )
    )
    low_positions = _bucket_by_quarter_hour(
        positions.where(F.col("alt_baro") < LOW_ALTITUDE_FT)
    )
    high_wind_positions = skew_join_aggregate(
        low_positions,
        wind_readings.where(F.col("wind") >= HIGH_WIND_KMH).hint("merge"),
        READING_KEY,
    ).select(
        "position_id", "lat", "lon", "weather_time", F.col("wind").alias("wind_here")
    )
    calm_airports = (
        wind_readings.where(F.col("wind") < CALM_WIND_KMH)
        .join(airport_sites(airports), F.col("ciudad") == F.col("site.ciudad"))
        .select("weather_time", "site", F.col("wind").alias("wind_there"))
    )
    return nearest_within(
        high_wind_positions,
        "position_id",
        calm_airports,
        MAX_ALTERNATES,
        _SEARCH_RADII_KM,
        ["weather_time"],
    ).select(
        "position_id",
        F.col("rank").alias("choice"),
        "site.airport_id",
        "distance_km",
        "wind_here",
        "wind_there",
    )


def calm_alternate_airports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find alternate airports for archived low-altitude positions in high wind."""
    return find_calm_alternates(
        *read_tables(
            spark, data_dir, "aircraft_positions", "weather_readings", "airports"
        )
    )


def _bucket_by_quarter_hour(positions: DataFrame) -> DataFrame:
    valid_positions = positions.where(
        has_valid_coordinates(point()) & F.col("aviation_time").isNotNull()
    )
    return valid_positions.withColumn(
        "weather_time", period_start("aviation_time", QUARTER_HOUR_S)
    )
