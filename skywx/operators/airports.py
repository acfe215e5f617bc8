"""Match aircraft to home cities, airports and weather polling sites."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.functions.cities import closest_city, home_airport_distances
from skywx.functions.geo import Point, point
from skywx.operators.columns import with_pushdown_barrier
from skywx.operators.nearest import with_nearest
from skywx.rules import HOME_AIRPORTS
from skywx.schemas import AIRCRAFT, WEATHER_MESSAGE

HOME_DISTANCE_COLUMNS = {city: f"distance_to_{city.lower()}" for city in HOME_AIRPORTS}
# Columns of a report joined with its home city's weather, before ``deltaT``.
JOINED_COLUMNS = (
    *WEATHER_MESSAGE.names,
    "weather_time",
    *AIRCRAFT.names,
    "now",
    *HOME_DISTANCE_COLUMNS.values(),
    "aviation_time",
)

# An aircraft is at an airport when it is within this radius and either on the ground or below this altitude.
AT_AIRPORT_KM = 5
AT_AIRPORT_BELOW_FT = 2000


def home_distance_columns() -> dict[str, Column]:
    """Return the distance in km from a row's position to each home airport, keyed by column name."""
    return {
        HOME_DISTANCE_COLUMNS[city]: km
        for city, km in home_airport_distances(point()).items()
    }


def with_home_city(reports: DataFrame) -> DataFrame:
    """Add the distance to each home airport and the nearest one's city as ``ciudad``; null if there is no position."""
    nearest_city = closest_city(
        {city: F.col(name) for city, name in HOME_DISTANCE_COLUMNS.items()}
    )
    has_position = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    return with_pushdown_barrier(reports, **home_distance_columns()).withColumn(
        "ciudad", F.when(has_position, nearest_city)
    )


def split_by_home_city(envelopes: DataFrame, *fields: str) -> DataFrame:
    """Explode each envelope into one row per ``ciudad`` (including null), assigned as in :func:`with_home_city`.

    Replaces ``ac`` with ``reports``, an array of the ``ac_index`` and requested fields of that city's aircraft.
    """

    def compute_distances(aircraft: Column) -> Column:
        return F.struct(
            *[
                km.alias(city)
                for city, km in home_airport_distances(
                    Point(aircraft.lat, aircraft.lon)
                ).items()
            ]
        )

    def find_nearest_city(distances: Column) -> Column:
        by_city = {city: distances[city] for city in HOME_AIRPORTS}
        return F.when(F.coalesce(*by_city.values()).isNotNull(), closest_city(by_city))

    def build_report(aircraft: Column, index: Column) -> Column:
        matches_city = F.get("_cities", index).eqNullSafe(F.col("ciudad"))
        return F.when(
            matches_city,
            F.struct(
                index.alias("ac_index"),
                *[aircraft[name].alias(name) for name in fields],
            ),
        )

    return (
        with_pushdown_barrier(
            envelopes,
            _cities=F.transform(
                F.transform("ac", compute_distances), find_nearest_city
            ),
        )
        .withColumn("ciudad", F.explode(F.array_distinct("_cities")))
        .withColumn("reports", F.array_compact(F.transform("ac", build_report)))
        .drop("ac", "_cities")
    )


def airport_sites(airports: DataFrame) -> DataFrame:
    """Convert airports to ``site`` structs for distance joins. Ties go to the highest airport ID."""
    tie_breaker = F.bitwise_not("airport_id").alias("preference")
    return airports.select(
        F.struct(tie_breaker, "airport_id", "ciudad", "lat", "lon").alias("site")
    )


def polling_sites(poll_cities: DataFrame) -> DataFrame:
    """Convert polled cities to ``site`` structs for distance joins. Ties go to the name that sorts first."""
    lat = F.col("latitud").cast("double").alias("lat")
    lon = F.col("longitud").cast("double").alias("lon")
    return poll_cities.select(F.struct("ciudad", lat, lon).alias("site"))


def with_nearest_airport(
    points: DataFrame, airports: DataFrame, **options
) -> DataFrame:
    """Add the nearest ``airport`` struct and its ``distance_km``. Options are passed to :func:`with_nearest`."""
    best_match = F.get("nearest", 0)
    return with_nearest(points, airport_sites(airports), **options).select(
        *points.columns,
        best_match.site.alias("airport"),
        best_match.distance_km.alias("distance_km"),
    )


def is_near_ground(altitude: Column) -> Column:
    """Return whether an aircraft is low enough to be at an airport. A null altitude counts as on the ground."""
    return altitude.isNull() | (altitude < AT_AIRPORT_BELOW_FT)
