"""Rules for assigning a home city to an aircraft as its assumed destination."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from skywx.functions.geo import Point, distance_km
from skywx.rules import HOME_AIRPORTS


def home_airport_distances(location: Point) -> dict[str, Column]:
    """Return the distance in kilometres from a location to each home airport, keyed by city."""
    return {
        city: distance_km(location, Point(F.lit(lat), F.lit(lon)))
        for city, (lat, lon) in HOME_AIRPORTS.items()
    }


def closest_city(distances: dict[str, Column]) -> Column:
    """Return the nearest city, breaking ties in favour of the later entry.

    Assumes all distances are non-null.
    """
    return _first_city_below_threshold(distances, F.least)


def preferred_city(distances: dict[str, Column]) -> Column:
    """Return the first city that is closer than at least one later city, falling back to the last.

    This favours earlier cities and does not always pick the nearest. Null distances
    never satisfy a comparison, and the fallback guarantees a non-null result.
    """
    return _first_city_below_threshold(distances, F.greatest)


def _first_city_below_threshold(distances: dict[str, Column], threshold_func) -> Column:
    (city, distance), *remaining = distances.items()
    if not remaining:
        return F.lit(city)
    other_distances = [other_distance for _, other_distance in remaining]
    threshold = (
        threshold_func(*other_distances)
        if len(other_distances) > 1
        else other_distances[0]
    )
    return F.when(distance < threshold, city).otherwise(
        _first_city_below_threshold(dict(remaining), threshold_func)
    )
