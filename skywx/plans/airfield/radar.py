"""Clean radar tracks and enrich them with airport wind readings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.functions.geo import has_valid_coordinates, point
from skywx.operators.ranking import first_per_group
from skywx.operators.time_joins import asof_join

TRACK_KEY = ("airport_id", "track_id")
MAX_WIND_AGE_S = 3600
_WIND_INTERVAL_S = 1800


def clean_radar_points(points: DataFrame) -> DataFrame:
    """Return points with a timestamp, height and valid coordinates, keeping the lowest id per track and second.

    A track covers a single pass of one aircraft, so it fits in one task once deduplicated.
    """
    valid_points = points.where(has_valid_coordinates(point())).dropna(
        subset=["point_time", "height_ft"]
    )
    return first_per_group(valid_points, [*TRACK_KEY, "point_time"], ["point_id"])


def with_airport_wind(events: DataFrame, time_col: str, winds: DataFrame) -> DataFrame:
    """As-of join each event to its airport's latest wind reading in the hour up to ``time_col``.

    Wind columns are null if there is no match. For corrected readings, the highest id takes precedence.
    """
    deduped_winds = first_per_group(
        winds.dropna(subset="wind_time"),
        ["airport_id", "wind_time"],
        [F.desc("wind_id")],
    )
    join_options = {
        "left_time": time_col,
        "right_time": "wind_time",
        "bucket_s": _WIND_INTERVAL_S,
    }
    return asof_join(
        events, deduped_winds, MAX_WIND_AGE_S, keys=["airport_id"], **join_options
    )
