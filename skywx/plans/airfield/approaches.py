"""Detect go-arounds: approaches aborted just before landing."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.functions.geo import distance_km, point
from skywx.functions.times import seconds_between
from skywx.plans.airfield.radar import TRACK_KEY, clean_radar_points, with_airport_wind
from skywx.sources.tables import read_tables

DIP_BELOW_FT = 1000
LOW_POINT_MAX_HEIGHT_FT = 500
LOW_POINT_MAX_DISTANCE_KM = 5


def find_go_arounds(
    points: DataFrame, airports: DataFrame, winds: DataFrame
) -> DataFrame:
    """Return one row per go-around: a descent below ``DIP_BELOW_FT`` to a low point near the airport, then a climb-out.

    ``low_time``, ``low_ft`` and the wind columns refer to the lowest point of the descent (the earliest, if tied).
    ``extra_s`` is the time from that point to the first touchdown after the climb-out, or null if there is none.
    """
    track_window = Window.partitionBy(*TRACK_KEY)
    height = F.col("height_ft")
    high_count = F.count_if(height >= DIP_BELOW_FT)
    later_segments_window = track_window.orderBy(F.desc("high_before")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    low_segments = (
        clean_radar_points(points)
        .withColumns(
            {
                "high_before": high_count.over(track_window.orderBy("point_time")),
                "high": high_count.over(track_window),
            }
        )
        .where(height < DIP_BELOW_FT)
        .groupBy(*TRACK_KEY, "high_before", "high")
        .agg(
            F.min(F.struct("height_ft", "point_time", "lat", "lon")).alias("lowest"),
            F.min(F.when(height == 0, F.col("point_time"))).alias("touched_at"),
        )
        .withColumn("landed_at", F.min("touched_at").over(later_segments_window))
        .where(
            F.col("high_before").between(1, F.col("high") - 1)
            & (F.col("lowest.height_ft") <= LOW_POINT_MAX_HEIGHT_FT)
        )
    )
    near_airport = low_segments.join(airports, "airport_id").where(
        distance_km(point("lowest"), point()) <= LOW_POINT_MAX_DISTANCE_KM
    )
    attempts = near_airport.select(
        *TRACK_KEY,
        F.row_number().over(track_window.orderBy("high_before")).alias("attempt"),
        F.col("lowest.point_time").alias("low_time"),
        F.col("lowest.height_ft").alias("low_ft"),
        seconds_between("lowest.point_time", "landed_at").alias("extra_s"),
    )
    return with_airport_wind(attempts, "low_time", winds).select(
        *attempts.columns, "direction_deg", "velocidad_viento"
    )


def go_arounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the go-arounds detected in the radar data, with wind conditions and the resulting delay."""
    return find_go_arounds(
        *read_tables(spark, data_dir, "radar_points", "airports", "airport_winds")
    )
