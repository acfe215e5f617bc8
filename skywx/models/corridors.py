"""Cluster each airport's arrivals into approach corridors and show how corridor usage varies with the wind."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.functions.geo import bearing_deg, distance_km, point
from skywx.functions.times import seconds_between
from skywx.functions.values import wind_class
from skywx.operators.readings import with_recent_weather
from skywx.operators.tracks import (
    LEG_KEY,
    join_legs,
    find_landed_legs,
    filter_valid_positions,
    deduplicate_positions,
)
from skywx.sources.tables import read_tables

# An approach is the part of a leg's final APPROACH_S seconds that lies within this distance range of its airport.
APPROACH_KM = (2, 15)
APPROACH_S = 600
SECTORS = 36
# Weights for smoothing arrival counts, at sector offsets -2 to +2.
_SMOOTHING_KERNEL = (1, 3, 4, 3, 1)


def find_corridors(
    positions: DataFrame, readings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return one row per airport, corridor and wind class in which the airport had arrivals.

    Each arrival is represented by the mean bearing of its approach from the airport. A corridor is a peak in the
    smoothed circular histogram of these bearings, plus the sectors that reach it by hill climbing, so the number
    of corridors depends on the airport's traffic. Corridors are numbered in descending order of usage.

    ``bearing_deg`` and ``spread_deg`` are the circular mean and deviation of a corridor's bearings. ``share`` is its
    fraction of the airport's arrivals in that wind class, and ``shift`` is ``share`` minus ``overall_share``.
    """
    mean_bearing = F.atan2("east", "north")
    sector = F.pmod(F.floor(F.degrees(mean_bearing) * SECTORS / 360), SECTORS)
    histogram = (
        _extract_arrivals(positions, readings, airports)
        .groupBy("airport_id", sector.alias("sector"), "wind_class")
        .agg(
            F.count("*").alias("arrivals"),
            F.sum(F.sin(mean_bearing)).alias("east"),
            F.sum(F.cos(mean_bearing)).alias("north"),
        )
    )
    # Each airport now has at most one row per sector and wind class, which bounds the collected lists.
    bucket = F.struct("sector", "wind_class", "arrivals", "east", "north")
    corridor_stats = (
        histogram.groupBy("airport_id")
        .agg(
            F.collect_list(bucket).alias("tallies"),
            F.collect_set("wind_class").alias("winds"),
        )
        .withColumn("peaks", _find_sector_peaks(F.col("tallies")))
        .select("airport_id", "peaks", "winds", F.inline("tallies"))
        .withColumn("wind", F.explode("winds"))
        .groupBy(
            "airport_id",
            F.get("peaks", F.col("sector").cast("int")).alias("peak"),
            "wind",
        )
        .agg(
            F.sum(
                F.when(
                    F.col("wind") == F.col("wind_class"), F.col("arrivals")
                ).otherwise(0)
            ).alias("arrivals"),
            F.sum("arrivals").alias("corridor_arrivals"),
            F.sum("east").alias("east"),
            F.sum("north").alias("north"),
        )
    )
    wind_window = Window.partitionBy("airport_id", "wind")
    mean_resultant_length = F.least(
        F.hypot("east", "north") / F.col("corridor_arrivals"), F.lit(1.0)
    )
    return corridor_stats.select(
        "airport_id",
        F.row_number()
        .over(wind_window.orderBy(F.desc("corridor_arrivals"), "peak"))
        .alias("corridor"),
        F.pmod(F.degrees(mean_bearing), 360.0).alias("bearing_deg"),
        F.degrees(F.sqrt(2 * (1 - mean_resultant_length))).alias("spread_deg"),
        "corridor_arrivals",
        (
            F.col("corridor_arrivals") / F.sum("corridor_arrivals").over(wind_window)
        ).alias("overall_share"),
        F.col("wind").alias("wind_class"),
        "arrivals",
        (F.col("arrivals") / F.sum("arrivals").over(wind_window)).alias("share"),
    ).withColumn("shift", F.col("share") - F.col("overall_share"))


def approach_corridor_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the approach corridors in the archives."""
    return find_corridors(
        *read_tables(
            spark, data_dir, "aircraft_positions", "weather_readings", "airports"
        )
    )


def _extract_arrivals(
    positions: DataFrame, readings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return the direction vector (``east``, ``north``) and ``wind_class`` of each landing that has an approach."""
    final_positions = deduplicate_positions(
        join_legs(
            filter_valid_positions(positions), find_landed_legs(positions, airports)
        ).where(seconds_between("aviation_time", "end_time") <= APPROACH_S)
    )
    bearing = F.radians(bearing_deg(point("airport"), point()))
    approaches = (
        final_positions.where(
            F.col("alt_baro").isNotNull()
            & distance_km(point("airport"), point()).between(*APPROACH_KM)
        )
        .groupBy(*LEG_KEY, "end_time", "airport.airport_id", "airport.ciudad")
        .agg(F.sum(F.sin(bearing)).alias("east"), F.sum(F.cos(bearing)).alias("north"))
    )
    wind = F.coalesce(wind_class(F.col("velocidad_viento")), F.lit("unknown"))
    return with_recent_weather(approaches, readings, "end_time").withColumn(
        "wind_class", wind
    )


def _find_sector_peaks(buckets: Column) -> Column:
    """Map each sector to the local maximum reached by hill climbing on the smoothed arrival counts."""
    radius = len(_SMOOTHING_KERNEL) // 2

    def density(sector: Column) -> Column:
        def add_weighted_count(acc: Column, bucket: Column) -> Column:
            weight = F.get(
                F.lit(list(_SMOOTHING_KERNEL)),
                F.pmod(bucket.sector - sector + radius, SECTORS).cast("int"),
            )
            return acc + bucket.arrivals * F.coalesce(weight, F.lit(0))

        return F.struct(
            F.aggregate(buckets, F.lit(0).cast("long"), add_weighted_count).alias(
                "density"
            ),
            sector.alias("sector"),
        )

    def hill_climb_step(sector: Column) -> Column:
        candidates = F.transform(
            F.sequence(sector - 1, sector + 1),
            lambda index: density(F.pmod(index, SECTORS)),
        )
        return F.array_max(candidates).sector

    def jump_pointers(pointers: Column, _: Column) -> Column:
        return F.transform(pointers, lambda sector: F.get(pointers, sector))

    next_sectors = F.transform(
        F.sequence(F.lit(0), F.lit(SECTORS - 1)), hill_climb_step
    )
    return F.aggregate(
        F.sequence(F.lit(1), F.lit(SECTORS.bit_length())), next_sectors, jump_pointers
    )
