"""Air traffic load: busiest hours, peak concurrency and spatial density."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.functions.geo import has_valid_coordinates, point
from skywx.functions.times import HOUR_S, period_number, period_start, utc_date
from skywx.functions.values import call_sign, snap_to_zero
from skywx.operators.presence import city_reports
from skywx.operators.ranking import top_per_group
from skywx.operators.readings import deduplicate_readings
from skywx.rules import LOW_ALTITUDE_FT
from skywx.sources.tables import read_table, read_tables

BUSIEST_HOURS = 3
PRESENCE_S = 120
MAP_CELLS_PER_DEGREE = 4
HIGH_ALTITUDE_FT = 25_000


def rank_hours(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return each city's top hours by distinct flight count, with their weather. Ties go to the earlier hour."""
    traffic = (
        city_reports(positions)
        .groupBy("ciudad", period_start("aviation_time", HOUR_S).alias("hour_start"))
        .agg(F.count_distinct("call_sign").alias("flights"))
    )
    weather = (
        deduplicate_readings(readings)
        .groupBy("ciudad", period_start("weather_time", HOUR_S).alias("hour_start"))
        .agg(
            snap_to_zero(F.avg("temperatura")).alias("mean_temperature"),
            F.max("velocidad_viento").alias("max_wind"),
        )
    )
    return (
        top_per_group(
            traffic, ["ciudad"], [F.desc("flights"), "hour_start"], BUSIEST_HOURS
        )
        .join(weather, ["ciudad", "hour_start"], "left")
        .select(
            "ciudad",
            F.col("rank").alias("place"),
            "hour_start",
            "flights",
            "mean_temperature",
            "max_wind",
        )
    )


def busiest_hours_with_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each city's three busiest hours in the archives."""
    return rank_hours(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def find_peaks(positions: DataFrame) -> DataFrame:
    """Return the peak concurrent flight count at any report time, and when it was first reached, per city and day.

    A flight counts as present for ``PRESENCE_S`` seconds after a report, or until its next report. The sweep-line
    count runs separately for each hour and includes reports that carry over from the previous hour.
    """
    seconds = F.col("seconds")

    def build_event(second: Column, delta: int) -> Column:
        return F.struct(second.alias("second"), F.lit(delta).alias("step"))

    def build_interval_events(second: Column, index: Column) -> Column:
        return F.array(
            build_event(second, 1),
            build_event(F.least(F.get(seconds, index + 1), second + PRESENCE_S), -1),
        )

    hours = F.sequence(
        period_number("aviation_time", HOUR_S),
        period_number("aviation_time", HOUR_S, PRESENCE_S - 1),
    )
    deltas = (
        city_reports(positions)
        .withColumn("hour", F.explode(hours))
        .groupBy("ciudad", "hour", "call_sign")
        .agg(
            F.sort_array(F.collect_set(F.unix_seconds("aviation_time"))).alias(
                "seconds"
            )
        )
        .select(
            "ciudad",
            "hour",
            F.inline(F.flatten(F.transform(seconds, build_interval_events))),
        )
        .groupBy("ciudad", "hour", F.timestamp_seconds("second").alias("time"))
        .agg(F.sum("step").alias("change"), (F.max("step") > 0).alias("has_report"))
    )
    return (
        deltas.withColumn(
            "present",
            F.sum("change").over(Window.partitionBy("ciudad", "hour").orderBy("time")),
        )
        .where(F.col("has_report") & (F.col("hour") == period_number("time", HOUR_S)))
        .groupBy("ciudad", utc_date("time").alias("flight_date"))
        .agg(
            F.max("present").alias("peak_flights"),
            F.min(F.struct(-F.col("present"), "time")).time.alias("peak_time"),
        )
    )


def peak_concurrent_flights(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the daily peaks of concurrent flights in the position archive."""
    return find_peaks(read_table(spark, data_dir, "aircraft_positions"))


def compute_density_grid(positions: DataFrame) -> DataFrame:
    """Return position count, distinct flights and mean altitude per day, quarter-degree cell and height band."""
    altitude = F.col("alt_baro")
    height_band = (
        F.when(altitude.isNull(), "none")
        .when(altitude < LOW_ALTITUDE_FT, "low")
        .when(altitude < HIGH_ALTITUDE_FT, "middle")
        .otherwise("high")
    )
    return (
        positions.where(
            F.col("aviation_time").isNotNull() & has_valid_coordinates(point())
        )
        .groupBy(
            utc_date("aviation_time").alias("flight_date"),
            F.floor(F.col("lat") * MAP_CELLS_PER_DEGREE).cast("int").alias("cell_y"),
            F.floor(F.col("lon") * MAP_CELLS_PER_DEGREE).cast("int").alias("cell_x"),
            height_band.alias("height_band"),
        )
        .agg(
            F.count("*").alias("positions"),
            F.count_distinct(call_sign()).alias("flights"),
            F.avg(altitude).alias("mean_alt"),
        )
    )


def traffic_density_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the daily traffic density grid from the position archive."""
    return compute_density_grid(read_table(spark, data_dir, "aircraft_positions"))
