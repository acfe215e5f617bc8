"""Relationship between wind and air traffic. Each wind reading starts a 15-minute time slot."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import QUARTER_HOUR_S, add_seconds
from skywx.functions.values import WIND_CLASSES, snap_to_zero, wind_class
from skywx.operators.presence import join_flights_in_periods
from skywx.operators.readings import READING_KEY, deduplicate_readings
from skywx.sources.tables import read_tables

MIN_SLOTS = 10


def compare_wind_classes(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the mean flights per slot by wind class and aircraft category, including slots with no flights."""
    slots = _get_wind_slots(readings).withColumn(
        "wind_class", wind_class(F.col("wind"))
    )
    categorised = positions.where(F.col("category").isNotNull())
    flight_counts = (
        _count_traffic_per_slot(slots, categorised, ["category"])
        .where(F.col("category").isNotNull())
        .select("wind_class", "category", "traffic")
    )
    all_pairs = (
        categorised.select("category")
        .distinct()
        .withColumn("wind_class", F.explode(F.lit(list(WIND_CLASSES))))
    )
    return (
        flight_counts.unionByName(all_pairs.withColumn("traffic", F.lit(0)))
        .groupBy("wind_class", "category")
        .agg(F.sum("traffic").alias("flights"))
        .join(
            slots.groupBy("wind_class").agg(F.count("*").alias("slots")), "wind_class"
        )
        .select("wind_class", "category", "slots", "flights")
        .withColumn("flights_per_slot", F.col("flights") / F.col("slots"))
    )


def traffic_by_wind_class(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the archived traffic between wind classes."""
    return compare_wind_classes(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def correlate_wind_and_traffic(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the Pearson correlation and regression slope of traffic on wind speed per city.

    Both are null if either variable is constant. Cities with fewer than ``MIN_SLOTS`` slots are excluded.
    """
    both_vary = (F.min("wind") < F.max("wind")) & (F.min("traffic") < F.max("traffic"))
    covariance = F.when(both_vary, F.covar_pop("wind", "traffic"))
    return (
        _count_traffic_per_slot(_get_wind_slots(readings), positions)
        .groupBy("ciudad")
        .agg(
            F.count("*").alias("slots"),
            F.avg("wind").alias("mean_wind"),
            F.avg("traffic").alias("mean_traffic"),
            snap_to_zero(
                F.try_divide(covariance, F.stddev_pop("wind") * F.stddev_pop("traffic"))
            ).alias("correlation"),
            snap_to_zero(F.try_divide(covariance, F.var_pop("wind"))).alias("slope"),
        )
        .where(F.col("slots") >= MIN_SLOTS)
    )


def wind_traffic_correlation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlation between wind speed and traffic in the archives."""
    return correlate_wind_and_traffic(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def _get_wind_slots(readings: DataFrame) -> DataFrame:
    return (
        deduplicate_readings(readings)
        .select(*READING_KEY, F.col("velocidad_viento").alias("wind"))
        .dropna()
    )


def _count_traffic_per_slot(
    slots: DataFrame, positions: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    start = F.col("weather_time")
    slot_flights = join_flights_in_periods(
        slots, start, add_seconds(start, QUARTER_HOUR_S), positions, group_by
    )
    return slot_flights.groupBy(*slots.columns, *group_by).agg(
        F.count_distinct("call_sign").alias("traffic")
    )
