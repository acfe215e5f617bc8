"""Rollup of joined traffic and weather metrics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import delta_t, seconds_between, utc_date
from skywx.functions.values import call_sign, snap_to_zero
from skywx.operators.readings import READING_KEY, filter_valid_keys
from skywx.operators.sequences import with_previous
from skywx.operators.time_joins import band_join
from skywx.rules import JOIN_BAND
from skywx.sources.tables import read_tables

ROLLUP_COLUMNS = ("ciudad", "flight_date", "category")


def roll_up_traffic_weather(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Roll up band join metrics from city, day and category (``depth`` 3) to the grand total (``depth`` 0).

    Readings are pre-aggregated by city and time, so duplicates count towards the metrics without adding join rows.
    """
    additive_aggs = {
        "pairs": F.count("*"),
        "temperature_sum": F.sum("temperatura"),
        "temperatures": F.count("temperatura"),
        "wind_sum": F.sum("velocidad_viento"),
        "winds": F.count("velocidad_viento"),
    }
    aggregated_readings = (
        filter_valid_keys(readings)
        .groupBy(*READING_KEY)
        .agg(
            *[expr.alias(name) for name, expr in additive_aggs.items()],
            F.max("velocidad_viento").alias("max_wind"),
        )
    )
    # Count each position only at its earliest match to avoid a distinct count over all position ids.
    has_earlier_match = (
        seconds_between("previous.weather_time", "aviation_time")
        <= JOIN_BAND.greatest_s
    )
    by_flight = (
        band_join(
            positions,
            with_previous(
                aggregated_readings, ["ciudad"], "weather_time", [], JOIN_BAND.width_s
            ),
        )
        .groupBy(
            "ciudad",
            utc_date("aviation_time").alias("flight_date"),
            "category",
            call_sign(),
        )
        .agg(
            F.sum(delta_t() * F.col("pairs")).alias("delta_t_sum"),
            F.sum(F.when(has_earlier_match, 0).otherwise(1)).alias("positions"),
            F.max("max_wind").alias("max_wind"),
            *[F.sum(name).alias(name) for name in additive_aggs],
        )
    )
    metrics = {
        "pairs": F.sum("pairs"),
        "positions": F.sum("positions"),
        "flights": F.count_distinct("call_sign"),
        "mean_temperature": snap_to_zero(
            F.try_divide(F.sum("temperature_sum"), F.sum("temperatures"))
        ),
        "mean_wind": snap_to_zero(F.try_divide(F.sum("wind_sum"), F.sum("winds"))),
        "max_wind": F.max("max_wind"),
        "mean_delta_t": F.sum("delta_t_sum") / F.sum("pairs"),
    }
    depth = len(ROLLUP_COLUMNS) - F.bit_count(F.grouping_id())
    return (
        by_flight.rollup(*ROLLUP_COLUMNS)
        .agg(
            depth.alias("depth"),
            *[metric.alias(name) for name, metric in metrics.items()],
        )
        .select("depth", *ROLLUP_COLUMNS, *metrics)
    )


def traffic_weather_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report band join metrics with subtotals for the archived data."""
    return roll_up_traffic_weather(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )
