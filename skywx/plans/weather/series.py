"""Daily aggregates, gap filling and spike detection for each city's weather time series."""

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F

from skywx.functions.times import (
    DAY_S,
    HOUR_S,
    QUARTER_HOUR_S,
    period_number,
    seconds_between,
    utc_date,
)
from skywx.functions.values import snap_to_zero
from skywx.operators.ranking import first_per_group
from skywx.operators.readings import deduplicate_readings, filter_valid_keys
from skywx.operators.sequences import with_bounded_window_columns
from skywx.rules import RECENT_WEATHER_BAND
from skywx.schemas import MEASURES
from skywx.sources.tables import read_table

SPIKE_DEGREES = 5
SPIKE_MIN_NEIGHBOURS = 3


def summarize_days(readings: DataFrame) -> DataFrame:
    """Return the temperature range, means, and maximum wind speed with its first occurrence, per city and UTC day."""
    wind = F.col("velocidad_viento")
    max_wind_reading = F.min(F.when(wind.isNotNull(), F.struct(-wind, "weather_time")))
    return (
        deduplicate_readings(readings)
        .groupBy("ciudad", utc_date("weather_time").alias("weather_date"))
        .agg(
            F.count("*").alias("readings"),
            F.min("temperatura").alias("min_temperature"),
            F.max("temperatura").alias("max_temperature"),
            snap_to_zero(F.avg("temperatura")).alias("mean_temperature"),
            snap_to_zero(F.avg(wind)).alias("mean_wind"),
            F.max(wind).alias("max_wind"),
            max_wind_reading.weather_time.alias("max_wind_time"),
        )
    )


def weather_daily_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise the weather archive by city and day."""
    return summarize_days(read_table(spark, data_dir, "weather_readings"))


def fill_quarter_hours(readings: DataFrame) -> DataFrame:
    """Resample to a 15-minute grid between each city's first and last reading, forward-filling the values.

    A slot is ``observed`` if a reading falls exactly on it, ``carried`` if the latest reading is at most
    30 minutes old, and ``missing`` otherwise.
    """
    slots_per_day = DAY_S // QUARTER_HOUR_S
    slotted_readings = filter_valid_keys(readings).withColumn(
        "first_slot", period_number("weather_time", QUARTER_HOUR_S, QUARTER_HOUR_S - 1)
    )
    # Only the latest reading at or before each slot is needed, which leaves at most 96 rows per city and day.
    newest_first = [
        F.desc(name) for name in ("weather_time", "ingest_time", "reading_id")
    ]
    latest = first_per_group(slotted_readings, ["ciudad", "first_slot"], newest_first)
    next_reading_slot = F.lead("first_slot").over(
        Window.partitionBy("ciudad").orderBy("first_slot")
    )

    slot_time = F.timestamp_seconds(F.col("slot") * QUARTER_HOUR_S)
    age_s = seconds_between("weather_time", slot_time)
    is_recent = age_s <= RECENT_WEATHER_BAND.greatest_s
    return (
        latest.withColumn(
            "last_slot",
            F.coalesce(
                next_reading_slot - 1, period_number("weather_time", QUARTER_HOUR_S)
            ),
        )
        .where(F.col("first_slot") <= F.col("last_slot"))
        .withColumn(
            "day",
            F.explode(F.sequence("first_slot", "last_slot", F.lit(slots_per_day))),
        )
        .withColumn(
            "slot",
            F.explode(
                F.sequence(
                    "day", F.least("last_slot", F.col("day") + slots_per_day - 1)
                )
            ),
        )
        .select(
            "ciudad",
            slot_time.alias("slot_time"),
            F.when(age_s == 0, "observed")
            .when(is_recent, "carried")
            .otherwise("missing")
            .alias("fill_state"),
            age_s.alias("age_s"),
            *[F.when(is_recent, F.col(name)).alias(name) for name in MEASURES],
        )
    )


def weather_grid_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the weather archive to a regular 15-minute time series per city."""
    return fill_quarter_hours(read_table(spark, data_dir, "weather_readings"))


def find_spikes(readings: DataFrame) -> DataFrame:
    """Return the readings whose temperature differs from the local median by more than ``SPIKE_DEGREES``.

    The local median is computed from the same city's other readings up to one hour before and after.
    """

    def collect_neighbours(window: WindowSpec) -> dict[str, Column]:
        frames = {"before": (-HOUR_S, -1), "after": (1, HOUR_S)}
        return {
            name: F.collect_list("temperatura").over(window.rangeBetween(*frame))
            for name, frame in frames.items()
        }

    valid_readings = deduplicate_readings(readings).where(
        F.col("temperatura").isNotNull()
    )
    count = F.array_size("others")
    median = (
        F.get("others", F.shiftright(count - 1, 1))
        + F.get("others", F.shiftright(count, 1))
    ) / 2
    return (
        with_bounded_window_columns(
            valid_readings,
            ["ciudad"],
            "weather_time",
            collect_neighbours,
            back_s=HOUR_S,
            ahead_s=HOUR_S,
        )
        .withColumn("others", F.sort_array(F.concat("before", "after")))
        .select(
            "reading_id",
            "ciudad",
            "weather_time",
            "temperatura",
            median.alias("local_median"),
            count.cast("long").alias("neighbours"),
        )
        .where(F.col("neighbours") >= SPIKE_MIN_NEIGHBOURS)
        .where(
            F.round(F.abs(F.col("temperatura") - F.col("local_median")), 6)
            > SPIKE_DEGREES
        )
    )


def temperature_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect temperature spikes in the weather archive."""
    return find_spikes(read_table(spark, data_dir, "weather_readings"))
