"""Sensitivity analyses for choosing the join band and the delay limits for late data."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import seconds_between, utc_date
from skywx.operators.airports import with_home_city
from skywx.operators.decoding import decode_reports, decode_weather
from skywx.operators.readings import READING_KEY
from skywx.operators.time_joins import band_join
from skywx.rules import FLIGHT_DELAY_LIMIT_S, JOIN_BAND, WEATHER_DELAY_LIMIT_S, Band
from skywx.sources.tables import read_tables

# The current band, its mirror (which need not wait for later readings), and two bands one polling interval wide.
CANDIDATE_BANDS = (JOIN_BAND, JOIN_BAND.mirrored, Band(0, 899), Band(-450, 449))


def compare_bands(
    positions: DataFrame, readings: DataFrame, bands: Sequence[Band] = CANDIDATE_BANDS
) -> DataFrame:
    """Count matched positions and join pairs per city and band, excluding positions with a null city or timestamp.

    A single join covers the range of all bands, with both sides pre-aggregated to counts per second.
    """
    enclosing_band = Band(
        min(band.least_s for band in bands), max(band.greatest_s for band in bands)
    )
    valid_positions = positions.dropna(subset=["ciudad", "aviation_time"])
    position_counts = valid_positions.groupBy("ciudad", "aviation_time").agg(
        F.count("*").alias("positions")
    )
    reading_counts = readings.groupBy(*READING_KEY).agg(F.count("*").alias("readings"))

    def count_matches(band: Band) -> Column:
        in_band = seconds_between("weather_time", "aviation_time").between(*band)
        bounds = [F.lit(bound).alias(name) for name, bound in band._asdict().items()]
        return F.struct(
            *bounds,
            F.sum(F.when(in_band, F.col("readings")).otherwise(0)).alias("partners"),
        )

    return (
        band_join(position_counts, reading_counts, enclosing_band, how="left")
        .groupBy(*position_counts.columns)
        .agg(F.array(*map(count_matches, bands)).alias("bands"))
        .select("ciudad", "positions", F.inline("bands"))
        .groupBy("ciudad", *Band._fields)
        .agg(
            F.sum("positions").alias("positions"),
            F.sum(F.when(F.col("partners") > 0, F.col("positions")).otherwise(0)).alias(
                "matched"
            ),
            F.sum(F.col("positions") * F.col("partners")).alias("pairs"),
        )
        .withColumn("matched_share", F.col("matched") / F.col("positions"))
    )


def join_band_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the match rate of archived positions for the current join band and its alternatives."""
    return compare_bands(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def count_lost_pairs(
    weather_messages: DataFrame, flight_messages: DataFrame
) -> DataFrame:
    """Count the live join's pairs per home city and day, and how many each feed's delay limit would drop."""

    def count_by_timeliness(
        df: DataFrame, time_column: str, delay_limit_s: int, suffix: str
    ) -> DataFrame:
        is_timely = seconds_between(time_column, "ingest_time") <= delay_limit_s
        return df.groupBy("ciudad", time_column).agg(
            F.count_if(is_timely).alias(f"timely_{suffix}"),
            F.count_if(~is_timely).alias(f"delayed_{suffix}"),
        )

    report_counts = count_by_timeliness(
        with_home_city(decode_reports(flight_messages)),
        "aviation_time",
        FLIGHT_DELAY_LIMIT_S,
        "reports",
    )
    reading_counts = count_by_timeliness(
        decode_weather(weather_messages),
        "weather_time",
        WEATHER_DELAY_LIMIT_S,
        "readings",
    )
    outcome_counts = {
        "kept": F.sum(F.col("timely_reports") * F.col("timely_readings")),
        "lost_to_flights": F.sum(F.col("delayed_reports") * F.col("timely_readings")),
        "lost_to_weather": F.sum(F.col("timely_reports") * F.col("delayed_readings")),
        "lost_to_both": F.sum(F.col("delayed_reports") * F.col("delayed_readings")),
    }
    return (
        band_join(report_counts, reading_counts)
        .groupBy("ciudad", utc_date("aviation_time").alias("flight_date"))
        .agg(
            sum(outcome_counts.values()).alias("pairs"),
            *[count.alias(name) for name, count in outcome_counts.items()],
        )
    )


def delay_limit_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the join pairs lost per feed by dropping late records from the captured messages."""
    return count_lost_pairs(
        *read_tables(spark, data_dir, "weather_messages", "flight_messages")
    )
