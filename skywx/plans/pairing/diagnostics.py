"""Diagnostics for band join matches and unmatched records, computed without materializing the full join."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.functions.times import delta_t, period_number
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.operators.readings import READING_KEY
from skywx.operators.sequences import BLOCK_S
from skywx.operators.time_joins import band_join
from skywx.rules import JOIN_BAND, Band
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.sources.tables import read_tables

HISTOGRAM_BIN_S = 60


def count_funnel(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Count join pairs per city with no time filter, with each band bound alone, and with both bounds.

    Each reading emits two boundary events: the last second before its band starts and the last second
    inside it. All pair counts are derived from the city's cumulative position count at those boundaries.
    """
    boundary_offsets = {"opens": JOIN_BAND.least_s - 1, "closes": JOIN_BAND.greatest_s}
    boundary_events = [
        F.struct(
            F.lit(boundary).alias("kind"),
            (F.unix_seconds("weather_time") + offset_s).alias("second"),
        )
        for boundary, offset_s in boundary_offsets.items()
    ]
    event_kinds = ("positions", *boundary_offsets)
    counts_by_second = (
        positions.select(
            "ciudad",
            F.lit("positions").alias("kind"),
            F.unix_seconds("aviation_time").alias("second"),
        )
        .unionByName(readings.select("ciudad", F.inline(F.array(*boundary_events))))
        .where(F.col("ciudad").isNotNull())
        .groupBy("ciudad", "second")
        .agg(*[F.count_if(F.col("kind") == kind).alias(kind) for kind in event_kinds])
        .withColumn("block", F.floor(F.col("second") / BLOCK_S))
    )
    counts_by_block = (
        counts_by_second.withColumn(
            "so_far",
            F.sum("positions").over(
                Window.partitionBy("ciudad", "block").orderBy("second")
            ),
        )
        .groupBy("ciudad", "block")
        .agg(
            *[F.sum(kind).alias(kind) for kind in event_kinds],
            *[
                F.sum(F.col(boundary) * F.col("so_far")).alias(
                    f"pairs_until_{boundary}"
                )
                for boundary in boundary_offsets
            ],
        )
    )

    def zero_if_null_time(count: Column) -> Column:
        return F.when(F.col("block").isNotNull(), count).otherwise(0)

    running_count = F.sum(zero_if_null_time(F.col("positions"))).over(
        Window.partitionBy("ciudad").orderBy("block")
    )
    pairs_before_band, pairs_to_band_end = (
        F.sum(
            zero_if_null_time(
                F.col(f"pairs_until_{boundary}")
                + F.col(boundary) * F.col("before_block")
            )
        )
        for boundary in boundary_offsets
    )
    return (
        counts_by_block.withColumn("before_block", running_count - F.col("positions"))
        .groupBy("ciudad")
        .agg(
            F.sum("positions").alias("positions"),
            F.sum("opens").alias("readings"),
            (F.sum("positions") * F.sum("opens")).alias("city_pairs"),
            pairs_to_band_end.alias("flight_limit_pairs"),
            (
                F.sum(zero_if_null_time(F.col("positions")))
                * F.sum(zero_if_null_time(F.col("opens")))
                - pairs_before_band
            ).alias("weather_limit_pairs"),
            (pairs_to_band_end - pairs_before_band).alias("band_pairs"),
        )
    )


def join_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many archived pairs pass each filter of the band join."""
    return count_funnel(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def bin_time_differences(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Count joined pairs per city and one-minute ``deltaT`` bin, with the share retained if the band started there."""
    position_counts = positions.groupBy("ciudad", "aviation_time").agg(
        F.count("*").alias("positions")
    )
    reading_counts = readings.groupBy(*READING_KEY).agg(F.count("*").alias("readings"))
    bin_start = (F.floor(delta_t() / HISTOGRAM_BIN_S) * HISTOGRAM_BIN_S).cast("int")
    city_window = Window.partitionBy("ciudad")
    total_pairs = F.sum("pairs").over(city_window)
    return (
        band_join(position_counts, reading_counts)
        .groupBy("ciudad", bin_start.alias("bin_start_s"))
        .agg(F.sum(F.col("positions") * F.col("readings")).alias("pairs"))
        .withColumn("share", F.col("pairs") / total_pairs)
        .withColumn(
            "share_from_here",
            F.sum("pairs").over(city_window.orderBy(F.desc("bin_start_s")))
            / total_pairs,
        )
    )


def delta_t_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of time differences for the band join of the archived data."""
    return bin_time_differences(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def find_unmatched(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Return the positions and readings with no match in the band join, each with the first applicable reason."""

    def to_common_schema(
        df: DataFrame, feed: str, id_column: str, time_column: str
    ) -> DataFrame:
        source_id = F.col(id_column).alias("source_id")
        event_time = F.col(time_column).alias("event_time")
        return df.select(F.lit(feed).alias("feed"), source_id, "ciudad", event_time)

    flights = to_common_schema(positions, FLIGHTS.name, "position_id", "aviation_time")
    weather = to_common_schema(readings, WEATHER.name, "reading_id", "weather_time")
    unmatched_flights = _find_unmatched_records(flights, weather, JOIN_BAND)
    return unmatched_flights.unionByName(
        _find_unmatched_records(weather, flights, JOIN_BAND.mirrored)
    )


def unmatched_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the archived records that have no match in the band join."""
    return find_unmatched(
        *read_tables(spark, data_dir, "aircraft_positions", "weather_readings")
    )


def _find_unmatched_records(
    records: DataFrame, other_records: DataFrame, band: Band
) -> DataFrame:
    # Buckets are as wide as the band, so a band containing any timestamp of a bucket also contains its min or max.
    bucket_bounds = (
        other_records.dropna(subset=["ciudad", "event_time"])
        .groupBy("ciudad", period_number("event_time", band.width_s))
        .agg(F.array(F.min("event_time"), F.max("event_time")).alias("ends"))
        .select("ciudad", F.explode("ends").alias("other_time"))
    )
    known_cities = other_records.select(
        "ciudad", F.lit(True).alias("city_is_known")
    ).distinct()
    reason = (
        F.when(F.col("ciudad").isNull(), "no_city")
        .when(F.col("event_time").isNull(), "no_time")
        .when(F.col("city_is_known").isNull(), "unknown_city")
        .otherwise("outside_band")
    )
    unmatched = band_join(
        records,
        bucket_bounds,
        band,
        left_time="event_time",
        right_time="other_time",
        how="left_anti",
    )
    return skew_join_aggregate(unmatched, known_cities, ["ciudad"], "left").select(
        *records.columns, reason.alias("reason")
    )
