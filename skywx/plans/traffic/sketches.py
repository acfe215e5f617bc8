"""Approximate distinct flight counts from stored HyperLogLog sketches, merged without rereading positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import utc_date
from skywx.operators.presence import city_reports
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_table
from skywx.sources.workspace import create_scratch_folder

# 2^14 HyperLogLog registers: a standard error of 0.8% in at most 16 KB.
SKETCH_PRECISION = 14


def store_sketches(positions: DataFrame, target: str) -> StoredTable:
    """Write a row count and a call sign sketch per city and day, overwriting the date partitions in the input."""
    table = StoredTable(positions.sparkSession, target, "flight_date")
    table.replace(
        city_reports(positions)
        .groupBy("ciudad", utc_date("aviation_time").alias("flight_date"))
        .agg(
            F.count("*").alias("positions"),
            F.hll_sketch_agg("call_sign", SKETCH_PRECISION).alias("call_signs"),
        )
    )
    return table


def estimate_flights(sketches: DataFrame) -> DataFrame:
    """Estimate distinct flights by merging sketches over a cube of city and day. Rolled-up dimensions are null."""
    return sketches.cube("ciudad", "flight_date").agg(
        F.sum("positions").alias("positions"),
        F.hll_sketch_estimate(F.hll_union_agg("call_signs")).alias("flights_estimate"),
    )


def distinct_flights_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store sketches of the position archive and use them to estimate distinct flight counts."""
    positions = read_table(spark, data_dir, "aircraft_positions")
    return estimate_flights(
        store_sketches(positions, create_scratch_folder(spark, "sketches")).read()
    )
