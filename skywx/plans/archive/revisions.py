"""Weather history table (SCD Type 2): every version of a reading with its validity interval."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.functions.times import utc_date
from skywx.operators.readings import READING_KEY, filter_valid_keys
from skywx.schemas import MEASURES
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_table
from skywx.sources.workspace import create_scratch_folder

_ARRIVAL_ORDER = ("known_from", "reading_id")


def record_arrivals(readings: DataFrame, target: str) -> StoredTable:
    """Add readings to the history table. The result is independent of load order and batching.

    A reading whose measures differ from the previous arrival closes that version and opens a new one; a reading
    with the same measures counts as a redelivery. Each reading is appended once, by id, to a log stored alongside
    the history, and the affected date partitions are rebuilt from that log.
    """
    arrivals = filter_valid_keys(readings).select(
        "reading_id",
        *READING_KEY,
        *MEASURES,
        F.col("ingest_time").alias("known_from"),
        utc_date("weather_time").alias("weather_date"),
    )
    log = StoredTable(readings.sparkSession, f"{target}/_deliveries", "weather_date")
    days = log.partitions_of(arrivals)
    log.append(
        arrivals.join(log.read_partitions(days), "reading_id", "left_anti")
        if log.version
        else arrivals
    )
    table = StoredTable(readings.sparkSession, target, "weather_date")
    table.replace(
        _versions(log.read_partitions(days).withColumn("deliveries", F.lit(1)))
    )
    return table


def weather_revision_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Record all archived readings and return the stored history table."""
    readings = read_table(spark, data_dir, "weather_readings")
    history = record_arrivals(
        readings, create_scratch_folder(spark, "revisions")
    ).read()
    return history.select(
        *READING_KEY,
        "version",
        "reading_id",
        *MEASURES,
        "known_from",
        "known_to",
        "deliveries",
    )


def _versions(runs: DataFrame) -> DataFrame:
    """Merge consecutive deliveries with equal measures into numbered versions.

    To limit skew, runs are first merged within evenly sized range partitions of the arrival order.
    This shrinks heavily duplicated readings before the shuffle by key.
    """
    partitioned = runs.repartitionByRange(*READING_KEY, *_ARRIVAL_ORDER).withColumn(
        "stretch", F.spark_partition_id()
    )
    window = Window.partitionBy(*READING_KEY).orderBy(*_ARRIVAL_ORDER)
    return _merge_consecutive_runs(
        _merge_consecutive_runs(partitioned, "stretch")
    ).withColumns(
        {
            "version": F.row_number().over(window),
            "known_to": F.lead("known_from").over(window),
        }
    )


def _merge_consecutive_runs(runs: DataFrame, *extra_keys: str) -> DataFrame:
    """Merge consecutive runs with equal measures, grouped by the reading key and ``extra_keys``."""
    window = Window.partitionBy(*READING_KEY, *extra_keys).orderBy(*_ARRIVAL_ORDER)
    measures = F.struct(*MEASURES)
    return (
        runs.withColumn("changed", ~measures.eqNullSafe(F.lag(measures).over(window)))
        .withColumns(
            {
                name: F.last(F.when(F.col("changed"), F.col(name)), True).over(window)
                for name in _ARRIVAL_ORDER
            }
        )
        .groupBy(*READING_KEY, *extra_keys, "weather_date", *_ARRIVAL_ORDER, *MEASURES)
        .agg(F.sum("deliveries").alias("deliveries"))
        .drop(*extra_keys)
    )
