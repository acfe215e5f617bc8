"""Export archived positions as feed lines, so streaming jobs can replay historical traffic via ``past:PATH``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import format_utc_timestamp
from skywx.operators.decoding import decode_headers
from skywx.schemas import AIRCRAFT
from skywx.sources.sinks import write_to_sink
from skywx.sources.tables import read_table
from skywx.sources.workspace import create_scratch_folder


def pack_envelopes(positions: DataFrame) -> DataFrame:
    """Serialize positions to one JSON snapshot (``value``) per city and second, with aircraft sorted by position id.

    The envelope's ``msg`` field holds the city. Snapshots are never split, so the job fails if one
    exceeds Spark's 2 GB string limit (about 20 million positions).
    """
    reports = F.sort_array(
        F.collect_list(
            F.struct("position_id", F.struct(*AIRCRAFT.names).alias("report"))
        )
    )
    snapshot_time = format_utc_timestamp("aviation_time")
    envelope = F.struct(
        F.col("reports.report").alias("ac"),
        snapshot_time.alias("ctime"),
        F.col("ciudad").alias("msg"),
        snapshot_time.alias("now"),
        F.array_size("reports").alias("total"),
    )
    return (
        positions.where(F.col("aviation_time").isNotNull())
        .groupBy("ciudad", "aviation_time")
        .agg(reports.alias("reports"))
        .select(F.to_json(envelope).alias("value"))
    )


def export_envelopes(positions: DataFrame, target: str) -> None:
    """Write positions to a new folder as feed envelopes, one per line of UTF-8 text."""
    write_to_sink(pack_envelopes(positions), f"text:{target}")


def flight_envelope_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the position archive and return the written lines, each with its city, time and aircraft count."""
    folder = f"{create_scratch_folder(spark, 'export')}/lines"
    export_envelopes(read_table(spark, data_dir, "aircraft_positions"), folder)
    return decode_headers(spark.read.text(folder)).select(
        F.col("msg").alias("ciudad"), "now", F.col("total").cast("long"), "value"
    )
