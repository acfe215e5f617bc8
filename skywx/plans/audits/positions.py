"""Data quality checks for the archived aircraft reports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import has_valid_coordinates, point
from skywx.functions.times import utc_date
from skywx.functions.values import call_sign
from skywx.rules import PLAUSIBLE_ALTITUDE_FT
from skywx.schemas import AIRCRAFT
from skywx.sources.tables import read_table


def count_quality_issues(positions: DataFrame) -> DataFrame:
    """Count the reports with each quality issue per city and ingest date. A report may have several issues.

    A report is a duplicate if an identical one has a lower id, regardless of ingest date.
    """
    lat, lon = point()
    has_position = lat.isNotNull() & lon.isNotNull()
    checks = {
        "no_call_sign": call_sign().isNull(),
        "no_position": ~has_position,
        "bad_position": has_position
        & (~has_valid_coordinates(point()) | ((lat == 0) & (lon == 0))),
        "bad_altitude": ~F.col("alt_baro").between(*PLAUSIBLE_ALTITUDE_FT),
        "no_time": F.col("aviation_time").isNull(),
    }
    with_date = positions.withColumn("ingest_date", utc_date("ingest_time"))
    flagged = with_date.select(
        "ciudad",
        "ingest_date",
        F.lit(True).alias("positions"),
        *[check.alias(name) for name, check in checks.items()],
    )
    deduplicated = (
        with_date.groupBy("ciudad", *AIRCRAFT.names, "aviation_time")
        .agg(F.min_by("ingest_date", "position_id").alias("ingest_date"))
        .select("ciudad", "ingest_date", F.lit(True).alias("originals"))
    )
    return (
        flagged.unionByName(deduplicated, allowMissingColumns=True)
        .groupBy("ciudad", "ingest_date")
        .agg(
            *[F.count_if(name).alias(name) for name in ("positions", *checks)],
            (F.count_if("positions") - F.count_if("originals")).alias("repeats"),
        )
    )


def position_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the data quality issues in the position archive."""
    return count_quality_issues(read_table(spark, data_dir, "aircraft_positions"))
