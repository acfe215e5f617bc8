"""Maintain the position table: an initial load from the archive, plus incremental appends from the feeds."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.times import utc_date
from skywx.operators.decoding import decode_reports
from skywx.operators.ranking import first_per_group
from skywx.operators.tracks import filter_identified_reports
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize, create_scratch_folder

_DEDUP_KEY = ["call_sign", "aviation_time"]


def append_reports(positions: DataFrame, lines: DataFrame, target: str) -> StoredTable:
    """Append reports not yet in the position table, initializing it from the archive on the first run.

    Reports are deduplicated by call sign and timestamp, keeping the first ingested. Appended rows are
    identified by ``line_id`` and ``ac_index``, and have a null ``position_id`` and ``ciudad``.
    """
    table = StoredTable(positions.sparkSession, target, "flight_date")
    partition_cols = {"flight_date": utc_date("aviation_time")}
    if not table.version:
        null_feed_cols = {
            "line_id": F.lit(None).cast("long"),
            "ac_index": F.lit(None).cast("int"),
        }
        table.append(positions.withColumns(null_feed_cols | partition_cols))

    deduped = first_per_group(
        filter_identified_reports(decode_reports(lines)),
        _DEDUP_KEY,
        ["ingest_time", "line_id", "ac_index"],
    )
    null_archive_cols = {
        "position_id": F.lit(None).cast("long"),
        "ciudad": F.lit(None).cast("string"),
    }
    reports = materialize(
        deduped.withColumns(null_archive_cols | partition_cols).drop("now")
    )
    stored_positions = table.read_partitions(table.partitions_of(reports))
    existing_keys = (
        filter_identified_reports(stored_positions).select(*_DEDUP_KEY).distinct()
    )
    table.append(
        reports.join(existing_keys, _DEDUP_KEY, "left_anti").select(
            *stored_positions.columns
        )
    )
    return table


def get_appended_reports(stored_positions: DataFrame) -> DataFrame:
    """Return the rows of the position table that were ingested from the feeds."""
    return filter_identified_reports(
        stored_positions.where(F.col("line_id").isNotNull())
    ).select(
        *_DEDUP_KEY,
        "line_id",
        "ac_index",
        "lat",
        "lon",
        "alt_baro",
        "category",
        "ingest_time"
    )


def position_archive_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append the captured reports to the archive and return the newly inserted rows."""
    inputs = read_tables(spark, data_dir, "aircraft_positions", "flight_messages")
    return get_appended_reports(
        append_reports(*inputs, create_scratch_folder(spark, "positions")).read()
    )
