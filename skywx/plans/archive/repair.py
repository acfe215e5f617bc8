"""Store positions enriched with the weather available at ingest time, and repair them when late weather arrives."""

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywx.functions.times import HOUR_S, period_number, utc_date
from skywx.operators.keyed_joins import join_where
from skywx.operators.ranking import first_per_group, top_per_group
from skywx.operators.readings import READING_KEY, filter_valid_keys, with_recent_weather
from skywx.operators.sequences import with_bounded_window_columns
from skywx.operators.time_joins import asof_join, band_join
from skywx.rules import RECENT_WEATHER_BAND
from skywx.schemas import MEASURES
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize, create_scratch_folder

_WEATHER_COLUMNS = ("reading_id", "weather_time", *MEASURES)
_REVISION_BUCKET_S = 10
# Maximum deliveries stored inline per reading; the rest are looked up only for the positions that need them.
_MAX_LISTED_DELIVERIES = 8
# Time bucket size for joining a city's positions to its weather, large enough that few readings span two buckets.
_PERIOD_S = 2 * HOUR_S
# Up to this many days, one file per task and day is large enough and avoids shuffling all rows by day.
_FEW_DAYS = 31


def with_weather_on_arrival(positions: DataFrame, readings: DataFrame) -> DataFrame:
    """Join each position to the latest reading from the preceding 30 minutes that was available at its ingest time.

    Before the join, readings are aggregated to one row per city and time, holding the first few deliveries and the
    final one inline. Only positions ingested while an overflow delivery was current need an additional as-of join.
    """
    deliveries = filter_valid_keys(readings).withColumnRenamed(
        "ingest_time", "known_from"
    )
    summaries = materialize(_summarize_deliveries(deliveries))
    overflow = materialize(summaries.where(F.col("is_overfull")))
    # Spark scans and shuffles even empty files, but prunes relations it knows to be empty from the plan.
    materialize_or_prune = _empty_like if overflow.isEmpty() else materialize
    revisions = materialize_or_prune(
        deliveries.join(overflow, list(READING_KEY), "left_semi")
    )
    final_deliveries = revisions.groupBy(*READING_KEY).agg(
        F.max(_delivery_struct()).alias("final")
    )
    overflow_summaries = materialize_or_prune(
        overflow.join(final_deliveries, list(READING_KEY))
    )
    summaries = summaries.where(~F.col("is_overfull")).unionByName(
        overflow_summaries, allowMissingColumns=True
    )
    ingest_time = F.col("ingest_time")

    def was_available(summary: Column) -> Column:
        return (summary.weather_time <= F.col("aviation_time")) & (
            summary.first_known <= ingest_time
        )

    is_latest_known = (F.col("first_known") <= ingest_time) & ~F.exists(
        "successors", was_available
    )
    needs_lookup = (F.col("unlisted_from") <= ingest_time) & (
        ingest_time < F.col("final.known_from")
    )
    available = F.filter(
        F.array_append("listed", F.col("final")),
        lambda delivery: delivery.known_from <= ingest_time,
    )
    resolved_inline = (
        band_join(
            positions,
            summaries,
            RECENT_WEATHER_BAND,
            how="left",
            also=is_latest_known,
            bucket_s=_PERIOD_S,
        )
        .where(F.col("final").isNull() | ~needs_lookup)
        .withColumn("known", F.array_max(available))
        .select(*positions.columns, "weather_time", "known.*")
    )

    unresolved = band_join(
        positions,
        overflow_summaries,
        RECENT_WEATHER_BAND,
        also=needs_lookup & is_latest_known,
    )
    resolved_by_lookup = asof_join(
        materialize_or_prune(unresolved.select(*positions.columns, "weather_time")),
        first_per_group(
            revisions, [*READING_KEY, "known_from"], [F.desc("reading_id")]
        ),
        keys=READING_KEY,
        left_time="ingest_time",
        right_time="known_from",
        bucket_s=_REVISION_BUCKET_S,
    )
    columns = [*positions.columns, *_WEATHER_COLUMNS]
    return resolved_inline.select(*columns).unionByName(
        resolved_by_lookup.select(*columns)
    )


def store_enriched(
    positions: DataFrame, readings: DataFrame, target: str
) -> StoredTable:
    """Write all positions with the weather available at ingest time, overwriting their date partitions."""
    table = StoredTable(positions.sparkSession, target, "flight_date")
    date_column = {"flight_date": utc_date("aviation_time")}
    days = table.partitions_of(positions.withColumns(date_column))
    table.replace(
        with_weather_on_arrival(positions, readings).withColumns(date_column),
        gather=len(days) > _FEW_DAYS,
    )
    return table


def repair(readings: DataFrame, target: str) -> DataFrame:
    """Update each stored position with the best reading now available and return the changes.

    Only date partitions with changes are rewritten, so rerunning the repair writes nothing.
    """
    table = StoredTable(readings.sparkSession, target, "flight_date")
    positions = (
        table.read()
        .withColumnRenamed("reading_id", "old_reading_id")
        .drop(*_WEATHER_COLUMNS)
    )
    changes = materialize(
        with_recent_weather(positions, readings)
        .where(
            F.col("reading_id").isNotNull()
            & ~F.col("reading_id").eqNullSafe(F.col("old_reading_id"))
        )
        .select(
            "position_id",
            "ciudad",
            "aviation_time",
            "flight_date",
            "old_reading_id",
            *_WEATHER_COLUMNS,
        )
    )
    spans = _find_changed_spans(changes).persist(StorageLevel.DISK_ONLY)
    try:
        if days := table.partitions_of(spans):
            table.replace(
                _apply_corrections(table.read_partitions(days), spans),
                gather=len(days) > _FEW_DAYS,
            )
    finally:
        spans.unpersist()
    new_reading_id = F.col("reading_id").alias("new_reading_id")
    return changes.select(
        "position_id",
        "ciudad",
        "old_reading_id",
        new_reading_id,
        "weather_time",
        *MEASURES,
    )


def late_weather_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the archive enriched as of ingest time, repair it and return the corrected positions."""
    positions, readings = read_tables(
        spark, data_dir, "aircraft_positions", "weather_readings"
    )
    target = create_scratch_folder(spark, "repair")
    store_enriched(positions, readings, target)
    return repair(readings, target)


def _find_changed_spans(changes: DataFrame) -> DataFrame:
    """Return the time span of changed positions per city, date, time bucket and replacement reading (``better``)."""
    return changes.groupBy(
        "ciudad", "flight_date", _period(), F.struct(*_WEATHER_COLUMNS).alias("better")
    ).agg(
        F.min("aviation_time").alias("_from"), F.max("aviation_time").alias("_through")
    )


def _apply_corrections(stored: DataFrame, spans: DataFrame) -> DataFrame:
    """Return the stored rows with the weather corrections applied.

    A reading is the best match for a contiguous time span in its city, so corrections are joined by span. This
    co-locates rows by city and time bucket, giving much smaller shuffles and files than partitioning by id.
    """
    spans = spans.drop("flight_date").hint("merge")
    in_span = F.col("aviation_time").between(F.col("_from"), F.col("_through"))
    is_stale = in_span & ~F.col("reading_id").eqNullSafe(F.col("better.reading_id"))
    updates = {
        name: F.when(F.col("better").isNull(), F.col(name)).otherwise(
            F.col("better")[name]
        )
        for name in _WEATHER_COLUMNS
    }
    joined = join_where(
        stored.select("*", _period()), spans, ["ciudad", "_period"], is_stale, "left"
    )
    return joined.withColumns(updates).select(*stored.columns)


def _period() -> Column:
    return period_number("aviation_time", _PERIOD_S).alias("_period")


def _empty_like(rows: DataFrame) -> DataFrame:
    return rows.limit(0)


def _delivery_struct() -> Column:
    return F.struct("known_from", "reading_id", *MEASURES)


def _summarize_deliveries(deliveries: DataFrame) -> DataFrame:
    """Compute ``first_known``, the ``listed`` deliveries and the ``successors`` within 30 minutes per city and time.

    ``unlisted_from`` is the ingest time of the first delivery to overflow the list, or null. ``is_overfull`` flags
    that overflow, because Parquet can skip pages on a boolean but writes no timestamp statistics by default.
    """

    def collect_successors(window: WindowSpec) -> dict[str, Column]:
        following = window.rangeBetween(1, RECENT_WEATHER_BAND.greatest_s)
        return {
            "successors": F.collect_list(F.struct("weather_time", "first_known")).over(
                following
            )
        }

    earliest_first = [F.asc_nulls_last("known_from"), F.desc("reading_id")]
    is_listed = F.col("rank") <= _MAX_LISTED_DELIVERIES
    summaries = (
        top_per_group(
            deliveries, READING_KEY, earliest_first, _MAX_LISTED_DELIVERIES + 1
        )
        .groupBy(*READING_KEY)
        .agg(
            F.min("known_from").alias("first_known"),
            F.collect_list(F.when(is_listed, _delivery_struct())).alias("listed"),
            F.min(F.when(~is_listed, F.col("known_from"))).alias("unlisted_from"),
        )
        .withColumn("is_overfull", F.col("unlisted_from").isNotNull())
    )
    return with_bounded_window_columns(
        summaries,
        ["ciudad"],
        "weather_time",
        collect_successors,
        ahead_s=RECENT_WEATHER_BAND.greatest_s,
    )
