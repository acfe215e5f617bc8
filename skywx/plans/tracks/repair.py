"""Repair missing, invalid and outlier coordinates by interpolating along the track."""

from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywx.functions.geo import (
    Point,
    distance_km,
    has_valid_coordinates,
    point,
    angle_difference_deg,
)
from skywx.functions.times import seconds_between, utc_date
from skywx.functions.values import call_sign
from skywx.operators.sequences import with_bounded_window_columns
from skywx.operators.tracks import filter_identified_reports, deduplicate_positions
from skywx.rules import LEG_GAP_S, MAX_SPEED_KMH
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_table
from skywx.sources.workspace import materialize, create_scratch_folder

MAX_INTERPOLATION_GAP_S = 300


def classify_positions(positions: DataFrame) -> DataFrame:
    """Add an ``outcome`` column and a ``place`` column with the original or interpolated coordinates, if usable.

    A position is ``unusable`` if it has no call sign or timestamp, and a ``repeat`` if a row with a lower ID has the
    same call sign and timestamp. Otherwise it is ``kept``, unless its coordinates are null, out of range, (0, 0), or
    imply an impossible speed to both neighbours. Those positions are ``repaired`` by interpolation if there is a kept
    fix within ``MAX_INTERPOLATION_GAP_S`` on each side, and ``lost`` if not.
    """
    time = F.col("aviation_time")
    fix = F.when(
        has_valid_coordinates(point()) & ((F.col("lat") != 0) | (F.col("lon") != 0)),
        F.struct(time, "lat", "lon"),
    )

    def seconds_to(other: Column) -> Column:
        return F.abs(seconds_between(time, other.aviation_time))

    def exceeds_max_speed(other: Column) -> Column:
        speed_kmh = (
            distance_km(point(), Point(other.lat, other.lon)) * 3600 / seconds_to(other)
        )
        return F.coalesce(
            (seconds_to(other) <= LEG_GAP_S) & (speed_kmh > MAX_SPEED_KMH), F.lit(False)
        )

    def get_neighbours(name: str, window: WindowSpec) -> list[Column]:
        return [
            F.expr(f"{func}({name}) IGNORE NULLS").over(window.orderBy(time))
            for func in ("lag", "lead")
        ]

    is_outlier = exceeds_max_speed(F.col("previous")) & exceeds_max_speed(
        F.col("following")
    )
    steps = (
        lambda _: {"fix": fix},
        lambda window: dict(
            zip(("previous", "following"), get_neighbours("fix", window))
        ),
        lambda _: {"kept": F.when(~is_outlier, F.col("fix"))},
        lambda window: dict(zip(("before", "after"), get_neighbours("kept", window))),
    )
    points = deduplicate_positions(
        filter_identified_reports(positions).select(
            "position_id", "call_sign", time, "lat", "lon"
        )
    )
    margin_s = MAX_INTERPOLATION_GAP_S + LEG_GAP_S
    windowed = with_bounded_window_columns(
        points,
        ["call_sign"],
        "aviation_time",
        *steps,
        back_s=margin_s,
        ahead_s=margin_s,
    )

    before = F.col("before")
    after = F.col("after")
    is_valid = F.col("kept").isNotNull()
    can_interpolate = (seconds_to(before) <= MAX_INTERPOLATION_GAP_S) & (
        seconds_to(after) <= MAX_INTERPOLATION_GAP_S
    )
    fraction = seconds_to(before) / (seconds_to(before) + seconds_to(after))
    interpolated = F.struct(
        (before.lat + fraction * (after.lat - before.lat)).alias("lat"),
        (
            F.pmod(
                before.lon
                + fraction * angle_difference_deg(before.lon, after.lon)
                + 180,
                360.0,
            )
            - 180
        ).alias("lon"),
    )
    outcomes = windowed.select(
        "position_id",
        F.when(is_valid, "kept")
        .when(can_interpolate, "repaired")
        .otherwise("lost")
        .alias("outcome"),
        F.when(is_valid, F.struct("lat", "lon"))
        .when(can_interpolate, interpolated)
        .alias("place"),
    )
    reject_reason = F.when(call_sign().isNull() | time.isNull(), "unusable").otherwise(
        "repeat"
    )
    return positions.join(outcomes, "position_id", "left").withColumn(
        "outcome", F.coalesce("outcome", reject_reason)
    )


def repair_tracks(positions: DataFrame, target: str) -> tuple[StoredTable, StoredTable]:
    """Write kept and repaired positions to ``archive``, and the rest to ``quarantine`` with their original values.

    Every date partition in the input is overwritten in both tables, even if a table receives no rows for that date.
    """
    routing_columns = {
        "flight_date": utc_date("aviation_time"),
        "has_place": F.col("place").isNotNull(),
    }
    classified = materialize(
        classify_positions(positions).withColumns(routing_columns), split_by="has_place"
    )
    accepted = (
        classified.where(F.col("has_place"))
        .withColumns(point("place")._asdict())
        .drop("place", "has_place")
    )
    rejected = classified.where(~F.col("has_place")).drop("place", "has_place")
    archive, quarantine = (
        StoredTable(positions.sparkSession, f"{target}/{name}", "flight_date")
        for name in ("archive", "quarantine")
    )
    quarantined_days = set(map(str, quarantine.partitions_of(rejected)))
    archive.replace(accepted, covers=lambda day: day in quarantined_days)
    archived_days = archive.last_written()
    quarantine.replace(rejected, covers=lambda day: day in archived_days)
    return archive, quarantine


def track_repair(spark: SparkSession, data_dir: str) -> DataFrame:
    """Repair the position archive and return each position's outcome, read back from the two output tables."""
    positions = read_table(spark, data_dir, "aircraft_positions")
    archive, quarantine = repair_tracks(
        positions, create_scratch_folder(spark, "tracks")
    )
    combined = archive.read().unionByName(
        quarantine.read().drop("lat", "lon"), allowMissingColumns=True
    )
    return combined.select(
        "position_id", call_sign(), "aviation_time", "outcome", "lat", "lon"
    )
