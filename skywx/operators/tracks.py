"""Build tracks (a call sign's positions in time order) and legs (single flights) from the position archive."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.functions.geo import distance_km, has_valid_coordinates, point
from skywx.functions.times import seconds_between
from skywx.functions.values import call_sign
from skywx.operators.airports import AT_AIRPORT_KM, is_near_ground, with_nearest_airport
from skywx.operators.ranking import first_per_group
from skywx.operators.sequences import (
    Measure,
    join_sessions,
    aggregate_session_periods,
    summarize_sessions,
    with_previous,
)
from skywx.rules import LEG_GAP_S

LEG_KEY = ("call_sign", "start_time")


def filter_identified_reports(reports: DataFrame) -> DataFrame:
    """Add ``call_sign`` and keep the reports with a non-null call sign and timestamp."""
    with_call_sign = reports.select("*", call_sign())
    return with_call_sign.where(
        F.col("call_sign").isNotNull() & F.col("aviation_time").isNotNull()
    )


def filter_valid_positions(positions: DataFrame) -> DataFrame:
    """Return positions with a call sign, timestamp and valid coordinates, without deduplicating."""
    return filter_identified_reports(positions).where(has_valid_coordinates(point()))


def deduplicate_positions(positions: DataFrame) -> DataFrame:
    """Deduplicate identified positions by call sign and timestamp, keeping the lowest id."""
    # Put the timestamp first because it resolves most sort comparisons on its own.
    return first_per_group(positions, ["aviation_time", "call_sign"], ["position_id"])


def get_track_points(positions: DataFrame) -> DataFrame:
    """Return valid positions, deduplicated to one per call sign and second."""
    return deduplicate_positions(filter_valid_positions(positions))


def with_previous_point(points: DataFrame, *value_cols: str) -> DataFrame:
    """Add a ``previous`` struct with the preceding point's timestamp and ``value_cols``, null at the start of a leg."""
    return with_previous(points, ["call_sign"], "aviation_time", value_cols, LEG_GAP_S)


def with_step_metrics(points: DataFrame) -> DataFrame:
    """Add ``previous`` and metrics relative to that point: ``step_s``, ``step_km``, ``speed_kmh`` and ``climb_fpm``."""
    delta_cols = {
        "step_s": seconds_between("previous.aviation_time", "aviation_time"),
        "step_km": distance_km(point("previous"), point()),
    }
    rate_cols = {
        "speed_kmh": F.col("step_km") * 3600 / F.col("step_s"),
        "climb_fpm": (F.col("alt_baro") - F.col("previous.alt_baro"))
        * 60
        / F.col("step_s"),
    }
    return (
        with_previous_point(points, "lat", "lon", "alt_baro")
        .withColumns(delta_cols)
        .withColumns(rate_cols)
    )


def leg_endpoint_measures(*value_cols: Column | str) -> dict[str, Measure]:
    """Build measures for ``value_cols`` at a leg's ``first`` and ``last`` point, as structs. The lowest id wins ties."""

    def build_sort_struct(tiebreaker: Column) -> Column:
        return F.struct("aviation_time", tiebreaker.alias("precedence"), *value_cols)

    return {
        "first": (F.min, build_sort_struct(F.col("position_id"))),
        "last": (F.max, build_sort_struct(F.bitwise_not("position_id"))),
    }


def get_leg_endpoints(positions: DataFrame, *value_cols: str) -> DataFrame:
    """Return one row per leg, with ``call_sign``, ``start_time``, ``end_time`` and ``value_cols`` at both endpoints.

    Duplicates do not affect the result, so unlike :func:`summarize_legs` this needs no deduplication shuffle first.
    """
    measures = leg_endpoint_measures(*value_cols) if value_cols else {}
    return summarize_sessions(
        filter_valid_positions(positions),
        ["call_sign"],
        "aviation_time",
        LEG_GAP_S,
        **measures,
    )


def summarize_legs(points: DataFrame, **measures: Measure) -> DataFrame:
    """Return one row per leg, with ``call_sign``, ``start_time``, ``end_time``, ``positions`` and the named measures."""
    count = (F.sum, F.lit(1))
    return summarize_sessions(
        points, ["call_sign"], "aviation_time", LEG_GAP_S, positions=count, **measures
    )


def aggregate_leg_chunks(points: DataFrame, *aggregates: Column) -> DataFrame:
    """Aggregate track points by leg and 10-minute period (``piece``). Each period holds at most 600 points."""
    return aggregate_session_periods(
        points, ["call_sign"], "aviation_time", LEG_GAP_S, *aggregates
    )


def join_legs(points: DataFrame, legs: DataFrame) -> DataFrame:
    """Join each point to its leg, dropping points with no match in ``legs``."""
    return join_sessions(points, legs, ["call_sign"], "aviation_time", LEG_GAP_S)


def with_airport_at(
    legs: DataFrame, endpoint_col: str, airports: DataFrame, output_col: str
) -> DataFrame:
    """Add ``output_col`` with the airport at the ``endpoint_col`` struct's position, or null if it is not at one."""
    endpoints = legs.withColumns(
        {"lat": F.col(f"{endpoint_col}.lat"), "lon": F.col(f"{endpoint_col}.lon")}
    )
    airport = F.when(
        is_near_ground(F.col(f"{endpoint_col}.alt_baro")), F.col("airport")
    )
    return with_nearest_airport(endpoints, airports, max_km=AT_AIRPORT_KM).select(
        *legs.columns, airport.alias(output_col)
    )


def find_landed_legs(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the legs that end at an ``airport``, with their ``end_time`` and ``last`` point."""
    legs = get_leg_endpoints(positions, "lat", "lon", "alt_baro").drop("first")
    return with_airport_at(legs, "last", airports, "airport").where(
        F.col("airport").isNotNull()
    )
