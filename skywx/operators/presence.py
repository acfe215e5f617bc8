"""Join time periods to the flights observed in a city during each period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.functions.times import QUARTER_HOUR_S, period_number
from skywx.operators.keyed_joins import join_where
from skywx.operators.tracks import filter_identified_reports


def city_reports(positions: DataFrame) -> DataFrame:
    """Return positions with a non-null city, timestamp and ``call_sign``."""
    return filter_identified_reports(positions).where(F.col("ciudad").isNotNull())


def join_flights_in_periods(
    periods: DataFrame,
    start: Column,
    end: Column,
    positions: DataFrame,
    group_cols: Sequence[str] = (),
) -> DataFrame:
    """Join each period to the call signs seen in its ``ciudad`` from ``start`` (inclusive) to ``end`` (exclusive).

    A call sign may appear more than once per period, and a null call sign marks an interval with no traffic.
    Positions are pre-aggregated to each flight's first and last timestamp per 15-minute bucket. The result is
    exact for periods of at least 15 minutes, since these cannot fall entirely between the two timestamps.
    """
    flight_intervals = (
        city_reports(positions)
        .groupBy(
            "ciudad",
            period_number("aviation_time", QUARTER_HOUR_S).alias("quarter"),
            "call_sign",
            *group_cols
        )
        .agg(
            F.min("aviation_time").alias("first_seen"),
            F.max("aviation_time").alias("last_seen"),
        )
    )
    buckets = F.sequence(
        period_number(start, QUARTER_HOUR_S), period_number(end, QUARTER_HOUR_S, -1)
    )
    overlaps = (F.col("last_seen") >= start) & (F.col("first_seen") < end)
    bucketed_periods = periods.withColumn("quarter", F.explode(buckets))
    joined = join_where(
        bucketed_periods, flight_intervals, ["ciudad", "quarter"], overlaps, "left"
    )
    return joined.select(*periods.columns, "call_sign", *group_cols)
