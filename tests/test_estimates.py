"""Tests comparing approximate aggregates with exact results."""

import math
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from skywx.plans.audits.lateness import ingest_delay_percentiles
from skywx.plans.traffic.sketches import (
    distinct_flights_approx,
    estimate_flights,
    store_sketches,
)
from tests.brute_force import call_sign, load
from tests.comparison import to_tuples


def test_sketches_estimate_distinct_flights_at_every_grouping_level(spark, awkward_dir):
    groups = defaultdict(list)
    for row in load(awkward_dir, "aircraft_positions"):
        if row["ciudad"] is not None and row["aviation_time"] and call_sign(row):
            for city in (row["ciudad"], None):
                for day in (row["aviation_time"].date(), None):
                    groups[city, day].append(call_sign(row))
    estimates = to_tuples(distinct_flights_approx(spark, awkward_dir))
    assert len(estimates) == len(groups)
    for city, day, position_count, flights_estimate in estimates:
        assert position_count == len(groups[city, day])
        assert flights_estimate == pytest.approx(
            len(set(groups[city, day])), rel=0.05, abs=2
        )


def test_sketches_are_accurate_at_high_cardinality(spark, tmp_path):
    positions = spark.range(400_000).select(
        F.lit("Girona").alias("ciudad"),
        (F.col("id") % 250_000).cast("string").alias("flight"),
        F.timestamp_seconds("id").alias("aviation_time"),
    )
    total = estimate_flights(store_sketches(positions, str(tmp_path)).read()).agg(
        F.max("flights_estimate")
    )
    assert to_tuples(total) == [(pytest.approx(250_000, rel=0.03),)]


def test_delay_percentiles_are_observed_values_within_rank_tolerance(
    spark, awkward_dir
):
    groups = defaultdict(list)
    sources = [
        ("flights", "aircraft_positions", "aviation_time"),
        ("weather", "weather_readings", "weather_time"),
    ]
    for feed, table_name, time_col in sources:
        for row in load(awkward_dir, table_name):
            if row[time_col]:
                groups[feed, row[time_col].date()].append(
                    math.floor((row["ingest_time"] - row[time_col]).total_seconds())
                )
    estimates = to_tuples(ingest_delay_percentiles(spark, awkward_dir))
    assert len(estimates) == len(groups)
    for feed, day, record_count, max_delay, *percentiles in estimates:
        delays = groups[feed, day]
        assert (record_count, max_delay) == (len(delays), max(delays))
        for quantile, value in zip((0.5, 0.95, 0.99), percentiles, strict=True):
            assert value in delays
            assert (
                sum(delay < value for delay in delays)
                <= (quantile + 0.005) * record_count
            )
            assert (
                sum(delay <= value for delay in delays)
                >= (quantile - 0.005) * record_count
            )
