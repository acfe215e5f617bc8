"""Test time-ordered operators and exact ranking. Splitting a key into blocks must not affect the results."""

import math
import statistics
from itertools import accumulate, pairwise
from random import Random

import pytest
from pyspark.sql import functions as F

from skywx.operators.ranking import (
    exact_median,
    exact_percentile,
    first_per_group,
    value_ranks,
)
from skywx.operators.sequences import (
    BLOCK_S,
    summarize_runs,
    summarize_sessions,
    summarize_steps,
    with_previous,
)
from skywx.plans.tracks.repair import classify_positions
from tests.comparison import assert_same_rows, get_physical_plan, to_tuples
from tests.samples import at, create_df, position, table

GAP_S = 600


@pytest.fixture(scope="module")
def series():
    """(second, flag) pairs with many gaps, followed by a continuous run spanning several blocks."""
    rng = Random(1)
    with_gaps = list(
        accumulate(rng.choice([1, 599, 600, 601, 5000]) for _ in range(400))
    )
    continuous = range(with_gaps[-1] + GAP_S, with_gaps[-1] + 3 * BLOCK_S, GAP_S)
    return [(second, rng.random() < 0.8) for second in with_gaps] + [
        (second, True) for second in continuous
    ]


@pytest.fixture(scope="module")
def rows(spark, series):
    return create_df(
        spark,
        "key INT, time TIMESTAMP, flag BOOLEAN",
        [(1, at(second), flag) for second, flag in series],
    )


def reference_runs(series):
    runs, prev_second = [], -math.inf
    for second, flag in series:
        if flag and second - prev_second > GAP_S:
            runs.append([])
        if flag:
            runs[-1].append(at(second))
        prev_second = second if flag else -math.inf
    return [(1, run[0], run[-1], len(run)) for run in runs]


def test_previous_rows_are_found_across_blocks(rows, series):
    seconds = [-math.inf, *(second for second, _ in series)]
    assert_same_rows(
        with_previous(rows, ["key"], "time", [], GAP_S).select("time", "previous.time"),
        [
            (at(current), at(prev) if current - prev <= GAP_S else None)
            for prev, current in pairwise(seconds)
        ],
    )


def test_sessions_split_only_when_gap_exceeds_limit(rows, series):
    sessions = summarize_sessions(rows, ["key"], "time", GAP_S, size=(F.sum, F.lit(1)))
    assert_same_rows(sessions, reference_runs([(second, True) for second, _ in series]))


def test_runs_split_on_gap_or_false_condition(rows, series):
    assert_same_rows(
        summarize_runs(
            rows, ["key"], "time", F.col("flag"), GAP_S, size=(F.sum, F.lit(1))
        ),
        reference_runs(series),
    )


def test_steps_between_numbers_are_measured_across_blocks(spark):
    numbers = [
        (1, n) for n in (-1, 0, 0, 1, 65_535, 65_536, 65_538, 10**12, None)
    ] + [(2, 5), (2, 5), (3, None)]
    assert_same_rows(
        summarize_steps(
            create_df(spark, "key INT, n BIGINT", numbers), ["key"], F.col("n")
        ),
        [
            (1, -1, 10**12, 7, 10**12 - 65_538, 3),
            (2, 5, 5, 1, None, 0),
            (3, None, None, 0, None, 0),
        ],
    )


def test_percentiles_and_medians_are_exact(spark):
    rng = Random(2)
    groups = {
        size: sorted(float(rng.randrange(-50, 50)) for _ in range(size))
        for size in (1, 2, 10, 11, 30, 500)
    }
    values = create_df(
        spark,
        "size INT, x DOUBLE",
        [(size, x) for size, group in groups.items() for x in group],
    )
    assert_same_rows(
        value_ranks(values, ["size"], "x", 7)
        .groupBy("size")
        .agg(exact_percentile("x", 10), exact_median("x")),
        [
            (size, group[math.ceil(size / 10) - 1], statistics.median(group))
            for size, group in groups.items()
        ],
    )


def test_first_per_group_deduplicates_before_shuffle(spark):
    deduplicated = first_per_group(
        spark.range(10_000).withColumn("key", F.col("id") > 2), ["key"], ["id"]
    )
    _, pre_shuffle_plan = get_physical_plan(deduplicated).split("Exchange")
    assert "WindowGroupLimit" in pre_shuffle_plan
    assert sorted(to_tuples(deduplicated)) == [(0, False), (3, True)]


def test_long_track_is_classified_across_blocks_without_repeating_sorts_or_distances(
    spark,
):
    seconds = range(BLOCK_S - 5003, BLOCK_S + 5003)
    bad_lats = {0: None, 1: 60.0, 3: 91.0}
    track = [position(second, lat=bad_lats.get(second % 5, 41.0)) for second in seconds]
    classified = classify_positions(table(spark, "aircraft_positions", track))
    plan = get_physical_plan(classified)
    expected = [
        (at(second), "repaired" if second % 5 in bad_lats else "kept", 41.0)
        for second in seconds
    ]
    assert_same_rows(
        classified.select("aviation_time", "outcome", "place.lat"), expected
    )
    assert (plan.count("Sort [call_sign"), plan.count("ASIN(")) == (1, 2)
