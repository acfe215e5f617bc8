"""Test track simplification against a recursive Douglas-Peucker reference implementation."""

from skywx.plans.tracks.simplification import simplify_tracks, track_simplification
from tests.brute_force import (
    call_sign,
    km,
    load_legs_with_coordinates,
    get_valid_coordinates,
)
from tests.comparison import assert_same_rows
from tests.samples import position, table


def reference_douglas_peucker(segment):
    first, *interior, last = segment

    def compute_error_km(row):
        fraction = (row["aviation_time"] - first["aviation_time"]) / (
            last["aviation_time"] - first["aviation_time"]
        )
        delta_lon = -((first["lon"] - last["lon"] + 180) % 360 - 180)
        delta_lat = last["lat"] - first["lat"]
        return km(
            get_valid_coordinates(row),
            (first["lat"] + delta_lat * fraction, first["lon"] + delta_lon * fraction),
        )

    if (
        not interior
        or compute_error_km(farthest := max(interior, key=compute_error_km)) <= 1
    ):
        return []
    split_idx = segment.index(farthest)
    return [
        *reference_douglas_peucker(segment[: split_idx + 1]),
        farthest,
        *reference_douglas_peucker(segment[split_idx:]),
    ]


def simplify_leg(leg):
    rows = leg if len(leg) == 1 else [leg[0], *reference_douglas_peucker(leg), leg[-1]]
    start = leg[0]["aviation_time"]
    return [
        (
            row["position_id"],
            call_sign(row),
            start,
            row["aviation_time"],
            *get_valid_coordinates(row),
        )
        for row in rows
    ]


def test_track_simplification_matches_recursive_reference(spark, awkward_dir):
    expected = [
        row
        for leg in load_legs_with_coordinates(awkward_dir)
        for row in simplify_leg(leg)
    ]
    assert_same_rows(track_simplification(spark, awkward_dir), expected)


def test_leg_too_long_for_one_task_matches_reference(spark):
    lats = [min(n, 20, 70 - n) * 0.013 + (n == 47) * 0.02 for n in range(60)]
    leg = [
        position(n * 300, lat=lat, lon=(n / 10 + 357) % 360 - 180, position_id=n)
        for n, lat in enumerate(lats)
    ]
    simplified = simplify_tracks(
        table(spark, "aircraft_positions", leg), max_stretch_s=4000
    )
    assert 4 <= len(simplify_leg(leg)) < 10
    assert_same_rows(simplified, simplify_leg(leg))
