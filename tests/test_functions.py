"""Tests for column expressions."""

from datetime import date
from random import Random

import pytest
from pyspark.sql import functions as F

from skywx.functions.cities import closest_city, preferred_city
from skywx.functions.geo import Point, bearing_deg, distance_km, angle_difference_deg
from skywx.functions.times import (
    period_start,
    seconds_between,
    utc_date,
    format_utc_timestamp,
)
from skywx.functions.values import call_sign, wind_class
from skywx.operators.airports import with_home_city
from skywx.plans.places.home_cities import assign_cities
from skywx.rules import HOME_AIRPORTS
from skywx.schemas import TABLES
from tests import brute_force
from tests.comparison import assert_same_rows, to_tuples
from tests.samples import at, create_df

COORDINATE_PAIR_SCHEMA = "a DOUBLE, b DOUBLE, c DOUBLE, d DOUBLE"
START, END = ("a", "b"), ("c", "d")


def between(spark, geo_func, pairs):
    pairs_df = create_df(
        spark, COORDINATE_PAIR_SCHEMA, [(*start, *end) for start, end in pairs]
    )
    return [
        value
        for (value,) in to_tuples(
            pairs_df.select(
                geo_func(Point(*map(F.col, START)), Point(*map(F.col, END)))
            )
        )
    ]


def test_distance_matches_chord_based_reference_worldwide(spark):
    rng = Random(1)
    coordinates = [(rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)]
    pairs = [
        *zip(coordinates, coordinates[1:]),
        ((90.0, 0.0), (89.0, 170.0)),
        ((10.0, 179.9), (10.0, -179.9)),
    ]
    assert between(spark, distance_km, pairs) == pytest.approx(
        [brute_force.km(*pair) for pair in pairs], abs=1e-6
    )


def test_distance_handles_identical_antipodal_and_null_coordinates(spark):
    pairs = [
        ((41.3, 2.1), (41.3, 2.1)),
        ((41.3, 2.1), (-41.3, -177.9)),
        ((None, 2.1), (41.3, 2.1)),
    ]
    assert between(spark, distance_km, pairs) == [
        0.0,
        pytest.approx(20015.087, abs=1e-3),
        None,
    ]


def test_bearing_is_clockwise_from_north(spark):
    end_points = [(1.0, 179.5), (0.0, -179.5), (-1.0, 179.5), (0.0, 178.0)]
    assert between(
        spark, bearing_deg, [((0.0, 179.5), end) for end in end_points]
    ) == pytest.approx([0, 90, 180, 270])


def test_angle_difference_returns_shortest_signed_rotation(spark):
    bearings = create_df(
        spark, "a INT, b INT", [(350, 10), (10, 350), (0, 180), (180, 0)]
    )
    assert to_tuples(bearings.select(angle_difference_deg(F.col("a"), F.col("b")))) == [
        (20,),
        (-20,),
        (180,),
        (180,),
    ]


def test_preferred_city_can_differ_from_closest_city(spark):
    cases = {
        (3, 4, 1): ("Barcelona", "Tarragona"),
        (1, 1, 2): ("Barcelona", "Girona"),
        (1, 2, 1): ("Barcelona", "Tarragona"),
        (1, 1, 1): ("Tarragona", "Tarragona"),
        (3, 1, 2): ("Girona", "Girona"),
        (-1, 0, 0): ("Barcelona", "Barcelona"),
    }
    distances = {city: F.col(city) for city in HOME_AIRPORTS}
    df = create_df(spark, "Barcelona INT, Girona INT, Tarragona INT", cases)
    actual_df = df.select(preferred_city(distances), closest_city(distances))
    assert to_tuples(actual_df) == list(cases.values())


def test_assign_cities_uses_supplied_distances_and_ignores_coordinates(spark):
    rows = [
        (1, *HOME_AIRPORTS["Tarragona"], 10.0, 50.0, 120.0, "Barcelona"),
        (2, *HOME_AIRPORTS["Girona"], 120.0, 70.0, 30.0, "Tarragona"),
        (2, None, None, None, 1.0, 2.0, "Girona"),
        (3, None, None, None, None, None, "Tarragona"),
    ]
    assert (
        to_tuples(
            assign_cities(
                create_df(
                    spark, TABLES["aircraft_distances"], [row[:-1] for row in rows]
                )
            )
        )
        == rows
    )


def test_with_home_city_maps_airports_to_own_city_and_propagates_nulls(spark):
    coordinates_df = create_df(
        spark, "lat DOUBLE, lon DOUBLE", [*HOME_AIRPORTS.values(), (None, 2.0)]
    )
    assert_same_rows(
        with_home_city(coordinates_df).select(
            "ciudad", F.round("distance_to_barcelona", 4)
        ),
        [
            ("Barcelona", 0.0),
            ("Girona", 61.8807),
            ("Tarragona", 117.8724),
            (None, None),
        ],
    )


def test_time_functions_floor_timestamps_and_use_utc(spark):
    df = create_df(spark, "a TIMESTAMP, b TIMESTAMP", [(at(-0.001), at(60.999))])
    assert to_tuples(
        df.select(
            utc_date("a"),
            format_utc_timestamp("a"),
            period_start("a", 900),
            seconds_between("a", "b"),
        )
    ) == [(date(2025, 3, 30), "2025-03-30 23:59:59", at(-900), 61)]


def test_call_sign_trims_padding_and_nulls_blanks_and_placeholders(spark):
    flights = create_df(
        spark,
        "flight STRING",
        [(" ab 1  ",), ("00000000",), ("0000000",), ("   ",), (None,)],
    )
    assert to_tuples(flights.select(call_sign())) == [
        ("ab 1",),
        (None,),
        ("0000000",),
        (None,),
        (None,),
    ]


def test_wind_class_lower_bounds_are_inclusive(spark):
    wind_speeds = create_df(
        spark, "wind DOUBLE", [(19.9,), (20.0,), (39.9,), (40.0,), (None,)]
    )
    classes = [
        name for (name,) in to_tuples(wind_speeds.select(wind_class(F.col("wind"))))
    ]
    assert classes == ["light", "moderate", "moderate", "high", None]
