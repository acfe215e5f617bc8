"""Test jobs on small synthetic inputs against hand-computed results. One degree of latitude is 111.195 km."""

import math
from datetime import date

import pytest

from skywx.plans.airfield.approaches import find_go_arounds
from skywx.plans.airfield.landings import log_landings
from skywx.plans.audits.agreement import compare_weather_sources, find_misspelled_cities
from skywx.plans.delivery.enrichment import enrich_by_home_city
from skywx.plans.pairing.single_reading import interpolate_weather
from skywx.plans.pairing.tuning import compare_bands, count_lost_pairs
from skywx.plans.places.encounters import find_encounters
from skywx.plans.tracks.holding import holding_patterns
from skywx.plans.tracks.repair import repair_tracks
from skywx.plans.tracks.routes import count_routes
from skywx.sources.tables import table_path
from tests.comparison import assert_same_rows, to_tuples
from tests.samples import (
    aircraft,
    at,
    make_flight_line,
    position,
    make_weather_reading,
    make_response_body,
    table,
    weather_message,
)

KM_PER_DEGREE = 6371 * math.pi / 180
DAY = date(2025, 3, 31)
DAY_BEFORE = date(2025, 3, 30)


def test_batch_join_matches_weather_from_one_minute_before_to_30_minutes_after(spark):
    weather_messages = [
        *map(weather_message, (-61, -60, 1800, 1801)),
        weather_message(0, "Barcelona"),
    ]
    lines_df = table(
        spark,
        "flight_messages",
        [make_flight_line(0, aircraft(), aircraft(near="Tarragona"))],
    )
    enriched_df = enrich_by_home_city(
        table(spark, "weather_messages", weather_messages), lines_df
    )
    assert_same_rows(
        enriched_df.select("ciudad", "deltaT"), [("Girona", 60.0), ("Girona", -1800.0)]
    )


def test_matches_are_counted_per_time_band(spark):
    seconds = (-1801, -1800, -451, -450, -60, 0, 60, 449, 450, 899, 900, 1800, None)
    positions_df = table(spark, "aircraft_positions", map(position, seconds))
    bands_df = compare_bands(
        positions_df, table(spark, "weather_readings", [make_weather_reading(0)] * 2)
    )
    matches_by_band = {(-1800, 60): 6, (-60, 1800): 8, (0, 899): 5, (-450, 449): 5}
    assert_same_rows(
        bands_df,
        [
            ("Girona", *band, 12, n, 2 * n, n / 12)
            for band, n in matches_by_band.items()
        ],
    )


def test_lost_pairs_are_attributed_to_late_feed(spark):
    weather_messages = [
        weather_message(0, arrival=arrival) for arrival in (1800.9, 1801, 5000)
    ]
    lines = [
        make_flight_line(0, *[aircraft()] * 3, arrival=60.9),
        make_flight_line(0, *[aircraft()] * 5, arrival=61),
    ]
    lost_pairs_df = count_lost_pairs(
        table(spark, "weather_messages", weather_messages),
        table(spark, "flight_messages", lines),
    )
    assert_same_rows(lost_pairs_df, [("Girona", DAY, 24, 3, 5, 6, 10)])


def test_misspelled_cities_map_to_canonical_names(spark):
    positions = [
        position(0, ciudad=city)
        for city in ("Girona", "GIRONA ", "GIRONA ", "Gerona", None)
    ]
    readings = [make_weather_reading(0, city) for city in ("GIRONA ", "reus", "Reus")]
    reference_dfs = table(spark, "airports", [{"ciudad": "Girona"}]), table(
        spark, "poll_cities", [{"ciudad": "Reus"}]
    )
    archive_dfs = table(spark, "aircraft_positions", positions), table(
        spark, "weather_readings", readings
    )
    expected = [
        ("GIRONA ", "Girona", 2, 1),
        ("Gerona", None, 1, 0),
        ("reus", "Reus", 0, 1),
    ]
    assert_same_rows(find_misspelled_cities(*archive_dfs, *reference_dfs), expected)


def test_source_comparison_uses_latest_record_per_timestamp(spark):
    polls = [
        (200, 0, 99.0),
        (200, 0, 12.0),
        (200, 900, 20.0),
        (200, 1800, 0.0),
        (500, 2700, 0.0),
    ]
    responses = [
        {
            "ciudad": "Girona",
            "status": status,
            "polled_at": at(index),
            "body": make_response_body(second, temperature),
        }
        for index, (status, second, temperature) in enumerate(polls)
    ]
    messages = [
        weather_message(0),
        weather_message(900, wind=13),
        weather_message(2700),
        weather_message(3600),
    ]
    source_dfs = table(spark, "weather_responses", responses), table(
        spark, "weather_messages", messages
    )
    assert_same_rows(
        compare_weather_sources(*source_dfs), [("Girona", 2, 1, 2, 4.0, 1.5)]
    )


def test_holding_pattern_requires_330_degree_turn_over_valid_steps(spark, tmp_path):
    def generate_flight(
        call_sign, courses, step_km=2.0, interval_s=60, alt_baro=5000.0
    ):
        lat = lon = 0.0
        for index, course in enumerate([0, *courses]):
            lat += step_km / KM_PER_DEGREE * math.cos(math.radians(course))
            lon += step_km / KM_PER_DEGREE * math.sin(math.radians(course))
            yield position(index * interval_s, call_sign, lat, lon, alt_baro)

    square_courses = [0, 90, 180, 270, 360]
    flights = [
        generate_flight("SQUARE", square_courses, interval_s=600),
        generate_flight("LEFT", [0, -110, -220, -331]),
        generate_flight("ALMOST", [0, 110, 220, 329]),
        generate_flight("ZIGZAG", [0, 170, 0, 170, 0]),
        generate_flight("TINY", square_courses, step_km=0.49),
        generate_flight("HUGE", square_courses, step_km=30.1),
        generate_flight("TAXI", square_courses, alt_baro=None),
        generate_flight("GAPS", square_courses, interval_s=601),
    ]
    positions_df = table(
        spark, "aircraft_positions", [row for flight in flights for row in flight]
    )
    positions_df.write.parquet(table_path(str(tmp_path), "aircraft_positions"))
    actual = sorted(
        to_tuples(
            holding_patterns(spark, str(tmp_path)).select(
                "call_sign", "counted_steps", "swing_deg"
            )
        )
    )
    assert actual == [
        ("LEFT", 4, pytest.approx(331, abs=0.01)),
        ("SQUARE", 5, pytest.approx(360, abs=0.01)),
    ]


@pytest.mark.parametrize("crowd", [128, 1])
def test_encounters_respect_time_distance_and_altitude_thresholds(spark, crowd):
    # Each tuple holds the second aircraft's offsets from the first (seconds, km, feet), then the first aircraft's altitude.
    pairs = [
        (-10, 4.9, 999, 3000),
        (11, 0, 0, 5000),
        (0, 5.1, 0, 5000),
        (0, 0, 1000, 5000),
        (0, 0, 1, 2999),
    ]
    rows = [
        position(0, "EAST", 0.0, 179.99),
        position(0, "WEST", 0.0, -179.99),
        position(5, "WEST", 0.0, -179.98),
    ]
    for lon, (offset_s, offset_km, offset_ft, altitude) in enumerate(pairs):
        rows.append(position(0, f"A{lon}", 40.0, lon, altitude))
        rows.append(
            position(
                offset_s,
                f"B{lon}",
                40 + offset_km / KM_PER_DEGREE,
                lon,
                altitude + offset_ft,
            )
        )
    assert_same_rows(
        find_encounters(table(spark, "aircraft_positions", rows), crowd),
        [
            ("A0", "B0", DAY_BEFORE, 1, at(-10), 4.9, 999.0),
            ("EAST", "WEST", DAY, 2, at(0), 0.02 * KM_PER_DEGREE, 0.0),
        ],
    )


def test_routes_count_legs_with_low_altitude_endpoints_at_distinct_airports(spark):
    def make_leg(call_sign, start_s, duration_s, end_lat=41.0, end_ft=1999.0):
        return [
            position(start_s, call_sign, 40.0, alt_baro=None),
            position(start_s + duration_s, call_sign, end_lat, alt_baro=end_ft),
        ]

    valid_rows = (
        make_leg("A", 0, 100)
        + make_leg("A", 701, 200)
        + make_leg("B", 0, 301)
        + make_leg("C", 0, 600, 41 + 4.9 / KM_PER_DEGREE)
    )
    excluded_rows = (
        make_leg("D", 0, 601)
        + make_leg("E", 0, 9, 41 + 5.1 / KM_PER_DEGREE)
        + make_leg("F", 0, 9, end_ft=2000.0)
    )
    excluded_rows += make_leg("G", 0, 9, end_lat=40.0)
    airports_df = table(
        spark,
        "airports",
        [{"ciudad": "X", "lat": lat, "lon": 2.0} for lat in (40.0, 41.0, 41.0)],
    )
    routes_df = count_routes(
        table(spark, "aircraft_positions", valid_rows + excluded_rows), airports_df
    )
    assert_same_rows(routes_df, [(1, 3, 4, 3, 100, 250.5)])


def test_weather_is_interpolated_between_complete_readings_within_30_minutes(spark):
    readings = [
        make_weather_reading(0, temperature=99.0, arrival=1),
        make_weather_reading(0, temperature=10.0, wind=0.0, arrival=2),
        make_weather_reading(900, temperature=None),
        make_weather_reading(2000, temperature=20.0, wind=40.0),
    ]
    positions_df = table(
        spark, "aircraft_positions", map(position, (0, 199, 200, 1800, 1801, 2001))
    )
    interpolated_df = interpolate_weather(
        positions_df, table(spark, "weather_readings", readings)
    ).drop("ciudad", "before_time")
    assert_same_rows(
        interpolated_df,
        [(1, at(0), 10.0, 0.0), (3, at(2000), 11.0, 4.0), (4, at(2000), 19.0, 36.0)],
    )


def make_radar_track(track_id, heights, lat_step=0.001, lat=40.0):
    common_fields = {"airport_id": 1, "track_id": track_id, "lon": 2.0}
    return [
        {
            **common_fields,
            "point_time": at(10 * index),
            "lat": lat + index * lat_step,
            "height_ft": height,
        }
        for index, height in enumerate(heights)
    ]


def winds(spark, *rows):
    columns = ("airport_id", "wind_time", "direction_deg", "velocidad_viento")
    return table(
        spark,
        "airport_winds",
        [dict(zip(columns, (1, at(second), *wind))) for second, *wind in rows],
    )


def test_go_around_requires_mid_track_descent_and_climb_near_airport(spark):
    points = [
        *make_radar_track(1, [1000, 500, 500, 1000, 501, 1200, 0, 1500, 300, 0, 0]),
        *make_radar_track(2, [0, 1000, 100, 1000]),
        *make_radar_track(3, [1000, 100, 999]),
        *make_radar_track(4, [1000, 100, 1000], lat=40.05),
    ]
    airports_df = table(spark, "airports", [{"ciudad": "X", "lat": 40.0, "lon": 2.0}])
    winds_df = winds(spark, (-3590, 10.0, 5.0), (60, 20.0, 6.0), (60, None, 7.0))
    assert_same_rows(
        find_go_arounds(
            table(spark, "radar_points", points), airports_df, winds_df
        ).drop("airport_id"),
        [
            (1, 1, at(10), 500.0, 50, 10.0, 5.0),
            (1, 2, at(60), 0.0, 30, None, 7.0),
            (2, 1, at(20), 100.0, None, None, None),
        ],
    )


def test_landing_log_matches_runway_by_course_and_computes_crosswind(spark, tmp_path):
    points = [
        *make_radar_track(1, [200, 100, 0, 0]),
        *make_radar_track(2, [200, 100, 0], lat_step=-0.001),
        *make_radar_track(3, [200, 100, 0], lat_step=0),
        *make_radar_track(4, [100, 0]),
        *make_radar_track(5, [200, 100, 0, 100]),
    ]
    runways_df = table(
        spark,
        "runways",
        [
            {"airport_id": 1, "heading_deg": heading}
            for heading in (10, 360, 0, 201, None)
        ],
    )
    landing_log = log_landings(
        table(spark, "radar_points", points),
        runways_df,
        winds(spark, (0, 240.0, 20.0)),
        str(tmp_path),
    )
    assert_same_rows(
        landing_log.read().drop("airport_id", "landing_date"),
        [
            (1, at(20), 2, 1, -10.0, 10 * math.sqrt(3)),
            *[(track_id, at(20), None, 1, None, None) for track_id in (2, 3)],
        ],
    )


def test_tracks_are_repaired_across_midnight_and_antimeridian(spark, tmp_path):
    rows = [
        position(-300, lat=10.0, lon=179.9),
        position(0, lat=50.0, lon=50.0),
        position(0, lat=10.1, lon=180.0),
        position(300, lat=10.2, lon=-179.7),
        position(400, lat=0.0, lon=0.0),
        position(700, lat=10.6, lon=-179.7),
        position(710, lat=None),
        position(1011, lat=10.7, lon=-179.7),
        position(0, flight="00000000"),
    ]
    output_tables = repair_tracks(
        table(spark, "aircraft_positions", rows), str(tmp_path)
    )
    archive_df, quarantine_df = (
        output_table.read().select("position_id", "outcome", "lat", "lon")
        for output_table in output_tables
    )
    unchanged_rows = [
        (
            position_id,
            "kept",
            rows[position_id - 1]["lat"],
            rows[position_id - 1]["lon"],
        )
        for position_id in (1, 4, 6, 8)
    ]
    assert_same_rows(
        archive_df,
        [*unchanged_rows, (2, "repaired", 10.1, -179.9), (5, "repaired", 10.3, -179.7)],
    )
    assert_same_rows(
        quarantine_df,
        [
            (3, "repeat", 10.1, 180.0),
            (7, "lost", None, 2.0),
            (9, "unusable", 41.0, 2.0),
        ],
    )
