"""Test the models on holdout days and on synthetic data with known results."""

import math
import statistics
from collections import Counter
from datetime import timedelta
from random import Random

import pytest
from pyspark.sql import functions as F

from skywx.models.anomalies import score_flights, unusual_flight_scores
from skywx.models.category import category_classifier, classify_legs
from skywx.models.corridors import approach_corridor_clusters, find_corridors
from skywx.models.destination import destination_prediction, predict_destinations
from skywx.models.landing import estimate_landings, time_to_landing
from skywx.models.training import DEFAULT_CUTOFF
from skywx.models.weather import (
    forecast_high_wind,
    forecast_temperature,
    high_wind_forecast,
    temperature_forecast,
)
from skywx.sources.tables import read_table
from tests.brute_force import (
    call_sign,
    km,
    load,
    load_legs_with_coordinates,
    get_valid_coordinates,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.samples import at, position, make_weather_reading, table

HOUR = timedelta(hours=1)


@pytest.fixture(scope="module")
def later_legs(training_dir):
    return [
        leg
        for leg in load_legs_with_coordinates(training_dir)
        if leg[0]["aviation_time"] >= DEFAULT_CUTOFF
    ]


def key_of(leg):
    return call_sign(leg[0]), leg[0]["aviation_time"]


def get_remaining_seconds(row, leg):
    return int((leg[-1]["aviation_time"] - row["aviation_time"]).total_seconds())


def build_holdout_examples(data_dir, column):
    """Return (city, time, value, value one hour later) for readings at or after the cutoff."""
    readings = sorted(
        load(data_dir, "weather_readings"),
        key=lambda row: (row["ingest_time"], row["reading_id"]),
    )
    values = {(row["ciudad"], row["weather_time"]): row[column] for row in readings}
    valid = {
        key: value
        for key, value in values.items()
        if None not in (*key, value) and key[1] >= DEFAULT_CUTOFF
    }
    return [
        (city, t, value, valid[city, t + HOUR])
        for (city, t), value in valid.items()
        if (city, t + HOUR) in valid
    ]


def mean_error(pairs):
    return statistics.fmean(abs(predicted - actual) for predicted, actual in pairs)


def test_temperature_forecast_beats_persistence_baseline(spark, training_dir):
    rows = to_tuples(temperature_forecast(spark, training_dir))
    assert_same_rows(
        [row[:4] for row in rows], build_holdout_examples(training_dir, "temperatura")
    )
    _, _, current, actual, predicted = zip(*rows)
    assert mean_error(zip(predicted, actual)) <= 0.7 * mean_error(zip(current, actual))


def test_high_wind_forecast_ranks_windy_hours_above_calm_hours(spark, training_dir):
    rows = to_tuples(high_wind_forecast(spark, training_dir))
    examples = build_holdout_examples(training_dir, "velocidad_viento")
    assert_same_rows(
        [row[:3] for row in rows],
        [(city, time, actual >= 40) for city, time, _, actual in examples],
    )
    windy, calm = (
        [prob for _, _, is_windy, prob in rows if is_windy is label]
        for label in (True, False)
    )
    assert all(0 <= prob <= 1 for prob in windy + calm)
    assert statistics.fmean(a > b for a in windy for b in calm) >= 0.9


@pytest.mark.parametrize(
    ("forecast", "output"),
    [(forecast_temperature, "predicted"), (forecast_high_wind, "probability")],
)
def test_forecast_does_not_leak_future_readings(spark, training_dir, forecast, output):
    readings = read_table(spark, training_dir, "weather_readings")
    is_past = F.col("weather_time") <= DEFAULT_CUTOFF + 2 * HOUR
    perturbed = readings.withColumns(
        {
            name: F.when(is_past, F.col(name)).otherwise(F.col(name) + 3)
            for name in ("temperatura", "velocidad_viento")
        }
    )
    expected, actual = (
        to_tuples(
            forecast(df)
            .predictions.where(is_past)
            .select("ciudad", "weather_time", output)
        )
        for df in (readings, perturbed)
    )
    assert_same_rows(actual, expected)


@pytest.fixture(scope="module")
def daily_cycle(spark):
    """Three days of readings on a daily sine wave, with a gap, a spike, a correction and invalid rows."""

    def make_cyclic_reading(second):
        wave = math.sin(2 * math.pi * second / 86_400)
        return make_weather_reading(
            second, temperature=15 + 6 * wave, wind=30 + 20 * wave
        )

    rows = [
        make_cyclic_reading(second)
        for second in range(-2 * 86_400, 86_400, 900)
        if not 9000 < second < 15_000
    ]
    edge_cases = [
        make_weather_reading(-900 * 50, temperature=80.0, arrival=0),
        make_weather_reading(None),
        make_weather_reading(0, None),
        make_weather_reading(1, wind=None),
    ]
    return table(spark, "weather_readings", [*rows, *rows[:20], *edge_cases])


def test_temperature_forecast_learns_daily_cycle(daily_cycle):
    metrics = forecast_temperature(daily_cycle, at(0)).quality
    assert metrics["mean_error"] < 0.2 * metrics["no_change_error"]


def test_high_wind_forecast_learns_daily_cycle(daily_cycle):
    assert forecast_high_wind(daily_cycle, at(0)).quality["area_under_roc"] > 0.98


def test_temperature_forecast_falls_back_to_persistence_without_training_data(
    daily_cycle,
):
    backtest = forecast_temperature(
        daily_cycle.where(F.col("weather_time") >= at(0)), at(0)
    )
    assert (
        backtest.model is None
        and backtest.quality["mean_error"] == backtest.quality["no_change_error"]
    )


@pytest.fixture(scope="module")
def slow_and_fast_arrivals(spark):
    """Light and large aircraft landing at (0, 0) on two days, with some null categories and invalid reports."""
    rows = [position(None), position(0, None), position(0, "TST0", lat=None)]
    for flight_number in range(40):
        category, degrees_per_step, cruise_alt = (
            ("A1", 0.02, 4000.0) if flight_number % 2 else ("A3", 0.1, 30_000.0)
        )
        start_s, steps = -86_400 * (flight_number < 30), 12 + flight_number % 7
        leg = [
            position(
                start_s + 45 * step,
                f"TST{flight_number}",
                0.0,
                (steps - step) * degrees_per_step,
                cruise_alt,
            )
            | {"category": None if flight_number in (0, 38, 39) else category}
            for step in range(steps + 1)
        ]
        leg[-1]["alt_baro"] = None
        rows += [*leg, {**leg[3], "lat": 50.0}]
    return table(spark, "aircraft_positions", rows)


def test_missing_categories_are_imputed_from_flight_profile(slow_and_fast_arrivals):
    backtest = classify_legs(slow_and_fast_arrivals, at(0))
    imputed = backtest.predictions.where(F.col("category").isNull()).select(
        "call_sign", "predicted"
    )
    assert backtest.quality == {"accuracy": 1.0}
    assert_same_rows(imputed, [("TST38", "A3"), ("TST39", "A1")])


def test_time_to_landing_is_accurate_at_constant_speed(spark, slow_and_fast_arrivals):
    airports = table(
        spark, "airports", [{"ciudad": "Null Island", "lat": 0.0, "lon": 0.0}]
    )
    rows = to_tuples(
        estimate_landings(slow_and_fast_arrivals, airports, at(0)).predictions
    )
    assert len(rows) == sum(12 + flight_number % 7 for flight_number in range(30, 40))
    assert (
        statistics.median(abs(predicted - actual) for *_, actual, predicted in rows) < 5
    )


def test_category_classifier_beats_majority_class_baseline(
    spark, training_dir, later_legs
):
    def get_label(leg):
        return min(
            statistics.multimode(
                row["category"] for row in leg if row["category"] is not None
            ),
            default=None,
        )

    rows = to_tuples(category_classifier(spark, training_dir))
    assert_same_rows(
        [row[:3] for row in rows],
        [(*key_of(leg), get_label(leg)) for leg in later_legs if len(leg) >= 10],
    )
    assert all(predicted for *_, predicted in rows)
    labeled = [
        (actual, predicted) for *_, actual, predicted in rows if actual is not None
    ]
    baseline_accuracy = max(Counter(actual for actual, _ in labeled).values()) / len(
        labeled
    )
    assert (
        statistics.fmean(actual == predicted for actual, predicted in labeled)
        >= baseline_accuracy + 0.15
    )


def test_destination_prediction_beats_origin_city_baseline(
    spark, training_dir, later_legs
):
    long_legs = [leg for leg in later_legs if get_remaining_seconds(leg[0], leg) > 600]
    trips = [(*key_of(leg), leg[0]["ciudad"], leg[-1]["ciudad"]) for leg in long_legs]
    rows = to_tuples(destination_prediction(spark, training_dir))
    assert_same_rows(
        [row[:4] for row in rows], [trip for trip in trips if None not in trip]
    )
    assert all(predicted is not None for *_, predicted in rows)
    assert (
        statistics.fmean(
            (predicted == actual) - (origin == actual)
            for *_, origin, actual, predicted in rows
        )
        >= 0.15
    )


def test_destination_prediction_uses_only_history_and_start_of_leg(spark):
    def make_leg(start_s, flight, destination):
        return [
            position(start_s + s, flight, ciudad=destination if s > 300 else "Girona")
            for s in (0, 300, 301, 900)
        ]

    rows = [
        *make_leg(-86_400, "TST1", "Reus"),
        *make_leg(0, "TST1", "Vic"),
        *make_leg(-100, "TST2", "Vic"),
    ]
    predictions = predict_destinations(
        table(spark, "aircraft_positions", rows), at(0)
    ).predictions
    assert to_tuples(predictions) == [("TST1", at(0), "Girona", "Vic", "Reus")]


def test_time_to_landing_beats_median_baseline(spark, training_dir, later_legs):
    airports = [get_valid_coordinates(row) for row in load(training_dir, "airports")]
    expected = [
        (row["position_id"], call_sign(row), get_remaining_seconds(row, leg))
        for leg in later_legs
        if leg[-1]["alt_baro"] is None
        and min(km(get_valid_coordinates(leg[-1]), airport) for airport in airports)
        <= 5
        for row in leg
        if row["alt_baro"] is not None
    ]
    rows = to_tuples(time_to_landing(spark, training_dir))
    assert_same_rows([row[:3] for row in rows], expected)
    _, _, actual, predicted = zip(*rows)
    assert all(0 <= estimate < math.inf for estimate in predicted)
    median = statistics.median(actual)
    assert mean_error(zip(predicted, actual)) <= 0.6 * mean_error(
        (median, seconds) for seconds in actual
    )


def test_duration_outlier_gets_highest_anomaly_score(spark):
    rng = Random(1)

    def make_leg(flight_number, step_s):
        altitudes = [None, *[8000.0 + rng.randrange(200)] * 9, None]
        return [
            position(
                n * step_s,
                f"TST{flight_number}",
                41.0,
                2.0 + n / 10,
                altitude,
                category="A3",
            )
            for n, altitude in enumerate(altitudes)
        ]

    rows = [
        row for n in range(30) for row in make_leg(n, rng.randint(58, 62) if n else 150)
    ]
    airports = table(
        spark,
        "airports",
        [{"ciudad": "Girona", "lat": 41.0, "lon": lon} for lon in (2.0, 3.0)],
    )
    scored = score_flights(
        table(spark, "aircraft_positions", rows),
        table(spark, "weather_readings", []),
        airports,
    )
    first, second, *others = scored.sort(F.desc("score")).collect()
    assert (first.call_sign, first.origin_id, first.destination_id, len(others)) == (
        "TST0",
        1,
        2,
        28,
    )
    assert first.score > 5 * second.score and first.main_trait in (
        "duration_s",
        "speed_kmh",
    )
    assert first.expected_duration_s == pytest.approx(600, rel=0.02)


def test_every_leg_gets_finite_anomaly_score(spark, awkward_dir):
    rows = to_tuples(
        unusual_flight_scores(spark, awkward_dir).select(
            "call_sign", "start_time", "score"
        )
    )
    assert_same_rows(
        [row[:2] for row in rows], map(key_of, load_legs_with_coordinates(awkward_dir))
    )
    assert all(0 <= score < math.inf for *_, score in rows)


def test_finds_two_corridors_and_traffic_shift_by_wind_class(spark):
    rng = Random(1)

    def make_approach(flight_number, start_s, bearing_deg):
        bearing = math.radians(bearing_deg + rng.uniform(-8, 8))
        return [
            position(
                start_s + n * 45,
                f"TST{flight_number}",
                dist * math.cos(bearing),
                dist * math.sin(bearing),
                dist * 3e4,
            )
            for n, dist in enumerate([0.12, 0.08, 0.04, 0.0])
        ]

    approaches = [(0, 0)] * 30 + [(0, 150)] * 10 + [(3600, 150)] * 10
    corridors = find_corridors(
        table(
            spark,
            "aircraft_positions",
            [
                row
                for n, args in enumerate(approaches)
                for row in make_approach(n, *args)
            ],
        ),
        table(
            spark,
            "weather_readings",
            [make_weather_reading(0, wind=5.0), make_weather_reading(3600, wind=50.0)],
        ),
        table(spark, "airports", [{"ciudad": "Girona", "lat": 0.0, "lon": 0.0}]),
    )
    rows = to_tuples(
        corridors.select("corridor", "wind_class", "arrivals", "shift", "bearing_deg")
    )
    assert_same_rows(
        [row[:4] for row in rows],
        [
            (1, "light", 30, 0.15),
            (2, "light", 10, -0.15),
            (1, "high", 0, -0.6),
            (2, "high", 10, 0.6),
        ],
    )
    bearings = {corridor: (bearing + 180) % 360 - 180 for corridor, *_, bearing in rows}
    assert bearings == pytest.approx({1: 0, 2: 150}, abs=4)


def test_corridor_shares_sum_to_one_per_airport_and_wind_class(spark, awkward_dir):
    grouped = approach_corridor_clusters(spark, awkward_dir).groupBy(
        "airport_id", "wind_class"
    )
    totals = [
        total
        for row in to_tuples(grouped.agg(F.sum("share"), F.sum("overall_share")))
        for total in row[2:]
    ]
    assert totals and totals == pytest.approx([1] * len(totals))
