"""Generate edge-case rows with boundary values for time, altitude, wind, coordinates and wire formats.

All of the data is synthetic, including the deliberately malformed payloads. Generation is deterministic.
"""

import json
from collections.abc import Iterator
from random import Random

import pyarrow as pa
import pyarrow.parquet as pq

from skywx.rules import HOME_AIRPORTS
from skywx.sources.tables import table_path
from tests.samples import (
    at,
    make_flight_line,
    position,
    make_weather_reading,
    make_response_body,
    format_timestamp,
    weather_message,
)

PLACES = {
    **HOME_AIRPORTS,
    "Pole": (89.97, 10.0),
    "Date line east": (-16.5, 179.99),
    "Date line west": (-16.45, -179.96),
    "Null Island": (0.0, 0.0),
    "Àvila": (40.65, -4.7),
}
_INVALID_CITIES = (None, "", " ", "girona", "Girona ", "Nowhere")
_FLIGHTS = (
    "ODD1    ",
    "ODD1",
    " ODD2",
    "odd1",
    "ODD3",
    "ÑU4",
    "ODD5",
    "ODD6",
    "00000000",
    "        ",
    "",
    None,
)
_ALTITUDES = (
    None,
    None,
    -2001,
    -2000,
    0,
    1999,
    2000,
    2999,
    3000,
    3999,
    4000,
    4999,
    5000,
    10000,
    25000,
    60000,
    60001,
)
_WINDS = (None, 0.0, 19.9, 20.0, 29.9, 30.0, 39.9, 40.0, 40.0, 55.5)
_TEMPERATURES = (None, -0.1, 0.0, 0.1, 5.0, 5.1, 10.0, 10.1, 31.0)
# Each time-difference threshold, and one second past it.
_STEPS_S = (
    0,
    1,
    10,
    11,
    45,
    45,
    45,
    59,
    60,
    61,
    119,
    120,
    180,
    181,
    300,
    301,
    600,
    601,
)
_WEATHER_STEPS_S = (0, 0, 1, 60, 899, 900, 900, 900, 900, 900, 1800, 1801, 3600, 3601)
_DELAYS_S = (
    -4000,
    -1,
    0,
    0,
    1,
    1,
    2.5,
    60,
    60.999,
    61,
    300,
    1800,
    1800.999,
    1801,
    7201,
)
# Sequences start shortly before these boundaries so that they cross midnight and noon.
_TIME_BOUNDARIES_S = (-86_400, -43_200, 0)
_FIRST_ID = 2**53
_TRUNCATED_PAYLOADS = ("{", '{"ciudad":"Girona"', '{"ac":[{"flight":"CUT1"}')
_MALFORMED_PAYLOADS = (
    "",
    " ",
    "null",
    "[]",
    "12",
    '"text"',
    *_TRUNCATED_PAYLOADS,
    "{}{}",
    "{},{}",
)


def write_with_edge_case_rows(source_dir: str, target_dir: str) -> None:
    """Copy the input tables to ``target_dir`` in random row order, adding edge-case rows to most of them."""
    generators = {
        "aircraft_positions": _generate_positions,
        "weather_readings": _generate_weather_readings,
        "weather_messages": _generate_weather_messages,
        "flight_messages": _generate_flight_lines,
        "weather_responses": _generate_weather_responses,
        "aircraft_distances": _generate_distances,
        "airports": _generate_airports,
        "poll_cities": _generate_poll_cities,
        **dict.fromkeys(
            ("runways", "airport_winds", "radar_points"), lambda chance: ()
        ),
    }
    for name, generate_rows in generators.items():
        chance, source_table = Random(name), pq.read_table(table_path(source_dir, name))
        edge_case_rows = list(generate_rows(chance))
        chance.shuffle(edge_case_rows)
        rows = source_table.to_pylist() + [
            {source_table.column_names[0]: _FIRST_ID + n, **row}
            for n, row in enumerate(edge_case_rows)
        ]
        chance.shuffle(rows)
        pq.write_table(
            pa.Table.from_pylist(rows, source_table.schema),
            table_path(target_dir, name),
        )


def _generate_timestamps(
    chance: Random, start_s: int, steps_s: tuple[int, ...], count: int
) -> Iterator[int]:
    for _ in range(count):
        yield start_s
        start_s += chance.choice(steps_s)


def _random_point_near(chance: Random, city: str) -> tuple[float | None, float | None]:
    lat, lon = PLACES[city]
    if chance.random() < 0.1:
        return chance.choice(
            [
                (lat, lon),
                (None, lon),
                (lat, None),
                (91.0, lon),
                (lat, -180.5),
                (lat - 0.01, 180.0),
            ]
        )
    jitter = chance.choice([0.02, 0.02, 0.15])
    return (
        min(lat + chance.uniform(-jitter, jitter), 89.999),
        (lon + chance.uniform(-jitter, jitter) + 180) % 360 - 180,
    )


def _choose_default_or_edge_case(chance: Random, default, edge_cases: tuple):
    return chance.choice(edge_cases) if chance.random() < 0.1 else default


def _generate_positions(chance: Random) -> Iterator[dict]:
    for boundary_s in _TIME_BOUNDARIES_S:
        for flight in _FLIGHTS:
            city = chance.choice(list(PLACES))
            for second in _generate_timestamps(
                chance, boundary_s - chance.choice([3600, 1800, 1799]), _STEPS_S, 40
            ):
                city = _choose_default_or_edge_case(chance, city, tuple(PLACES))
                row = position(
                    _choose_default_or_edge_case(chance, second, (None, second)),
                    flight,
                    *_random_point_near(chance, city),
                    chance.choice(_ALTITUDES),
                    _choose_default_or_edge_case(chance, city, _INVALID_CITIES),
                    second + chance.choice(_DELAYS_S),
                    category=chance.choice([None, "A1", "A3", "a3", ""]),
                )
                yield from [row] * _choose_default_or_edge_case(
                    chance, 1, (2, 2, 2, 30)
                )
        for i in range(40):
            second = boundary_s + chance.choice([-11, -10, -1, 0, 9, 10])
            altitude = chance.choice([2999, 3000, 3999, 4000])
            yield position(
                second,
                f"NEAR{i % 9}",
                *_random_point_near(chance, "Date line east"),
                altitude,
            )


def _generate_observations(chance: Random) -> Iterator[tuple]:
    """Yield argument tuples for building weather readings or messages."""
    for boundary_s in _TIME_BOUNDARIES_S:
        for city in PLACES:
            regular_times = range(boundary_s - 3600, boundary_s + 5400, 900)
            for second in [
                *regular_times,
                *_generate_timestamps(chance, boundary_s - 7200, _WEATHER_STEPS_S, 14),
            ]:
                measures = chance.choice(_TEMPERATURES), chance.choice(_WINDS)
                key = _choose_default_or_edge_case(
                    chance, second, (None, second)
                ), _choose_default_or_edge_case(chance, city, _INVALID_CITIES)
                for _ in range(_choose_default_or_edge_case(chance, 1, (2, 3, 12))):
                    yield *key, *measures, second + chance.choice(_DELAYS_S)


def _generate_weather_readings(chance: Random) -> Iterator[dict]:
    return (
        make_weather_reading(*observation)
        for observation in _generate_observations(chance)
    )


def _generate_weather_messages(chance: Random) -> Iterator[dict]:
    times = (
        "2025-03-31T00:00",
        "2025-02-30T00:00",
        "2025-03-31 25:00:00",
        "2025-03-31T00:00Z",
        "",
        1743379200000,
    )
    measures = ("12.5", " -1e1 ", "12,5", "n/d", "", True, {"value": 1}, [1], 7)
    payloads = [
        json.dumps(
            {
                "ciudad": city,
                "timestamp": time,
                "temperatura": chance.choice(measures),
                "Velocidad_viento": 50,
            }
        )
        for time in times
        for city in ("Girona", "Àvila", 17)
    ]
    values = [
        None,
        b'{"ciudad":"Gir\xf3na"}',
        *[payload.encode() for payload in (*_MALFORMED_PAYLOADS, *payloads)],
    ]
    messages = [
        weather_message(*observation) for observation in _generate_observations(chance)
    ]
    for message in [
        *messages,
        *[{"value": value, "ingest_time": at(5)} for value in values],
    ]:
        yield {
            **message,
            "topic_partition": chance.choice([7, 8]),
            "topic_offset": 2**16 + chance.randint(-400, 400),
        }


def _generate_flight_lines(chance: Random) -> Iterator[dict]:
    def make_report() -> dict:
        lat, lon = _random_point_near(chance, chance.choice(list(PLACES)))
        altitude = _choose_default_or_edge_case(
            chance, chance.choice(_ALTITUDES), ("ground", "3000")
        )
        flight = _choose_default_or_edge_case(chance, chance.choice(_FLIGHTS), (747,))
        return {"flight": flight, "lat": lat, "lon": lon, "alt_baro": altitude}

    for boundary_s in _TIME_BOUNDARIES_S:
        for feed_id in (901, 902):
            for second in _generate_timestamps(chance, boundary_s - 1860, _STEPS_S, 30):
                reports = [make_report() for _ in range(chance.randrange(6))]
                arrival = second + chance.choice(_DELAYS_S)
                line = make_flight_line(
                    second + chance.choice([0, 0.75]),
                    *reports,
                    arrival=arrival,
                    feed_id=feed_id,
                )
                yield from [line] * _choose_default_or_edge_case(chance, 1, (2, 8))
    envelopes = [
        {
            "ac": reports,
            "now": now,
            "total": chance.choice([1, 0, "1", None]),
            "msg": chance.choice(['"é"', 5]),
        }
        for reports in ([make_report()], [], None, "none", {"flight": "ODD1"})
        for now in (
            format_timestamp(0),
            "1743379200000",
            1743379200,
            "2025-03-31T00:00",
            None,
        )
    ]
    for payload in (*_MALFORMED_PAYLOADS, *map(json.dumps, envelopes)):
        yield {"feed_id": 903, "value": payload, "ingest_time": at(5)}


def _generate_weather_responses(chance: Random) -> Iterator[dict]:
    invalid_bodies = (
        None,
        *_MALFORMED_PAYLOADS,
        "{}",
        '{"current_weather":{}}',
        '{"current_weather":7}',
        '{"current_weather":[]}',
    )
    for city in (*PLACES, "girona"):
        for second in _generate_timestamps(chance, -3600, _WEATHER_STEPS_S, 25):
            body = make_response_body(
                second, chance.choice([*_TEMPERATURES, "5.0"]), chance.choice(_WINDS)
            )
            yield {
                "ciudad": city,
                "polled_at": at(second + chance.choice([0, 0.4, 0.999])),
                "status": _choose_default_or_edge_case(chance, 200, (204, 500)),
                "body": (
                    chance.choice(invalid_bodies) if chance.random() < 0.25 else body
                ),
            }


def _generate_distances(chance: Random) -> Iterator[dict]:
    for _ in range(300):
        lat, lon = _random_point_near(chance, chance.choice(list(HOME_AIRPORTS)))
        distances = {
            f"{city.lower()}_distance": chance.choice([None, -1.0, 1.0, 2.0])
            for city in HOME_AIRPORTS
        }
        yield {
            "id_aeronave": chance.randrange(5),
            "latitud": lat,
            "longitud": lon,
            **distances,
        }


def _generate_airports(chance: Random) -> Iterator[dict]:
    for city, (lat, lon) in PLACES.items():
        yield {"ciudad": city, "lat": lat, "lon": lon}
        yield {"ciudad": chance.choice([*PLACES, "Unpolled"]), "lat": lat, "lon": lon}
        yield {"ciudad": city, "lat": lat - chance.uniform(0.03, 0.4), "lon": lon}
    yield {"airport_id": -1, "ciudad": "South Pole", "lat": -90.0, "lon": 180.0}


def _generate_poll_cities(chance: Random) -> Iterator[dict]:
    for city, (lat, lon) in PLACES.items():
        centre = {
            "latitud": f"{lat - chance.uniform(0, 0.01):.4f}",
            "longitud": f"{lon:.4f}",
        }
        yield {"ciudad": f"Old {city}" if city in HOME_AIRPORTS else city, **centre}
        yield {"ciudad": f"Greater {city}", **centre}
