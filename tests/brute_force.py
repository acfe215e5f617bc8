"""Brute-force reference implementations used to verify the library's results."""

import json
import math
from collections import defaultdict

import pyarrow.parquet as pq

from skywx.sources.tables import table_path

Coordinates = tuple[float, float]


def load(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(table_path(data_dir, table_name)).to_pylist()


def unit_vector(place: Coordinates) -> tuple[float, float, float]:
    lat, lon = map(math.radians, place)
    return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)


def km(start: Coordinates, end: Coordinates) -> float:
    """Compute great-circle distance from the chord length, independently of the library's formula."""
    return (
        2
        * 6371
        * math.asin(min(math.dist(unit_vector(start), unit_vector(end)) / 2, 1))
    )


def get_valid_coordinates(row: dict) -> Coordinates | None:
    lat, lon = row["lat"], row["lon"]
    return (
        (lat, lon)
        if None not in (lat, lon) and abs(lat) <= 90 and abs(lon) <= 180
        else None
    )


def call_sign(row: dict) -> str | None:
    trimmed = (row["flight"] or "").strip(" ")
    return None if trimmed in ("", "00000000") else trimmed


def parse_json_object(payload: bytes | str | None) -> dict | None:
    """Parse the payload as exactly one standard JSON object, or return None."""

    def reject_constant(constant: str):
        raise ValueError(constant)

    try:
        parsed = json.loads(
            payload.decode() if isinstance(payload, bytes) else payload or "",
            parse_constant=reject_constant,
        )
    except ValueError:
        return None
    return parsed if isinstance(parsed, dict) else None


def parse_json_number(value) -> float | None:
    return float(value) if type(value) in (int, float) else None


def legs(positions: list[dict]) -> list[list[dict]]:
    """Deduplicate and sort each call sign's positions by time, then split into legs at gaps of over ten minutes."""
    tracks = defaultdict(dict)
    for row in sorted(positions, key=lambda row: row["position_id"]):
        if call_sign(row) and row["aviation_time"]:
            tracks[call_sign(row)].setdefault(row["aviation_time"].timestamp(), row)
    flight_legs = []
    for track in tracks.values():
        prev_second = -math.inf
        for second in sorted(track):
            if second - prev_second > 600:
                flight_legs.append([])
            flight_legs[-1].append(track[second])
            prev_second = second
    return flight_legs


def load_legs_with_coordinates(data_dir: str) -> list[list[dict]]:
    return legs(
        [
            row
            for row in load(data_dir, "aircraft_positions")
            if get_valid_coordinates(row)
        ]
    )
