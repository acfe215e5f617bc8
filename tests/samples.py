"""Test data builders. Times are offsets in seconds from BASE_TIME (midnight UTC)."""

import json
from collections.abc import Iterable, Sequence
from datetime import UTC, datetime, timedelta

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from skywx.rules import HOME_AIRPORTS
from skywx.schemas import TABLES

BASE_TIME = datetime(2025, 3, 31, tzinfo=UTC)


def at(seconds: float | None) -> datetime | None:
    return None if seconds is None else BASE_TIME + timedelta(seconds=seconds)


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from a DDL schema and row tuples."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return spark.createDataFrame(
        pa.Table.from_pylist(
            [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
        )
    )


def table(
    spark: SparkSession, name: str, rows: Iterable[dict], first_id: int = 1
) -> DataFrame:
    """Build the named input table. Missing IDs default to the row number, and other missing columns to null."""
    id_column, *other_columns = StructType.fromDDL(TABLES[name]).names
    rows_with_ids = [
        (row.get(id_column, row_id), *map(row.get, other_columns))
        for row_id, row in enumerate(rows, first_id)
    ]
    return create_df(spark, TABLES[name], rows_with_ids)


def position(
    second,
    flight="TST1",
    lat=41.0,
    lon=2.0,
    alt_baro=5000.0,
    ciudad="Girona",
    arrival=None,
    **more,
) -> dict:
    timestamps = {
        "aviation_time": at(second),
        "ingest_time": at(_resolve_arrival_second(second, arrival)),
    }
    return {
        "ciudad": ciudad,
        "flight": flight,
        "lat": lat,
        "lon": lon,
        "alt_baro": alt_baro,
        **timestamps,
        **more,
    }


def make_weather_reading(
    second, ciudad="Girona", temperature=15.0, wind=10.0, arrival=None, **more
) -> dict:
    timestamps = {
        "weather_time": at(second),
        "ingest_time": at(_resolve_arrival_second(second, arrival)),
    }
    return {
        "ciudad": ciudad,
        "temperatura": temperature,
        "velocidad_viento": wind,
        **timestamps,
        **more,
    }


def weather_message(
    second, ciudad="Girona", temperature=15.0, wind=10.0, arrival=None, **more
) -> dict:
    payload = {
        "ciudad": ciudad,
        "timestamp": format_timestamp(second),
        "temperatura": temperature,
        "velocidad_viento": wind,
    }
    return {
        "value": json.dumps(payload).encode(),
        "ingest_time": at(_resolve_arrival_second(second, arrival)),
        **more,
    }


def aircraft(flight="TST1", near="Girona", alt_baro=5000) -> dict:
    lat, lon = HOME_AIRPORTS[near]
    return {"flight": flight, "lat": lat, "lon": lon, "alt_baro": alt_baro}


def make_flight_line(second, *reports: dict, arrival=None, feed_id=1) -> dict:
    envelope = {
        "ac": reports,
        "now": int(at(second).timestamp() * 1000),
        "total": len(reports),
    }
    return {
        "feed_id": feed_id,
        "value": json.dumps(envelope),
        "ingest_time": at(_resolve_arrival_second(second, arrival)),
    }


def make_response_body(second, temperature=15.0, wind=10.0) -> str:
    weather = {
        "time": f"{at(second):%Y-%m-%dT%H:%M}",
        "temperature": temperature,
        "windspeed": wind,
    }
    return json.dumps({"current_weather": weather})


def format_timestamp(second) -> str | None:
    return None if second is None else f"{at(second):%Y-%m-%d %H:%M:%S}"


def _resolve_arrival_second(second, arrival):
    return (second or 0) + 1 if arrival is None else arrival
