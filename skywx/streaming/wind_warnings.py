"""Per-city wind warnings, with hysteresis to prevent flapping: raised at high wind, cleared only once it is calm."""

from collections.abc import Iterable, Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skywx.operators.decoding import decode_weather
from skywx.rules import CALM_WIND_KMH, HIGH_WIND_KMH
from skywx.session import register_module_by_value
from skywx.sources.feeds import WEATHER
from skywx.streaming.jobs import StreamJob
from skywx.streaming.replay import replay_in_order

register_module_by_value(__name__)

_STATE_SCHEMA = "latest_second BIGINT, warned BOOLEAN"
_OUTPUT_SCHEMA = "message_id BIGINT, ciudad STRING, second BIGINT, transition STRING, velocidad_viento DOUBLE"


def warning_changes(messages: DataFrame) -> DataFrame:
    """Emit one row each time a city's warning is ``raised`` or ``cleared``, with the message that triggered it.

    Messages are processed in arrival order and ignored unless they advance the city's latest event time.
    """
    readings = decode_weather(messages).select(
        "ciudad",
        F.unix_micros("ingest_time").alias("arrival"),
        "message_id",
        F.unix_seconds("weather_time").alias("second"),
        "velocidad_viento",
    )
    return (
        readings.dropna()
        .mapInPandas(_prefilter_stale_readings, readings.schema)
        .groupBy("ciudad")
        .applyInPandasWithState(
            _detect_warning_changes,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("second", F.timestamp_seconds("second"))
        .withColumnRenamed("second", "weather_time")
    )


WIND_WARNINGS = StreamJob(
    "wind-warnings", (WEATHER,), warning_changes, interval=None, ordered=True
)


def wind_warning_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured weather topic and return the warning transitions."""
    return replay_in_order(spark, data_dir, WIND_WARNINGS)


def _prefilter_stale_readings(
    batches: Iterable[pd.DataFrame],
) -> Iterator[pd.DataFrame]:
    """Drop stale and duplicate readings within each Arrow batch to reduce the data shuffled to each city."""
    return map(_drop_stale_readings, batches)


def _drop_stale_readings(readings: pd.DataFrame) -> pd.DataFrame:
    """Sort readings by arrival and keep only those that advance their city's latest event time."""
    ordered = readings.sort_values(
        ["arrival", "message_id"], ignore_index=True
    ).drop_duplicates(["ciudad", "second"])
    return ordered[ordered["second"] == ordered.groupby("ciudad")["second"].cummax()]


def _detect_warning_changes(
    key: tuple[str], batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Detect one city's transitions in a micro-batch. The state holds its latest event time and warning status."""
    latest_second, was_active = state.getOption or (np.iinfo(np.int64).min, False)
    readings = reduce(
        lambda acc, batch: _drop_stale_readings(pd.concat([acc, batch])),
        _prefilter_stale_readings(batches),
    )
    readings = readings[readings["second"] > latest_second]
    if readings.empty:
        return
    # Wind inside the hysteresis band changes nothing. Outside it, the warning is active exactly when the wind is high.
    outside_band = readings[
        ~readings["velocidad_viento"].between(
            CALM_WIND_KMH, HIGH_WIND_KMH, inclusive="left"
        )
    ]
    is_active = np.append(was_active, outside_band["velocidad_viento"] >= HIGH_WIND_KMH)
    state.update((int(readings["second"].iloc[-1]), bool(is_active[-1])))
    changes = outside_band.assign(
        transition=np.where(is_active[1:], "raised", "cleared")
    )[is_active[1:] != is_active[:-1]]
    if len(changes):
        yield changes[
            ["message_id", "ciudad", "second", "transition", "velocidad_viento"]
        ]
