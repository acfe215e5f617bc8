"""Enrich each live report immediately with the latest weather as of its ingest time."""

from collections.abc import Iterable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from skywx.operators.airports import with_home_city
from skywx.operators.decoding import decode_reports, decode_weather
from skywx.rules import HOME_AIRPORTS
from skywx.schemas import MEASURES
from skywx.session import register_module_by_value
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.streaming.jobs import StreamJob
from skywx.streaming.lanes import replicate_across_salt_buckets, assign_salt_bucket
from skywx.streaming.lateness import with_ingest_watermark
from skywx.streaming.replay import replay_in_order

register_module_by_value(__name__)

# Sentinel ``ac_index`` that identifies weather messages in the union of the two feeds.
_WEATHER = -1
_STATE_FIELDS = ["arrival", "second", "source_id", *MEASURES]
_STATE_SCHEMA = (
    "arrival ARRAY<BIGINT>, second ARRAY<BIGINT>, source_id ARRAY<BIGINT>, "
    "temperatura ARRAY<DOUBLE>, velocidad_viento ARRAY<DOUBLE>"
)
_OUTPUT_SCHEMA = (
    "line_id BIGINT, ac_index INT, ciudad STRING, aviation_time BIGINT, "
    "message_id BIGINT, temperatura DOUBLE, velocidad_viento DOUBLE, deltaT DOUBLE"
)


def with_newest_weather(
    messages: DataFrame, lines: DataFrame, lanes: int = 1
) -> DataFrame:
    """As-of join each report that has a position and time to the latest weather for its home city.

    Among the messages that arrived before the report, the latest event time is chosen, with ties broken by latest
    arrival. If there are none, the weather columns are null.
    """

    def to_events(
        df: DataFrame, id_column: str, time_column: str, *value_columns: str
    ) -> DataFrame:
        return df.where(
            F.col("ciudad").isin(*HOME_AIRPORTS) & F.col(time_column).isNotNull()
        ).select(
            "ciudad",
            "lane",
            "ingest_time",
            F.unix_micros("ingest_time").alias("arrival"),
            F.unix_seconds(time_column).alias("second"),
            F.col(id_column).alias("source_id"),
            "ac_index",
            *value_columns,
        )

    weather = replicate_across_salt_buckets(
        decode_weather(with_ingest_watermark(messages)), lanes
    ).withColumn("ac_index", F.lit(_WEATHER))
    reports = assign_salt_bucket(
        with_home_city(decode_reports(with_ingest_watermark(lines))), lanes
    )
    return (
        to_events(weather, "message_id", "weather_time", *MEASURES)
        .unionByName(
            to_events(reports, "line_id", "aviation_time"), allowMissingColumns=True
        )
        .groupBy("ciudad", "lane")
        .applyInPandasWithState(
            _enrich_salt_bucket,
            _OUTPUT_SCHEMA,
            _STATE_SCHEMA,
            "append",
            GroupStateTimeout.NoTimeout,
        )
        .withColumn("aviation_time", F.timestamp_seconds("aviation_time"))
    )


LATEST_WEATHER = StreamJob(
    "latest-weather",
    (WEATHER, FLIGHTS),
    with_newest_weather,
    interval=None,
    has_lanes=True,
    ordered=True,
)


def flight_latest_weather_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the captured feeds and return each report with the latest weather as of its ingest time."""
    return replay_in_order(spark, data_dir, LATEST_WEATHER)


def _enrich_salt_bucket(
    key: tuple[str, int], batches: Iterable[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Enrich the reports of one city and salt bucket in a micro-batch, whose size is bounded by the journal.

    The state holds, in arrival order, every message that was the latest at some point since the watermark, so a
    slightly out-of-order report still matches the right one. Weather may be in the last Arrow batch, so reports
    are buffered, pruned to four numeric columns, until all batches are read.
    """
    history, buffered_reports = state.getOption, []
    for batch in batches:
        is_weather = batch["ac_index"] == _WEATHER
        history = _merge_latest_history(history, batch.loc[is_weather, _STATE_FIELDS])
        buffered_reports.append(
            batch.loc[~is_weather, ["arrival", "second", "source_id", "ac_index"]]
        )
    weather = pd.DataFrame(dict(zip(_STATE_FIELDS, history))).astype(
        {"source_id": "Int64"}
    )
    if len(weather):
        watermark_index = max(
            weather["arrival"].searchsorted(state.getCurrentWatermarkMs() * 1000) - 1, 0
        )
        state.update(tuple(column[watermark_index:].tolist() for column in history))

    for reports in filter(len, buffered_reports):
        # Reports that arrived before any weather get index -1, which matches no row and produces nulls.
        matched_weather = weather.reindex(
            weather["arrival"].searchsorted(reports["arrival"]) - 1
        )
        yield pd.DataFrame(
            {
                "line_id": reports["source_id"].array,
                "ac_index": reports["ac_index"].array,
                "ciudad": key[0],
                "aviation_time": reports["second"].array,
                "message_id": matched_weather["source_id"].array,
                **{name: matched_weather[name].array for name in MEASURES},
                "deltaT": reports["second"].to_numpy()
                - matched_weather["second"].to_numpy(dtype=float),
            }
        )


def _merge_latest_history(
    history: Sequence[Sequence] | None, messages: pd.DataFrame
) -> list[np.ndarray]:
    """Merge messages into the history, drop those already stale on arrival, and return its columns in arrival order."""
    if history is not None:
        messages = pd.DataFrame(
            {
                name: np.append(values, messages[name])
                for name, values in zip(_STATE_FIELDS, history)
            }
        )
    ordered = messages.sort_values(["arrival", "second", "source_id"])
    running_latest = ordered[ordered["second"] == ordered["second"].cummax()]
    return [running_latest[name].to_numpy() for name in _STATE_FIELDS]
