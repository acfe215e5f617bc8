"""Readers for the weather and flight feeds. Each feed has the same schema regardless of its source."""

from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import pandas as pd
from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from skywx.functions.times import parse_aviation_time, parse_weather_time
from skywx.session import task_slots
from skywx.sources.endpoints import Endpoint
from skywx.sources.folders import SharedPath
from skywx.sources.tables import repartition_for_parsing

# Approximate micro-batch size per core when processing a backlog.
BATCH_BYTES_SETTING = "spark.skywx.batchBytesPerCore"
BATCH_BYTES_PER_CORE = 32 * 2**20
BATCH_RECORDS_PER_CORE = 500_000


def batch_bytes_per_core(spark: SparkSession) -> int:
    """Return the session's value for ``BATCH_BYTES_SETTING``, or the default if it is unset."""
    return int(spark.conf.get(BATCH_BYTES_SETTING, str(BATCH_BYTES_PER_CORE)))


@dataclass(frozen=True)
class Feed:
    """A message feed: its table, its columns (ID first) and a function that parses event time from a payload."""

    name: str
    table: str
    columns: tuple[tuple[str, str], ...]
    stated_time: Callable[[Column], Column]

    @property
    def id_column(self) -> str:
        return self.columns[0][0]

    @property
    def schema(self) -> str:
        return ", ".join(f"{name} {data_type}" for name, data_type in self.columns)

    def read(self, spark: SparkSession, address: str) -> DataFrame:
        """Read all messages currently in a topic or folder as a batch."""
        return self._load(spark, spark.read, Endpoint.parse(address))

    def stream(
        self, spark: SparkSession, address: str, throttle: bool = True
    ) -> DataFrame:
        """Read the messages as a stream, starting from the earliest. ``throttle`` limits the micro-batch size.

        Socket sources are not replayable, so only topics and folders can resume after a restart.
        """
        source = Endpoint.parse(address)
        cores = task_slots(spark)
        if source.format == "kafka":
            options = {"startingOffsets": "earliest"}
            limit = {"maxOffsetsPerTrigger": cores * BATCH_RECORDS_PER_CORE}
        elif source.format == "socket":
            options, limit = {"includeTimestamp": "true"}, {}
        else:
            path = SharedPath(spark, source.options["path"]).as_stream_input()
            options = {"path": path}
            limit = {"maxBytesPerTrigger": cores * batch_bytes_per_core(spark)}
        reader = spark.readStream.options(**limit) if throttle else spark.readStream
        messages = self._load(
            spark, reader, replace(source, options=source.options | options)
        )
        should_repartition = throttle and source.format == "parquet"
        return (
            repartition_for_parsing(messages, source.options["path"])
            if should_repartition
            else messages
        )

    def from_kafka(self, records: DataFrame) -> DataFrame:
        """Convert Kafka records to messages. The ID combines partition and offset; the feed ID is the partition."""
        message_id = F.shiftleft(F.col("partition").cast("long"), 48) + F.col("offset")
        return self._shape(records, message_id, F.col("partition"), F.col("timestamp"))

    def from_lines(
        self, lines: DataFrame, split_key: Column, ingest_time: Column
    ) -> DataFrame:
        """Convert raw text lines to messages, with sequential IDs starting at a hash of ``split_key``.

        All lines with the same ``split_key`` must be read by a single task.
        """

        @F.pandas_udf("long")
        def assign_ids(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            line_counts = Counter()
            for base_ids in batches:
                yield base_ids + base_ids.map(line_counts) + base_ids.groupby(
                    base_ids
                ).cumcount()
                line_counts.update(base_ids.value_counts().to_dict())

        line_id = assign_ids.asNondeterministic()(
            F.shiftrightunsigned(F.xxhash64(split_key), 2)
        )
        return self._shape(lines, line_id, F.lit(0), ingest_time)

    def _load(
        self,
        spark: SparkSession,
        reader: DataFrameReader | DataStreamReader,
        source: Endpoint,
    ) -> DataFrame:
        reader = reader.format(source.format).options(**source.options)
        if source.format == "kafka":
            # minPartitions lets multiple tasks read a skewed Kafka partition.
            records = reader.options(
                subscribe=source.options["topic"], minPartitions=task_slots(spark)
            ).load()
            return self.from_kafka(records)
        if source.format == "socket":
            return self.from_lines(
                reader.load(),
                F.struct("timestamp", F.spark_partition_id()),
                F.col("timestamp"),
            )
        if source.format == "text":
            # Historical lines with no event time default to the Unix epoch so they cannot advance the watermark.
            event_time = F.coalesce(
                self.stated_time(F.col("value")), F.timestamp_seconds(F.lit(0))
            )
            ingest_time = (
                event_time
                if source.is_past
                else F.col("_metadata.file_modification_time")
            )
            split_key = F.struct("_metadata.file_path", "_metadata.file_block_start")
            return self.from_lines(reader.load(), split_key, ingest_time)
        return reader.schema(self.schema).load()

    def _shape(
        self,
        records: DataFrame,
        message_id: Column,
        feed_id: Column,
        ingest_time: Column,
    ) -> DataFrame:
        values = {
            self.id_column: message_id,
            "feed_id": feed_id,
            "ingest_time": ingest_time,
            "value": F.col("value"),
        }
        return records.select(
            *[
                values[name].cast(data_type).alias(name)
                for name, data_type in self.columns
            ]
        )


WEATHER = Feed(
    "weather",
    "weather_messages",
    (("message_id", "bigint"), ("ingest_time", "timestamp"), ("value", "binary")),
    lambda payload: parse_weather_time(F.get_json_object(payload, "$.timestamp")),
)
FLIGHTS = Feed(
    "flights",
    "flight_messages",
    (
        ("line_id", "bigint"),
        ("feed_id", "bigint"),
        ("ingest_time", "timestamp"),
        ("value", "string"),
    ),
    lambda payload: parse_aviation_time(F.get_json_object(payload, "$.now")),
)
