"""Test endpoint parsing, feeds, sinks and storage of intermediate results."""

import json
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.streaming import DataStreamReader

from skywx.session import configured
from skywx.sources.endpoints import Endpoint
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.sources.sinks import as_sink_rows, write_to_sink
from skywx.sources.workspace import materialize
from tests.comparison import to_tuples
from tests.samples import at, create_df


@pytest.mark.parametrize(
    ("address", "endpoint"),
    [
        (
            "kafka://a:1,b:2/weather",
            Endpoint(
                "kafka", {"kafka.bootstrap.servers": "a:1,b:2", "topic": "weather"}
            ),
        ),
        (
            "socket://feed.example:7000",
            Endpoint("socket", {"host": "feed.example", "port": "7000"}),
        ),
        ("text:hdfs:///lines", Endpoint("text", {"path": "hdfs:///lines"})),
        ("hdfs:///rows", Endpoint("parquet", {"path": "hdfs:///rows"})),
        ("console", Endpoint("console", {"truncate": "false"})),
    ],
)
def test_parses_endpoint_addresses(address, endpoint):
    assert Endpoint.parse(address) == endpoint


@pytest.mark.parametrize(
    "address", ["kafka://a:1", "kafka:///weather", "socket://feed.example"]
)
def test_rejects_incomplete_addresses(address):
    with pytest.raises(ValueError, match="expected"):
        Endpoint.parse(address)


def test_kafka_record_ids_are_unique_across_partitions(spark):
    schema = "partition INT, offset BIGINT, timestamp TIMESTAMP, value BINARY"
    records = create_df(spark, schema, [(0, 7, at(1), b"a"), (1, 7, at(2), b"b")])
    assert to_tuples(WEATHER.from_kafka(records)) == [
        (7, at(1), b"a"),
        (2**48 + 7, at(2), b"b"),
    ]
    assert to_tuples(FLIGHTS.from_kafka(records)) == [
        (7, 0, at(1), "a"),
        (2**48 + 7, 1, at(2), "b"),
    ]


@pytest.fixture
def calls_to(monkeypatch):
    """Patch a reader or writer to capture its format, mode and options, and to raise instead of connecting."""

    def capture_options(io_class, connect_method):
        captured = {}

        def raise_connection_error(self):
            raise ConnectionError

        monkeypatch.setattr(
            io_class, "format", lambda self, name: captured.update(format=name) or self
        )
        monkeypatch.setattr(
            io_class,
            "mode",
            lambda self, name: captured.update(mode=name) or self,
            raising=False,
        )
        monkeypatch.setattr(
            io_class,
            "options",
            lambda self, **options: captured.update(options) or self,
        )
        monkeypatch.setattr(io_class, connect_method, raise_connection_error)
        return captured

    return capture_options


def test_kafka_source_subscribes_from_earliest_offset(spark, calls_to):
    options = calls_to(DataStreamReader, "load")
    with pytest.raises(ConnectionError):
        WEATHER.stream(spark, "kafka://a:1,b:2/weather")
    expected = {
        "format": "kafka",
        "kafka.bootstrap.servers": "a:1,b:2",
        "subscribe": "weather",
    }
    assert (
        options.items() >= expected.items()
        and options["startingOffsets"] == "earliest"
        and options["maxOffsetsPerTrigger"]
    )


def test_kafka_sink_appends_to_configured_topic(spark, calls_to):
    options = calls_to(DataFrameWriter, "save")
    with pytest.raises(ConnectionError):
        write_to_sink(spark.range(1), "kafka://a:1/weather")
    assert options == {
        "format": "kafka",
        "mode": "append",
        "kafka.bootstrap.servers": "a:1",
        "topic": "weather",
    }


def test_duplicate_text_lines_get_unique_deterministic_ids(spark, tmp_path):
    for name in ("a.txt", "b.txt"):
        (tmp_path / name).write_text("the same line\n" * 500)
    small_split_conf = {
        "spark.sql.files.maxPartitionBytes": 3000,
        "spark.sql.execution.arrow.maxRecordsPerBatch": 64,
    }
    with configured(spark, small_split_conf):
        first, second = (
            to_tuples(FLIGHTS.read(spark, f"text:{tmp_path}").select("line_id"))
            for _ in range(2)
        )
    assert len(set(first)) == 1000 and set(first) == set(second)


def test_socket_stream_matches_feed_schema(spark):
    lines = FLIGHTS.stream(spark, "socket://feed.example:7000")
    assert lines.isStreaming and lines.dtypes == list(FLIGHTS.columns)


def test_kafka_sink_serializes_rows_as_json_without_key(spark):
    df = create_df(
        spark, "ciudad STRING, wind DOUBLE, time TIMESTAMP", [("Lleó", None, at(0))]
    )
    [(value,)] = to_tuples(as_sink_rows(df, Endpoint.parse("kafka://a:1/weather")))
    assert json.loads(value.decode()) == {
        "ciudad": "Lleó",
        "wind": None,
        "time": "2025-03-31T00:00:00.000Z",
    }


def test_console_sink_does_not_truncate_values(spark, capsys):
    write_to_sink(create_df(spark, "text STRING", [("x" * 100,)]), "console")
    assert "x" * 100 in capsys.readouterr().out


def test_file_sink_never_overwrites_existing_data(spark, tmp_path):
    target = str(tmp_path / "rows")
    write_to_sink(spark.range(2), target)
    with pytest.raises(Exception, match="already exists"):
        write_to_sink(spark.range(3), target)
    write_to_sink(spark.range(3), target, append=True)
    assert spark.read.parquet(target).count() == 5


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = [
        Path(file.removeprefix("file:"))
        for file in materialize(spark.range(3)).inputFiles()
    ]
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    assert files and all(
        file.is_relative_to(checkpoint_dir.removeprefix("file:")) for file in files
    )


def test_spark_conf_is_restored_after_exception(spark):
    with pytest.raises(ZeroDivisionError), configured(
        spark, {"spark.sql.shuffle.partitions": 3, "skywx.trial": 1}
    ):
        raise ZeroDivisionError
    assert (
        spark.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("skywx.trial", None),
    ) == ("8", None)
