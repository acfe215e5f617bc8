"""Round-trip tests for publishing, polling, exporting and quarantining."""

import io
import json
from collections import Counter, defaultdict
from urllib.error import HTTPError, URLError
from urllib.parse import parse_qsl, urlsplit

import pytest
from pyspark.sql import functions as F

from skywx.operators.decoding import decode_reports, decode_weather
from skywx.plans.delivery import polling
from skywx.plans.delivery.enrichment import enrich_from_responses
from skywx.plans.delivery.export import (
    export_envelopes,
    flight_envelope_export,
    pack_envelopes,
)
from skywx.plans.delivery.polling import PollLimits, poll_and_publish
from skywx.plans.delivery.quarantine import quarantine_messages
from skywx.schemas import AIRCRAFT
from skywx.sources import weather_service
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.sources.tables import read_table, read_tables
from skywx.sources.weather_service import NO_RESPONSE_STATUS, home_poll_cities, http_get
from skywx.streaming.ingest import FLIGHT_CITY
from skywx.streaming.jobs import await_all
from skywx.streaming.lateness import timely_reports
from tests.brute_force import load
from tests.comparison import assert_same_rows, to_tuples
from tests.samples import at, position, table


def test_polling_routes_successes_to_topic_and_failures_to_rejects(spark, tmp_path):
    def fake_http_get(url):
        params = dict(parse_qsl(urlsplit(url).query))
        weather = {"time": "2025-03-31T00:00", "temperature": float(params["latitude"])}
        should_succeed = (
            params["current_weather"] == "true" and float(params["longitude"]) > 2
        )
        return (
            (200, json.dumps({"current_weather": weather}))
            if should_succeed
            else (500, None)
        )

    sinks = [f"{tmp_path}/{name}" for name in ("topic", "rejects", "capture")]
    limits = PollLimits(polls=2, pause_s=0, connections=2)
    poll_and_publish(
        home_poll_cities(spark),
        "https://weather.example/forecast",
        *sinks,
        limits,
        fake_http_get,
    )
    topic_df, rejects_df, responses_df = map(spark.read.parquet, sinks)
    assert_same_rows(
        decode_weather(topic_df).select("ciudad", "weather_time", "temperatura"),
        [("Barcelona", at(0), 41.3874), ("Girona", at(0), 41.9794)] * 2,
    )
    assert (
        to_tuples(rejects_df.select("ciudad", "reason"))
        == [("Tarragona", "http_error")] * 2
    )
    assert responses_df.select("response_id").distinct().count() == 6


@pytest.mark.parametrize(
    ("limits", "polls"), [(PollLimits(), 5), (PollLimits(polls=99, pause_s=2000), 4)]
)
def test_polling_stops_at_count_or_time_limit_without_final_sleep(
    monkeypatch, limits, polls
):
    class FakeClock:
        now = 0

        def monotonic(self):
            return self.now

        def sleep(self, seconds):
            self.now += seconds

    monkeypatch.setattr(polling, "time", clock := FakeClock())
    assert len(list(limits.turns())) == polls
    assert clock.now == (polls - 1) * limits.pause_s


@pytest.mark.parametrize(
    ("failure", "answer"),
    [
        (None, (200, "é")),
        (HTTPError("", 429, "", {}, None), (429, None)),
        (URLError("down"), (NO_RESPONSE_STATUS, None)),
    ],
)
def test_http_get_returns_status_and_body_instead_of_raising(
    monkeypatch, failure, answer
):
    class FakeResponse(io.BytesIO):
        status = 200

    def fake_urlopen(url, timeout):
        if failure:
            raise failure
        return FakeResponse("é".encode())

    monkeypatch.setattr(weather_service, "urlopen", fake_urlopen)
    assert http_get("https://weather.example/forecast") == answer


def test_exported_envelopes_contain_all_timestamped_positions_in_id_order(
    spark, awkward_dir
):
    snapshots = defaultdict(list)
    for row in sorted(
        load(awkward_dir, "aircraft_positions"), key=lambda row: row["position_id"]
    ):
        if row["aviation_time"]:
            report = {
                name: row[name] for name in AIRCRAFT.names if row[name] is not None
            }
            snapshots[
                row["ciudad"], f"{row['aviation_time']:%Y-%m-%d %H:%M:%S}"
            ].append(report)
    exported = to_tuples(flight_envelope_export(spark, awkward_dir))
    assert Counter((city, now) for city, now, _, _ in exported) == Counter(
        snapshots.keys()
    )
    for city, now, total, value in exported:
        envelope = json.loads(value)
        assert envelope["ac"] == snapshots[city, now]
        assert envelope["now"] == envelope["ctime"] == now
        assert envelope["total"] == total == len(envelope["ac"])


def test_large_snapshot_packs_into_single_ordered_envelope(spark):
    rows = [position(0, f"TST{i}", ciudad=None) for i in range(20_000)]
    [(value,)] = to_tuples(
        pack_envelopes(table(spark, "aircraft_positions", rows).repartition(5))
    )
    assert [report["flight"] for report in json.loads(value)["ac"]] == [
        row["flight"] for row in rows
    ]


def test_exported_lines_are_not_late_when_read_as_historical_data(spark, tmp_path):
    export_envelopes(
        table(spark, "aircraft_positions", map(position, (0, 900))), f"{tmp_path}/lines"
    )
    assert timely_reports(FLIGHTS.read(spark, f"text:{tmp_path}/lines")).isEmpty()
    historical_df = timely_reports(FLIGHTS.read(spark, f"past:{tmp_path}/lines"))
    assert_same_rows(historical_df.select("ingest_time"), [(at(0),), (at(900),)])


def test_enrichment_is_rerunnable_and_fails_fast_on_existing_target(
    spark, small_dir, tmp_path
):
    inputs = read_tables(
        spark, small_dir, "weather_responses", "flight_messages", "airports"
    )

    def run_enrichment(target, topic="topic"):
        enrich_from_responses(
            *inputs,
            f"{tmp_path}/{topic}",
            f"{tmp_path}/rejects",
            f"{tmp_path}/{target}",
        )
        return [
            spark.read.parquet(f"{tmp_path}/{name}").count()
            for name in (target, topic, "rejects")
        ]

    assert run_enrichment("first") == run_enrichment("second")
    with pytest.raises(FileExistsError):
        run_enrichment("first", "another topic")
    assert not (tmp_path / "another topic").exists()


def test_streaming_job_reads_exported_lines(spark, awkward_dir, tmp_path):
    positions = read_table(spark, awkward_dir, "aircraft_positions")
    export_envelopes(positions, f"{tmp_path}/lines")
    sources = {"flights": f"text:{tmp_path}/lines"}
    await_all(
        [
            FLIGHT_CITY.start(
                spark,
                sources,
                f"{tmp_path}/tagged",
                f"{tmp_path}/checkpoint",
                drain=True,
            )
        ]
    )
    columns = [*AIRCRAFT.names, "aviation_time"]
    expected = to_tuples(positions.select(columns).dropna(subset="aviation_time"))
    assert_same_rows(
        FLIGHT_CITY.result(spark, f"{tmp_path}/tagged").select(columns), expected
    )
    assert_same_rows(
        decode_reports(FLIGHTS.read(spark, sources["flights"])).select(columns),
        expected,
    )


def test_each_message_is_accepted_or_quarantined_unmodified(
    spark, awkward_dir, tmp_path
):
    raw_dfs = read_tables(spark, awkward_dir, WEATHER.table, FLIGHTS.table)
    quarantine_messages(*raw_dfs, str(tmp_path))
    for feed, raw_df in zip((WEATHER, FLIGHTS), raw_dfs):
        columns = [feed.id_column, "ingest_time", F.col("value").cast("binary")]
        accepted_df = feed.read(
            spark, f"{tmp_path}/{feed.name}/verdict=accepted"
        ).select(columns)
        quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine").where(
            F.col("feed") == feed.name
        )
        combined_df = accepted_df.union(
            quarantined_df.select("source_id", "ingest_time", "payload")
        )
        assert_same_rows(combined_df, to_tuples(raw_df.select(columns)))
