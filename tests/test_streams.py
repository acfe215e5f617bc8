"""Tests for streaming jobs: restarts, crash recovery, late data and state eviction."""

import pytest
from pyspark.sql.streaming import DataStreamWriter

from skywx.session import LOCAL_CHECKPOINT_SETTINGS, configured
from skywx.sources.feeds import BATCH_BYTES_SETTING, FLIGHTS, WEATHER
from skywx.sources.tables import read_tables, table_path
from skywx.specs import load_sql_statements
from skywx.streaming import jobs, journal
from skywx.streaming.boards import AIRCRAFT_BOARD, WEATHER_BOARD
from skywx.streaming.deduplication import WEATHER_DEDUP
from skywx.streaming.ingest import DUAL_FEED, FLIGHT_CITY, WEATHER_INGEST
from skywx.streaming.jobs import await_all, start_all
from skywx.streaming.joins import (
    FLIGHT_WEATHER,
    FLIGHT_WEATHER_OUTER,
    FLIGHT_WEATHER_TIMELY,
    LOW_FLIGHT_ALERTS,
)
from skywx.streaming.lateness import ARRIVAL_DISORDER_SETTING
from skywx.streaming.latest_weather import LATEST_WEATHER
from skywx.streaming.replay import replay_in_order
from skywx.streaming.wind_warnings import WIND_WARNINGS
from skywx.streaming.windows import CITY_HOURS, CONTACT_SESSIONS, FEED_LOAD
from tests.comparison import assert_same_table, run_sql, to_tuples
from tests.live import StreamingJobHarness
from tests.samples import aircraft, at, make_flight_line, table, weather_message

# Messages with no usable payload that only advance the watermark by a day.
NEXT_DAY_MESSAGES = {
    "weather": [weather_message(None, arrival=86_400)],
    "flights": [make_flight_line(86_400)],
}


@pytest.fixture
def live(spark, tmp_path):
    with configured(
        spark, {"spark.sql.shuffle.partitions": 2, **LOCAL_CHECKPOINT_SETTINGS}
    ):
        yield lambda job: StreamingJobHarness(spark, job, tmp_path)


@pytest.mark.parametrize(
    ("job", "id_column"), [(WEATHER_INGEST, "message_id"), (FLIGHT_CITY, "line_id")]
)
def test_ingest_is_exactly_once_after_crash(live, job, id_column):
    harness = live(job)
    harness.resume_with([weather_message(0)], [make_flight_line(0, aircraft())])
    harness.crash_before_commit()
    harness.resume_with([weather_message(0)], [make_flight_line(0, aircraft())])
    assert harness.rows(id_column) == [(1,), (2,)]


def test_unbounded_join_matches_late_records_after_restart_with_more_partitions(
    spark, live
):
    harness = live(FLIGHT_WEATHER)
    harness.resume_with(
        [weather_message(0), *NEXT_DAY_MESSAGES["weather"]],
        [make_flight_line(60, aircraft()), *NEXT_DAY_MESSAGES["flights"]],
    )
    harness.crash_before_commit()
    late_lines = [
        make_flight_line(second, aircraft(), arrival=90_000)
        for second in (-1801, -1800, 61)
    ]
    with configured(spark, {"spark.sql.shuffle.partitions": 5}):
        harness.resume_with([weather_message(900, arrival=90_000)], late_lines)
    assert harness.rows("weather_time", "deltaT") == [
        (at(0), -1800),
        (at(0), 60),
        (at(900), -840),
        (at(900), -839),
    ]


def test_salt_bucket_count_is_independently_configurable(spark, live):
    harness = live(FLIGHT_WEATHER)
    with configured(spark, {jobs.SALT_BUCKETS_SETTING: 5}):
        harness.resume_with([weather_message(0)])
    assert harness.state_rows() == 5 * 2


def test_timely_join_matches_up_to_lateness_limit_then_evicts_state(live):
    harness = live(FLIGHT_WEATHER_TIMELY)
    lines = [
        make_flight_line(0, aircraft(), arrival=60),
        make_flight_line(0, aircraft(), arrival=61),
        make_flight_line(3598),
    ]
    harness.resume_with([weather_message(None, arrival=3599)], lines)
    harness.resume_with(
        [weather_message(1800, arrival=3600), weather_message(1800, arrival=3601)]
    )
    assert harness.state_rows() > 0
    harness.resume_with(**NEXT_DAY_MESSAGES)
    assert harness.rows("line_id", "message_id", "deltaT") == [(1, 2, -1800)]
    assert harness.state_rows() == 0


def test_future_event_time_does_not_make_other_records_late(live):
    harness = live(FLIGHT_WEATHER_TIMELY)
    harness.resume_with(
        [weather_message(10**6, arrival=0)],
        [make_flight_line(10**7, aircraft(), arrival=0)],
    )
    harness.resume_with([weather_message(10)], [make_flight_line(10, aircraft())])
    assert harness.rows("line_id", "message_id") == [(2, 2)]


def test_out_of_order_messages_are_accepted_within_configured_tolerance(spark, live):
    harness = live(WEATHER_DEDUP)
    with configured(spark, {ARRIVAL_DISORDER_SETTING: 7200}):
        harness.resume_with([weather_message(7200)])
        harness.resume_with([weather_message(0)])
    assert harness.rows("message_id") == [(1,), (2,)]


def test_outer_join_emits_unmatched_reports_only_after_watermark_passes(live):
    harness = live(FLIGHT_WEATHER_OUTER)
    harness.resume_with(
        [weather_message(0)],
        [
            make_flight_line(
                0, aircraft(), aircraft(near="Tarragona"), {"flight": "TST2"}
            )
        ],
    )
    assert harness.rows("ac_index", "message_id") == [(0, 1)]
    harness.resume_with(**NEXT_DAY_MESSAGES)
    assert harness.rows("ac_index", "ciudad", "message_id") == [
        (0, "Girona", 1),
        (1, "Tarragona", None),
        (2, None, None),
    ]
    assert harness.state_rows() == 0


def test_alert_is_raised_when_wind_reading_arrives_after_report(spark, live):
    airports_df = table(
        spark, "airports", [{"ciudad": "Figueres", "lat": 42.0, "lon": 2.9}]
    )
    harness = live(LOW_FLIGHT_ALERTS.with_tables(airports_df))
    harness.resume_with(
        flights=[
            make_flight_line(100, aircraft(alt_baro=4999), aircraft(alt_baro=5000))
        ]
    )
    harness.resume_with(
        [
            weather_message(0, "Figueres", wind=40, arrival=900),
            *NEXT_DAY_MESSAGES["weather"],
        ],
        NEXT_DAY_MESSAGES["flights"],
    )
    assert harness.rows("line_id", "ac_index", "airport_id", "message_id") == [
        (1, 0, 1, 1)
    ]
    assert harness.state_rows() == 0


def test_report_joins_weather_as_of_arrival_even_if_weather_is_read_ahead(spark, live):
    harness = live(LATEST_WEATHER)
    with configured(spark, {ARRIVAL_DISORDER_SETTING: 900}):
        harness.resume_with(
            [
                weather_message(event_time, arrival=arrival)
                for event_time, arrival in [(0, 10), (-900, 20), (900, 910)]
            ]
        )
        harness.resume_with(
            flights=[
                make_flight_line(5, aircraft(), arrival=arrival)
                for arrival in (10, 30, 910, 911)
            ]
        )
    assert harness.rows("line_id", "message_id", "deltaT") == [
        (1, None, None),
        (2, 1, 5),
        (3, 1, 5),
        (4, 3, -895),
    ]


def test_message_beyond_out_of_order_tolerance_is_recorded_as_late(spark, live):
    harness = live(WEATHER_DEDUP)
    harness.resume_with([weather_message(5000, arrival=5000.5)])
    harness.resume_with(
        [weather_message(3080, arrival=4880.5), weather_message(4000, arrival=4880.4)]
    )
    assert harness.rows("message_id") == [(1,), (2,)]
    late_df = WEATHER_DEDUP.journal(spark, str(harness.checkpoint)).late_messages(
        WEATHER
    )
    assert to_tuples(late_df.select("message_id")) == [(3,)]


def test_journal_ingests_messages_exactly_once_after_crash(live):
    harness = live(LATEST_WEATHER)
    harness.resume_with(flights=[make_flight_line(0, aircraft())])
    harness.crash_before_commit("intake")
    harness.resume_with(flights=[make_flight_line(1, aircraft())])
    assert harness.rows("line_id") == [(1,), (2,)]


@pytest.mark.parametrize(
    ("job", "rows"),
    [(FLIGHT_WEATHER_OUTER, 3), (FLIGHT_WEATHER_TIMELY, 1), (CITY_HOURS, 1)],
)
def test_job_emits_rows_and_evicts_state_while_weather_feed_is_idle(live, job, rows):
    harness = live(job)
    harness.resume_with(
        [weather_message(0)],
        [make_flight_line(second, aircraft()) for second in (0, 900, 1000)],
    )
    harness.resume_with(flights=[make_flight_line(86_400, aircraft())])
    assert (len(harness.rows("ciudad")), harness.state_rows()) == (rows, 1)


def test_running_job_processes_new_files_and_fails_on_corrupt_file(
    spark, live, tmp_path
):
    harness = live(WIND_WARNINGS)
    query = WIND_WARNINGS.start(
        spark, harness.sources, str(harness.target), str(harness.checkpoint)
    )
    try:
        harness.send([weather_message(0, wind=50)])
        query.processAllAvailable()
        assert harness.rows("transition") == [("raised",)]
    finally:
        (tmp_path / "weather" / "broken.parquet").write_text(
            "made up for the test: this is no Parquet file"
        )
        with pytest.raises(Exception, match="broken.parquet"):
            await_all([query])
    assert spark.streams.active == []


def test_deduplication_emits_first_message_immediately_and_evicts_state_later(live):
    harness = live(WEATHER_DEDUP)
    harness.resume_with([weather_message(0, arrival=9), weather_message(0, arrival=5)])
    assert harness.rows("message_id") == [(2,)]
    harness.resume_with(
        [weather_message(0, wind=99, arrival=1800), weather_message(900, arrival=1800)]
    )
    assert harness.state_rows() == 2
    harness.resume_with(NEXT_DAY_MESSAGES["weather"])
    assert harness.rows("message_id") == [(2,), (4,)]
    assert harness.state_rows() == 0


def test_deduplication_recovers_from_crash_between_write_and_commit(spark, live):
    harness = live(WEATHER_DEDUP)
    with configured(spark, {"spark.sql.streaming.noDataMicroBatches.enabled": False}):
        harness.resume_with([weather_message(0)])
        harness.crash_before_commit()
        harness.resume_with([weather_message(0), weather_message(0, "Reus")])
    assert harness.rows("message_id") == [(1,), (3,)]


def test_active_warning_survives_restart_and_clears_only_below_lower_threshold(live):
    harness = live(WIND_WARNINGS)
    harness.resume_with([weather_message(0, wind=39.9), weather_message(900, wind=40)])
    stale_message = weather_message(450, wind=0, arrival=1000)
    harness.resume_with(
        [
            stale_message,
            *[
                weather_message(900 * n, wind=wind)
                for n, wind in enumerate([50, 30, 29.9], 2)
            ],
        ]
    )
    assert harness.rows("message_id", "transition") == [(2, "raised"), (6, "cleared")]


def test_weather_board_counts_each_message_once_and_keeps_latest(live):
    harness = live(WEATHER_BOARD)
    harness.resume_with(
        [
            weather_message(900),
            *[weather_message(0, city) for city in ("Reus", "Valls", "Vic")],
        ]
    )
    harness.crash_before_commit()
    harness.resume_with([weather_message(0, arrival=2000)])
    expected = [("Girona", 1, 2), ("Reus", 2, 1), ("Valls", 3, 1), ("Vic", 4, 1)]
    assert harness.rows("ciudad", "message_id", "messages") == expected


def test_aircraft_board_counts_late_report_without_overwriting_latest_position(live):
    harness = live(AIRCRAFT_BOARD)
    harness.resume_with(flights=[make_flight_line(100, aircraft(alt_baro=200))])
    harness.resume_with(
        flights=[make_flight_line(50, aircraft(alt_baro=100), arrival=5000)]
    )
    assert harness.rows("first_seen", "last_seen", "reports", "alt_baro") == [
        (at(50), at(100), 2, 200)
    ]


def test_board_writes_only_changed_rows_and_compacts_them(spark, live, monkeypatch):
    monkeypatch.setattr(jobs, "WRITES_PER_TIER", 2)
    monkeypatch.setattr(jobs, "TOP_TIER", 1)
    harness = live(AIRCRAFT_BOARD)
    fleet = [aircraft(f"TST{n}") for n in range(5000)]
    changelog_row_counts = []
    for second in range(6):
        harness.resume_with(
            flights=[make_flight_line(second, *(fleet[:20] if second else fleet))]
        )
        changelog_row_counts.append(
            AIRCRAFT_BOARD.changes(spark, str(harness.target)).read().count()
        )
    assert changelog_row_counts == [5000, 5020, 5000, 5020, 5040, 5000]
    assert harness.rows("reports") == [(1,)] * 4980 + [(6,)] * 20


def test_board_rejects_mismatched_checkpoint(live, tmp_path):
    harness = live(WEATHER_BOARD)
    harness.resume_with([weather_message(0)])
    harness.checkpoint = tmp_path / "another"
    with pytest.raises(ValueError, match="another checkpoint"):
        harness.resume_with()


def test_contact_session_spans_restart_and_is_emitted_when_closed(live):
    harness = live(CONTACT_SESSIONS)
    harness.resume_with(flights=[make_flight_line(0, aircraft())])
    harness.resume_with(
        flights=[
            make_flight_line(300, aircraft()),
            make_flight_line(601, aircraft(alt_baro=None)),
            make_flight_line(900),
        ]
    )
    assert harness.rows("first_seen", "last_seen", "reports", "lost_airborne") == [
        (at(0), at(300), 2, True)
    ]
    assert harness.state_rows() == 1


def test_windows_are_emitted_and_evicted_as_watermark_advances(live):
    harness = live(FEED_LOAD)
    harness.resume_with(
        flights=[
            make_flight_line(0, aircraft(), aircraft()),
            make_flight_line(5000, aircraft()),
        ]
    )
    assert harness.rows("window_start", "reports", "flights") == [
        (at(start), 2, 1) for start in (-600, -300, 0)
    ]
    assert harness.state_rows() == 3


def test_hourly_window_stays_open_for_last_joinable_weather_message(live):
    harness = live(CITY_HOURS)
    harness.resume_with(
        [weather_message(3600, arrival=5400)],
        [make_flight_line(3599, aircraft()), make_flight_line(7198)],
    )
    harness.resume_with([weather_message(None, arrival=7199)])
    harness.resume_with(
        [weather_message(5399, wind=20, arrival=7199), *NEXT_DAY_MESSAGES["weather"]],
        NEXT_DAY_MESSAGES["flights"],
    )
    assert harness.rows("window_start", "pairs", "mean_wind", "mean_delta_t") == [
        (at(0), 2, 15, -900.5)
    ]
    assert harness.state_rows() == 0


@pytest.mark.parametrize(
    ("job", "statement"),
    [
        (FLIGHT_WEATHER_OUTER, "flight_weather_outer_stream"),
        (LATEST_WEATHER, "flight_latest_weather_stream"),
        (WIND_WARNINGS, "wind_warning_stream"),
    ],
)
def test_results_are_independent_of_micro_batch_boundaries(
    spark, awkward_dir, job, statement
):
    replayed_df = replay_in_order(spark, awkward_dir, job, slices=7)
    assert_same_table(
        replayed_df, run_sql(load_sql_statements()[statement], awkward_dir)
    )


ORDERED_JOBS = {
    "flight_weather_timely_stream": FLIGHT_WEATHER_TIMELY,
    "flight_weather_outer_stream": FLIGHT_WEATHER_OUTER,
    "low_flight_wind_alert_stream": LOW_FLIGHT_ALERTS,
    "city_window_stats_stream": CITY_HOURS,
    "sliding_traffic_stream": FEED_LOAD,
    "contact_sessions_stream": CONTACT_SESSIONS,
    "weather_dedup_stream": WEATHER_DEDUP,
    "flight_latest_weather_stream": LATEST_WEATHER,
    "wind_warning_stream": WIND_WARNINGS,
}


@pytest.fixture(scope="module", params=["sorted", "unsorted"])
def backlog(request, spark, awkward_dir, tmp_path_factory):
    """Write each captured feed as four files, including an empty far-future message as an end-of-stream sentinel."""
    sources = {}
    for feed in (WEATHER, FLIGHTS):
        sources[feed.name] = f"{tmp_path_factory.mktemp(feed.name)}/messages"
        messages_df = feed.read(spark, table_path(awkward_dir, feed.table))
        sentinel_df = spark.range(1).selectExpr(
            "timestamp_seconds(260000000000) AS ingest_time"
        )
        messages_df = messages_df.unionByName(sentinel_df, allowMissingColumns=True)
        partitioned_df = (
            messages_df.repartitionByRange(4, "ingest_time")
            if request.param == "sorted"
            else messages_df.repartition(4)
        )
        partitioned_df.write.parquet(sources[feed.name])
    return sources


@pytest.mark.parametrize("name", ORDERED_JOBS)
def test_backlog_processed_in_small_batches_matches_reference_sql(
    spark, live, awkward_dir, backlog, monkeypatch, name
):
    job = ORDERED_JOBS[name]
    harness = live(job.with_tables(*read_tables(spark, awkward_dir, *job.tables)))
    harness.sources = backlog
    total_bytes = sum(
        feed.read(spark, backlog[feed.name]).selectExpr("sum(length(value))").first()[0]
        for feed in job.feeds
    )
    monkeypatch.setattr(journal, "task_slots", lambda spark: 2)
    with configured(spark, {BATCH_BYTES_SETTING: total_bytes // 7}):
        harness.resume_with()
    expected = run_sql(load_sql_statements()[name], awkward_dir)
    assert harness.query.lastProgress.batchId >= 3
    assert_same_table(
        job.result(spark, str(harness.target)).select(expected.column_names), expected
    )


@pytest.fixture
def start_dual_feed(spark, live, tmp_path):
    harness = live(DUAL_FEED[0])
    harness.send([weather_message(0)], [make_flight_line(0, aircraft())])

    def start_queries(flight_sink=str(tmp_path / "reports")):
        targets = dict(zip(DUAL_FEED, [str(tmp_path / "readings"), flight_sink]))
        return start_all(spark, targets, harness.sources, str(harness.checkpoint))

    return start_queries


def test_dual_feed_triggers_weather_every_ten_seconds_and_flights_immediately(
    start_dual_feed, monkeypatch
):
    triggers = []
    original_trigger = DataStreamWriter.trigger

    def record_trigger(writer, **kwargs):
        triggers.append(kwargs)
        return original_trigger(writer, **kwargs)

    monkeypatch.setattr(DataStreamWriter, "trigger", record_trigger)
    for query in start_dual_feed():
        query.stop()
    assert triggers == [
        {"processingTime": "10 seconds"},
        {"processingTime": "0 seconds"},
    ]


def test_second_stream_failure_propagates_and_stops_first_stream(
    spark, start_dual_feed, tmp_path
):
    (tmp_path / "flights" / "broken.parquet").write_text(
        "made up for the test: this is no Parquet file"
    )
    with pytest.raises(Exception, match="broken.parquet"):
        await_all(start_dual_feed())
    assert spark.streams.active == []


def test_keyboard_interrupt_stops_both_streams(spark, start_dual_feed, monkeypatch):
    class InterruptedClock:
        @staticmethod
        def sleep(seconds):
            raise KeyboardInterrupt

    monkeypatch.setattr(jobs, "time", InterruptedClock)
    with pytest.raises(KeyboardInterrupt):
        await_all(start_dual_feed())
    assert spark.streams.active == []


def test_startup_failure_leaves_no_active_streams(spark, start_dual_feed):
    with pytest.raises(ValueError, match="kafka"):
        start_dual_feed("kafka://no-topic")
    assert spark.streams.active == []
