"""Test jobs that update stored tables, covering reruns, incremental loads and failure recovery."""

import re
from contextlib import contextmanager
from datetime import date

import pytest
from pyspark.sql import functions as F

from skywx.operators.time_joins import asof_join
from skywx.plans.archive.positions import append_reports, get_appended_reports
from skywx.plans.archive.repair import repair, store_enriched
from skywx.plans.archive.revisions import record_arrivals
from skywx.plans.archive.weather import merge_weather, with_upsert_outcome
from skywx.plans.delivery.enrichment import backfill
from skywx.plans.tracks.repair import repair_tracks
from skywx.session import configured
from skywx.sources.folders import SharedPath
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_table, read_table_at
from tests.comparison import assert_same_rows, executed_plans, rows_read, to_tuples
from tests.samples import (
    aircraft,
    at,
    make_flight_line,
    create_df,
    position,
    make_weather_reading,
    table,
    weather_message,
)

DAY_S = 86_400


@pytest.fixture
def target(tmp_path):
    return str(tmp_path / "table")


@contextmanager
def dying_before_commit():
    """Make the next stored table write fail after its data files are written but before they are committed."""

    def fail_commit(*args):
        raise OSError("interrupted")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        OSError, match="interrupted"
    ):
        patch.setattr(SharedPath, "create_text", fail_commit)
        yield


def test_replace_preserves_other_partitions_and_existing_snapshots(spark, target):
    stored = StoredTable(spark, target, "part")
    stored.append(
        create_df(
            spark, "part INT, text STRING", [(1, "old"), (2, "old"), (None, "old")]
        )
    )
    snapshot = stored.read()
    stored.replace(create_df(spark, "part INT, text STRING", [(2, "new")]))
    assert_same_rows(
        StoredTable(spark, target).read(), [(1, "old"), (2, "new"), (None, "old")]
    )
    assert_same_rows(stored.read_partitions([2, None]), [(2, "new"), (None, "old")])
    assert_same_rows(snapshot, [(1, "old"), (2, "old"), (None, "old")])


def test_unused_paths_excludes_current_and_uncommitted_files(spark, target):
    stored = StoredTable(spark, target, "part")
    df = create_df(spark, "part INT, text STRING", [(1, "a"), (2, "b")])
    stored.replace(df)
    stored.replace(df.where(F.col("part") == 2))
    with dying_before_commit():
        stored.replace(df)
    replaced_dir, replaced_commit = stored.unused_paths()
    assert "/part=2/write=v1-" in replaced_dir and replaced_commit.endswith("01.json")


def test_concurrent_writer_cannot_overwrite_commit(spark, target):
    first = StoredTable(spark, target, "part")
    second = StoredTable(spark, target, "part")
    first.append(create_df(spark, "part INT, text STRING", [(1, "first")]))
    with pytest.raises(FileExistsError):
        second.append(create_df(spark, "part INT, text STRING", [(1, "second")]))
    assert_same_rows(StoredTable(spark, target).read(), [(1, "first")])


def test_backfill_overwrites_only_requested_dates(spark, target):
    def run_backfill(position_seconds, wind, *date_range):
        positions = table(spark, "aircraft_positions", map(position, position_seconds))
        readings = table(
            spark,
            "weather_readings",
            [make_weather_reading(second, wind=wind) for second in (-60, DAY_S + 1799)],
        )
        return (
            backfill(positions, readings, target, *date_range)
            .read()
            .select("aviation_time", "velocidad_viento")
        )

    run_backfill([-1, 0, DAY_S - 1, DAY_S], 1.0)
    result = run_backfill(
        [-1, 0, DAY_S - 1, DAY_S], 2.0, date(2025, 3, 31), date(2025, 3, 31)
    )
    assert_same_rows(
        result, [(at(-1), 1.0), (at(0), 2.0), (at(DAY_S - 1), 2.0), (at(DAY_S), 1.0)]
    )
    assert_same_rows(
        run_backfill([DAY_S], 3.0, date(2025, 3, 31)), [(at(-1), 1.0), (at(DAY_S), 3.0)]
    )


def test_weather_upsert_is_order_independent_idempotent_and_recoverable(spark, target):
    archive = table(
        spark,
        "weather_readings",
        [
            make_weather_reading(-DAY_S),
            make_weather_reading(0, arrival=5),
            make_weather_reading(900, arrival=999),
        ],
    )
    earlier = table(
        spark,
        "weather_messages",
        [weather_message(0, wind=1, arrival=4), weather_message(900, wind=2)],
    )
    later = table(
        spark,
        "weather_messages",
        [weather_message(0, wind=3, arrival=5), weather_message(DAY_S, wind=4)],
        3,
    )
    merge_weather(archive, later, target)
    with dying_before_commit():
        merge_weather(archive, earlier, target)
    merged = merge_weather(archive, earlier.union(later), target)
    assert_same_rows(
        with_upsert_outcome(merged.read()).select(
            "weather_time", "velocidad_viento", "outcome"
        ),
        [
            (at(-DAY_S), 10.0, "kept"),
            (at(0), 3.0, "updated"),
            (at(900), 10.0, "kept"),
            (at(DAY_S), 4.0, "inserted"),
        ],
    )


def test_append_reports_is_idempotent(spark, target):
    archive = table(
        spark, "aircraft_positions", [position(0, "TST1    "), position(None)]
    )
    lines = table(
        spark,
        "flight_messages",
        [make_flight_line(second, aircraft("TST1")) for second in (0, 45, 45, 90)],
    )
    append_reports(archive, lines.where(F.col("line_id") < 4), target)
    with dying_before_commit():
        append_reports(archive, lines, target)
    stored = append_reports(archive, lines, target).read()
    assert_same_rows(get_appended_reports(stored).select("line_id"), [(2,), (4,)])
    assert_same_rows(stored.select("position_id"), [(1,), (2,), (None,), (None,)])


def test_new_revisions_close_current_version_and_rerun_is_noop(spark, target):
    deliveries = [
        make_weather_reading(0, wind=wind, arrival=100 * n)
        for n, wind in enumerate([10.0, 10.0, 10.0, None, 10.0])
    ]
    readings = table(spark, "weather_readings", deliveries)
    other_city = table(
        spark, "weather_readings", [make_weather_reading(0, "Reus", arrival=0)], 9
    )
    record_arrivals(readings.where(F.col("reading_id") <= 2).union(other_city), target)
    record_arrivals(readings.where(F.col("reading_id") > 2), target)
    history = record_arrivals(readings, target).read()
    assert_same_rows(
        history.select("version", "reading_id", "known_from", "known_to", "deliveries"),
        [
            (1, 1, at(0), at(300), 3),
            (2, 4, at(300), at(400), 1),
            (3, 5, at(400), None, 1),
            (1, 9, at(0), None, 1),
        ],
    )


def test_out_of_order_history_load_matches_full_load(spark, awkward_dir, target):
    readings = read_table(spark, awkward_dir, "weather_readings")
    record_arrivals(readings.where("reading_id % 3 = 0"), target)
    with dying_before_commit():
        record_arrivals(readings, target)
    incremental = record_arrivals(readings.where("reading_id % 6 > 0"), target).read()
    assert_same_rows(
        incremental, to_tuples(record_arrivals(readings, f"{target}-at-once").read())
    )


def test_stored_table_input_uses_latest_snapshot_and_rejects_invalid_reads(
    spark, target
):
    airports = table(spark, "airports", [{"ciudad": "Reus"}])
    stored = StoredTable(spark, target, "part")
    for _ in range(2):
        stored.replace(airports.withColumn("part", F.lit(1)))
    assert to_tuples(read_table_at(spark, target, "airports")) == to_tuples(airports)
    with pytest.raises(ValueError, match="lacks latitud, longitud"):
        read_table_at(spark, target, "poll_cities")
    with pytest.raises(Exception, match="UNABLE_TO_INFER_SCHEMA"):
        spark.read.parquet(target)


def test_repair_updates_stored_rows_and_rerun_is_noop(spark, target):
    positions = table(
        spark,
        "aircraft_positions",
        [position(second) for second in (10, 100, 300, 1801, None)],
    )
    readings = table(
        spark,
        "weather_readings",
        [
            make_weather_reading(0, arrival=50),
            make_weather_reading(0, wind=None, arrival=200),
        ],
    )
    columns = ["position_id", "reading_id", "velocidad_viento"]
    unchanged = [(3, 2, None), (4, None, None), (5, None, None)]
    enriched = store_enriched(positions, readings, target).read()
    assert_same_rows(
        enriched.select(columns), [(1, None, None), (2, 1, 10.0), *unchanged]
    )

    assert_same_rows(
        repair(readings, target).select("position_id", "old_reading_id"),
        [(1, None), (2, 1)],
    )
    repaired = StoredTable(spark, target)
    assert_same_rows(
        repaired.read().select(columns), [(1, 2, None), (2, 2, None), *unchanged]
    )
    assert repair(readings, target).isEmpty()
    assert StoredTable(spark, target).version == repaired.version


def test_store_and_repair_avoid_unnecessary_position_shuffles(
    spark, target, monkeypatch
):
    redeliveries = [(0, 100 + 10 * (n // 3)) for n in range(30)]
    deliveries = [
        *redeliveries,
        (900, 950),
        (900, 990),
        (900, 990),
        (900, 2000),
        (7000, 7300),
        (7250, 9000),
    ]
    reports = [
        (50, 99),
        (50, 100),
        (50, 119),
        (50, 120),
        (50, 189),
        (50, 190),
        (900, 949),
        (900, 950),
        (901, 1999),
    ]
    reports += [
        (899, 2000),
        (900, 2000),
        (2700, 960),
        (2701, 960),
        (7199, 7200),
        (7200, 7201),
        (7250, 7300),
    ]
    positions = table(
        spark,
        "aircraft_positions",
        [position(second, arrival=arrival) for second, arrival in reports],
    )
    readings = table(
        spark,
        "weather_readings",
        [
            make_weather_reading(second, arrival=arrival)
            for second, arrival in deliveries
        ],
    )
    asof_joined_ids = []

    def find_reading_id(second, arrival):
        available = [
            (event_s, ingest_s, n)
            for n, (event_s, ingest_s) in enumerate(deliveries, 1)
            if ingest_s <= arrival
        ]
        return max(
            (reading for reading in available if 0 <= second - reading[0] <= 1800),
            default=[None],
        )[-1]

    def spy_asof_join(left, *args, **kwargs):
        asof_joined_ids.extend(to_tuples(left.select("position_id")))
        return asof_join(left, *args, **kwargs)

    monkeypatch.setattr("skywx.plans.archive.repair.asof_join", spy_asof_join)
    with executed_plans(spark) as plans:
        enriched = store_enriched(positions, readings, target).read()
        changes = repair(readings, target)
    expected = [
        (n, find_reading_id(second, arrival), find_reading_id(second, DAY_S))
        for n, (second, arrival) in enumerate(reports, 1)
    ]
    repaired = StoredTable(spark, target).read()
    assert_same_rows(
        enriched.select("position_id", "reading_id"),
        [(n, old) for n, old, _ in expected],
    )
    assert_same_rows(
        repaired.select("position_id", "reading_id"),
        [(n, new) for n, _, new in expected],
    )
    expected_changes = [(n, old, new) for n, old, new in expected if old != new]
    assert_same_rows(
        changes.select("position_id", "old_reading_id", "new_reading_id"),
        expected_changes,
    )
    assert sorted(asof_joined_ids) == [(4,), (5,)]
    assert not any("REBALANCE" in plan for plan in plans)


def test_store_and_repair_scan_intermediate_tables_once_and_skip_empty_lookup(
    spark, target
):
    report_times = range(0, 45_000, 100)
    reading_times = range(0, 45_000, 900)
    positions = table(spark, "aircraft_positions", map(position, report_times))
    readings = table(
        spark,
        "weather_readings",
        [make_weather_reading(second, arrival=DAY_S) for second in reading_times],
    )
    with executed_plans(spark) as plans, rows_read(spark) as store_read_counts:
        store_enriched(positions, readings, target)
    with rows_read(spark) as repair_read_counts:
        changes = repair(readings, target)
    assert changes.count() == len(report_times)
    assert sum(store_read_counts) == len(reading_times)
    assert sum("Join" in plan for plan in plans) == 1
    # The stored rows are read to find the changes and to apply them.
    assert 3 * len(report_times) <= sum(repair_read_counts) < 4 * len(report_times)


@pytest.mark.parametrize("deliveries", [0, 3, 12])
def test_repair_preserves_duplicate_ids_and_rows_with_nulls(spark, target, deliveries):
    duplicates = [position(10, arrival=101, position_id=1)] * 2
    rows_with_nulls = [
        position(10, ciudad=None),
        position(None),
        position(10, ingest_time=None),
    ]
    null_key_readings = [make_weather_reading(0, None), make_weather_reading(None)]
    readings = table(
        spark,
        "weather_readings",
        [
            *(make_weather_reading(0, arrival=100 + n) for n in range(deliveries)),
            *null_key_readings,
        ],
    )
    store_enriched(
        table(spark, "aircraft_positions", duplicates + rows_with_nulls),
        readings,
        target,
    )
    changes = repair(readings, target).select(
        "position_id", "old_reading_id", "new_reading_id"
    )
    latest_id = deliveries or None
    assert_same_rows(
        changes,
        (
            [(1, 2, latest_id), (1, 2, latest_id), (5, None, latest_id)]
            if deliveries
            else []
        ),
    )
    stored = StoredTable(spark, target).read().select("position_id", "reading_id")
    assert_same_rows(
        stored, [(1, latest_id), (1, latest_id), (3, None), (4, None), (5, latest_id)]
    )


def test_store_and_repair_write_one_file_per_date_partition(spark, target):
    keys = [
        (day * DAY_S, city) for day in range(40) for city in ("Girona", "Reus", "Vic")
    ]
    positions = table(
        spark,
        "aircraft_positions",
        [position(second, ciudad=city) for second, city in keys],
    )
    readings = table(
        spark,
        "weather_readings",
        [
            make_weather_reading(second, city, arrival=second + 9)
            for second, city in keys
        ],
    )
    with configured(spark, {"spark.sql.adaptive.coalescePartitions.enabled": False}):
        assert (
            len(store_enriched(positions, readings, target).read().inputFiles()) == 40
        )
        assert repair(readings, target).count() == len(keys)
    assert len(StoredTable(spark, target).read().inputFiles()) == 40


def test_repair_tracks_scans_valid_positions_once(spark, target):
    valid = [position(second) for second in range(100)]
    invalid = [position(0, flight=None)] * 3
    with executed_plans(spark) as plans, rows_read(spark) as read_counts:
        archive, quarantine = repair_tracks(
            table(spark, "aircraft_positions", valid + invalid), target
        )
    assert (archive.read().count(), quarantine.read().count()) == (
        len(valid),
        len(invalid),
    )
    assert sum(read_counts) == len(valid) + 2 * len(invalid)
    assert not re.search(r"has_place#\d+ ASC", "".join(plans))


def test_repair_tracks_overwrites_only_input_dates_in_both_tables(spark, target):
    def run_repair(rows, first_id):
        tables = repair_tracks(
            table(spark, "aircraft_positions", rows, first_id), target
        )
        return [
            sorted(
                row_id for (row_id,) in to_tuples(stored.read().select("position_id"))
            )
            for stored in tables
        ]

    initial_rows = [
        position(day * DAY_S, flight) for day in range(3) for flight in ("TST1", None)
    ]
    assert run_repair([*initial_rows, position(None)], 1) == [[1, 3, 5], [2, 4, 6, 7]]
    assert run_repair([position(0), position(DAY_S, flight=None)], 11) == [
        [5, 11],
        [6, 7, 12],
    ]
    assert run_repair([], 21) == [[5, 11], [6, 7, 12]]


def test_repair_tracks_preserves_duplicate_ids_rows_with_nulls_and_input_columns(
    spark, target
):
    duplicates = [position(0, position_id=1)] * 2
    rows = [
        *duplicates,
        position(0),
        position(9, lat=None),
        position(None),
        position(20, None, ciudad=None),
    ]
    positions = table(spark, "aircraft_positions", rows)
    archive, quarantine = (stored.read() for stored in repair_tracks(positions, target))
    assert (
        archive.columns
        == quarantine.columns
        == [*positions.columns, "outcome", "flight_date"]
    )
    assert_same_rows(
        archive.select("position_id", "outcome"), [(1, "kept"), (1, "kept")]
    )
    expected_quarantine = [(3, "repeat"), (4, "lost"), (5, "unusable"), (6, "unusable")]
    assert_same_rows(quarantine.select("position_id", "outcome"), expected_quarantine)
