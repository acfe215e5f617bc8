"""Tests for the command-line interface."""

import signal
import subprocess
import sys
import time
from datetime import date

import pytest
from pyspark.ml import PipelineModel

from skywx.catalog import reports
from skywx.cli import build_parser
from skywx.sources.stored import StoredTable
from skywx.sources.tables import read_table, table_path
from skywx.streaming.boards import WEATHER_BOARD
from tests.comparison import to_tuples
from tests.live import StreamingJobHarness
from tests.samples import weather_message


@pytest.fixture
def run(spark):
    def run_command(*argv):
        args = build_parser().parse_args(list(map(str, argv)))
        args.run(spark, args)

    return run_command


def test_help_lists_all_reports(capsys):
    with pytest.raises(SystemExit):
        build_parser().parse_args(["report", "--help"])
    assert set(reports()) <= set(capsys.readouterr().out.split())


def test_table_command_exports_backfilled_day(spark, run, small_dir, tmp_path):
    run(
        "backfill",
        "--data",
        small_dir,
        "--to",
        tmp_path / "table",
        "--first-day=2025-03-28",
        "--last-day=2025-03-28",
    )
    run("table", tmp_path / "table", "--to", tmp_path / "copy")
    assert to_tuples(
        spark.read.parquet(f"{tmp_path}/copy").select("flight_date").distinct()
    ) == [(date(2025, 3, 28),)]


@pytest.mark.parametrize(
    "command", ["merge-weather", "append-positions", "record-revisions", "log-landings"]
)
def test_maintenance_commands_populate_target_table(
    spark, run, small_dir, tmp_path, command
):
    run(command, "--data", small_dir, "--to", tmp_path)
    assert not StoredTable(spark, str(tmp_path)).read().isEmpty()


def test_repair_writes_change_log(spark, run, small_dir, tmp_path):
    run("store-enriched", "--data", small_dir, "--to", tmp_path / "table")
    run(
        "repair",
        "--data",
        small_dir,
        "--to",
        tmp_path / "table",
        "--changes",
        tmp_path / "changes",
    )
    assert (
        spark.read.parquet(f"{tmp_path}/changes")
        .where("new_reading_id IS NOT NULL")
        .count()
        > 0
    )


def test_estimates_flights_from_stored_sketches(run, small_dir, tmp_path, capsys):
    run("store-sketches", "--data", small_dir, "--to", tmp_path)
    run("estimate-flights", tmp_path)
    assert "flights_estimate" in capsys.readouterr().out


def test_table_command_merges_board_updates(spark, run, tmp_path):
    harness = StreamingJobHarness(spark, WEATHER_BOARD, tmp_path)
    for second in (0, 900):
        harness.resume_with([weather_message(second)])
    run("table", harness.target, "--to", tmp_path / "copy")
    assert to_tuples(
        spark.read.parquet(f"{tmp_path}/copy").select("message_id", "messages")
    ) == [(2, 2)]


def test_accepts_table_path_without_data_dir(spark, run, small_dir, tmp_path):
    source = table_path(small_dir, "aircraft_distances")
    run("assign-cities", "--aircraft-distances", source, f"--to=json:{tmp_path}/out")
    assert (
        spark.read.json(f"{tmp_path}/out").count()
        == read_table(spark, small_dir, "aircraft_distances").count()
    )


def test_train_saves_loadable_model(run, small_dir, tmp_path):
    run(
        "train",
        "temperature",
        "--data",
        small_dir,
        "--cutoff",
        "2025-03-29",
        "--save-model",
        tmp_path / "model",
    )
    assert len(PipelineModel.load(f"{tmp_path}/model").stages) == 2


@pytest.mark.parametrize(
    ("words", "complaint"),
    [
        ("stream flight-weather --weather a --checkpoint c", "needs --flights"),
        (
            "stream dual-feed --weather a --flights b --checkpoint c --to d",
            "one sink for each of: weather, flights",
        ),
        (
            "stream low-flight-alerts --weather a --flights b --checkpoint c",
            "give --data or --airports",
        ),
        (
            "stream flight-city --flights a --to b",
            "only the console can do without --checkpoint",
        ),
        ("stream weather-board --weather a", "--to must name a folder"),
        ("export --to d", "give --data or --aircraft-positions"),
    ],
)
def test_reports_missing_arguments(run, capsys, words, complaint):
    with pytest.raises(SystemExit):
        run(*words.split())
    assert complaint in capsys.readouterr().err


def test_stream_prints_rows_and_exits_cleanly_on_sigint(
    run, small_dir, tmp_path, pytestconfig
):
    run(
        "publish",
        "--data",
        small_dir,
        "--topic",
        tmp_path / "topic",
        "--rejects",
        tmp_path / "rejects",
    )
    argv = [
        "stream",
        "weather-ingest",
        "--weather",
        tmp_path / "topic",
        "--checkpoint",
        tmp_path,
    ]
    output_path = tmp_path / "output.txt"
    with output_path.open("w") as log:
        process = subprocess.Popen(
            [sys.executable, "-m", "skywx", *argv],
            stdout=log,
            cwd=pytestconfig.rootpath,
        )
    try:
        deadline = time.monotonic() + 180
        while process.poll() is None and time.monotonic() < deadline:
            if (tmp_path / "weather-ingest/commits/0").exists():
                process.send_signal(signal.SIGINT)
                break
            time.sleep(0.2)
        assert process.wait(60) == 0
    finally:
        process.kill()
    assert "velocidad_viento" in output_path.read_text()
