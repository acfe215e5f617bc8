"""Batch commands that write to a target: data delivery and stored table maintenance."""

from argparse import Namespace
from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import SparkSession

from skywx.catalog import get_docstring_summary
from skywx.cli.arguments import (
    Subparsers,
    add_command,
    add_table_arguments,
    read_input_tables,
)
from skywx.plans.airfield.landings import log_landings
from skywx.plans.archive.positions import append_reports
from skywx.plans.archive.repair import repair, store_enriched
from skywx.plans.archive.revisions import record_arrivals
from skywx.plans.archive.weather import merge_weather
from skywx.plans.delivery.enrichment import backfill, enrich_from_responses
from skywx.plans.delivery.export import export_envelopes
from skywx.plans.delivery.publishing import publish_weather
from skywx.plans.delivery.quarantine import quarantine_messages
from skywx.plans.places.home_cities import deliver_cities
from skywx.plans.tracks.repair import repair_tracks
from skywx.plans.traffic.sketches import store_sketches
from skywx.sources.sinks import write_to_sink

# Maps each job parameter to its CLI flag and argparse settings.
_OPTIONS = {
    "target": ("--to", {"required": True, "help": "where the result goes"}),
    "topic": (
        "--topic",
        {
            "required": True,
            "help": "the weather topic, or a folder that stands in for it",
        },
    ),
    "rejects": ("--rejects", {"required": True, "help": "where unusable responses go"}),
    "first_day": (
        "--first-day",
        {"type": date.fromisoformat, "help": "a UTC date (default: the earliest)"},
    ),
    "last_day": (
        "--last-day",
        {"type": date.fromisoformat, "help": "a UTC date (default: the latest)"},
    ),
}


@dataclass(frozen=True)
class _Job:
    """A batch job whose function takes the input tables, then keyword parameters, and may return its changes."""

    function: Callable
    tables: tuple[str, ...]
    parameters: tuple[str, ...] = ("target",)
    lists_changes: bool = False

    def run(self, spark: SparkSession, arguments: Namespace) -> None:
        kwargs = {name: getattr(arguments, name) for name in self.parameters}
        result = self.function(
            *read_input_tables(spark, arguments, self.tables), **kwargs
        )
        if self.lists_changes:
            write_to_sink(result, arguments.changes, append=True)


_JOBS = {
    "publish": _Job(publish_weather, ("weather_responses",), ("topic", "rejects")),
    "assign-cities": _Job(deliver_cities, ("aircraft_distances",)),
    "backfill": _Job(
        backfill,
        ("aircraft_positions", "weather_readings"),
        ("target", "first_day", "last_day"),
    ),
    "enrich": _Job(
        enrich_from_responses,
        ("weather_responses", "flight_messages", "airports"),
        ("topic", "rejects", "target"),
    ),
    "export": _Job(export_envelopes, ("aircraft_positions",)),
    "quarantine": _Job(quarantine_messages, ("weather_messages", "flight_messages")),
    "merge-weather": _Job(merge_weather, ("weather_readings", "weather_messages")),
    "append-positions": _Job(append_reports, ("aircraft_positions", "flight_messages")),
    "record-revisions": _Job(record_arrivals, ("weather_readings",)),
    "store-enriched": _Job(store_enriched, ("aircraft_positions", "weather_readings")),
    "repair": _Job(repair, ("weather_readings",), lists_changes=True),
    "repair-tracks": _Job(repair_tracks, ("aircraft_positions",)),
    "log-landings": _Job(log_landings, ("radar_points", "runways", "airport_winds")),
    "store-sketches": _Job(store_sketches, ("aircraft_positions",)),
}


def add_commands(subparsers: Subparsers) -> None:
    """Register one subcommand per batch job."""
    for name, job in _JOBS.items():
        parser = add_command(
            subparsers, name, job.run, get_docstring_summary(job.function)
        )
        add_table_arguments(parser, job.tables)
        for parameter in job.parameters:
            flag, settings = _OPTIONS[parameter]
            parser.add_argument(flag, dest=parameter, **settings)
        if job.lists_changes:
            parser.add_argument(
                "--changes",
                default="console",
                metavar="SINK",
                help="where the changes are listed",
            )
