"""Long-running commands: streaming jobs and the weather poller."""

import logging
from argparse import Namespace

from pyspark.sql import SparkSession

from skywx.catalog import STREAMS
from skywx.cli.arguments import (
    Subparsers,
    add_command,
    add_table_arguments,
    read_input_tables,
)
from skywx.plans.delivery.polling import PollLimits, poll_and_publish
from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.sources.weather_service import home_poll_cities
from skywx.sources.workspace import create_scratch_folder
from skywx.streaming.jobs import UpsertJob, await_all, start_all

log = logging.getLogger(__name__)


def add_commands(subparsers: Subparsers) -> None:
    """Register the ``stream`` and ``poll`` subcommands."""
    stream = add_command(subparsers, "stream", run_stream)
    stream.add_argument("job", choices=STREAMS, metavar="JOB", help=", ".join(STREAMS))
    for feed in (WEATHER, FLIGHTS):
        stream.add_argument(
            f"--{feed.name}",
            metavar="SOURCE",
            help=f"where the {feed.name} feed comes from",
        )
    add_table_arguments(stream, ["airports"])
    stream.add_argument(
        "--to", nargs="+", metavar="SINK", help="one sink per output (default: console)"
    )
    stream.add_argument(
        "--checkpoint",
        metavar="DIR",
        help="where to resume from; without it the job starts afresh",
    )
    stream.add_argument(
        "--drain",
        action="store_true",
        help="end once everything that has arrived is processed",
    )

    poll = add_command(subparsers, "poll", run_poll)
    poll.add_argument(
        "--service",
        required=True,
        metavar="URL",
        help="the weather service's forecast endpoint",
    )
    add_table_arguments(poll, ["poll_cities"])
    poll.add_argument(
        "--topic", required=True, metavar="SINK", help="where the weather messages go"
    )
    poll.add_argument(
        "--rejects",
        default="console",
        metavar="SINK",
        help="where failed polls go (default: console)",
    )
    poll.add_argument("--capture", metavar="SINK", help="where to keep the raw answers")
    poll.add_argument(
        "--polls",
        type=int,
        default=PollLimits.polls,
        help="at most this many (default: %(default)s)",
    )
    poll.add_argument(
        "--pause",
        type=float,
        default=PollLimits.pause_s,
        help="in seconds (default: %(default)s)",
    )
    poll.add_argument(
        "--time-limit",
        type=float,
        default=PollLimits.time_limit_s,
        help="in seconds (default: %(default)s)",
    )
    poll.add_argument(
        "--connections",
        type=int,
        default=PollLimits.connections,
        help="requests at a time (default: %(default)s)",
    )


def run_stream(spark: SparkSession, arguments: Namespace) -> None:
    """Run a streaming job until interrupted, resuming from its checkpoint if there is one."""
    jobs = [
        job.with_tables(*read_input_tables(spark, arguments, job.tables))
        for job in STREAMS[arguments.job]
    ]
    sources = {
        feed.name: getattr(arguments, feed.name) for job in jobs for feed in job.feeds
    }
    sinks = arguments.to or ["console"] * len(jobs)
    if missing_flags := [
        f"--{name}" for name, address in sources.items() if not address
    ]:
        arguments.fail(f"{arguments.job} needs {' and '.join(missing_flags)}")
    if len(sinks) != len(jobs):
        arguments.fail(
            f"--to needs one sink for each of: {', '.join(job.name for job in jobs)}"
        )
    if not arguments.checkpoint and set(sinks) != {"console"}:
        arguments.fail("only the console can do without --checkpoint")
    if "console" in sinks and any(isinstance(job, UpsertJob) for job in jobs):
        arguments.fail(f"{arguments.job} keeps a table, so --to must name a folder")
    checkpoint_dir = arguments.checkpoint or create_scratch_folder(spark, "stream")
    try:
        await_all(
            start_all(
                spark, dict(zip(jobs, sinks)), sources, checkpoint_dir, arguments.drain
            )
        )
    except KeyboardInterrupt:
        log.info("stopped %s", arguments.job)


def run_poll(spark: SparkSession, arguments: Namespace) -> None:
    """Poll the weather service for the home cities, or for a table of cities, and publish the responses."""
    has_city_table = arguments.data or arguments.poll_cities
    cities_df = (
        read_input_tables(spark, arguments, ["poll_cities"])[0]
        if has_city_table
        else home_poll_cities(spark)
    )
    limits = PollLimits(
        arguments.polls, arguments.pause, arguments.time_limit, arguments.connections
    )
    poll_and_publish(
        cities_df,
        arguments.service,
        arguments.topic,
        arguments.rejects,
        arguments.capture,
        limits,
    )
