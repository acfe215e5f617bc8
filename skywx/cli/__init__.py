"""The ``skywx`` CLI. Each subcommand is a thin wrapper around one library call."""

import argparse
import logging
import signal
from collections.abc import Sequence

import skywx
from skywx.cli import analyses, batch, live
from skywx.session import build_session
from skywx.sources import endpoints


def build_parser() -> argparse.ArgumentParser:
    """Build the argument parser. The parsed namespace exposes the command handler as ``run(spark, arguments)``."""
    parser = argparse.ArgumentParser(
        prog="skywx",
        description=skywx.__doc__,
        epilog=endpoints.__doc__,
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")
    for command_module in (live, batch, analyses):
        command_module.add_commands(subparsers)
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments and run the selected command."""
    run_in_session(build_parser().parse_args(argv))


def run_in_session(arguments: argparse.Namespace) -> None:
    """Run a parsed command in its own Spark session, shutting down gracefully on Ctrl-C or SIGTERM."""
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(skywx.__name__).setLevel(logging.INFO)
    with build_session() as spark:
        # Override Spark's signal handler: it cancels running jobs, which a streaming query would report as a failure.
        for stop_signal in (signal.SIGINT, signal.SIGTERM):
            signal.signal(stop_signal, signal.default_int_handler)
        try:
            arguments.run(spark, arguments)
        except KeyboardInterrupt:
            raise SystemExit("interrupted") from None
