"""Argument parsing helpers shared by the subcommands."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Iterable
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession

from skywx.catalog import get_docstring_summary
from skywx.sources.tables import read_table_at, table_path


class Subparsers(Protocol):
    """Interface of the object returned by ``ArgumentParser.add_subparsers``."""

    def add_parser(self, name: str, **options) -> ArgumentParser: ...


def add_command(
    subparsers: Subparsers,
    name: str,
    handler: Callable[[SparkSession, Namespace], None],
    help_text: str | None = None,
) -> ArgumentParser:
    """Register a subcommand. The help text defaults to the first line of the handler's docstring."""
    help_text = help_text or get_docstring_summary(handler)
    parser = subparsers.add_parser(name, help=help_text, description=help_text)
    parser.set_defaults(run=handler, fail=parser.error)
    return parser


def add_table_arguments(parser: ArgumentParser, table_names: Iterable[str]) -> None:
    """Add the ``--data`` directory option and a path override for each input table."""
    parser.add_argument(
        "--data",
        metavar="DIR",
        help="folder that holds the input tables as <table>.parquet",
    )
    for name in table_names:
        parser.add_argument(
            _to_option_flag(name),
            metavar="PATH",
            help=f"the {name} table, if it is not in that folder",
        )


def read_input_tables(
    spark: SparkSession, arguments: Namespace, table_names: Iterable[str]
) -> list[DataFrame]:
    """Read input tables declared with :func:`add_table_arguments`."""

    def resolve_path(name: str) -> str:
        if not (getattr(arguments, name) or arguments.data):
            arguments.fail(f"give --data or {_to_option_flag(name)}")
        return getattr(arguments, name) or table_path(arguments.data, name)

    return [read_table_at(spark, resolve_path(name), name) for name in table_names]


def add_sink_argument(parser: ArgumentParser) -> None:
    """Add the ``--to`` sink option, which defaults to the console."""
    parser.add_argument(
        "--to",
        default="console",
        metavar="SINK",
        help="where the rows go (default: console)",
    )


def _to_option_flag(name: str) -> str:
    return f"--{name.replace('_', '-')}"
