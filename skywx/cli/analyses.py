"""Analysis commands: reports, model backtests and stored table inspection."""

from argparse import Namespace, RawDescriptionHelpFormatter
from datetime import UTC, datetime

from pyspark.sql import SparkSession

from skywx.catalog import STREAMS, reports, get_docstring_summary
from skywx.cli.arguments import (
    Subparsers,
    add_command,
    add_sink_argument,
    add_table_arguments,
    read_input_tables,
)
from skywx.models.category import classify_legs
from skywx.models.destination import predict_destinations
from skywx.models.landing import estimate_landings
from skywx.models.weather import forecast_high_wind, forecast_temperature
from skywx.plans.traffic.sketches import estimate_flights
from skywx.sources.sinks import write_to_sink
from skywx.sources.stored import StoredTable
from skywx.streaming.jobs import UpsertJob

# Maps each model name to its training function and input tables.
_MODELS = {
    "temperature": (forecast_temperature, ["weather_readings"]),
    "high-wind": (forecast_high_wind, ["weather_readings"]),
    "category": (classify_legs, ["aircraft_positions"]),
    "destination": (predict_destinations, ["aircraft_positions"]),
    "landing": (estimate_landings, ["aircraft_positions", "airports"]),
}


def add_commands(subparsers: Subparsers) -> None:
    """Add ``report``, ``train``, ``table`` and ``estimate-flights``."""
    report = add_command(subparsers, "report", run_report)
    report.formatter_class = RawDescriptionHelpFormatter
    report.epilog = "reports:\n" + "\n".join(
        f"  {name:31}{get_docstring_summary(func)}" for name, func in reports().items()
    )
    report.add_argument(
        "name", choices=reports(), metavar="NAME", help="one of the reports below"
    )
    report.add_argument(
        "--data",
        required=True,
        metavar="DIR",
        help="folder that holds the input tables",
    )
    add_sink_argument(report)

    train = add_command(subparsers, "train", run_training)
    train.add_argument("model", choices=_MODELS)
    add_table_arguments(
        train,
        sorted({name for _, table_names in _MODELS.values() for name in table_names}),
    )
    train.add_argument(
        "--cutoff",
        required=True,
        type=_parse_timestamp,
        help="a date or time, in UTC unless it names a zone",
    )
    train.add_argument(
        "--save-model",
        metavar="PATH",
        help="a new folder for the fitted MLlib pipeline",
    )
    add_sink_argument(train)

    table = add_command(subparsers, "table", run_table)
    table.add_argument(
        "path", metavar="PATH", help="the target that a job keeps up to date"
    )
    table.add_argument(
        "--unused",
        action="store_true",
        help="list the paths that the table no longer needs",
    )
    add_sink_argument(table)

    estimate = add_command(subparsers, "estimate-flights", run_estimate)
    estimate.add_argument("path", metavar="PATH", help="the target of store-sketches")
    add_sink_argument(estimate)


def run_report(spark: SparkSession, arguments: Namespace) -> None:
    """Run a report on the tables in a data directory and write the result to the sink."""
    write_to_sink(reports()[arguments.name](spark, arguments.data), arguments.to)


def run_training(spark: SparkSession, arguments: Namespace) -> None:
    """Train a model on data before the cutoff, then log metrics and write predictions for the data after it."""
    train_model, table_names = _MODELS[arguments.model]
    backtest = train_model(
        *read_input_tables(spark, arguments, table_names), cutoff=arguments.cutoff
    )
    write_to_sink(backtest.reported(arguments.model), arguments.to)
    if arguments.save_model:
        if not backtest.model:
            arguments.fail(f"training {arguments.model} gave no MLlib pipeline to save")
        backtest.model.save(arguments.save_model)


def run_table(spark: SparkSession, arguments: Namespace) -> None:
    """Write the current snapshot of a stored table or an upsert job's target to the sink."""
    job_name = UpsertJob.name_at(spark, arguments.path)
    table = (
        UpsertJob.changes(spark, arguments.path)
        if job_name
        else StoredTable(spark, arguments.path)
    )
    if arguments.unused:
        for path in table.unused_paths():
            print(path)
    else:
        write_to_sink(
            (
                STREAMS[job_name][0].result(spark, arguments.path)
                if job_name
                else table.read()
            ),
            arguments.to,
        )


def run_estimate(spark: SparkSession, arguments: Namespace) -> None:
    """Estimate distinct flight counts from stored sketches: by city and day, by city, by day and overall."""
    write_to_sink(
        estimate_flights(StoredTable(spark, arguments.path).read()), arguments.to
    )


def _parse_timestamp(text: str) -> datetime:
    timestamp = datetime.fromisoformat(text)
    return timestamp if timestamp.tzinfo else timestamp.replace(tzinfo=UTC)
