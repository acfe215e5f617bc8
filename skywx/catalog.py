"""Registry of the library's jobs, keyed by name."""

import importlib
import inspect
import pkgutil
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from skywx import models, plans, streaming
from skywx.streaming import (
    boards,
    deduplication,
    ingest,
    joins,
    latest_weather,
    wind_warnings,
    windows,
)
from skywx.streaming.jobs import StreamJob

Report = Callable[[SparkSession, str], DataFrame]

_SINGLE_STREAMS = (
    ingest.WEATHER_INGEST,
    ingest.FLIGHT_CITY,
    joins.FLIGHT_WEATHER,
    joins.FLIGHT_WEATHER_TIMELY,
    joins.FLIGHT_WEATHER_OUTER,
    joins.LOW_FLIGHT_ALERTS,
    latest_weather.LATEST_WEATHER,
    deduplication.WEATHER_DEDUP,
    wind_warnings.WIND_WARNINGS,
    boards.WEATHER_BOARD,
    boards.AIRCRAFT_BOARD,
    windows.CITY_HOURS,
    windows.FEED_LOAD,
    windows.CONTACT_SESSIONS,
)
# Maps each streaming application to the jobs it runs concurrently.
STREAMS: dict[str, tuple[StreamJob, ...]] = {
    **{job.name: (job,) for job in _SINGLE_STREAMS},
    "dual-feed": ingest.DUAL_FEED,
}


def reports() -> dict[str, Report]:
    """Discover reports: public ``(spark, data_dir)`` functions that each run one job and return its result."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming, models)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    reports_by_name = {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters) == ["spark", "data_dir"]
    }
    return dict(sorted(reports_by_name.items()))


def get_docstring_summary(function: Callable) -> str:
    """Return the first line of a function's docstring, with double backticks removed."""
    return inspect.getdoc(function).partition("\n")[0].replace("``", "")
