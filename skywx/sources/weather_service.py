"""Poll an HTTP weather service for the current weather in a list of cities."""

import time
from collections.abc import Callable, Iterable, Iterator
from http.client import HTTPException
from urllib.error import HTTPError
from urllib.request import urlopen

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.rules import HOME_CITY_CENTRES
from skywx.schemas import TABLES
from skywx.session import register_module_by_value
from skywx.sources.workspace import materialize

register_module_by_value(__name__)

# Takes a URL and returns the HTTP status and response body.
Fetch = Callable[[str], tuple[int, str | None]]

# Status recorded when the service is unreachable or the response is interrupted.
NO_RESPONSE_STATUS = 0
TIMEOUT_S = 30


def http_get(url: str) -> tuple[int, str | None]:
    """Fetch a URL's status and body. Request failures are returned as a status, so one city cannot abort a poll."""
    try:
        with urlopen(url, timeout=TIMEOUT_S) as response:
            return response.status, response.read().decode(errors="replace")
    except HTTPError as error:
        return error.code, None
    except (OSError, HTTPException):
        return NO_RESPONSE_STATUS, None


def home_poll_cities(spark: SparkSession) -> DataFrame:
    """Build a ``poll_cities`` table from the coordinates of the home city centres."""
    return spark.createDataFrame(
        [(city, *centre) for city, centre in HOME_CITY_CENTRES.items()],
        TABLES["poll_cities"],
    )


def poll(
    poll_cities: DataFrame,
    service_url: str,
    connections: int = 1,
    fetch: Fetch = http_get,
) -> DataFrame:
    """Send one request per city across ``connections`` parallel tasks and return a ``weather_responses`` table.

    The responses are materialized, so reusing the DataFrame does not resend the requests.
    """

    def fetch_responses(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            responses = [
                (city, *fetch(url), time.time_ns() // 10**6)
                for city, url in batch.itertuples(index=False)
            ]
            yield pd.DataFrame(
                responses, columns=["ciudad", "status", "body", "polled_ms"]
            )

    query = F.format_string(
        "latitude=%s&longitude=%s&current_weather=true",
        F.url_encode("latitud"),
        F.url_encode("longitud"),
    )
    url = F.concat(F.lit(service_url + ("&" if "?" in service_url else "?")), query)
    return materialize(
        poll_cities.select("ciudad", url.alias("url"))
        .repartition(connections, "ciudad")
        .mapInPandas(
            fetch_responses, "ciudad STRING, status INT, body STRING, polled_ms BIGINT"
        )
        .select(
            F.xxhash64("ciudad", "polled_ms").alias("response_id"),
            "ciudad",
            F.timestamp_millis("polled_ms").alias("polled_at"),
            "status",
            "body",
        )
    )
