"""Poll the live weather service and publish to the weather topic."""

import logging
import time
from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame

from skywx.plans.delivery.publishing import publish_weather
from skywx.sources.sinks import write_to_sink
from skywx.sources.weather_service import Fetch, http_get, poll

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class PollLimits:
    """Rate limits for the service. The poll count and time limit stop an unattended poller from running forever."""

    polls: int = 5
    pause_s: float = 900
    time_limit_s: float = 4500
    connections: int = 1

    def turns(self) -> Iterator[int]:
        """Yield poll numbers from 1, sleeping between polls, until the poll count or time limit is reached."""
        deadline = time.monotonic() + self.time_limit_s
        for poll_number in range(1, self.polls + 1):
            yield poll_number
            if poll_number == self.polls or time.monotonic() > deadline:
                return
            time.sleep(self.pause_s)


def poll_and_publish(
    poll_cities: DataFrame,
    service_url: str,
    topic: str,
    rejects: str,
    capture: str | None = None,
    limits: PollLimits = PollLimits(),
    fetch: Fetch = http_get,
) -> None:
    """Poll all cities repeatedly and publish the responses. If set, ``capture`` stores raw responses for audits."""
    for poll_number in limits.turns():
        responses = poll(poll_cities, service_url, limits.connections, fetch)
        if capture:
            write_to_sink(responses, capture, append=True)
        publish_weather(responses, topic, rejects)
        log.info("published poll %d of at most %d", poll_number, limits.polls)
