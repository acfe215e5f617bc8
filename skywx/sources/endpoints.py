"""Addresses of sources and sinks:

kafka://host:port/topic  a Kafka topic; separate multiple brokers with commas
socket://host:port       text lines from a socket (source only)
text:PATH, json:PATH     a folder of text lines or of JSON rows
past:PATH                historical text lines, using event time as ingest time (source only)
console                  the terminal (sink only)
PATH                     Parquet, on any file system that Spark can access
"""

from __future__ import annotations

from dataclasses import dataclass


@dataclass(frozen=True)
class Endpoint:
    """A Spark data source format and the options that locate the data."""

    format: str
    options: dict[str, str]
    is_past: bool = False

    @classmethod
    def parse(cls, address: str) -> Endpoint:
        scheme, _, location = address.partition(":")
        if address == "console":
            return cls("console", {"truncate": "false"})
        if scheme == "kafka":
            brokers, _, topic = location.removeprefix("//").partition("/")
            if not brokers or not topic:
                raise ValueError(f"expected kafka://host:port/topic, got {address}")
            return cls("kafka", {"kafka.bootstrap.servers": brokers, "topic": topic})
        if scheme == "socket":
            host, _, port = location.removeprefix("//").rpartition(":")
            if not host or not port.isdigit():
                raise ValueError(f"expected socket://host:port, got {address}")
            return cls("socket", {"host": host, "port": port})
        if scheme in ("text", "json") and location:
            return cls(scheme, {"path": location})
        if scheme == "past" and location:
            return cls("text", {"path": location}, is_past=True)
        return cls("parquet", {"path": address})
