"""Order all the feeds of a job by ingest time.

Sources deliver a backlog by file or offset, each feed at its own rate. A job that evicts old state or does
point-in-time lookups would then depend on micro-batch boundaries. To avoid this, incoming messages are first
range-partitioned by ``ingest_time`` into journal files, which the job reads in order, a bounded number per trigger.
"""

import json
import logging
import math
import time
import uuid
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.session import task_slots
from skywx.sources.feeds import Feed, batch_bytes_per_core
from skywx.sources.folders import SharedPath
from skywx.streaming.lateness import arrival_disorder_s

log = logging.getLogger(__name__)

# Payloads smaller than this do not justify the overhead of a separate file and task.
_MIN_FILE_BYTES = 2**20


class Journal:
    """A directory of numbered entries, each committed atomically.

    A message that lags the journal by more than the out-of-order tolerance can no longer be delivered in order.
    It is written to a separate partition, readable with :meth:`late_messages`, and a warning is logged.
    """

    def __init__(self, spark: SparkSession, path: str, feeds: Sequence[Feed]):
        self._spark, self._feeds = spark, feeds
        self._root = SharedPath(spark, path).make_folder()
        self._schema = ", ".join(
            [
                "ingest_time timestamp",
                *(f"{feed.name} struct<{feed.schema}>" for feed in feeds),
            ]
        )

    def interleave(self, feed_dfs: Sequence[DataFrame]) -> DataFrame:
        """Union the feeds' batch or streaming DataFrames, with ``ingest_time`` and one struct column per feed."""
        nested_dfs = [
            df.select("ingest_time", F.struct("*").alias(feed.name))
            for feed, df in zip(self._feeds, feed_dfs)
        ]
        return reduce(
            lambda left, right: left.unionByName(right, allowMissingColumns=True),
            nested_dfs,
        )

    def add(self, rows: DataFrame, entry_id: int, num_files: int | None = None) -> None:
        """Write interleaved rows to an entry, range-partitioned by ingest time. No-op if the entry already exists."""
        entry_dir = self._root / f"entry={entry_id}"
        staging_dir = self._root / f"_draft-{uuid.uuid4().hex}"
        if entry_dir.exists():
            return
        prev_metadata = (
            json.loads((self._root / f"entry={entry_id - 1}/_reached.json").read_text())
            if entry_id
            else {}
        )
        arrival = F.unix_micros("ingest_time")
        prev_max_arrival = F.lit(prev_metadata.get("arrival")).cast("long")
        is_late = F.coalesce(
            arrival < prev_max_arrival - arrival_disorder_s(self._spark) * 10**6,
            F.lit(False),
        )
        payload_bytes = F.coalesce(
            *[F.octet_length(f"{feed.name}.value") for feed in self._feeds]
        )
        size, late_count, max_arrival = rows.agg(
            F.sum(payload_bytes),
            F.count_if(is_late),
            F.greatest(F.max(arrival), prev_max_arrival),
        ).first()

        message_id = F.coalesce(
            *[f"{feed.name}.{feed.id_column}" for feed in self._feeds]
        )
        partitioned_df = rows.repartitionByRange(
            num_files or self._files_for(size or 0), "ingest_time", message_id
        )
        partitioned_df.withColumn("late", is_late).write.partitionBy("late").parquet(
            str(staging_dir)
        )
        last_mtime = _set_increasing_mtimes(
            staging_dir / "late=false",
            max(prev_metadata.get("stamp", 0), time.time_ns() // 10**6),
        )
        (staging_dir / "_reached.json").create_text(
            json.dumps({"arrival": max_arrival, "stamp": last_mtime})
        )
        staging_dir.move_to(entry_dir)
        if late_count:
            log.warning(
                "%d messages came too far out of order and were set aside in %s/late=true",
                late_count,
                entry_dir,
            )

    def streams(self, files_per_batch: int | None = None) -> list[DataFrame]:
        """Return one message stream per feed, reading one file per core in each micro-batch by default.

        Messages from other feeds appear with only ``ingest_time`` set, so an idle feed's watermark still advances.
        """
        reader = self._spark.readStream.schema(self._schema)
        reader = reader.option(
            "maxFilesPerTrigger", files_per_batch or task_slots(self._spark)
        )
        journal_df = reader.parquet(f"{self._root}/entry=*/late=false")
        return [
            journal_df.select(
                *[
                    name if name == "ingest_time" else f"{feed.name}.{name}"
                    for name, _ in feed.columns
                ]
            )
            for feed in self._feeds
        ]

    def late_messages(self, feed: Feed) -> DataFrame:
        """Return the messages of a feed that arrived too late to be delivered to the job."""
        folders = [
            f"{self._root}/{name}" for name in self._root.glob("entry=*/late=true")
        ]
        return (
            self._spark.read.schema(self._schema)
            .parquet(*folders)
            .dropna(subset=feed.name)
            .select(f"{feed.name}.*")
        )

    def _files_for(self, size: int) -> int:
        parallelism = min(task_slots(self._spark), size // _MIN_FILE_BYTES + 1)
        return max(parallelism, math.ceil(size / batch_bytes_per_core(self._spark)))


def _set_increasing_mtimes(folder: SharedPath, stamp: int) -> int:
    """Give the part files increasing mtimes after ``stamp`` and return the last. Spark reads files in mtime order."""
    for name in sorted(folder.glob("part-*"), key=lambda name: int(name.split("-")[1])):
        stamp += 1
        (folder / name).set_time(stamp)
    return stamp
