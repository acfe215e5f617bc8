"""Start, resume and stop streaming jobs."""

import time
from collections.abc import Callable, Mapping, Sequence
from contextlib import ExitStack
from dataclasses import dataclass, replace
from functools import partial
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from skywx.sources.feeds import Feed
from skywx.sources.folders import SharedPath
from skywx.sources.sinks import stream_writer
from skywx.sources.stored import StoredTable
from skywx.streaming.journal import Journal

LIVE_INTERVAL = "10 seconds"
# Number of salt buckets per city in a join; defaults to the number of shuffle partitions.
SALT_BUCKETS_SETTING = "spark.skywx.streamLanes"
_POLL_INTERVAL_S = 0.05
# A tier of board changes is compacted into a higher one at this many writes. The top tier holds a single write.
WRITES_PER_TIER = 7
TOP_TIER = 3


@dataclass(frozen=True)
class JournalledQuery:
    """A job's streaming query paired with the ingestion query that writes its journal."""

    query: StreamingQuery
    intake: StreamingQuery

    def __getattr__(self, name: str):
        return getattr(self.query, name)

    def exception(self) -> Exception | None:
        return self.intake.exception() or self.query.exception()

    def processAllAvailable(self) -> None:
        self.intake.processAllAvailable()
        self.query.processAllAvailable()

    def stop(self) -> None:
        self.intake.stop()
        self.query.stop()


@dataclass(frozen=True)
class StreamJob:
    """A job that transforms one stream per feed, plus the named static ``tables``, and appends the result to a sink.

    ``interval`` is the trigger interval for live runs; if None, micro-batches run back to back.
    ``has_lanes`` passes the salt bucket count to the transformation as ``lanes``.
    ``ordered`` marks a job that depends on arrival order and reads its feeds through a journal.
    ``waits_for_watermark`` indicates that some rows are emitted only after the watermark passes them.
    """

    name: str
    feeds: tuple[Feed, ...]
    transform: Callable[..., DataFrame]
    tables: tuple[str, ...] = ()
    interval: str | None = LIVE_INTERVAL
    has_lanes: bool = False
    ordered: bool = False
    waits_for_watermark: bool = False
    sink: Callable[[DataFrame, str], DataStreamWriter] = stream_writer

    def with_tables(self, *tables: DataFrame) -> Self:
        """Return a copy of the job with its static tables bound, given in the order of ``self.tables``."""
        transform = partial(
            self.transform, **dict(zip(self.tables, tables, strict=True))
        )
        return replace(self, transform=transform, tables=())

    def start(
        self,
        spark: SparkSession,
        sources: Mapping[str, str],
        target: str,
        checkpoint: str,
        drain: bool = False,
    ) -> StreamingQuery | JournalledQuery:
        """Start or resume the job. ``sources`` maps feed names to addresses; ``drain`` stops it once caught up."""
        trigger = (
            {"availableNow": True}
            if drain
            else {"processingTime": self.interval or "0 seconds"}
        )
        streams = [
            feed.stream(spark, sources[feed.name], throttle=not self.ordered)
            for feed in self.feeds
        ]
        if not self.ordered:
            return self.writer(streams, target, checkpoint).trigger(**trigger).start()

        checkpoint_dir = SharedPath(spark, checkpoint)
        if (checkpoint_dir / "offsets").exists() and not (
            checkpoint_dir / "intake"
        ).exists():
            raise ValueError(
                f"{checkpoint} was written without a journal; start {self.name} with a new checkpoint"
            )
        journal = self.journal(spark, checkpoint)
        writer = self.writer(journal.streams(), target, checkpoint).trigger(**trigger)
        journal_writer = (
            journal.interleave(streams)
            .writeStream.foreachBatch(journal.add)
            .trigger(**trigger)
        )
        ingest_query = journal_writer.option(
            "checkpointLocation", f"{checkpoint}/intake"
        ).start()
        with ExitStack() as on_failure:
            on_failure.callback(ingest_query.stop)
            if drain:
                await_all([ingest_query])
            query = JournalledQuery(writer.start(), ingest_query)
            on_failure.pop_all()
        return query

    def journal(self, spark: SparkSession, checkpoint: str) -> Journal:
        """Return the journal that stores an ordered job's messages, including late ones."""
        return Journal(spark, f"{checkpoint}/journal", self.feeds)

    def writer(
        self, streams: Sequence[DataFrame], target: str, checkpoint: str
    ) -> DataStreamWriter:
        """Build the job's writer for the given message streams. The caller sets the trigger."""
        options = (
            {"lanes": _pin_salt_bucket_count(streams[0].sparkSession, checkpoint)}
            if self.has_lanes
            else {}
        )
        return self._to_target(self.transform(*streams, **options), target).option(
            "checkpointLocation", checkpoint
        )

    def result(self, spark: SparkSession, target: str) -> DataFrame:
        """Read the output written so far to a Parquet target."""
        return spark.read.parquet(target)

    def _to_target(self, rows: DataFrame, target: str) -> DataStreamWriter:
        return self.sink(rows, target)


@dataclass(frozen=True, kw_only=True)
class UpsertJob(StreamJob):
    """A streaming job that maintains a latest-state table (board), merged to one row per key by ``combine``.

    Each micro-batch appends only its own aggregated changes to a ``StoredTable``, and the few active writes are
    merged on read. The batch ID is committed together with the rows, so a retried micro-batch is skipped.
    """

    combine: Callable[[DataFrame], DataFrame]

    @staticmethod
    def name_at(spark: SparkSession, target: str) -> str | None:
        """Return the name of the job that owns the board at ``target``, or None if there is no board."""
        marker_file = SharedPath(spark, target) / "_board"
        return marker_file.read_text() if marker_file.exists() else None

    @staticmethod
    def changes(spark: SparkSession, target: str) -> StoredTable:
        """Return the change table that backs a board."""
        return StoredTable(spark, f"{target}/_changes", "tier")

    def writer(
        self, streams: Sequence[DataFrame], target: str, checkpoint: str
    ) -> DataStreamWriter:
        spark = streams[0].sparkSession
        is_resuming = (SharedPath(spark, checkpoint) / "offsets").exists()
        name = self.name_at(spark, target)
        if name and self.changes(spark, target).version and not is_resuming:
            raise ValueError(
                f"{target} was filled under another checkpoint; keep or replace the two together"
            )
        if name != self.name and (name or is_resuming):
            raise ValueError(
                f"{target} is not the board of {checkpoint}; keep or replace the two together"
            )
        if not name:
            (SharedPath(spark, target) / "_board").create_text(self.name)
        return super().writer(streams, target, checkpoint)

    def result(self, spark: SparkSession, target: str) -> DataFrame:
        return self.combine(self.changes(spark, target).read())

    def upsert(self, table: StoredTable, rows: DataFrame, batch_id: int) -> None:
        """Write a micro-batch to the lowest tier with capacity, compacting the full tiers below into the same write."""
        if table.progress is not None and batch_id <= table.progress:
            return
        tier = next(
            (
                tier
                for tier in range(TOP_TIER)
                if table.writes_in(tier) < WRITES_PER_TIER
            ),
            TOP_TIER,
        )
        tiers_to_compact = range(tier + 1 if tier == TOP_TIER else tier)
        changes = self.combine(rows)
        if tiers_to_compact:
            changes = self.combine(
                table.read_partitions(tiers_to_compact)
                .drop("tier")
                .unionByName(changes)
            )
        table.append(
            changes.withColumn("tier", F.lit(tier)),
            batch_id,
            instead_of=tiers_to_compact,
        )

    def _to_target(self, rows: DataFrame, target: str) -> DataStreamWriter:
        table = self.changes(rows.sparkSession, target)
        return rows.writeStream.foreachBatch(
            lambda batch_df, batch_id: self.upsert(table, batch_df, batch_id)
        )


def start_all(
    spark: SparkSession,
    targets: Mapping[StreamJob, str],
    sources: Mapping[str, str],
    checkpoint: str,
    drain: bool = False,
) -> list[StreamingQuery]:
    """Start concurrent jobs, each with its own target and checkpoint subdirectory. Stop all if any fails to start."""
    with ExitStack() as on_failure:
        queries = []
        for job, target in targets.items():
            queries.append(
                job.start(spark, sources, target, f"{checkpoint}/{job.name}", drain)
            )
            on_failure.callback(queries[-1].stop)
        on_failure.pop_all()
    return queries


def await_all(queries: Sequence[StreamingQuery]) -> None:
    """Wait for all queries to terminate. On any failure or interrupt, stop them all and raise the exception."""
    try:
        while any(query.isActive for query in queries) and not any(
            query.exception() for query in queries
        ):
            time.sleep(_POLL_INTERVAL_S)
        for query in queries:
            if error := query.exception():
                raise error
    finally:
        for query in queries:
            query.stop()


def _pin_salt_bucket_count(spark: SparkSession, checkpoint: str) -> int:
    """Return the salt bucket count, persisting it on first start because checkpointed state depends on it."""
    count_file = SharedPath(spark, checkpoint) / "lanes"
    if not count_file.exists():
        count_file.create_text(
            spark.conf.get(
                SALT_BUCKETS_SETTING, spark.conf.get("spark.sql.shuffle.partitions")
            )
        )
    return int(count_file.read_text())
