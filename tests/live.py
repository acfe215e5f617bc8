"""Test harness for running a streaming job on incremental batches of messages."""

from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import SparkSession
from pyspark.sql.streaming import StreamingQuery

from skywx.sources.feeds import FLIGHTS, WEATHER
from skywx.streaming.jobs import StreamJob, await_all
from tests.comparison import to_tuples
from tests.samples import table


class StreamingJobHarness:
    """Run a job in isolated directories, restarting it for each input batch. Messages are numbered from 1 per feed."""

    def __init__(self, spark: SparkSession, job: StreamJob, base_dir: Path):
        self.spark, self.job = spark, job
        self.target = base_dir / "target"
        self.checkpoint = base_dir / "checkpoint"
        self.sources = {
            feed.name: str(base_dir / feed.name) for feed in (WEATHER, FLIGHTS)
        }
        self.query: StreamingQuery | None = None
        self._sent = {WEATHER: 0, FLIGHTS: 0}
        for source in self.sources.values():
            Path(source).mkdir()

    def send(self, weather: Sequence[dict] = (), flights: Sequence[dict] = ()) -> None:
        for feed, messages in ((WEATHER, weather), (FLIGHTS, flights)):
            if messages:
                messages_df = table(
                    self.spark, feed.table, messages, self._sent[feed] + 1
                )
                messages_df.coalesce(1).write.mode("append").parquet(
                    self.sources[feed.name]
                )
                self._sent[feed] += len(messages)

    def resume_with(
        self, weather: Sequence[dict] = (), flights: Sequence[dict] = ()
    ) -> None:
        """Send messages, then run the job until it has processed all available input."""
        self.send(weather, flights)
        self.query = self.job.start(
            self.spark, self.sources, str(self.target), str(self.checkpoint), drain=True
        )
        await_all([self.query])

    def crash_before_commit(self, checkpoint_subdir: str = "") -> None:
        """Simulate the job, or one of its queries, crashing between writing and committing its last micro-batch."""
        commits_dir = self.checkpoint / checkpoint_subdir / "commits"
        last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
        for name in (f"{last_batch_id}", f".{last_batch_id}.crc"):
            (commits_dir / name).unlink(missing_ok=True)

    def rows(self, *columns: str) -> list[tuple]:
        return to_tuples(
            self.job.result(self.spark, str(self.target))
            .select(*columns)
            .sort(*columns)
        )

    def state_rows(self) -> int:
        return sum(
            operator.numRowsTotal for operator in self.query.lastProgress.stateOperators
        )
