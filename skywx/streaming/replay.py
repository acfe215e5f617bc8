"""Replay captured messages through streaming jobs and return the final results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.session import (
    LARGE_STATE_SETTINGS,
    LOCAL_CHECKPOINT_SETTINGS,
    configured,
    is_local,
    task_slots,
)
from skywx.sources.folders import SharedPath
from skywx.sources.tables import table_path
from skywx.sources.workspace import create_scratch_folder
from skywx.streaming.jobs import StreamJob, await_all, start_all

# Captured input per state partition. Each partition writes files in every micro-batch, so avoid having too many.
_BYTES_PER_PARTITION = 2**19
# Up to this much input per core, state fits on the heap even for a job that never evicts it.
_HEAP_STATE_BYTES_PER_CORE = 4 * 2**20
# The year 10200: later than any possible message timestamp.
_END_OF_INPUT_S = 260 * 10**9


def replay(spark: SparkSession, data_dir: str, *jobs: StreamJob) -> list[DataFrame]:
    """Replay the captures file by file through concurrent jobs, which must not depend on arrival order."""
    scratch_dir = SharedPath(spark, create_scratch_folder(spark, "replay"))
    sources = {
        feed.name: table_path(data_dir, feed.table)
        for job in jobs
        for feed in job.feeds
    }
    targets = {job: f"{scratch_dir}/output/{job.name}" for job in jobs}
    with configured(
        spark,
        _build_replay_settings(
            spark,
            scratch_dir,
            max(_get_capture_size_bytes(spark, data_dir, job) for job in jobs),
        ),
    ):
        await_all(
            start_all(spark, targets, sources, f"{scratch_dir}/checkpoint", drain=True)
        )
    return [job.result(spark, target) for job, target in targets.items()]


def replay_in_order(
    spark: SparkSession, data_dir: str, job: StreamJob, slices: int | None = None
) -> DataFrame:
    """Replay the captures through a job in arrival order, using its journal as a live run does.

    ``slices`` sets the number of micro-batches, which otherwise depends on input size. An empty sentinel message
    with a far-future timestamp ends the input, advancing the watermark so that the job flushes pending results.
    """
    scratch_dir = SharedPath(spark, create_scratch_folder(spark, "replay"))
    target = f"{scratch_dir}/output"
    checkpoint = f"{scratch_dir}/checkpoint"
    journal = job.journal(spark, checkpoint)
    captured_df = journal.interleave(
        [feed.read(spark, table_path(data_dir, feed.table)) for feed in job.feeds]
    )
    sentinel_df = spark.range(1, numPartitions=1).select(
        F.timestamp_seconds(F.lit(_END_OF_INPUT_S)).alias("ingest_time")
    )
    journal.add(
        captured_df.unionByName(sentinel_df, allowMissingColumns=True), 0, slices
    )

    settings = _build_replay_settings(
        spark, scratch_dir, _get_capture_size_bytes(spark, data_dir, job)
    )
    with configured(
        spark,
        settings
        | {"spark.sql.streaming.noDataMicroBatches.enabled": job.waits_for_watermark},
    ):
        writer = job.writer(journal.streams(1 if slices else None), target, checkpoint)
        await_all([writer.trigger(availableNow=True).start()])
    return job.result(spark, target)


def _get_capture_size_bytes(spark: SparkSession, data_dir: str, job: StreamJob) -> int:
    return sum(
        SharedPath(spark, table_path(data_dir, feed.table)).size() for feed in job.feeds
    )


def _build_replay_settings(
    spark: SparkSession, scratch_dir: SharedPath, input_bytes: int
) -> dict:
    settings = {
        "spark.sql.shuffle.partitions": min(
            task_slots(spark), input_bytes // _BYTES_PER_PARTITION + 1
        )
    }
    if input_bytes > task_slots(spark) * _HEAP_STATE_BYTES_PER_CORE:
        settings |= LARGE_STATE_SETTINGS
    if is_local(spark) and scratch_dir.is_local():
        settings |= LOCAL_CHECKPOINT_SETTINGS
    return settings
