"""Test that jobs write every row exactly once when tasks fail partway through and are retried."""

from collections.abc import Iterator

import pandas as pd
import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from skywx.plans.archive.revisions import record_arrivals
from skywx.session import configured
from skywx.sources.feeds import WEATHER
from skywx.sources.tables import read_table, table_path
from skywx.streaming.boards import WEATHER_BOARD
from skywx.streaming.ingest import WEATHER_INGEST
from skywx.streaming.jobs import await_all
from tests.comparison import assert_same_rows, to_tuples


@pytest.fixture
def assert_unharmed(spark, tmp_path):
    """Assert that ``job(prepare, output_dir)`` returns the same rows with and without first-attempt task failures."""
    failure_marker = tmp_path / "died"

    @F.pandas_udf("long")
    def fail_first_attempt(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            failure_marker.touch()
            raise RuntimeError("a failure made up for the test")

    def inject_failure(df):
        return df.withColumn(df.columns[0], fail_first_attempt(df.columns[0]))

    def assert_retry_safe(job):
        expected = to_tuples(job(lambda df: df, f"{tmp_path}/plain"))
        with configured(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 20}):
            assert_same_rows(job(inject_failure, f"{tmp_path}/retried"), expected)
        assert expected and failure_marker.exists()

    return assert_retry_safe


def test_stored_table_writes_exactly_once_on_task_retry(
    spark, small_dir, assert_unharmed
):
    def run_job(prepare, output_dir):
        readings = read_table(spark, small_dir, "weather_readings")
        return record_arrivals(prepare(readings), output_dir).read()

    assert_unharmed(run_job)


@pytest.mark.parametrize(
    "stream_job", [WEATHER_INGEST, WEATHER_BOARD], ids=lambda job: job.name
)
def test_stream_writes_exactly_once_on_task_retry(
    spark, small_dir, assert_unharmed, stream_job
):
    def run_job(prepare, output_dir):
        messages = WEATHER.stream(spark, table_path(small_dir, WEATHER.table))
        writer = stream_job.writer(
            [prepare(messages)], f"{output_dir}/target", f"{output_dir}/checkpoint"
        )
        await_all([writer.trigger(availableNow=True).start()])
        return stream_job.result(spark, f"{output_dir}/target")

    assert_unharmed(run_job)
