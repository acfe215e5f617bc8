"""Helpers for comparing results regardless of row order, with floating-point tolerance."""

import io
import math
import re
import uuid
from collections.abc import Iterable, Iterator, Sequence
from contextlib import contextmanager, redirect_stdout
from itertools import takewhile

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from skywx.schemas import TABLES
from skywx.sources.tables import table_path


def run_sql(statement: str, data_dir: str) -> pa.Table:
    """Run DuckDB SQL against the tables in ``data_dir``."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in TABLES:
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{table_path(data_dir, name)}')"
            )
        return pa.table(connection.sql(statement))


def to_tuples(result: DataFrame | pa.Table) -> list[tuple]:
    """Collect the rows as plain tuples, with timestamps in UTC."""
    table = result.toArrow() if isinstance(result, DataFrame) else result
    return list(zip(*(column.to_pylist() for column in table.columns)))


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as printed by ``explain``."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


@contextmanager
def executed_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Yield a list that is filled on exit with the physical plans of the block's actions, writes and micro-batches."""
    store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def iter_latest_executions():
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = store.executionsList().reverseIterator()
        while executions.hasNext():
            yield executions.next()

    baseline_id = next(
        (execution.executionId() for execution in iter_latest_executions()), -1
    )
    yield plans
    plans += [
        execution.physicalPlanDescription()
        for execution in takewhile(
            lambda e: e.executionId() > baseline_id, iter_latest_executions()
        )
    ]


@contextmanager
def rows_read(spark: SparkSession) -> Iterator[list[int]]:
    """Yield a list that is filled on exit with the input record count of each stage run in the block."""
    context = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    counts = []
    context.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        yield counts
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
    context._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = context.statusTracker()
    store = context._jsc.sc().statusStore()
    stage_ids = {
        stage_id
        for job_id in tracker.getJobIdsForGroup(job_group_id)
        for stage_id in tracker.getJobInfo(job_id).stageIds
    }
    counts += [
        store.lastStageAttempt(stage_id).inputRecords() for stage_id in stage_ids
    ]


def get_broadcast_columns(plans: Iterable[str]) -> set[str]:
    """Return the names of all columns broadcast in plans captured by :func:`executed_plans`."""
    inputs = re.findall(r"\) BroadcastExchange\nInput \[\d+\]: (.*)", "\n".join(plans))
    return set(re.findall(r"(\w+)#\d+", " ".join(inputs)))


def assert_same_table(actual: DataFrame, expected: pa.Table) -> None:
    """Assert that column names, types and order match, and that the rows match in any order."""
    table = actual.toArrow()
    assert _get_column_types(table) == _get_column_types(expected)
    assert_same_rows(to_tuples(table), to_tuples(expected))


def assert_same_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    """Assert that the rows match, ignoring order."""
    actual = sorted(
        to_tuples(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(_values_match, actual_row, expected_row)
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual) == len(
        expected
    ), f"got {len(actual)} rows, expected {len(expected)}"


def _get_column_types(table: pa.Table) -> list[tuple[str, str]]:
    return [
        (f.name, "timestamp" if pa.types.is_timestamp(f.type) else str(f.type))
        for f in table.schema
    ]


def _row_sort_key(row: Sequence) -> tuple:
    """Build a sort key with non-float values first, so that tiny floating-point differences cannot reorder rows."""
    exact_key = [
        (1, value) if value is not None and not isinstance(value, float) else (0, 0)
        for value in row
    ]
    float_key = [
        (1, round(value, 5)) if isinstance(value, float) else (0, 0) for value in row
    ]
    return exact_key, float_key


def _values_match(got, wanted) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
    return got == wanted
