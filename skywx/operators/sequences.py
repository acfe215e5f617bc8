"""Skew-resistant windowing and sessionization that never load a key's full history into one task.

Rows are first partitioned by time. Only a small overlap of replicated rows, or one summary
row per period, crosses partition boundaries. Even for a hot key that accounts for most of
a table, a task therefore processes a bounded number of rows per day.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from skywx.functions.times import HOUR_S, period_number, seconds_between

BLOCK_S = 12 * HOUR_S

# An (aggregate function, input column) pair. The function must also merge its own partial results (sum, min or max).
Measure = tuple[Callable[[Column | str], Column], Column | str]


def partial_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Build the expressions that partially aggregate input rows into the named measures."""
    return [
        agg_func(input_col).alias(name)
        for name, (agg_func, input_col) in measures.items()
    ]


def final_aggregates(measures: Mapping[str, Measure]) -> list[Column]:
    """Build the expressions that merge the results of :func:`partial_aggregates`."""
    return [agg_func(name).alias(name) for name, (agg_func, _) in measures.items()]


def with_bounded_window_columns(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    *column_builders: Callable[[WindowSpec], Mapping[str, Column]],
    back_s: int = 0,
    ahead_s: int = 0,
) -> DataFrame:
    """Add window columns that look at most ``back_s`` seconds back and ``ahead_s`` seconds ahead.

    Each of ``column_builders`` receives a window partitioned by key and time block and ordered by epoch seconds.
    Blocks are padded with overlapping rows from adjacent blocks, which are dropped afterwards. A builder can
    reference columns added by earlier builders, which avoids computing a repeated window expression twice.
    """
    block_s = _block_length(back_s + ahead_s)
    block_ids = F.sequence(
        period_number(time, block_s, -ahead_s), period_number(time, block_s, back_s)
    )
    window = Window.partitionBy(*keys, "_block").orderBy("_second")
    replicated = rows.select(
        "*", F.unix_seconds(time).alias("_second"), F.explode(block_ids).alias("_block")
    )
    for build_columns in column_builders:
        replicated = replicated.withColumns(dict(build_columns(window)))
    return replicated.where(F.col("_block") == period_number(time, block_s)).drop(
        "_block", "_second"
    )


def with_previous(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    value_cols: Sequence[str],
    max_gap_s: int,
) -> DataFrame:
    """Add a ``previous`` struct with the timestamp and ``value_cols`` of the preceding row for the same key.

    The struct is null if the gap exceeds ``max_gap_s``. Rows must be unique per key and second.
    """

    def build_lag_column(window: WindowSpec) -> dict[str, Column]:
        return {"previous": F.lag(F.struct(time, *value_cols)).over(window)}

    is_recent = seconds_between(f"previous.{time}", time) <= max_gap_s
    lagged = with_bounded_window_columns(
        rows, keys, time, build_lag_column, back_s=max_gap_s
    )
    return lagged.withColumn("previous", F.when(is_recent, F.col("previous")))


def aggregate_session_periods(
    rows: DataFrame, keys: Sequence[str], time: str, gap_s: int, *aggregates: Column
) -> DataFrame:
    """Aggregate rows by key and ``gap_s``-second period, and assign each period to a session.

    A session ends at an inactivity gap longer than ``gap_s`` seconds, which cannot occur within one period. The
    result has ``piece`` (the period number), its ``first_time`` and ``last_time``, ``previous_time``
    (the key's last timestamp before the period), the session's ``start_time`` and the aggregates.
    """
    window = Window.partitionBy(*keys).orderBy("piece")
    is_same_session = seconds_between("previous_time", "first_time") <= gap_s
    return (
        rows.groupBy(*keys, period_number(time, gap_s).alias("piece"))
        .agg(
            F.min(time).alias("first_time"), F.max(time).alias("last_time"), *aggregates
        )
        .withColumn("previous_time", F.lag("last_time").over(window))
        .withColumn(
            "start_time",
            F.max(F.when(is_same_session, None).otherwise(F.col("first_time"))).over(
                window
            ),
        )
    )


def summarize_sessions(
    rows: DataFrame, keys: Sequence[str], time: str, gap_s: int, **measures: Measure
) -> DataFrame:
    """Return one row per key and session, with ``start_time``, ``end_time`` and the named measures."""
    periods = aggregate_session_periods(
        rows, keys, time, gap_s, *partial_aggregates(measures)
    )
    return periods.groupBy(*keys, "start_time").agg(
        F.max("last_time").alias("end_time"), *final_aggregates(measures)
    )


def summarize_runs(
    rows: DataFrame,
    keys: Sequence[str],
    time: str,
    condition: Column,
    gap_s: int,
    **measures: Measure,
) -> DataFrame:
    """Summarize runs of consecutive rows that satisfy ``condition``.

    Works like :func:`summarize_sessions`, except that any row failing the condition also ends a run.
    Rows must be unique per key and second. Runs are detected within time blocks and then merged across blocks.
    """
    block_id = period_number(time, _block_length(gap_s))

    def build_run_start_column(window: WindowSpec) -> dict[str, Column]:
        continues_run = F.lag(condition).over(window) & (
            seconds_between(F.lag(time).over(window), time) <= gap_s
        )
        is_run_start = ~F.coalesce(continues_run, F.lit(False)) & (
            F.col("_block") == block_id
        )
        return {"start_time": F.max(F.when(is_run_start, F.col(time))).over(window)}

    return (
        with_bounded_window_columns(
            rows, keys, time, build_run_start_column, back_s=gap_s
        )
        .where(condition)
        .groupBy(*keys, block_id, "start_time")
        .agg(F.max(time).alias("end_time"), *partial_aggregates(measures))
        .withColumn(
            "start_time",
            F.max("start_time").over(Window.partitionBy(*keys).orderBy("end_time")),
        )
        .groupBy(*keys, "start_time")
        .agg(F.max("end_time").alias("end_time"), *final_aggregates(measures))
    )


def join_sessions(
    rows: DataFrame, sessions: DataFrame, keys: Sequence[str], time: str, gap_s: int
) -> DataFrame:
    """Join each row to its session, dropping rows with no match in ``sessions``."""
    period_ids = F.sequence(
        period_number("start_time", gap_s), period_number("end_time", gap_s)
    )
    return (
        rows.withColumn("_piece", period_number(time, gap_s))
        .join(sessions.withColumn("_piece", F.explode(period_ids)), [*keys, "_piece"])
        .drop("_piece")
    )


def summarize_steps(
    rows: DataFrame, keys: Sequence[str], sequence_col: Column, **measures: Measure
) -> DataFrame:
    """Summarize the gaps between the sorted, distinct, non-null values of an integer column for each key.

    The result has ``least``, ``greatest``, the ``distinct`` count, the ``longest_step`` between consecutive values
    (null for fewer than two values), the number of ``skips`` (steps greater than 1) and the named measures.
    """
    values = F.col("_values")
    deltas = F.transform(
        F.slice(values, 2, F.array_size(values)),
        lambda value, index: value - F.get(values, index),
    )
    block_stats = (
        rows.groupBy(*keys, F.shiftright(sequence_col, 16).alias("_block"))
        .agg(
            F.sort_array(F.collect_set(sequence_col)).alias("_values"),
            *partial_aggregates(measures),
        )
        .select(
            *keys,
            "_block",
            *measures,
            F.array_min(values).alias("least"),
            F.array_max(values).alias("greatest"),
            F.array_size(values).alias("distinct"),
            F.array_max(deltas).alias("longest_step"),
            F.array_size(F.array_remove(deltas, 1)).alias("skips"),
        )
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        block_stats.withColumn(
            "_step_in", F.col("least") - F.max("greatest").over(preceding_window)
        )
        .groupBy(*keys)
        .agg(
            F.min("least").alias("least"),
            F.max("greatest").alias("greatest"),
            F.sum("distinct").alias("distinct"),
            F.max(F.greatest("longest_step", "_step_in")).alias("longest_step"),
            (F.sum("skips") + F.count_if(F.col("_step_in") > 1)).alias("skips"),
            *final_aggregates(measures),
        )
    )


def _block_length(overlap_s: int) -> int:
    """Return a block length in seconds that limits the row overhead of the overlap to 25%."""
    return max(BLOCK_S, 4 * overlap_s)
