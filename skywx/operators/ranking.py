"""Top-k selection, ranking and exact percentiles for groups of any size."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def top_per_group(
    df: DataFrame,
    keys: Sequence[Column | str],
    order_by: Sequence[Column | str],
    k: int,
) -> DataFrame:
    """Return the first ``k`` rows of each group with a 1-based ``rank`` column.

    Spark applies the row number limit within each task before the shuffle, so each
    task shuffles at most ``k`` rows per group regardless of group size.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).where(F.col("rank") <= k)


def first_per_group(
    df: DataFrame, keys: Sequence[Column | str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group."""
    return top_per_group(df, keys, order_by, 1).drop("rank")


def value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str, block_width: float
) -> DataFrame:
    """Compute cumulative counts per group and distinct value, for use in exact percentiles.

    ``at_or_below`` is the cumulative row count and ``total`` is the group size. Values are
    counted first and then ranked in blocks of ``block_width``, so no task sorts an entire group.
    """
    value_counts = (
        df.groupBy(*keys, value_col)
        .count()
        .withColumn("_block", F.floor(F.col(value_col) / block_width))
    )
    group_window = Window.partitionBy(*keys)
    block_offsets = (
        value_counts.groupBy(*keys, "_block")
        .agg(F.sum("count").alias("count"))
        .select(
            *keys,
            "_block",
            (
                F.sum("count").over(group_window.orderBy("_block")) - F.col("count")
            ).alias("_below"),
            F.sum("count").over(group_window).alias("total"),
        )
    )
    block_running_count = F.sum("count").over(
        Window.partitionBy(*keys, "_block").orderBy(value_col)
    )
    return value_counts.join(block_offsets, [*keys, "_block"]).select(
        *keys,
        value_col,
        (F.col("_below") + block_running_count).alias("at_or_below"),
        "total",
    )


def exact_percentile(value_col: str, percent: int) -> Column:
    """Aggregate :func:`value_ranks` to the smallest value with at least ``percent`` % of the group at or below it."""
    return F.min(
        F.when(F.col("at_or_below") * 100 >= F.col("total") * percent, F.col(value_col))
    )


def exact_median(value_col: str) -> Column:
    """Aggregate :func:`value_ranks` to the median, averaging the two middle values for even-sized groups."""
    upper_median = F.min(
        F.when(F.col("at_or_below") * 2 > F.col("total"), F.col(value_col))
    )
    return (exact_percentile(value_col, 50) + upper_median) / 2
