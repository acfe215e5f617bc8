"""Equi-join helpers shared by the other operators."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.operators.columns import with_pushdown_barrier


def join_where(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    condition: Column,
    how: str,
) -> DataFrame:
    """Join on shared key columns and an additional condition, keeping only the left side's key columns."""
    right_keys = {key: f"_right_{key}" for key in join_keys}
    key_conditions = [
        F.col(key) == F.col(right_key) for key, right_key in right_keys.items()
    ]
    return left.join(
        right.withColumnsRenamed(right_keys), [*key_conditions, condition], how
    ).drop(*right_keys.values())


def skew_join_aggregate(
    df: DataFrame, aggregated: DataFrame, join_keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a DataFrame just aggregated by the join keys, while allowing Spark to split skewed partitions.

    AQE's skew join optimization applies only when both sides come directly from a shuffle. Spark would skip that
    shuffle for the aggregate, which is already partitioned by the keys, so its keys are recreated as new columns.
    """
    alias_to_key = {f"_copy_of_{key}": key for key in join_keys}
    rekeyed = with_pushdown_barrier(
        aggregated, **{alias: F.col(key) for alias, key in alias_to_key.items()}
    )
    return df.join(
        rekeyed.drop(*join_keys).withColumnsRenamed(alias_to_key), list(join_keys), how
    )
