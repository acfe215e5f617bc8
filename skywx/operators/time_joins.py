"""Time range and as-of joins, implemented as equi-joins on the join key and a time bucket.

Bucketing spreads a hot key, such as a busy city, over as many tasks as it has buckets, and each row
is compared only with rows close to it in time. Both sides feed the join directly from a shuffle,
so adaptive query execution (AQE) can split any bucket that is still skewed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from skywx.functions.times import QUARTER_HOUR_S, period_number, add_seconds
from skywx.operators.keyed_joins import join_where
from skywx.rules import JOIN_BAND, Band

_MICROS_PER_SECOND = 1_000_000
_BUCKETS_PER_BLOCK = 24


def band_join(
    left: DataFrame,
    right: DataFrame,
    band: Band = JOIN_BAND,
    *,
    keys: Sequence[str] = ("ciudad",),
    left_time: str = "aviation_time",
    right_time: str = "weather_time",
    how: str = "inner",
    also: Column | None = None,
    bucket_s: int | None = None,
) -> DataFrame:
    """Join on ``keys`` where ``left_time - right_time`` is within ``band`` and the optional predicate ``also`` holds.

    Timestamps must be whole seconds. Each left row belongs to one bucket and each right row is replicated to the two
    it can match, so every pair is evaluated exactly once. ``how`` may be inner, left, left_semi or left_anti. For
    streams with watermarks on their time columns, Spark evicts rows from state once they fall outside the band.
    ``bucket_s`` defaults to the band width; larger buckets mean less replication but more comparisons.
    """
    bucket_s = bucket_s or band.width_s
    bucket_ids = F.sequence(
        *[period_number(right_time, bucket_s, offset_s) for offset_s in band]
    )
    in_band = F.col(left_time).between(
        *[add_seconds(F.col(right_time), offset_s) for offset_s in band]
    )
    return join_where(
        left.withColumn("_bucket", period_number(left_time, bucket_s)),
        right.withColumn("_bucket", F.explode(bucket_ids)),
        [*keys, "_bucket"],
        in_band if also is None else in_band & also,
        how,
    ).drop("_bucket")


def asof_join(
    left: DataFrame,
    right: DataFrame,
    max_age_s: int | None = None,
    *,
    keys: Sequence[str] = ("ciudad",),
    left_time: str = "aviation_time",
    right_time: str = "weather_time",
    bucket_s: int = QUARTER_HOUR_S,
) -> DataFrame:
    """Left join each row to the latest right row with the same key at or before its timestamp.

    The right side must be unique per key and timestamp. Each right row is converted to a validity
    interval, so the join yields one row per left row and needs no ranking afterwards.
    ``bucket_s`` should be close to the typical interval between right rows.
    """
    block_s = bucket_s * _BUCKETS_PER_BLOCK
    valid_from = F.unix_micros(right_time)
    block_start = F.col("_block") * (block_s * _MICROS_PER_SECOND)
    block_window = Window.partitionBy(*keys, "_block").orderBy(right_time)
    upper_bounds = [
        F.lead(valid_from).over(block_window),
        block_start + block_s * _MICROS_PER_SECOND,
    ]
    if max_age_s is None:
        right_by_block = _carry_forward_to_blocks(
            left, right, keys, left_time, right_time, block_s
        )
    else:
        block_ids = F.sequence(
            period_number(right_time, block_s),
            period_number(right_time, block_s, max_age_s),
        )
        right_by_block = right.withColumn("_block", F.explode(block_ids))
        upper_bounds.append(valid_from + (max_age_s * _MICROS_PER_SECOND + 1))

    bucket_ids = F.sequence(
        *[period_number(bound, bucket_s) for bound in ("_from", "_through")]
    )
    intervals = right_by_block.select(
        *right.columns,
        F.timestamp_micros(F.greatest(valid_from, block_start)).alias("_from"),
        F.timestamp_micros(F.least(*upper_bounds) - 1).alias("_through"),
    ).withColumn("_bucket", F.explode(bucket_ids))
    return join_where(
        left.withColumn("_bucket", period_number(left_time, bucket_s)),
        intervals,
        [*keys, "_bucket"],
        F.col(left_time).between(F.col("_from"), F.col("_through")),
        "left",
    ).drop("_bucket", "_from", "_through")


def _carry_forward_to_blocks(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_time: str,
    right_time: str,
    block_s: int,
) -> DataFrame:
    """Assign right rows to time blocks and forward-fill the latest earlier row into each block used by either side."""
    right_by_block = right.where(F.col(right_time).isNotNull()).withColumn(
        "_block", period_number(right_time, block_s)
    )
    value_cols = [name for name in right.columns if name not in (*keys, right_time)]
    left_blocks = (
        left.select(*keys, period_number(left_time, block_s).alias("_block"))
        .dropna()
        .distinct()
    )
    preceding_window = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    forward_filled = (
        right_by_block.select(
            *keys, "_block", F.struct(right_time, *value_cols).alias("_row")
        )
        .unionByName(left_blocks, allowMissingColumns=True)
        .groupBy(*keys, "_block")
        .agg(F.max("_row").alias("_row"))
        .withColumn("_row", F.last("_row", ignorenulls=True).over(preceding_window))
        .where(F.col("_row").isNotNull())
        .select(*keys, "_block", "_row.*")
    )
    return right_by_block.unionByName(forward_filled)
