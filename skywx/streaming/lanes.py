"""Salt the city key to distribute live traffic across tasks.

Live rows all have about the same timestamp, so time bucketing cannot split them, and three home cities would use
only three tasks. Each feed line is therefore assigned a salt bucket (``lane``), and weather is replicated to all.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def assign_salt_bucket(
    df: DataFrame, num_buckets: int, hash_column: str = "line_id"
) -> DataFrame:
    """Add the salt column ``lane`` by hashing ``hash_column``, so it is deterministic across task retries."""
    return df.withColumn(
        "lane", F.pmod(F.xxhash64(hash_column), num_buckets).cast("int")
    )


def replicate_across_salt_buckets(weather: DataFrame, num_buckets: int) -> DataFrame:
    """Replicate each row once per salt bucket, adding the ``lane`` column."""
    return weather.withColumn(
        "lane", F.explode(F.sequence(F.lit(0), F.lit(num_buckets - 1)))
    )
