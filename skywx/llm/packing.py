"""Bin-pack document pieces into as few training sequences as possible.

Packing is planned globally from the histogram of piece lengths, whose size is bounded by the sequence capacity.
Spark then ranks the pieces of each length and joins each rank to its planned placement.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from skywx.llm.bin_patterns import BinPattern, plan_bins
from skywx.operators.keyed_joins import join_where
from skywx.sources.workspace import materialize

# Pieces of equal length are ranked in buckets of about this size to avoid skew on common lengths.
PIECES_PER_BUCKET = 256
_MAX_BUCKETS = 2**16
_PLACEMENT_COLUMNS = (
    "length",
    "first_rank",
    "end_rank",
    "per_sequence",
    "first_sequence",
    "first_offset",
)


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign a ``sequence_id`` and ``offset`` to each piece, whose ``length`` must be from 1 to ``capacity``.

    Sequences are numbered from 0 and filled contiguously from offset 0. Placement is independent of partitioning,
    and duplicate rows are placed separately. Other columns are passed through; existing ``sequence_id`` and
    ``offset`` columns are overwritten. Empty input returns an empty result, and a null or out-of-range length raises
    ``ValueError``.
    """
    passthrough_cols = [
        name for name in pieces.columns if name not in ("sequence_id", "offset")
    ]
    df = pieces.select(
        F.col("length").cast("long"), F.struct(*passthrough_cols).alias("row")
    )
    df = materialize(df.withColumn("row_hash", F.xxhash64("row")))
    valid_length = F.when(F.col("length").between(1, capacity), F.col("length"))
    histogram = dict(df.groupBy(valid_length).count().collect())
    if None in histogram:
        raise ValueError(
            f"{histogram[None]} pieces do not have a length of 1 to {capacity}"
        )

    placements = F.broadcast(
        _build_placements(pieces.sparkSession, plan_bins(histogram, capacity))
    )
    in_rank_range = (F.col("rank") >= F.col("first_rank")) & (
        F.col("rank") < F.col("end_rank")
    )
    return join_where(
        _ranked(df, histogram), placements, ["length"], in_rank_range, "inner"
    ).select(
        "row.*",
        F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
            "sequence_id"
        ),
        F.expr("first_offset + (rank - first_rank) % per_sequence * length").alias(
            "offset"
        ),
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Concatenate the ``token_ids`` of packed pieces into one row per sequence, with ``doc_ids`` and ``offsets``."""
    parts = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "token_ids"))
    ).alias("parts")
    token_ids = F.aggregate(
        "parts.token_ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    sequences = packed.groupBy("sequence_id").agg(
        F.sum("length").alias("length"), parts
    )
    return sequences.select(
        "sequence_id",
        "length",
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.offset").alias("offsets"),
        token_ids.alias("token_ids"),
    )


def _ranked(df: DataFrame, histogram: dict[int, int]) -> DataFrame:
    """Rank the rows of each length from 0 by ranking within hash buckets and adding each bucket's cumulative offset."""
    bucket_counts = [
        (length, min(_MAX_BUCKETS, count // PIECES_PER_BUCKET + 1))
        for length, count in histogram.items()
    ]
    bucket_counts_df = F.broadcast(
        _create_dataframe(df.sparkSession, ("length", "lanes"), bucket_counts)
    )
    bucket_keys = ["length", "lane"]
    bucketed = df.join(bucket_counts_df, "length").withColumn(
        "lane", F.pmod("row_hash", "lanes")
    )
    preceding_count = F.sum("count").over(
        Window.partitionBy("length").orderBy("lane")
    ) - F.col("count")
    offsets = (
        bucketed.groupBy(*bucket_keys)
        .count()
        .select(*bucket_keys, preceding_count.alias("lane_start"))
    )
    local_rank = F.row_number().over(
        Window.partitionBy(*bucket_keys).orderBy("row_hash")
    )
    return bucketed.join(offsets, bucket_keys).select(
        "row", "length", (F.col("lane_start") + local_rank - 1).alias("rank")
    )


def _build_placements(spark: SparkSession, patterns: list[BinPattern]) -> DataFrame:
    """Build a lookup table of the rank range assigned to each length in each bin pattern."""
    placements, next_rank, first_sequence = [], {}, 0
    for contents, num_sequences in patterns:
        offset = 0
        for length, per_sequence in contents:
            first_rank = next_rank.get(length, 0)
            next_rank[length] = first_rank + per_sequence * num_sequences
            placements.append(
                (
                    length,
                    first_rank,
                    next_rank[length],
                    per_sequence,
                    first_sequence,
                    offset,
                )
            )
            offset += length * per_sequence
        first_sequence += num_sequences
    return _create_dataframe(spark, _PLACEMENT_COLUMNS, placements)


def _create_dataframe(
    spark: SparkSession, column_names: tuple[str, ...], rows: list[tuple[int, ...]]
) -> DataFrame:
    columns = {
        name: pa.array([row[index] for row in rows], pa.int64())
        for index, name in enumerate(column_names)
    }
    return spark.createDataFrame(pa.table(columns))
