"""Helpers for building small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Column names the operators use internally, added to test inputs to expose name collisions.
CLASHING_NAMES = (
    "document row bare recipe chunk words template key start width item_id label draw size score fit model rules path "
    "blob_id ids piece length node group payload signature kept licenses sentences lower_case host rule verdict count"
).split()


def generate_text(
    seed: int, num_words: int, alphabet: str = "abcdefghiklmnoprstu"
) -> str:
    """Return space-separated random words drawn from the alphabet (lowercase by default)."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(num_words)
    )


LONG_TEXT = generate_text(99, 60_000)
# Covers null, empty, blank and very long texts, a duplicate row, null IDs, and one ID with two different texts.
EDGE_CASE_ROWS = [
    (9001, None),
    (9002, ""),
    (9003, " \t\n"),
    (9004, LONG_TEXT),
    (9005, "twice the same row"),
    (9005, "twice the same row"),
    (None, "a text without an id"),
    (None, None),
    (9006, "one id"),
    (9006, "for two texts: ñandú 東京 🙂"),
]


def create_df(
    spark: SparkSession, rows: Iterable[Sequence], **column_types: str
) -> DataFrame:
    """Create a DataFrame from rows, given an Arrow type alias for each column."""
    schema = pa.schema(
        [(name, pa.type_for_alias(alias)) for name, alias in column_types.items()]
    )
    return spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    )


def with_clashing_columns(rows: DataFrame) -> DataFrame:
    """Add a placeholder column for each name in CLASHING_NAMES that is not already present."""
    return rows.withColumns(
        {name: F.lit("extra") for name in CLASHING_NAMES if name not in rows.columns}
    )


def documents(
    spark: SparkSession, rows: Iterable[tuple[int | None, str | None]]
) -> DataFrame:
    """Create a DataFrame from (doc_id, text) rows, with extra columns that collide with internal column names."""
    return with_clashing_columns(create_df(spark, rows, doc_id="int64", text="string"))
