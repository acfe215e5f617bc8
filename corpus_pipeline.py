"""Five-stage pipeline that turns raw documents into packed training sequences.

Each stage takes the Spark session, the previous stage's output and the data directory, which also contains
``labels`` and ``benchmark``. Every stage except the last preserves the document schema.
"""

from pyspark.sql import DataFrame, SparkSession

from skywx.llm.decontamination import drop_contaminated
from skywx.llm.documents import read_corpus_table
from skywx.llm.exact_dedup import drop_exact_duplicates
from skywx.llm.near_dedup import drop_near_duplicates
from skywx.llm.packing import pack_pieces
from skywx.llm.quality import train_quality
from skywx.llm.queries import (
    MIN_QUALITY,
    SEQUENCE_TOKENS,
    tokenize_with_checksums,
    read_training_labels,
)
from skywx.sources.workspace import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents by quality score. Null texts are scored as empty; without labels, all rows are kept."""
    classifier = train_quality(docs, read_training_labels(spark, sf_dir, "quality"))
    return docs.where(classifier.probability() >= MIN_QUALITY)


def keep_one_of_equal_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate texts that differ only in whitespace. Null, empty and blank texts are treated as equal."""
    return drop_exact_duplicates(docs)


def keep_one_of_similar_texts(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID per near-duplicate cluster (80% five-word shingle overlap). Texts with no words are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows containing a benchmark item, even with altered numbers, names or units. Null texts are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize documents and assign each chunk to a sequence. A null text yields only the end-of-document token."""
    packed_df = pack_pieces(tokenize_with_checksums(docs), SEQUENCE_TOKENS)
    return packed_df.select(*packed_df.drop("token_ids").columns, "token_ids")


STAGES = [
    ("quality", keep_good_quality),
    ("exact_dedup", keep_one_of_equal_texts),
    ("near_dedup", keep_one_of_similar_texts),
    ("decontamination", keep_uncontaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, materializing each result as Parquet in the shared workspace."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
