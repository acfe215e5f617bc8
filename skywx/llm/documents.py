"""Shared helpers for reading corpus tables, sanitizing text and identifying documents by key."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.sources.tables import table_path


def read_corpus_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``labels``, ``benchmark`` or ``pages`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def sanitized_text() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings and invalid UTF-8 by U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col("text").cast("string")), F.lit(""))


def document_key() -> Column:
    """Build a composite join key that identifies a document even if ``doc_id`` is null or shared by several texts."""
    return F.struct(
        F.col("doc_id"), F.xxhash64(sanitized_text()).alias("text_hash")
    ).alias("document")


def exclude_documents(docs: DataFrame, keys_to_drop: DataFrame) -> DataFrame:
    """Anti-join ``docs`` against the ``document`` column of ``keys_to_drop``, preserving all columns."""
    keys = keys_to_drop.select("document")
    return docs.join(keys, document_key() == keys["document"], "left_anti")


def select_distinct_documents(docs: DataFrame, keys_to_keep: DataFrame) -> DataFrame:
    """Return one row of ``docs`` per key in the ``document`` column of ``keys_to_keep``, preserving all columns."""
    # If the key types differed, even in nullability, the join would cast them and shuffle the texts a second time.
    key = (
        document_key().cast(keys_to_keep.schema["document"].dataType).alias("document")
    )
    deduplicated = docs.select(key, F.struct("*").alias("row")).dropDuplicates(
        ["document"]
    )
    return deduplicated.join(
        keys_to_keep.select("document"), "document", "left_semi"
    ).select("row.*")
