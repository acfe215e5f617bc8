"""Exact deduplication based on content-defined chunking, using built-in Spark functions.

Each text is split into chunks and represented by a *manifest* (the ``recipe`` column), the ordered list of its chunk
fingerprints. Distinct chunks are shuffled once to check for fingerprint collisions. After that, equal manifests imply
equal texts, so only the manifests, about 1% of the size, are grouped and joined.
"""

from functools import reduce
from zlib import crc32

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.documents import document_key, select_distinct_documents, sanitized_text
from skywx.operators.columns import with_pushdown_barrier
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.sources.workspace import materialize

WHITE_SPACE = " \t\n\x0b\x0c\r"
MIN_CHUNK_BYTES, MAX_CHUNK_BYTES = 1024, 8192
_ANCHOR_BYTES = 7


def find_exact_duplicates(docs: DataFrame, fingerprint_bits: int = 64) -> DataFrame:
    """Group texts that are identical after removing ASCII whitespace.

    For each row of ``docs``, returns the ``document`` key, ``doc_id``, ``keep_id``, ``group_size``, ``kept`` and
    ``text_sha256``, the content hash of the text without whitespace. Each group keeps the row with the most
    characters, breaking ties by smallest ``doc_id`` (nulls last). Null text is treated as empty. Duplicate rows count
    towards the group size and get identical results. Other columns are ignored, and empty input gives empty output.
    ``fingerprint_bits`` only affects the collision rate, never the result.
    """
    manifests = _build_chunk_manifests(docs, fingerprint_bits)
    doc_id = F.col("document.doc_id")
    sort_key = F.struct(
        (-F.col("characters")).alias("brevity"),
        doc_id.isNull().alias("unnamed"),
        "document",
    )
    groups = manifests.groupBy("recipe").agg(
        F.count("*").alias("group_size"), F.min(sort_key).alias("best")
    )
    return skew_join_aggregate(manifests, groups, ["recipe"]).select(
        "document",
        doc_id.alias("doc_id"),
        F.col("best.document.doc_id").alias("keep_id"),
        "group_size",
        (F.col("document") == F.col("best.document")).alias("kept"),
        "text_sha256",
    )


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Return the row that ``find_exact_duplicates`` keeps for each group, exactly once and with all columns."""
    return select_distinct_documents(docs, find_exact_duplicates(docs).where("kept"))


def content_defined_chunks(text: Column) -> Column:
    """Split a text's bytes (one character per byte) into chunks, each ending at the first anchor past the minimum size.

    An anchor is a sequence of bytes that each fall in a pseudo-random half of all byte values. Chunk boundaries
    therefore depend only on local content and resynchronise soon after an insertion.
    """
    anchor = "".join(_random_byte_class(position) for position in range(_ANCHOR_BYTES))
    min_prefix = MIN_CHUNK_BYTES - _ANCHOR_BYTES
    max_extra = MAX_CHUNK_BYTES - MIN_CHUNK_BYTES
    chunk_pattern = (
        f"(?s).{{{min_prefix}}}.{{0,{max_extra}}}?{anchor}|.{{1,{MAX_CHUNK_BYTES}}}"
    )
    return F.regexp_extract_all(
        F.decode(text.cast("binary"), "ISO-8859-1"), F.lit(chunk_pattern), 0
    )


def _random_byte_class(seed: int) -> str:
    shuffled = sorted(
        range(256), key=lambda value: crc32(f"{value}/{seed}".encode()) % 1009
    )
    return "[" + "".join(rf"\x{value:02x}" for value in sorted(shuffled[:128])) + "]"


def _build_chunk_manifests(docs: DataFrame, fingerprint_bits: int) -> DataFrame:
    """Build each row's chunk manifest, resolving fingerprint collisions with variant ids."""

    def fingerprint(chunk: Column) -> Column:
        return F.shiftrightunsigned(F.xxhash64(chunk), 64 - fingerprint_bits)

    stripped_text = reduce(
        lambda text, char: F.replace(text, F.lit(char)), WHITE_SPACE, F.col("text")
    )
    texts = with_pushdown_barrier(
        docs.select(document_key(), sanitized_text().alias("text")), bare=stripped_text
    )
    manifests = materialize(
        texts.select(
            "document",
            F.length("text").alias("characters"),
            F.sha2("bare", 256).alias("text_sha256"),
            F.transform(content_defined_chunks(F.col("bare")), fingerprint).alias(
                "recipe"
            ),
        )
    )
    chunks = texts.select(
        "document",
        F.posexplode(content_defined_chunks(F.col("bare"))).alias("place", "chunk"),
    )
    chunks = chunks.withColumn("fingerprint", fingerprint(F.col("chunk")))
    chunks_per_fingerprint = (
        chunks.select("fingerprint", "chunk").distinct().groupBy("fingerprint").count()
    )
    collisions = materialize(chunks_per_fingerprint.where(F.col("count") > 1))
    if collisions.isEmpty():
        return manifests
    variants = _number_chunk_variants(
        materialize(chunks.join(collisions, "fingerprint", "left_semi"))
    )
    return skew_join_aggregate(manifests, variants, ["document"], "left").withColumn(
        "recipe", F.struct("recipe", "variants")
    )


def _number_chunk_variants(chunks: DataFrame) -> DataFrame:
    """Assign a variant id to each distinct chunk and collect each document's ids in position order."""
    variant_ids = materialize(
        chunks.select("chunk")
        .distinct()
        .withColumn("variant", F.monotonically_increasing_id())
    )
    sorted_variants = F.sort_array(F.collect_set(F.struct("place", "variant")))
    return (
        chunks.join(variant_ids, "chunk")
        .groupBy("document")
        .agg(sorted_variants.alias("variants"))
    )
