"""Queries that run each operator with production settings on the tables in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.llm.classification import TextClassifier
from skywx.llm.decontamination import flag_contamination
from skywx.llm.documents import read_corpus_table
from skywx.llm.exact_dedup import find_exact_duplicates
from skywx.llm.language_id import train_language_identifier
from skywx.llm.license_scan import scan_licenses
from skywx.llm.minhash import SimilarityConfig
from skywx.llm.near_dedup import find_near_duplicates
from skywx.llm.packing import pack_pieces
from skywx.llm.quality import train_quality
from skywx.llm.secret_rules import BASE_RULES
from skywx.llm.secret_scan import scan_secrets
from skywx.llm.tokenization import tokenize_and_split
from skywx.llm.toxicity import train_toxicity
from skywx.llm.url_filter import ALLOW, BLOCK, judge_urls, create_rule_table
from skywx.sources.workspace import create_scratch_folder

MIN_QUALITY, MIN_TOXICITY = 0.3, 0.5
SEQUENCE_TOKENS = 1024
END_OF_DOCUMENT_ID = 2
TOKENIZER_FILE = "byte_bpe_50k.json"
URL_RULES = (
    (ALLOW, "org", "/"),
    (BLOCK, "example.org", "/es/"),
    (BLOCK, "example.org", "/en/1"),
    (ALLOW, "com", "/fr/"),
    (BLOCK, "com", "/de/"),
)


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark item, verbatim or with different numbers, names or units."""
    docs, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return flag_contamination(docs, benchmark)


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's language with a model trained on 75% of the documents; the rest are ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    held_out = _in_fold(2, of=4)
    languages = train_language_identifier(docs.where(~held_out)).identify(docs)
    return languages.select(
        "doc_id", held_out.alias("held_out"), *languages.columns[1:]
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's secret counts by base kind, a digest of their spans, and the spans of all findings."""
    scanned = scan_secrets(
        read_corpus_table(spark, data_dir, "documents"),
        create_scratch_folder(spark, "ledger"),
    )
    base_kinds = [rule.kind for rule in BASE_RULES]

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("findings", lambda finding: finding["kind"].isin(*kinds))

    def format_spans(findings: Column) -> Column:
        spans = F.transform(
            findings,
            lambda finding: F.concat_ws(
                ":", finding["kind"], finding.start, finding.end
            ),
        )
        return F.array_join(spans, ",")

    return scanned.select(
        "doc_id",
        *[
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ],
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(F.col("findings")).alias("spans"),
    )


def packed_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the placement of each document piece in 1024-token training sequences."""
    pieces = tokenize_with_checksums(read_corpus_table(spark, data_dir, "documents"))
    return pack_pieces(pieces.drop("token_ids"), SEQUENCE_TOKENS)


def tokenize_with_checksums(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Tokenize documents into pieces and add ``ids_crc32``. ``tokenizer_dir`` defaults to ``$TOKENIZER_DIR``."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokenize_and_split(
        docs, tokenizer_path, SEQUENCE_TOKENS, END_OF_DOCUMENT_ID
    )
    return pieces.withColumn("ids_crc32", F.crc32("token_ids"))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the allow/block verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    return judge_urls(
        read_corpus_table(spark, data_dir, "pages"), create_rule_table(spark, URL_RULES)
    ).drop("url")


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the most restrictive one."""
    return scan_licenses(read_corpus_table(spark, data_dir, "documents"))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group, ignoring whitespace, and the document to keep."""
    return find_exact_duplicates(read_corpus_table(spark, data_dir, "documents")).drop(
        "document"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is toxic, training on labels that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _score_documents(
        docs,
        train_toxicity(docs, read_training_labels(spark, data_dir, "toxic")),
        MIN_TOXICITY,
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate component, using an 85% Jaccard threshold on three-word shingles."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return find_near_duplicates(
        docs, SimilarityConfig(shingle_words=3, min_percent=85)
    ).drop("document")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability that each document is high quality, training on labels that are not ``held_out``."""
    docs = read_corpus_table(spark, data_dir, "documents")
    return _score_documents(
        docs,
        train_quality(docs, read_training_labels(spark, data_dir, "quality")),
        MIN_QUALITY,
    )


def read_training_labels(
    spark: SparkSession, data_dir: str, label_col: str
) -> DataFrame:
    """Read one column of ``labels`` as (``doc_id``, ``label``), excluding the 20% held out for testing."""
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.where(~_in_fold(0, of=5)).select(
        "doc_id", F.col(label_col).alias("label")
    )


def _score_documents(
    docs: DataFrame, classifier: TextClassifier, threshold: float
) -> DataFrame:
    scored = docs.select(
        "doc_id",
        _in_fold(0, of=5).alias("held_out"),
        classifier.probability().alias("score"),
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null IDs belong to no fold."""
    return (F.crc32(F.col("doc_id").cast("string")) % of).eqNullSafe(fold)
