"""Incremental secret scanning across all file versions, deduplicated by content.

Each text is a *blob* keyed by its SHA-256. The *ledger* is a Parquet directory that records the rule versions applied
to each blob and their match offsets. It stores no text, so it contains no secrets. Each run scans only the
(blob, rule version) pairs missing from the ledger, then joins the findings back to every path.
"""

from collections.abc import Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.llm.documents import sanitized_text
from skywx.llm.secret_rules import DEFAULT_RULES, SecretRule
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.sources.folders import SharedPath
from skywx.sources.workspace import materialize

LEDGER_SCHEMA = "blob_id binary, rules array<string>, matches array<struct<rule:string,start:long,end:long>>"
_MATCHES_TYPE = pa.list_(
    pa.struct([("rule", pa.string()), ("start", pa.int64()), ("end", pa.int64())])
)


def scan_secrets(
    file_versions: DataFrame,
    ledger_path: str,
    path_columns: Sequence[str] = ("doc_id",),
    rules: Sequence[SecretRule] = DEFAULT_RULES,
) -> DataFrame:
    """Scan the ``text`` of ``file_versions``, update the ledger and return the findings for each input row.

    Returns ``path_columns`` (e.g. repository, file and commit), ``blob_id`` and ``findings``: an array of ``kind``,
    ``start`` and ``end`` (in code points), sorted by start and then by position in ``rules``. Findings from other
    rules or older rule versions are excluded. Null text is treated as empty, and path columns may be null. Duplicate
    rows are preserved, other columns are ignored, and empty input returns an empty result.

    Each ledger row stores a scan together with its findings, so interrupted or repeated runs keep it consistent.
    """
    spark = file_versions.sparkSession
    rule_versions = _versions(rules)
    blobs = file_versions.select(
        F.struct(*path_columns).alias("path"),
        F.xxhash64(*path_columns).alias("path_hash"),
        F.unhex(F.sha2(sanitized_text(), 256)).alias("blob_id"),
        sanitized_text().alias("text"),
    )
    paths = materialize(blobs.drop("text"))
    pending = materialize(
        _find_pending_blobs(paths, read_ledger(spark, ledger_path), rule_versions)
    )
    if not pending.isEmpty():
        texts = blobs.join(pending, ["blob_id", "path_hash"]).select(
            "blob_id", "rules", "text"
        )
        _scan_blobs(texts, rules).dropDuplicates(["blob_id"]).write.mode(
            "append"
        ).parquet(ledger_path)

    return skew_join_aggregate(
        paths,
        _get_findings(read_ledger(spark, ledger_path), rules),
        ["blob_id"],
        "left",
    ).select(
        "path.*",
        F.lower(F.hex("blob_id")).alias("blob_id"),
        F.coalesce("findings", F.array()).alias("findings"),
    )


def read_ledger(spark: SparkSession, ledger_path: str) -> DataFrame:
    """Read the ledger: one row per blob scan, with the applied rule versions (``rules``) and their ``matches``."""
    return spark.read.schema(LEDGER_SCHEMA).parquet(
        str(SharedPath(spark, ledger_path).make_folder())
    )


def _versions(rules: Sequence[SecretRule]) -> Column:
    return F.lit([rule.version for rule in rules]).cast("array<string>")


def _find_pending_blobs(
    paths: DataFrame, ledger: DataFrame, rule_versions: Column
) -> DataFrame:
    """Return the blobs that need scanning, with their pending rule versions and one path to read the text from."""
    scanned = ledger.select("blob_id", F.col("rules").alias("seen"))
    by_blob = (
        paths.select("blob_id", "path_hash")
        .unionByName(scanned, allowMissingColumns=True)
        .groupBy("blob_id")
    )
    pending_rules = F.array_except(rule_versions, F.flatten(F.collect_set("seen")))
    blobs = by_blob.agg(
        F.min("path_hash").alias("path_hash"), pending_rules.alias("rules")
    )
    return blobs.where(F.col("path_hash").isNotNull() & (F.size("rules") > 0))


def _scan_blobs(texts: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    rules_by_version = {rule.version: rule for rule in rules}

    def find_matches(text: str, versions: list[str]) -> list[tuple[str, int, int]]:
        return [
            (version, *span)
            for version in versions
            for span in rules_by_version[version].spans(text)
        ]

    def scan_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches = [
                find_matches(text.as_py(), versions)
                for text, versions in zip(batch["text"], batch["rules"].to_pylist())
            ]
            yield batch.drop_columns("text").append_column(
                "matches", pa.array(matches, _MATCHES_TYPE)
            )

    return texts.mapInArrow(scan_batches, LEDGER_SCHEMA)


def _get_findings(ledger: DataFrame, rules: Sequence[SecretRule]) -> DataFrame:
    """Return each blob's sorted matches for the current rule versions."""
    matches = ledger.select("blob_id", F.inline("matches"))
    ranked = matches.withColumn(
        "rank", F.array_position(_versions(rules), F.col("rule"))
    ).where("rank > 0")
    kind = F.regexp_extract("rule", "(.*)@", 1).alias("kind")
    sorted_matches = F.sort_array(F.collect_set(F.struct("start", "rank", "end", kind)))
    findings = F.transform(
        sorted_matches,
        lambda match: F.struct(*[match[f].alias(f) for f in ("kind", "start", "end")]),
    )
    return ranked.groupBy("blob_id").agg(findings.alias("findings"))
