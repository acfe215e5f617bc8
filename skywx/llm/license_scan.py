"""Sentence-level license detection using built-in Spark functions, with no shuffle.

Sentences are normalized and mapped to known license sentence IDs. The ID sequence is then matched against ordered
rules, so a missing or extra clause resolves to a different license rather than a fuzzy match.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.documents import sanitized_text
from skywx.llm.license_catalog import (
    CATEGORIES,
    DEFAULT_CATALOG,
    LicenseCatalog,
    LicenseRule,
)
from skywx.operators.columns import with_pushdown_barrier

# Split on end punctuation followed by whitespace (except in "v. 2.0"), or on a blank or comment-marker-only line.
_SENTENCE_END = r"[.!?](?<!\bv\.)\s|\n[ \t\r#*/;-]*+\n"
_NORMALIZATION_RULES = (
    ("licenc", "licens"),
    (r"(?<=[0-9])\.0\b", ""),
    (r"[^\p{L}0-9]+", " "),
    (r"(?:\bversion |\bv ?|(?<=gpl)v?)(?=[0-9])", " "),
    (" +", " "),
)


def scan_licenses(
    docs: DataFrame, catalog: LicenseCatalog = DEFAULT_CATALOG
) -> DataFrame:
    """Detect the licenses declared in each document.

    Returns one row per input row with ``doc_id``; the most restrictive ``license`` and its ``category`` (ties go to
    the first declared, null if there is none); all ``licenses`` and matched ``sentence_ids``, in text order; and
    ``n_unknown``, the number of unmatched sentences that mention a license and need review. Unmatched sentences and
    ordinary prose may appear between the sentences of a rule.

    Null text is treated as empty and ``doc_id`` may be null. Duplicate rows are preserved, other columns are ignored,
    and empty input returns an empty result.
    """
    texts = with_pushdown_barrier(
        docs.select("doc_id", "text"), lower_case=F.lower(sanitized_text())
    )
    sentences = F.transform(
        _extract_license_sentences(F.col("lower_case"), catalog.keywords),
        _normalize_sentence,
    )
    parsed = with_pushdown_barrier(
        texts,
        sentences=F.transform(
            sentences, lambda text: _match_sentence_ids(text, catalog)
        ),
    )
    sentence_ids = F.flatten("sentences.ids")
    matched = with_pushdown_barrier(
        parsed, licenses=_apply_rules(sentence_ids, catalog.rules)
    )

    restrictiveness = {
        rule.license: CATEGORIES.index(rule.category) for rule in catalog.rules
    }
    levels = F.transform("licenses", lambda name: _literal_map(restrictiveness)[name])
    unknown = F.filter(
        "sentences",
        lambda sentence: sentence["names_a_license"] & (F.size(sentence["ids"]) == 0),
    )
    return matched.select(
        "doc_id",
        F.get(
            "licenses", (F.array_position(levels, F.array_max(levels)) - 1).cast("int")
        ).alias("license"),
        F.get(F.lit(list(CATEGORIES)), F.array_max(levels)).alias("category"),
        "licenses",
        sentence_ids.alias("sentence_ids"),
        F.size(unknown).alias("n_unknown"),
    )


def _extract_license_sentences(text: Column, keywords: tuple[str, ...]) -> Column:
    """Return the sentences that contain a keyword. Most texts contain none and skip the split entirely."""

    def has_keyword(segment: Column) -> Column:
        return F.exists(
            F.lit(list(keywords)), lambda keyword: F.contains(segment, keyword)
        )

    return F.when(
        has_keyword(text), F.filter(F.split(text, _SENTENCE_END), has_keyword)
    ).otherwise(F.array())


def _normalize_sentence(sentence: Column) -> Column:
    for pattern, replacement in _NORMALIZATION_RULES:
        sentence = F.regexp_replace(sentence, pattern, replacement)
    return F.trim(sentence)


def _match_sentence_ids(sentence: Column, catalog: LicenseCatalog) -> Column:
    """Match a sentence to catalog ``ids``, in text order. Consecutive unpunctuated notices yield multiple IDs."""
    positions = [
        F.struct(
            F.regexp_instr(sentence, F.lit(rf"\b(?:{pattern})\b")).alias("place"),
            F.lit(name).alias("id"),
        )
        for name, pattern in catalog.sentences.items()
    ]
    matches = F.sort_array(
        F.filter(F.array(*positions), lambda match: match["place"] > 0)
    )
    return F.struct(
        matches["id"].alias("ids"), sentence.contains("licens").alias("names_a_license")
    )


def _apply_rules(sentence_ids: Column, rules: tuple[LicenseRule, ...]) -> Column:
    """Resolve licenses by replacing each rule's ID sequence ``<a><b>...`` with ``[license]``, in rule order."""
    sequence = F.array_join(
        F.transform(sentence_ids, lambda name: F.concat(F.lit("<"), name, F.lit(">"))),
        "",
    )
    rewrites = F.lit(
        [
            ["".join(f"<{name}>" for name in rule.sentences), f"[{rule.license}]"]
            for rule in rules
        ]
    )
    rewritten = F.aggregate(
        rewrites,
        sequence,
        lambda text, rewrite: F.replace(text, rewrite[0], rewrite[1]),
    )
    licenses = F.array_distinct(F.regexp_extract_all(rewritten, F.lit(r"\[(.*?)\]"), 1))
    return F.when(F.size(sentence_ids) > 0, licenses).otherwise(F.array())


def _literal_map(entries: dict[str, int]) -> Column:
    return F.map_from_arrays(F.lit(list(entries)), F.lit(list(entries.values())))
