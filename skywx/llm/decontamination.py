"""Benchmark contamination detection that tolerates changed numbers, names and units, using built-in Spark functions.

Items and documents are converted to *templates*, in which each such word becomes a typed placeholder, or *slot*.
Sliding windows over the templates are joined on their hashes, and aligned windows are merged into passages. A passage
matches only if its slot values are consistent, meaning that item values map one-to-one to document values. It also
needs a few *fixed* (non-slot) words, since any sequence of numbers would otherwise match any other. Windows are also
joined *verbatim*, and verbatim passages are exempt from both checks.

A document's *excerpt* is the set of windows it shares with the benchmark. Excerpts are deduplicated before matching,
so boilerplate common to many documents and many items does not cause a many-to-many join explosion.
"""

from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.bit_filter import bloom_filter_rows
from skywx.llm.documents import document_key, sanitized_text, exclude_documents
from skywx.llm.templates import is_slot, with_template
from skywx.operators.columns import with_pushdown_barrier
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.sources.workspace import materialize


@dataclass(frozen=True)
class ContaminationRule:
    """Thresholds for deciding whether a document contains a benchmark item."""

    window_words: int = 8
    # Number of item words that consistent passages must cover; shorter items must be fully covered.
    min_matched_words: int = 13
    # Shorter items are ignored because their matches are indistinguishable from chance.
    min_item_words: int = 5
    # Ratio of distinct slot values to distinct substitutions in a passage; 1 for a one-to-one mapping.
    min_consistency: float = 0.8
    # A passage with fewer fixed words is just a list of numbers or names, so it only counts as a verbatim match.
    min_fixed_words: int = 3


class ContaminationMatches(NamedTuple):
    """Benchmark matches in a corpus, as two DataFrames that join on ``excerpt``.

    ``quotes`` has one row per ``document`` key that shares a window with the benchmark; ``origin`` is the word offset
    of its excerpt. ``matches`` has one row per excerpt and matched item. Items are deduplicated by text, keeping the
    smallest ``item_id`` and the number of ids as ``n_items``. ``matched_words`` is the number of item words matched
    and ``coverage`` is the fraction matched. ``first_word`` and ``end_word`` give the matched span relative to the
    origin, and ``reparameterised`` is true if some words matched only with different slot values.
    """

    quotes: DataFrame
    matches: DataFrame


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> ContaminationMatches:
    """Find all benchmark items contained in each document.

    Matching ignores punctuation and whitespace, and also finds passages converted entirely to upper or lower case.
    """
    index = materialize(_build_benchmark_windows(benchmark, rule))
    excerpts = materialize(_extract_excerpts(docs, index))
    window_matches = _match_windows(
        excerpts.select("excerpt", F.inline("windows")).distinct(), index
    )

    is_template_match = (F.col("consistency") >= rule.min_consistency) & (
        F.col("fixed_words") >= rule.min_fixed_words
    )
    passages = _merge_into_passages(window_matches).where(
        F.col("verbatim") | is_template_match
    )
    match_stats = passages.groupBy("excerpt", "item", "item_words").agg(
        F.size(_array_union_agg(F.col("covered"))).alias("matched_words"),
        F.min(F.col("shift") + F.array_min("covered")).alias("first_word"),
        F.max(F.col("shift") + F.array_max("covered") + 1).alias("end_word"),
        F.size(_array_union_agg(F.when(~F.col("changed"), F.col("covered")))).alias(
            "unchanged_words"
        ),
    )
    matches = match_stats.where(
        F.col("matched_words") >= F.least("item_words", F.lit(rule.min_matched_words))
    ).select(
        "excerpt",
        "item.item_id",
        "item.n_items",
        "matched_words",
        (F.col("matched_words") / F.col("item_words")).alias("coverage"),
        "first_word",
        "end_word",
        (F.col("unchanged_words") < F.col("matched_words")).alias("reparameterised"),
    )
    return ContaminationMatches(excerpts.drop("windows"), matches)


def flag_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return ``doc_id``, ``contaminated``, ``n_items`` and the highest-coverage match for each row of ``docs``.

    Ties are broken by the longest match, then the smallest ``item_id``. Match columns are null for clean documents,
    and word offsets are relative to the start of the text. Null or empty texts on either side never match; ids may be
    null. Duplicate documents each get an output row, while duplicate items count once. Other columns are ignored.
    An empty benchmark leaves every document clean, and empty ``docs`` gives an empty result.
    """
    doc_excerpts, matches = find_contamination(docs, benchmark, rule)
    match_cols = [
        "item_id",
        "matched_words",
        "coverage",
        "first_word",
        "end_word",
        "reparameterised",
    ]
    sort_key = F.struct(
        (-F.col("coverage")).alias("gaps"),
        (-F.col("matched_words")).alias("brevity"),
        *match_cols,
    )
    top_matches = matches.groupBy("excerpt").agg(
        F.sum("n_items").alias("n_items"), F.min(sort_key).alias("leak")
    )
    flagged = skew_join_aggregate(doc_excerpts, top_matches, ["excerpt"]).select(
        "document", "origin", "n_items", "leak.*"
    )
    flagged = flagged.withColumns(
        {name: F.col("origin") + F.col(name) for name in ("first_word", "end_word")}
    )
    return skew_join_aggregate(
        docs.select(document_key()), flagged, ["document"], "left"
    ).select(
        "document.doc_id",
        F.col("n_items").isNotNull().alias("contaminated"),
        F.coalesce("n_items", F.lit(0)).alias("n_items"),
        *match_cols,
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: ContaminationRule = ContaminationRule()
) -> DataFrame:
    """Return the rows that ``flag_contamination`` considers clean, preserving all columns."""
    doc_excerpts, matches = find_contamination(docs, benchmark, rule)
    flagged = skew_join_aggregate(
        doc_excerpts, matches.select("excerpt").distinct(), ["excerpt"]
    )
    return exclude_documents(docs, materialize(flagged.select("document")))


def _extract_excerpts(docs: DataFrame, index: DataFrame) -> DataFrame:
    """Collect the ``windows`` that each ``document`` shares with the index, and their digest as ``excerpt``.

    Offsets are relative to the first shared window, the ``origin``. A text has at most two windows per width and word.
    """
    widths = sorted(index.agg(F.collect_set("width")).first()[0]) or [1]
    windows = _explode_windows(
        with_template(docs.select(document_key(), sanitized_text().alias("text"))),
        widths,
    )
    candidates = _slice_to_window(bloom_filter_rows(windows, index, F.col("key")))
    shared = skew_join_aggregate(
        candidates, index.select("key").distinct(), ["key"]
    ).withColumn("slots", _slot_values())
    doc_windows = shared.groupBy("document").agg(
        F.min("start").alias("origin"),
        F.sort_array(F.collect_set(F.struct("start", "key", "slots"))).alias("placed"),
    )
    relative_windows = F.transform(
        "placed",
        lambda window: window.withField("start", window["start"] - F.col("origin")),
    )
    excerpts = with_pushdown_barrier(doc_windows, windows=relative_windows).drop(
        "placed"
    )
    return excerpts.withColumn("excerpt", F.unhex(F.sha2(F.to_json("windows"), 256)))


def _build_benchmark_windows(
    benchmark: DataFrame, rule: ContaminationRule
) -> DataFrame:
    """Index the windows of each item, both as written and lowercased so that uncapitalised names still match."""
    texts = (
        benchmark.select("item_id", sanitized_text().alias("text"))
        .distinct()
        .groupBy("text")
    )
    case_variants = texts.agg(
        F.min("item_id").alias("item_id"), F.count("*").alias("n_items")
    ).select(
        F.struct("item_id", "n_items", F.xxhash64("text").alias("text_hash")).alias(
            "item"
        ),
        F.explode(F.array("text", F.lower("text"))).alias("text"),
    )
    widths = list(
        range(min(rule.min_item_words, rule.window_words), rule.window_words + 1)
    )
    n_words = F.size("words")
    windows = _explode_windows(
        with_template(case_variants).where(n_words >= rule.min_item_words), widths
    )
    longest = windows.where(
        F.col("width") == F.least(n_words, F.lit(rule.window_words))
    ).withColumn("item_words", n_words)
    item_start = F.col("start").alias("item_start")
    item_slots = _slot_values().alias("given")
    fixed_positions = F.transform(
        "template", lambda code, offset: F.when(~is_slot(code), F.col("start") + offset)
    )
    columns = [
        "item",
        "key",
        "width",
        "verbatim",
        "item_words",
        item_start,
        item_slots,
        F.array_compact(fixed_positions).alias("fixed"),
    ]
    return _slice_to_window(longest).select(columns).distinct()


def _explode_windows(texts: DataFrame, widths: list[int]) -> DataFrame:
    """Emit two rows with ``start``, ``width`` and ``key`` for every sliding window of each width.

    One is keyed by the template and the ``verbatim`` one by ``spelling``, a template with no slots.
    """
    start = F.col("start")

    def to_verbatim_code(code: Column, word: Column) -> Column:
        return F.when(is_slot(code), F.xxhash64(F.lower(word))).otherwise(code)

    def build_window(width: int, verbatim: bool) -> Column:
        key = F.xxhash64(
            *[
                F.get("spelling" if verbatim else "template", start + offset)
                for offset in range(width)
            ]
        )
        return F.struct(
            F.lit(width).alias("width"),
            F.lit(verbatim).alias("verbatim"),
            key.alias("key"),
        )

    texts = with_pushdown_barrier(
        texts, spelling=F.zip_with("template", "words", to_verbatim_code)
    )
    starts = texts.select("*", F.posexplode("template").alias("start", "code"))
    window_structs = [
        build_window(width, verbatim) for width in widths for verbatim in (False, True)
    ]
    windows = starts.select("*", F.inline(F.array(*window_structs)))
    return windows.where(start + F.col("width") <= F.size("template"))


def _slice_to_window(windows: DataFrame) -> DataFrame:
    """Slice the arrays to each window. This stays in whole-stage codegen, so the full text is not copied per window."""
    slices = {
        name: F.slice(name, F.col("start") + 1, "width")
        for name in ("words", "template", "spelling")
    }
    template = F.when(F.col("verbatim"), slices["spelling"]).otherwise(
        slices["template"]
    )
    return windows.withColumns({"words": slices["words"], "template": template}).drop(
        "spelling"
    )


def _slot_values() -> Column:
    """Return a template's lowercased slot values, in order."""
    return F.array_compact(
        F.zip_with(
            "template", "words", lambda code, word: F.when(is_slot(code), F.lower(word))
        )
    )


def _match_windows(windows: DataFrame, index: DataFrame) -> DataFrame:
    """Join excerpt windows to item windows with the same key; ``shift`` is the item's offset in the excerpt.

    A slot-only window would match anywhere in a sequence of numbers, so it is only checked at alignments anchored by
    a window with a fixed word. Passages at other alignments could not qualify anyway.
    """
    has_fixed_word = F.size("fixed") > 0
    anchors = windows.join(index.where(has_fixed_word), "key").withColumn(
        "shift", F.col("start") - F.col("item_start")
    )
    alignments = (
        anchors.where(~F.col("verbatim")).select("excerpt", "item", "shift").distinct()
    )
    candidates = alignments.join(index.where(~has_fixed_word), "item").withColumn(
        "start", F.col("shift") + F.col("item_start")
    )
    return anchors.unionByName(candidates.join(windows, ["excerpt", "start", "key"]))


def _array_union_agg(arrays: Column) -> Column:
    """Aggregate a group's arrays into one array of distinct elements."""
    return F.array_distinct(F.flatten(F.collect_set(arrays)))


def _merge_into_passages(window_matches: DataFrame) -> DataFrame:
    """Merge windows that align an item at the same offset. Each collected array is bounded by the item's length."""
    positions = F.sequence("item_start", F.col("item_start") + F.col("width") - 1)
    passages = window_matches.groupBy(
        "excerpt", "item", "item_words", "shift", "verbatim"
    ).agg(
        _array_union_agg(positions).alias("covered"),
        F.size(_array_union_agg(F.col("fixed"))).alias("fixed_words"),
        _array_union_agg(F.arrays_zip("given", "slots")).alias("swaps"),
    )
    n_distinct_values = F.least(
        F.size(F.array_distinct("swaps.given")), F.size(F.array_distinct("swaps.slots"))
    )
    return passages.withColumns(
        {
            "consistency": F.coalesce(
                F.try_divide(n_distinct_values, F.size("swaps")), F.lit(1.0)
            ),
            "changed": F.exists(
                "swaps",
                lambda substitution: substitution["given"] != substitution["slots"],
            ),
        }
    )
