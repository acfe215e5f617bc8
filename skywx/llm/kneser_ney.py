"""Interpolated Kneser-Ney character models, trained with Spark and stored as sorted arrays of hashes.

An n-gram is hashed by packing its symbols into one integer, 12 bits each. In both Spark and NumPy, a bit shift then
gives its context and a bit mask gives its lower-order suffix. Letters in alphabetic scripts get distinct symbols,
while characters in larger scripts share them.
"""

from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from skywx.llm.arrays import code_points, slices_by_size
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.sources.workspace import materialize

ORDER = 5
_SYMBOL_BITS = 12
SYMBOLS = 2**_SYMBOL_BITS - 1
# Code points below this get their own symbol; the rest wrap around within the remaining symbol range.
_FIRST_SHARED_SYMBOL = 0xC00
_START, _SPACE = 1, ord(" ")
_ASCII_SYMBOLS = np.array(
    [code if chr(code).isalpha() else _SPACE for code in range(128)]
)
_SLICE_BYTES = 2**20
# A task flushes its partial counts once the buffer exceeds this many rows.
_MAX_BUFFERED_COUNTS = 2**20


class NgramLevel(NamedTuple):
    """Parameters for one n-gram order, where ``shares`` holds the discounted probabilities.

    P(symbol | context) = discounted probability + back-off weight of the context * P(symbol | shorter context).
    """

    grams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray


# One level per n-gram order, starting with unigrams.
CharacterModel = tuple[NgramLevel, ...]


def hashed_ngrams(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash of the n-gram ending at each symbol, and the number of n-grams per text.

    Letters are lowercased. Runs of other ASCII characters collapse to one space, which also marks the end of a text.
    """
    lowercased = pc.utf8_lower(texts)
    codes = code_points(
        "".join(f"{' ' * (ORDER - 1)}{text} " for text in lowercased.to_pylist())
    )
    symbol_map = np.arange(int(codes.max(initial=127)) + 1)
    symbol_map[:128] = _ASCII_SYMBOLS
    symbol_map[_FIRST_SHARED_SYMBOL:] = _FIRST_SHARED_SYMBOL + symbol_map[
        _FIRST_SHARED_SYMBOL:
    ] % (SYMBOLS + 1 - _FIRST_SHARED_SYMBOL)
    symbols = symbol_map.astype(np.uint16)[codes]

    padded_lengths = pc.utf8_length(lowercased).to_numpy() + ORDER
    symbols[
        (np.cumsum(padded_lengths) - padded_lengths)[:, None] + np.arange(ORDER - 1)
    ] = _START
    symbols = symbols[(symbols != _SPACE) | (np.roll(symbols, 1) != _SPACE)]
    ngrams = np.zeros(len(symbols) - ORDER + 1, np.int64)
    for offset in range(ORDER):
        ngrams <<= _SYMBOL_BITS
        ngrams |= symbols[offset : offset + len(ngrams)]
    starts = np.flatnonzero(symbols == _START)[:: ORDER - 1]
    return ngrams[symbols[ORDER - 1 :] != _START], np.diff(
        starts, append=len(symbols)
    ) - (ORDER - 1)


def count_ngrams(texts: DataFrame) -> DataFrame:
    """Return the ``count`` of each ``gram`` per model, given rows with an integer ``model`` id and a ``text``."""

    def merge_counts(tables: list[pa.Table]) -> pa.Table:
        summed = (
            pa.concat_tables(tables)
            .group_by(["model", "gram"], use_threads=False)
            .aggregate([("count", "sum")])
        )
        return summed.rename_columns({"count_sum": "count"})

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffer = []
        for batch in batches:
            for model_id in pc.unique(batch["model"]):
                model_texts = batch["text"].filter(pc.equal(batch["model"], model_id))
                for row_slice in slices_by_size(model_texts, _SLICE_BYTES):
                    ngrams, counts = np.unique(
                        hashed_ngrams(model_texts[row_slice])[0], return_counts=True
                    )
                    buffer.append(
                        pa.table(
                            {
                                "model": pa.repeat(model_id, len(ngrams)),
                                "gram": ngrams,
                                "count": counts,
                            }
                        )
                    )
                    if sum(map(len, buffer)) > _MAX_BUFFERED_COUNTS:
                        yield from merge_counts(buffer).to_batches()
                        buffer = []
        if buffer:
            yield from merge_counts(buffer).to_batches()

    partial_counts = texts.select(F.col("model").cast("int"), "text").mapInArrow(
        count_partition, "model int, gram long, count long"
    )
    return partial_counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))


def estimate_models(counts: DataFrame, max_ngrams: int) -> dict[int, CharacterModel]:
    """Estimate each model from its full ``counts`` and collect at most ``max_ngrams`` n-grams per model and order.

    Above that limit, the rarest n-grams are pruned and their probability mass moves to the back-off weight.
    """
    return collect_models(estimate_discounted_probs(counts, max_ngrams))


def estimate_discounted_probs(
    counts: DataFrame, max_ngrams: float = float("inf")
) -> DataFrame:
    """Return the discounted probability (``share``) of each ``gram`` per ``model`` and ``level``.

    Nothing is pruned unless ``max_ngrams`` is given.
    """
    all_counts = materialize(_with_lower_orders(materialize(counts)))
    level_keys = ["model", "level"]
    context = F.shiftright("gram", _SYMBOL_BITS).alias("context")
    context_totals = all_counts.groupBy(*level_keys, context).agg(
        F.sum("count").alias("total")
    )
    retained = skew_join_aggregate(
        all_counts, _compute_discounts_and_cutoffs(all_counts, max_ngrams), level_keys
    ).where("count >= least_count")
    return skew_join_aggregate(
        retained.select("*", context), context_totals, [*level_keys, "context"]
    ).select(
        *level_keys,
        "gram",
        ((F.col("count") - F.col("discount")) / F.col("total")).alias("share"),
    )


def collect_models(discounted_probs: DataFrame) -> dict[int, CharacterModel]:
    """Collect ``discounted_probs`` to the driver and build the models, keyed by model id."""
    table = discounted_probs.toArrow().sort_by("gram")
    return {
        model_id: tuple(
            _build_level(
                table.filter((pc.field("model") == model_id) & (pc.field("level") == n))
            )
            for n in range(1, ORDER + 1)
        )
        for model_id in pc.unique(table["model"]).to_pylist()
    }


def cross_entropies(
    texts: pa.Array, models: list[CharacterModel]
) -> tuple[np.ndarray, np.ndarray]:
    """Return each full text's cross-entropy under each model, in bits per symbol, and its length in symbols."""
    bits = np.zeros((len(texts), len(models)))
    lengths = np.ones(len(texts), np.int64)
    for row_slice in slices_by_size(texts, _SLICE_BYTES):
        ngrams, lengths[row_slice] = hashed_ngrams(texts[row_slice])
        encoded = pc.dictionary_encode(ngrams)
        indices = encoded.indices.to_numpy().astype(np.intp)
        starts = np.cumsum(lengths[row_slice]) - lengths[row_slice]
        for model_index, probs in enumerate(
            ngram_probabilities(encoded.dictionary.to_numpy(), models)
        ):
            bits[row_slice, model_index] = np.add.reduceat(
                (-np.log2(probs))[indices], starts
            )
    return bits / lengths[:, None], lengths


def ngram_probabilities(
    ngrams: np.ndarray, models: list[CharacterModel]
) -> Iterator[np.ndarray]:
    """Yield, for each model, the probability of each n-gram's last symbol given its context."""
    suffixes_by_order = []
    for order in range(ORDER, 0, -1):
        ngrams, inverse = np.unique(ngrams & _ngram_mask(order), return_inverse=True)
        suffixes_by_order.insert(0, (ngrams, inverse))
    for model in models:
        probs = 1 / SYMBOLS
        for level, (ngrams, inverse) in zip(model, suffixes_by_order):
            backoffs = _look_up(
                level.contexts, level.backoffs, ngrams >> _SYMBOL_BITS, 1.0
            )
            probs = (
                _look_up(level.grams, level.shares, ngrams, 0.0) + backoffs * probs
            )[inverse]
        yield probs


def ngram_bits(
    ngrams: DataFrame, discounted_probs: DataFrame, model_ids: list[int]
) -> DataFrame:
    """Return the surprisal (``bits``) of each ``gram`` under each model, ordered by model id.

    This is the join-based equivalent of ``ngram_probabilities``.
    """
    model = F.explode(F.lit(model_ids)).alias("model")
    context = F.shiftright("gram", _SYMBOL_BITS).alias("context")
    empty_ngram = ngrams.sparkSession.range(1).toDF("gram")
    probs = empty_ngram.select("gram", model, F.lit(1 / SYMBOLS).alias("chance"))
    interpolated_prob = F.coalesce("share", F.lit(0.0)) + F.coalesce(
        "backoff", F.lit(1.0)
    ) * F.col("chance")
    for order in range(1, ORDER + 1):
        level = discounted_probs.where(F.col("level") == order).drop("level")
        backoffs = level.groupBy("model", context).agg(
            (1 - F.sum("share")).alias("backoff")
        )
        suffixes = ngrams.select(
            F.col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        ).distinct()
        suffixes = suffixes.select(
            "gram",
            context,
            F.col("gram").bitwiseAND(_ngram_mask(order - 1)).alias("shorter"),
        )
        joined = suffixes.join(probs.withColumnRenamed("gram", "shorter"), "shorter")
        joined = skew_join_aggregate(
            joined.join(level, ["model", "gram"], "left"),
            backoffs,
            ["model", "context"],
            "left",
        )
        probs = materialize(
            joined.select("gram", "model", interpolated_prob.alias("chance"))
        )
    bits_by_model = F.sort_array(
        F.collect_list(F.struct("model", (-F.log2("chance")).alias("bits")))
    )
    return probs.groupBy("gram").agg(bits_by_model["bits"].alias("bits"))


def _ngram_mask(order: int) -> int:
    return (1 << _SYMBOL_BITS * order) - 1


def _with_lower_orders(counts: DataFrame) -> DataFrame:
    """Add lower-order n-grams with their continuation counts (the number of distinct preceding symbols)."""
    levels = [counts.withColumn("level", F.lit(ORDER))]
    for order in range(ORDER - 1, 0, -1):
        suffix = F.col("gram").bitwiseAND(_ngram_mask(order)).alias("gram")
        levels.append(
            levels[-1]
            .groupBy("model", suffix)
            .count()
            .withColumn("level", F.lit(order))
        )
    return reduce(DataFrame.unionByName, levels)


def _compute_discounts_and_cutoffs(counts: DataFrame, max_ngrams: int) -> DataFrame:
    """Compute Ney's ``discount`` and the pruning cutoff (``least_count``) for ``max_ngrams`` from counts of counts."""
    counts_of_counts = counts.groupBy("model", "level", "count").agg(
        F.count("*").alias("grams")
    )
    cumulative_ngrams = F.sum("grams").over(
        Window.partitionBy("model", "level").orderBy(F.desc("count"))
    )
    n1, n2 = (
        F.sum(F.when(F.col("count") == frequency, F.col("grams")).otherwise(0)) + 1
        for frequency in (1, 2)
    )
    candidate_cutoffs = counts_of_counts.withColumn(
        "fitting_count", F.when(cumulative_ngrams <= max_ngrams, F.col("count"))
    )
    return candidate_cutoffs.groupBy("model", "level").agg(
        (n1 / (n1 + 2 * n2)).alias("discount"),
        F.min("fitting_count").alias("least_count"),
    )


def _build_level(table: pa.Table) -> NgramLevel:
    ngrams = table["gram"].to_numpy()
    probs = table["share"].to_numpy()
    contexts, inverse = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
    return NgramLevel(
        ngrams,
        probs.astype(np.float32),
        contexts,
        (1 - np.bincount(inverse, probs)).astype(np.float32),
    )


def _look_up(
    keys: np.ndarray, values: np.ndarray, query_keys: np.ndarray, default: float
) -> np.ndarray:
    if not len(keys):
        return np.full(len(query_keys), default)
    indices = np.searchsorted(keys[:-1], query_keys)
    return np.where(keys[indices] == query_keys, values[indices], np.float64(default))
