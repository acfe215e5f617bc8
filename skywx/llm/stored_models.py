"""Score texts with character n-gram models that are too large to fit in a task's memory.

The cost in bits of each distinct n-gram is computed with joins. Tasks keep the costs of the most frequent n-grams in
memory and sum them map-side; the remaining n-grams are joined to their costs. The texts themselves are never shuffled.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.arrays import slices_by_size
from skywx.llm.documents import sanitized_text
from skywx.llm.kneser_ney import count_ngrams, hashed_ngrams, ngram_bits
from skywx.operators.columns import with_pushdown_barrier
from skywx.sources.workspace import materialize

_SLICE_BYTES = 2**20


@dataclass(frozen=True)
class StoredModels:
    """Character n-gram models stored in a DataFrame.

    ``shares`` holds the model parameters and ``numbers`` lists the model ids in ascending order. ``max_held`` is the
    maximum number of bit costs that a task keeps in memory.
    """

    shares: DataFrame
    numbers: list[int]
    max_held: int

    def with_fit(self, texts: DataFrame) -> DataFrame:
        """Replace ``text`` with a ``fit`` struct: ``bits`` per symbol under each model and the ``symbols`` count."""
        counts = materialize(
            count_ngrams(
                texts.select(F.lit(0).alias("model"), sanitized_text().alias("text"))
            )
        )
        costs = materialize(
            ngram_bits(counts.select("gram"), self.shares, self.numbers)
        )
        common_costs = (
            costs.join(
                _most_frequent_ngrams(counts, self.max_held // len(self.numbers)),
                "gram",
            )
            .toArrow()
            .sort_by("gram")
        )
        scored = with_pushdown_barrier(
            texts, part=_score_common_ngrams(common_costs, len(self.numbers))
        ).drop("text")
        scored = materialize(scored.withColumn("row", F.monotonically_increasing_id()))

        rare_costs = scored.select("row", F.explode("part.rare").alias("gram")).join(
            costs, "gram"
        )
        bit_sums = F.array(
            *[
                F.sum(F.col("bits")[model_index])
                for model_index in range(len(self.numbers))
            ]
        )
        rare_totals = rare_costs.groupBy("row").agg(bit_sums.alias("rest"))
        joined = (
            scored.select("*", "part.bits", "part.symbols")
            .drop("part")
            .join(rare_totals, "row", "left")
        )

        def bits_per_symbol(common_bits: Column, model_index: Column) -> Column:
            return (
                common_bits + F.coalesce(F.get("rest", model_index), F.lit(0.0))
            ) / F.col("symbols")

        fit = F.struct(F.transform("bits", bits_per_symbol).alias("bits"), "symbols")
        return joined.select(*texts.drop("text").columns, fit.alias("fit"))


def _most_frequent_ngrams(counts: DataFrame, limit: int) -> DataFrame:
    """Return the ``gram`` of up to ``limit`` most frequent n-grams, dropping tied n-grams unless all of them fit."""
    histogram = counts.groupBy("count").agg(F.count("*").alias("grams")).collect()
    for count, num_ngrams in sorted(histogram, reverse=True):
        limit -= num_ngrams
        if limit < 0:
            return counts.where(F.col("count") > count).select("gram")
    return counts.select("gram")


def _score_common_ngrams(common_costs: pa.Table, num_models: int) -> Column:
    """Return the total ``bits`` of a text's common n-grams, its other n-grams (``rare``) and its ``symbols`` count."""
    # Append a sentinel larger than any n-gram hash so that searchsorted always returns a valid index.
    keys = np.append(common_costs["gram"].to_numpy(), np.iinfo(np.int64).max)
    costs = (
        common_costs["bits"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .reshape(-1, num_models)
        .T.copy()
    )

    def score_chunk(texts: pa.Array) -> pa.Array:
        ngrams, lengths = hashed_ngrams(texts)
        key_indices, rows = np.searchsorted(keys, ngrams), np.repeat(
            np.arange(len(texts)), lengths
        )
        is_common = keys[key_indices] == ngrams
        offsets = np.arange(len(texts) + 1, dtype=np.int32)
        rare = pa.ListArray.from_arrays(
            np.searchsorted(rows[~is_common], offsets).astype(np.int32),
            ngrams[~is_common],
        )
        key_indices, rows = key_indices[is_common], rows[is_common]
        bit_sums = np.array(
            [np.bincount(rows, cost[key_indices], len(texts)) for cost in costs],
            np.float64,
        )
        bits = pa.ListArray.from_arrays(offsets * num_models, bit_sums.T.ravel())
        return pa.StructArray.from_arrays(
            [bits, rare, pa.array(lengths)], ["bits", "rare", "symbols"]
        )

    @F.arrow_udf("bits array<double>, rare array<long>, symbols long")
    def score_texts(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [score_chunk(texts[chunk]) for chunk in slices_by_size(texts, _SLICE_BYTES)]
        )

    return score_texts(sanitized_text())
