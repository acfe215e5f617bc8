"""Toxicity classifier: logistic regression on character n-grams scaled by naive Bayes log-count ratios.

Character n-grams generalize to unseen inflections of an insult, and the scaling keeps the thousands of harmless
n-grams in a long text from outweighing one abusive word. An n-gram shared by several distinct words adds a second
feature, which distinguishes a text full of insults from one with a single word that happens to resemble them.
"""

import numpy as np
from pyspark.sql import DataFrame

from skywx.llm.arrays import code_points, mix_bits, sorted_distinct
from skywx.llm.classification import (
    FEATURE_BITS,
    SampleLimits,
    TextClassifier,
    build_training_set,
)
from skywx.llm.solvers import dual_coordinate_descent, logistic_step

SHORTEST_NGRAM, LONGEST_NGRAM = 4, 12
# Down-weight repeat features so the model relies on them only when single occurrences do not separate the classes.
_REPEAT_SCALE = 0.5
_PUNCTUATION_AS_SPACE = bytes(
    byte if byte > 127 or chr(byte).isalnum() else ord(" ") for byte in range(256)
)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    cost: float = 1.0,
) -> TextClassifier:
    """Train a classifier on ``docs`` and their ``labels`` (1 = toxic); ``sample_labelled_docs`` selects the rows.

    If the labels contain only one class, every text gets the same score. With no labels, that score is 0.5.
    """
    features, log_ratios, rows, targets = build_training_set(
        docs, labels, character_ngrams, bound
    )
    scales = np.where(features & 1, _REPEAT_SCALE, 1.0) * log_ratios
    weights, bias = dual_coordinate_descent(rows, targets, scales, logistic_step, cost)
    return TextClassifier(character_ngrams, features, weights, bias)


def character_ngrams(text: str) -> np.ndarray:
    """Return the hashed character n-grams of a text's lowercase words, each word padded with a space on both sides.

    Even feature ids mark n-grams that are present; odd ids mark n-grams that repeat among the distinct words.
    """
    words = b" ".join(
        set(text.lower().encode().translate(_PUNCTUATION_AS_SPACE).split())
    ).decode()
    characters = code_points(f" {words} ").astype(np.uint64)
    rolling_hashes = mix_bits(characters[:-1])
    end_indices = np.arange(1, len(characters))
    ngram_hashes = []
    for length in range(2, LONGEST_NGRAM + 1):
        last_chars = characters[end_indices]
        rolling_hashes = mix_bits(rolling_hashes + last_chars)
        if length >= SHORTEST_NGRAM:
            ngram_hashes.append(rolling_hashes)
        extendable = np.flatnonzero(last_chars != ord(" "))
        rolling_hashes = rolling_hashes[extendable]
        end_indices = end_indices[extendable] + 1
    hashes = np.sort((np.concatenate(ngram_hashes) >> np.uint64(32)).astype(np.uint32))
    features = (hashes >> (32 - FEATURE_BITS)).astype(np.int32) & ~1
    features[1:] |= hashes[1:] == hashes[:-1]
    return sorted_distinct(features)
