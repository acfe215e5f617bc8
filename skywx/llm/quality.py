"""Quality classifier: an SVM on binary n-gram features scaled by naive Bayes log-count ratios (NBSVM).

Features are word and word-shape n-grams. Shapes let the model detect all-caps text, menus, symbol noise and
repeated words, even when the words are out of vocabulary.
"""

from string import ascii_lowercase, ascii_uppercase, digits

import numpy as np
from pyspark.sql import DataFrame

from skywx.llm.arrays import ngram_hashes, token_hashes
from skywx.llm.classification import (
    SampleLimits,
    TextClassifier,
    to_feature_indices,
    build_training_set,
)
from skywx.llm.solvers import dual_coordinate_descent, hinge_step, platt_slope

WORD_NGRAMS, SHAPE_NGRAMS = 2, 4
# One fold is held out of the first fit to calibrate margins into probabilities.
_CALIBRATION_FOLDS = 5
_BYTE_CLASSES = bytes.maketrans(
    (ascii_uppercase + digits + ascii_lowercase).encode() + bytes(range(128, 256)),
    b"A" * 26 + b"0" * 10 + b"a" * 154,
)


def train_quality(
    docs: DataFrame,
    labels: DataFrame,
    bound: SampleLimits = SampleLimits(),
    cost: float = 0.1,
) -> TextClassifier:
    """Train a quality classifier on ``docs`` and ``labels`` (1 = good). See ``sample_labelled_docs`` for row selection.

    If the labels contain only one class, every text gets the same score. With no labels, that score is 0.5.
    """
    features, ratios, rows, targets = build_training_set(
        docs, labels, word_ngrams, bound
    )
    holdout_size = len(rows) // _CALIBRATION_FOLDS
    weights, bias = dual_coordinate_descent(
        rows[holdout_size:], targets[holdout_size:], ratios, hinge_step, cost
    )
    slope = platt_slope(
        np.array([weights[row].sum() + bias for row in rows[:holdout_size]]),
        targets[:holdout_size],
    )
    weights, bias = dual_coordinate_descent(rows, targets, ratios, hinge_step, cost)
    return TextClassifier(word_ngrams, features, slope * weights, slope * bias)


def word_ngrams(text: str) -> np.ndarray:
    """Extract hashed n-gram features of up to two words and up to four word shapes.

    A shape collapses each run of one character class into a single symbol ("Hello!!" becomes "Aa!") and encodes
    whether the word repeats the previous one.
    """
    data = text.encode()
    words = token_hashes(data.split())
    byte_classes = np.frombuffer(b" " + data.translate(_BYTE_CLASSES), np.uint8)
    shapes = ~token_hashes(
        byte_classes[1:][byte_classes[1:] != byte_classes[:-1]].tobytes().split()
    )
    shapes[1:] += words[1:] == words[:-1]
    return to_feature_indices(
        ngram_hashes(words, WORD_NGRAMS) + ngram_hashes(shapes, SHAPE_NGRAMS)
    )
