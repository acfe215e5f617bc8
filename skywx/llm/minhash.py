"""Shingling, MinHash signatures and Jaccard similarity comparisons."""

import math
from collections.abc import Callable, Sequence
from dataclasses import dataclass

import numpy as np

from skywx.llm.arrays import ngram_hashes, mix_bits, sorted_distinct, token_hashes

# Takes a probe index and candidate indices, and returns a boolean mask of the candidates similar to the probe.
Comparison = Callable[[int, np.ndarray], np.ndarray]

_SHINGLES_PER_BLOCK = 256


@dataclass(frozen=True)
class SimilarityConfig:
    """Texts match if the Jaccard similarity of their ``shingle_words``-word shingles is at least ``min_percent``.

    For a pair exactly at the threshold, LSH banding and signature comparison each have a false negative probability
    of at most ``miss_chance``. It is far lower for more similar pairs.
    """

    shingle_words: int = 5
    min_percent: int = 80
    hashes: int = 256
    miss_chance: float = 5e-6

    @property
    def band_rows(self) -> int:
        """The most rows per LSH band that ``miss_chance`` allows, which minimizes false positive candidates."""
        threshold = self.min_percent / 100
        sizes = range(1, self.hashes + 1)
        return max(
            (
                n
                for n in sizes
                if (1 - threshold**n) ** (self.hashes // n) <= self.miss_chance
            ),
            default=1,
        )

    @property
    def min_agreement(self) -> int:
        """The most matching MinHash values that can be required within ``miss_chance``, from the binomial CDF."""
        threshold, cdf = self.min_percent / 100, 0.0
        for k in range(self.hashes):
            cdf += (
                math.comb(self.hashes, k)
                * threshold**k
                * (1 - threshold) ** (self.hashes - k)
            )
            if cdf > self.miss_chance:
                return k
        return self.hashes


def shingle_set(text: bytes, shingle_words: int) -> np.ndarray:
    """Return the sorted 64-bit hashes of a text's distinct shingles. A text with too few words is a single shingle.

    Words are split on ASCII whitespace, and only A-Z is lowercased.
    """
    words = token_hashes(text.lower().split())
    return sorted_distinct(ngram_hashes(words, min(shingle_words, len(words)))[-1])


def hash_family(size: int) -> np.ndarray:
    """Return the multipliers and offsets of ``size`` multiply-add-shift hash functions, universal for 32-bit keys."""
    return np.random.PCG64(0).random_raw(2 * size).reshape(2, size)


def signature(shingles: np.ndarray, family: np.ndarray) -> bytes:
    """Compute a MinHash signature with one byte per hash function. Equal minima produce equal bytes."""
    multipliers, offsets = family
    keys = shingles >> np.uint64(32)
    minima = np.full(len(multipliers), np.iinfo(np.uint64).max, np.uint64)
    for start in range(0, len(keys), _SHINGLES_PER_BLOCK):
        hashes = keys[start : start + _SHINGLES_PER_BLOCK, None] * multipliers
        hashes += offsets
        np.minimum(minima, hashes.min(axis=0), out=minima)
    return (
        (mix_bits(minima >> np.uint64(32)) >> np.uint64(56)).astype(np.uint8).tobytes()
    )


def compare_signatures(signatures: Sequence[bytes], min_agreement: int) -> Comparison:
    """Build a comparator that checks whether signatures match in at least ``min_agreement`` positions."""
    matrix = np.frombuffer(b"".join(signatures), np.uint8).reshape(len(signatures), -1)
    return (
        lambda probe, candidates: (matrix[candidates] == matrix[probe]).sum(
            axis=1, dtype=np.uint16
        )
        >= min_agreement
    )


def compare_texts(texts: Sequence[bytes], similarity: SimilarityConfig) -> Comparison:
    """Build a comparator that checks the exact Jaccard similarity of shingle sets against the threshold."""
    shingle_sets = [shingle_set(text, similarity.shingle_words) for text in texts]
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    vocabulary = sorted_distinct(np.concatenate(shingle_sets))
    shingle_ids = [np.searchsorted(vocabulary, shingles) for shingles in shingle_sets]

    def is_similar(probe: int, candidates: np.ndarray) -> np.ndarray:
        in_probe = np.zeros(len(vocabulary), bool)
        in_probe[shingle_ids[probe]] = True
        matches = in_probe[
            np.concatenate(
                [shingle_ids[candidate] for candidate in candidates.tolist()]
            )
        ]
        intersection = np.add.reduceat(
            matches, np.cumsum(sizes[candidates]) - sizes[candidates], dtype=np.int64
        )
        return 100 * intersection >= similarity.min_percent * (
            sizes[probe] + sizes[candidates] - intersection
        )

    return is_similar
