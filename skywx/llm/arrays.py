"""Small NumPy and Arrow helpers for the work inside tasks."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from xxhash import xxh3_64_intdigest

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


def slices_by_size(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Cut a batch of texts into runs of at most ``max_bytes``; a longer text is a run by itself."""
    ends = np.concatenate([[0], np.cumsum(pc.binary_length(texts).to_numpy())])
    start = 0
    while start < len(texts):
        stop = max(
            start + 1,
            int(np.searchsorted(ends, ends[start] + max_bytes, side="right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def code_points(text: str) -> np.ndarray:
    """The characters of a text as numbers."""
    return np.frombuffer(text.encode("utf-32-le"), np.uint32)


def token_hashes(tokens: Sequence[bytes]) -> np.ndarray:
    """A 64-bit hash of each token."""
    return np.fromiter(map(xxh3_64_intdigest, tokens), np.uint64, len(tokens))


def mix_bits(values: np.ndarray) -> np.ndarray:
    """Permute 64-bit numbers so that the high bits of each depend on all of its bits."""
    return (values ^ (values >> np.uint64(31))) * _GOLDEN_RATIO


def ngram_hashes(tokens: np.ndarray, longest: int) -> list[np.ndarray]:
    """The 64-bit hashes of all runs of 1, 2, ... ``longest`` consecutive tokens, one array per length."""
    runs = [mix_bits(tokens.astype(np.uint64))]
    for length in range(1, longest):
        runs.append(mix_bits(runs[-1][:-1] + tokens[length:]))
    return runs


def sorted_distinct(values: np.ndarray) -> np.ndarray:
    """The distinct values in ascending order; several times quicker than ``np.unique`` on short arrays."""
    values = np.sort(values)
    first = np.ones(len(values), bool)
    np.not_equal(values[1:], values[:-1], out=first[1:])
    return values[first]
