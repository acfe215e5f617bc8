"""Tests for tokenization, document splitting and sequence packing."""

import os
import random
from collections import Counter
from copy import copy
from functools import cache
from itertools import groupby

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from skywx.llm.bin_patterns import best_fit_decreasing, fix_dominant_bins, plan_bins
from skywx.llm.packing import assemble_sequences, pack_pieces
from skywx.llm.queries import TOKENIZER_FILE
from skywx.llm.tokenization import TOKEN_TYPE, CachingEncoder, tokenize_and_split
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import EDGE_CASE_ROWS, documents, create_df, generate_text

FRAGMENTS = [
    *" \n\t\r\x1c\x85\xa0\u1680\u2003\u2028\u205f\u3000",
    *"a.,!'1éà東🙂",
    "'s",
    "the",
    "  ",
    "<|endoftext|>",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=25).map("".join),
    min_size=1,
    max_size=6,
)
SIZES = st.lists(st.integers(1, 20), max_size=9)
DETERMINISTIC_SETTINGS = settings(
    deadline=None, max_examples=400, database=None, derandomize=True
)


def tokenizer_path(name=TOKENIZER_FILE):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@cache
def tokenizer(name=TOKENIZER_FILE):
    return Tokenizer.from_file(tokenizer_path(name))


@cache
def unused_encoder():
    return CachingEncoder(tokenizer(), by_word=True)


def encode_token_bytes(text, name=TOKENIZER_FILE):
    return np.array(
        tokenizer(name).encode(text or "", add_special_tokens=False).ids, TOKEN_TYPE
    ).tobytes()


def expand_bin_patterns(patterns):
    return [
        list(Counter(dict(contents)).elements())
        for contents, num_bins in patterns
        for _ in range(num_bins)
    ]


@cache
def fewest_bins(sizes, loads=()):
    if not sizes:
        return len(loads)
    bin_loads, size = [*loads, 0], sizes[0]
    placements = [
        [*bin_loads[:n], load + size, *bin_loads[n + 1 :]]
        for n, load in enumerate(bin_loads)
        if load + size <= 20
    ]
    return min(
        fewest_bins(sizes[1:], tuple(sorted(filter(None, placement))))
        for placement in placements
    )


@DETERMINISTIC_SETTINGS
@given(TEXTS)
def test_per_word_encoding_matches_full_text_encoding(texts):
    encoder = copy(unused_encoder())
    for _ in range(2):
        assert encoder.encode(pa.array(["cut off", *texts])[1:]).to_pylist() == [
            encode_token_bytes(text) for text in texts
        ]


def test_encodes_many_uncached_mixed_script_words():
    words = generate_text(7, 5000, "abcdeéñß東1'").split()
    text = "".join(
        f"{FRAGMENTS[n % len(FRAGMENTS)] if n % 7 == 0 else ' '}{word}"
        for n, word in enumerate(words)
    )
    assert copy(unused_encoder()).encode(pa.array([text])).to_pylist() == [
        encode_token_bytes(text)
    ]


@DETERMINISTIC_SETTINGS
@given(SIZES)
def test_fix_dominant_bins_preserves_optimal_bin_count(sizes):
    fixed_patterns, remaining = fix_dominant_bins(Counter(sizes), 20)
    assert len(expand_bin_patterns(fixed_patterns)) + fewest_bins(
        tuple(Counter(remaining).elements())
    ) == fewest_bins(tuple(sorted(sizes)))


@DETERMINISTIC_SETTINGS
@given(st.lists(st.integers(1, 20), max_size=60))
def test_histogram_best_fit_matches_per_item_best_fit(sizes):
    loads = []
    for size in sorted(sizes, reverse=True):
        if best_fit_load := max(
            (load for load in loads if load + size <= 20), default=0
        ):
            loads.remove(best_fit_load)
        loads.append(best_fit_load + size)
    assert sorted(
        map(sum, expand_bin_patterns(best_fit_decreasing(Counter(sizes), 20)))
    ) == sorted(loads)
    planned_bins = expand_bin_patterns(plan_bins(Counter(sizes), 20))
    assert sorted(size for bin_items in planned_bins for size in bin_items) == sorted(
        sizes
    )
    assert all(sum(bin_items) <= 20 for bin_items in planned_bins)


def test_histogram_planning_scales_to_trillions_of_items():
    histogram = {
        size: 10**12 for size in (99, 94, 79, 64, 50, 46, 43, 37, 32, 19, 18, 7, 6, 3)
    }
    fixed_patterns, _ = fix_dominant_bins(histogram, 100)
    assert [dict(pattern.contents) for pattern in fixed_patterns[:2]] == [
        {99: 1},
        {94: 1, 6: 1},
    ]
    assert sum(
        size * count * num_bins
        for contents, num_bins in plan_bins(histogram, 100)
        for size, count in contents
    ) == (sum(histogram) * 10**12)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
def test_packing_round_trips_all_documents(spark, name):
    rows = [
        *EDGE_CASE_ROWS,
        *[(n, generate_text(n, n)) for n in range(100)],
        *[(100 + n, " a" * n) for n in (62, 63, 64, 127)],
    ]
    expected = []
    for doc_id, text in rows:
        token_bytes = encode_token_bytes(text, name) + b"\x02\0\0\0"
        end_offsets = range(len(token_bytes), 0, -64 * 4)[::-1]
        expected += [
            (doc_id, n, start // 4, token_bytes[start:end])
            for n, (start, end) in enumerate(zip([0, *end_offsets], end_offsets))
        ]

    packed_df = pack_pieces(
        tokenize_and_split(documents(spark, rows), tokenizer_path(name), 64, 2), 64
    )
    sequences = dict(
        to_tuples(assemble_sequences(packed_df).select("sequence_id", "token_ids"))
    )
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][4 * row.offset :][: 4 * row.length],
        )
        for row in packed_df.collect()
    ]
    assert_same_rows(actual, expected)
    assert max(map(len, sequences.values())) == 64 * 4
    assert len(sequences) <= sum(len(piece[3]) for piece in expected) / (64 * 4) + 5


def test_packs_skewed_lengths_contiguously_regardless_of_partitioning(spark):
    rng = random.Random(0)
    rows = [(n // 2, 0, 7 if n % 3 else rng.randint(1, 100), -1) for n in range(3000)]
    pieces_df = create_df(
        spark, rows, doc_id="int64", piece="int32", length="int64", offset="int64"
    )
    packed_rows = sorted(
        to_tuples(
            pack_pieces(pieces_df, 100).select(
                "sequence_id", "offset", "length", "doc_id"
            )
        )
    )
    assert len(packed_rows) == len(rows)
    for _, sequence in groupby(packed_rows, lambda piece: piece[0]):
        _, offsets, lengths, _ = zip(*sequence)
        assert list(offsets) == [0, *np.cumsum(lengths)[:-1]] and sum(lengths) <= 100
    repacked_df = pack_pieces(pieces_df.repartition(5), 100)
    assert (
        sorted(
            to_tuples(repacked_df.select("sequence_id", "offset", "length", "doc_id"))
        )
        == packed_rows
    )


def test_pack_pieces_raises_on_oversized_or_null_length(spark):
    pieces_df = create_df(
        spark,
        [(1, 0, 101), (2, 0, None)],
        doc_id="int64",
        piece="int32",
        length="int64",
    )
    with pytest.raises(ValueError, match="2 pieces"):
        pack_pieces(pieces_df, 100)
