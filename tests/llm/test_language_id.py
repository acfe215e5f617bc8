"""Tests for character n-gram models against the Kneser-Ney formula, and for language identification on unseen text."""

import math
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from skywx.llm.kneser_ney import (
    ORDER,
    SYMBOLS,
    count_ngrams,
    cross_entropies,
    estimate_models,
    hashed_ngrams,
    ngram_probabilities,
)
from skywx.llm.language_id import train_language_identifier
from skywx.llm.queries import document_languages
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
)

# Synthetic test languages, each defined by its alphabet.
ALPHABETS = {"aa": "abcde", "bb": "cdefg", "cc": "абвгд"}
TRAINING_TEXTS = ["The cat sat on the mat.", "the cat, the hat & the bat", "ñu"]


def reference_cross_entropy(training_texts, text):
    def extract_ngrams(text):
        symbols = "^" * (ORDER - 1) + re.sub("[^a-zñ]+", " ", f"{text.lower()} ")
        return [symbols[end - ORDER : end] for end in range(ORDER, len(symbols) + 1)]

    counts = {
        ORDER: Counter(
            ngram
            for training_text in training_texts
            for ngram in extract_ngrams(training_text)
        )
    }
    for order in range(ORDER - 1, 0, -1):
        counts[order] = Counter(ngram[1:] for ngram in counts[order + 1])

    def estimate_probability(ngram):
        if not ngram:
            return 1 / SYMBOLS
        order_counts = counts[len(ngram)]
        n1, n2 = (
            list(order_counts.values()).count(frequency) + 1 for frequency in (1, 2)
        )
        discount = n1 / (n1 + 2 * n2)
        if not (
            context_counts := [
                count
                for other, count in order_counts.items()
                if other[:-1] == ngram[:-1]
            ]
        ):
            return estimate_probability(ngram[1:])
        return (
            max(order_counts[ngram] - discount, 0)
            + discount * len(context_counts) * estimate_probability(ngram[1:])
        ) / sum(context_counts)

    return np.mean(
        [-math.log2(estimate_probability(ngram)) for ngram in extract_ngrams(text)]
    )


def train_character_model(spark, max_ngrams):
    texts_df = create_df(
        spark, [(0, text) for text in TRAINING_TEXTS], model="int32", text="string"
    )
    return estimate_models(count_ngrams(texts_df), max_ngrams)[0]


def test_cross_entropy_matches_reference(spark):
    texts = ["the cat sat", "", "  That bat?! 12 ñus"]
    entropies, _ = cross_entropies(
        pa.array(texts), [train_character_model(spark, 1000)]
    )
    assert entropies[:, 0] == pytest.approx(
        [reference_cross_entropy(TRAINING_TEXTS, text) for text in texts], rel=1e-5
    )


def test_pruned_model_respects_ngram_limit_and_probabilities_sum_to_one(spark):
    model = train_character_model(spark, 8)
    assert 0 < max(len(level.grams) for level in model) <= 8
    for ngram in hashed_ngrams(pa.array(["the cax"]))[0]:
        continuations = ngram - ngram % (SYMBOLS + 1) + np.arange(1, SYMBOLS + 1)
        assert next(ngram_probabilities(continuations, [model])).sum() == pytest.approx(
            1, abs=1e-5
        )


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (generate_text(n, 60, alphabet), lang)
        for lang, alphabet in ALPHABETS.items()
        for n in range(300)
    ]
    invalid_rows = [
        (None, "aa"),
        ("", "bb"),
        ("12345", "only digits"),
        ("xyz xyz", None),
    ]
    docs_df = create_df(spark, rows + invalid_rows, text="string", lang="string")
    return with_clashing_columns(docs_df)


@pytest.fixture(scope="module")
def identifier(labelled):
    return train_language_identifier(labelled)


def test_join_based_scoring_matches_in_memory_scoring(spark, labelled, identifier):
    alphabets = [*ALPHABETS.values(), "aceklmnop"]
    docs_df = documents(
        spark,
        [
            *EDGE_CASE_ROWS,
            *[(n, generate_text(1000 + n, 60, alphabets[n % 4])) for n in range(20)],
        ],
    )
    join_identifier = train_language_identifier(labelled, max_ngrams=600)
    actual, expected = (
        model.identify(docs_df).sort("doc_id", "cross_entropy").collect()
        for model in (join_identifier, identifier)
    )
    for row, expected_row in zip(actual, expected, strict=True):
        assert list(row) == [
            pytest.approx(value, rel=1e-5) if isinstance(value, float) else value
            for value in expected_row
        ]
    assert join_identifier.usual_bits + join_identifier.tolerances == pytest.approx(
        identifier.usual_bits + identifier.tolerances, 1e-5
    )


def test_accepts_known_languages_and_rejects_unknown_language(spark, identifier):
    alphabets = [*ALPHABETS.values(), "aceklmnop"]
    rows = [
        (lang_index, generate_text(1000 + n, 60, alphabet))
        for lang_index, alphabet in enumerate(alphabets)
        for n in range(50)
    ]
    predictions = identifier.identify(documents(spark, rows)).collect()
    known_lang_rows = [row for row in predictions if row.doc_id < len(ALPHABETS)]
    assert identifier.languages == list(ALPHABETS)
    assert all(
        row.lang_pred == identifier.languages[row.doc_id] and row.score > 0.9
        for row in known_lang_rows
    )
    assert np.mean([row.rejected for row in known_lang_rows]) < 0.12
    assert all(
        row.rejected and row.lang_pred in ALPHABETS
        for row in predictions
        if row not in known_lang_rows
    )


def test_identify_scores_full_text_and_handles_edge_case_rows(spark, identifier):
    mixed_text = f"{generate_text(1, 2000, ALPHABETS['aa'])} {generate_text(2, 200_000, ALPHABETS['bb'])}"
    rows = [*EDGE_CASE_ROWS, (1, "12 + 3 = 15 🙂"), (2, mixed_text)]
    predictions = identifier.identify(documents(spark, rows)).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 for row in predictions
    )
    assert Counter(
        row.doc_id for row in predictions if row.lang_pred == "und"
    ) == Counter([1, 9001, 9002, 9003, None])
    assert [row.lang_pred for row in predictions if row.doc_id == 2] == ["bb"]


def test_accuracy_on_held_out_documents(spark, training_dir):
    docs_df = spark.read.parquet(f"{training_dir}/documents.parquet").select(
        "doc_id", "lang"
    )
    held_out = (
        document_languages(spark, training_dir)
        .where("held_out")
        .join(docs_df, "doc_id")
        .collect()
    )
    assert (
        len(held_out) > 200
        and np.mean([row.lang_pred == row.lang for row in held_out]) > 0.98
    )
