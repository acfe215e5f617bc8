"""Tests for the toxicity and quality classifiers: solvers, sampling and accuracy on unseen text."""

import os

import numpy as np
import pytest

from skywx.llm.classification import (
    SampleLimits,
    sample_labelled_docs,
    build_training_set,
)
from skywx.llm.quality import train_quality
from skywx.llm.queries import quality_scores, toxicity_scores
from skywx.llm.solvers import dual_coordinate_descent, hinge_step, logistic_step
from skywx.llm.toxicity import train_toxicity
from tests.comparison import assert_same_rows, to_tuples
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
    with_clashing_columns,
)

VOCABULARY = generate_text(0, 300).split()


def create_labels_df(spark, rows):
    return with_clashing_columns(create_df(spark, rows, doc_id="int64", label="int32"))


def ordinary(seed):
    return " ".join(np.random.default_rng(seed).choice(VOCABULARY, 40))


@pytest.mark.parametrize(
    ("step", "loss"),
    [
        (hinge_step, lambda m: np.maximum(0, 1 - m)),
        (logistic_step, lambda m: np.logaddexp(0, -m)),
    ],
)
def test_dual_coordinate_descent_approximates_primal_minimum(step, loss):
    rng = np.random.default_rng(0)
    features = rng.random((80, 6)) < 0.4
    scales = rng.uniform(1, 3, 6)
    labels = (features[:, :3].sum(axis=1) + rng.normal(0, 0.5, 80) > 1.2).astype(int)

    def objective(params):
        margins = (2 * labels - 1) * (features @ (params[:-1] * scales) + params[-1])
        return (
            (params[:-1] ** 2).sum() / 2
            + params[-1] ** 2 / 200
            + 0.1 * loss(margins).sum()
        )

    best_params = np.zeros(7)
    for radius in np.geomspace(1, 1e-3, 6000):
        best_params = min(
            best_params, best_params + rng.normal(0, radius, 7), key=objective
        )
    weights, bias = dual_coordinate_descent(
        [np.flatnonzero(row) for row in features], labels, scales, step, 0.1
    )
    assert objective(np.append(weights / scales, bias)) < 1.03 * objective(best_params)


def test_training_set_has_smoothed_log_count_ratios(spark):
    docs_df = documents(spark, enumerate(["12", "13", "23", "3"]))
    labels_df = create_labels_df(spark, enumerate([1, 1, 0, 0]))
    training_set = build_training_set(
        docs_df, labels_df, lambda text: np.array(list(text), np.int32), SampleLimits()
    )
    expected = np.log(
        (np.array([2, 1, 1]) / 5 + 2 / 9) / (np.array([0, 1, 2]) / 4 + 2 / 9)
    )
    assert training_set.ratios[np.argsort(training_set.features)] == pytest.approx(
        expected
    )
    assert sorted(sorted(training_set.features[row]) for row in training_set.rows) == [
        [1, 2],
        [1, 3],
        [2, 3],
        [3],
    ]


def test_sample_respects_row_and_character_limits_regardless_of_partitioning(spark):
    docs_df = documents(spark, [(n, "x" * 10) for n in range(100)])
    labels_df = create_labels_df(spark, [(n, n % 2) for n in range(1000)])
    row_limited_ids = to_tuples(
        sample_labelled_docs(docs_df, labels_df, SampleLimits(rows=7)).select("doc_id")
    )
    assert len(row_limited_ids) == 7
    assert_same_rows(
        sample_labelled_docs(
            docs_df.repartition(5), labels_df, SampleLimits(characters=79)
        ).select("doc_id"),
        row_limited_ids,
    )


def test_sample_ignores_invalid_labels_and_merges_conflicting_labels(spark):
    labels_df = create_labels_df(
        spark,
        [(9001, 0), (9002, None), (9003, 7), (None, 1), (9005, 0), (9005, 1), (1, 1)],
    )
    sample_df = sample_labelled_docs(
        documents(spark, EDGE_CASE_ROWS), labels_df, SampleLimits()
    )
    assert_same_rows(
        sample_df.select("text", "label"), [("", 0), ("twice the same row", 1)]
    )


def test_detects_unseen_insult_variant_at_end_of_long_text(spark):
    # "Zorblax" is an insult made up for the test.
    rows = [
        (n, ordinary(n) + (f" zorblax{generate_text(n, 1)}" if n % 8 == 0 else ""))
        for n in range(400)
    ]
    labels_df = create_labels_df(
        spark, [(n, int(n % 8 == 0)) for n in range(400)] + [(9001, 0), (9002, 0)]
    )
    classifier = train_toxicity(documents(spark, rows + EDGE_CASE_ROWS), labels_df)
    long_text = " ".join(map(ordinary, range(1000, 2000)))
    unseen_df = documents(
        spark, [*EDGE_CASE_ROWS, (1, f"{long_text} ZORBLAXING!"), (2, long_text)]
    )
    scores = to_tuples(unseen_df.select("doc_id", classifier.probability()))
    assert len(scores) == len(EDGE_CASE_ROWS) + 2 and all(
        0 <= score <= 1 for _, score in scores
    )
    assert {doc_id for doc_id, score in scores if score >= 0.5} == {1}


def test_distinguishes_multiple_insult_variants_from_single_benign_match(spark):
    def make_text(seed):
        # "Zorblax" is an insult made up for the test.
        variants = [
            f"zorblax{suffix}"
            for suffix in generate_text(seed, 3 if seed % 4 == 0 else 1).split()
        ]
        return " ".join([ordinary(seed), *variants])

    labels_df = create_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(400)])
    classifier = train_toxicity(
        documents(spark, [(n, make_text(n)) for n in range(400)]), labels_df
    )
    unseen_df = documents(spark, [(n, make_text(n)) for n in range(400, 480)])
    assert_same_rows(
        unseen_df.where(classifier.probability() >= 0.5).select("doc_id"),
        [(n,) for n in range(400, 480, 4)],
    )


def test_detects_low_quality_text_with_unseen_vocabulary(spark):
    def repeat_words(text):
        return " ".join(word for word in text.split() for _ in range(4))

    transforms = [
        repeat_words,
        lambda text: text.upper().replace(" ", "!! "),
        *[str] * 6,
    ]
    docs_df = documents(
        spark, [(n, transforms[n % 8](ordinary(n))) for n in range(400)]
    )
    classifier = train_quality(
        docs_df, create_labels_df(spark, [(n, int(n % 8 > 1)) for n in range(400)])
    )
    unseen_df = documents(
        spark, [*EDGE_CASE_ROWS, *[(n, transforms[n](LONG_TEXT)) for n in range(3)]]
    )
    scores = to_tuples(unseen_df.select("doc_id", classifier.probability()))
    assert {doc_id for doc_id, score in scores if score < 0.3} == {0, 1}


@pytest.mark.parametrize("train", [train_toxicity, train_quality])
def test_single_class_or_empty_labels_yield_constant_score(spark, train):
    docs_df = documents(spark, [(1, "some words"), (2, "other words"), (3, None)])

    def get_distinct_scores(labels):
        return {
            score
            for (score,) in to_tuples(
                docs_df.select(
                    train(docs_df, create_labels_df(spark, labels)).probability()
                )
            )
        }

    (score,) = get_distinct_scores([(1, 1), (2, 1)])
    assert score > 0.5 and get_distinct_scores([]) == {0.5}


@pytest.mark.parametrize(
    ("query", "label", "least"),
    [(toxicity_scores, "toxic", 0.9), (quality_scores, "quality", 0.97)],
)
def test_balanced_accuracy_on_held_out_labels(spark, query, label, least):
    data_dir = f"{os.environ['TEST_DATA_DIR']}/sf0.1"
    labels_df = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = query(spark, data_dir).where("held_out").join(labels_df, "doc_id").collect()
    recalls = [
        np.mean(
            [row.predicted == true_label for row in rows if row[label] == true_label]
        )
        for true_label in (0, 1)
    ]
    assert np.mean(recalls) > least
