"""Tests for near-duplicate detection against a brute-force, all-pairs reference implementation."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from skywx.llm.components import find_connected_components
from skywx.llm.linking import find_spanning_edges
from skywx.llm.minhash import (
    SimilarityConfig,
    compare_texts,
    hash_family,
    shingle_set,
    signature,
)
from skywx.llm.near_dedup import (
    drop_near_duplicates,
    find_isolated_nodes,
    find_near_duplicates,
)
from skywx.llm.queries import near_duplicates
from tests.comparison import (
    assert_same_rows,
    get_broadcast_columns,
    executed_plans,
    to_tuples,
)
from tests.llm.corpus import (
    LONG_TEXT,
    EDGE_CASE_ROWS,
    documents,
    create_df,
    generate_text,
)


def reference_connected_components(nodes, edges):
    components = {node: {node} for node in nodes}
    for src, dst in edges:
        if components[src] is not components[dst]:
            components.update(
                dict.fromkeys(merged := components[src] | components[dst], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_near_dedup(rows, words_per_shingle, threshold_percent):
    def extract_shingles(text):
        words = (text or "").encode().lower().split()
        return set(
            zip(*(words[start:] for start in range(min(words_per_shingle, len(words)))))
        )

    rows = sorted(rows, key=lambda row: (row[0] is None, row[0] or 0))
    shingle_sets = [extract_shingles(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (overlap := len(shingle_sets[a] & shingle_sets[b]))
        and 100 * overlap
        >= threshold_percent * (len(shingle_sets[a]) + len(shingle_sets[b]) - overlap)
    ]
    roots = reference_connected_components(range(len(rows)), edges)
    return [
        (row[0], len(shingle_sets[n]), rows[roots[n]][0], rows[roots[n]] == row)
        for n, row in enumerate(rows)
    ]


def apply_random_edits(text, num_edits, seed):
    words, rng = text.split(), random.Random(seed)
    for _ in range(num_edits):
        words[rng.randrange(len(words))] = f"edit{rng.random()}"
    return " ".join(words)


CHAIN = generate_text(1, 400).split()
EDGE = generate_text(2, 22).split()
ROWS = [
    *EDGE_CASE_ROWS,
    (1, apply_random_edits(LONG_TEXT, 50, 0)),
    # Sharing 17 of 20 shingles is exactly at the 85% Jaccard threshold; 16 of 19 is just below it.
    (2, " ".join(EDGE)),
    (3, " ".join(EDGE[:19]).upper()),
    (4, generate_text(3, 21)),
    (5, generate_text(3, 18)),
    (6, "One\tID"),
    (7, "É"),
    (8, "é"),
    *[(199 - n, " ".join(CHAIN[6 * n : 6 * n + 100])) for n in range(40)],
    *[
        (200 + n, apply_random_edits(generate_text(4, 120), 1 + n % 4, n))
        for n in range(150)
    ],
    *[(400 + n, generate_text(5, 30)) for n in range(50)],
    # Pages with common boilerplate; only some pairs also share their body text.
    *[
        (500 + n, f"{generate_text(6, 80)} {generate_text(10 + n % 180, 20)} page{n}")
        for n in range(200)
    ],
]


@pytest.mark.parametrize("block_nodes", [512, 8])
def test_components_match_reference_regardless_of_block_size(spark, block_nodes):
    result_df = find_near_duplicates(
        documents(spark, ROWS), SimilarityConfig(3, 85), block_nodes
    )
    assert_same_rows(result_df.drop("document"), reference_near_dedup(ROWS, 3, 85))


def test_broadcasts_only_fixed_size_filter(spark):
    pages = ROWS[-200:]
    with executed_plans(spark) as plans:
        result_df = find_near_duplicates(
            documents(spark, pages), SimilarityConfig(3, 85), block_nodes=4
        )
        assert_same_rows(result_df.drop("document"), reference_near_dedup(pages, 3, 85))
    assert get_broadcast_columns(plans) == {"word", "bits"}


def test_query_matches_reference_on_training_documents(spark, training_dir):
    rows = to_tuples(
        spark.read.parquet(f"{training_dir}/documents.parquet").select("doc_id", "text")
    )
    assert_same_rows(
        near_duplicates(spark, training_dir), reference_near_dedup(rows, 3, 85)
    )


def test_drop_near_duplicates_defaults_to_5_word_shingles_and_80_percent_threshold(
    spark,
):
    rows = [
        *EDGE_CASE_ROWS,
        (1, generate_text(1, 24)),
        (2, generate_text(1, 20)),
        (3, generate_text(2, 23)),
        (4, generate_text(2, 19)),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert_same_rows(
        deduplicated_df.select("doc_id", "text"),
        set(rows) - {(2, generate_text(1, 20))},
    )


def test_large_duplicate_group_needs_linear_comparisons_in_bounded_blocks(spark):
    comparison_count = spark.sparkContext.accumulator(0)

    def make_match_all_comparator(payloads):
        assert len(payloads) < 200

        def compare(pivot, candidates):
            comparison_count.add(len(candidates))
            return np.ones(len(candidates), bool)

        return compare

    nodes_df = spark.range(5000).select(F.col("id").alias("node"))
    members_df = nodes_df.withColumns(
        {"group": F.lit(7).cast("long"), "weight": F.lit(1)}
    )
    edges_df = find_spanning_edges(
        members_df,
        nodes_df.withColumn("payload", F.lit(b"")),
        make_match_all_comparator,
        None,
        100,
    )
    assert set(to_tuples(edges_df)) == {(node, 0) for node in range(5000)}
    assert comparison_count.value == 4999


@pytest.mark.parametrize(
    ("own_words", "pairs"),
    [
        (
            lambda n: generate_text(10 + n % 1990, 20),
            {(1990 + n, n) for n in range(10)},
        ),
        (
            lambda n: "" if n else generate_text(10, 20),
            {(n, 1) for n in range(2, 2000)},
        ),
    ],
    ids=[
        "pages that only share their boilerplate",
        "copies whose first pivot is an outsider",
    ],
)
def test_large_candidate_group_avoids_cross_block_comparisons(spark, own_words, pairs):
    config = SimilarityConfig(3, 85)
    loaded_count = spark.sparkContext.accumulator(0)

    def compare_texts_spy(texts):
        loaded_count.add(len(texts))
        return compare_texts(texts, config)

    pages = [
        (n, f"{generate_text(6, 80)} {own_words(n)} page{n}".encode())
        for n in range(2000)
    ]
    texts_df = create_df(spark, pages, node="int64", payload="binary")
    members_df = texts_df.select(
        "node", F.lit(7).alias("group"), F.lit(1).alias("weight")
    )
    edges_df = find_spanning_edges(
        members_df,
        texts_df,
        compare_texts_spy,
        lambda nodes_df: find_isolated_nodes(texts_df.join(nodes_df, "node"), config),
        50,
    )
    assert reference_connected_components(
        range(2000), to_tuples(edges_df)
    ) == reference_connected_components(range(2000), pairs)
    assert loaded_count.value < 2.1 * len(pages)


def test_minhash_agreement_approximates_jaccard_similarity():
    family, agreements = hash_family(256), []
    for seed in range(40):
        signature_a, signature_b = (
            signature(shingle_set(generate_text(seed, n).encode(), 3), family)
            for n in (1002, 852)
        )
        agreements.append(sum(a == b for a, b in zip(signature_a, signature_b)))
    assert np.mean(agreements) / 256 == pytest.approx(0.85, abs=0.01)
    assert min(agreements) >= SimilarityConfig(3, 85).min_agreement


def test_connected_components_match_reference_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(100), 100)
    edges = [
        *zip(path, path[1:]),
        *[(299, leaf) for leaf in range(200, 299)],
        *[tuple(rng.sample(range(300, 500), 2)) for _ in range(120)],
    ]
    edges_df = create_df(
        spark,
        [*edges, *edges[:5], (900, 900), (901, None)],
        node="int64",
        partner="int64",
    )
    expected = reference_connected_components(
        {node for edge in edges for node in edge}, edges
    )
    assert_same_rows(find_connected_components(edges_df), expected.items())
