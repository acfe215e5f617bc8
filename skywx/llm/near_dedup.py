"""Near-duplicate detection with MinHash LSH.

1. Compute a signature for each text and collapse documents with identical shingle sets into one node.
2. Generate candidates: nodes that share an LSH band and match in enough other signature positions.
3. Cluster connected candidates, fetch their texts once and compare their full shingle sets.
4. Compute connected components from the verified edges.

Bands and signatures only select candidates, so there are no false positives. Tables that scale with the corpus use
sort-merge joins regardless of their compressed file size; only a fixed-size Bloom filter is broadcast.
"""

from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from skywx.llm.bit_filter import bloom_filter_rows
from skywx.llm.components import find_connected_components
from skywx.llm.documents import document_key, select_distinct_documents, sanitized_text
from skywx.llm.linking import find_spanning_edges
from skywx.llm.minhash import (
    SimilarityConfig,
    compare_signatures,
    compare_texts,
    hash_family,
    shingle_set,
    signature,
)
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.sources.workspace import materialize

# Approximate number of nodes per block. Text blocks hold fewer when texts exceed ``_NODE_BYTES``.
BLOCK_NODES = 512
_NODE_BYTES = 4096
_SKETCH_TYPE = pa.struct(
    [
        ("n_shingles", pa.int64()),
        ("set_digest", pa.binary()),
        ("signature", pa.binary()),
    ]
)


def find_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_nodes: int = BLOCK_NODES,
) -> DataFrame:
    """Return the ``document`` key, ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``docs``.

    ``component_id`` is the smallest ``doc_id`` in the connected component (nulls last), and that document is kept.
    Null or blank texts match nothing. Duplicate rows get the same result, and if different texts in a component share
    an ID, only one is kept. Other columns are ignored, and empty input returns an empty result. ``block_nodes`` only
    affects how the work is partitioned.
    """
    sketches = docs.select(
        document_key(),
        F.octet_length(sanitized_text()).alias("bytes"),
        _minhash_sketch(similarity).alias("s"),
    )
    sketches = materialize(sketches.select("document", "bytes", "s.*"))
    first_doc = F.min(
        F.struct(
            F.col("document.doc_id").isNull().alias("unnamed"), "document", "bytes"
        )
    ).alias("first")
    distinct_sets = (
        sketches.where("n_shingles > 0")
        .groupBy("set_digest", "signature")
        .agg(first_doc)
    )
    nodes = materialize(
        distinct_sets.withColumn("node", F.monotonically_increasing_id())
    )

    candidate_clusters = find_connected_components(
        _find_candidate_edges(docs, nodes, similarity, block_nodes)
    )
    candidates = nodes.join(candidate_clusters.hint("merge"), "node")
    components = find_connected_components(
        _verify_candidate_edges(docs, candidates, similarity, block_nodes)
    )
    representatives = _select_representatives(nodes, components)

    representative = F.coalesce("keeper.document", "document")
    return skew_join_aggregate(
        sketches.drop("signature"),
        representatives.hint("merge"),
        ["set_digest"],
        "left",
    ).select(
        "document",
        "document.doc_id",
        "n_shingles",
        representative["doc_id"].alias("component_id"),
        (representative == F.col("document")).alias("kept"),
    )


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Return exactly one row per component, with all its columns, even if the kept row is duplicated in the input."""
    return select_distinct_documents(
        docs, find_near_duplicates(docs, similarity).where("kept").hint("merge")
    )


def find_isolated_nodes(texts: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    """Return the nodes in ``texts`` (``node``, ``payload``) with too many unshared shingles to match any other."""

    @F.arrow_udf("array<long>")
    def extract_shingles(payloads: pa.Array) -> pa.Array:
        return pa.array(
            [
                shingle_set(text.as_py(), similarity.shingle_words).view(np.int64)
                for text in payloads
            ]
        )

    shingle_sets = texts.select(
        "node", extract_shingles("payload").alias("shingles")
    ).withColumn("size", F.size("shingles"))
    by_shingle = shingle_sets.select(
        "node", "size", F.explode("shingles").alias("shingle")
    ).groupBy("shingle")
    shingle_stats = by_shingle.agg(
        F.count("*").alias("texts"),
        F.min("node").alias("node"),
        F.min("size").cast("long").alias("size"),
    )
    unshared_counts = shingle_stats.where("texts = 1").groupBy("node", "size").count()
    return unshared_counts.where(
        100 * F.col("count") > (100 - similarity.min_percent) * F.col("size")
    ).select("node")


def _minhash_sketch(similarity: SimilarityConfig) -> Column:
    family = hash_family(similarity.hashes)

    @F.arrow_udf("n_shingles long, set_digest binary, signature binary")
    def compute_sketches(texts: pa.Array) -> pa.Array:
        shingle_sets = (
            shingle_set(text.as_py(), similarity.shingle_words) for text in texts
        )
        return pa.array(
            [
                (len(s), xxh3_128_digest(s.tobytes()), signature(s, family))
                for s in shingle_sets
            ],
            _SKETCH_TYPE,
        )

    return compute_sketches(sanitized_text().cast("binary"))


def _find_candidate_edges(
    docs: DataFrame, nodes: DataFrame, similarity: SimilarityConfig, block_nodes: int
) -> DataFrame:
    band_rows = similarity.band_rows
    bands = nodes.withColumn(
        "start",
        F.explode(F.lit(list(range(1, similarity.hashes - band_rows + 2, band_rows)))),
    )
    bucket = F.xxhash64("start", F.substring("signature", F.col("start"), band_rows))
    return find_spanning_edges(
        bands.select(bucket.alias("group"), "node", F.lit(1).alias("weight")),
        nodes.select("node", F.col("signature").alias("payload")),
        partial(compare_signatures, min_agreement=similarity.min_agreement),
        lambda node_ids: find_isolated_nodes(
            _get_node_texts(nodes.join(node_ids.hint("merge"), "node"), docs),
            similarity,
        ),
        block_nodes,
    )


def _verify_candidate_edges(
    docs: DataFrame,
    candidates: DataFrame,
    similarity: SimilarityConfig,
    block_nodes: int,
) -> DataFrame:
    weight = F.greatest("first.bytes", F.lit(_NODE_BYTES)).alias("weight")
    members = materialize(
        candidates.select(F.col("component").alias("group"), "node", weight, "first")
    )
    texts = _get_node_texts(members, docs)
    return find_spanning_edges(
        members.drop("first"),
        texts,
        partial(compare_texts, similarity=similarity),
        lambda node_ids: find_isolated_nodes(
            texts.join(node_ids.hint("merge"), "node"), similarity
        ),
        block_nodes * _NODE_BYTES,
    )


def _get_node_texts(nodes: DataFrame, docs: DataFrame) -> DataFrame:
    """Return each ``node`` with its first document's text as ``payload``, using a Bloom filter to limit the shuffle."""
    node_keys = nodes.select("node", "first.document")
    texts = docs.select(
        document_key(), sanitized_text().cast("binary").alias("payload")
    )
    node_texts = bloom_filter_rows(texts, node_keys, F.xxhash64("document")).join(
        node_keys.hint("merge"), "document"
    )
    return materialize(node_texts.select("node", "payload").dropDuplicates(["node"]))


def _select_representatives(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Map each ``set_digest`` to the first document in its connected component."""
    assigned = nodes.select("node", "set_digest", "first").join(
        components.hint("merge"), "node", "left"
    )
    assigned = assigned.withColumn("component", F.coalesce("component", "node"))
    representatives = assigned.groupBy("component").agg(F.min("first").alias("keeper"))
    return skew_join_aggregate(
        assigned.hint("merge"), representatives, ["component"]
    ).select("set_digest", "keeper")
