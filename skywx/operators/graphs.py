"""Graph algorithms built on iterative joins. Nodes have a ``node`` column; edges have ``source`` and ``target``.

Intermediate results are materialized to the workspace every few steps to truncate lineage
and let iterations recover from executor loss.
"""

from collections.abc import Iterable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.session import register_module_by_value
from skywx.sources.workspace import materialize, materialize_with_metrics

register_module_by_value(__name__)

_STEPS_PER_WRITE = 5
_POOL_SALT_BUCKETS = 256


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Compute each node's PageRank ``score`` using one or more power iterations over edges with a ``weight``.

    Teleport and dangling-node mass is spread uniformly over all nodes. To avoid a global aggregation in every
    iteration, it is routed through a virtual pool node with a null ID. The pool represents equal mass at every
    node, so its transition probabilities are the mean over all nodes. All mass starts in the pool, and whatever
    remains there is redistributed at the end.
    """
    node = F.col("node")
    pool_node = F.lit(None)
    num_nodes = max(nodes.count(), 1)

    def build_links(
        df: DataFrame, source: Column, target: Column, probability: Column
    ) -> DataFrame:
        return df.select(
            source.alias("source"), target.alias("target"), probability.alias("share")
        )

    def propagate_scores(scores: DataFrame, links: DataFrame) -> DataFrame:
        # The pool links to every node, making it a hot key. Salt its links and replicate its score to each bucket.
        salts = F.when(
            node.isNull(), F.sequence(F.lit(0), F.lit(_POOL_SALT_BUCKETS - 1))
        ).otherwise(F.array(F.lit(0)))
        link_salt = F.when(
            F.col("source").isNull(),
            F.pmod(F.hash("target"), F.lit(_POOL_SALT_BUCKETS)),
        ).otherwise(0)
        join_condition = node.eqNullSafe(F.col("source")) & (F.col("lane") == link_salt)
        contributions = scores.withColumn("lane", F.explode(salts)).join(
            links, join_condition
        )
        by_target = contributions.groupBy(F.col("target").alias("node"))
        return by_target.agg(F.sum(F.col("score") * F.col("share")).alias("score"))

    out_weights = edges.groupBy("source").agg(F.sum("weight").alias("outgoing"))
    edge_links = skew_join_aggregate(edges, out_weights, ["source"]).select(
        "source",
        "target",
        (damping * F.col("weight") / F.col("outgoing")).alias("share"),
    )
    teleport_prob = F.when(F.col("outgoing").isNull(), 1.0).otherwise(1 - damping)
    node_links = edge_links.union(
        build_links(
            nodes.join(out_weights, node == F.col("source"), "left"),
            node,
            pool_node,
            teleport_prob,
        )
    )
    pool_links = build_links(
        node_links.groupBy("target").sum("share"),
        pool_node,
        F.col("target"),
        F.col("sum(share)") / num_nodes,
    )
    links = materialize(node_links.union(pool_links))

    scores = links.where(F.col("source").isNull()).select(
        F.col("target").alias("node"), F.col("share").alias("score")
    )
    for iteration in range(1, iterations):
        scores = propagate_scores(
            materialize(scores) if iteration % _STEPS_PER_WRITE == 0 else scores, links
        )
    redistribution_links = build_links(nodes, node, node, F.lit(1.0)).union(
        build_links(nodes, pool_node, node, F.lit(1.0) / num_nodes)
    )
    return propagate_scores(scores, redistribution_links)


def shortest_hops(origins: DataFrame, edges: DataFrame) -> DataFrame:
    """Compute the minimum number of ``hops`` from each ``origin`` to every reachable node, with no depth limit.

    Uses breadth-first search: each pass expands the frontier by several hops, then drops already visited nodes.
    """
    forward_edge = F.struct(
        F.col("source").alias("node"), "target", F.lit(1).alias("length")
    )
    self_loop = F.struct(
        F.col("target").alias("node"), "target", F.lit(0).alias("length")
    )
    links = materialize(
        edges.select(F.inline(F.array(forward_edge, self_loop))).distinct()
    )

    frontier = visited = origins.select(
        "origin", F.col("origin").alias("node"), F.lit(0).alias("hops")
    )
    depth = 0
    while True:
        for _ in range(_STEPS_PER_WRITE):
            frontier = (
                frontier.join(links, "node")
                .groupBy("origin", F.col("target").alias("node"))
                .agg(F.min(F.col("hops") + F.col("length")).alias("hops"))
            )
        depth += _STEPS_PER_WRITE
        merged = (
            visited.unionByName(frontier)
            .groupBy("origin", "node")
            .agg(F.min("hops").alias("hops"))
        )
        visited, metrics = materialize_with_metrics(
            merged, F.max("hops").alias("farthest")
        )
        if metrics["farthest"] != depth:
            return visited
        frontier = visited.where(F.col("hops") == depth)


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each node of an undirected graph with its ``component``: the smallest integer node ID connected to it.

    Component roots are omitted from the result. Edges between nearby IDs are first contracted within partitions.
    The remaining graph goes through alternating large-star and small-star steps (Kiveris et al., 2014), where
    the number of passes is logarithmic in the length of the longest path.
    """
    source = F.col("source")
    target = F.col("target")
    min_neighbour = F.col("least")

    def edge_columns(src: Column, dst: Column) -> list[Column]:
        return [src.alias("source"), dst.alias("target")]

    def with_min_neighbour(links: DataFrame) -> DataFrame:
        return skew_join_aggregate(
            links,
            links.groupBy("source").agg(F.min("target").alias("least")),
            ["source"],
        )

    sorted_edges = (
        edges.select(source, target)
        .repartitionByRange(source)
        .sortWithinPartitions(source)
    )
    edges = materialize(
        sorted_edges.mapInPandas(_contract_edges, "source BIGINT, target BIGINT")
    )
    while not _is_star_forest(edges):
        symmetric_edges = edges.unionByName(edges.select(edge_columns(target, source)))
        large_star = (
            with_min_neighbour(symmetric_edges)
            .where(target > source)
            .select(edge_columns(target, F.least(source, min_neighbour)))
        )
        small_star = with_min_neighbour(large_star).select(
            edge_columns(
                F.when(target == min_neighbour, source).otherwise(target), min_neighbour
            )
        )
        edges = materialize(small_star.distinct())
    return edges.select(source.alias("node"), target.alias("component"))


def _contract_edges(batches: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Run union-find on each batch, linking every non-root node to the smallest node in its batch-local component."""
    for batch in batches:
        parents: dict[int, int] = {}
        for endpoints in batch.itertuples(index=False):
            min_root, max_root = sorted(_root(parents, node) for node in endpoints)
            if min_root != max_root:
                parents[max_root] = min_root
        yield pd.DataFrame(
            [(node, _root(parents, node)) for node in parents],
            columns=batch.columns,
            dtype="int64",
        )


def _root(parents: dict[int, int], node: int) -> int:
    """Find a node's union-find root, compressing the path in place to speed up later lookups."""
    while node in parents:
        parents[node] = parents.get(parents[node], parents[node])
        node = parents[node]
    return node


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every source node appears in exactly one edge."""
    endpoints = edges.unpivot([], ["source", "target"], "role", "node")
    is_non_leaf_source = F.bool_or(F.col("role") == "source") & (F.count("*") > 1)
    return (
        endpoints.groupBy("node")
        .agg(is_non_leaf_source.alias("tangled"))
        .where("tangled")
        .isEmpty()
    )
