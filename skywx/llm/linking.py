"""Link similar nodes within arbitrarily large groups without enumerating all pairs.

Each group is hash-partitioned into blocks of bounded size. A task compares the nodes in one block, skips those that
are already connected, and returns only a spanning forest. One node, the *pivot*, is replicated to every block, so a
large group of near-duplicates is connected in a single linear pass. Only *unmatched* nodes (those not connected to
the pivot) are then compared across blocks, two blocks per task. If many are unmatched, as with pages that share only
boilerplate, a linear check first prunes isolated nodes and the rest are retried with another pivot.
No possible edge is ever dropped.
"""

from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.minhash import Comparison
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.sources.workspace import materialize, materialize_with_metrics

# Builds a comparison function from node payloads.
ComparatorFactory = Callable[[Sequence[bytes]], Comparison]
# Takes a DataFrame of ``node`` and returns the nodes guaranteed not to be similar to any of the others.
IsolatedNodeFinder = Callable[[DataFrame], DataFrame]

# Above this many blocks of unmatched nodes in a group, pruning isolated nodes is cheaper than comparing them.
_UNMATCHED_BLOCKS_THRESHOLD = 8


def find_spanning_edges(
    members: DataFrame,
    payloads: DataFrame,
    make_comparator: ComparatorFactory,
    find_isolated: IsolatedNodeFinder,
    block_weight: int,
    max_pivots: int = 3,
) -> DataFrame:
    """Return edges (``node``, ``partner``) with the same connected components as all similar pairs within groups.

    ``members`` has ``group``, ``node`` and ``weight``; a node may belong to many groups. ``payloads`` has one row per
    ``node``, with the binary ``payload`` passed to ``make_comparator``. The average weight of a block is at most
    ``block_weight``. Up to ``max_pivots`` pivots are tried before a large unmatched set is compared across blocks.
    """
    # Every table here scales with the corpus, so none may be broadcast. Without hints, Spark would estimate sizes
    # from the source files, ignoring that a stored row may have been exploded into dozens of members.
    payloads = payloads.hint("merge")
    members = members.withColumn("weight", F.least("weight", F.lit(block_weight)))
    candidates = materialize(
        skew_join_aggregate(
            members.hint("merge"), _deduplicate_groups(members, block_weight), ["group"]
        )
    )
    hash_block = F.array(F.pmod(F.xxhash64("node"), F.col("blocks")))
    blocks = F.when(
        F.col("node") == F.col("pivot"), _index_range(F.col("blocks"))
    ).otherwise(hash_block)
    nodes = candidates.join(payloads, "node").withColumns(
        {"root": F.col("node"), "asks": F.lit(True)}
    )
    keys = ["group", "pivot", "blocks", "block"]
    forests = materialize(
        _link_similar_rows(
            nodes.withColumn("block", F.explode(blocks)), keys, make_comparator
        )
    )

    edges = forests.select("node", F.col("new_root").alias("partner"))
    multi_block = forests.where("blocks > 1 AND node != pivot")
    multi_block = multi_block.select(
        "group", "node", "weight", "pivot", F.col("new_root").alias("root")
    )
    unresolved_groups, metrics = materialize_with_metrics(
        _find_unresolved_groups(multi_block, block_weight),
        F.max("stray_blocks").alias("most"),
    )
    if metrics["most"] is None:
        return edges
    unresolved_groups = unresolved_groups.hint("merge")
    if metrics["most"] > _UNMATCHED_BLOCKS_THRESHOLD and max_pivots > 1:
        oversized = multi_block.join(
            unresolved_groups.where(
                F.col("stray_blocks") > _UNMATCHED_BLOCKS_THRESHOLD
            ),
            "group",
            "left_semi",
        )
        isolated = oversized.join(
            find_isolated(oversized.select("node").distinct()).hint("merge"),
            "node",
            "left_semi",
        ).hint("merge")
        remaining = multi_block.join(unresolved_groups, "group", "left_semi").join(
            isolated, ["group", "node"], "left_anti"
        )
        remaining = materialize(remaining.select("group", "node", "weight"))
        return edges.union(
            find_spanning_edges(
                remaining,
                payloads,
                make_comparator,
                find_isolated,
                block_weight,
                max_pivots - 1,
            )
        )
    unresolved_members = materialize(
        multi_block.join(unresolved_groups, "group").join(payloads, "node")
    )
    merged = _link_similar_rows(
        _expand_block_pairs(unresolved_members),
        ["group", "stray_block", "block"],
        make_comparator,
    )
    return edges.union(merged.select("root", "new_root"))


def _deduplicate_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Deduplicate groups by membership, drop singletons, and return each group's ``pivot`` and ``blocks`` count."""
    groups = members.groupBy("group").agg(
        F.count("*").alias("size"),
        F.min("node").alias("pivot"),
        F.bit_xor(F.xxhash64("node")).alias("membership"),
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
    )
    by_membership = groups.where("size > 1").groupBy(
        "size", "pivot", "membership", "blocks"
    )
    return by_membership.agg(F.min("group").alias("group")).select(
        "group", "pivot", "blocks"
    )


def _find_unresolved_groups(members: DataFrame, block_weight: int) -> DataFrame:
    """Return groups with unmatched nodes, with their total (``blocks``) and unmatched (``stray_blocks``) block counts."""
    unmatched_weight = F.sum(F.when(F.col("root") != F.col("pivot"), F.col("weight")))
    block_counts = members.groupBy("group").agg(
        F.ceil(F.sum("weight") / block_weight).alias("blocks"),
        F.ceil(unmatched_weight / block_weight).alias("stray_blocks"),
    )
    return block_counts.where("stray_blocks > 0")


def _expand_block_pairs(df: DataFrame) -> DataFrame:
    """Replicate rows to pair each ``stray_block`` (the probe side, flagged ``asks``) with each ``block`` in its group."""

    def replicate(
        members: DataFrame, hash_col: str, explode_col: str, is_probe: bool
    ) -> DataFrame:
        assigned = members.withColumns(
            {
                hash_col: F.pmod(F.xxhash64("node"), F.col(f"{hash_col}s")),
                "asks": F.lit(is_probe),
            }
        )
        return assigned.withColumn(
            explode_col, F.explode(_index_range(F.col(f"{explode_col}s")))
        )

    unmatched = replicate(
        df.where("root != pivot"), "stray_block", "block", is_probe=True
    )
    return unmatched.unionByName(replicate(df, "block", "stray_block", is_probe=False))


def _index_range(count: Column) -> Column:
    return F.sequence(F.lit(0).cast("long"), count - 1)


def _link_similar_rows(
    df: DataFrame, keys: list[str], make_comparator: ComparatorFactory
) -> DataFrame:
    """Merge the components of similar rows for each key and add ``new_root``.

    Probe rows (``asks``) are compared with non-probe rows, or with each other if every row is a probe.
    """
    output_cols = [*keys, "node", "weight", "root"]

    def merge_components(block: pa.Table) -> pa.Table:
        roots = block["root"].to_numpy().copy()
        is_similar = make_comparator(block["payload"].to_pylist())
        is_probe = block["asks"].to_numpy()
        is_candidate = ~is_probe | is_probe.all()
        for probe in np.flatnonzero(is_probe):
            is_candidate[probe] = False
            candidates = np.flatnonzero(is_candidate & (roots != roots[probe]))
            if len(candidates) and len(
                matches := candidates[is_similar(probe, candidates)]
            ):
                merged_roots = np.append(roots[matches], roots[probe])
                roots[np.isin(roots, merged_roots)] = merged_roots.min()
        return block.select(output_cols).append_column("new_root", pa.array(roots))

    schema = df.select(
        *output_cols, F.col("root").alias("new_root")
    ).schema.toNullable()
    return (
        df.select(*output_cols, "asks", "payload")
        .groupBy(*keys)
        .applyInArrow(merge_components, schema)
    )
