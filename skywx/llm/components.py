"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014).

Each step is a per-node minimum, which Spark aggregates map-side, followed by a join whose skewed keys it can split.
Nothing is broadcast, no adjacency list is ever collected, and the number of edges never grows.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.sources.workspace import materialize


def find_connected_components(pairs: DataFrame) -> DataFrame:
    """Label each ``node`` of the (``node``, ``partner``) edges with its ``component``, the smallest reachable node.

    Duplicate edges count once; self-loops and edges with a null endpoint are ignored.
    """
    endpoints = F.greatest("node", "partner").alias("high"), F.least(
        "node", "partner"
    ).alias("low")
    edges = materialize(
        pairs.where(F.col("node") != F.col("partner")).select(*endpoints).distinct()
    )
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    return edges.select(
        F.explode(F.array("high", "low")).alias("node"), F.col("low").alias("component")
    ).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours = (
        edges.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    joined = skew_join_aggregate(edges.hint("merge"), min_neighbours, ["low"], "left")
    return joined.select("high", F.coalesce("least", "low").alias("low"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    min_neighbours = edges.groupBy("high").agg(F.min("low").alias("least"))
    new_high = F.when(F.col("low") == F.col("least"), F.col("high")).otherwise(
        F.col("low")
    )
    joined = skew_join_aggregate(edges.hint("merge"), min_neighbours, ["high"])
    return joined.select(new_high.alias("high"), F.col("least").alias("low")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour has degree one."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("is_high", "node")
    )
    degrees = endpoints.groupBy("node").agg(
        F.max("is_high").alias("is_high"), F.count("*").alias("degree")
    )
    return degrees.where("is_high = 1 AND degree > 1").count() == 0
