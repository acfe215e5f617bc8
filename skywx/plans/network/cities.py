"""Graph analysis of air traffic between cities."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.operators.graphs import page_rank, shortest_hops
from skywx.operators.tracks import (
    filter_identified_reports,
    with_previous_point,
    deduplicate_positions,
)
from skywx.rules import HOME_AIRPORTS
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize

RANK_ITERATIONS = 20
DAMPING = 0.85


def count_handovers(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Build directed edges between airport cities, weighted by transitions between a flight's consecutive reports."""
    reports = deduplicate_positions(
        filter_identified_reports(positions).join(
            airports.select("ciudad"), "ciudad", "left_semi"
        )
    )
    return (
        with_previous_point(reports, "ciudad")
        .where(F.col("previous.ciudad") != F.col("ciudad"))
        .groupBy(
            F.col("previous.ciudad").alias("source"), F.col("ciudad").alias("target")
        )
        .agg(F.count("*").alias("weight"))
    )


def rank_hubs(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return each city's handover counts and PageRank ``score``. The scores sum to 1."""
    handovers = materialize(count_handovers(positions, airports))
    scores = page_rank(_get_city_nodes(airports), handovers, RANK_ITERATIONS, DAMPING)
    incoming = handovers.select(
        F.col("target").alias("node"), F.col("weight").alias("handovers_in")
    )
    outgoing = handovers.select(
        F.col("source").alias("node"), F.col("weight").alias("handovers_out")
    )
    return (
        scores.unionByName(incoming, allowMissingColumns=True)
        .unionByName(outgoing, allowMissingColumns=True)
        .fillna(0)
        .groupBy(F.col("node").alias("ciudad"))
        .agg(
            *[
                F.sum(name).alias(name)
                for name in ("handovers_in", "handovers_out", "score")
            ]
        )
    )


def city_hub_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank cities by PageRank centrality in the archived traffic."""
    return rank_hubs(*read_tables(spark, data_dir, "aircraft_positions", "airports"))


def count_hops(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the minimum hop count from each home city with an airport to every city, or null if unreachable."""
    nodes = _get_city_nodes(airports)
    origins = nodes.where(F.col("node").isin(*HOME_AIRPORTS)).select(
        F.col("node").alias("origin")
    )
    return (
        nodes.select(F.explode(F.lit(list(HOME_AIRPORTS))).alias("origin"), "node")
        .join(origins, "origin", "left_semi")
        .join(
            shortest_hops(origins, count_handovers(positions, airports)),
            ["origin", "node"],
            "left",
        )
        .withColumnRenamed("node", "ciudad")
    )


def hops_from_home_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute shortest path lengths from the home cities to all other cities in the archived traffic."""
    return count_hops(*read_tables(spark, data_dir, "aircraft_positions", "airports"))


def _get_city_nodes(airports: DataFrame) -> DataFrame:
    return airports.select(F.col("ciudad").alias("node")).distinct()
