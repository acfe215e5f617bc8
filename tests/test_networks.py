"""Test the iterative jobs against pure Python reference implementations."""

import math
from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from skywx.operators.graphs import connected_components, page_rank, shortest_hops
from skywx.plans.network.cities import city_hub_rank, rank_hubs
from skywx.plans.network.site_tuning import tune_sites, weather_poll_site_tuning
from skywx.session import configured
from tests import brute_force
from tests.brute_force import km, load, get_valid_coordinates
from tests.comparison import assert_same_rows
from tests.samples import create_df, position, table


def power_iteration(nodes, weights, iterations):
    out_weights = Counter()
    for (source, _), weight in weights.items():
        out_weights[source] += weight
    scores = dict.fromkeys(nodes, 1 / len(nodes))
    for _ in range(iterations):
        contributions = dict.fromkeys(
            nodes,
            sum(scores[node] for node in nodes if not out_weights[node]) / len(nodes),
        )
        for (source, target), weight in weights.items():
            contributions[target] += scores[source] * weight / out_weights[source]
        scores = {
            node: 0.15 / len(nodes) + 0.85 * contributions[node] for node in nodes
        }
    return scores


def test_hub_rank_matches_twenty_power_iterations(spark, awkward_dir):
    cities = {airport["ciudad"] for airport in load(awkward_dir, "airports")}
    legs = brute_force.legs(
        [
            row
            for row in load(awkward_dir, "aircraft_positions")
            if row["ciudad"] in cities
        ]
    )
    edges = [
        (a["ciudad"], b["ciudad"])
        for leg in legs
        for a, b in pairwise(leg)
        if a["ciudad"] != b["ciudad"]
    ]
    out_degree, in_degree = (Counter(endpoints) for endpoints in zip(*edges))
    scores = power_iteration(cities, Counter(edges), 20)
    expected = [
        (city, in_degree[city], out_degree[city], scores[city]) for city in cities
    ]
    assert_same_rows(city_hub_rank(spark, awkward_dir), expected)


def test_page_rank_is_uniform_without_edges(spark):
    nodes = create_df(spark, "node INT", [(1,), (2,)])
    edges = create_df(spark, "source INT, target INT, weight INT", [])
    assert_same_rows(page_rank(nodes, edges, 3, 0.85), [(1, 0.5), (2, 0.5)])


def test_shortest_hops_follows_directed_edges_to_any_depth(spark):
    chain = list(pairwise(range(14)))
    edges = create_df(
        spark, "source INT, target INT", [*chain, (13, 2), (1, 3), (99, 0)]
    )
    from_start = [(0, node, node if node < 3 else node - 1) for node in range(14)]
    from_end = [(13, 13, 0), *[(13, node, node - 1) for node in range(2, 13)]]
    hops = shortest_hops(create_df(spark, "origin INT", [(0,), (13,), (50,)]), edges)
    assert_same_rows(hops, [*from_start, *from_end, (50, 50, 0)])


@pytest.mark.parametrize("edges_per_batch", [7, 10_000])
def test_connected_components_span_long_chains_of_random_ids(spark, edges_per_batch):
    nodes = Random(1).sample(range(-1000, 1000), 120)
    chains = [nodes[:100], nodes[100:118], nodes[118:]]
    edges = create_df(
        spark,
        "source BIGINT, target BIGINT",
        [edge for chain in chains for edge in pairwise(chain)],
    )
    expected = [
        (node, min(chain)) for chain in chains for node in chain if node != min(chain)
    ]
    with configured(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        assert_same_rows(connected_components(edges), expected)


def compute_spherical_centroid(points):
    x, y, z = map(math.fsum, zip(*map(brute_force.unit_vector, points)))
    return math.degrees(math.atan2(z, math.hypot(x, y))), math.degrees(math.atan2(y, x))


def test_site_tuning_matches_five_k_means_iterations(spark, awkward_dir):
    positions = load(awkward_dir, "aircraft_positions")
    cities = load(awkward_dir, "poll_cities")
    with_altitude = [
        row
        for row in positions
        if get_valid_coordinates(row) and row["alt_baro"] is not None
    ]
    low_altitude_points = [
        get_valid_coordinates(row) for row in with_altitude if row["alt_baro"] < 5000
    ]
    initial_sites = {
        row["ciudad"]: (float(row["latitud"]), float(row["longitud"])) for row in cities
    }
    sites = initial_sites
    for _ in range(5):
        clusters = {city: [] for city in sites}
        for point in low_altitude_points:
            distance, city = min(
                (km(point, site), city) for city, site in sites.items()
            )
            if distance <= 100:
                clusters[city].append(point)
        sites = {
            city: compute_spherical_centroid(clusters[city]) if clusters[city] else site
            for city, site in sites.items()
        }
    expected = [
        (city, *site, len(clusters[city]), km(initial_sites[city], site))
        for city, site in sites.items()
    ]
    assert_same_rows(weather_poll_site_tuning(spark, awkward_dir), expected)


def test_site_tuning_counts_all_positions_with_identical_coordinates(spark):
    positions = table(
        spark,
        "aircraft_positions",
        [position(0, lat=41.0, lon=2.0, alt_baro=100.0)] * 5000,
    )
    cities = create_df(
        spark,
        "ciudad STRING, latitud STRING, longitud STRING",
        [("B", "41", "2.5"), ("A", "41", "1.5")],
    )
    tuned = tune_sites(positions, cities, iterations=1).drop("moved_km")
    assert_same_rows(tuned, [("A", 41.0, 2.0, 5000), ("B", 41.0, 2.5, 0)])


def test_hub_rank_is_empty_without_airports(spark):
    assert (
        rank_hubs(
            table(spark, "aircraft_positions", [position(0)]),
            table(spark, "airports", []),
        ).collect()
        == []
    )
