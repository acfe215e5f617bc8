"""Tests that spatial jobs stay correct and limit comparisons with dense sites and skewed positions."""

import numpy as np
from pyspark.sql import functions as F

from skywx.operators.airports import airport_sites
from skywx.operators.kmeans import find_candidate_sites, build_point_blocks
from skywx.operators.nearest import with_nearest
from skywx.operators.proximity import nearest_within, pairs_in_cubes, within_km
from skywx.operators.ranking import top_per_group
from skywx.plans.places.encounters import (
    CELL_KEYS,
    find_encounters,
    build_encounter_join_sides,
)
from tests.comparison import assert_same_rows, to_tuples
from tests.samples import position, table


def generate_coordinates(count, max_degrees, seed):
    return (
        np.random.default_rng(seed)
        .uniform(-max_degrees, max_degrees, (count, 2))
        .tolist()
    )


def create_sites_df(spark, coordinates):
    return airport_sites(
        table(
            spark,
            "airports",
            [{"ciudad": "X", "lat": lat, "lon": lon} for lat, lon in coordinates],
        )
    )


def create_positions_df(spark, coordinates):
    return table(
        spark,
        "aircraft_positions",
        [position(0, lat=lat, lon=lon) for lat, lon in coordinates],
    )


def test_all_search_strategies_distinguish_airports_centimetres_apart(spark):
    coordinates = [(41.0, 2.0), (41.000004, 2.0), (41.0000001, 2.0), (41.000004, 2.0)]
    for options in ({}, {"max_broadcast_sites": 0}, {"max_km": 5}):
        nearest_df = with_nearest(
            create_positions_df(spark, coordinates),
            create_sites_df(spark, coordinates),
            **options,
        )
        actual_df = nearest_df.selectExpr("position_id", "nearest[0].site.airport_id")
        assert_same_rows(actual_df, [(1, 1), (2, 4), (3, 3), (4, 4)])


def test_point_block_candidates_are_pruned_to_nearby_sites(spark):
    points = create_positions_df(
        spark, [(0.0, 0.0)] * 20_000 + generate_coordinates(100_000, 0.3, 1)
    )
    candidates_df = find_candidate_sites(
        build_point_blocks(points, "position_id"),
        create_sites_df(spark, generate_coordinates(5000, 0.3, 2)),
        100,
    )
    candidate_counts = [
        count for (count,) in to_tuples(candidates_df.select(F.size("_candidates")))
    ]
    assert np.median(candidate_counts) < 5000 / 5
    assert candidate_counts.count(1) >= 15


def test_search_radius_expands_only_for_points_with_too_few_matches(spark, monkeypatch):
    points = create_positions_df(
        spark,
        [(0.0, 0.0)] * 100
        + generate_coordinates(100, 0.5, 1)
        + [(1.3, 0.0), (2.5, 0.0), (9.0, 0.0)],
    )
    sites = create_sites_df(spark, generate_coordinates(3000, 1, 2))
    points_per_pass = []

    def within_km_spy(points, *args, **kwargs):
        points_per_pass.append(points.count())
        return within_km(points, *args, **kwargs)

    monkeypatch.setattr("skywx.operators.proximity.within_km", within_km_spy)
    actual_df = nearest_within(points, "position_id", sites, 3, (12.5, 50, 200))
    expected_df = top_per_group(
        within_km(points, sites, 200), ["position_id"], ["distance_km"], 3
    )
    columns = ["position_id", "rank", "site.airport_id"]
    assert_same_rows(actual_df.select(columns), to_tuples(expected_df.select(columns)))
    assert points_per_pass == [203, 3, 2]


def test_large_site_table_is_not_replicated_for_few_points(spark, monkeypatch):
    points = create_positions_df(
        spark,
        generate_coordinates(30, 12, 1) + [(0.0, 179.9), (90.0, 0.0), (None, None)],
    )
    sites = create_sites_df(
        spark, generate_coordinates(998, 10, 2) + [(0.0, -179.9), (89.0, 120.0)]
    )
    join_input_counts = []
    columns = ["position_id", "rank", "site.airport_id", "distance_km"]
    expected = to_tuples(
        top_per_group(
            within_km(points, sites, 200), ["position_id"], ["distance_km"], 3
        ).select(columns)
    )

    def pairs_in_cubes_spy(indexed_df, replicated_df, *args):
        join_input_counts.append(indexed_df.count() + replicated_df.count())
        return pairs_in_cubes(indexed_df, replicated_df, *args)

    monkeypatch.setattr("skywx.operators.proximity.pairs_in_cubes", pairs_in_cubes_spy)
    assert_same_rows(
        nearest_within(points, "position_id", sites, 3, (50, 200)).select(columns),
        expected,
    )
    assert max(join_input_counts) <= 1000 + 8 * 32


def test_subdividing_dense_cells_reduces_comparisons_and_preserves_encounters(spark):
    colocated_rows = [
        position(n % 40, f"TST{n}", 0.0, 0.0, 8000.0 + 2 * n) for n in range(4000)
    ]
    positions = table(spark, "aircraft_positions", colocated_rows)
    join_keys = [*CELL_KEYS, "_cube"]

    def count_comparisons(split_threshold):
        later, earlier = build_encounter_join_sides(positions, split_threshold)
        return (
            later.join(earlier, join_keys)
            .groupBy(join_keys)
            .count()
            .agg(F.sum("count"), F.max("count"))
            .first()
        )

    (unsplit_total, _), (split_total, max_per_cell) = count_comparisons(
        10**6
    ), count_comparisons(64)
    assert split_total < unsplit_total / 4 and max_per_cell < unsplit_total / 100
    sample_df = positions.where("position_id % 10 < 2")
    assert_same_rows(
        find_encounters(sample_df, 16), to_tuples(find_encounters(sample_df, 10**6))
    )
