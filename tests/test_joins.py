"""Tests for temporal and spatial joins against nested-loop references, with and without broadcasting."""

from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.operators.nearest import with_nearest
from skywx.operators.proximity import within_km
from skywx.operators.site_search import nearest_site, shortlist_nearest_sites
from skywx.operators.time_joins import asof_join, band_join
from skywx.rules import JOIN_BAND, Band
from skywx.session import configured
from tests.brute_force import km, unit_vector
from tests.comparison import assert_same_rows, get_physical_plan, to_tuples
from tests.samples import at, create_df

NO_BROADCAST = {"spark.sql.autoBroadcastJoinThreshold": -1}


@pytest.fixture(params=[{}, NO_BROADCAST], ids=["broadcast", "shuffled"])
def any_strategy(request, spark):
    with configured(spark, request.param):
        yield


def generate_timestamped_rows(seed, count):
    rng = Random(seed)
    seconds = [
        rng.randrange(-30, 30) * rng.choice([60, 1861]) + rng.randrange(2)
        for _ in range(count)
    ]
    keys = {(rng.choice(["A", "A", "B", None]), second) for second in [*seconds, None]}
    return [(row_id, *key) for row_id, key in enumerate(sorted(keys, key=str))]


def create_temporal_join_dfs(spark, left, right):
    return [
        create_df(
            spark,
            f"{id_col} INT, ciudad STRING, {time_col} TIMESTAMP",
            [(n, key, at(second)) for n, key, second in rows],
        )
        for rows, id_col, time_col in [
            (left, "left_id", "aviation_time"),
            (right, "right_id", "weather_time"),
        ]
    ]


def partners(left_row, right, min_lag_s, max_lag_s):
    """Return (lag in seconds, ID) for each right row with the left row's city and a lag within the inclusive bounds."""
    _, city, left_s = left_row
    lags = [
        (left_s - right_s, n)
        for n, key, right_s in right
        if None not in (city, left_s, right_s) and key == city
    ]
    return [(lag_s, n) for lag_s, n in lags if min_lag_s <= lag_s <= max_lag_s]


@pytest.mark.parametrize("band", [JOIN_BAND, Band(0, 0), Band(61, 120)])
def test_band_join_returns_each_matching_pair_once(spark, any_strategy, band):
    left = generate_timestamped_rows(1, 200) * 2
    right = generate_timestamped_rows(2, 100)
    expected = [
        (row[0], n)
        for row in left
        for _, n in partners(row, right, *band) or [(None, None)]
    ]
    joined_df = band_join(
        *create_temporal_join_dfs(spark, left, right), band, how="left"
    )
    assert_same_rows(joined_df.select("left_id", "right_id"), expected)


@pytest.mark.parametrize("max_age_s", [None, 0, 1800])
def test_asof_join_matches_latest_row_within_max_age(spark, any_strategy, max_age_s):
    left = [*generate_timestamped_rows(3, 200), (999, "A", 10**8)]
    right = generate_timestamped_rows(4, 40)
    limit_s = 10**9 if max_age_s is None else max_age_s
    expected = [
        (row[0], min(partners(row, right, 0, limit_s), default=(None, None))[1])
        for row in left
    ]
    assert_same_rows(
        asof_join(*create_temporal_join_dfs(spark, left, right), max_age_s).select(
            "left_id", "right_id"
        ),
        expected,
    )


def test_band_join_distributes_hot_key_across_all_partitions(spark):
    def create_events_df(step_s, time_col):
        return spark.range(0, 864_000, step_s).select(
            F.lit("A").alias("ciudad"), F.timestamp_seconds("id").alias(time_col)
        )

    with configured(spark, {**NO_BROADCAST, "spark.sql.adaptive.enabled": False}):
        joined_df = band_join(
            create_events_df(20, "aviation_time"), create_events_df(900, "weather_time")
        )
        partition_sizes = [
            count
            for _, count in to_tuples(joined_df.groupBy(F.spark_partition_id()).count())
        ]
    assert len(partition_sizes) == 8 and max(partition_sizes) < sum(partition_sizes) / 5


def test_skew_join_aggregate_splits_skewed_partition(spark):
    key = F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key")
    skewed_df = spark.range(90_000, numPartitions=8).select(
        key, F.sha2(F.col("id").cast("string"), 256).alias("filling")
    )
    skew_conf = {
        "spark.sql.shuffle.partitions": 32,
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "256k",
    }
    with configured(spark, NO_BROADCAST | skew_conf):
        joined_df = skew_join_aggregate(
            skewed_df, skewed_df.groupBy("key").count(), ["key"]
        )
        assert len(to_tuples(joined_df)) == 90_000
    assert "skew=true" in get_physical_plan(joined_df)


def generate_clustered_coordinates(seed, count):
    """Generate coordinate clusters of widely varying spread, covering a pole, the antimeridian and the grid axes."""
    rng = Random(seed)
    coordinates = []
    for _ in range(count):
        (lat, lon), spread = rng.choice(
            [(90, 0), (-17, 180), (0, 0), (41, 2)]
        ), rng.choice([0.05, 1, 20])
        lat = lat + rng.uniform(-spread, spread)
        lon = lon + rng.uniform(-spread, spread)
        coordinates.append((lat if lat <= 90 else 180 - lat, (lon + 180) % 360 - 180))
    return coordinates


def create_spatial_join_dfs(spark, points, sites):
    points, sites = (
        create_df(
            spark,
            "id INT, lat DOUBLE, lon DOUBLE",
            [(n, *lat_lon) for n, lat_lon in enumerate(coordinates)],
        )
        for coordinates in (points, sites)
    )
    return points, sites.select(F.struct("*").alias("site"))


@pytest.mark.parametrize("radius_km", [5, 1500, 25_000])
def test_within_km_returns_each_matching_pair_once(spark, any_strategy, radius_km):
    points = generate_clustered_coordinates(1, 150)
    sites = generate_clustered_coordinates(2, 60)
    expected = [
        (p, s, km(a, b))
        for p, a in enumerate(points)
        for s, b in enumerate(sites)
        if km(a, b) <= radius_km
    ]
    joined_df = within_km(
        *create_spatial_join_dfs(spark, [*points, (None, 0.0), (90.5, 0.0)], sites),
        radius_km,
    )
    assert_same_rows(joined_df.select("id", "site.id", "distance_km"), expected)


@pytest.mark.parametrize("room", [1000, 1], ids=["broadcast", "grid"])
@pytest.mark.parametrize(
    ("site_count", "k", "max_km"),
    [(120, 1, None), (120, 3, None), (1, 3, None), (120, 2, 40)],
)
def test_with_nearest_ranks_sites_by_distance_and_breaks_ties_by_lowest_id(
    spark, room, site_count, k, max_km
):
    rng = Random(3)
    points = generate_clustered_coordinates(3, 200) + [
        (rng.uniform(-90, 90), rng.uniform(-180, 180)) for _ in range(200)
    ]
    sites = generate_clustered_coordinates(4, site_count)
    sites += sites[:20]

    def find_nearest_ids(point):
        ranked = sorted((km(point, site), n) for n, site in enumerate(sites))
        return [
            *[n for distance, n in ranked if max_km is None or distance <= max_km],
            *[None] * k,
        ][:k]

    with configured(spark, NO_BROADCAST):
        nearest_df = with_nearest(
            *create_spatial_join_dfs(spark, [*points, (0.0, 181.0)], sites),
            k,
            max_km,
            max_broadcast_sites=room,
        )
        site_ids_by_point = dict(to_tuples(nearest_df.select("id", "nearest.site.id")))
    assert site_ids_by_point == dict(
        enumerate([*map(find_nearest_ids, points), [None] * k])
    )


def test_with_nearest_preserves_points_when_there_are_no_sites(spark):
    nearest_df = with_nearest(*create_spatial_join_dfs(spark, [(1.0, 2.0)], []))
    assert to_tuples(nearest_df.select("id", "nearest")) == [(0, [None])]


def test_site_search_with_point_bisection_matches_brute_force():
    points, sites = (
        6371
        * np.array(
            [unit_vector(lat_lon) for lat_lon in generate_clustered_coordinates(n, n)]
        )
        for n in (3000, 1500)
    )
    distances = np.linalg.norm(points[:, None] - sites, axis=2)
    expected = np.argsort(distances, axis=1)[:, :3]
    assert (nearest_site(points, sites) == expected[:, 0]).all()
    point_indices, site_indices = shortlist_nearest_sites(points, sites, 3)
    candidate_distances = np.full_like(distances, np.inf)
    candidate_distances[point_indices, site_indices] = distances[
        point_indices, site_indices
    ]
    assert (np.argsort(candidate_distances, axis=1)[:, :3] == expected).all() and len(
        site_indices
    ) < 1.01 * expected.size
