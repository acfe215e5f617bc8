"""Score each flight by how far it deviates from flights with the same category, route and wind class."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import distance_km, point
from skywx.functions.times import seconds_between
from skywx.functions.values import wind_class
from skywx.models.profiles import profile_legs
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.operators.readings import with_recent_weather
from skywx.operators.tracks import LEG_KEY, with_airport_at
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize

FEATURES = ("duration_s", "detour", "speed_kmh", "top_alt")
# A leg with fewer positions is a track fragment and is not representative of the flight.
MIN_POSITIONS = 6
# Peer groups, from coarsest to finest. Null values form their own groups.
PEER_GROUPS = {
    "category": ("category",),
    "length": ("category", "length_class"),
    "route": ("category", "length_class", "origin_id", "destination_id"),
    "wind": ("category", "length_class", "origin_id", "destination_id", "wind_class"),
}
# Weight of the parent group's baseline, as a pseudo-count of flights, so that one outlier cannot dominate a subgroup.
_PRIOR_WEIGHT = 2.0
_LENGTH_CLASSES_PER_DOUBLING = 3
# Lower bound on the spread: relative differences this small are never anomalous, however similar the peers are.
_MIN_SPREAD = 0.02


def score_flights(
    positions: DataFrame, readings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each leg's features, their expected values, an anomaly ``score`` and its top feature (``main_trait``).

    Features are compared on a log scale. A leg's baseline is the leave-one-out mean of its peer group, shrunk
    towards the parent group's baseline when there are few peers. The score is the root mean square of its
    deviations, each divided by the mean absolute deviation in its stratum (whether its route and category are
    known), so about 1 is typical. Track fragments score 0 and are excluded from the baselines.
    """
    flights = materialize(_build_flight_features(positions, readings, airports))
    is_scorable = F.col("positions") >= MIN_POSITIONS
    log_cols = {
        f"log_{feature}": F.when(is_scorable & (F.col(feature) > 0), F.log(feature))
        for feature in FEATURES
    }
    has_route = F.col("origin_id").isNotNull() & F.col("destination_id").isNotNull()
    stratum = F.struct(has_route, F.col("category").isNotNull())
    baselines = materialize(
        _with_peer_baselines(flights.withColumns(log_cols)).withColumn(
            "footing", stratum
        )
    )

    deviations = {
        feature: F.abs(F.col(f"log_{feature}") - F.col(f"norm_{feature}"))
        for feature in FEATURES
    }
    # Two boolean flags give at most four strata, so the result is small enough to broadcast.
    spreads = baselines.groupBy("footing").agg(
        *[
            F.greatest(F.avg(dev), F.lit(_MIN_SPREAD)).alias(f"spread_{feature}")
            for feature, dev in deviations.items()
        ]
    )
    scores = {
        feature: F.coalesce(dev / F.col(f"spread_{feature}"), F.lit(0.0))
        for feature, dev in deviations.items()
    }
    return baselines.join(F.broadcast(spreads), "footing").select(
        *flights.drop("length_class").columns,
        "route_peers",
        *[
            F.exp(f"norm_{feature}").alias(f"expected_{feature}")
            for feature in FEATURES
        ],
        F.sqrt(sum(score * score for score in scores.values()) / len(FEATURES)).alias(
            "score"
        ),
        _top_feature(scores).alias("main_trait"),
    )


def unusual_flight_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score all archived flights."""
    return score_flights(
        *read_tables(
            spark, data_dir, "aircraft_positions", "weather_readings", "airports"
        )
    )


def _build_flight_features(
    positions: DataFrame, readings: DataFrame, airports: DataFrame
) -> DataFrame:
    """Return each leg's features and peer group keys. Wind is taken at arrival, falling back to departure."""
    legs = with_airport_at(profile_legs(positions), "first", airports, "origin")
    legs = with_airport_at(legs, "last", airports, "destination").withColumns(
        {
            "ciudad": F.coalesce("destination.ciudad", "origin.ciudad"),
            "wind_time": F.when(
                F.col("destination").isNull(), F.col("start_time")
            ).otherwise(F.col("end_time")),
        }
    )
    # Add 1 km to keep the ratio and logarithm finite for flights that return to their origin.
    direct_km = distance_km(point("first"), point("last")) + 1
    detour = (F.col("path_km") + 1) / direct_km
    return with_recent_weather(legs, readings, "wind_time").select(
        *LEG_KEY,
        "positions",
        "category",
        F.floor(F.log2(direct_km) * _LENGTH_CLASSES_PER_DOUBLING).alias("length_class"),
        F.col("origin.airport_id").alias("origin_id"),
        F.col("destination.airport_id").alias("destination_id"),
        wind_class(F.col("velocidad_viento")).alias("wind_class"),
        seconds_between("start_time", "end_time").alias("duration_s"),
        F.when(detour < 1, 1.0).otherwise(detour).alias("detour"),
        "speed_kmh",
        "top_alt",
    )


def _with_peer_baselines(flights: DataFrame) -> DataFrame:
    """Add a ``norm_<feature>`` baseline for each ``log_<feature>`` and a ``<group>_peers`` count per peer group."""

    def shrunk_mean(feature: str) -> Column:
        peer_sum = F.col(f"sum_{feature}") - F.col(f"log_{feature}")
        peer_count = F.col(f"n_{feature}")
        weighted_mean = (peer_sum + _PRIOR_WEIGHT * F.col(f"norm_{feature}")) / (
            peer_count + _PRIOR_WEIGHT
        )
        return F.coalesce(weighted_mean, F.try_divide(peer_sum, peer_count))

    sums = [F.sum(f"log_{feature}").alias(f"sum_{feature}") for feature in FEATURES]
    counts = [
        (F.count(f"log_{feature}") - 1).alias(f"n_{feature}") for feature in FEATURES
    ]
    baseline_cols = {f"norm_{feature}": shrunk_mean(feature) for feature in FEATURES}
    baselines = flights.withColumns(
        dict.fromkeys(baseline_cols, F.lit(None).cast("double"))
    )
    for name, keys in PEER_GROUPS.items():
        group_key = F.struct(*keys).alias("group")
        group_stats = flights.groupBy(group_key).agg(
            (F.count("*") - 1).alias("peers"), *sums, *counts
        )
        joined = skew_join_aggregate(
            baselines.select("*", group_key), group_stats, ["group"]
        )
        baselines = joined.withColumns(
            baseline_cols | {f"{name}_peers": F.col("peers")}
        ).drop(*group_stats.columns)
    return baselines


def _top_feature(scores: dict[str, Column]) -> Column:
    largest = F.greatest(
        *[
            F.struct(score.alias("size"), F.lit(name).alias("trait"))
            for name, score in scores.items()
        ]
    )
    return F.when(largest["size"] > 0, largest["trait"])
