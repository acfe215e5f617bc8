"""Predict an aircraft's destination city five minutes after it first appears, based on historical flights."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import bearing_deg, point
from skywx.functions.times import HOUR_S, period_number, seconds_between
from skywx.models.training import DEFAULT_CUTOFF, BacktestResult, accuracy
from skywx.operators.keyed_joins import skew_join_aggregate
from skywx.operators.sequences import partial_aggregates
from skywx.operators.tracks import (
    LEG_KEY,
    join_legs,
    leg_endpoint_measures,
    filter_valid_positions,
    get_leg_endpoints,
)
from skywx.sources.tables import read_table
from skywx.sources.workspace import materialize, materialize_with_metrics

MIN_DURATION_S = 600
OBSERVED_S = 300
SECTOR_DEG = 20

# Feature groups used to match a leg to historical legs, and the vote weight of each group.
FEATURE_GROUP_WEIGHTS = {
    ("call_sign", "first_city", "sector"): 4.0,
    ("call_sign", "first_city"): 4.0,
    ("call_sign", "hour"): 2.0,
    ("call_sign", "sector"): 2.0,
    ("first_city", "early_city", "sector"): 2.0,
    ("first_city", "sector"): 1.0,
    ("first_city",): 0.1,
}


def predict_destinations(
    positions: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> BacktestResult:
    """Predict each leg's destination by weighted voting across feature groups.

    Each group votes for the most frequent destination among historical legs with the same feature values. The vote
    is scaled by the group's weight and by how consistently those legs ended there. The model is a lookup table that
    grows with the number of flights, so it is applied with a join. Unmatched legs fall back to the last city observed.
    """
    legs = materialize(_build_departure_features(positions))
    feature_keys = F.array(
        *[
            F.struct(
                F.xxhash64(F.lit(group_index), *columns).alias("clue"),
                F.lit(weight).alias("weight"),
            )
            for group_index, (columns, weight) in enumerate(
                FEATURE_GROUP_WEIGHTS.items()
            )
        ]
    )
    top_destinations = (
        legs.where(F.col("end_time") < cutoff)
        .select("last_city", F.inline(feature_keys))
        .groupBy("clue", "last_city")
        .count()
        .groupBy("clue")
        .agg(
            F.max(F.struct("count", "last_city")).last_city.alias("favourite"),
            (F.max("count") / (F.sum("count") + 1)).alias("confidence"),
        )
    )
    output_cols = [*LEG_KEY, "first_city", "last_city"]
    test_df = legs.where(F.col("start_time") >= cutoff).select(
        *output_cols, "early_city", F.inline(feature_keys)
    )
    votes = (
        skew_join_aggregate(test_df, top_destinations, ["clue"], "left")
        .groupBy(*output_cols, F.coalesce("favourite", "early_city").alias("city"))
        .agg(F.sum(F.col("weight") * F.col("confidence")).alias("votes"))
    )
    predictions, metrics = materialize_with_metrics(
        votes.groupBy(*output_cols).agg(
            F.max(F.struct("votes", "city")).city.alias("predicted_city")
        ),
        accuracy("predicted_city", "last_city").alias("accuracy"),
        accuracy("first_city", "last_city").alias("first_city_accuracy"),
    )
    return BacktestResult(predictions, metrics)


def destination_prediction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the last day's destinations and report accuracy against a baseline that predicts the first city."""
    return predict_destinations(
        read_table(spark, data_dir, "aircraft_positions")
    ).reported("destination prediction")


def _build_departure_features(positions: DataFrame) -> DataFrame:
    """Return the legs between two known cities, with features from their first ``OBSERVED_S`` seconds."""
    legs = (
        get_leg_endpoints(positions, "ciudad", "lat", "lon")
        .where(seconds_between("start_time", "end_time") > MIN_DURATION_S)
        .select(*LEG_KEY, "end_time", "first", F.col("last.ciudad").alias("last_city"))
        .where(F.col("first.ciudad").isNotNull() & F.col("last_city").isNotNull())
    )
    return (
        join_legs(filter_valid_positions(positions), legs)
        .where(seconds_between("start_time", "aviation_time") <= OBSERVED_S)
        .groupBy(*legs.columns)
        .agg(
            *partial_aggregates(
                {"early": leg_endpoint_measures("ciudad", "lat", "lon")["last"]}
            )
        )
        .select(
            *LEG_KEY,
            "end_time",
            "last_city",
            F.col("first.ciudad").alias("first_city"),
            F.coalesce("early.ciudad", "first.ciudad").alias("early_city"),
            F.floor(bearing_deg(point("first"), point("early")) / SECTOR_DEG).alias(
                "sector"
            ),
            F.pmod(period_number("start_time", HOUR_S), 24).alias("hour"),
        )
    )
