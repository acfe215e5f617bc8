"""Predict an aircraft's remaining flight time to its known destination airport."""

from datetime import datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import distance_km, point
from skywx.functions.times import HOUR_S, seconds_between
from skywx.models.training import (
    DEFAULT_CUTOFF,
    BacktestResult,
    fit,
    build_linear_regression,
    mean_absolute_error,
)
from skywx.operators.tracks import (
    join_legs,
    find_landed_legs,
    get_track_points,
    with_step_metrics,
)
from skywx.rules import MAX_SPEED_KMH, PLAUSIBLE_ALTITUDE_FT
from skywx.sources.tables import read_tables
from skywx.sources.workspace import materialize, materialize_with_metrics

# Fallback values for positions with an unreliable speed or location.
TYPICAL_SPEED_KMH = 450.0
TYPICAL_REMAINING_KM = 70.0
_MIN_SPEED_KMH = 60.0


def estimate_landings(
    positions: DataFrame, airports: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> BacktestResult:
    """Regress seconds to landing on remaining distance, direct flight time at the current speed, and altitude.

    Each estimate uses only the current and previous positions. Without training legs, the prediction falls back
    to the direct flight time.
    """
    remaining_km = F.col("remaining_km")
    speed = F.col("speed")
    direct_s = HOUR_S * remaining_km / speed
    is_climbing = F.coalesce((F.col("climb_fpm") > 300).cast("double"), F.lit(1.0))
    features = {
        "direct_s": direct_s,
        "direct_s_climbing": direct_s * is_climbing,
        "remaining_km": remaining_km,
        "remaining_km_climbing": remaining_km * is_climbing,
        "final_km": F.least(remaining_km, F.lit(20.0)),
        "root_of_direct_s": F.sqrt(direct_s),
        "altitude": _clamp(F.col("alt_baro"), *PLAUSIBLE_ALTITUDE_FT),
        "straying": F.col("straying"),
    }
    examples = materialize(
        _extract_approach_positions(positions, airports)
        .withColumns(features)
        .select(
            "position_id",
            "call_sign",
            "start_time",
            "end_time",
            "actual_s",
            "trusted",
            *features
        )
    )
    train_df = examples.where((F.col("end_time") < cutoff) & F.col("trusted"))
    model = fit(train_df, list(features), build_linear_regression("actual_s"))

    test_df = examples.where(F.col("start_time") >= cutoff)
    test_df = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", F.col("direct_s"))
    )
    predictions, metrics = materialize_with_metrics(
        test_df.select(
            "position_id",
            "call_sign",
            "actual_s",
            F.greatest("prediction", F.lit(0.0)).alias("predicted_s"),
        ),
        mean_absolute_error("predicted_s", "actual_s").alias("mean_error_s"),
        F.avg("actual_s").alias("mean_actual_s"),
    )
    return BacktestResult(predictions, metrics, model)


def time_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the time to landing along the last day's flights and report the error."""
    tables = read_tables(spark, data_dir, "aircraft_positions", "airports")
    return estimate_landings(*tables).reported("time to landing")


def _extract_approach_positions(positions: DataFrame, airports: DataFrame) -> DataFrame:
    """Return the airborne positions of legs that end on the ground at an airport, with remaining distance and time."""
    landed_legs = find_landed_legs(positions, airports).where(
        F.col("last.alt_baro").isNull()
    )
    current_km = F.col("here_km")
    prev_km = F.col("before_km")
    is_trusted = F.coalesce(F.col("speed_kmh") <= MAX_SPEED_KMH, F.lit(False))
    # After an implausible jump, one of the two positions is an outlier; the one nearer the airport limits the error.
    nearest_km = F.least(current_km, prev_km)
    fallback_km = F.when(nearest_km <= MAX_SPEED_KMH, nearest_km).otherwise(
        TYPICAL_REMAINING_KM
    )
    return (
        join_legs(
            with_step_metrics(get_track_points(positions)).where(
                F.col("alt_baro").isNotNull()
            ),
            landed_legs,
        )
        .withColumns(
            {
                "here_km": distance_km(point(), point("airport")),
                "before_km": distance_km(point("previous"), point("airport")),
            }
        )
        .withColumns(
            {
                "actual_s": seconds_between("aviation_time", "end_time"),
                "trusted": is_trusted,
                "remaining_km": F.when(is_trusted, current_km).otherwise(fallback_km),
                "speed": F.when(
                    is_trusted, F.greatest("speed_kmh", F.lit(_MIN_SPEED_KMH))
                ).otherwise(TYPICAL_SPEED_KMH),
                "straying": F.coalesce(
                    F.when(
                        is_trusted, 1 - F.try_divide(prev_km - current_km, "step_km")
                    ),
                    F.lit(0.0),
                ),
            }
        )
    )


def _clamp(value: Column, lower: float, upper: float) -> Column:
    return F.least(F.greatest(value, F.lit(lower)), F.lit(upper))
