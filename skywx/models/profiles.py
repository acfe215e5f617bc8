"""Per-leg flight profile metrics that are robust to invalid position reports."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.operators.ranking import first_per_group
from skywx.operators.sequences import partial_aggregates, final_aggregates
from skywx.operators.tracks import (
    LEG_KEY,
    leg_endpoint_measures,
    aggregate_leg_chunks,
    get_track_points,
    with_step_metrics,
)
from skywx.rules import MAX_SPEED_KMH, PLAUSIBLE_ALTITUDE_FT
from skywx.sources.workspace import materialize

# Vertical speeds in this range count as climbs or descents; the bounds exclude level flight and altitude errors.
_VERTICAL_FPM = (300, 8000)
_LOW_FT = 3000


def profile_legs(positions: DataFrame) -> DataFrame:
    """Return one row per leg with its ``first`` and ``last`` point, most frequent ``category`` and flight metrics.

    The metrics are ``path_km``, ``top_alt`` and the time-weighted means ``speed_kmh``, ``low_speed_kmh``,
    ``high_speed_kmh``, ``climb_fpm``, ``descent_fpm`` and ``mean_alt``. A metric with no valid samples is null.
    """
    altitude = F.when(
        F.col("alt_baro").between(*PLAUSIBLE_ALTITUDE_FT), F.col("alt_baro")
    )
    speed = F.col("speed_kmh")
    climb_rate = F.col("climb_fpm")
    airborne_speed = F.when(climb_rate.isNotNull() & (speed <= MAX_SPEED_KMH), speed)
    mean_inputs = {
        "speed_kmh": airborne_speed,
        "low_speed_kmh": F.when(altitude < _LOW_FT, airborne_speed),
        "high_speed_kmh": F.when(altitude >= _LOW_FT, airborne_speed),
        "climb_fpm": F.when(climb_rate.between(*_VERTICAL_FPM), climb_rate),
        "descent_fpm": F.when((-climb_rate).between(*_VERTICAL_FPM), -climb_rate),
        "mean_alt": altitude,
    }

    def time_weight(value: Column) -> Column:
        return F.when(value.isNotNull(), F.col("step_s"))

    measures = {
        "end_time": (F.max, "aviation_time"),
        "positions": (F.sum, F.lit(1)),
        **leg_endpoint_measures("lat", "lon", "alt_baro"),
        "path_km": (F.sum, F.when(speed <= MAX_SPEED_KMH, F.col("step_km"))),
        "top_alt": (F.max, altitude),
    }
    weighted_measures = {
        **{
            f"{name}_sum": (F.sum, value * F.col("step_s"))
            for name, value in mean_inputs.items()
        },
        **{
            f"{name}_seconds": (F.sum, time_weight(value))
            for name, value in mean_inputs.items()
        },
    }
    chunk_aggs = [
        *partial_aggregates(measures | weighted_measures),
        F.collect_list("category").alias("categories"),
    ]
    chunks = materialize(
        aggregate_leg_chunks(
            with_step_metrics(get_track_points(positions)), *chunk_aggs
        )
    )

    averages = [
        (F.sum(f"{name}_sum") / F.sum(f"{name}_seconds")).alias(name)
        for name in mean_inputs
    ]
    category_counts = (
        chunks.select(*LEG_KEY, F.explode("categories").alias("category"))
        .groupBy(*LEG_KEY, "category")
        .count()
    )
    top_categories = first_per_group(
        category_counts, LEG_KEY, [F.desc("count"), "category"]
    ).drop("count")
    return (
        chunks.groupBy(*LEG_KEY)
        .agg(*final_aggregates(measures), *averages)
        .join(top_categories, list(LEG_KEY), "left")
    )
