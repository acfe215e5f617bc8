"""Optimize weather polling site locations by clustering low-altitude aircraft positions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.functions.geo import distance_km, point
from skywx.operators.airports import polling_sites
from skywx.operators.kmeans import fit_centroids
from skywx.sources.tables import read_tables

BELOW_FT = 5000
SITE_RADIUS_KM = 100
ITERATIONS = 5


def tune_sites(
    positions: DataFrame, poll_cities: DataFrame, iterations: int = ITERATIONS
) -> DataFrame:
    """Fit polling sites with spherical k-means, using the city centres as initial centroids.

    Each iteration assigns low-altitude positions to the nearest site within ``SITE_RADIUS_KM``, then moves each
    site to the spherical mean of its cluster. The ``positions`` column is the cluster size in the last iteration.
    """
    low_positions = positions.where(F.col("alt_baro") < BELOW_FT)
    return fit_centroids(
        low_positions,
        "position_id",
        polling_sites(poll_cities),
        SITE_RADIUS_KM,
        iterations,
    ).select(
        "site.*",
        F.col("points").alias("positions"),
        distance_km(point("start"), point("site")).alias("moved_km"),
    )


def weather_poll_site_tuning(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the configured polling sites to the archived aircraft positions."""
    return tune_sites(
        *read_tables(spark, data_dir, "aircraft_positions", "poll_cities")
    )
