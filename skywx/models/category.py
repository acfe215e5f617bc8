"""Predict an aircraft's category from its flight profile, to impute categories missing from the feeds."""

from datetime import datetime

from pyspark.ml.classification import RandomForestClassifier
from pyspark.ml.feature import StringIndexer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from skywx.models.profiles import profile_legs
from skywx.models.training import DEFAULT_CUTOFF, BacktestResult, fit, accuracy
from skywx.operators.tracks import LEG_KEY
from skywx.sources.tables import read_table
from skywx.sources.workspace import materialize, materialize_with_metrics

MIN_POSITIONS = 10
FEATURES = (
    "speed_kmh",
    "low_speed_kmh",
    "high_speed_kmh",
    "climb_fpm",
    "descent_fpm",
    "mean_alt",
    "top_alt",
    "path_km",
)


def classify_legs(
    positions: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> BacktestResult:
    """Backtest a random forest on speeds, vertical speeds, altitudes and path length.

    Predictions are null if no training leg has a known category.
    """
    legs = profile_legs(positions).where(F.col("positions") >= MIN_POSITIONS)
    legs = materialize(legs.select(*LEG_KEY, "category", *FEATURES).fillna(0.0))
    model = fit(
        legs.where((F.col("start_time") < cutoff) & F.col("category").isNotNull()),
        FEATURES,
        StringIndexer(inputCol="category", outputCol="label"),
        RandomForestClassifier(numTrees=20, maxDepth=7, seed=1),
    )

    test_df = legs.where(F.col("start_time") >= cutoff)
    if model:
        _, label_indexer, _ = model.stages
        test_df = model.transform(test_df)
        predicted = F.get(F.lit(label_indexer.labels), F.col("prediction").cast("int"))
    else:
        predicted = F.lit(None).cast("string")
    predictions, metrics = materialize_with_metrics(
        test_df.select(*LEG_KEY, "category", predicted.alias("predicted")),
        accuracy("predicted", "category").alias("accuracy"),
    )
    return BacktestResult(predictions, metrics, model)


def category_classifier(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify the legs of the archive's last day and report the accuracy on those with a known category."""
    return classify_legs(read_table(spark, data_dir, "aircraft_positions")).reported(
        "category classifier"
    )
