"""One-hour-ahead weather forecasts for each city, based on its own historical readings."""

from collections.abc import Mapping
from datetime import datetime

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession, WindowSpec
from pyspark.sql import functions as F

from skywx.functions.times import DAY_S, HOUR_S, add_seconds
from skywx.models.training import (
    DEFAULT_CUTOFF,
    BacktestResult,
    fit,
    build_linear_regression,
    mean_absolute_error,
)
from skywx.operators.readings import READING_KEY, deduplicate_readings
from skywx.operators.sequences import with_bounded_window_columns
from skywx.rules import HIGH_WIND_KMH
from skywx.sources.tables import read_table
from skywx.sources.workspace import materialize, materialize_with_metrics

HORIZON_S = HOUR_S
# Largest plausible temperature change over the time spans that the forecast uses.
MAX_CHANGE_DEGREES = 7

_RECENT_OFFSETS_S = {
    f"before_{minutes}m": -60 * minutes for minutes in (15, 30, 45, 60, 90, 120)
}
_YESTERDAY_OFFSETS_S = {
    "yesterday_before": -DAY_S - HOUR_S,
    "yesterday": -DAY_S,
    "yesterday_after": -DAY_S + HORIZON_S,
}


def forecast_temperature(
    readings: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> BacktestResult:
    """Regress the next hour's temperature change on lags from the last two hours and the same hours a day earlier.

    If the current reading is a spike, it is replaced by the median of the last three before features are derived.
    """

    def plausible_delta(start_col: str, end_col: str) -> Column:
        delta = F.col(end_col) - F.col(start_col)
        return F.when(F.abs(delta) <= MAX_CHANGE_DEGREES, delta)

    last_three = F.slice(
        F.array_compact(F.array("temperatura", *_RECENT_OFFSETS_S)), 1, 3
    )
    features = {name: plausible_delta("level", name) for name in _RECENT_OFFSETS_S} | {
        name: plausible_delta("yesterday", name)
        for name in ("yesterday_before", "yesterday_after")
    }
    is_spike = plausible_delta("median", "temperatura").isNull()
    examples = materialize(
        _build_examples(
            readings, "temperatura", _RECENT_OFFSETS_S | _YESTERDAY_OFFSETS_S
        )
        .withColumn(
            "median",
            F.when(F.array_size(last_three) == 3, F.get(F.sort_array(last_three), 1)),
        )
        .withColumn(
            "level", F.coalesce(F.when(is_spike, F.col("median")), "temperatura")
        )
        .withColumns(
            {
                name: F.coalesce(feature, F.lit(0.0))
                for name, feature in features.items()
            }
        )
        .select(
            *READING_KEY,
            "temperatura",
            "actual",
            "level",
            plausible_delta("level", "actual").alias("change"),
            *features,
        )
    )
    model = fit(
        _filter_labelled_before(examples, cutoff).dropna(subset="change"),
        list(features),
        build_linear_regression("change"),
    )

    test_df = examples.where(F.col("weather_time") >= cutoff)
    test_df = (
        model.transform(test_df)
        if model
        else test_df.withColumn("prediction", F.lit(0.0))
    )
    predictions, metrics = materialize_with_metrics(
        test_df.select(
            *READING_KEY,
            "temperatura",
            "actual",
            (F.col("level") + F.col("prediction")).alias("predicted"),
        ),
        mean_absolute_error("predicted", "actual").alias("mean_error"),
        mean_absolute_error("temperatura", "actual").alias("no_change_error"),
    )
    return BacktestResult(predictions, metrics, model)


def temperature_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast temperature for the archive's last day and log the MAE alongside a persistence baseline."""
    return forecast_temperature(
        read_table(spark, data_dir, "weather_readings")
    ).reported("temperature forecast")


def forecast_high_wind(
    readings: DataFrame, cutoff: datetime = DEFAULT_CUTOFF
) -> BacktestResult:
    """Predict high wind one hour ahead using logistic regression on log wind speed and its recent changes.

    Evaluated by ROC AUC. Falls back to a persistence forecast if there is no training data.
    """

    def log_speed(name: str) -> Column:
        return F.log1p(F.abs(name))

    wind_speed = F.col("velocidad_viento")
    features = {"strength": log_speed("velocidad_viento")} | {
        name: F.coalesce(log_speed(name) - log_speed("velocidad_viento"), F.lit(0.0))
        for name in _RECENT_OFFSETS_S
    }
    examples = materialize(
        _build_examples(readings, "velocidad_viento", _RECENT_OFFSETS_S)
        .withColumns(features)
        .withColumn("label", (F.col("actual") >= HIGH_WIND_KMH).cast("double"))
    )
    classifier = LogisticRegression(
        family="binomial", regParam=1e-4, maxIter=30, tol=1e-4
    )
    model = fit(_filter_labelled_before(examples, cutoff), list(features), classifier)

    test_df = examples.where(F.col("weather_time") >= cutoff)
    if model:
        test_df = model.transform(test_df).withColumn(
            "probability", F.get(vector_to_array(F.col("probability")), 1)
        )
    else:
        test_df = test_df.withColumn(
            "probability", (wind_speed >= HIGH_WIND_KMH).cast("double")
        )
    scored, metrics = materialize_with_metrics(
        test_df.select(*READING_KEY, "label", "probability"),
        F.avg("label").alias("share"),
    )
    has_both_classes = 0 < (metrics["share"] or 0) < 1
    auc = (
        BinaryClassificationEvaluator(rawPredictionCol="probability").evaluate(scored)
        if has_both_classes
        else None
    )
    predictions = scored.select(
        *READING_KEY, (F.col("label") == 1).alias("high_wind"), "probability"
    )
    return BacktestResult(
        predictions, {"area_under_roc": auc, "high_wind_share": metrics["share"]}, model
    )


def high_wind_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast high wind for the archive's last day and log the ROC AUC."""
    return forecast_high_wind(read_table(spark, data_dir, "weather_readings")).reported(
        "high wind forecast"
    )


def _build_examples(
    readings: DataFrame, measure: str, offsets_s: Mapping[str, int]
) -> DataFrame:
    """Return readings that have an ``actual`` value one horizon ahead, with a nullable lag column per offset."""

    def offset_columns(window: WindowSpec) -> dict[str, Column]:
        offsets = {"actual": HORIZON_S, **offsets_s}
        return {
            name: F.first(measure).over(window.rangeBetween(offset, offset))
            for name, offset in offsets.items()
        }

    valid_readings = (
        deduplicate_readings(readings).select(*READING_KEY, measure).dropna()
    )
    lookback_s = -min(offsets_s.values())
    examples = with_bounded_window_columns(
        valid_readings,
        ["ciudad"],
        "weather_time",
        offset_columns,
        back_s=lookback_s,
        ahead_s=HORIZON_S,
    )
    return examples.where(F.col("actual").isNotNull())


def _filter_labelled_before(examples: DataFrame, cutoff: datetime) -> DataFrame:
    return examples.where(add_seconds(F.col("weather_time"), HORIZON_S) < cutoff)
