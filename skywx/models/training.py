"""Shared training and evaluation utilities for the predictive models."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.ml import Estimator, Pipeline, PipelineModel
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

DEFAULT_CUTOFF = datetime(2025, 3, 30, tzinfo=UTC)

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class BacktestResult:
    """Predictions and evaluation metrics for the period after the cutoff, plus the MLlib model if one was fitted."""

    predictions: DataFrame
    quality: dict[str, float | None]
    model: PipelineModel | None = None

    def reported(self, name: str) -> DataFrame:
        """Log the evaluation metrics and return the predictions."""
        log.info("%s after the cut-off: %s", name, self.quality)
        return self.predictions


def fit(
    train_df: DataFrame, feature_cols: Sequence[str], *stages: Estimator
) -> PipelineModel | None:
    """Fit the pipeline stages on the feature columns, or return ``None`` if the training set is empty."""
    if train_df.isEmpty():
        return None
    return Pipeline(
        stages=[
            VectorAssembler(inputCols=list(feature_cols), outputCol="features"),
            *stages,
        ]
    ).fit(train_df)


def build_linear_regression(label_col: str) -> LinearRegression:
    """Build a lightly regularized linear regression that uses the single-pass normal equation solver."""
    return LinearRegression(labelCol=label_col, solver="normal", regParam=1e-4)


def mean_absolute_error(prediction_col: str, label_col: str) -> Column:
    """Return an aggregate expression for the mean absolute error (MAE)."""
    return F.avg(F.abs(F.col(prediction_col) - F.col(label_col)))


def accuracy(prediction_col: str, label_col: str) -> Column:
    """Return an aggregate expression for accuracy, ignoring rows where either value is null."""
    return F.avg((F.col(prediction_col) == F.col(label_col)).cast("int"))
