"""Shared text classifier utilities: bounded training samples, naive Bayes log-count ratios and distributed scoring."""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.arrays import sorted_distinct
from skywx.llm.documents import sanitized_text
from skywx.llm.solvers import sigmoid
from skywx.sources.workspace import materialize

FEATURE_BITS = 22
# Minimum G-test statistic for feature selection, corresponding to a p-value of about 1e-4.
MIN_EVIDENCE = 15.0
# The top MIN_FEATURES are selected even below that threshold, so the model can still learn from few labels.
MIN_FEATURES, MAX_FEATURES = 256, 2**16
_SMOOTHING_ROWS = 2

# Maps a text to its feature indices, as returned by ``to_feature_indices``.
Featurizer = Callable[[str], np.ndarray]


@dataclass(frozen=True)
class SampleLimits:
    """Size limits for the training sample. Whole labelled texts are sampled by hash until either limit is reached."""

    rows: int = 20_000
    characters: int = 24_000_000


class TrainingSet(NamedTuple):
    """The selected ``features`` and their log-count ``ratios``, with each text's label and indices into that list."""

    features: np.ndarray
    ratios: np.ndarray
    rows: list[np.ndarray]
    labels: np.ndarray


@dataclass(frozen=True)
class TextClassifier:
    """A linear model whose log odds are ``bias`` plus the ``weights`` of the ``features`` present in a text."""

    featurizer: Featurizer
    features: np.ndarray
    weights: np.ndarray
    bias: float

    def probability(self) -> Column:
        """Return the probability of label 1 for each row's full ``text``. Null texts are scored as empty strings."""

        @F.arrow_udf("double")
        def score(texts: pa.Array) -> pa.Array:
            weights = np.zeros(2**FEATURE_BITS, np.float32)
            weights[self.features] = self.weights
            weight_sums = [
                weights.take(self.featurizer(text.as_py())).sum(dtype=np.float64)
                for text in texts
            ]
            return pa.array(sigmoid(np.array(weight_sums) + self.bias))

        return score(sanitized_text())


def to_feature_indices(hashes: list[np.ndarray]) -> np.ndarray:
    """Map 64-bit hashes to sorted, distinct feature indices (the hashing trick)."""
    return sorted_distinct(
        (np.concatenate(hashes) >> np.uint64(64 - FEATURE_BITS)).astype(np.int32)
    )


def build_training_set(
    docs: DataFrame, labels: DataFrame, featurizer: Featurizer, limits: SampleLimits
) -> TrainingSet:
    """Featurize a labelled sample and collect it to the driver, keeping only the discriminative features."""

    @F.arrow_udf("array<int>")
    def featurize(texts: pa.Array) -> pa.Array:
        return pa.array(
            [featurizer(text.as_py()) for text in texts], pa.list_(pa.int32())
        )

    sample_df = materialize(
        sample_labelled_docs(docs, labels, limits).select(
            "draw", "label", featurize("text").alias("row")
        )
    )
    features, ratios = _select_features(sample_df)

    @F.arrow_udf("array<int>")
    def reindex_features(rows: pa.Array) -> pa.Array:
        index_lookup = np.full(2**FEATURE_BITS, -1, np.int32)
        index_lookup[features] = np.arange(len(features))
        reindexed_rows = (index_lookup[row.values.to_numpy()] for row in rows)
        return pa.array([row[row >= 0] for row in reindexed_rows], pa.list_(pa.int32()))

    table = (
        sample_df.withColumn("row", reindex_features("row")).toArrow().sort_by("draw")
    )
    return TrainingSet(
        features,
        ratios,
        [row.values.to_numpy() for row in table["row"]],
        table["label"].to_numpy(),
    )


def sample_labelled_docs(
    docs: DataFrame, labels: DataFrame, limits: SampleLimits
) -> DataFrame:
    """Sample ``text`` and ``label`` from the rows with the lowest ID hash (``draw``), independently of partitioning.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels that are null, are not 0 or 1, or have no matching document
    are ignored. Conflicting labels resolve to 1, and duplicate rows are dropped.
    """
    valid_df = labels.select("doc_id", F.col("label").try_cast("int")).where(
        F.col("label").isin(0, 1)
    )
    matched_df = (
        valid_df.groupBy("doc_id")
        .agg(F.max("label").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id")
    )
    sample_key = F.xxhash64("doc_id").alias("draw")
    sampled_df = F.broadcast(
        matched_df.select("*", sample_key).orderBy("draw").limit(limits.rows)
    )
    texts_df = (
        docs.select("doc_id", sanitized_text().alias("text"))
        .join(sampled_df, "doc_id")
        .withColumn("size", F.length("text"))
    )
    texts_df = materialize(
        texts_df.where(F.col("size") <= limits.characters).distinct()
    )

    sizes = (
        texts_df.groupBy("draw")
        .agg(F.count("*").alias("rows"), F.sum("size").alias("size"))
        .toArrow()
        .sort_by("draw")
    )
    within_limits = (np.cumsum(sizes["rows"]) <= limits.rows) & (
        np.cumsum(sizes["size"]) <= limits.characters
    )
    return (
        texts_df
        if within_limits.all()
        else texts_df.where(
            F.col("draw") < sizes["draw"][within_limits.argmin()].as_py()
        )
    )


def _select_features(sample_df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Select features by G-test and return them with their log-count ratios of class 1 to class 0.

    Smoothing is proportional to class size, so rare features are not biased towards the minority class.
    """
    class_stats = (
        sample_df.groupBy("label")
        .agg(F.count("*").alias("rows"), F.sum(F.size("row")).alias("features"))
        .collect()
    )
    if len(class_stats) < 2:
        return np.zeros(0, np.int32), np.zeros(0)
    total_rows = sum(row.rows for row in class_stats)
    total_features = sum(row.features + 1 for row in class_stats)
    g_statistic, log_ratio = F.lit(0.0), F.lit(0.0)
    for label, num_rows, num_features in sorted(class_stats):
        count = F.count_if(F.col("label") == label)
        g_statistic += (
            2
            * count
            * F.log(
                F.greatest(count, F.lit(1)) / (F.count("*") * (num_rows / total_rows))
            )
        )
        log_ratio += (1 if label else -1) * F.log(
            count / (num_features + 1) + _SMOOTHING_ROWS / total_features
        )

    feature_stats = sample_df.select(
        "label", F.explode("row").alias("feature")
    ).groupBy("feature")
    feature_stats = feature_stats.agg(
        g_statistic.alias("evidence"), log_ratio.alias("ratio")
    )
    top_features = (
        feature_stats.orderBy(F.desc("evidence"), "feature")
        .limit(MAX_FEATURES)
        .toArrow()
    )
    top_features = top_features[
        : max(
            MIN_FEATURES,
            int((top_features["evidence"].to_numpy() >= MIN_EVIDENCE).sum()),
        )
    ]
    return top_features["feature"].to_numpy(), top_features["ratio"].to_numpy()
