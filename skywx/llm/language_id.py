"""Language identification: predict the language whose character model gives a text the lowest cross-entropy.

Some labelled texts are initially held out to measure each language's cross-entropy on unseen text. This calibrates
both the confidence score and the threshold above which a text is rejected as an unknown language.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from skywx.llm.documents import sanitized_text
from skywx.llm.kneser_ney import (
    CharacterModel,
    count_ngrams,
    cross_entropies,
    estimate_discounted_probs,
    collect_models,
)
from skywx.llm.stored_models import StoredModels
from skywx.operators.columns import with_pushdown_barrier
from skywx.sources.workspace import materialize

UNDETERMINED = "und"
MAX_LANGUAGES = 1000
# One fold is held out for calibration. Duplicate texts share a fold, so they cannot leak into the training split.
_CALIBRATION_FOLDS = 10
_MIN_CALIBRATION_TEXTS = 5
# Below roughly this many symbols, sampling noise affects a text's cross-entropy more than topic and style do.
_NOISY_SYMBOLS = 200
_INVERSE_TEMPERATURES = [2 ** (step / 2) for step in range(-8, 7)]

Models = list[CharacterModel] | StoredModels


@dataclass(frozen=True)
class LanguageIdentifier:
    """A classifier with a model, a median cross-entropy and a tolerance above it (for long texts) per language."""

    languages: list[str]
    models: Models
    usual_bits: list[float]
    tolerances: list[float]
    sharpness: float

    def identify(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``lang_pred``, ``score``, ``cross_entropy`` (bits per symbol) and ``rejected`` per row.

        ``lang_pred`` is the language with the lowest cross-entropy over the full text, with ties broken by name.
        ``score`` is its posterior probability among the known languages, and ``rejected`` is true if the text exceeds
        that language's threshold. Texts that are null or have no letters are rejected as "und" with score 0, as are
        all texts if no model was trained. Duplicate rows each get a prediction, other columns are ignored, and empty
        input gives empty output.
        """
        scored = _with_model_scores(
            docs.select("doc_id", "text", _has_letter().alias("has_letter")),
            self.models,
        )
        min_bits = F.when(F.col("has_letter"), F.array_min("fit.bits"))
        best_index = (F.array_position("fit.bits", min_bits) - 1).cast("int")

        def get_for_prediction(values: list, element_type: str) -> Column:
            return F.get(F.lit(values).cast(f"array<{element_type}>"), best_index)

        threshold = (
            get_for_prediction(self.usual_bits, "double")
            + get_for_prediction(self.tolerances, "double") * _tolerance_scale()
        )
        return scored.select(
            "doc_id",
            F.coalesce(
                get_for_prediction(self.languages, "string"), F.lit(UNDETERMINED)
            ).alias("lang_pred"),
            F.coalesce(
                F.exp(_log_posterior(min_bits, F.lit(self.sharpness))), F.lit(0.0)
            ).alias("score"),
            min_bits.alias("cross_entropy"),
            F.coalesce(min_bits > threshold, F.lit(True)).alias("rejected"),
        )


def train_language_identifier(
    docs: DataFrame, false_rejection_rate: float = 0.01, max_ngrams: int = 4_000_000
) -> LanguageIdentifier:
    """Train on all rows that have a ``lang`` label and at least one letter in ``text``.

    Texts in a known language are rejected at about ``false_rejection_rate``, or never if the language has too few
    texts to calibrate. No text is sampled out and no n-grams are pruned. Models totalling up to ``max_ngrams`` n-grams
    are sent to every executor; larger ones stay in a table and are applied with joins, giving the same results.
    """
    labelled = docs.where(F.col("lang").isNotNull()).select(
        F.col("lang").cast("string"), sanitized_text().alias("text")
    )
    labels = sorted(
        row.lang
        for row in labelled.select("lang").distinct().limit(MAX_LANGUAGES + 1).collect()
    )
    if len(labels) > MAX_LANGUAGES:
        raise ValueError(f"the labels name more than {MAX_LANGUAGES} languages")
    lang_index = (
        F.array_position(F.lit(labels).cast("array<string>"), F.col("lang")) - 1
    )
    is_holdout = F.pmod(F.xxhash64("text"), F.lit(_CALIBRATION_FOLDS)) == 0
    texts = labelled.where(_has_letter())

    # For language n, model 2n excludes the holdout texts and model 2n + 1 includes them.
    counts = count_ngrams(
        texts.select((2 * lang_index + is_holdout.cast("int")).alias("model"), "text")
    )
    counts = counts.withColumn(
        "model", F.explode(F.sequence("model", F.col("model").bitwiseOR(1)))
    )
    counts = counts.groupBy("model", "gram").agg(F.sum("count").alias("count"))
    discounted_probs = materialize(estimate_discounted_probs(counts))
    model_sizes = dict(discounted_probs.groupBy("model").count().collect())

    def load_models(model_ids: list[int]) -> Models:
        model_probs = discounted_probs.where(F.col("model").isin(model_ids))
        if sum(model_sizes[n] for n in model_ids) > max_ngrams:
            return StoredModels(model_probs, model_ids, max_ngrams)
        models_by_id = collect_models(model_probs)
        return [models_by_id[n] for n in model_ids]

    trained_indices = [n for n in range(len(labels)) if 2 * n + 1 in model_sizes]
    languages = [labels[n] for n in trained_indices]
    calibration_models = load_models(
        [2 * n if 2 * n in model_sizes else 2 * n + 1 for n in trained_indices]
    )
    calibration = _calibrate(
        texts.where(is_holdout), languages, calibration_models, false_rejection_rate
    )
    return LanguageIdentifier(
        languages, load_models([2 * n + 1 for n in trained_indices]), *calibration
    )


def _calibrate(
    texts: DataFrame, languages: list[str], models: Models, false_rejection_rate: float
) -> tuple[list[float], list[float], float]:
    """Return each language's median cross-entropy and tolerance, and the inverse temperature that best fits the labels."""
    lang_index = (
        F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")).cast(
            "int"
        )
        - 1
    )
    scored = materialize(
        _with_model_scores(texts.select(lang_index.alias("place"), "text"), models)
    )
    true_lang_bits = F.get("fit.bits", F.col("place"))

    def compute_quantiles(value: Column, q: float, default: float) -> list[float]:
        has_enough_texts = F.count(value) >= _MIN_CALIBRATION_TEXTS
        quantiles = scored.groupBy("place").agg(
            F.when(has_enough_texts, F.percentile_approx(value, q)).alias("quantile")
        )
        quantile_by_lang = dict(quantiles.dropna().collect())
        return [
            quantile_by_lang.get(lang_index, default)
            for lang_index in range(len(languages))
        ]

    median_bits = compute_quantiles(true_lang_bits, 0.5, 0.0)
    excess_bits = (
        true_lang_bits - F.get(F.lit(median_bits).cast("array<double>"), F.col("place"))
    ) / _tolerance_scale()
    by_temperature = scored.withColumn(
        "sharpness", F.explode(F.lit(_INVERSE_TEMPERATURES))
    ).groupBy("sharpness")
    log_likelihood = F.sum(_log_posterior(true_lang_bits, F.col("sharpness"))).alias(
        "likelihood"
    )
    log_likelihoods = dict(by_temperature.agg(log_likelihood).dropna().collect())
    # The prior prevents overconfident scores when the holdout set has no hard examples.
    inverse_temperature = max(
        log_likelihoods,
        key=lambda candidate: log_likelihoods[candidate] - candidate,
        default=1.0,
    )
    return (
        median_bits,
        compute_quantiles(excess_bits, 1 - false_rejection_rate, float("inf")),
        inverse_temperature,
    )


def _with_model_scores(texts: DataFrame, models: Models) -> DataFrame:
    """Replace the ``text`` column with a ``fit`` struct of model scores."""
    if isinstance(models, StoredModels):
        return models.with_fit(texts)
    return with_pushdown_barrier(texts, fit=_model_scores(models)).drop("text")


def _model_scores(models: list[CharacterModel]) -> Column:
    """Return a struct of the text's cross-entropy under each model (``bits``) and its length (``symbols``)."""

    @F.arrow_udf("bits array<double>, symbols long")
    def score_texts(texts: pa.Array) -> pa.Array:
        bits, lengths = cross_entropies(texts, models)
        bits_by_text = pa.ListArray.from_arrays(
            np.arange(len(texts) + 1, dtype=np.int32) * len(models), bits.ravel()
        )
        return pa.StructArray.from_arrays(
            [bits_by_text, pa.array(lengths)], ["bits", "symbols"]
        )

    return score_texts(sanitized_text())


def _log_posterior(bits: Column, inverse_temperature: Column) -> Column:
    """Return the log posterior of the language with cross-entropy ``bits``.

    Symbols are not independent, so the evidence scales with the square root of the text length.
    """
    weight = inverse_temperature * F.sqrt("fit.symbols")
    min_bits = F.array_min("fit.bits")
    sum_exp = F.aggregate(
        "fit.bits",
        F.lit(0.0),
        lambda acc, model_bits: acc + F.exp((min_bits - model_bits) * weight),
    )
    return (min_bits - bits) * weight - F.log(sum_exp)


def _tolerance_scale() -> Column:
    return F.sqrt(1 + _NOISY_SYMBOLS / F.col("fit.symbols"))


def _has_letter() -> Column:
    return sanitized_text().rlike(r"\p{L}")
