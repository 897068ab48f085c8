"""Scores text quality with a positive-unlabelled (PU) classifier trained only on trusted and unlabelled texts.

Unlabelled text is a mixture of positives (good) and negatives (bad). Given the class prior, the negative risk can
be estimated as the risk on the mixture minus the positives' contribution. The model minimises the resulting
non-negative PU risk, which clamps that estimate at zero (Kiryo, Niu, du Plessis and Sugiyama, NeurIPS 2017).
"""

from __future__ import annotations

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import to_list_array, sanitize_text, with_computed_columns
from tallystar.llm.feature_table import FeatureTable
from tallystar.llm.fitting import Risk, minimise_newton, sigmoid
from tallystar.llm.tables import bounded_sample
from tallystar.llm.words import Words
from tallystar.sources.scratch import materialize

#: Character classes whose relative frequencies are features. All other bytes form one additional class.
_CHARACTER_KINDS = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " ",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'-()",
    "|/\\",
    "<>[]{}=_",
    "#$%&*+@^`~",
)
_MAX_WORD_LENGTH = 14
_WORD_BUCKETS = 64
_NUM_STATISTICS = len(_CHARACTER_KINDS) + 1 + _MAX_WORD_LENGTH + 4
_NUM_FEATURES = _NUM_STATISTICS + _WORD_BUCKETS
_FOLDS = (slice(0, None, 2), slice(1, None, 2))


@dataclass(frozen=True)
class QualityModel:
    """A logistic regression model over each feature's scaled deviation above or below its median."""

    centre: np.ndarray
    scale: np.ndarray
    weights: np.ndarray
    #: The class prior: the estimated fraction of unlabelled texts that are good.
    prior: float

    def scores(self, features: np.ndarray) -> np.ndarray:
        return sigmoid(
            (_inputs(features, self.centre, self.scale) * self.weights).sum(axis=1)
        )


def fit_quality(
    documents: DataFrame,
    trusted: DataFrame,
    max_examples: int = 10_000,
    prior: float | None = None,
) -> QualityModel:
    """Fit a quality classifier on ``documents``, using the ``trusted`` ids (``doc_id``) as positive examples.

    At most ``max_examples`` trusted documents are sampled by id hash; only their fixed-length features are collected
    to the driver. Every document counts as unlabelled: the feature medians and spreads, the prior and the risk are
    aggregated over all of them. The ``prior``, the fraction of good texts, is estimated unless given.
    Null ids and ids without a document are ignored, and ids are deduplicated. If there are no trusted documents,
    the model scores every text 0.5.
    """

    def extract_features(df: DataFrame) -> DataFrame:
        return with_computed_columns(
            df, sanitize_text("text"), "features array<float>", _feature_lists
        ).drop("text")

    texts = documents.select("doc_id", "text").dropna(subset="doc_id")
    trusted_ids = trusted.select("doc_id").dropna()
    sampled_ids = bounded_sample(
        trusted_ids.distinct(),
        max_examples,
        "doc_id",
        seed=1,
        about=trusted_ids.count(),
    )
    examples = materialize(
        extract_features(texts.join(F.broadcast(sampled_ids), "doc_id")), "examples"
    )
    table = (
        examples.groupBy("doc_id")
        .agg(F.min("features").alias("features"))
        .toArrow()
        .sort_by("doc_id")
    )
    features = (
        pc.list_flatten(table["features"]).to_numpy().reshape(len(table), _NUM_FEATURES)
    )
    return fit_to_features(
        features,
        FeatureTable(extract_features(texts), _NUM_FEATURES, about=texts.count()),
        prior,
    )


def score_quality(
    documents: DataFrame, model: QualityModel, text_column: str = "text"
) -> DataFrame:
    """Add ``score``, the probability from 0 to 1 that the text as a whole is good. It depends only on the text.

    Null text is scored as an empty string. Rows are scored independently, without a shuffle. Other columns are
    preserved, except that an existing ``score`` column is replaced.
    """

    def score_batch(texts: pa.Array) -> list[np.ndarray]:
        return [model.scores(text_features(texts))]

    return with_computed_columns(
        documents, sanitize_text(text_column), "score double", score_batch
    )


def text_features(texts: pa.Array) -> np.ndarray:
    """Return one feature row per text, from its character class, word length, repetition and hashed word frequencies."""
    words, num_texts = Words.split(texts), len(texts)
    word_counts = np.maximum(words.counts, 1)[:, None]

    def histogram(
        text_indices: np.ndarray, bins: np.ndarray, num_bins: int
    ) -> np.ndarray:
        return np.bincount(
            text_indices * num_bins + bins, minlength=num_texts * num_bins
        ).reshape(num_texts, num_bins)

    byte_counts = pc.binary_length(texts).to_numpy()
    data = np.frombuffer(b"".join(texts.cast(pa.binary()).to_pylist()), np.uint8)
    byte_histogram = histogram(np.repeat(np.arange(num_texts), byte_counts), data, 256)
    class_counts = np.column_stack(
        [
            byte_histogram[:, list(chars.encode())].sum(axis=1)
            for chars in _CHARACTER_KINDS
        ]
    )
    class_counts = np.column_stack(
        [class_counts, byte_counts - class_counts.sum(axis=1)]
    )

    length_bins = (
        np.minimum(pc.utf8_length(words.vocabulary).to_numpy(), _MAX_WORD_LENGTH)[
            words.ids
        ]
        - 1
    )
    text_word_keys = words.texts << 32 | words.ids
    unique_keys, key_counts = np.unique(text_word_keys, return_counts=True)
    max_repeats = np.zeros(num_texts, np.int64)
    np.maximum.at(max_repeats, unique_keys >> 32, key_counts - 1)
    repetition_counts = [
        words.counts - np.bincount(unique_keys >> 32, minlength=num_texts),
        np.bincount(
            words.texts[1:][text_word_keys[1:] == text_word_keys[:-1]],
            minlength=num_texts,
        ),
        max_repeats,
    ]
    buckets = (words.hashes() % np.uint64(_WORD_BUCKETS)).astype(np.int64)
    frequencies = [
        class_counts / np.maximum(byte_counts, 1)[:, None],
        histogram(words.texts, length_bins, _MAX_WORD_LENGTH) / word_counts,
        np.column_stack(repetition_counts) / word_counts,
        1 / word_counts,
        histogram(words.texts, buckets, _WORD_BUCKETS) / word_counts,
    ]
    return np.sqrt(np.hstack(frequencies)).astype(np.float32)


def fit_to_features(
    trusted: np.ndarray, unlabelled: FeatureTable, prior: float | None = None
) -> QualityModel:
    """Fit the model to the :func:`text_features` of trusted and unlabelled texts."""
    num_features = trusted.shape[1]
    if not len(trusted) or not unlabelled.count:
        return QualityModel(
            np.zeros(num_features),
            np.ones(num_features),
            np.zeros(2 * num_features + 1),
            0.5,
        )
    centre = unlabelled.medians()
    scale = unlabelled.spreads() + np.float32(0.01)
    # Downweight the many noisy hash buckets so that together they count for no more than a few of the statistics.
    scale[_NUM_STATISTICS:] *= 3
    positives = _inputs(trusted, centre, scale).astype(float)
    mixture = _UnlabelledInputs(unlabelled, centre, scale)
    prior = _estimate_prior(positives, mixture) if prior is None else prior

    def compute_risks(weights: np.ndarray) -> tuple[Risk, Risk]:
        positive_risk = _weight_penalty(weights, len(positives)).plus(
            _logistic_risk(positives, weights, good=True), prior
        )
        negative_risk = mixture.risk(weights).plus(
            _logistic_risk(positives, weights, good=False), -prior
        )
        # The larger of these is the total risk with the negative-class risk clamped at zero.
        return positive_risk, positive_risk.plus(negative_risk)

    return QualityModel(
        centre,
        scale,
        minimise_newton(compute_risks, np.zeros(positives.shape[1])),
        prior,
    )


@dataclass(frozen=True)
class _UnlabelledInputs:
    """The model inputs for all unlabelled texts. Each method call makes one pass over the stored features."""

    table: FeatureTable
    centre: np.ndarray
    scale: np.ndarray

    def risk(self, weights: np.ndarray, rows: slice = slice(None)) -> Risk:
        """Return the logistic risk with the texts labelled negative, optionally using only ``rows`` of each block."""
        centre = self.centre
        scale = self.scale
        dim = len(weights)

        def sum_risk_terms(features: np.ndarray) -> np.ndarray:
            inputs = _inputs(features[rows], centre, scale).astype(float)
            loss, gradient, hessian = _logistic_risk(inputs, weights, good=False)
            return len(inputs) * np.concatenate(
                [[1, loss], gradient, hessian[np.triu_indices(dim)]]
            )

        means = self.table.means(sum_risk_terms, 2 + dim + dim * (dim + 1) // 2)
        upper_hessian = np.zeros((dim, dim))
        means /= means[0] or 1
        upper_hessian[np.triu_indices(dim)] = means[2 + dim :]
        return Risk(
            means[1], means[2 : 2 + dim], upper_hessian + np.triu(upper_hessian, 1).T
        )

    def shares_from(
        self, thresholds: np.ndarray, fold_weights: list[np.ndarray]
    ) -> np.ndarray:
        """Return the fraction of texts with :func:`_held_out_margins` at or above each of the ascending thresholds."""
        centre, scale = self.centre, self.scale

        def count_per_bin(features: np.ndarray) -> np.ndarray:
            margins = _held_out_margins(
                _inputs(features, centre, scale).astype(float), fold_weights
            )
            return np.bincount(
                np.searchsorted(thresholds, margins, side="right"),
                minlength=len(thresholds) + 1,
            )

        return (
            1
            - self.table.totals(count_per_bin, len(thresholds) + 1).cumsum()[:-1]
            / self.table.count
        )


def _feature_lists(texts: pa.Array) -> list[pa.Array]:
    features = text_features(texts)
    return [to_list_array(features.ravel(), np.full(len(features), features.shape[1]))]


def _inputs(features: np.ndarray, centre: np.ndarray, scale: np.ndarray) -> np.ndarray:
    deviations = np.clip((features - centre) / scale, -6, 6)
    intercept = np.ones((len(features), 1), np.float32)
    return np.hstack([intercept, np.maximum(deviations, 0), np.maximum(-deviations, 0)])


def _margins(inputs: np.ndarray, weights: np.ndarray) -> np.ndarray:
    return np.einsum("ij,j->i", inputs, weights.astype(inputs.dtype))


def _logistic_risk(inputs: np.ndarray, weights: np.ndarray, good: bool) -> Risk:
    """Return the mean logistic loss with all texts labelled positive if ``good``, otherwise negative."""
    sign = -1 if good else 1
    count = max(len(inputs), 1)
    margins = sign * _margins(inputs, weights)
    error_probs = sigmoid(margins)
    weighted = inputs * np.sqrt(error_probs * (1 - error_probs))[:, None]
    gradient = sign * np.einsum("ij,i->j", inputs, error_probs)
    return Risk(
        np.logaddexp(0, margins).sum() / count,
        gradient / count,
        weighted.T @ weighted / count,
    )


def _weight_penalty(weights: np.ndarray, num_examples: int) -> Risk:
    """Return an L2 penalty on all weights except the intercept. Its strength decays with the number of examples."""
    strengths = np.append(0, np.full(len(weights) - 1, 0.5 / np.sqrt(num_examples)))
    return Risk(strengths @ weights**2 / 2, strengths * weights, np.diag(strengths))


def _estimate_prior(positives: np.ndarray, mixture: _UnlabelledInputs) -> float:
    """Estimate the fraction of positives in the mixture by best-bin estimation (Garg et al., NeurIPS 2021).

    A trusted-versus-unlabelled classifier scores held-out texts. Above a threshold that no negative reaches, the
    mixture's fraction is the prior times the trusted fraction. The threshold with the tightest bound is used.
    The estimate is lowered by about one standard error, since too high a prior admits whole categories of bad text.
    """
    if min(len(positives), mixture.table.count) < 2:
        return 0.5
    first_weights = _fit_fold_classifier(
        positives, mixture, _FOLDS[0], np.zeros(positives.shape[1])
    )
    # The risk has a unique minimum, so warm-starting from the first fold saves passes without changing the result.
    fold_weights = [
        first_weights,
        _fit_fold_classifier(positives, mixture, _FOLDS[1], first_weights),
    ]
    margins = np.sort(_held_out_margins(positives, fold_weights))
    positive_tail = 1 - np.searchsorted(margins, margins) / len(margins)
    mixture_tail = mixture.shares_from(margins, fold_weights)
    best = np.argmin(
        (mixture_tail + len(margins) ** -0.5 + mixture.table.count**-0.5)
        / positive_tail
    )
    return float(
        np.clip(
            mixture_tail[best] / positive_tail[best] * (1 - (2 * len(margins)) ** -0.5),
            0.01,
            0.99,
        )
    )


def _fit_fold_classifier(
    positives: np.ndarray,
    mixture: _UnlabelledInputs,
    fold: slice,
    initial_weights: np.ndarray,
) -> np.ndarray:
    def compute_risks(weights: np.ndarray) -> tuple[Risk]:
        positive_risk = _logistic_risk(positives[fold], weights, good=True)
        return (
            mixture.risk(weights, fold)
            .plus(positive_risk)
            .plus(_weight_penalty(weights, len(positives[fold]))),
        )

    return minimise_newton(compute_risks, initial_weights)


def _held_out_margins(inputs: np.ndarray, fold_weights: list[np.ndarray]) -> np.ndarray:
    """Return out-of-fold margins, scoring each fold with the weights fitted on the other."""
    return np.concatenate(
        [
            _margins(inputs[fold], weights)
            for fold, weights in zip(_FOLDS[::-1], fold_weights)
        ]
    )
