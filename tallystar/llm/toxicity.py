"""Grade text toxicity using cumulative-link ordinal regression (McCullagh, 1980) on sparse word features.

A text's margin is the weighted sum of its features, and increasing thresholds map margins to grades:
``P(grade > k) = sigmoid(margin - thresholds[k])``. A feature is a word or a word prefix, such as ``idio*``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallystar.llm.batches import (
    to_list_array,
    lengths_to_offsets,
    pieces,
    concat_ranges,
    sanitize_text,
    with_computed_columns,
)
from tallystar.llm.fitting import minimise_adam, sigmoid
from tallystar.llm.near_duplicates import shingle_sets
from tallystar.llm.tables import bounded_sample
from tallystar.llm.words import Words
from tallystar.sources.scratch import materialize

#: Lengths of the word prefixes used as features, so that inflected forms can share a weight.
_STEM_LENGTHS = (3, 4, 5, 6, 7)
#: Minimum likelihood-ratio (G-test) statistic for a feature to be selected, corresponding to p = 0.0001.
_MIN_G_STATISTIC = 15.0


@dataclass(frozen=True)
class TrainingConfig:
    """Model training settings. ``max_examples`` bounds the data collected to the driver."""

    #: Maximum number of labelled documents to train on, sampled by id hash.
    max_examples: int = 20_000
    #: Number of grades to bucket the toxic examples into when the labels are binary.
    toxic_grades: int = 3
    #: L1 penalty, in log-likelihood per unit of weight. Keeps the weights of spurious features at 0.
    penalty: float = 0.3


@dataclass(frozen=True)
class SeverityModel:
    """The selected features (``cues``), their weights, and the thresholds between grades."""

    cues: list[str]
    weights: np.ndarray
    thresholds: np.ndarray


def fit_severity(
    documents: DataFrame, labels: DataFrame, config: TrainingConfig = TrainingConfig()
) -> SeverityModel:
    """Fit a severity model to ``labels``, which holds a ``doc_id`` and an integer ``grade`` (0 means clean).

    If the labels are binary, an initial model ranks the toxic examples by how much of their text is abusive, and
    the quantile buckets of that ranking become the grades. Near-duplicates count as one example, so that harmless
    words in a heavily duplicated text are not selected as features.

    Null or negative grades, null ids and ids with no matching document are ignored. A document with several grades
    takes the highest. If either clean or toxic examples are missing, the model predicts clean for every text.
    """
    examples = _sample_training_examples(documents, labels, config.max_examples)
    num_toxic, num_clean = examples.agg(
        F.expr("count_if(grade > 0)"), F.expr("count_if(grade = 0)")
    ).first()
    if not num_toxic or not num_clean:
        return SeverityModel([], np.empty(0), np.array([np.inf]))
    feature_names = _select_toxic_features(examples, num_toxic, num_clean)

    vectorized = with_computed_columns(
        examples,
        F.col("text"),
        "cues array<int>, rates array<float>",
        partial(_to_sparse_rows, cues=feature_names),
    )
    table = (
        vectorized.drop("text")
        .toArrow()
        .sort_by([("family", "ascending"), ("grade", "ascending")])
    )
    features = _SparseFeatures(
        pc.list_parent_indices(table["cues"]).to_numpy(),
        pc.list_flatten(table["cues"]).to_numpy(),
        pc.list_flatten(table["rates"]).to_numpy(),
        len(table),
    )
    grades = table["grade"].to_numpy().copy()
    weights, thresholds = _fit_ordinal(
        features, grades, len(feature_names), config.penalty
    )
    if grades.max() == 1 and config.toxic_grades > 1:
        margins = features.margins(weights)[grades > 0]
        quantiles = np.quantile(
            margins, np.arange(1, config.toxic_grades) / config.toxic_grades
        )
        grades[grades > 0] = 1 + np.searchsorted(quantiles, margins)
        weights, thresholds = _fit_ordinal(
            features, grades, len(feature_names), config.penalty
        )
    return SeverityModel(feature_names, weights, thresholds)


def grade_toxicity(
    documents: DataFrame,
    model: SeverityModel,
    toxic_threshold: float = 0.5,
    text_col: str = "text",
) -> DataFrame:
    """Add ``expected_severity``, median ``grade``, ``toxic_probability`` and a ``toxic`` flag to each document.

    ``toxic`` is true when ``P(grade > 0)`` is at least ``toxic_threshold``. Null or empty text is scored as having
    no features. Each row is scored in full and independently, without a shuffle. Existing columns with these four
    names are overwritten; other columns are unchanged.
    """

    def score_batch(texts: pa.Array) -> tuple[np.ndarray, ...]:
        prob_above = sigmoid(
            _SparseFeatures.of(texts, model.cues).margins(model.weights)[:, None]
            - model.thresholds
        )
        return (
            prob_above.sum(axis=1),
            (prob_above >= 0.5).sum(axis=1),
            prob_above[:, 0],
            prob_above[:, 0] >= toxic_threshold,
        )

    output_schema = (
        "expected_severity double, grade int, toxic_probability double, toxic boolean"
    )
    return with_computed_columns(
        documents, sanitize_text(text_col), output_schema, score_batch
    )


@dataclass(frozen=True)
class _SparseFeatures:
    """Sparse text-by-feature matrix in coordinate (COO) format, sorted by text index."""

    texts: np.ndarray
    cues: np.ndarray
    rates: np.ndarray
    size: int

    @classmethod
    def of(cls, texts: pa.Array, cues: list[str]) -> _SparseFeatures:
        words = Words.split(texts)
        word_ids, features = _word_features(words.vocabulary)
        feature_ids = (
            pc.index_in(features, pa.array(cues, features.type))
            .fill_null(-1)
            .to_numpy()
        )
        rows, columns, counts = _count_per_text(
            words, word_ids[feature_ids >= 0], feature_ids[feature_ids >= 0]
        )
        # Scale by the square root of length, so one word cannot flag a long document and padding cannot hide abuse.
        return cls(
            rows, columns, counts / np.sqrt(1 + words.counts[rows] / 100), len(texts)
        )

    def margins(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(
            self.texts, self.rates * weights[self.cues], self.size
        ).astype(float)


def _word_features(vocabulary: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """Return parallel arrays of word ids and their features. Words are split on punctuation, which is dropped."""
    parts = pc.split_pattern_regex(
        pc.utf8_lower(vocabulary.cast(pa.string())), r"[^\pL\pM\pN]+"
    )
    terms = parts.flatten()
    parent_indices = pc.list_parent_indices(parts).to_numpy()
    lengths = pc.utf8_length(terms).to_numpy()
    word_ids = [parent_indices[lengths > 0]]
    features = [terms.filter(lengths > 0)]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(terms.filter(lengths > length), 0, length)
        word_ids.append(parent_indices[lengths > length])
        features.append(pc.binary_join_element_wise(stems, "*", ""))
    return np.concatenate(word_ids), pa.concat_arrays(features)


def _count_per_text(
    words: Words, word_ids: np.ndarray, feature_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return parallel arrays of text indices, feature ids and occurrence counts, given a word-to-feature mapping."""
    per_word = np.bincount(word_ids, minlength=len(words.vocabulary))
    per_token = per_word[words.ids]
    token_features = feature_ids[np.argsort(word_ids, kind="stable")][
        concat_ranges(lengths_to_offsets(per_word)[words.ids], per_token)
    ]
    packed_keys, counts = np.unique(
        np.repeat(words.texts, per_token) << 32 | token_features, return_counts=True
    )
    return packed_keys >> 32, (packed_keys & 0xFFFFFFFF).astype(np.int32), counts


def _to_sparse_rows(texts: pa.Array, cues: list[str]) -> tuple[pa.Array, pa.Array]:
    features = _SparseFeatures.of(texts, cues)
    lengths = np.bincount(features.texts, minlength=features.size)
    return to_list_array(features.cues, lengths), to_list_array(
        features.rates.astype(np.float32), lengths
    )


def _near_duplicate_keys(texts: pa.Array) -> list[np.ndarray]:
    """Sum each text's two smallest shingle hashes to get a key that near-duplicates are likely to share."""
    return [
        np.array(
            [shingles[:2].sum() for shingles in shingle_sets(texts, 2)], np.uint64
        ).view(np.int64)
    ]


def _sample_training_examples(
    documents: DataFrame, labels: DataFrame, limit: int
) -> DataFrame:
    max_grades = (
        labels.filter("grade >= 0 AND doc_id IS NOT NULL")
        .groupBy("doc_id")
        .agg(F.expr("int(max(grade)) AS grade"))
    )
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    sampled = texts.join(
        F.broadcast(bounded_sample(max_grades, limit, "doc_id")), "doc_id"
    )
    duplicate_groups = with_computed_columns(
        sampled, F.col("text"), "family long", _near_duplicate_keys
    ).groupBy("family", "grade")
    return materialize(duplicate_groups.agg(F.min("text").alias("text")), "examples")


def _document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in pieces(batch["text"]):
            words = Words.split(batch["text"][chunk])
            word_ids, features = _word_features(words.vocabulary)
            features = features.dictionary_encode()
            text_indices, feature_ids, _ = _count_per_text(
                words, word_ids, features.indices.to_numpy()
            )
            is_toxic = batch["grade"][chunk].to_numpy()[text_indices] > 0
            toxic_counts = np.bincount(
                feature_ids[is_toxic], minlength=len(features.dictionary)
            )
            yield pa.record_batch(
                {
                    "feature": features.dictionary,
                    "toxic": toxic_counts,
                    "clean": np.bincount(feature_ids) - toxic_counts,
                }
            )


def _select_toxic_features(
    examples: DataFrame, num_toxic: int, num_clean: int
) -> list[str]:
    """Select the features that are over-represented in toxic examples, using the G-test of independence."""
    partial_counts = examples.mapInArrow(
        _document_frequencies, "feature string, toxic long, clean long"
    )
    totals = partial_counts.groupBy("feature").agg(
        F.sum("toxic").alias("toxic"), F.sum("clean").alias("clean")
    )
    pooled_rate = (F.col("toxic") + F.col("clean")) / (num_toxic + num_clean)
    contingency_cells = [
        (F.col("toxic"), num_toxic * pooled_rate),
        (F.col("clean"), num_clean * pooled_rate),
        (num_toxic - F.col("toxic"), num_toxic * (1 - pooled_rate)),
        (num_clean - F.col("clean"), num_clean * (1 - pooled_rate)),
    ]
    g_statistic = 2 * sum(
        F.when(observed > 0, observed * F.log(observed / expected)).otherwise(0)
        for observed, expected in contingency_cells
    )
    candidates = totals.filter(
        F.col("toxic") * num_clean > 2 * F.col("clean") * num_toxic
    ).withColumn("evidence", g_statistic)
    significant = candidates.filter(F.col("evidence") >= _MIN_G_STATISTIC).orderBy(
        F.desc("evidence"), "feature"
    )
    return [row.feature for row in significant.collect()]


def _fit_ordinal(
    features: _SparseFeatures, grades: np.ndarray, cues: int, penalty: float
) -> tuple[np.ndarray, np.ndarray]:
    """Fit non-negative weights and increasing thresholds by penalised maximum likelihood.

    If toxic and clean examples are perfectly separable, many solutions fit, and the L1 penalty keeps only the few
    features needed for the training set. In that case the model is refitted with an extra weight shared by all
    features absent from clean examples, so that text containing only the dropped features is not scored as clean.
    """
    num_thresholds = int(grades.max())

    def gradient(params: np.ndarray) -> np.ndarray:
        weights = params[:cues]
        bounds = np.concatenate([[-np.inf], np.cumsum(params[cues:]), [np.inf]])
        margins = features.margins(weights)
        prob_below = sigmoid(bounds[grades] - margins)
        prob_above = sigmoid(margins - bounds[grades + 1])
        gap_term = 1 / np.expm1(np.minimum(np.diff(bounds), 50))[grades]
        weight_grad = np.bincount(
            features.cues,
            features.rates * (prob_above - prob_below)[features.texts],
            cues,
        )
        bound_grad = np.bincount(
            grades, prob_below + gap_term, num_thresholds + 2
        ) - np.bincount(grades + 1, prob_above + gap_term)
        return np.concatenate(
            [weight_grad + penalty, np.cumsum(bound_grad[num_thresholds:0:-1])[::-1]]
        )

    # Fit the thresholds as a first value plus positive increments to keep them ordered.
    min_params = np.concatenate(
        [np.zeros(cues), [-np.inf], np.full(num_thresholds - 1, 0.01)]
    )
    initial_params = np.concatenate([np.zeros(cues), np.ones(num_thresholds)])
    fitted = minimise_adam(gradient, initial_params, 400, 0.2, min_params)
    margins = features.margins(fitted[:cues])
    if margins[grades > 0].min() > margins[grades == 0].max():
        toxic_only = np.bincount(features.cues, grades[features.texts] == 0, cues) == 0
        fitted = _fit_with_shared_weight(
            gradient,
            initial_params,
            min_params,
            np.pad(toxic_only, (0, num_thresholds)),
            penalty,
        )
    return fitted[:cues], np.cumsum(fitted[cues:])


def _fit_with_shared_weight(
    gradient: Callable[[np.ndarray], np.ndarray],
    initial_params: np.ndarray,
    min_params: np.ndarray,
    shared_mask: np.ndarray,
    penalty: float,
) -> np.ndarray:
    """Fit the parameters with a shared weight, penalised only once, added to those in ``shared_mask``."""

    def augmented_gradient(params: np.ndarray) -> np.ndarray:
        grad = gradient(params[:-1] + params[-1] * shared_mask)
        return np.append(grad, (grad[shared_mask] - penalty).sum() + penalty)

    fitted = np.append(initial_params, 0)
    # Large initial gradients on the shared weight make Adam overshoot and stall; one restart reaches the minimum.
    for _ in range(2):
        fitted = minimise_adam(
            augmented_gradient, fitted, 400, 0.2, np.append(min_params, 0)
        )
    return fitted[:-1] + fitted[-1] * shared_mask
