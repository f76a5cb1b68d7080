"""A quality classifier: a linear support vector machine (SVM) on naive Bayes features (Wang and Manning 2012).

The binary features are word unigrams and bigrams, word shape unigrams to trigrams, and a few short-text indicators.
Word shapes detect all caps, symbol runs and repeated words even in unseen vocabulary. Each feature is scaled by its
class log-count ratio, and the hinge loss is minimised by dual coordinate descent (Hsieh et al. 2008).
"""

from __future__ import annotations

import sys
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ratinglab.llm.frames import annotate
from ratinglab.llm.text import (
    offsets_to_segment_ids,
    run_starts,
    hashes_to_slots,
    split_on_whitespace,
)
from ratinglab.llm.training import (
    collect_in_order,
    count_features,
    counts_by_class,
    flatten_list_column,
    labelled_texts,
    sigmoid,
    training_sample,
)
from ratinglab.matrix.arrays import splitmix_hash

_SHAPE_SLOTS = 1 << 16
_MAX_SHAPE_LENGTH = 4
# A text gets one indicator feature, in the first slots, for each of these word counts that it falls below.
_SHORT_TEXT_THRESHOLDS = (4, 8, 16, 32)
# Calibration uses out-of-fold margins: each fold is scored by a model trained on the other folds.
_CALIBRATION_FOLDS = 3
# Coordinate descent stops when all projected gradients are below this tolerance.
_TOLERANCE = 0.1


@dataclass(frozen=True)
class QualityModel:
    """A linear model: the log odds of good quality are the bias plus the weights of a text's distinct feature slots."""

    weights: np.ndarray
    bias: float


def fit_quality(
    docs: DataFrame,
    labels: DataFrame,
    word_slots: int = 1 << 20,
    max_docs: int = 20_000,
    max_chars: int = 30_000_000,
    cost: float = 0.1,
    smoothing: float = 1.0,
) -> QualityModel:
    """Train the classifier on the documents that have a label in (doc_id, label), where 1 is good and 0 is bad.

    The log-count ratios come from Spark counts over all labelled documents, in a fixed number of hash slots. The SVM
    is fitted on a ``training_sample`` of up to ``max_docs`` whole texts and ``max_chars`` characters, which skips very
    long texts that would dominate the sample. Platt scaling converts the margins to probabilities. Training features
    are scaled by leave-one-out ratios, because a text's rare n-grams would otherwise leak its label.

    Null labels are ignored, and a document with conflicting labels counts as good. With a single class, all scores are
    biased towards it, and with no labels every score is 0.5.
    """
    n_slots = word_slots + _SHAPE_SLOTS
    table = counts_by_class(
        count_features(labelled_texts(docs, labels), partial(_Featurizer, word_slots))
    ).toArrow()
    counts = np.zeros((2, n_slots))
    counts[:, table["feature"].to_numpy()] = (
        table["negatives"].to_numpy(),
        table["positives"].to_numpy(),
    )

    def init_task():
        featurize = _Featurizer(word_slots)

        def to_feature_lists(texts: pa.Array) -> list[pa.Array]:
            text_ids, features = featurize(texts)
            return [
                pa.ListArray.from_arrays(
                    np.searchsorted(text_ids, np.arange(len(texts) + 1)), features
                )
            ]

        return to_feature_lists

    sample = training_sample(docs, labels, max_docs, max_chars)
    examples = collect_in_order(annotate(sample, init_task, "features array<int>"))
    features, offsets = flatten_list_column(examples["features"])
    signs = np.where(examples["label"].to_numpy() == 1, 1.0, -1.0)
    loo_ratios = {
        sign: log_count_ratios(counts, smoothing, leave_out=(sign < 0, sign > 0))
        for sign in (-1, 1)
    }
    rows = [
        (slots, loo_ratios[sign][slots])
        for slots, sign in zip(np.split(features, offsets[1:-1]), signs)
    ]

    margins = np.zeros(len(rows))
    folds = np.arange(len(rows)) % _CALIBRATION_FOLDS
    for fold in range(_CALIBRATION_FOLDS):
        train_indices = np.flatnonzero(folds != fold)
        weights, bias = dual_coordinate_descent(
            [rows[i] for i in train_indices], signs[train_indices], n_slots, cost
        )
        margins[folds == fold] = [
            weights[slots] @ values + bias
            for slots, values in rows[fold::_CALIBRATION_FOLDS]
        ]
    slope, intercept = _platt_scaling(margins, signs > 0)
    weights, bias = dual_coordinate_descent(rows, signs, n_slots, cost)
    weights *= slope * log_count_ratios(counts, smoothing)
    return QualityModel(weights, slope * bias + intercept)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add a ``score`` column with the probability that each document is good, based on its full text.

    A null or empty text is scored on the short-text features alone. Duplicate rows get equal scores, and empty input
    produces empty output.
    """

    def init_task():
        featurize = _Featurizer(len(model.weights) - _SHAPE_SLOTS)

        def score_batch(texts: pa.Array) -> list[np.ndarray]:
            text_ids, features = featurize(texts)
            return [
                sigmoid(
                    model.bias
                    + np.bincount(text_ids, model.weights[features], len(texts))
                )
            ]

        return score_batch

    return annotate(docs, init_task, "score double")


def log_count_ratios(
    counts: np.ndarray, smoothing: float, leave_out: tuple[int, int] = (0, 0)
) -> np.ndarray:
    """Compute the log ratio of each feature's relative frequency in good texts (row 1) to that in bad texts (row 0).

    Smoothing is split between the classes in proportion to their size, so that an unseen feature has a log ratio of 0.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    frequencies = (
        np.maximum(counts - np.reshape(leave_out, (2, 1)), 0) / totals
        + 2 * smoothing / totals.sum()
    )
    return np.log(frequencies[1] / frequencies[0]).astype(np.float32)


def dual_coordinate_descent(
    rows: list[tuple[np.ndarray, np.ndarray]],
    signs: np.ndarray,
    n_features: int,
    cost: float,
) -> tuple[np.ndarray, float]:
    """Fit weights and a bias to sparse rows (slots, values), minimising (|weights|^2 + bias^2) / 2 + cost * hinge loss.

    Uses shrinking: rows whose dual variable does not change leave the active set until the others converge. The solver
    stops once a full pass over all rows confirms convergence.
    """
    weights = np.zeros(n_features, np.float32)
    bias = 0.0
    duals = [0.0] * len(rows)
    curvatures = [float(values @ values) + 1 for _, values in rows]
    rng = np.random.default_rng(0)
    active = range(len(rows))
    while True:
        max_gradient, updated = 0.0, []
        for i in rng.permutation(active).tolist():
            (features, values), sign = rows[i], float(signs[i])
            gradient = sign * (float(weights.take(features) @ values) + bias) - 1
            dual = min(max(duals[i] - gradient / curvatures[i], 0.0), cost)
            if dual != duals[i]:
                delta, duals[i], max_gradient = (
                    (dual - duals[i]) * sign,
                    dual,
                    max(max_gradient, abs(gradient)),
                )
                weights[features] += delta * values
                bias += delta
                updated.append(i)
        if max_gradient < _TOLERANCE and len(active) == len(rows):
            return weights, bias
        active = range(len(rows)) if max_gradient < _TOLERANCE else updated


class _Featurizer:
    """Extracts the distinct feature slots of each text, ordered by text. Instantiate once per task."""

    def __init__(self, word_slots: int):
        self._word_slots = word_slots
        # Uppercase letters, other letters and digits each form one character class; any other character is its own.
        characters = np.arange(sys.maxunicode + 1, dtype="<u4").view("<U1")
        masks = [
            np.strings.isupper(characters),
            np.strings.isalpha(characters),
            np.strings.isdigit(characters),
        ]
        self._kinds = np.select(
            masks, list(map(ord, "Aa0")), np.arange(len(characters))
        )

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        words = split_on_whitespace(texts, lower=False)
        hashes = words.hashes()
        text_ids = offsets_to_segment_ids(words.offsets)
        is_repeat = np.zeros(len(hashes), bool)
        is_repeat[1:] = (hashes[1:] == hashes[:-1]) & (text_ids[1:] == text_ids[:-1])
        first = self._kinds[words.codes[words.starts]]
        last = self._kinds[words.codes[words.ends - 1]]
        shapes = splitmix_hash(
            first,
            last,
            2 * np.minimum(words.ends - words.starts, _MAX_SHAPE_LENGTH) + is_repeat,
        )
        short_text_ids, length_slots = np.nonzero(
            np.diff(words.offsets)[:, None] < _SHORT_TEXT_THRESHOLDS
        )
        keys = [short_text_ids << 32 | length_slots]
        for tokens, max_n, n_slots, base in (
            (shapes, 3, _SHAPE_SLOTS, 0),
            (hashes, 2, self._word_slots, _SHAPE_SLOTS),
        ):
            ngrams = tokens
            for n in range(1, max_n + 1):
                text_id = text_ids[: len(ngrams)]
                keys.append(
                    (text_id << 32 | base + hashes_to_slots(ngrams, n_slots))[
                        text_id == text_ids[n - 1 :]
                    ]
                )
                ngrams = splitmix_hash(ngrams[:-1]) + tokens[n:]
        keys = np.sort(np.concatenate(keys))
        keys = keys[run_starts(keys)]
        return keys >> 32, keys & 0xFFFFFFFF


def _platt_scaling(margins: np.ndarray, is_good: np.ndarray) -> tuple[float, float]:
    """Return the slope and intercept of a logistic fit of labels on margins, using Platt's smoothed targets."""
    targets = np.where(
        is_good, (is_good.sum() + 1) / (is_good.sum() + 2), 1 / ((~is_good).sum() + 2)
    )
    design = np.column_stack([margins, np.ones(len(margins))])
    coefficients = np.zeros(2)
    # The second derivative of the logistic loss is at most 1/4, so every step reduces the loss.
    inverse_hessian_bound = np.linalg.inv(design.T @ design / 4 + 1e-6 * np.eye(2))
    for _ in range(2000):
        coefficients -= inverse_hessian_bound @ (
            design.T @ (sigmoid(design @ coefficients) - targets)
        )
    return float(coefficients[0]), float(coefficients[1])
