"""Toxicity classification by multiple-instance learning: a document is toxic if any of its sentences is.

Sentence probabilities come from a logistic model over words, word stems and bigrams. The document probability is their
noisy-or, 1 - product(1 - sentence probability). Only documents are labelled. Maximising their likelihood lets the model
identify the toxic sentences, and a single insult is not diluted by a long text.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.llm.frames import annotate, records_per_text
from ratinglab.llm.text import (
    LetterSplitter,
    SpanHasher,
    code_points,
    factorize_values,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
)
from ratinglab.llm.training import (
    collect_in_order,
    count_features,
    counts_by_class,
    flatten_list_column,
    sigmoid,
    training_sample,
)
from ratinglab.matrix.arrays import splitmix_hash
from ratinglab.sources.scratch import materialize

_SCORES = (
    "score double, toxic_sentences array<struct<start: int, end: int, score: double>>"
)
# Sentence-terminating characters.
_SENTENCE_ENDS = ".!?\n。！？"
_STEM_LENGTHS = (4, 5, 6, 7)
# Maximum number of occurrences of a feature counted per text.
_MOST_PER_TEXT = 4
# Likelihood-ratio test critical value: a cue must be more frequent in toxic documents at the 1% significance level.
_LEAST_EVIDENCE = 6.63
_FILTER_BITS = 22
_START_WEIGHT = 2.0


@dataclass(frozen=True)
class ToxicityModel:
    """Sentence-level logistic model: sorted hashes of the cues (toxic features), their weights, and the bias."""

    cues: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_chars: int = 40_000_000,
    penalty: float = 3.0,
    iterations: int = 600,
) -> ToxicityModel:
    """Fit a model on the documents labelled in ``labels`` (doc_id, label), where 1 is toxic and 0 is non-toxic.

    Training uses a ``training_sample`` limited to ``max_docs`` whole texts and ``max_chars`` characters, which skips
    very long texts that would dominate the sample. Features are counted in Spark, and those significantly more frequent
    in toxic texts are selected as cues; only cue occurrences are collected to the driver. Weights are non-negative, so
    harmless words cannot offset an insult. An L1 ``penalty``, divided by each cue's test statistic, drops cues that
    stronger ones make redundant.

    Null labels are ignored and conflicting labels resolve to toxic. Without toxic examples, all scores are near 0.
    """
    sample = training_sample(docs, labels, max_docs, max_chars)
    cues, g_stats = _select_toxic_features(sample)

    def init_task():
        splitter = LetterSplitter()
        matcher = _CueMatcher(cues)

        def extract_cues(texts: pa.Array) -> list:
            sentences = _Sentences(texts, splitter)
            sentence_ids, cue_ids = matcher(sentences)
            order = np.argsort(sentence_ids, kind="stable")
            sentence_ids, cue_ids = sentence_ids[order], cue_ids[order]
            bounds = np.searchsorted(sentence_ids, sentences.offsets)
            local_ids = sentence_ids - np.repeat(
                sentences.offsets[:-1], np.diff(bounds)
            )
            return [
                np.diff(sentences.offsets),
                *(pa.ListArray.from_arrays(bounds, a) for a in (local_ids, cue_ids)),
            ]

        return extract_cues

    bags = collect_in_order(
        annotate(
            sample, init_task, "n_sentences bigint, sentence array<int>, cue array<int>"
        )
    )
    offsets = lengths_to_offsets(bags["n_sentences"].to_numpy())
    (sentence_ids, bounds), (cue_ids, _) = flatten_list_column(
        bags["sentence"]
    ), flatten_list_column(bags["cue"])
    sentence_ids = sentence_ids + offsets[offsets_to_segment_ids(bounds)]
    params = _fit_noisy_or(
        sentence_ids,
        cue_ids,
        offsets,
        bags["label"].to_numpy() == 1,
        penalty / g_stats,
        iterations,
    )
    weights, bias = params[:-1], float(params[-1])
    return ToxicityModel(cues[weights > 0], weights[weights > 0], bias)


def score_toxicity(
    docs: DataFrame, model: ToxicityModel, sentence_threshold: float = 0.5
) -> DataFrame:
    """Add a document-level ``score`` from 0 to 1 and a ``toxic_sentences`` array of (start, end, score).

    A sentence is flagged if its own score reaches the threshold. If only the document score does, the highest-scoring
    sentence is flagged. Spans are code point offsets from a sentence's first letter to just past its last. Texts that
    are null, empty or without letters have no sentences and score 0. Duplicate rows get identical scores, and empty
    input gives empty output.
    """

    def init_task():
        splitter = LetterSplitter()
        matcher = _CueMatcher(model.cues)

        def score_batch(texts: pa.Array) -> list:
            sentences = _Sentences(texts, splitter)
            sentence_ids, cue_ids = matcher(sentences)
            text_ids = offsets_to_segment_ids(sentences.offsets)
            logits = model.bias + np.bincount(
                sentence_ids, model.weights[cue_ids], len(text_ids)
            )
            probs = sigmoid(logits)
            scores = 0 - np.expm1(
                -np.bincount(text_ids, np.logaddexp(0, logits), len(texts))
            )
            flagged = probs >= sentence_threshold
            for text_id in np.flatnonzero(
                (scores >= sentence_threshold) & (scores > 0)
            ):
                start, end = sentences.offsets[text_id : text_id + 2]
                flagged[start + probs[start:end].argmax()] = True
            spans = {
                "start": sentences.starts[flagged],
                "end": sentences.ends[flagged],
                "score": probs[flagged],
            }
            return [scores, records_per_text(text_ids[flagged], len(texts), **spans)]

        return score_batch

    return annotate(docs, init_task, _SCORES)


class _Sentences:
    """Sentence spans for a batch of texts, with the hash and sentence index of every feature occurrence."""

    def __init__(self, texts: pa.Array, splitter: LetterSplitter):
        codes, text_starts = code_points(texts)
        words = splitter(codes, text_starts)
        terminators = np.flatnonzero(
            np.logical_or.reduce([codes == ord(char) for char in _SENTENCE_ENDS])
        )
        is_sentence_start = np.zeros(len(words.starts) + 1, bool)
        is_sentence_start[np.append(0, np.searchsorted(words.starts, terminators))] = (
            True
        )
        bounds = np.flatnonzero(is_sentence_start)
        self.offsets = np.searchsorted(bounds, words.offsets)
        shift = np.repeat(text_starts[:-1], np.diff(self.offsets))
        self.starts = words.starts[bounds[:-1]] - shift
        self.ends = words.ends[bounds[1:] - 1] - shift

        hasher = SpanHasher(words.codes)
        sent_ids = offsets_to_segment_ids(bounds)
        # Include the trailing non-letter in the hash to distinguish a full word from an identical stem.
        unigrams = hasher(words.starts, words.ends + 1)
        pair_ends = np.flatnonzero(~is_sentence_start)
        parts = [
            (sent_ids, unigrams),
            (
                sent_ids[pair_ends],
                splitmix_hash(unigrams[pair_ends - 1]) + unigrams[pair_ends],
            ),
        ]
        for length in _STEM_LENGTHS:
            eligible = np.flatnonzero(words.ends - words.starts >= length)
            parts.append(
                (
                    sent_ids[eligible],
                    hasher(words.starts[eligible], words.starts[eligible] + length),
                )
            )
        self.sentence, self.features = map(np.concatenate, zip(*parts))


class _CueMatcher:
    """Matches features against cues. A lookup table on the leading hash bits prefilters nearly all non-matches."""

    def __init__(self, cues: np.ndarray):
        self._cues = cues
        self._possible = np.zeros(1 << _FILTER_BITS, bool)
        self._possible[cues >> 64 - _FILTER_BITS] = True

    def __call__(self, sentences: _Sentences) -> tuple[np.ndarray, np.ndarray]:
        candidates = np.flatnonzero(
            self._possible.take(
                (sentences.features >> 64 - _FILTER_BITS).view(np.int64)
            )
        )
        cue_ids = np.searchsorted(self._cues[:-1], sentences.features[candidates])
        is_match = self._cues[cue_ids] == sentences.features[candidates]
        return sentences.sentence[candidates[is_match]], cue_ids[is_match]


def _select_toxic_features(sample: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted hashes of features overrepresented in toxic texts, and their G-test statistics."""

    def init_task():
        splitter = LetterSplitter()

        def extract_capped_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            sentences = _Sentences(texts, splitter)
            text_ids = offsets_to_segment_ids(sentences.offsets)[sentences.sentence]
            unique_positions, inverse = factorize_values(
                sentences.features + text_ids.view(np.uint64)
            )
            capped_positions = np.repeat(
                unique_positions, np.minimum(np.bincount(inverse), _MOST_PER_TEXT)
            )
            return text_ids[capped_positions], sentences.features[capped_positions]

        return extract_capped_features

    counts = materialize(
        counts_by_class(count_features(sample, init_task, min_count=2))
    )
    # Use the toxic fraction of occurrences, not of documents, so long toxic texts do not make every word look toxic.
    base_rate = (
        counts.agg(
            F.expr("(sum(positives) + 1) / (sum(positives + negatives) + 2)")
        ).first()[0]
        or 0.5
    )
    total = F.col("positives") + F.col("negatives")
    g_stat = 2 * sum(
        F.col(name) * F.log(F.greatest(name, F.lit(1)) / (total * expected_rate))
        for name, expected_rate in (
            ("positives", base_rate),
            ("negatives", 1 - base_rate),
        )
    )
    significant = counts.where(
        (F.col("positives") > total * base_rate) & (g_stat >= _LEAST_EVIDENCE)
    )
    features, statistics = (
        column.to_numpy()
        for column in significant.select("feature", g_stat).toArrow().columns
    )
    order = np.argsort(features.view(np.uint64))
    return features.view(np.uint64)[order], statistics[order]


def _sentence_kinds(
    sentence_ids: np.ndarray, cue_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group sentences with identical cues, so that logits for duplicates and boilerplate are computed only once.

    Occurrences must be sorted by sentence. Returns the distinct sentence ids, the group id of each, and the groups'
    (group id, cue id) pairs as two arrays.
    """
    starts = run_starts(sentence_ids)
    representatives, groups = factorize_values(
        np.add.reduceat(splitmix_hash(cue_ids), starts)
    )
    sizes = np.diff(starts, append=len(sentence_ids))[representatives]
    group_cues = cue_ids[concat_ranges(starts[representatives], sizes)].astype(np.int64)
    return (
        sentence_ids[starts],
        groups.astype(np.int64),
        offsets_to_segment_ids(lengths_to_offsets(sizes)),
        group_cues,
    )


def _fit_noisy_or(
    sent_ids: np.ndarray,
    cue_ids: np.ndarray,
    offsets: np.ndarray,
    toxic: np.ndarray,
    penalty: np.ndarray,
    n_iter: int,
) -> np.ndarray:
    """Maximise document log likelihood by resilient backpropagation (Rprop); return cue weights, then the bias."""
    # Sentences without cues all have the same odds, so only their count per document is needed.
    cued_sentences, sentence_groups, group_ids, cue_ids = _sentence_kinds(
        sent_ids, cue_ids
    )
    n_groups = group_ids.max(initial=-1) + 1
    text_ids = np.searchsorted(offsets, cued_sentences, side="right") - 1
    n_uncued = np.diff(offsets) - np.bincount(text_ids, minlength=len(toxic))
    n_cues = len(penalty)
    lower_bounds = np.append(np.zeros(n_cues), -np.log(100 * (offsets[-1] + 10_000)))
    # Start above 0: there, a cue's gradient from a long document is too small to ever overcome the penalty.
    params = np.append(
        np.full(n_cues, _START_WEIGHT), np.log((toxic.sum() + 1e-6) / (offsets[-1] + 1))
    )
    step_sizes = np.full(n_cues + 1, 0.05)
    prev_sign = np.zeros(n_cues + 1)
    for iteration in range(n_iter):
        if iteration == n_iter * 2 // 3:
            # Feature selection is done, so relax the penalty. Otherwise it would inflate the bias, which accumulates
            # over long non-toxic texts.
            is_active = params[cue_ids] > 0
            group_ids = group_ids[is_active]
            cue_ids = cue_ids[is_active]
            penalty = penalty / 100
        logits = params[-1] + np.bincount(group_ids, params[cue_ids], n_groups)
        cued_hazards = np.bincount(
            text_ids, np.logaddexp(0, logits)[sentence_groups], len(toxic)
        )
        hazards = cued_hazards + n_uncued * np.logaddexp(0, params[-1])
        hazard_grad = np.where(toxic, -1 / np.expm1(np.clip(hazards, 1e-12, 50)), 1.0)
        logit_grad = np.bincount(
            sentence_groups, hazard_grad[text_ids], n_groups
        ) * sigmoid(logits)
        bias_grad = logit_grad.sum() + hazard_grad @ n_uncued * sigmoid(params[-1])
        grad_sign = np.sign(
            np.append(
                np.bincount(cue_ids, logit_grad[group_ids], n_cues) + penalty, bias_grad
            )
        )
        grad_sign[(params <= lower_bounds) & (grad_sign > 0)] = 0
        sign_product = grad_sign * prev_sign
        step_sizes = np.clip(
            step_sizes
            * np.select([sign_product > 0, sign_product < 0], [1.2, 0.5], 1.0),
            1e-3,
            0.5,
        )
        prev_sign = np.where(sign_product < 0, 0, grad_sign)
        params = np.maximum(params - step_sizes * prev_sign, lower_bounds)
    return params
