"""Word-level language identification for code-switched text, using a linear-chain conditional random field (CRF).

A word is a run of letters. Its features are its character n-grams, its affixes, and its frequency in each language's
lexicon. Learned transitions use neighbouring words to disambiguate a word that fits several languages.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.errors import TooLargeError
from ratinglab.llm.chains import forward_backward
from ratinglab.llm.frames import annotate, records_per_text, text_or_empty
from ratinglab.llm.text import (
    LetterSplitter,
    SpanHasher,
    code_points,
    factorize_values,
    lengths_to_offsets,
    offsets_to_segment_ids,
    concat_ranges,
    run_starts,
    hashes_to_slots,
)
from ratinglab.llm.training import count_features, training_sample
from ratinglab.matrix.arrays import splitmix_hash
from ratinglab.sources.scratch import materialize

UNDETERMINED = "und"

_PREDICTION_SCHEMA = "lang_pred string, score double, lang_spans array<struct<start: int, end: int, lang: string>>"
_NGRAM_LENGTHS = (1, 2, 3)
# Shorter affixes are already covered by the n-grams, which include word boundaries.
_AFFIX_LENGTHS = (3, 4)
_FEATURE_SLOTS = 1 << 17
_MAX_LANGUAGES = 256
# Inference batch size, as text bytes times languages. Larger batches vectorize each step over more chains.
_SLICE_CELLS = 12 << 20
_RUNS_PER_CHAIN = 4
_RUNS_PER_BATCH = 256


@dataclass(frozen=True)
class LanguageModel:
    """Language labels, lexicon (sorted word hashes with one feature each) and CRF log potentials."""

    languages: tuple[str, ...]
    lexicon_words: np.ndarray
    lexicon_features: np.ndarray
    weights: np.ndarray
    transitions: np.ndarray


def fit_languages(
    docs: DataFrame,
    max_docs: int = 20_000,
    max_chars: int = 3_000_000,
    lexicon_share: float = 2e-5,
    mean_run: float = 12.0,
    epochs: int = 2,
    learning_rate: float = 0.3,
) -> LanguageModel:
    """Fit a model on (doc_id, text, lang), ignoring rows with a null ``lang``. Supports at most 256 languages.

    Lexicons are built from all labelled rows. Each keeps only repeated words whose relative frequency in the language
    is at least ``lexicon_share``, which bounds its size. The CRF is trained with stochastic gradient descent on a
    ``training_sample`` limited to ``max_docs`` full texts and ``max_chars`` characters. Each language has an equal
    quota, which a very long text cannot crowd out. Because documents have only one label, code-switched sequences are
    synthesized by concatenating runs from different documents, averaging ``mean_run`` words each.
    """
    labelled_docs = docs.where("lang IS NOT NULL")
    languages = sorted(
        row.lang
        for row in labelled_docs.select("lang")
        .distinct()
        .limit(_MAX_LANGUAGES + 1)
        .collect()
    )
    if len(languages) > _MAX_LANGUAGES:
        raise TooLargeError(f"There are more than {_MAX_LANGUAGES} languages.")
    label = F.array_position(F.lit(languages).cast("array<string>"), F.col("lang")) - 1
    examples = labelled_docs.select(
        "doc_id", text_or_empty().alias("text"), label.alias("label")
    )
    weights = np.zeros((len(languages), _FEATURE_SLOTS), np.float32)
    transitions = np.zeros((len(languages),) * 2)
    model = LanguageModel(
        tuple(languages), *_build_lexicon(examples, lexicon_share), weights, transitions
    )
    sample = training_sample(
        examples, examples.select("doc_id", "label"), max_docs, max_chars, balanced=True
    )
    sorted_sample = sample.toArrow().sort_by(
        [("text", "ascending"), ("label", "ascending")]
    )
    _train(model, sorted_sample, mean_run, epochs, learning_rate)
    return model


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Predict the language of every word in ``text``, and add ``lang_pred``, ``score`` and ``lang_spans``.

    ``lang_pred`` is the language with the largest expected fraction of words, with ties broken by code-point order,
    and ``score`` is that fraction. ``lang_spans`` lists runs of words with the same most likely language, as (start,
    end, lang) in code points. If the text is null or has no letters, or the model has no languages, the result is
    ``und`` with a score of 0 and no spans. Duplicate rows get equal results, and empty input gives empty output.
    """
    n_labels = max(len(model.languages), 1)

    def init_task():
        splitter = LetterSplitter()
        label_names = pa.array([*model.languages, UNDETERMINED])

        def predict_batch(texts: pa.Array) -> list:
            if not model.languages:
                return [
                    [UNDETERMINED] * len(texts),
                    np.zeros(len(texts)),
                    [[]] * len(texts),
                ]
            words = splitter(*code_points(texts))
            unique_indices, inverse = factorize_values(words.hashes())
            word_indices, features = _extract_features(
                model,
                words.codes,
                words.starts[unique_indices],
                words.ends[unique_indices],
            )
            scores = _word_scores(model, word_indices, features).take(inverse, axis=0)
            marginals, _ = forward_backward(scores, model.transitions, words.offsets)
            text_indices = offsets_to_segment_ids(words.offsets)
            n_words = np.diff(words.offsets)
            labels = marginals.argmax(axis=1)
            shares = np.stack(
                [
                    np.bincount(text_indices, column, len(texts))
                    for column in marginals.T
                ]
            ) / n_words.clip(1)
            first_words = run_starts(text_indices, labels)
            last_words = np.append(first_words, len(labels))[1:] - 1
            text_starts = words.text_starts[text_indices[first_words]]
            spans = {
                "start": words.starts[first_words] - text_starts,
                "end": words.ends[last_words] - text_starts,
            }
            return [
                label_names.take(
                    np.where(n_words > 0, shares.argmax(axis=0), n_labels)
                ),
                np.minimum(shares.max(axis=0), 1),
                records_per_text(
                    text_indices[first_words],
                    len(texts),
                    **spans,
                    lang=label_names.take(labels[first_words]),
                ),
            ]

        return predict_batch

    return annotate(
        docs,
        init_task,
        _PREDICTION_SCHEMA,
        slice_bytes=_SLICE_CELLS // max(n_labels, 4),
    )


def _build_lexicon(
    examples: DataFrame, min_share: float
) -> tuple[np.ndarray, np.ndarray]:
    """Return the hashes of each language's frequent words, with features encoding language and frequency bucket."""

    def init_task():
        splitter = LetterSplitter()

        def hash_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
            words = splitter(*code_points(texts))
            return offsets_to_segment_ids(words.offsets), words.hashes()

        return hash_words

    counts = materialize(count_features(examples, init_task, min_count=3))
    totals = F.broadcast(counts.groupBy("label").agg(F.sum("count").alias("total")))
    shares = counts.join(totals, "label").withColumn("share", F.expr("count / total"))
    entries = shares.where(F.col("share") >= min_share).selectExpr(
        "feature", "label", "floor(-log10(share))"
    )
    words, labels, frequency_buckets = (
        column.to_numpy().view(np.uint64) for column in entries.toArrow().columns
    )
    order = np.lexsort((labels, words))
    return (
        words[order],
        hashes_to_slots(splitmix_hash(labels, frequency_buckets), _FEATURE_SLOTS)[
            order
        ],
    )


def _extract_features(
    model: LanguageModel, codes: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> list[np.ndarray]:
    """Return the features of the given words as parallel arrays of word indices and feature slots."""
    lengths = ends - starts
    word_indices = np.arange(len(starts))
    # Copy each word with one boundary character on either side. Boundaries are non-letters, so their code is 0.
    hasher = SpanHasher(codes[concat_ranges(starts - 1, lengths + 2)])
    offsets = lengths_to_offsets(lengths + 2)[:-1]
    parts = []
    for n in _NGRAM_LENGTHS:
        positions = concat_ranges(offsets, lengths + 3 - n)
        parts.append(
            (np.repeat(word_indices, lengths + 3 - n), hasher(positions, positions + n))
        )
    for n in _AFFIX_LENGTHS:
        eligible = np.flatnonzero(lengths >= n)
        parts += [
            (eligible, hasher(positions, positions + n + 1))
            for positions in (offsets[eligible], (offsets + lengths + 1 - n)[eligible])
        ]
    parts = [
        (indices, hashes_to_slots(hashes, _FEATURE_SLOTS)) for indices, hashes in parts
    ]
    word_hashes = hasher(offsets + 1, offsets + 1 + lengths)
    low, high = (
        np.searchsorted(model.lexicon_words, word_hashes, side)
        for side in ("left", "right")
    )
    parts.append(
        (
            np.repeat(word_indices, high - low),
            model.lexicon_features[concat_ranges(low, high - low)],
        )
    )
    return [np.concatenate(column) for column in zip(*parts)]


def _word_scores(
    model: LanguageModel, word_indices: np.ndarray, features: np.ndarray
) -> np.ndarray:
    return np.stack(
        [
            np.bincount(word_indices, weights.take(features))
            for weights in model.weights
        ],
        axis=1,
    )


def _train(
    model: LanguageModel,
    sample: pa.Table,
    mean_run: float,
    epochs: int,
    learning_rate: float,
) -> None:
    """Maximize the conditional likelihood of synthetic sequences with AdaGrad, updating the potentials in place."""
    words = LetterSplitter()(*code_points(sample["text"]))
    labels = sample["label"].to_numpy()[offsets_to_segment_ids(words.offsets)]
    rng = np.random.default_rng(0)
    weight_accumulator = np.ones_like(model.weights)
    transition_accumulator = np.ones_like(model.transitions)
    for _ in range(epochs):
        boundaries = np.union1d(
            np.flatnonzero(rng.random(len(labels)) < 1 / mean_run), words.offsets
        )
        shuffled_runs = rng.permutation(len(boundaries) - 1)
        # Shrink the batch size so that even a small sample gets a few dozen updates.
        batch_size = min(
            max(len(shuffled_runs) // 32, _RUNS_PER_CHAIN), _RUNS_PER_BATCH
        )
        for start, end in pairwise(
            [*range(0, len(shuffled_runs), batch_size), len(shuffled_runs)]
        ):
            runs = shuffled_runs[start:end]
            lengths = boundaries[runs + 1] - boundaries[runs]
            batch_indices = concat_ranges(boundaries[runs], lengths)
            offsets = np.append(
                lengths_to_offsets(lengths)[:-1:_RUNS_PER_CHAIN], len(batch_indices)
            )
            word_indices, features = _extract_features(
                model,
                words.codes,
                words.starts[batch_indices],
                words.ends[batch_indices],
            )
            score_grad, transition_grad = forward_backward(
                _word_scores(model, word_indices, features), model.transitions, offsets
            )
            true_labels = labels[batch_indices]
            next_indices = np.setdiff1d(np.arange(len(batch_indices)), offsets)
            score_grad[np.arange(len(batch_indices)), true_labels] -= 1
            np.subtract.at(
                transition_grad,
                (true_labels[next_indices - 1], true_labels[next_indices]),
                1,
            )
            weight_grad = np.stack(
                [
                    np.bincount(features, column[word_indices], _FEATURE_SLOTS)
                    for column in score_grad.T
                ]
            )
            for potentials, accumulator, grad in (
                (model.weights, weight_accumulator, weight_grad),
                (model.transitions, transition_accumulator, transition_grad),
            ):
                accumulator += grad**2
                potentials -= learning_rate * grad / np.sqrt(accumulator)
