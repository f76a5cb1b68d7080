"""Toxicity classifier tests using synthetic insults."""

from __future__ import annotations

import math
import re
from itertools import pairwise

import numpy as np
import pytest

from ratinglab.llm import toxicity
from ratinglab.llm.toxicity import fit_toxicity, score_toxicity
from ratinglab.llm.training import training_sample
from tests.llm.brute_force import hash_integers, span_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
)
from tests.support import rows

INSULTS = [
    "bal snarkwit den grubnose",
    "grubnose kil SNARKWIT",
    "mum grumbling lot grumbled",
]


def example(number: int) -> str:
    sentence = INSULTS[number % 3] if number % 5 == 0 else "bal den kil mum lot"
    return f"{generate_text(number, 20 + number % 90)}. {sentence}. {generate_text(-number, 30)}"


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*map(example, range(300)), *EDGE_CASE_TEXTS])
    labels_df = labels(spark, [*(int(i % 5 == 0) for i in range(300)), 1, 0, None])
    return fit_toxicity(
        with_conflicting_columns(docs, "sentence", "cue", "chars"),
        labels_df.union(labels_df),
    )


def test_locates_toxic_sentences_from_document_level_labels(spark, model):
    for i, row in enumerate(
        collect_sorted_by_doc_id(
            score_toxicity(documents(spark, map(example, range(300, 400))), model)
        ),
        300,
    ):
        actual = [
            row["text"][span["start"] : span["end"]] for span in row["toxic_sentences"]
        ]
        assert actual == ([INSULTS[i % 3]] if i % 5 == 0 else [])
        assert (row["score"] >= 0.7) == (i % 5 == 0)


def test_combines_sentence_scores_with_noisy_or(spark, model):
    first, second, combined = collect_sorted_by_doc_id(
        score_toxicity(
            documents(spark, ["a snarkwit", "bal", "a snarkwit! bal"]), model
        )
    )
    assert 1 - combined["score"] == pytest.approx(
        (1 - first["score"]) * (1 - second["score"])
    )


def test_detects_insult_at_end_of_long_text(spark, model):
    long_text = "😀 " + generate_text(0, 200_000)
    clean, toxic = collect_sorted_by_doc_id(
        score_toxicity(
            documents(spark, [long_text, f"{long_text}. {INSULTS[0]}"]), model
        )
    )
    assert clean["score"] < 0.1 < 0.9 < toxic["score"]
    assert [span["start"] for span in toxic["toxic_sentences"]] == [len(long_text) + 2]


def test_handles_edge_case_rows(spark, model):
    texts = [*EDGE_CASE_TEXTS, example(0), example(0)]
    docs = documents(spark, texts, doc_id=[*range(len(EDGE_CASE_TEXTS)), None, None])
    scored = collect_sorted_by_doc_id(
        score_toxicity(
            with_conflicting_columns(docs, "score", "toxic_sentences"), model
        )
    )
    assert [row["score"] for row in scored[:3]] == [0, 0, 0]
    assert all(
        0 <= row["score"] < 0.01 and row["label"] == "extra" for row in scored[:-2]
    )
    assert scored[-1] == scored[-2]
    assert score_toxicity(documents(spark, []), model).count() == 0


@pytest.mark.parametrize("texts", [[], [None], ["bal den", "kil"]])
def test_scores_are_near_zero_without_toxic_training_examples(spark, texts):
    model = fit_toxicity(documents(spark, texts), labels(spark, [0] * len(texts)))
    assert all(
        row["score"] < 0.01
        for row in collect_sorted_by_doc_id(
            score_toxicity(documents(spark, [None, example(0)]), model)
        )
    )


def test_scores_match_reference_noisy_or_with_fitted_weights(spark, model):
    weights = dict(zip(model.cues.tolist(), model.weights))

    def compute_nontoxic_probability(sentence: str) -> float:
        words = re.findall(r"[^\W\d_]+", sentence.lower())
        unigrams = [span_hash(word + "\0") for word in words]
        prefixes = [
            span_hash(word[:length])
            for word in words
            for length in range(4, min(len(word), 7) + 1)
        ]
        bigrams = [
            (hash_integers(first) + second) % 2**64
            for first, second in pairwise(unigrams)
        ]
        return 1 / (
            1
            + bool(words)
            * math.exp(
                model.bias
                + sum(weights.get(f, 0) for f in unigrams + prefixes + bigrams)
            )
        )

    texts = [
        *map(example, range(1000, 1015)),
        "Grubnose? snarkwit! 12\ngrumbles, grumbling。den",
    ]
    expected = [
        1 - math.prod(map(compute_nontoxic_probability, re.split("[.!?\n。]", text)))
        for text in texts
    ]
    assert [
        row["score"]
        for row in collect_sorted_by_doc_id(
            score_toxicity(documents(spark, texts), model)
        )
    ] == pytest.approx(expected)
    assert min(expected) < 0.1 < 0.9 < max(expected)


def test_long_text_does_not_exhaust_sample_budget(spark):
    texts = ["y" * 2990, "z" * 2990, *["x" * 99] * 40]
    label_values = [0, 1, *[0] * 40]
    sample_df = training_sample(
        documents(spark, texts),
        labels(spark, label_values),
        max_docs=100,
        max_chars=3000,
    )
    assert [text for (text,) in rows(sample_df, "text")] == [*texts[2:17], texts[1]]


def test_sample_respects_limits_without_truncating_texts(spark):
    texts = ["x" * 99] * 200 + ["y" * 10_000]
    docs = documents(spark, texts)
    labels_df = labels(spark, [int(i < 10) for i in range(201)])
    assert training_sample(docs, labels_df, max_docs=7, max_chars=5000).count() == 7
    sample = rows(
        training_sample(docs, labels_df, max_docs=100, max_chars=3000, balanced=True),
        "label",
        "text",
    )
    assert [text for _, text in sample] == texts[:30]
    assert sum(label for label, _ in sample) >= 8


def test_sentence_deduplication_preserves_fitted_weights(monkeypatch):
    rng = np.random.default_rng(0)
    sentence_ids = np.sort(rng.integers(3000, size=2500))
    feature_ids = rng.integers(6, size=2500)
    is_toxic = (np.bincount(sentence_ids // 10, feature_ids == 0, 300) > 0) ^ (
        rng.random(300) < 0.1
    )
    fit_args = (
        sentence_ids,
        feature_ids,
        np.arange(0, 3001, 10),
        is_toxic,
        np.full(6, 0.1),
        60,
    )
    assert toxicity._sentence_kinds(sentence_ids, feature_ids)[1].max() < 200
    weights_with_dedup = toxicity._fit_noisy_or(*fit_args)
    unique_ids, inverse_indices = np.unique(sentence_ids, return_inverse=True)
    monkeypatch.setattr(
        toxicity,
        "_sentence_kinds",
        lambda *_: (
            unique_ids,
            np.arange(len(unique_ids)),
            inverse_indices,
            feature_ids,
        ),
    )
    np.testing.assert_allclose(weights_with_dedup, toxicity._fit_noisy_or(*fit_args))
    assert weights_with_dedup[:-1].argmax() == 0
