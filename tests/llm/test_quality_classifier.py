"""Quality classifier tests using synthetic low-quality text."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pytest

from ratinglab.llm.quality_classifier import (
    dual_coordinate_descent,
    fit_quality,
    log_count_ratios,
    score_quality,
)
from tests.llm.brute_force import hash_integers, slot, span_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    labels,
    generate_text,
    with_conflicting_columns,
    split_words,
)

TEXT_CORRUPTIONS = {
    0: lambda text: text.upper().replace(" ", "!! "),
    1: lambda text: f"buy cheap pills {text} click here now",
}


def example(number: int) -> str:
    return TEXT_CORRUPTIONS.get(number % 8, str)(
        generate_text(number, 20 + number % 70)
    )


@pytest.fixture(scope="module")
def model(spark):
    docs = documents(spark, [*map(example, range(600)), *EDGE_CASE_TEXTS])
    labels_df = labels(spark, [*(int(i % 8 > 1) for i in range(600)), 0, 1, None])
    return fit_quality(
        with_conflicting_columns(docs, "features"), labels_df.union(labels_df)
    )


def test_classifies_unseen_documents(spark, model):
    scored = collect_sorted_by_doc_id(
        score_quality(documents(spark, map(example, range(600, 800))), model)
    )
    assert [row["score"] >= 0.3 for row in scored] == [
        i % 8 > 1 for i in range(600, 800)
    ]


def test_handles_edge_case_rows_and_does_not_truncate_long_text(spark, model):
    long_text = " ".join([example(2)] * 10_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} {example(0)}",
        example(2),
        example(2),
    ]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 2), None, None])
    scored = collect_sorted_by_doc_id(
        score_quality(with_conflicting_columns(docs, "score"), model)
    )
    assert all(0 <= row["score"] <= 1 and row["label"] == "extra" for row in scored)
    empty_text_score = 1 / (1 + np.exp(-model.bias - model.weights[:4].sum()))
    assert scored[0]["score"] == scored[1]["score"] == pytest.approx(empty_text_score)
    assert scored[-3]["score"] < scored[-4]["score"] and scored[-1] == scored[-2]
    assert score_quality(documents(spark, []), model).count() == 0


def test_scores_match_reference_with_fitted_weights(spark, model):
    def classify_char(char: str) -> int:
        predicates = {"A": str.isupper, "a": str.isalpha, "0": str.isdigit}
        return ord(
            next(
                (
                    char_class
                    for char_class, predicate in predicates.items()
                    if predicate(char)
                ),
                char,
            )
        )

    def hash_ngrams(tokens: list[int], max_order: int) -> list[int]:
        spans = (
            tokens[i : i + n]
            for n in range(1, max_order + 1)
            for i in range(len(tokens) - n + 1)
        )
        return [
            reduce(lambda acc, token: (hash_integers(acc) + token) % 2**64, span)
            for span in spans
        ]

    def compute_expected_score(words: list[str]) -> float:
        shapes = [
            hash_integers(
                classify_char(w[0]),
                classify_char(w[-1]),
                2 * min(len(w), 4) + (w == prev),
            )
            for prev, w in zip([None, *words], words)
        ]
        features = {
            bucket
            for bucket, upper_bound in enumerate((4, 8, 16, 32))
            if len(words) < upper_bound
        }
        features |= {slot(ngram, 2**16) for ngram in hash_ngrams(shapes, 3)}
        features |= {
            2**16 + slot(ngram, 2**20)
            for ngram in hash_ngrams(list(map(span_hash, words)), 2)
        }
        return 1 / (
            1 + np.exp(-model.bias - model.weights[list(features)].sum(dtype=float))
        )

    texts = [*map(example, range(800, 810)), "", "Éh éh éh 12 €"]
    actual = [
        row["score"]
        for row in collect_sorted_by_doc_id(
            score_quality(documents(spark, texts), model)
        )
    ]
    assert actual == pytest.approx(
        [compute_expected_score(split_words(text)) for text in texts]
    )


@pytest.mark.parametrize(
    ("marks", "lowest", "highest"),
    [([], 0.5, 0.5), ([1] * 9, 0.6, 1), ([0] * 9, 0, 0.4)],
)
def test_fit_with_no_labels_or_single_class(spark, marks, lowest, highest):
    model = fit_quality(
        documents(spark, [generate_text(seed, 30) for seed in range(len(marks))]),
        labels(spark, marks),
    )
    scored = collect_sorted_by_doc_id(
        score_quality(documents(spark, [None, generate_text(99, 30)]), model)
    )
    assert all(lowest <= row["score"] <= highest for row in scored)


def test_log_count_ratios_match_known_values():
    counts = np.array([[3.0, 0.0, 0.0], [1.0, 2.0, 0.0]])
    np.testing.assert_allclose(
        log_count_ratios(counts, 1.0), np.log([2 / 4, 3 / 1, 1]), rtol=1e-6
    )
    np.testing.assert_allclose(
        log_count_ratios(counts, 1.0, (0, 1)), np.log([1 / 4, 2 / 1, 1]), rtol=1e-6
    )


def test_dual_coordinate_descent_minimizes_regularized_hinge_loss():
    rng = np.random.default_rng(0)
    signs = np.repeat([1.0, -1.0], 30)
    points = rng.normal(size=(60, 2)) + np.outer(signs, [1.0, 0.5]) + 0.3

    def objective(candidates: np.ndarray) -> np.ndarray:
        margins = signs * (candidates[:, :2] @ points.T + candidates[:, 2:])
        return (candidates**2).sum(axis=1) / 2 + 0.5 * np.maximum(1 - margins, 0).sum(
            axis=1
        )

    weights, bias = dual_coordinate_descent(
        [(np.arange(2), point) for point in points], signs, 2, cost=0.5
    )
    grid = np.stack(np.meshgrid(*[np.linspace(-2, 2, 61)] * 3), axis=-1).reshape(-1, 3)
    assert objective(np.array([[*weights, bias]]))[0] <= 1.01 * objective(grid).min()
