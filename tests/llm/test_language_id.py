"""Language identification tests using three synthetic languages."""

from __future__ import annotations

from itertools import pairwise, product

import numpy as np
import pytest

from ratinglab.llm.chains import forward_backward
from ratinglab.llm.language_id import fit_languages, identify_languages
from tests.llm.brute_force import slot, span_hash
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)

SYLLABLES = {
    "aa": "ta na ka ma la ri",
    "bb": "sch ung ber eit ö ta",
    "cc": "да но ли ст ря",
}
WORDS = {
    lang: [*map("".join, product(syllables.split(), repeat=3)), *["ok"] * 9]
    for lang, syllables in SYLLABLES.items()
}
LANGS = [*SYLLABLES] * 40


@pytest.fixture(scope="module")
def model(spark):
    texts = [
        *(generate_text(seed, 80, WORDS[lang]) for seed, lang in enumerate(LANGS)),
        None,
        "",
        "unlabelled words",
    ]
    return fit_languages(
        with_conflicting_columns(
            documents(spark, texts, lang=[*LANGS, "aa", "bb", None])
        )
    )


def test_forward_backward_matches_brute_force():
    rng = np.random.default_rng(0)
    offsets = np.array([0, 3, 3, 4, 9, 12])
    scores = 3 * rng.normal(size=(12, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((12, 3))
    transition_counts = np.zeros((3, 3))
    for start, end in pairwise(offsets):
        positions, paths = np.arange(start, end), np.array(
            list(product(range(3), repeat=end - start)), int
        )
        weights = np.exp(
            [
                scores[positions, path].sum() + transitions[path[:-1], path[1:]].sum()
                for path in paths
            ]
        )
        for path, probability in zip(paths, weights / weights.sum()):
            marginals[positions, path] += probability
            np.add.at(transition_counts, (path[:-1], path[1:]), probability)
    for actual, expected in zip(
        forward_backward(scores, transitions, offsets), (marginals, transition_counts)
    ):
        np.testing.assert_allclose(actual, expected)


def test_predictions_match_brute_force_with_fitted_weights(spark, model):
    def compute_potentials(word: str) -> np.ndarray:
        padded = f"\0{word}\0"
        spans = [
            padded[i : i + n] for n in (1, 2, 3) for i in range(len(padded) - n + 1)
        ]
        spans += [
            affix
            for n in (3, 4)
            if len(word) >= n
            for affix in (padded[: n + 1], padded[-n - 1 :])
        ]
        lexicon_features = model.lexicon_features[
            model.lexicon_words == span_hash(word)
        ]
        return model.weights[
            :, [*(slot(span_hash(span), 2**17) for span in spans), *lexicon_features]
        ].sum(axis=1, dtype=float)

    texts = ["ok", "Ta ok tatata ö да", "tanaka ok ok schungber"]
    for row in collect_sorted_by_doc_id(
        identify_languages(documents(spark, texts), model)
    ):
        scores = np.array(
            [compute_potentials(word) for word in row["text"].lower().split()]
        )
        paths = np.array(list(product(range(3), repeat=len(scores))))
        weights = np.exp(
            [
                scores[range(len(p)), p].sum() + model.transitions[p[:-1], p[1:]].sum()
                for p in paths
            ]
        )
        lang_shares = [
            weights @ (paths == label).mean(axis=1) / weights.sum()
            for label in range(3)
        ]
        assert (row["lang_pred"], row["score"]) == (
            model.languages[np.argmax(lang_shares)],
            pytest.approx(max(lang_shares)),
        )


def test_predicts_language_of_unseen_documents(spark, model):
    texts = [
        generate_text(-seed, 1 + seed, [w for w in WORDS[lang] if w != "ok"]).upper()
        for seed, lang in enumerate(LANGS)
    ]
    predictions = collect_sorted_by_doc_id(
        identify_languages(documents(spark, texts), model)
    )
    assert [row["lang_pred"] for row in predictions] == LANGS
    assert all(0.5 < row["score"] <= 1 for row in predictions)


def test_detects_language_spans_and_resolves_ambiguous_words_from_context(spark, model):
    segments = [
        "tanaka ok malari kanata",
        "schungber ok eitöber",
        "даноли ok стряда лиряно нонода",
    ]
    [row] = collect_sorted_by_doc_id(
        identify_languages(documents(spark, ["😀 " + ", ".join(segments) + "!"]), model)
    )
    assert [
        (row["text"][s["start"] : s["end"]], s["lang"]) for s in row["lang_spans"]
    ] == list(zip(segments, SYLLABLES))
    assert (row["lang_pred"], row["score"]) == ("cc", pytest.approx(5 / 12, abs=0.03))
    assert (model.transitions.argmax(axis=1) == np.arange(3)).all()


def test_long_text_is_not_truncated(spark, model):
    text = f"{generate_text(0, 30_000, WORDS['aa'])} {generate_text(0, 45_000, WORDS['bb'])}"
    [row] = collect_sorted_by_doc_id(
        identify_languages(documents(spark, [text]), model)
    )
    assert (row["lang_pred"], row["score"]) == ("bb", pytest.approx(0.6, abs=0.01))


def test_handles_edge_case_rows(spark, model):
    docs = documents(
        spark,
        [*EDGE_CASE_TEXTS, "tanaka", "tanaka"],
        doc_id=[*range(len(EDGE_CASE_TEXTS)), None, None],
    )
    predictions = collect_sorted_by_doc_id(
        identify_languages(with_conflicting_columns(docs, "score", "lang_pred"), model)
    )
    for row in predictions:
        if any(char.isalpha() for char in row["text"] or ""):
            assert row["lang_pred"] in SYLLABLES and 0 < row["score"] <= 1
        else:
            assert (row["lang_pred"], row["score"], row["lang_spans"]) == ("und", 0, [])
    assert (
        predictions[-1] == predictions[-2] and predictions[-1]["two words"] == "extra"
    )
    assert [
        row["lang_pred"]
        for row in collect_sorted_by_doc_id(
            identify_languages(documents(spark, [None]), model)
        )
    ] == ["und"]
    assert identify_languages(documents(spark, []), model).count() == 0


@pytest.mark.parametrize(
    ("langs", "expected"), [([], "und"), ([None], "und"), (["bb", "aa"], "aa")]
)
def test_fit_without_training_text(spark, langs, expected):
    model = fit_languages(documents(spark, [None] * len(langs), lang=langs))
    assert (
        collect_sorted_by_doc_id(
            identify_languages(documents(spark, ["tanaka"]), model)
        )[0]["lang_pred"]
        == expected
    )
