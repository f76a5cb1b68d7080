from __future__ import annotations

from collections import Counter

import pytest

from ratinglab.llm.collocations import score_collocations, top_collocations
from ratinglab.llm.de_bruijn import PhraseGraph, build_phrase_graph
from tests.llm.brute_force import phrase_counts
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows, setting, disable_broadcast_joins

COUNTS_SCHEMA = "lang string, phrase string, n_words int, count bigint"
NOTICE = " ".join(f"term{i}" for i in range(23))
RANKED_COLUMNS = (
    "lang",
    "rank",
    "phrase",
    "count",
    "left_count",
    "right_count",
    "n_lang",
    "score",
)


def expected_top_phrases(
    counts: Counter, min_count: int, percent: int, top_n: int
) -> list[tuple]:
    frequent = {
        key: count
        for key, count in counts.items()
        if count >= min_count and len(key[1]) > 1
    }
    padded = [
        (lang, f" {' '.join(words)} ", count)
        for (lang, words), count in frequent.items()
    ]
    scored = []
    for ((lang, words), count), (_, text, _) in zip(frequent.items(), padded):
        longer_counts = (
            n
            for other_lang, other, n in padded
            if other_lang == lang and text != other and text in other
        )
        if 100 * max(longer_counts, default=0) < percent * count:
            split_counts = [
                (counts[lang, words[:i]], counts[lang, words[i:]])
                for i in range(1, len(words))
            ]
            scores = [
                1000 * count * counts[lang, ()] // (left * right)
                for left, right in split_counts
            ]
            scored.append(
                (
                    lang,
                    -min(scores),
                    -count,
                    text[1:-1].encode(),
                    *split_counts[scores.index(min(scores))],
                )
            )
    ranks, ranked = Counter(), []
    for lang, score, count, phrase, left, right in sorted(scored):
        ranks[lang] += 1
        ranked.append(
            (
                lang,
                ranks[lang],
                phrase.decode(),
                -count,
                left,
                right,
                counts[lang, ()],
                -score,
            )
        )
    return [row for row in ranked if row[1] <= top_n]


@pytest.mark.parametrize(("order", "min_count", "percent"), [(5, 3, 100), (3, 1, 60)])
def test_counts_and_ranking_match_brute_force_on_edge_cases(
    spark, order, min_count, percent
):
    vocabulary = ["a", "A", "ab", "a\x01", "é", "É", "😀", "～"]
    texts = [
        *EDGE_CASE_TEXTS,
        "la " * 3000,
        "a,b;c:d!e?f\vg\fh\ti",
        *[NOTICE] * 3,
        f"a {NOTICE[:50]}",
        "x y " * 9,
    ] * 3
    texts += [
        generate_text(seed, 150, vocabulary[: 2 + seed % 7]) for seed in range(30)
    ]
    langs = [(None, "und", "", "zh Hant:%é")[i % 4] for i in range(len(texts))]
    docs = with_conflicting_columns(
        documents(spark, texts, lang=langs, doc_id=[None] * len(texts)),
        "gram",
        "phrase",
    )
    expected = phrase_counts(zip(langs, texts), order)
    # Use tiny Arrow batches so that nearly every frequent node spans multiple batches.
    with setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "7"
    ), disable_broadcast_joins(spark):
        graph = build_phrase_graph(docs, order, min_count)
        ranked = rows(
            top_collocations(score_collocations(graph, percent), 150), *RANKED_COLUMNS
        )
    frequent = [
        (lang, " ".join(words), len(words), n)
        for (lang, words), n in expected.items()
        if n >= min_count
    ]
    assert rows(graph.phrase_counts().drop("path_words")) == sorted(frequent)
    assert ranked == expected_top_phrases(expected, min_count, percent, 150)


def test_unary_paths_are_compacted_up_to_branches_and_segment_boundaries(spark):
    texts = [
        f"{NOTICE}. a b c d e f",
        f"{NOTICE}. a b c d e g",
        "p q r s t u. p q r s",
        "x x x x x x",
    ] * 2
    graph = build_phrase_graph(documents(spark, texts), order=3, min_count=2)
    expected = {
        NOTICE: 4,
        "a b c d e": 4,
        "d e f": 2,
        "d e g": 2,
        "p q r s": 4,
        "r s t u": 2,
        "x x x": 8,
    }
    assert rows(graph.paths, "phrase", "count") == sorted(expected.items())
    nodes = dict(rows(graph.nodes, "phrase", "count"))
    assert "term3 term4" not in nodes and (
        nodes["term3"],
        nodes["d e"],
        nodes["r s"],
        nodes["t u"],
    ) == (4, 4, 4, 2)


def test_handles_vocabulary_too_large_for_single_sort_key(spark):
    text = (
        " ".join(f"w{i}" for i in range(60_000)) + ". one two three four five six" * 3
    )
    graph = build_phrase_graph(documents(spark, [text]), min_count=2)
    assert rows(graph.paths, "phrase", "count") == [("one two three four five six", 3)]


def test_scores_are_exact_beyond_64_bits(spark):
    n = 10**16 + 1
    left = 3 * 10**15 + 7
    right = 10**15 - 3
    joint = 10**15 - 11
    nodes = [
        ("en", "", 0, n),
        ("en", "a", 1, left),
        ("en", "b", 1, right),
        ("en", "a b", 2, joint),
    ]
    nodes += [
        ("de", "", 0, 10**16 - 1),
        ("de", "a", 1, 10**15),
        ("de", "a a", 2, 10**14),
    ]
    scored = score_collocations(
        PhraseGraph(
            5,
            create_df(spark, [], COUNTS_SCHEMA),
            create_df(spark, nodes, COUNTS_SCHEMA),
        )
    )
    assert rows(scored, "lang", "score") == [
        ("de", 999),
        ("en", 1000 * joint * n // (left * right)),
    ]


@pytest.mark.parametrize("texts", [[], [None, "", " .,\n"]])
def test_input_without_words_returns_no_rows(spark, texts):
    assert (
        top_collocations(
            score_collocations(build_phrase_graph(documents(spark, texts), min_count=1))
        ).count()
        == 0
    )
