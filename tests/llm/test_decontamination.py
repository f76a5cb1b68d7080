from __future__ import annotations

import random

import pytest

from ratinglab.llm.decontamination import (
    measure_contamination,
    drop_contaminated,
    find_contamination_matches,
)
from ratinglab.llm.positional_index import PositionalIndex, build_index, find_phrases
from tests.llm.brute_force import find_minimal_match_spans, terms
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, physical_plan, rows, disable_broadcast_joins

ITEMS_SCHEMA = "item_id bigint, text string"
# Synthetic benchmark item.
QUESTION = (
    "Which river, the LONGEST in Ürland, flows north through 3 lakes into the Grey Sea?"
)


def expected_row(
    text: str | None, items: list[tuple], window: int = 10, slop: int = 2
) -> tuple:
    words = terms(text)
    hit_positions = set()
    near_positions = set()
    matched_ids = set()
    for item_id, item in items:
        item = terms(item)
        for offset in range(max(len(item) - window, 0) + 1):
            phrase = item[offset : offset + window]
            for start, end in find_minimal_match_spans(words, phrase, slop):
                is_exact = end - start == len(phrase)
                (hit_positions if is_exact else near_positions).update(
                    range(start, end)
                )
                matched_ids.update([item_id] if is_exact else [])
    return (
        len(words),
        sorted(hit_positions),
        sorted(matched_ids - {None}),
        sorted(near_positions - hit_positions),
    )


def expand_spans(spans: list[dict]) -> list[int]:
    assert all(
        previous["end"] < current["start"]
        for previous, current in zip(spans, spans[1:])
    )
    return [
        position for span in spans for position in range(span["start"], span["end"])
    ]


@pytest.mark.parametrize("slop", [0, 3])
def test_find_phrases_matches_brute_force_on_overlapping_spans(spark, slop):
    rng = random.Random(slop)
    texts = [
        rng.choices("abcd", [8, 4, 2, 1], k=rng.randrange(120)) for _ in range(30)
    ] + [["a"] * 200]
    phrases = [
        rng.choices("abcd", k=length) for length in range(8) for _ in range(5)
    ] + [["a"] * 6, ["a", "z"], [""]]
    index = build_index(documents(spark, map(" ".join, texts)))
    matches = find_phrases(
        index,
        create_df(spark, enumerate(phrases), "phrase_id int, terms array<string>"),
        slop,
    )
    expected = [
        (doc_id, phrase_id, start, end, end - start - len(phrase))
        for doc_id, words in enumerate(texts)
        for phrase_id, phrase in enumerate(phrases)
        for start, end in find_minimal_match_spans(words, phrase, slop)
    ]
    assert (
        rows(
            matches.join(index.texts(), "text_id"),
            "doc_id",
            "phrase_id",
            "start",
            "end",
            "n_inserted",
        )
        == expected
    )
    assert {match[-1] for match in expected} == set(range(slop + 1))


def test_report_matches_brute_force_on_edge_cases_and_frequent_passage(spark):
    items = [
        (10, QUESTION),
        (9, QUESTION),
        (9, "école İstanbul"),
        (9, "école İstanbul"),
        (None, "ends with"),
    ]
    items += [(3, None), (4, " ... "), (5, "ürland"), (6, generate_text(1, 30))]
    edited = [
        QUESTION.upper().replace(" ", "\n- "),
        QUESTION.replace("north", "far north"),
        QUESTION[:40],
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *edited,
        f"{generate_text(0, 50_000)} {generate_text(1, 30)} {QUESTION} {generate_text(2, 9)} {QUESTION}",
    ]
    texts += [
        generate_text(n, 20) + (f" {QUESTION}" if n % 3 == 0 else "")
        for n in range(3, 300)
    ]
    texts += [QUESTION, QUESTION, "clean", QUESTION]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 4), -1, -1, -1, None])
    input_docs = with_conflicting_columns(
        docs, "text_id", "term", "position", "words", "n_hit", "item_id"
    )
    with disable_broadcast_joins(spark):
        index = build_index(input_docs)
        report = measure_contamination(
            index,
            find_contamination_matches(
                index,
                with_conflicting_columns(
                    create_df(spark, items, ITEMS_SCHEMA), "terms", "words"
                ),
            ),
        )
        report_rows = collect_sorted_by_doc_id(report)
        clean_docs = drop_contaminated(input_docs, report)
        assert clean_docs.columns == input_docs.columns
        assert {row.doc_id for row in clean_docs.collect()} == {
            row["doc_id"] for row in report_rows if not row["n_hit"]
        } - {-1}
    assert "Python" not in physical_plan(report) and "Arrow" not in physical_plan(
        report
    )
    actual = []
    for row in report_rows:
        hit_positions = expand_spans(row["hit_spans"])
        near_positions = expand_spans(row["near_spans"])
        assert (row["n_hit"], row["n_near"]) == (
            len(hit_positions),
            len(near_positions),
        )
        actual.append(
            (
                str(row["doc_id"]),
                row["n_words"],
                hit_positions,
                row["item_ids"],
                near_positions,
            )
        )
    assert sorted(actual) == sorted(
        (str(row.doc_id), *expected_row(row.text, items)) for row in docs.collect()
    )
    assert any(row["n_near"] and not row["n_hit"] for row in report_rows)


def test_saved_index_can_be_reloaded_and_queried(spark, tmp_path):
    build_index(documents(spark, ["one two three", f"So: {QUESTION}"])).save(
        str(tmp_path)
    )
    matches = find_contamination_matches(
        PositionalIndex.load(spark, str(tmp_path)),
        create_df(spark, [(7, QUESTION)], ITEMS_SCHEMA),
        window=14,
    )
    assert rows(matches, "item_id", "item_start", "start", "end", "n_inserted") == [
        (7, 0, 1, 15, 0),
        (7, 1, 2, 16, 0),
    ]


@pytest.mark.parametrize(("texts", "items"), [([], [(1, QUESTION)]), ([QUESTION], [])])
def test_handles_empty_corpus_or_benchmark(spark, texts, items):
    index = build_index(documents(spark, texts))
    report = measure_contamination(
        index, find_contamination_matches(index, create_df(spark, items, ITEMS_SCHEMA))
    )
    assert rows(report, "n_words", "n_hit", "item_ids", "hit_spans") == [
        (15, 0, [], [])
    ] * len(texts)
