from __future__ import annotations

import random
import time

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from ratinglab.llm.periodic_runs import find_runs, find_symbol_runs, most_repeated_run
from ratinglab.llm.text import lengths_to_offsets
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import physical_plan


def generate_nested_repeats(rng: random.Random, depth: int) -> list[int]:
    """Generate nested repetitions, each close to the minimum length of a periodic run."""
    if not depth:
        return rng.choices(range(rng.choice([2, 3, 50])), k=rng.randint(1, 12))
    unit = generate_nested_repeats(rng, depth - 1)
    return (
        generate_nested_repeats(rng, 0)[1:]
        + (unit * 6)[: rng.choice([3, 4, 4, 5]) * len(unit) + rng.randint(-1, 1)]
        + generate_nested_repeats(rng, 0)
    )


def assert_runs_match_reference(texts: list[list[int]], min_repeats: int = 4) -> None:
    offsets = lengths_to_offsets(np.array(list(map(len, texts))))
    actual = find_symbol_runs(
        np.array(sum(texts, []), np.int64), offsets, min_repeats, 6
    )
    expected = [brute_force.runs(text, min_repeats) for text in texts]
    assert actual.T.tolist() == [
        [offset + start, length, period]
        for offset, runs in zip(offsets, expected)
        for start, length, period in runs
    ]


@settings(max_examples=300, deadline=None)
@given(
    st.integers(),
    st.lists(st.integers(0, 4), min_size=1, max_size=4),
    st.sampled_from([3, 4, 4, 5]),
)
def test_nested_repeats_match_brute_force(seed, depths, min_repeats):
    rng = random.Random(seed)
    texts = [generate_nested_repeats(rng, depth) for depth in depths]
    assert_runs_match_reference([[], *texts, texts[-1], []], min_repeats)


def test_run_requires_four_full_repeats_for_each_period():
    for period in [*range(2, 140), 255, 256, 257, 1023, 1024]:
        unit = random.Random(period).sample(range(5000), period)
        assert_runs_match_reference(
            [unit * 4, (unit * 4)[:-1], ([0] * (period - 1) + [1]) * 4]
        )


def test_fibonacci_and_thue_morse_sequences_match_brute_force():
    previous, fibonacci = [0], [0, 1]
    while len(fibonacci) < 2000:
        previous, fibonacci = fibonacci, fibonacci + previous
    thue_morse = [n.bit_count() % 2 for n in range(4096)]
    for min_repeats in (3, 4):
        assert_runs_match_reference(
            [fibonacci, thue_morse, fibonacci[:377] * 4, thue_morse[:1024] * 5],
            min_repeats,
        )


def test_large_periodic_input_avoids_quadratic_runtime():
    symbols = np.concatenate(
        [np.zeros(500_000, int), np.tile(np.arange(1, 100_001), 5)]
    )
    start_time = time.process_time()
    assert find_symbol_runs(symbols, np.array([0, 10**6]), 4, 6).T.tolist() == [
        [0, 500_000, 1],
        [500_000, 500_000, 100_000],
    ]
    assert time.process_time() - start_time < 30


def test_finds_and_collapses_runs_with_edge_case_rows(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "ha ha ha ha ha",
        " So:\tha\nha  ha ha ha ha\r\nthe end ",
        "ha ha ha Ha ha ha",
        "é 漢 " * 4,
    ]
    texts += [
        "a " * 6 + "b " * 6,
        "x y " * 6 + "z " * 6,
        generate_text(0, 30_000) + f" {generate_text(1, 700)}" * 4,
        *["é " * 7] * 2,
    ]
    docs = documents(spark, texts, doc_id=[*range(len(texts) - 1), None])
    actual = collect_sorted_by_doc_id(
        find_runs(with_conflicting_columns(docs, "runs", "collapsed")).withColumn(
            "best", most_repeated_run()
        )
    )
    for text, row in zip(texts, actual, strict=True):
        words = split_words(text)
        expected = brute_force.runs(words)
        collapsed_words = brute_force.remove_repeats(words, expected)
        assert [tuple(run.values()) for run in row["runs"]] == expected
        assert row["best"] == max(
            row["runs"], key=lambda run: run["length"] / run["period"], default=None
        )
        assert (row["n_words"], row["n_dropped"], row["size"]) == (
            len(words),
            len(words) - len(collapsed_words),
            "extra",
        )
        assert split_words(row["collapsed"]) == collapsed_words and (
            expected or row["collapsed"] == (text or "")
        )
    assert actual[len(EDGE_CASE_TEXTS) + 1]["collapsed"] == " So:\tha\r\nthe end "


def test_handles_empty_input_avoids_shuffle_and_validates_min_repeats(spark):
    assert find_runs(documents(spark, [])).count() == 0
    assert [
        row["runs"]
        for row in collect_sorted_by_doc_id(find_runs(documents(spark, [None, ""])))
    ] == [[], []]
    assert "Exchange" not in physical_plan(
        find_runs(spark.range(3).selectExpr("string(id) AS text"))
    )
    with pytest.raises(ValueError):
        find_runs(documents(spark, []), min_repeats=2)
