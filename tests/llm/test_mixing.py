from __future__ import annotations

import math
from collections import Counter

import pytest

from ratinglab.llm.mixing import (
    plan_mix,
    repeat_documents,
    source_targets,
    with_cyclic_weights,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_doc_id,
    documents,
    generate_text,
    with_conflicting_columns,
    split_words,
)
from tests.support import create_df, physical_plan, rows, disable_broadcast_joins

SOURCES_SCHEMA = "source string, source_size bigint, weight double"


def test_redistributes_excess_until_no_source_exceeds_its_cap(spark):
    # With a 1000-word budget, a hits its cap of 30 immediately; b hits its cap only after receiving part of a's excess.
    sizes_df = create_df(
        spark,
        [
            ("a", 10, 3.0),
            ("b", 120, 2.0),
            ("c", 800, 1.0),
            ("d", 70, None),
            ("e", 0, 1.0),
        ],
        SOURCES_SCHEMA,
    )
    assert [target for *_, target in rows(source_targets(sizes_df))] == pytest.approx(
        [30, 360, 610, 0, 0]
    )
    assert [target for *_, target in rows(source_targets(sizes_df, share=9))] == [
        30,
        360,
        2400,
        0,
        0,
    ]


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    names = ["", "B", "a", "src10", "src2", "￿", "😀", None]
    weighted_df = with_cyclic_weights(
        create_df(spark, [(name,) for name in reversed(names)], "source string"),
        (1, 2, 3),
    )
    assert dict(rows(weighted_df)) == dict(zip(names, [1, 2, 3] * 3))


def test_mix_approximates_source_targets_and_is_deterministic(spark):
    sources = ["hot"] * 6000 + ["small"] * 300 + [None] * 2000
    docs = documents(
        spark, [" w" * (5 + i % 11) for i in range(len(sources))], source=sources
    )
    mix_df = plan_mix(docs, (1, 2, 3))
    mix_rows = collect_sorted_by_doc_id(mix_df)
    words_by_source = Counter()
    for row in mix_rows:
        rate = row["target"] / row["source_size"]
        assert math.floor(rate) <= row["copies"] <= math.ceil(rate) <= 3
        words_by_source[row["source"]] += row["copies"] * row["size"]
    assert words_by_source == pytest.approx(
        {row["source"]: row["target"] for row in mix_rows}, rel=0.05
    )
    expected = [
        (row["doc_id"], copy + 1) for row in mix_rows for copy in range(row["copies"])
    ]
    assert rows(repeat_documents(mix_df), "doc_id", "copy") == expected
    assert not any(
        node in physical_plan(repeat_documents(mix_df))
        for node in ("Python", "Pandas", "Arrow")
    )
    with disable_broadcast_joins(spark):
        assert (
            collect_sorted_by_doc_id(plan_mix(docs.repartition(5), (1, 2, 3)))
            == mix_rows
        )


def test_handles_edge_case_rows_with_weights_table(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        generate_text(0, 100_000),
        "twice here",
        "twice here",
        "",
        "unweighted",
    ]
    sources = [None] * (len(texts) - 2) + ["wordless", "other"]
    ids = [*range(len(texts) - 4), None, None, 98, 99]
    docs = with_conflicting_columns(
        documents(spark, texts, source=sources, doc_id=ids),
        "target",
        "copies",
        "weight",
    )
    mix_rows = collect_sorted_by_doc_id(
        plan_mix(
            docs,
            create_df(
                spark, [(None, 1.0), ("wordless", 1.0)], "source string, weight double"
            ),
            5,
        )
    )
    assert len(mix_rows) == len(texts)
    for row in mix_rows:
        assert (row["size"], row["weight"]) == (len(split_words(row["text"])), "extra")
        assert row["copies"] == (3 if row["source"] is None else 0)


def test_handles_empty_input(spark):
    assert repeat_documents(plan_mix(documents(spark, []), (1, 2, 3))).count() == 0
