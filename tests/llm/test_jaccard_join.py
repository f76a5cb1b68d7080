from __future__ import annotations

import random

import pytest

from ratinglab.llm import jaccard_join
from ratinglab.llm.jaccard_join import (
    deduplicate_by_similarity,
    similar_pairs,
    similarity_groups,
)
from ratinglab.llm.shingles import Similarity
from ratinglab.operators.components import connected_components
from tests.llm import brute_force
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    generate_text,
    with_conflicting_columns,
)
from tests.support import create_df, rows, disable_broadcast_joins


def generate_near_duplicates(n_chains: int = 40) -> list[str]:
    """Generate chains of lightly edited texts that cross size band boundaries, some with a shared prefix."""
    rng, texts = random.Random(0), []
    for chain_id in range(n_chains):
        words = [
            f"w{rng.randrange(3000)}"
            for _ in range(rng.choice([4, 8, 11, 19, 35, 68, 133]))
        ]
        for _ in range(14):
            texts.append(
                " ".join(
                    ["all rights reserved by the owner of this page"]
                    * (chain_id % 3 == 0)
                    + words
                )
            )
            position = rng.choice([0, len(words), rng.randrange(len(words) + 1)])
            max_edit_length = 1 + len(words) // 12
            inserted = [
                f"w{rng.randrange(3000)}"
                for _ in range(rng.randint(0, max_edit_length))
            ]
            words = (
                words[:position]
                + inserted
                + words[position + rng.randint(0, max_edit_length) :]
            )
    rng.shuffle(texts)
    return texts


TEXTS = [
    *generate_near_duplicates(),
    *EDGE_CASE_TEXTS,
    generate_text(0, 40_000),
    generate_text(0, 40_000)[:-20_000].upper(),
]


def expected_groups(texts: dict[int, str | None]) -> list[tuple]:
    groups = brute_force.components(texts, brute_force.links(texts))
    return [
        (doc_id, len(brute_force.shingles(text)), groups[doc_id])
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize(("words", "percent"), [(5, 75), (1, 75), (2, 40), (1, 90)])
def test_similar_pairs_match_brute_force_on_distinct_shingle_sets(
    spark, words, percent
):
    pairs, members = similar_pairs(documents(spark, TEXTS), Similarity(words, percent))
    shingle_sets = [brute_force.shingles(text, words) for text in TEXTS]
    canonical_ids = {}
    expected_members = [
        (i, len(s), canonical_ids.setdefault(s, i) if s else i)
        for i, s in enumerate(shingle_sets)
    ]
    expected_pairs = brute_force.links(
        {doc_id: TEXTS[doc_id] for doc_id in canonical_ids.values()}, words, percent
    )
    assert any(
        100 * overlap == percent * union for *_, overlap, union in expected_pairs
    )
    assert rows(pairs) == expected_pairs
    assert rows(members) == expected_members


@pytest.mark.parametrize("first_tries", [1, 6])
def test_groups_match_brute_force_regardless_of_initial_candidate_limit(
    spark, monkeypatch, first_tries
):
    monkeypatch.setattr(jaccard_join, "_FIRST_TRIES", first_tries)
    monkeypatch.setattr(jaccard_join, "_POSTINGS_PER_TILE", 2 * first_tries)
    ids = [(i - 100) * 2**40 for i in range(len(TEXTS))]
    with disable_broadcast_joins(spark):
        groups = similarity_groups(
            with_conflicting_columns(
                documents(spark, TEXTS, doc_id=ids), "component_id", "digest"
            )
        )
        assert rows(groups) == expected_groups(dict(zip(ids, TEXTS)))


@pytest.mark.parametrize("own_words", [[40], range(20, 60)])
def test_pages_with_shared_template_avoid_pairwise_comparison(
    spark, monkeypatch, own_words
):
    probe_doc_ids = []
    original_pairs_in_parts = jaccard_join._pairs_in_parts

    def record_probe_docs(probes, members, sets, similarity):
        probe_doc_ids.extend(
            row.doc_id for row in sets.join(probes, "set_id", "left_semi").collect()
        )
        return original_pairs_in_parts(probes, members, sets, similarity)

    monkeypatch.setattr(jaccard_join, "_pairs_in_parts", record_probe_docs)
    sizes = [own_words[page % len(own_words)] for page in range(1000)]
    template = [f"t{n}" for n in range(164)]
    pages = [
        [*template, *(f"p{page}w{n}" for n in range(size))]
        for page, size in enumerate(sizes)
    ]
    has_match = [100 * 160 >= 75 * (160 + size + min(sizes)) for size in sizes]
    groups = rows(
        similarity_groups(documents(spark, map(" ".join, pages))),
        "doc_id",
        "component_id",
    )
    assert groups == [
        (page, 0 if matched else page) for page, matched in enumerate(has_match)
    ]
    # Pages with no near-duplicates should not scan any posting lists.
    assert all(has_match[page] for page in probe_doc_ids)


def test_large_duplicate_groups_avoid_pairwise_comparison(spark, monkeypatch):
    candidate_counts = []
    original_verify = jaccard_join._verified

    def count_and_verify(candidates, *args):
        candidate_counts.append(candidates.count())
        return original_verify(candidates, *args)

    monkeypatch.setattr(jaccard_join, "_verified", count_and_verify)
    base = [f"w{i}" for i in range(150)]
    near_duplicates = [
        " ".join([*base[: n % 150], f"edit{n}", *base[n % 150 + 1 :]])
        for n in range(1500)
    ]
    groups = similarity_groups(
        documents(spark, [*near_duplicates, *[generate_text(0, 100)] * 1500])
    )
    assert rows(groups.groupBy("component_id").count()) == [(0, 1500), (1500, 1500)]
    assert sum(candidate_counts) < 8 * len(near_duplicates)


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c = (generate_text(seed, 60) for seed in range(3))
    data = [
        (5, a),
        (5, a),
        (6, a + " z"),
        (7, b),
        (8, b),
        (8, c),
        (9, c),
        (None, a),
        (None, a),
        (1, None),
        (2, None),
    ]
    docs = with_conflicting_columns(
        documents(
            spark, [text for _, text in data], doc_id=[doc_id for doc_id, _ in data]
        )
    )
    deduplicated = deduplicate_by_similarity(docs)
    assert deduplicated.columns == docs.columns
    assert rows(deduplicated, "doc_id", "text") == [
        (None, a),
        (None, a),
        (1, None),
        (2, None),
        (5, a),
        (7, b),
    ]


def test_deduplication_handles_empty_input(spark):
    assert deduplicate_by_similarity(documents(spark, [])).count() == 0


def test_connected_components_handles_long_chain_hub_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(1000), 300)
    edges = [
        *zip(chain, chain[1:]),
        *((9999, leaf) for leaf in range(2000, 2500)),
        (-1, -2),
        (-2, -1),
        (-7, -7),
    ]
    expected = brute_force.components({node for edge in edges for node in edge}, edges)
    actual = connected_components(
        create_df(spark, [*edges, (None, 3)], "x bigint, y bigint")
    )
    assert rows(actual) == sorted(
        (node, min_id) for node, min_id in expected.items() if node != min_id
    )
