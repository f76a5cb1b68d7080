from __future__ import annotations

import numpy as np
import pytest
from pyspark.errors import PySparkException

from ratinglab.llm import search
from ratinglab.llm.search import (
    Ranking,
    Tile,
    quantize,
    segment_statistics,
    top_inner_products,
)
from tests.llm.support import with_conflicting_columns
from tests.support import create_df, physical_plan, rows

VECTORS_SCHEMA = "vec_id bigint, vector array<bigint>"


def brute_force_knn(
    queries: list[tuple], candidates: list[tuple], k: int
) -> list[tuple]:
    neighbours = []
    for query_id, query in sorted(queries):
        scores = sorted(
            (-sum(a * b for a, b in zip(query, v)), i)
            for i, v in candidates
            if i != query_id
        )
        neighbours += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return neighbours


def generate_smooth_vectors(n: int, dim: int) -> np.ndarray:
    return np.random.default_rng(0).integers(-9, 10, (n, dim)).cumsum(axis=1)


@pytest.mark.parametrize(("batch_bytes", "tile_rows"), [(5000, 20), (1 << 20, 4096)])
def test_matches_brute_force_with_duplicate_and_ragged_vectors(
    spark, monkeypatch, batch_bytes, tile_rows
):
    monkeypatch.setattr(search, "_CANDIDATES_PER_TILE", tile_rows)
    vectors = [
        *generate_smooth_vectors(300, 37).tolist(),
        *[[90] * 37] * 150,
        [],
        [5, -3],
        [2**30, -(2**30)],
        [2**30 - 1] * 2,
    ]
    candidates = [*enumerate(vectors), (7, vectors[7])]
    queries = [*candidates[:450:15], *candidates[450:454]]
    input_dfs = [
        with_conflicting_columns(
            create_df(spark, data, VECTORS_SCHEMA), "block", "deal", "score"
        )
        for data in (queries, candidates)
    ]
    result_df = top_inner_products(*input_dfs, batch_bytes=batch_bytes)
    assert rows(result_df) == brute_force_knn(queries, candidates, 5)
    assert not any(
        node in physical_plan(result_df) for node in ("Cartesian", "Broadcast")
    )


def test_finer_segments_tighten_upper_bounds_and_prune_candidates():
    vectors = generate_smooth_vectors(2000, 64)
    levels = [segment_statistics(vectors, length) for length in (16, 4)]
    coarse_bounds, fine_bounds = (statistics @ statistics[0] for statistics in levels)
    assert (coarse_bounds >= fine_bounds - 1e-6).all() and (
        fine_bounds >= vectors @ vectors[0] - 1e-6
    ).all()
    query = Tile(np.array([-1]), 1.0 * vectors[:1], (16, 4))
    candidates = Tile(np.arange(2000), 1.0 * vectors, (16, 4))
    ranking = Ranking(query, 5)
    ranking.offer(candidates)
    unpruned = ranking.survivors(candidates)
    assert set(np.argsort(-(vectors @ vectors[0]))[:5]) <= set(unpruned)
    assert len(unpruned) < 40


def test_excludes_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [1.0, None],
        [float("nan"), 1.0],
        [float("inf"), 1.0],
        [float("-inf"), 1.0],
    ]
    data = [
        (1, [0.5, -0.001]),
        (2, [0.999, 1.0]),
        (None, [1.0, 1.0]),
        *enumerate(invalid_vectors, 3),
    ]
    vectors_df = quantize(
        with_conflicting_columns(
            create_df(spark, data, "vec_id bigint, embedding array<float>"), "vector"
        )
    )
    assert rows(vectors_df) == [(1, [128, -1]), (2, [255, 256])]
    assert rows(top_inner_products(vectors_df, vectors_df)) == [
        (1, 1, 2, 32384),
        (2, 1, 1, 32384),
    ]


def test_large_magnitude_vectors_score_exactly_or_raise_on_overflow(spark):
    large_vectors = [
        [1e7, 0.0],
        [1e30, -1e30],
        [2.0**50, 1 / 256],
        [2.0**50, 0.0],
        [1e200, -1e200],
        [-1e30, 0.0],
    ]
    vectors_df = quantize(
        create_df(
            spark,
            enumerate([[1.0, 1.0], *large_vectors]),
            "vec_id bigint, embedding array<double>",
        )
    )
    query_df = create_df(spark, [(0, [1, 1])], VECTORS_SCHEMA)
    expected = [
        (0, 1, 3, 2**58 + 1),
        (0, 2, 4, 2**58),
        (0, 3, 1, 2_560_000_000),
        (0, 4, 2, 0),
        (0, 5, 5, 0),
    ]
    assert rows(top_inner_products(query_df, vectors_df)) == expected
    assert rows(top_inner_products(vectors_df.limit(1), vectors_df.limit(3)))[0] == (
        0,
        1,
        1,
        655_360_000_000,
    )
    with pytest.raises(PySparkException, match="64 bits"):
        top_inner_products(query_df, vectors_df, k=6).collect()


def test_handles_empty_queries_or_candidates(spark):
    empty_df = create_df(spark, [], VECTORS_SCHEMA)
    single_df = create_df(spark, [(1, [1])], VECTORS_SCHEMA)
    assert [
        top_inner_products(*inputs).count()
        for inputs in (
            (empty_df, single_df),
            (single_df, empty_df),
            (single_df, single_df),
        )
    ] == [0, 0, 0]
