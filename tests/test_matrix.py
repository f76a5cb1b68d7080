from __future__ import annotations

from collections import Counter

import numpy as np
import pytest
from numpy.testing import assert_allclose

from ratinglab.errors import TooLargeError
from ratinglab.matrix import arrays, reshape, sparse, tiles
from ratinglab.matrix.blocked import (
    _VECTOR_BYTES_PER_BLOCK,
    CHANGES,
    LINKS,
    BlockedMatrix,
    StateStore,
)
from ratinglab.sources.scratch import checkpoint
from tests.support import (
    pairwise_distances,
    create_df,
    create_sparse_matrix,
    rows,
    count_shuffles,
)


@pytest.fixture(scope="module")
def skewed() -> np.ndarray:
    """Return a sparse matrix where one dense row and one dense column each hold about a third of the nonzeros."""
    rng = np.random.default_rng(4)
    mask = rng.random((260, 240)) < 0.004
    mask[0, :] = mask[:, 0] = True
    return rng.normal(size=mask.shape) * mask


def stack_vectors(df, column: str) -> np.ndarray:
    return np.array([vector for _, vector in rows(df, "id", column)])


def test_sparse_product_sums_duplicate_entries():
    rng = np.random.default_rng(1)
    targets = rng.integers(0, 40, 500) ** 2 // 40
    sources = rng.integers(0, 9, 500)
    weights = rng.normal(size=500)
    vectors = rng.normal(size=(9, 3))
    expected = np.zeros((45, 3))
    np.add.at(expected, targets, weights[:, None] * vectors[sources])
    assert_allclose(
        arrays.sparse_product(targets, sources, weights, vectors, 45),
        expected,
        atol=1e-12,
    )


def test_collect_sums_tree_aggregates_many_partial_arrays(spark):
    parts = [
        (name, part, arrays.pack(np.array([part, 1])))
        for name in "ab"
        for part in range(300)
    ]
    sums = arrays.collect_sums(
        create_df(spark, parts, "name string, part int, data binary"), ["name"], 300
    )
    assert {name: list(total) for (name,), total in sums.items()} == {
        "a": [44850, 300],
        "b": [44850, 300],
    }


@pytest.mark.parametrize(
    ("shape", "n_blocks"), [((260, 240), 6), ((3, 2), 6), ((260, 240), 300)]
)
def test_blocked_products_match_dense_products(spark, skewed, shape, n_blocks):
    values = skewed[: shape[0], : shape[1]]
    blocked = BlockedMatrix.build(create_sparse_matrix(spark, values), 16, n_blocks)

    def scatter_vectors(block, _):
        return {
            LINKS: block.scatter(np.column_stack([block.ids, np.ones(len(block.ids))]))
        }

    def gather_product(block):
        return {
            "id": block.ids,
            "product": arrays.list_column(block.gather(block[LINKS])),
        }

    for matrix, expected in ((blocked, values), (blocked.transposed(), values.T)):
        scattered_df = matrix.columns.start(
            matrix.matrix.columns.summary.select("id"), scatter_vectors
        )
        product = stack_vectors(
            matrix.rows.finish(
                scattered_df, "id bigint, product array<double>", gather_product
            ),
            "product",
        )
        assert_allclose(
            product, expected @ np.vander(np.arange(expected.shape[1]), 2), atol=1e-9
        )


def test_hot_rows_and_columns_are_split_across_blocks(spark, skewed):
    blocked = BlockedMatrix.build(create_sparse_matrix(spark, skewed), 16, n_blocks=8)
    layouts = blocked.rows.layout.union(blocked.columns.layout).where(
        "name = 'weights'"
    )
    assert (
        max(len(arrays.unpack(bytes(row.data))) for row in layouts.collect())
        < min(skewed.shape) / 2
    )


def test_block_count_respects_vector_memory_limit(spark, skewed):
    capacity = 150
    blocked = BlockedMatrix.build(
        create_sparse_matrix(spark, skewed), _VECTOR_BYTES_PER_BLOCK // capacity
    )
    for axis in (blocked.rows, blocked.columns):
        vectors_per_block = Counter()
        for row in axis.layout.where("name IN ('ids', 'link_ids')").collect():
            vectors_per_block[row.block] += len(arrays.unpack(bytes(row.data)))
        assert capacity / 4 < max(vectors_per_block.values()) <= capacity


def test_tiled_products_and_distances_match_dense_results(spark, skewed, monkeypatch):
    for name, limit in (
        ("_MOST_ROWS_PER_BAND", 70),
        ("_CELLS_PER_SLICE", 300),
        ("_DENSE_COLUMNS_AT_A_TIME", 16),
    ):
        monkeypatch.setattr(tiles, name, limit)
    values = np.vstack([skewed, 1000 * skewed[:1], 1000 * skewed[:1]])
    matrix = create_sparse_matrix(spark, values)
    assert_allclose(tiles.row_products(matrix).collect(), values @ values.T, atol=1e-6)
    pairs = np.array(rows(tiles.pairwise_distances(matrix)))
    left_ids, right_ids = np.triu_indices(len(values), 1)
    assert_allclose(
        pairs.T,
        [left_ids, right_ids, pairwise_distances(values, values)[left_ids, right_ids]],
        atol=1e-7,
    )


def test_pairwise_distances_raises_above_row_limit(spark, skewed, monkeypatch):
    monkeypatch.setattr(tiles, "MAX_ROWS", 100)
    with pytest.raises(TooLargeError):
        tiles.pairwise_distances(create_sparse_matrix(spark, skewed))


def test_cached_layout_is_not_reshuffled(spark, skewed):
    blocked = BlockedMatrix.build(create_sparse_matrix(spark, skewed), 16, 4)
    ids = blocked.matrix.rows.summary.select("id")

    def scatter_vectors(block, _):
        return {LINKS: block.scatter(np.ones((len(block.ids), 1)))}

    with blocked.kept_in_place():
        checkpoint(blocked.rows.start(ids, scatter_vectors))
        assert count_shuffles(blocked.rows.start(ids, scatter_vectors)) == 1
    assert count_shuffles(blocked.rows.start(ids, scatter_vectors)) == 2


def test_state_store_accumulates_sparse_updates_in_place_and_survives_cache_eviction(
    spark, skewed
):
    blocked = BlockedMatrix.build(create_sparse_matrix(spark, skewed), 16, 4)
    ids = blocked.matrix.columns.summary.select("id")

    def gather_product(block):
        return {
            "id": block.ids,
            "product": arrays.list_column(block.gather(block.changes(2))),
        }

    with blocked.kept_in_place(), StateStore(blocked.rows) as state_store:
        for selected_ids in ([3, 4], [0, 7]):
            scattered_df = blocked.columns.start(
                ids,
                lambda b, _: {
                    CHANGES: b.scatter(1.0 * (b.ids[:, None] == selected_ids))
                },
            )
            state_store.add(state := checkpoint(scattered_df), CHANGES)

        def compute_product():
            return state_store.axis.finish(
                state.where("lane > 0"),
                "id bigint, product array<double>",
                gather_product,
            )

        assert_allclose(
            stack_vectors(compute_product(), "product"),
            skewed[:, [3, 4]] + skewed[:, [0, 7]],
        )
        assert count_shuffles(compute_product()) == 1
        assert (
            blocked.rows.layout.selectExpr("spark_partition_id()").distinct().count()
            == 4
        )
        for rdd_id in spark.sparkContext._jsc.getPersistentRDDs().keys():
            spark.sparkContext._jsc.sc().env().blockManager().master().removeRdd(
                rdd_id, True
            )
        assert_allclose(
            stack_vectors(compute_product(), "product"),
            skewed[:, [3, 4]] + skewed[:, [0, 7]],
        )


def test_pivot_wide_preserves_empty_rows_and_columns(spark, monkeypatch):
    cells = create_df(
        spark,
        [(1, -5, 0.5), (1, 7, 9.0), (3, -5, 9.0)],
        "user_id bigint, movie_id bigint, residual double",
    )
    users = create_df(spark, [(1,), (2,)], "user_id bigint")
    movies = create_df(spark, [(2**40,), (-5,)], "movie_id bigint")
    wide_df = reshape.pivot_wide(cells, users, movies, "residual")
    assert wide_df.columns == ["user_id", "-5", str(2**40)]
    expected = [(1, -5, 0.5), (1, 2**40, 0.0), (2, -5, 0.0), (2, 2**40, 0.0)]
    assert (
        rows(reshape.unpivot_long(wide_df, "user_id", "movie_id", "residual"))
        == expected
    )
    monkeypatch.setattr(reshape, "MAX_COLUMNS", 1)
    with pytest.raises(TooLargeError):
        reshape.pivot_wide(cells, users, movies, "residual")
