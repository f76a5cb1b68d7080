from __future__ import annotations

import numpy as np
from numpy.testing import assert_allclose

from ratinglab.matrix import blocked
from ratinglab.matrix.blocked import LINKS
from tests.support import (
    create_sparse_matrix,
    rows,
    count_rows_shuffled,
    disable_broadcast_joins,
)


def test_build_shuffles_cells_once_and_splits_hot_ids_when_most_sizes_are_unknown(
    spark, monkeypatch
):
    rng = np.random.default_rng(8)
    stored_mask = rng.random((900, 700)) < 0.05
    stored_mask[0, :] = stored_mask[:, 0] = True
    values = rng.normal(size=stored_mask.shape) * stored_mask
    build_results = []
    matrix = create_sparse_matrix(spark, values)
    monkeypatch.setattr(blocked, "_FEWEST_SIZED_IDS", 1)
    with disable_broadcast_joins(spark):
        n_shuffled = count_rows_shuffled(
            spark,
            lambda: build_results.append(blocked.BlockedMatrix.build(matrix, 8, 2)),
        )
    assert n_shuffled < 1.5 * matrix.n_cells

    def scatter_vector(block, _):
        return {LINKS: block.scatter(1.0 + block.ids[:, None])}

    def gather_product(block):
        n_stored = np.bincount(block.cell_ids()[0], minlength=len(values))[block.ids]
        return {
            "id": block.ids,
            "product": block.gather(block[LINKS])[:, 0],
            "n_stored": n_stored,
        }

    for blocked_matrix, dense in (
        (build_results[0], values),
        (build_results[0].transposed(), values.T),
    ):
        messages = blocked_matrix.columns.start(
            blocked_matrix.matrix.columns.summary.select("id"), scatter_vector
        )
        actual = np.array(
            rows(
                blocked_matrix.rows.finish(
                    messages,
                    "id bigint, product double, n_stored bigint",
                    gather_product,
                )
            )
        )
        assert_allclose(
            actual[:, 1], dense @ (1.0 + np.arange(dense.shape[1])), atol=1e-8
        )
        assert actual[:, 2].max() <= np.sqrt(matrix.n_cells)
