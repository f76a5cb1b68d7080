from __future__ import annotations

import numpy as np
from numpy.testing import assert_allclose

from ratinglab.clustering import kmeans
from ratinglab.matrix.blocked import BlockedMatrix, StateStore
from tests.support import create_sparse_matrix, rows
from tests.test_scratch import checkpoints


def test_sending_sums_in_batches_gives_same_clusters_without_caching(
    spark, monkeypatch
):
    values = np.repeat(5 * np.eye(6), 4, axis=0) + np.random.default_rng(2).normal(
        size=(24, 6)
    )
    blocked = BlockedMatrix.build(create_sparse_matrix(spark, values), 8, 5)
    with blocked.kept_in_place():
        cached_result = kmeans.kmeans(blocked, 4, starts=2)
        checkpoints_before = checkpoints(spark)
        monkeypatch.setattr(kmeans, "_waves", lambda *_: [range(2), range(2, 5)])
        monkeypatch.delattr(StateStore, "add_changes")
        batched_result = kmeans.kmeans(blocked, 4, starts=2)
    assert_allclose(rows(batched_result.costs), rows(cached_result.costs))
    assert_allclose(
        rows(batched_result.assignments), rows(cached_result.assignments), atol=1e-9
    )
    assert not checkpoints(spark) - checkpoints_before


def test_batching_starts_when_replicated_sums_exceed_matrix_size_and_covers_all_blocks(
    spark,
):
    n_blocks = 3 * spark.sparkContext.defaultParallelism + 1
    blocked = BlockedMatrix.build(
        create_sparse_matrix(spark, np.ones((1, 1))), 8, n_blocks
    )
    assert blocked.n_links == 1 and kmeans._waves(blocked, 100) == []
    batches = kmeans._waves(blocked, 10**9)
    assert len(batches) == 3 and [
        block for batch in batches for block in batch
    ] == list(range(n_blocks))
