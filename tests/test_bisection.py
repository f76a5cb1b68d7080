from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose
from pyspark.sql import functions as F

from ratinglab.clustering import kmeans
from ratinglab.matrix.blocked import CHANGES, BlockedMatrix
from tests.support import create_sparse_matrix, rows
from tests.test_scratch import checkpoints

# Four parent clusters of twelve rows, each with two well-separated subclusters.
VALUES = (
    np.random.default_rng(7).normal(size=(48, 6)) + 20 * (np.arange(48) % 2)[:, None]
)


def assert_bisection(spark, values: np.ndarray) -> None:
    """Bisect the four parent clusters and check sizes and centroid distances against the known subclusters."""
    blocked = BlockedMatrix.build(create_sparse_matrix(spark, values), 8, 3)
    members = blocked.matrix.rows.summary.withColumn("family", F.expr("int(id div 12)"))
    with blocked.used_up():
        assignments, _ = kmeans.run_kmeans_per_parent(blocked, members, 4, 2, 1, 1)
    subclusters = values.reshape(4, 6, 2, -1)
    distances = np.linalg.norm(
        subclusters - subclusters.mean(axis=1, keepdims=True), axis=3
    ).ravel()
    assert_allclose(
        rows(assignments, "id", "group_size", "distance"),
        [(i, 6, d) for i, d in enumerate(distances)],
    )


def test_row_is_multiplied_only_by_the_two_centroids_of_its_parent_cluster(
    spark, monkeypatch
):
    original_reassign = kmeans._reassign
    calls_by_width = [spark.sparkContext.accumulator(0) for _ in range(9)]

    def reassign_spy(*args):
        block, gather_for = args[-1], args[-1].gather_for
        block.gather_for = lambda mask, links: calls_by_width[links.shape[1]].add(
            1
        ) or gather_for(mask, links)
        return original_reassign(*args)

    monkeypatch.setattr(kmeans, "_reassign", reassign_spy)
    assert_bisection(spark, VALUES)
    assert [width for width, calls in enumerate(calls_by_width) if calls.value] == [2]


@pytest.mark.parametrize(
    ("sender", "waves"), [("_relay", []), ("_send_sums", [range(1), range(1, 3)])]
)
def test_wide_row_receives_only_the_sums_of_its_parent_cluster(
    spark, monkeypatch, sender, waves
):
    send, (n_expected_width, n_too_wide) = getattr(kmeans, sender), (
        spark.sparkContext.accumulator(0) for _ in range(2)
    )

    def send_spy(*args):
        arrays = send(*args)
        nonzeros_per_link = np.count_nonzero(arrays[CHANGES], axis=1)
        n_expected_width.add(int(np.sum(nonzeros_per_link == 2)))
        n_too_wide.add(int(np.sum(nonzeros_per_link > 2)))
        return arrays

    monkeypatch.setattr(kmeans, sender, send_spy)
    monkeypatch.setattr(kmeans, "_waves", lambda *_: waves)
    checkpoints_before = checkpoints(spark)
    assert_bisection(spark, np.tile(VALUES, 10))
    assert n_expected_width.value > 0 and n_too_wide.value == 0
    assert not checkpoints(spark) - checkpoints_before
