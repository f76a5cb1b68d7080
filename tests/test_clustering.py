from __future__ import annotations

import numpy as np
import pandas as pd
import pytest
from numpy.testing import assert_allclose

from ratinglab.clustering import kmeans, linkage
from ratinglab.matrix.blocked import BlockedMatrix
from tests.brute_force import (
    assert_kmeans_converged,
    assert_maximal_clusters_within_diameter,
    complete_linkage_merges,
)
from tests.support import pairwise_distances, create_sparse_matrix, rows

# Two user clusters by two movie clusters, interleaved along each axis.
CLUSTERED_POINTS = np.outer(np.tile([1.0, -2.0], 20), np.tile([1.0, 0.5], 10))
RANDOM_POINTS = np.random.default_rng(3).normal(size=(60, 4))


def test_kmeans_recovers_known_clusters_on_both_axes(spark):
    for result in kmeans.cluster_both_axes(
        create_sparse_matrix(spark, CLUSTERED_POINTS), row_groups=5, column_groups=2
    ):
        actual = rows(
            result.assignments.selectExpr("id % 2", "group", "distance").distinct()
        )
        assert actual in ([(0, 1, 0.0), (1, 2, 0.0)], [(0, 2, 0.0), (1, 1, 0.0)])


def test_assignments_do_not_depend_on_block_count(spark):
    matrix = create_sparse_matrix(spark, RANDOM_POINTS)
    few_blocks, many_blocks = (
        kmeans.kmeans(BlockedMatrix.build(matrix, 8, n), 3, starts=2).assignments
        for n in (2, 300)
    )
    assert_allclose(rows(few_blocks), rows(many_blocks), atol=1e-9)


def test_empty_cluster_is_reseeded(spark, monkeypatch):
    # With these seeds, 1 and 5.4 start in the middle cluster and are then reassigned to its neighbours, emptying it.
    points = np.array([[0.0], [0.4], [1.0], [5.4], [5.6], [5.7], [5.8], [10.0]])
    monkeypatch.setattr(kmeans, "_seeds", lambda *_: [{0: 0, 2: 1, 7: 2}])
    assignments = (
        kmeans.kmeans(create_sparse_matrix(spark, points), 3, starts=1)
        .assignments.toPandas()
        .set_index("id")
    )
    assert_kmeans_converged(pd.DataFrame(points), assignments.group, 3)


def test_slowly_converging_start_runs_to_completion_and_is_selected(spark, monkeypatch):
    # The first start's cost plateaus near 69 while the second is at 45, but it eventually drops to 43.
    points = np.random.default_rng(204).normal(size=(60, 2))
    seeds = [[0, 1, 2], [3, 4, 5]]
    monkeypatch.setattr(
        kmeans,
        "_seeds",
        lambda *_: [{row: i for i, row in enumerate(seed_ids)} for seed_ids in seeds],
    )

    def compute_converged_cost(centroids: np.ndarray) -> float:
        for _ in range(50):
            distances = pairwise_distances(points, centroids)
            centroids = (
                pd.DataFrame(points).groupby(distances.argmin(axis=1)).mean().values
            )
        return np.sum(distances.min(axis=1) ** 2)

    costs = rows(kmeans.kmeans(create_sparse_matrix(spark, points), 3, starts=2).costs)
    assert_allclose(
        costs,
        [
            (1, compute_converged_cost(points[:3]), True),
            (2, compute_converged_cost(points[3:6]), False),
        ],
    )


def test_bounds_and_sparse_updates_match_lloyd_with_decreasing_data_transfer(
    spark, monkeypatch
):
    rng = np.random.default_rng(11)
    points = np.hstack(
        [
            rng.normal(size=(1500, 3)),
            rng.normal(size=(1500, 900)) * (rng.random((1500, 900)) < 0.005),
        ]
    )
    seeds = [range(6), range(6, 12)]
    sent_bytes = []
    n_rows_evaluated = spark.sparkContext.accumulator(0)
    monkeypatch.setattr(
        kmeans,
        "_seeds",
        lambda *_: [{row: i for i, row in enumerate(seed_ids)} for seed_ids in seeds],
    )
    original_checkpoint = kmeans.checkpoint
    original_reassign = kmeans._reassign

    def checkpoint_spy(state):
        checkpointed = original_checkpoint(state)
        sent_bytes.append(
            checkpointed.where("name = 'changes'")
            .selectExpr("sum(length(data))")
            .first()[0]
        )
        return checkpointed

    def reassign_spy(*args):
        block, gather_for = args[-1], args[-1].gather_for
        block.gather_for = lambda mask, links: n_rows_evaluated.add(
            int(mask.sum())
        ) or gather_for(mask, links)
        return original_reassign(*args)

    def run_lloyd(centroids: np.ndarray) -> tuple[float, int, np.ndarray]:
        labels = pairwise_distances(points, centroids).argmin(axis=1)
        for n_iterations in range(2, 100):
            distances = pairwise_distances(
                points, pd.DataFrame(points).groupby(labels).mean().values
            )
            if np.mean(distances.argmin(axis=1) != labels) <= kmeans.RESTLESS_SHARE:
                return (
                    np.sum(distances[np.arange(len(points)), labels] ** 2),
                    n_iterations,
                    labels,
                )
            labels = distances.argmin(axis=1)

    monkeypatch.setattr(kmeans, "checkpoint", checkpoint_spy)
    monkeypatch.setattr(kmeans, "_reassign", reassign_spy)
    result = kmeans.kmeans(create_sparse_matrix(spark, points), 6, starts=2)
    costs, iterations, labels = zip(
        *(run_lloyd(points[seed_ids]) for seed_ids in seeds)
    )
    assert_allclose([cost for _, cost, _ in rows(result.costs)], costs)
    assert [group - 1 for _, group in rows(result.assignments, "id", "group")] == list(
        labels[np.argmin(costs)]
    )
    assert sent_bytes[-2] < sent_bytes[1] / 10
    assert n_rows_evaluated.value < 0.75 * sum(iterations) * len(points)


def test_recomputing_sums_does_not_change_assignments(spark, monkeypatch):
    matrix = create_sparse_matrix(spark, RANDOM_POINTS)
    incremental = rows(kmeans.kmeans(matrix, 4, starts=2).assignments)
    monkeypatch.setattr(kmeans, "_MOST_PAGES", 3)
    assert_allclose(
        rows(kmeans.kmeans(matrix, 4, starts=2).assignments), incremental, atol=1e-9
    )


def test_wide_row_in_singleton_cluster_has_zero_centroid_distance(spark):
    values = 30 * np.random.default_rng(1).normal(size=(8, 40_000))
    assert (
        rows(
            kmeans.kmeans(create_sparse_matrix(spark, values), 8, starts=1).assignments,
            "distance",
        )
        == [(0.0,)] * 8
    )


def test_linkage_breaks_ties_by_id(spark):
    lattice = np.random.default_rng(5).integers(0, 3, (70, 3)).astype(float)
    tree = linkage.complete_linkage(create_sparse_matrix(spark, lattice))
    expected = complete_linkage_merges(
        pairwise_distances(lattice, lattice), range(len(lattice))
    )
    assert [merge[1:] for merge in rows(tree.merge_table())] == expected
    assert rows(tree.cut(height=0).select("n_clusters").distinct()) == [
        (len(np.unique(lattice, axis=0)),)
    ]
    assert rows(tree.cut(count=99).select("n_clusters").distinct()) == [(70,)]


@pytest.mark.parametrize("diameter", [2.0, 3.0, 4.5])
def test_clusters_are_within_max_diameter_and_cannot_be_merged(spark, diameter):
    clusters = linkage.cluster_by_max_diameter(
        create_sparse_matrix(spark, RANDOM_POINTS), diameter
    ).toPandas()
    assert clusters.cluster_id.nunique() > 1
    assert_maximal_clusters_within_diameter(
        clusters, pairwise_distances(RANDOM_POINTS, RANDOM_POINTS), diameter
    )


def test_sequential_starts_match_batched_starts_and_checkpoint_only_deltas(
    spark, monkeypatch
):
    values = (
        np.repeat(5 * np.eye(6), 4, axis=0)
        + np.random.default_rng(2).normal(size=(24, 6)) / 10
    )
    matrix = create_sparse_matrix(spark, values)
    stored_bytes = []
    original_checkpoint = kmeans.checkpoint
    blocked = BlockedMatrix.build(matrix, 8, 8)

    def checkpoint_spy(state):
        checkpointed = original_checkpoint(state)
        stored_bytes.append(
            checkpointed.where("name = 'changes'")
            .selectExpr("sum(length(data))")
            .first()[0]
        )
        return checkpointed

    with blocked.kept_in_place():
        batched = kmeans.kmeans(blocked, 4, starts=3)
        monkeypatch.setattr(kmeans, "checkpoint", checkpoint_spy)
        for name, limit in (
            ("_MOST_SUMS_AT_A_TIME", 1),
            ("_FEWEST_NUMBERS_TO_MERGE", 1),
            ("_MOST_GROWTH", 1.5),
        ):
            monkeypatch.setattr(kmeans, name, limit)
        sequential = kmeans.kmeans(blocked, 4, starts=3)
    assert_allclose(rows(sequential.costs), rows(batched.costs))
    assert_allclose(rows(sequential.assignments), rows(batched.assignments), atol=1e-9)
    # Only the four seed rows of one start are stored, at 12 bytes per cell, without replication per block.
    assert stored_bytes[0] == 4 * 6 * 12


def test_axes_of_large_matrix_are_clustered_sequentially(spark, monkeypatch):
    monkeypatch.setattr(kmeans, "_MOST_SUMS_AT_A_TIME", CLUSTERED_POINTS.size)
    monkeypatch.setattr(
        kmeans, "kmeans", lambda blocked, k, seed: (blocked.matrix.rows.name, k)
    )
    monkeypatch.delattr(kmeans, "concurrently")
    assert kmeans.cluster_both_axes(
        create_sparse_matrix(spark, CLUSTERED_POINTS), 3, 2
    ) == [("user_id", 3), ("movie_id", 2)]
