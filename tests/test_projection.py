"""Tests for projecting new rows onto a saved decomposition and assigning them to existing clusters."""

from __future__ import annotations

import numpy as np
import pytest
from numpy.testing import assert_allclose

from ratinglab.clustering.assignment import nearest_centroids
from ratinglab.models import low_rank
from ratinglab.sources.versions import save_tables
from tests.support import pairwise_distances, create_df, create_sparse_matrix, rows

CELLS_SCHEMA = "user_id bigint, movie_id bigint, residual double"
CENTROIDS_SCHEMA = "group int, movie_id bigint, value double"


def test_fold_in_corrects_users_by_projection_and_leaves_others_unchanged(
    spark, tmp_path
):
    rng = np.random.default_rng(4)
    values = rng.normal(size=(12, 7))
    factors = low_rank.save_factors(
        create_sparse_matrix(spark, values), str(tmp_path), rank=3
    )
    new_values = np.vstack(
        [values[0], rng.normal(size=7), values[2:], rng.normal(size=7), np.zeros(7)]
    )
    cells = [
        (user, movie, float(new_values[user, movie]))
        for user in (0, 1, 12)
        for movie in range(7)
    ]
    folded_in_df = low_rank.fold_in_users(
        create_df(spark, [*cells, (12, 99, 2.0), (13, 99, 0.0)], CELLS_SCHEMA), factors
    )
    basis = np.linalg.svd(values)[2][:3]
    explained_ratio = np.sum((basis @ new_values[12]) ** 2) / (
        new_values[12] @ new_values[12] + 4
    )
    actual = rows(folded_in_df)
    assert [row[:4] for row in actual[2:]] == [
        (12, 8, 7, pytest.approx(explained_ratio)),
        (13, 1, 0, None),
    ]
    assert_allclose(actual[0][-1], rows(factors.read("user_factors"))[0][1])
    updated_factors = save_tables(
        low_rank.upsert_user_factors(factors, folded_in_df), str(tmp_path)
    )
    pairs = spark.range(new_values.size).selectExpr(
        "id div 7 AS user_id", "id % 7 AS movie_id", "0D AS base"
    )
    corrected = rows(low_rank.correct_with_factors(pairs, updated_factors))
    assert_allclose(
        [-row[-1] for row in corrected],
        (new_values @ basis.T @ basis).ravel(),
        atol=1e-9,
    )


def test_assigns_nearest_centroid_and_breaks_ties_by_lowest_group_id(spark):
    rng = np.random.default_rng(6)
    points = rng.integers(-2, 3, (80, 5)).astype(float)
    centroids = rng.integers(-1, 2, (4, 5)).astype(float)
    centroids[:, 4], centroids[3] = 0.0, centroids[1]
    centroid_rows = [
        (10 * group, column, float(centroids[group, column]))
        for group in range(4)
        for column in range(4)
    ]
    matrix = create_sparse_matrix(spark, points)
    distances = pairwise_distances(points, centroids)
    actual = rows(
        nearest_centroids(matrix, create_df(spark, centroid_rows, CENTROIDS_SCHEMA))
    )
    assert [group for _, group, _ in actual] == list(10 * distances.argmin(axis=1))
    assert_allclose(
        [distance for *_, distance in actual], distances.min(axis=1), atol=1e-7
    )
    assert rows(nearest_centroids(matrix, create_df(spark, [], CENTROIDS_SCHEMA))) == [
        (row, None, None) for row in range(80)
    ]
    empty_matrix = low_rank.build_residual_matrix(create_df(spark, [], CELLS_SCHEMA))
    assert (
        rows(
            nearest_centroids(
                empty_matrix, create_df(spark, centroid_rows, CENTROIDS_SCHEMA)
            )
        )
        == []
    )
