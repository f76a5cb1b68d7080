from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from ratinglab.models import forest
from ratinglab.models.forest import Forest, fit_numeric_forest
from tests.support import create_df, physical_plan, rows

POINTS_SCHEMA = "id int, a double, b double, c double, residual double"


def create_points_df(spark, features: np.ndarray, target: np.ndarray):
    return create_df(spark, zip(range(len(target)), *features.T, target), POINTS_SCHEMA)


def best_first_tree(
    features: np.ndarray, target: np.ndarray, n_leaves: int, min_leaf_size: int
) -> np.ndarray:
    def sse(mask: np.ndarray) -> float:
        return (
            target[mask].var() * mask.sum() if mask.sum() >= min_leaf_size else np.inf
        )

    leaves = [np.ones(len(target), bool)]
    while len(leaves) < n_leaves:
        split_masks = [
            column <= value for column in features.T for value in np.unique(column)
        ]
        splits = [
            (index, leaf & mask, leaf & ~mask)
            for index, leaf in enumerate(leaves)
            for mask in split_masks
        ]
        index, *children = min(
            splits,
            key=lambda split: sse(split[1]) + sse(split[2]) - sse(leaves[split[0]]),
        )
        leaves[index : index + 1] = children
    return sum(leaf * target[leaf].mean() for leaf in leaves)


def test_forest_recovers_known_thresholds_regardless_of_partitioning(spark):
    rng = np.random.default_rng(1)
    features = rng.normal(size=(6000, 3))
    signal = 2.0 * (features[:, 0] > 0.4) - (features[:, 0] <= 0.4) * (
        features[:, 2] > -0.7
    )
    points = create_points_df(spark, features, signal + rng.normal(0, 0.3, len(signal)))
    model, repartitioned_model = (
        fit_numeric_forest(points.repartition(n), [*"abc"], ["id"], max_leaves=3)
        for n in (1, 5)
    )
    for tree in model.trees:
        assert (tree[""].feature, tree[""].threshold) == (
            "a",
            pytest.approx(0.4, abs=0.03),
        )
        assert (tree["0"].feature, tree["0"].threshold) == (
            "c",
            pytest.approx(-0.7, abs=0.03),
        )
    predicted = Forest.from_table(model.to_table(spark)).predict(points)
    assert np.allclose(
        rows(predicted, "id", "predicted"),
        rows(repartitioned_model.predict(points), "id", "predicted"),
    )
    assert (
        np.mean((np.array(rows(predicted, "id", "predicted"))[:, 1] - signal) ** 2)
        < 0.03
    )
    assert "Python" not in physical_plan(predicted)


def test_tree_without_bootstrap_matches_greedy_reference(spark, monkeypatch):
    monkeypatch.setattr(forest, "bootstrap_count", lambda _: F.lit(1))
    rng = np.random.default_rng(2)
    features = rng.integers(0, 9, (300, 3)).astype(float)
    target = rng.normal(size=300)
    features[:40, 1] = np.nan
    points = create_points_df(spark, features, target)
    model = fit_numeric_forest(points, ["a", "b", "c"], ["id"], trees=1, max_leaves=9)
    assert np.array(rows(model.predict(points), "id", "predicted"))[
        :, 1
    ] == pytest.approx(best_first_tree(features, target, 9, 5))


@pytest.mark.parametrize(
    ("known", "expected"),
    [([], 0.0), ([(1, None, 1, 2, 0.5), (2, 0, 0, 0, None)], 0.5)],
)
def test_too_few_rows_produce_single_leaf(spark, known, expected):
    model = fit_numeric_forest(
        create_df(spark, known, POINTS_SCHEMA), ["a", "b"], ["id"]
    )
    assert (
        model.predict(create_df(spark, [(0, None, 9.0, 0.0, 0.0)], POINTS_SCHEMA))
        .first()
        .tree_values
        == [expected] * 5
    )
