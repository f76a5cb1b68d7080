from __future__ import annotations

import numpy as np
from ratinglab.clustering.kmeans import KMeansResult
from ratinglab.plans import clustering
from ratinglab.sources.scratch import materialize
from tests.support import create_sparse_matrix, physical_plan, rows


def test_labelled_cells_are_materialized_to_avoid_repeated_joins(spark, monkeypatch):
    kmeans_result = KMeansResult(
        spark.range(2).selectExpr("id", "int(id + 1) AS group"), None
    )
    monkeypatch.setattr(
        clustering, "cluster_both_axes", lambda *_: [kmeans_result, kmeans_result]
    )
    cells = clustering._labelled_cells(
        create_sparse_matrix(spark, np.array([[1.0, 2.0], [3.0, 0.0]]))
    )
    assert "Join" not in physical_plan(cells)
    assert rows(cells) == [(0, 0, 1.0, 1, 1), (0, 1, 2.0, 1, 2), (1, 0, 3.0, 2, 1)]
