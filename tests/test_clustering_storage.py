from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import numpy as np

from ratinglab.clustering import kmeans
from ratinglab.sources.scratch import shared_folder
from tests.support import create_sparse_matrix


def test_clustering_both_axes_leaves_only_two_result_tables_on_disk(spark):
    matrix = create_sparse_matrix(spark, np.kron(np.eye(2), np.ones((3, 2))))
    scratch_dir = Path(urlparse(shared_folder(spark)).path)
    tables_before = set(scratch_dir.glob("table-*"))
    results = kmeans.cluster_both_axes(matrix, 2, 2)
    assert len(set(scratch_dir.glob("table-*")) - tables_before) == 2
    assert [result.assignments.count() for result in results] == [6, 4]
