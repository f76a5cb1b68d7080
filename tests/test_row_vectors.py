from __future__ import annotations

import numpy as np

from ratinglab.matrix.sparse import row_vectors
from tests.support import create_df, create_sparse_matrix, physical_plan, rows


def test_row_vectors_runs_collect_list_only_after_shuffle(spark):
    column_index = create_df(spark, [(0, 0), (1, 1)], "col_no int, movie_id bigint")
    vectors = row_vectors(
        create_sparse_matrix(spark, np.array([[1.0, 2.0], [3.0, 0.0]])), column_index
    )
    assert physical_plan(vectors).rindex("collect_list") < physical_plan(vectors).index(
        "Exchange"
    )
    assert rows(vectors) == [(0, 2, [0, 1], [1.0, 2.0], 1.5), (1, 2, [0], [3.0], 1.5)]
