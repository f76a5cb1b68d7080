from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest
from ratinglab.plans import modelling, modelling_sql
from ratinglab.sources.versions import load_tables
from tests.support import assert_same_table, data_folder, rows, run_sql

CELLS_SCHEMA = "row bigint, col bigint, value double"


def create_cells_df(spark, values: np.ndarray, mask: np.ndarray):
    row, column = np.nonzero(mask)
    return spark.createDataFrame(
        pa.table({"row": row, "col": column, "value": values[mask]})
    )


def brute_force_neighbours(
    values: np.ndarray, mask: np.ndarray, n: int, min_shared: int
) -> list[tuple]:
    filled = np.where(mask, values, 0.0)
    normalized = filled / np.maximum(np.linalg.norm(filled, axis=0), 1e-300)
    similarities = (normalized.T @ normalized).round(6)
    shared_counts = mask.T.astype(int) @ mask
    np.fill_diagonal(similarities, 0)
    result = []
    for column, (scores, counts) in enumerate(zip(similarities, shared_counts)):
        neighbours = sorted(
            np.flatnonzero((scores > 0) & (counts >= min_shared)),
            key=lambda j: -scores[j],
        )[:n]
        result += [
            (column, rank, j, counts[j], scores[j])
            for rank, j in enumerate(neighbours, 1)
        ]
    return result


def test_similar_movies_job_saves_neighbours(spark, tmp_path):
    modelling.similar_movies(spark, data_folder("sf0.01"), str(tmp_path))
    saved = load_tables(spark, str(tmp_path))["similar_movies"].toArrow()
    assert saved.num_rows > 1000
    assert_same_table(
        saved, run_sql(modelling_sql.SIMILAR_MOVIES, data_folder("sf0.01"))
    )
