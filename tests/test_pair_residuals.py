from __future__ import annotations

from pathlib import Path
from urllib.parse import urlparse

import pyarrow.parquet as pq

from ratinglab.models import low_rank, scoring
from ratinglab.models.additive import fit_model, store_training
from ratinglab.operators import sizing
from ratinglab.sources.scratch import discard, materialize
from tests.support import SUNDAY, assert_same_table, count_rows_shuffled


def generate_ratings(spark, n_hot: int = 0):
    """Generate 4000 ratings (the last 100 repeat a user-movie pair), plus `n_hot` ratings from one hot user."""
    user_expr = "if(id < 4000, id % 3900 div 13, 1000) AS user_id"
    movie_expr = "id % 3900 * 7 % 40 AS movie_id"
    columns = (
        user_expr,
        movie_expr,
        "1D + pmod(hash(id), 5) AS rating",
        f"{SUNDAY} + id * 500 AS ts",
    )
    return materialize(spark.range(4000 + n_hot).selectExpr(*columns))


def test_pair_residuals_shuffles_only_duplicate_pairs_and_hot_users(spark):
    ratings = generate_ratings(spark, n_hot=9000)
    results = []
    model = store_training(fit_model(ratings, in_sample=True))
    assert model.training.hot_users.count() == 1
    assert (
        count_rows_shuffled(
            spark, lambda: results.append(scoring.pair_residuals(ratings, model))
        )
        < 1500
    )
    assert_same_table(
        results[0].toArrow(),
        low_rank.compute_residual_cells(scoring.residuals(ratings, model)).toArrow(),
    )
    files = [Path(urlparse(uri).path) for uri in results[0].inputFiles()]
    discard(*results)
    assert files and not any(path.exists() for path in files)


def test_loaded_model_scores_users_in_batches_and_matrix_reuses_files(
    spark, monkeypatch
):
    ratings = generate_ratings(spark)
    batch_sizes = []
    score = scoring.residuals
    model = fit_model(ratings)
    expected = low_rank.compute_residual_cells(score(ratings, model)).toArrow()
    monkeypatch.setattr(sizing, "_STORED_BYTES_PER_SLICE", 1)
    monkeypatch.setattr(
        scoring,
        "residuals",
        lambda df, batch_model: batch_sizes.append(batch_model.users.count())
        or score(df, batch_model),
    )
    cells = scoring.pair_residuals(ratings, model)
    assert_same_table(cells.toArrow(), expected)
    assert sum(batch_sizes) == 300 and max(batch_sizes) < 120
    assert set(low_rank.build_residual_matrix(cells).cells.inputFiles()) == set(
        cells.inputFiles()
    )


def test_store_residuals_omits_intermediate_terms_and_returns_equivalent_model(spark):
    ratings = generate_ratings(spark, n_hot=9000)
    fitted_model = fit_model(ratings, in_sample=True)
    (residuals_df, model), full_model = scoring.store_residuals(
        fitted_model
    ), store_training(fitted_model)
    expected = scoring.residuals(ratings, full_model)
    assert_same_table(
        residuals_df.toArrow(),
        expected.select("user_id", "movie_id", "residual").toArrow(),
    )
    assert_same_table(scoring.residuals(ratings, model).toArrow(), expected.toArrow())
    written_columns = pq.read_schema(urlparse(residuals_df.inputFiles()[0]).path).names
    assert written_columns == [
        "user_id",
        "movie_id",
        "n",
        "user_effect",
        "genre_effects",
        "genre_counts",
        "residual",
    ]
