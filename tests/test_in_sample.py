from __future__ import annotations

from dataclasses import replace

import pyarrow as pa
import pytest

from ratinglab.models.additive import fit_model, store_training
from ratinglab.models.in_sample import _rebatch_by_user
from ratinglab.models.scoring import residuals
from ratinglab.sources.tables import read_movies, read_train
from tests.support import (
    assert_same_table,
    physical_plan,
    setting,
    count_shuffles,
    disable_broadcast_joins,
)
from tests.test_passes import write_skewed_ratings


@pytest.fixture(scope="module")
def fits(spark, tmp_path_factory):
    data_dir = write_skewed_ratings(tmp_path_factory.mktemp("ratings"), 2)
    ratings = read_train(spark, data_dir)
    movies = read_movies(spark, data_dir)
    baseline = fit_model(ratings, movies)
    with disable_broadcast_joins(spark), setting(
        spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "50"
    ):
        return (
            ratings,
            baseline,
            store_training(
                fit_model(ratings, movies, trend=baseline.trend, in_sample=True)
            ),
        )


def test_in_sample_residuals_match_baseline_without_extra_shuffle(spark, fits):
    ratings, baseline, in_sample = fits
    assert in_sample.training.hot_users.count() == 1
    assert_same_table(
        residuals(ratings, in_sample).toArrow(), residuals(ratings, baseline).toArrow()
    )
    with disable_broadcast_joins(spark):
        assert (
            count_shuffles(residuals(ratings, in_sample).repartition(2, "residual"))
            == 1
        )


def test_in_sample_user_effects_match_baseline(fits):
    def collect_user_effects(model) -> pa.Table:
        exploded = model.users.selectExpr(
            "*", "explode_outer(genre_effects) AS (genre, effect)"
        )
        return exploded.selectExpr(
            "user_id", "n", "user_effect", "genre", "effect", "genre_counts[genre]"
        ).toArrow()

    assert_same_table(
        collect_user_effects(fits[2]), collect_user_effects(fits[1]), 1e-12
    )


def test_residuals_fall_back_to_join_when_input_or_model_changes(fits):
    ratings, _, model = fits
    assert "Join" not in physical_plan(residuals(ratings, model))
    assert "Join" in physical_plan(residuals(ratings.where("rating > 3"), model))
    assert "Join" in physical_plan(
        residuals(ratings, replace(model, movies=model.movies.where("movie_id > 5")))
    )


def test_no_user_is_split_between_batches():
    batches = (
        pa.record_batch({"user_id": ids})
        for ids in ([1, 2], [2, 2], [], [2, 3, 4], [4])
    )
    assert [batch["user_id"].to_pylist() for batch in _rebatch_by_user(batches)] == [
        [1],
        [2, 2, 2, 2, 3],
        [4, 4],
    ]
