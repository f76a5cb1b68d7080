from __future__ import annotations

import math
import shutil

import pytest

from ratinglab.models import cohorts, low_rank, scoring, tuning
from ratinglab.models.additive import fit_model
from ratinglab.sources import schemas
from tests.support import SUNDAY, create_df, rows

RATINGS = [
    (1, 10, 5.0, SUNDAY),
    (1, 20, 3.0, SUNDAY),
    (2, 10, 4.0, SUNDAY),
    (2, 20, 2.0, SUNDAY),
]
MOVIES = [(10, "", "A"), (20, "", None), (30, "", "A|B"), (40, "", "B")]


@pytest.fixture(scope="module")
def model(spark):
    return fit_model(
        create_df(spark, RATINGS), create_df(spark, MOVIES, schemas.MOVIES), shrinkage=2
    )


def test_unseen_genre_is_excluded_from_mean(spark, model):
    requests = create_df(
        spark,
        [(1, 1, 30, SUNDAY), (2, 1, 40, SUNDAY), (3, None, None, None)],
        schemas.SCORE_REQUESTS,
    )
    predictions = rows(
        scoring.predict(requests, model).drop("user_id", "movie_id", "ts")
    )
    assert predictions == [
        (1, 4.5, True, False, True, 1),
        (2, 3.75, True, False, True, 0),
        (3, 3.5, False, False, False, 0),
    ]


def test_best_shrinkage_breaks_ties_by_smallest_value():
    assert tuning.select_best_shrinkage(range(4), [None, 0.9, 0.8 + 1e-13, 0.8]) == 2
    assert tuning.select_best_shrinkage([0], [None]) == 5


def test_worst_keys_are_ranked_by_max_absolute_error(spark):
    errors = [
        (1, 10, 0.0),
        (1, 10, 0.0),
        (1, 10, -3.0),
        (2, 20, 2.0),
        (2, 30, 2.0),
        (3, 20, 2.0),
    ]
    scored = create_df(
        spark, errors, "user_id bigint, movie_id bigint, residual double"
    )
    assert rows(cohorts.top_keys_by_error(scored, "user_id", 2)) == [
        (1, 3, 3.0, 1),
        (2, 2, 2.0, 2),
    ]
    assert rows(low_rank.select_worst_block(scored, n_users=2, n_movies=2)) == [
        (1, 10, -1.0),
        (2, 20, 2.0),
    ]
