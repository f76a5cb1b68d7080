from __future__ import annotations

import random

import pytest

from ratinglab.errors import DataCheckError
from ratinglab.operators.quality import require_known_keys
from ratinglab.operators.sampling import sample_keys_by_activity, sample_keys_uniform
from ratinglab.operators.splitting import (
    repair_cold_start,
    split_train_holdout,
    stratified_split,
)
from tests.brute_force import RATING_COLUMNS, draw_stratified
from tests.support import create_df, rows

_rng = random.Random(3)
RANDOM_RATINGS = [
    (_rng.randrange(150), _rng.randrange(60), _rng.uniform(0.5, 5), _rng.randrange(9))
    for _ in range(700)
]
CASES = {
    "continuous ratings": RANDOM_RATINGS,
    "all rows identical": [(1, 1, 4.0, 5)] * 101,
    "one pair at many times": [(1, 1, 1.0 + ts % 2, ts // 3) for ts in range(200)],
    "an empty stratum": [
        (user, 1, rating, 0) for user, rating in enumerate([1.0, 1.0, 5.0, 5.0])
    ],
    "a quota that floating point rounds up": [(user, 1, 3.0, 0) for user in range(30)],
}


@pytest.mark.parametrize("case", CASES)
def test_stratified_split_matches_full_sort_reference(spark, case):
    split_df = stratified_split(
        create_df(spark, CASES[case]).repartition(5), 0.1, seed=9
    )
    sampled, remaining = draw_stratified(CASES[case], 10, seed=9)
    assert rows(split_df, *RATING_COLUMNS, "drawn") == sorted(
        [(*row, True) for row in sampled] + [(*row, False) for row in remaining]
    )


def test_split_preserves_all_rows_and_has_no_cold_start_keys(spark):
    train, holdout = split_train_holdout(create_df(spark, RANDOM_RATINGS), 0.3, seed=1)
    assert sorted(rows(train) + rows(holdout)) == sorted(RANDOM_RATINGS)
    assert 150 < holdout.count() < 212
    require_known_keys(holdout, train)


def test_cold_start_checks_user_and_movie_independently(spark):
    schema = "user_id bigint, movie_id bigint"
    train = create_df(spark, [(1, 10), (2, 20)], schema)
    holdout = create_df(spark, [(1, 20), (3, 10), (3, 20), (1, 30)], schema)
    repaired_df = repair_cold_start(train, holdout)
    assert rows(repaired_df.where("split = 'holdout'")) == [(1, 20, "holdout", False)]
    assert rows(repaired_df.where("moved"), "user_id", "movie_id") == [
        (1, 30),
        (3, 10),
        (3, 20),
    ]
    with pytest.raises(DataCheckError, match="3 holdout rows"):
        require_known_keys(holdout, train)


def test_only_activity_weighted_sampling_favours_hot_user(spark):
    balanced_df = create_df(spark, RANDOM_RATINGS)
    skewed_df = create_df(
        spark,
        RANDOM_RATINGS
        + [(RANDOM_RATINGS[0][0], movie, 3.0, 0) for movie in range(700)],
    ).repartition(3)
    sample_counts = dict(
        rows(sample_keys_by_activity(skewed_df, "user_id", 40, seed=1))
    )
    assert (
        sum(sample_counts.values()) == 40 and sample_counts[RANDOM_RATINGS[0][0]] > 10
    )
    samples = [
        rows(sample_keys_uniform(df, "user_id", 40, seed=1), "user_id", "place")
        for df in (balanced_df, skewed_df)
    ]
    assert samples[0] == samples[1] and len(samples[0]) == 40
