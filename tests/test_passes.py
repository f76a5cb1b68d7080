"""Tests that multi-model jobs are correct on skewed data and need few scans of the ratings."""

from __future__ import annotations

import random
from pathlib import Path

from ratinglab.models.tuning import tune_shrinkage
from ratinglab.plans import modelling
from ratinglab.sources.tables import read_train
from tests.brute_force import Truth, check_job
from tests.odd_data import write_tables
from tests.support import (
    SUNDAY,
    WEEK,
    count_rows_read,
    run_jobs,
    disable_broadcast_joins,
)

N_RATINGS = 30_000


def write_skewed_ratings(data_dir: Path, years: int) -> str:
    """Write synthetic ratings in which one user and one movie each account for a third of the rows."""
    rng = random.Random(years)

    def generate_rating() -> tuple:
        user, movie = (
            0 if rng.random() < 1 / 3 else rng.randrange(n) for n in (1500, 100)
        )
        return (
            user,
            movie,
            rng.randint(1, 8) / 2 + user % 2,
            SUNDAY + WEEK + rng.randrange(51 * years * WEEK),
        )

    data_dir.mkdir(exist_ok=True)
    movies = [(movie, None, ("A", "A|B", "C", None)[movie % 4]) for movie in range(90)]
    write_tables(
        data_dir,
        ratings=[generate_rating() for _ in range(N_RATINGS)],
        holdout_ratings=[generate_rating()] * 9,
        movies=movies,
    )
    return str(data_dir)


def count_input_scans(spark, job, data_dir: str) -> float:
    return (
        count_rows_read(
            spark,
            lambda: check_job(job, job(spark, data_dir).toArrow(), Truth(data_dir)),
        )
        / N_RATINGS
    )


def test_tuned_report_needs_fewer_than_nine_scans(spark, tmp_path):
    assert (
        1
        < count_input_scans(
            spark, modelling.tuned_model_report, write_skewed_ratings(tmp_path, 2)
        )
        < 9
    )


def test_backtest_scan_count_does_not_grow_with_years(spark, tmp_path):
    scans_2y, scans_8y = (
        count_input_scans(
            spark, modelling.yearly_backtest, write_skewed_ratings(tmp_path / str(n), n)
        )
        for n in (2, 8)
    )
    assert 1 < scans_2y and scans_8y < scans_2y + 1


def test_tuning_detects_hot_user_and_jobs_run_without_broadcast_joins(spark, tmp_path):
    data_dir = write_skewed_ratings(tmp_path, 3)
    assert tune_shrinkage(read_train(spark, data_dir), grid=[0.5]).hot_users == [0]
    with disable_broadcast_joins(spark):
        for job, future in run_jobs(
            spark, [modelling.lambda_curve, modelling.yearly_backtest], data_dir
        ).items():
            check_job(job, future.result(), Truth(data_dir))
