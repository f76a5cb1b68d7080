"""Tests for cluster-scale query plans: joins without broadcasts, predicate pushdown and column pruning."""

from __future__ import annotations

from functools import lru_cache

import pytest

from ratinglab.models.scoring import predict_stages
from ratinglab.operators import joins
from ratinglab.plans import diagnostics, genres, ingest, modelling, profile, sampling
from ratinglab.plans.common import fit_training_model
from ratinglab.sources.tables import read_holdout
from tests.brute_force import Truth, check_job
from tests.odd_data import write_tables
from tests.support import physical_plan, run_jobs, disable_broadcast_joins

JOBS = [
    ingest.upsert_rating_feed,
    profile.lookup_ratings,
    profile.holdout_coverage_check,
    genres.user_genre_pivot,
    sampling.repair_cold_start,
    modelling.train_residuals,
    modelling.explain_predictions,
    modelling.lambda_curve,
    modelling.top_recommendations,
    modelling.observed_cell_factor_model,
    diagnostics.cohort_residual_boxes,
]


@pytest.fixture(scope="module")
def shuffled_results(spark, odd_folder):
    with disable_broadcast_joins(spark):
        return run_jobs(spark, JOBS, odd_folder)


@pytest.mark.parametrize("job", JOBS)
def test_results_do_not_depend_on_broadcasts(job, shuffled_results, odd_folder):
    check_job(job, shuffled_results[job].result(), Truth(odd_folder))


@pytest.mark.parametrize(
    "job",
    [
        modelling.model_leaderboard,
        modelling.joint_ridge_effects,
        diagnostics.approx_residual_quantiles,
    ],
)
def test_hot_keys_are_probed_once_per_table_and_key_and_never_after_a_join(
    spark, odd_folder, monkeypatch, job
):
    probe_calls = []
    original_probe = joins._probe.__wrapped__

    def probe_spy(key_columns, slots):
        assert "Join" not in physical_plan(key_columns.rows)
        probe_calls.append(
            (tuple(key_columns.rows.inputFiles()), tuple(key_columns.rows.columns))
        )
        return original_probe(key_columns, slots)

    monkeypatch.setattr(joins, "_probe", lru_cache(probe_spy))
    with disable_broadcast_joins(spark):
        check_job(job, job(spark, odd_folder).toArrow(), Truth(odd_folder))
    assert 0 < len(probe_calls) == len(set(probe_calls)) <= 6


def test_scoring_uses_three_joins_and_no_python_udfs(spark, odd_folder):
    model = fit_training_model(spark, odd_folder)
    with disable_broadcast_joins(spark):
        plan = physical_plan(
            predict_stages(read_holdout(spark, odd_folder), model).select("pred_bias")
        )
    assert plan.count("SortMergeJoin") == 3
    for unwanted in (
        "Python",
        "Arrow",
        "Cartesian",
        "NestedLoop",
        "Aggregate",
        "genre_effects",
    ):
        assert unwanted not in plan


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, odd_folder, capsys):
    sampling.sample_users_uniform(spark, odd_folder).explain("formatted")
    assert (
        "GreaterThanOrEqual(rating,0.5), LessThanOrEqual(rating,5.0)"
        in capsys.readouterr().out
    )
    assert "ReadSchema: struct<movie_id:bigint>" in physical_plan(
        profile.genre_match_counts(spark, odd_folder)
    )


def test_reports_return_expected_rows_for_empty_tables(spark, tmp_path):
    write_tables(tmp_path)
    jobs = [
        profile.dataset_overview,
        profile.genre_match_counts,
        profile.holdout_coverage_check,
        modelling.tuned_model_report,
        diagnostics.cohort_rating_stats,
    ]
    for job, future in run_jobs(spark, jobs, str(tmp_path)).items():
        check_job(job, future.result(), Truth(str(tmp_path)))
