from __future__ import annotations

import pytest

from ratinglab import cli, workflows
from ratinglab.operators import merging
from ratinglab.plans import ingest, modelling
from ratinglab.sources import folders
from ratinglab.sources.versions import latest_version, list_versions, load_tables
from tests.brute_force import Truth, five_stage_leaderboard
from tests.support import assert_same_table, create_df, rows


def test_interrupted_study_resumes_from_incomplete_stage(
    spark, odd_folder, tmp_path, monkeypatch
):
    original_create_empty_file = folders.create_empty_file

    def fail_before_publishing_residuals(session, path):
        if "/residuals/" in path:
            raise OSError("stopped by the test")
        original_create_empty_file(session, path)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="stopped by the test"
    ):
        patch.setattr(folders, "create_empty_file", fail_before_publishing_residuals)
        modelling.full_study_run(spark, odd_folder, str(tmp_path))
    result_df = workflows.run_study(spark, str(tmp_path / "downloads"), str(tmp_path))
    five_stage_leaderboard(result_df.toPandas(), Truth(odd_folder))
    attempts = {
        stage: len(list((tmp_path / stage).glob("0*")))
        for stage in ("snapshot", "model", "residuals")
    }
    assert attempts == {"snapshot": 1, "model": 1, "residuals": 2}
    snapshot = load_tables(spark, str(tmp_path / "snapshot"))
    assert rows(snapshot["unreadable_archives"], "archive_id") == [(2,), (3,), (4,)]
    rejection_reasons = rows(snapshot["rejected_lines"].select("reason").distinct())
    assert rejection_reasons == [
        ("bad_id",),
        ("bad_number",),
        ("field_count",),
        ("off_scale",),
    ]


@pytest.mark.parametrize(
    "job",
    [
        ingest.prepare_train_holdout,
        ingest.snapshot_round_trip,
        ingest.upsert_rating_feed,
        ingest.merge_catalogue_lines,
        modelling.refresh_model_from_feed,
    ],
)
def test_job_is_idempotent(spark, odd_folder, tmp_path, job):
    first_result, second_result = (
        job(spark, odd_folder, str(tmp_path)).toArrow() for _ in range(2)
    )
    assert_same_table(second_result, first_result)


def test_upsert_ignores_stale_ratings(spark, tmp_path):
    table = merging.rating_table(spark, str(tmp_path))
    table.replace(create_df(spark, [(1, 1, 3.0, 50), (2, 1, 3.0, 50)]))
    batch_df = create_df(
        spark, [(1, 1, 5.0, 49), (2, 1, 3.5, 50), (2, 1, 2.0, 50), (3, 1, 1.0, 0)]
    )
    for _ in range(2):
        merging.merge_ratings(table, batch_df)
    assert rows(table.read()) == [(1, 1, 3.0, 50), (2, 1, 3.5, 50), (3, 1, 1.0, 0)]
    assert [
        version.read("changes").count()
        for version in list_versions(spark, str(tmp_path))[1:]
    ] == [2, 0]


def test_cli_writes_report_from_snapshot(spark, odd_folder, tmp_path, capsys):
    cli.main(
        ["run", "snapshot_round_trip", odd_folder, "--out", str(tmp_path / "snapshot")]
    )
    cli.main(["report", str(tmp_path / "snapshot"), str(tmp_path / "report")])
    assert "movie_user" in capsys.readouterr().out
    report = latest_version(spark, str(tmp_path / "report"))
    assert report.names() == ["lambda_curve", "leaderboard", "sizes", "weekly_trend"]
    assert rows(report.read("lambda_curve").where("is_best"), "lam") * 4 == rows(
        report.read("leaderboard"), "best_lam"
    )


def test_cli_lists_all_jobs_with_descriptions(capsys):
    cli.main(["list"])
    assert [
        line.split(": ")[0] for line in capsys.readouterr().out.splitlines()
    ] == list(cli.find_jobs())
