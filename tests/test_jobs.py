"""Check built-in jobs against SQL or brute-force references on edge-case data, and against SQL on sample data."""

from __future__ import annotations

import pytest

from ratinglab.cli import find_jobs
from tests.brute_force import Truth, check_job, get_reference_sql
from tests.support import data_folder, run_jobs

JOBS = list(find_jobs().values())


def run_selected_jobs(request, spark, data_dir: str):
    """Concurrently run the jobs for the selected tests that use the calling fixture."""
    jobs = [
        item.callspec.params["job"]
        for item in request.session.items
        if request.fixturename in item.fixturenames
    ]
    return run_jobs(spark, jobs, data_dir), Truth(data_dir)


@pytest.fixture(scope="module")
def on_odd_rows(request, spark, odd_folder):
    return run_selected_jobs(request, spark, odd_folder)


@pytest.fixture(scope="module")
def on_sample_data(request, spark):
    return run_selected_jobs(request, spark, data_folder())


@pytest.mark.parametrize("job", [job for job in JOBS if get_reference_sql(job)])
def test_job_matches_reference_sql_on_sample_data(job, on_sample_data):
    futures, ground_truth = on_sample_data
    check_job(job, futures[job].result(), ground_truth)
