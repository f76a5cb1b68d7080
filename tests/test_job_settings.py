"""Tests for jobs with non-default settings: cut heights that produce multiple clusters, and output directories."""

from __future__ import annotations

from functools import partial

import pytest
from numpy.testing import assert_allclose

from ratinglab import cli
from ratinglab.plans import clustering
from ratinglab.sources.versions import load_tables
from tests.brute_force import Truth, assert_maximal_clusters_within_diameter
from tests.support import assert_same_table, run_jobs

SAVING_JOBS = [
    clustering.centroid_profile,
    clustering.divisive_user_tree,
    clustering.tuned_residual_tree,
    clustering.residual_mining_run,
]


@pytest.fixture(scope="module")
def saved(spark, odd_folder, tmp_path_factory):
    out_dirs = {job: str(tmp_path_factory.mktemp(job.__name__)) for job in SAVING_JOBS}
    futures = run_jobs(
        spark,
        [partial(job, out_dir=out_dir) for job, out_dir in out_dirs.items()],
        odd_folder,
    )
    return {
        job.func: (future.result(), out_dirs[job.func])
        for job, future in futures.items()
    }


def test_height_cuts_produce_multiple_clusters(spark, odd_folder):
    ground_truth = Truth(odd_folder)
    users = clustering.user_height_cut(spark, odd_folder, height=4.5).toPandas()
    assert 2 < users.cluster_id.nunique() < len(users)
    assert_maximal_clusters_within_diameter(users, ground_truth.user_distances, 4.5)
    movies = (
        clustering.movie_tree_cuts(spark, odd_folder, height=7)
        .where("cut = 'height_7'")
        .toPandas()
    )
    clusters = ground_truth.block.columns.to_series()
    for left, right, *_ in (
        merge for merge in ground_truth.movie_merges if merge[2] <= 7
    ):
        clusters[clusters == right] = left
    assert 2 < clusters.nunique() < len(clusters)
    assert dict(zip(movies.movie_id, movies.cluster_id)) == clusters.to_dict()


def test_saved_centroids_and_start_costs(spark, odd_folder, saved):
    result, out_dir = saved[clustering.centroid_profile]
    members = result.to_pandas().set_index("user_id")
    tables = load_tables(spark, out_dir)
    costs = tables["start_costs"].toPandas()
    assert sorted(costs.start) == [1, 2, 3, 4, 5]
    assert_allclose(
        [costs.cost.min(), *costs.cost[costs.is_best]],
        members.distance @ members.distance,
        atol=1e-8,
    )
    centroids = (
        tables["centroids"]
        .toPandas()
        .pivot_table("value", "user_group", "movie_id", fill_value=0.0)
    )
    assert_allclose(
        centroids,
        Truth(odd_folder).matrix.groupby(members.user_group).mean(),
        atol=1e-8,
    )


def test_saved_nodes(spark, saved):
    result, out_dir = saved[clustering.divisive_user_tree]
    paths = result["path"].to_pylist()
    nodes = {path[:length] for path in paths for length in range(len(path) + 1)}
    sizes = {
        node.path: node.size for node in load_tables(spark, out_dir)["nodes"].collect()
    }
    assert sizes == {
        node: sum(path.startswith(node) for path in paths) for node in nodes
    }


def test_saved_tuning_curve(spark, saved):
    result, out_dir = saved[clustering.tuned_residual_tree]
    curve = load_tables(spark, out_dir)["tuning_curve"].toPandas()
    [best] = curve[curve.is_best].itertuples()
    assert (best.n_leaves, best.rmse) == (
        len(result["leaf"].unique()),
        pytest.approx(curve.rmse.min()),
    )


def test_mining_reruns_from_saved_residuals_without_ratings(spark, saved, tmp_path):
    result, out_dir = saved[clustering.residual_mining_run]
    cli.main(["mine", f"{out_dir}/residuals", str(tmp_path)])
    tables = load_tables(spark, str(tmp_path))
    assert {
        "block",
        "user_factors",
        "movie_factors",
        "user_groups",
        "movie_groups",
    } <= set(tables)
    assert_same_table(tables["estimates"].toArrow(), result)
