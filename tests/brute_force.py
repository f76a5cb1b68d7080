"""Brute-force reference checks, in dense NumPy and plain Python, for jobs that cannot be expressed in SQL."""

from __future__ import annotations

import hashlib
import io
import re
import tempfile
import zipfile
from functools import cached_property
from importlib import import_module
from importlib.util import find_spec
from itertools import product
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
from numpy.testing import assert_allclose

from ratinglab.plans import (
    clustering,
    common_sql,
    diagnostics,
    factorisation_sql,
    ingest,
    modelling,
    modelling_sql,
    profile,
)
from tests.odd_data import write_tables
from tests.support import (
    assert_same_table,
    to_dense_matrix,
    pairwise_distances,
    run_sql,
)

PAIR_COLUMNS = ["user_id", "movie_id"]
RATING_COLUMNS = [*PAIR_COLUMNS, "rating", "ts"]
CHECKS = {}


def register_check(job):
    """Return a decorator that registers a ``(result, truth)`` function as the check for a job."""
    return lambda check: CHECKS.setdefault(job, check)


def get_reference_sql(job) -> str | None:
    """Return the job's reference query from its companion ``_sql`` module, if any."""
    module_name = f"{job.__module__}_sql"
    return find_spec(module_name) and getattr(
        import_module(module_name), job.__name__.upper(), None
    )


def check_job(job, result: pa.Table, truth: Truth) -> None:
    """Validate a job's result against its reference SQL, falling back to its registered check."""
    if sql := get_reference_sql(job):
        assert_same_table(result, run_sql(sql, truth.data_dir))
    else:
        CHECKS[job](result.to_pandas(), truth)


class Truth:
    """Reference results for a data directory, computed without Spark."""

    def __init__(self, data_dir: str):
        self.data_dir = data_dir

    def sql(self, query: str) -> pd.DataFrame:
        return run_sql(query, self.data_dir).to_pandas()

    @cached_property
    def train(self) -> pd.DataFrame:
        return self.sql(modelling_sql.TRAIN_RESIDUALS).rename(
            columns={"prediction": "base"}
        )

    @cached_property
    def holdout(self) -> pd.DataFrame:
        return self.sql(modelling_sql.HOLDOUT_PREDICTIONS).rename(
            columns={"pred_genre": "base"}
        )

    @cached_property
    def bridge(self) -> pd.DataFrame:
        return self.sql(f"WITH {common_sql.BRIDGE} SELECT * FROM bridge")

    @cached_property
    def matrix(self) -> pd.DataFrame:
        return to_dense_matrix(pa.table(self.train))

    @cached_property
    def feed_user_ratings(self) -> pd.DataFrame:
        """Residuals of the deduplicated feed events and of the same users' training ratings."""
        events_sql = f"(SELECT {', '.join(RATING_COLUMNS)} FROM (SELECT DISTINCT ON (event_id) * FROM rating_feed))"
        feed = self.sql(
            modelling_sql.HOLDOUT_PREDICTIONS.replace("holdout_ratings", events_sql)
        )
        history = self.train[self.train.user_id.isin(feed.user_id)]
        return pd.concat(
            [history, feed.assign(residual=feed.pred_genre - feed.rating)]
        )[[*PAIR_COLUMNS, "residual"]]

    @cached_property
    def block_cells(self) -> pd.DataFrame:
        return self.sql(factorisation_sql.WORST_RESIDUAL_BLOCK)[
            [*PAIR_COLUMNS, "residual"]
        ]

    @cached_property
    def block(self) -> pd.DataFrame:
        return to_dense_matrix(pa.table(self.block_cells))

    @cached_property
    def movie_distances(self) -> np.ndarray:
        movie_vectors = np.ascontiguousarray(self.block.values.T)
        return pairwise_distances(movie_vectors, movie_vectors)

    @cached_property
    def user_distances(self) -> np.ndarray:
        user_vectors = np.ascontiguousarray(self.block.values)
        return pairwise_distances(user_vectors, user_vectors)

    @cached_property
    def movie_merges(self) -> list[tuple]:
        return complete_linkage_merges(self.movie_distances, self.block.columns)

    @cached_property
    def archives(self) -> dict[int, list[tuple] | None]:
        """Mapping of archive id to its (member, line_no, line) rows, or None if the archive is unreadable."""
        lines_by_archive = {}
        for archive_id, content in self.sql("SELECT * FROM rating_archives").itertuples(
            index=False
        ):
            try:
                archive = zipfile.ZipFile(io.BytesIO(content))
                names = {
                    name
                    for name in archive.namelist()
                    if name.split("/")[-1] in ("ratings.dat", "movies.dat")
                }
                lines_by_archive[archive_id] = [
                    (name, line_no, line.decode(errors="replace"))
                    for name in names
                    for line_no, line in enumerate(
                        archive.read(name).splitlines(), start=1
                    )
                ]
            except zipfile.BadZipFile:
                lines_by_archive[archive_id] = None
        return lines_by_archive

    @cached_property
    def archive_lines(self) -> pd.DataFrame:
        lines = [
            (archive_id, *line)
            for archive_id, lines in self.archives.items()
            for line in lines or []
        ]
        return pd.DataFrame(
            sorted(lines), columns=["archive_id", "member", "line_no", "line"]
        )

    @cached_property
    def prepared(self) -> tuple[list[tuple], list[tuple], dict[int, tuple]]:
        """The train rows, holdout rows and movie catalogue parsed from the archives."""
        ratings, catalogue = [], {}
        for member, line in zip(self.archive_lines.member, self.archive_lines.line):
            movie_id, title, genres = [*line.split("::", 2), "", ""][:3]
            if member.endswith("ratings.dat") and (parsed := parse_rating(line)):
                ratings.append(parsed)
            elif member.endswith("movies.dat") and re.fullmatch(
                " *[0-9]{1,18} *", movie_id
            ):
                catalogue[int(movie_id)] = (title, genres)
        sampled, remaining = draw_stratified(ratings, 10, seed=1)
        train_users = {row[0] for row in remaining}
        train_movies = {row[1] for row in remaining}
        cold_start_rows = [
            row
            for row in sampled
            if row[0] not in train_users or row[1] not in train_movies
        ]
        return (
            remaining + cold_start_rows,
            [
                row
                for row in sampled
                if row[0] in train_users and row[1] in train_movies
            ],
            catalogue,
        )


def parse_rating(line: str) -> tuple | None:
    fields = [field.strip(" ") for field in line.split("::")]
    patterns = ["[0-9]{1,18}", "[0-9]{1,18}", r"[0-9]+(\.[0-9]+)?", "[0-9]{1,18}"]
    if (
        len(fields) == 4
        and all(map(re.fullmatch, patterns, fields))
        and 0.5 <= float(fields[2]) <= 5
    ):
        return int(fields[0]), int(fields[1]), float(fields[2]), int(fields[3])
    return None


def draw_stratified(
    ratings: list[tuple], inverse_fraction: int, seed: int
) -> tuple[list[tuple], list[tuple]]:
    bin_edges = np.unique(
        np.quantile([row[2] for row in ratings], [0, 0.25, 0.5, 0.75, 1])
    )
    strata, sampled, remaining = {}, [], []
    for row in sorted(
        ratings,
        key=lambda r: (
            hashlib.md5(f"{seed}:{r[0]}:{r[1]}".encode()).hexdigest(),
            r[3],
            r[2],
        ),
    ):
        strata.setdefault(max(1, np.searchsorted(bin_edges, row[2])), []).append(row)
    for stratum in strata.values():
        sample_size = -(-len(stratum) // inverse_fraction)
        sampled = sampled + stratum[:sample_size]
        remaining = remaining + stratum[sample_size:]
    return sampled, remaining


def complete_linkage_merges(distances: np.ndarray, ids) -> list[tuple]:
    """Run naive complete linkage, returning (left id, right id, height, size) for each merge of the two closest clusters."""
    cluster_distances = distances.round(6)
    sizes = np.ones(len(ids), int)
    merges = []
    np.fill_diagonal(cluster_distances, np.inf)
    for _ in range(len(ids) - 1):
        left, right = divmod(cluster_distances.argmin(), len(ids))
        sizes[left] += sizes[right]
        merges.append(
            (ids[left], ids[right], cluster_distances[left, right], sizes[left])
        )
        cluster_distances[left] = cluster_distances[:, left] = cluster_distances[
            [left, right]
        ].max(axis=0)
        cluster_distances[right] = cluster_distances[:, right] = np.inf
    return merges


def low_rank_corrections(
    block: pd.DataFrame, rank: int, pairs: pd.DataFrame
) -> np.ndarray:
    """Return the truncated SVD estimate for each (user, movie) pair, or NaN for pairs outside the block."""
    u, d, vt = np.linalg.svd(block.values, full_matrices=False)
    padded = np.pad(
        (u[:, :rank] * d[:rank]) @ vt[:rank], (0, 1), constant_values=np.nan
    )
    return padded[
        block.index.get_indexer(pairs.user_id),
        block.columns.get_indexer(pairs.movie_id),
    ]


def rms(errors) -> float:
    return float(np.sqrt(np.mean(np.square(errors))))


def assert_same_frame(
    actual: pd.DataFrame, expected: pd.DataFrame, tolerance: float = 1e-8
) -> None:
    actual, expected = (
        pa.Table.from_pandas(df, preserve_index=False)
        for df in (actual[expected.columns], expected)
    )
    assert_same_table(actual, expected.cast(actual.schema), tolerance)


def assert_kmeans_converged(
    vectors: pd.DataFrame, labels: pd.Series, k: int
) -> pd.Series:
    """Assert that the labels are a converged k-means clustering, and return each row's distance to its centroid."""
    assert sorted(labels.index) == list(vectors.index)
    labels = labels[vectors.index]
    assert labels.nunique() == min(k, len(np.unique(vectors.values.round(10), axis=0)))
    centroids = vectors.groupby(labels).mean()
    distances = pairwise_distances(centroids.values, vectors.values).T
    assigned_distances = distances[
        np.arange(len(labels)), centroids.index.get_indexer(labels)
    ]
    assert np.mean(assigned_distances > distances.min(axis=1) + 1e-6) <= 0.01
    return pd.Series(assigned_distances, vectors.index)


def assert_valid_clustering(
    result: pd.DataFrame, vectors: pd.DataFrame, entity: str, k: int
) -> pd.DataFrame:
    result = result.set_index(f"{entity}_id").sort_index()
    labels = result[f"{entity}_group"]
    assert set(labels) == set(range(1, labels.nunique() + 1))
    assert_allclose(
        result.distance, assert_kmeans_converged(vectors, labels, k), atol=1e-6
    )
    assert (result.group_size == labels.map(labels.value_counts())).all()
    return result


def assert_user_and_movie_clusterings(
    result: pd.DataFrame, matrix: pd.DataFrame, n_user_groups: int, n_movie_groups: int
) -> None:
    for entity, vectors, k in (
        ("user", matrix, n_user_groups),
        ("movie", matrix.T, n_movie_groups),
    ):
        labels = (
            result[[f"{entity}_id", f"{entity}_group"]]
            .drop_duplicates()
            .set_index(f"{entity}_id")
        )
        assert_kmeans_converged(vectors, labels[f"{entity}_group"], k)


def assert_correction(
    result: pd.DataFrame,
    truth: Truth,
    block: pd.DataFrame,
    rank: int,
    rtol: float = 1e-7,
) -> None:
    assert sorted(result.split) == ["holdout", "train"]
    for row in result.itertuples():
        scored = getattr(truth, row.split)
        errors = scored.base - scored.rating
        estimates = low_rank_corrections(block, rank, scored)
        assert row.n == len(scored)
        assert (
            "n_in_block" not in result or row.n_in_block == np.isfinite(estimates).sum()
        )
        expected = [rms(errors), rms(errors - np.nan_to_num(estimates))]
        assert_allclose(
            [row.rmse_before, row.rmse_after], expected, rtol=rtol, atol=1e-7
        )


@register_check(ingest.read_archive_lines)
def archive_lines(result, truth):
    assert_same_frame(result, truth.archive_lines)


@register_check(ingest.prepare_train_holdout)
def prepared_tables(result, truth):
    train, holdout, catalogue = truth.prepared
    splits = {"train": train, "holdout": holdout}
    expected = [
        (*row, *catalogue.get(row[1], (None, None)), name)
        for name, rows in splits.items()
        for row in rows
    ]
    assert_same_frame(result, pd.DataFrame(expected, columns=result.columns))


@register_check(modelling.full_study_run)
def five_stage_leaderboard(result, truth):
    train, holdout, catalogue = truth.prepared
    with tempfile.TemporaryDirectory() as tmp_dir:
        movies = [(movie_id, *metadata) for movie_id, metadata in catalogue.items()]
        write_tables(
            Path(tmp_dir), ratings=train, holdout_ratings=holdout, movies=movies
        )
        study_truth = Truth(tmp_dir)
        expected = study_truth.sql(modelling_sql.MODEL_LEADERBOARD)
        estimates = np.nan_to_num(
            low_rank_corrections(study_truth.block, 500, study_truth.holdout)
        )
    expected.loc[4] = (
        5,
        "low_rank",
        len(holdout),
        rms(study_truth.holdout.base - estimates - study_truth.holdout.rating),
    )
    assert_same_frame(result, expected, 1e-7)


@register_check(profile.approx_distinct_audience)
def audience(result, truth):
    ratings = truth.sql("SELECT user_id, movie_id FROM ratings")
    by_genre = pd.concat(
        [ratings.merge(truth.bridge), ratings.assign(genre="")]
    ).groupby("genre")
    result = result.set_index("genre").sort_index()
    assert result.n_ratings.to_dict() == by_genre.size().to_dict()
    assert_allclose(
        result[["approx_users", "approx_movies"]], by_genre.nunique(), rtol=0.03
    )


@register_check(diagnostics.approx_residual_quantiles)
def residual_quantiles(result, truth):
    by_genre = truth.train.merge(truth.bridge).groupby("genre").bias_residual
    assert sorted(zip(result.genre, result.pct)) == sorted(
        product(by_genre.groups, (1, 25, 50, 75, 99))
    )
    for row in result.itertuples():
        values = by_genre.get_group(row.genre)
        min_rank = (values < row.estimate - 1e-8).sum() + 1
        max_rank = (values <= row.estimate + 1e-8).sum()
        tolerance = 0.001 * row.n + 1
        assert (
            row.n == len(values)
            and min_rank <= max_rank
            and min_rank - tolerance <= row.n * row.pct / 100 <= max_rank + tolerance
        )


@register_check(modelling.top_recommendations)
def recommendations(result, truth):
    users = truth.sql(
        "SELECT DISTINCT user_id FROM score_requests WHERE user_id IS NOT NULL"
    ).user_id
    assert_same_frame(
        result,
        pd.DataFrame(expected_recommendations(truth, users), columns=result.columns),
    )


def expected_recommendations(truth: Truth, users) -> list[tuple]:
    effects = dict(
        list(
            truth.sql(modelling_sql.FIT_RATING_MODEL)
            .set_index("term_key")
            .groupby("term")
        )
    )
    movie_effects = effects["movie"].effect.sort_index()
    has_genre = pd.crosstab(truth.bridge.movie_id, truth.bridge.genre).reindex(
        movie_effects.index, fill_value=0
    )
    user_genre_effects = (
        effects["user_genre"]
        .pivot(columns="genre", values="effect")
        .reindex(users, columns=has_genre.columns)
    )
    rated = truth.train.groupby("user_id").movie_id.unique()
    genre_matrix = has_genre.values.astype(float)
    expected = []
    for user, genre_effects in zip(users, user_genre_effects.values):
        genre_mean = (
            genre_matrix
            @ np.nan_to_num(genre_effects)
            / np.maximum(genre_matrix @ np.isfinite(genre_effects), 1)
        )
        scores = (
            effects["mean"].effect[0]
            + effects["user"].effect.get(user, 0)
            + movie_effects
            + genre_mean
        ).round(9)
        top_scores = (
            scores.drop(rated.get(user, []))
            .sort_values(ascending=False, kind="stable")
            .head(10)
        )
        expected += [
            (user, rank, *entry)
            for rank, entry in enumerate(top_scores.items(), start=1)
        ]
    return expected


@register_check(modelling.joint_ridge_effects)
def ridge_optimum(result, truth):
    detrended = truth.sql(
        f"WITH {common_sql.MODEL} SELECT user_id, movie_id, excess FROM detrended"
    )
    entity_effects = {
        entity: effects.set_index("id").sort_index()
        for entity, effects in result.groupby("side")
    }
    for entity, other_entity in (("user", "movie"), ("movie", "user")):
        residuals = (
            detrended.excess
            - detrended[f"{other_entity}_id"].map(entity_effects[other_entity].effect)
        ).groupby(detrended[f"{entity}_id"])
        assert entity_effects[entity].n.to_dict() == residuals.size().to_dict()
        assert_allclose(
            entity_effects[entity].effect,
            residuals.sum() / (residuals.size() + 5),
            rtol=0,
            atol=1e-3,
        )


@register_check(modelling.observed_cell_factor_model)
def factors_beat_the_base(result, truth):
    assert_same_frame(
        result, truth.holdout[RATING_COLUMNS].assign(base=truth.holdout.pred_bias)
    )
    dot_products = result.prediction - result.base
    is_known = result.user_id.isin(truth.train.user_id) & result.movie_id.isin(
        truth.train.movie_id
    )
    assert (dot_products[~is_known] == 0).all()
    assert_allclose(
        dot_products,
        dot_products.groupby([result.user_id, result.movie_id]).transform("first"),
        atol=1e-12,
    )
    assert rms(result.prediction - result.rating) < rms(result.base - result.rating)


@register_check(clustering.movie_pair_distances)
def movie_distances(result, truth):
    observed = to_dense_matrix(pa.table(truth.block_cells.assign(residual=1.0))).values
    ids, (a, b) = truth.block.columns, np.triu_indices(truth.block.shape[1], 1)
    columns = (
        ids[a],
        ids[b],
        (observed.T @ observed)[a, b],
        truth.movie_distances[a, b],
    )
    assert_same_frame(result, pd.DataFrame(dict(zip(result.columns, columns))), 1e-6)


@register_check(clustering.user_distance_summary)
def user_isolation(result, truth):
    off_diagonal = truth.user_distances + np.diag(np.full(len(truth.block), np.nan))
    distance_stats = (
        statistic(off_diagonal, axis=1)
        for statistic in (np.nanmin, np.nanmean, np.nanmax)
    )
    columns = (truth.block.index, np.linalg.norm(truth.block, axis=1), *distance_stats)
    assert_same_frame(result, pd.DataFrame(dict(zip(result.columns, columns))), 1e-6)


@register_check(clustering.movie_cluster_tree)
def dendrogram(result, truth):
    expected = [
        (step, *merge) for step, merge in enumerate(truth.movie_merges, start=1)
    ]
    assert_same_frame(result, pd.DataFrame(expected, columns=result.columns), 2e-6)


@register_check(clustering.movie_tree_cuts)
def dendrogram_cuts(result, truth):
    ids = truth.block.columns
    cuts = {
        "height_50": [merge for merge in truth.movie_merges if merge[2] <= 50],
        "count_5": truth.movie_merges[:-4],
    }
    for name, merges in cuts.items():
        clusters = pd.Series(ids)
        for left, right, _, _ in merges:
            clusters[clusters == right] = left
        columns = (
            name,
            ids,
            clusters,
            clusters.map(clusters.value_counts()),
            clusters.nunique(),
        )
        assert_same_frame(
            result[result.cut == name], pd.DataFrame(dict(zip(result.columns, columns)))
        )


def assert_maximal_clusters_within_diameter(
    result: pd.DataFrame, distances: np.ndarray, max_diameter: float
) -> None:
    ids, clusters, sizes = result.sort_values(result.columns[0]).values.T
    assert len(ids) == len(distances)
    for label in np.unique(clusters):
        assert label == ids[clusters == label].min() and set(
            sizes[clusters == label]
        ) == {np.sum(clusters == label)}
        for other_label in np.unique(clusters):
            assert (
                distances[np.ix_(clusters == label, clusters == other_label)].max()
                <= max_diameter
            ) == (label == other_label)


@register_check(clustering.user_height_cut)
def user_clusters(result, truth):
    assert_maximal_clusters_within_diameter(result, truth.user_distances, 30)


def assert_divisive_tree(
    members: pd.DataFrame, vectors: pd.DataFrame, max_depth: int
) -> None:
    assert (
        list(members.index) == list(vectors.index)
        and members.path.str.len().max() <= max_depth
    )
    for node in {path[:length] for path in members.path for length in range(max_depth)}:
        in_subtree = members.path.str.startswith(node)
        assert_kmeans_converged(
            vectors[in_subtree], members.path[in_subtree].str[: len(node) + 1], 2
        )
    centred = vectors - vectors.groupby(members.path).transform("mean")
    assert_allclose(members.distance, np.linalg.norm(centred, axis=1), atol=1e-6)
    assert (members.leaf_size == members.path.map(members.path.value_counts())).all()


@register_check(clustering.divisive_user_tree)
def user_tree(result, truth):
    assert_divisive_tree(result.set_index("user_id").sort_index(), truth.matrix, 4)


@register_check(clustering.divisive_movie_clusters)
def movie_tree_cut(result, truth):
    assert (
        sorted(result.movie_id) == list(truth.matrix.columns)
        and result.cluster.nunique() == 5
    )
    for _, cluster in result.groupby("cluster"):
        gram = (
            truth.matrix[cluster.movie_id].values.T
            @ truth.matrix[cluster.movie_id].values
        )
        diameter = np.sqrt(
            np.max(np.add.outer(gram.diagonal(), gram.diagonal()) - 2 * gram)
        )
        assert (
            set(cluster.cluster_size) == {len(cluster)}
            and diameter <= cluster.height.min() + 1e-6
        )


@register_check(clustering.kmeans_user_groups)
def user_groups(result, truth):
    assert_valid_clustering(result, truth.matrix, "user", 20)


@register_check(clustering.feed_user_groups)
def feed_users_at_their_nearest_means(result, truth):
    result = result.set_index("user_id").sort_index()
    feed_matrix = to_dense_matrix(pa.table(truth.feed_user_ratings))
    assert list(result.index[result.in_feed]) == list(feed_matrix.index) and len(
        feed_matrix
    )
    assert list(result.index[result.previous_group.notna()]) == list(truth.matrix.index)
    assert (result.user_group == result.previous_group)[~result.in_feed].all()
    updated_matrix = feed_matrix.combine_first(truth.matrix).fillna(0.0)
    centroids = (
        truth.matrix.groupby(result.previous_group)
        .mean()
        .reindex(columns=updated_matrix.columns, fill_value=0.0)
    )
    distances = pairwise_distances(updated_matrix.values, centroids.values)
    assert_allclose(
        result.distance,
        distances[np.arange(len(result)), result.user_group - 1],
        atol=1e-6,
    )
    assert_allclose(
        result.distance[result.in_feed],
        distances[result.in_feed].min(axis=1),
        atol=1e-6,
    )


@register_check(clustering.kmeans_movie_groups)
def movie_groups(result, truth):
    result = assert_valid_clustering(result, truth.matrix.T, "movie", 20)
    group_stddevs = truth.train.residual.groupby(
        truth.train.movie_id.map(result.movie_group)
    ).std()
    assert_allclose(result.group_sd, result.movie_group.map(group_stddevs), atol=1e-8)


@register_check(clustering.centroid_profile)
def centroid_means(result, truth):
    result = assert_valid_clustering(result, truth.matrix, "user", 60)
    row_means = truth.matrix.mean(axis=1)
    assert_allclose(result.row_mean, row_means, atol=1e-8)
    assert_allclose(
        result.centroid_mean,
        row_means.groupby(result.user_group).transform("mean"),
        atol=1e-8,
    )


@register_check(clustering.block_group_profile)
def levels_add_up(result, truth):
    levels = dict(list(result.groupby("level")))
    cells = truth.block_cells
    assert len(levels["group"]) == 20 and levels["group"].n_users.sum() == len(
        truth.block
    )
    for level in levels.values():
        totals = [level.n.sum(), level.n @ level.mean_abs, level.n @ level.mean_square]
        assert_allclose(
            totals,
            [len(cells), cells.residual.abs().sum(), cells.residual @ cells.residual],
        )


@register_check(clustering.block_movie_group_boxes)
def grouped_boxes(result, truth):
    result = result.set_index("movie_id").sort_index()
    assert_kmeans_converged(truth.block.T, result.movie_group, 20)
    quartiles = (
        truth.block_cells.groupby("movie_id")
        .residual.quantile([0.25, 0.5, 0.75])
        .unstack()
    )
    assert_allclose(result[["q1", "median", "q3"]], quartiles, atol=1e-8)


@register_check(clustering.co_cluster_features)
def labelled_ratings(result, truth):
    assert_same_frame(result, truth.train[[*PAIR_COLUMNS, "ts", "residual"]])
    assert_user_and_movie_clusterings(result, truth.matrix, 60, 10)
    assert (result.rounded_residual == (2 * result.residual).round() / 2).all()


@register_check(clustering.residual_forest_study)
def forest_predictions(result, truth):
    assert_same_frame(result, truth.block_cells)
    assert_user_and_movie_clusterings(result, truth.block, 20, 20)
    assert result.groupby(["user_group", "movie_group"]).predicted.nunique().eq(1).all()
    assert result.predicted.between(result.residual.min(), result.residual.max()).all()
    assert_allclose(result.rmse, rms(result.predicted - result.residual))
    assert result.rmse[0] < result.residual.std(ddof=0)


@register_check(clustering.forest_error_curve)
def forest_curve(result, truth):
    result = result.sort_values("n_trees")
    assert list(result.n_trees) == [1, 2, 3, 4, 5]
    assert_allclose(
        result.n_left_out / len(truth.block_cells),
        1 - (1 - np.exp(-1)) ** result.n_trees,
        atol=0.06,
    )
    assert result.in_sample_rmse.iloc[-1] < result.out_of_bag_rmse.iloc[-1]


@register_check(clustering.tuned_residual_tree)
def tree_leaves(result, truth):
    assert_same_frame(
        result, truth.train.groupby(PAIR_COLUMNS, as_index=False).residual.mean()
    )
    assert_user_and_movie_clusterings(result, truth.matrix, 20, 20)
    assert_allclose(
        result.predicted, result.groupby("leaf").residual.transform("mean"), atol=1e-8
    )
    assert result.leaf.nunique() > 1
    for _, leaf in result.groupby("leaf"):
        user_labels = leaf.user_group.unique()
        movie_labels = leaf.movie_group.unique()
        assert (
            result.user_group.isin(user_labels) & result.movie_group.isin(movie_labels)
        ).sum() == len(leaf)


@register_check(clustering.tree_tuning_curve)
def tuning_curve(result, truth):
    result = result.sort_values("complexity")
    assert len(result) >= 3 and result.n_leaves.is_monotonic_decreasing
    assert_allclose(result.rmse[result.is_best], [result.rmse.min()], strict=True)


@register_check(clustering.user_group_errors)
def errors_of_groups(result, truth):
    groups = result.set_index("user_id").user_group
    assert_kmeans_converged(truth.block, groups, 20)
    errors = (
        truth.train.merge(groups.reset_index())
        .eval("square = residual ** 2")
        .eval("size = abs(residual)")
    )
    for key, prefix in (("user_id", ""), ("user_group", "group_")):
        expected = errors.groupby(key).agg(
            n=("size", "size"),
            mean_square=("square", "mean"),
            mean_abs=("size", "mean"),
        )
        assert_allclose(
            result[prefix + expected.columns], expected.loc[result[key]], atol=1e-8
        )
    assert_allclose(result.overall_mean_square, rms(truth.train.residual) ** 2)
    assert (result.group_size == result.user_group.map(groups.value_counts())).all()


@register_check(clustering.residual_mining_run)
def four_estimates(result, truth):
    forest_predictions(
        result.assign(
            predicted=result.forest, rmse=rms(result.forest - result.residual)
        ),
        truth,
    )
    assert_allclose(
        result.low_rank, low_rank_corrections(truth.block, 500, result), atol=1e-6
    )
    for entity, other_entity, vectors in (
        ("user", "movie", truth.block),
        ("movie", "user", truth.block.T),
    ):
        centroids = (
            vectors.groupby(result.groupby(f"{entity}_id")[f"{entity}_group"].first())
            .mean()
            .stack()
        )
        expected = centroids[
            list(zip(result[f"{entity}_group"], result[f"{other_entity}_id"]))
        ]
        assert_allclose(result[f"{entity}_centroid"], expected, atol=1e-8)


@register_check(clustering.tree_holdout_study)
def corrected_by_the_tree(result, truth):
    cells = truth.train.groupby(PAIR_COLUMNS, as_index=False).residual.mean()
    cells = cells.merge(
        result[result.split == "train"][
            [*PAIR_COLUMNS, "user_group", "movie_group", "leaf"]
        ].drop_duplicates()
    )
    assert_user_and_movie_clusterings(cells, truth.matrix, 20, 20)
    for entity in ("user", "movie"):
        train_labels = cells.groupby(f"{entity}_id")[f"{entity}_group"].first()
        assert_allclose(
            result[f"{entity}_group"], result[f"{entity}_id"].map(train_labels)
        )
    leaf_means = result.leaf.map(cells.groupby("leaf").residual.mean())
    assert (
        leaf_means.isna() == (result.user_group.isna() | result.movie_group.isna())
    ).all()
    assert (
        result.leaf.nunique() > 1
        and result.groupby(["user_group", "movie_group"]).leaf.nunique().eq(1).all()
    )
    assert_allclose(result.prediction, result.base - leaf_means.fillna(0), atol=1e-8)
    for split in ("train", "holdout"):
        split_df = result[result.split == split]
        assert_same_frame(split_df, getattr(truth, split)[[*RATING_COLUMNS, "base"]])
        assert_allclose(split_df.rmse_before, rms(split_df.base - split_df.rating))
        assert_allclose(split_df.rmse_after, rms(split_df.prediction - split_df.rating))


@register_check(modelling.recommendation_quality)
def hits_of_lists(result, truth):
    relevant = truth.holdout[
        (truth.holdout.rating >= 4) & truth.holdout.movie_id.isin(truth.train.movie_id)
    ]
    relevant = (
        relevant[
            ~relevant.set_index(PAIR_COLUMNS).index.isin(
                truth.train.set_index(PAIR_COLUMNS).index
            )
        ]
        .groupby("user_id")
        .movie_id
    )
    relevant, rated = (
        relevant.agg(set),
        truth.train.groupby("user_id").movie_id.unique(),
    )
    rating_counts = (
        truth.train.groupby("movie_id")
        .size()
        .sort_values(ascending=False, kind="stable")
    )
    model_recs = pd.DataFrame(
        expected_recommendations(truth, relevant.index),
        columns=["user_id", "place", "movie_id", "score"],
    )
    popular_recs = {
        user: list(rating_counts.drop(rated.get(user, [])).index[:10])
        for user in relevant.index
    }
    discounts = 1 / np.log2(np.arange(2, 12))
    expected = []
    for method, recs_by_user in (
        ("model", model_recs.groupby("user_id").movie_id.agg(list).to_dict()),
        ("popular", popular_recs),
    ):
        hits = [
            np.flatnonzero([movie in relevant_movies for movie in recs_by_user[user]])
            for user, relevant_movies in relevant.items()
        ]
        metrics = [
            (len(h) / 10, len(h) / n, discounts[h].sum() / discounts[:n].sum())
            for h, n in zip(hits, relevant.map(len))
        ]
        recommended_movies = set().union(*recs_by_user.values())
        expected.append(
            (
                method,
                len(relevant),
                sum(map(len, hits)),
                len(recommended_movies),
                *np.mean(metrics, axis=0),
            )
        )
    assert_same_frame(result, pd.DataFrame(expected, columns=result.columns))


@register_check(modelling.yearly_backtest)
def year_by_year(result, truth):
    dated_ratings = truth.train[truth.train.ts.between(1, 253_402_300_799)][
        RATING_COLUMNS
    ]
    years = pd.to_datetime(dated_ratings.ts, unit="s").dt.year
    expected = []
    for year in sorted(set(years))[1:]:
        train = dated_ratings[years < year]
        test = dated_ratings[years == year]
        test = test.assign(ts=test.ts.clip(upper=train.ts.max()))
        tables = {
            "ratings": train,
            "holdout_ratings": test,
            "movies": truth.sql("SELECT * FROM movies"),
        }
        with tempfile.TemporaryDirectory() as tmp_dir:
            write_tables(
                Path(tmp_dir),
                **{
                    name: list(df.itertuples(index=False))
                    for name, df in tables.items()
                },
            )
            scored = Truth(tmp_dir).holdout
        is_known = scored.user_id.isin(train.user_id) & scored.movie_id.isin(
            train.movie_id
        )
        stage_columns = {
            "mean": "pred_mean",
            "time": "pred_time",
            "movie_user": "pred_bias",
            "user_genre": "base",
        }
        for step, (method, column) in enumerate(stage_columns.items(), start=1):
            errors = scored[column] - scored.rating
            expected.append(
                (
                    year,
                    step,
                    method,
                    len(train),
                    len(test),
                    is_known.sum(),
                    rms(errors),
                    rms(errors[is_known]),
                )
            )
    assert expected
    assert_same_frame(result, pd.DataFrame(expected, columns=result.columns))


def predict_all_stages(truth: Truth) -> pd.DataFrame:
    """Return the holdout predictions with one column per model stage."""
    predictions = truth.holdout[["pred_mean", "pred_time", "pred_bias", "base"]]
    return predictions.assign(
        low_rank=predictions.base
        - np.nan_to_num(low_rank_corrections(truth.block, 500, truth.holdout))
    )


@register_check(modelling.stage_gain_intervals)
def leaving_out_each_user(result, truth):
    squared_errors = (
        predict_all_stages(truth).values - truth.holdout[["rating"]].values
    ) ** 2
    users = truth.holdout.user_id
    gains = -np.diff(
        np.sqrt(
            [
                squared_errors[users != user].mean(axis=0)
                for user in [None, *users.unique()]
            ]
        )
    )
    gain = gains[0]
    jackknife_se = np.sqrt((users.nunique() - 1) * gains[1:].var(axis=0))
    metadata = [
        range(2, 6),
        ["time", "movie_user", "user_genre", "low_rank"],
        len(users),
        users.nunique(),
    ]
    expected = dict(
        zip(
            result.columns,
            [
                *metadata,
                gain,
                jackknife_se,
                gain - 1.96 * jackknife_se,
                gain + 1.96 * jackknife_se,
            ],
            strict=True,
        )
    )
    assert_same_frame(result, pd.DataFrame(expected))


@register_check(modelling.blended_model_study)
def ridge_regression_per_fold(result, truth):
    holdout = truth.holdout
    predictions = predict_all_stages(truth)
    cells = (
        truth.train.groupby(PAIR_COLUMNS)
        .bias_residual.mean()
        .rename_axis(["user_id", "similar_id"])
        .reset_index()
    )
    neighbours = (
        holdout[PAIR_COLUMNS]
        .drop_duplicates()
        .merge(truth.sql(modelling_sql.SIMILAR_MOVIES))
        .merge(cells)
    )
    sums = (
        neighbours.assign(shift=neighbours.similarity * neighbours.bias_residual)
        .groupby(PAIR_COLUMNS)[["shift", "similarity"]]
        .sum()
    )
    corrections = (sums["shift"] / (sums.similarity + 1)).reindex(
        pd.MultiIndex.from_frame(holdout[PAIR_COLUMNS]), fill_value=0
    )
    features = np.column_stack([np.diff(predictions), -corrections])
    targets = (holdout.rating - holdout.pred_mean).values
    folds = np.array(
        [
            int(hashlib.md5(f"7:{user}".encode()).hexdigest()[:8], 16) % 5
            for user in holdout.user_id
        ]
    )
    expected = []
    for fold in np.unique(folds):
        in_fold = folds == fold
        weights = np.linalg.lstsq(
            np.vstack([features[~in_fold], np.eye(5)]),
            np.pad(targets[~in_fold], (0, 5)),
        )[0]
        errors = rms((holdout.base - holdout.rating)[in_fold]), rms(
            features[in_fold] @ weights - targets[in_fold]
        )
        expected.append((fold, in_fold.sum(), *weights, *errors))
    assert_same_frame(result, pd.DataFrame(expected, columns=result.columns), 1e-5)


@register_check(clustering.effect_forest_study)
def forest_of_rectangles(result, truth):
    model_terms = truth.sql(modelling_sql.FIT_RATING_MODEL)
    for entity in ("user", "movie"):
        effects = model_terms[model_terms.term == entity].set_index("term_key").effect
        assert_allclose(
            result[f"{entity}_effect"],
            result[f"{entity}_id"].map(effects).fillna(0),
            atol=1e-9,
        )
    all_tree_preds = np.stack(result.tree_values)
    features = result[["user_effect", "movie_effect"]].values
    assert all_tree_preds.shape[1] == len(np.unique(all_tree_preds.T, axis=0)) == 5
    assert_allclose(result.prediction, result.base - all_tree_preds.mean(axis=1))
    residuals = (result.base - result.rating).where(result.split == "train")
    for tree_preds in all_tree_preds.T:
        assert len(set(tree_preds)) == 30
        for leaf_value in set(tree_preds):
            in_bounds = (features >= features[tree_preds == leaf_value].min(axis=0)) & (
                features <= features[tree_preds == leaf_value].max(axis=0)
            )
            assert (in_bounds.all(axis=1) == (tree_preds == leaf_value)).all()
            assert (
                residuals[tree_preds == leaf_value].min() - 1e-8
                <= leaf_value
                <= residuals[tree_preds == leaf_value].max() + 1e-8
            )
    for split in ("holdout", "train"):
        split_df = result[result.split == split]
        assert_same_frame(split_df, getattr(truth, split)[[*RATING_COLUMNS, "base"]])
        assert_allclose(split_df.rmse_before, rms(split_df.base - split_df.rating))
        assert_allclose(split_df.rmse_after, rms(split_df.prediction - split_df.rating))
    assert (split_df.rmse_after < split_df.rmse_before).all()
