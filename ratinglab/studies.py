"""Error analysis jobs that publish multiple tables: the cohort report and the analysis of saved residuals."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ratinglab.clustering import profile
from ratinglab.clustering.kmeans import GROUPS, cluster_both_axes
from ratinglab.matrix.svd import gram_svd
from ratinglab.models import cohorts, low_rank, trees
from ratinglab.models.scoring import residuals
from ratinglab.models.tuning import tune_shrinkage
from ratinglab.operators.catalogue import explode_genres
from ratinglab.operators.distributions import box_stats, histogram
from ratinglab.operators.joins import enrich
from ratinglab.operators.tastes import genre_stats, user_genre_means
from ratinglab.session import concurrently
from ratinglab.sources.schemas import PAIR_KEYS
from ratinglab.sources.scratch import materialize, materialize_all
from ratinglab.sources.versions import Version, save_tables


def write_error_report(
    ratings: DataFrame, movies: DataFrame, report_dir: str
) -> Version:
    """Tune the shrinkage on valid ratings, refit once, and compare the highest-error users with a random cohort.

    Publishes ``members``, ``user_effect_histograms``, ``genre_stats``, ``error_boxes`` and ``genre_histograms``, each
    with the selected shrinkage in a ``best_lam`` column.
    """
    model = tune_shrinkage(ratings).refit(in_sample=True)
    members = materialize(cohorts.select_cohorts(ratings, residuals(ratings, model)))
    scored = materialize(
        residuals(materialize(cohorts.select_cohort_rows(ratings, members)), model)
    )
    genre_means = materialize(user_genre_means(scored, movies, by=["cohort"]))
    genre_histograms = (
        histogram(
            genre_means.where(F.col("cohort") == cohort),
            "mean_rating",
            ["cohort", "genre"],
            shared_range=True,
        )
        for cohort in ("worst", "random")
    )
    tables = {
        "members": cohorts.summarize_cohort_members(scored, model),
        "user_effect_histograms": histogram(
            cohorts.select_cohort_rows(model.users, members), "user_effect", ["cohort"]
        ),
        "genre_stats": genre_stats(scored, movies, by=["cohort"]),
        "error_boxes": box_stats(
            explode_genres(scored, movies), "bias_residual", ["cohort", "genre"]
        ),
        "genre_histograms": reduce(DataFrame.union, genre_histograms),
    }
    best_shrinkage = F.lit(model.shrinkage)
    return save_tables(
        {
            name: df.withColumn("best_lam", best_shrinkage)
            for name, df in tables.items()
        },
        report_dir,
    )


def analyze_residuals(scored: DataFrame, out_dir: str) -> Version:
    """Estimate the highest-error block's cells with four methods, using only a saved (user_id, movie_id, residual) table.

    Publishes the ``block``, its SVD factors, ``user_groups``, ``movie_groups`` and the per-cell ``estimates``: low-rank
    approximation, user cluster centroid, movie cluster centroid, and a random forest trained on both cluster labels.
    """
    matrix = low_rank.build_residual_matrix(low_rank.select_worst_block(scored))
    svd, clusterings = concurrently(
        scored.sparkSession,
        lambda: gram_svd(matrix, low_rank.RANK),
        lambda: cluster_both_axes(matrix, GROUPS, GROUPS),
    )
    user_groups, movie_groups = (clustering.assignments for clustering in clusterings)
    block = matrix.cells.toDF(*PAIR_KEYS, "residual")
    cells, approximation, user_centroids, movie_centroids = materialize_all(
        profile.label_pairs(block, user_groups, movie_groups),
        svd.estimates().toDF(*PAIR_KEYS, "low_rank"),
        profile.centroids(matrix, user_groups).toDF(
            "user_group", "movie_id", "user_centroid"
        ),
        profile.centroids(matrix.transposed(), movie_groups).toDF(
            "movie_group", "user_id", "movie_centroid"
        ),
    )
    joined = enrich(
        cells,
        (approximation, PAIR_KEYS),
        (user_centroids, ["user_group", "movie_id"]),
        (movie_centroids, ["movie_group", "user_id"]),
    )
    columns = [
        *block.columns,
        "low_rank",
        "user_group",
        "movie_group",
        "user_centroid",
        "movie_centroid",
    ]
    estimates = (
        trees.fit_forest(cells)
        .predict(joined)
        .selectExpr(*columns, "predicted AS forest")
    )
    tables = {
        "block": block,
        "user_groups": user_groups,
        "movie_groups": movie_groups,
        "estimates": estimates,
    }
    return save_tables(tables | low_rank.build_factor_tables(svd), out_dir)
