"""Error analysis for the additive model: largest residuals, and highest-error users versus a random cohort."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ratinglab import studies
from ratinglab.functions.genres import genre_list
from ratinglab.functions.numeric import round_for_ranking
from ratinglab.models import cohorts
from ratinglab.models.additive import RatingModel, fit_model
from ratinglab.models.low_rank import N_WORST_MOVIES, N_WORST_USERS
from ratinglab.models.scoring import attach_terms, residuals
from ratinglab.operators.catalogue import explode_genres
from ratinglab.operators.distributions import (
    approximate_percentiles,
    box_stats,
    histogram,
)
from ratinglab.operators.joins import lookup
from ratinglab.operators.sampling import sample_keys_by_activity
from ratinglab.operators.tastes import genre_stats, user_genre_means, with_genre_spread
from ratinglab.plans.common import (
    fit_training_model,
    resolve_output_folder,
    scored_train,
    materialize_train_residuals,
)
from ratinglab.sources.schemas import RATING_COLUMNS
from ratinglab.sources.scratch import materialize, materialize_all
from ratinglab.sources.tables import read_movies, read_train

_SPOT_CHECK_SEEDS = {"movie_id": 5, "user_id": 6}


def worst_predictions(spark: SparkSession, data_dir: str, n: int = 100) -> DataFrame:
    """Return the ``n`` training ratings with the largest absolute residuals."""
    return _worst_with_titles(
        scored_train(spark, data_dir), read_movies(spark, data_dir), n
    )


def residual_spot_check(
    spark: SparkSession, data_dir: str, n_drawn: int = 50, n: int = 100
) -> DataFrame:
    """Sample movies and users weighted by rating count, and return the highest-error ratings matching both samples."""
    ratings = read_train(spark, data_dir)
    movies, users = materialize_all(
        *(
            sample_keys_by_activity(ratings, key, n_drawn, seed)
            for key, seed in _SPOT_CHECK_SEEDS.items()
        )
    )
    sampled = ratings.join(F.broadcast(movies), "movie_id", "semi").join(
        F.broadcast(users), "user_id", "semi"
    )
    scored = residuals(materialize(sampled), fit_training_model(spark, data_dir))
    sample_sizes = {"n_movies": F.lit(movies.count()), "n_users": F.lit(users.count())}
    return _worst_with_titles(scored, read_movies(spark, data_dir), n).withColumns(
        sample_sizes
    )


def worst_users_and_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 6000 users and top 1000 movies, ranked by maximum absolute residual."""
    scored = materialize_train_residuals(spark, data_dir)
    users, movies = (
        cohorts.top_keys_by_error(scored, f"{entity}_id", n).selectExpr(
            f"'{entity}' AS side",
            f"{entity}_id AS id",
            "place",
            "n",
            "max_abs_residual",
        )
        for entity, n in (("user", N_WORST_USERS), ("movie", N_WORST_MOVIES))
    )
    return users.union(movies)


def movie_residual_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box-plot statistics of the residuals per movie to identify polarising movies."""
    return box_stats(scored_train(spark, data_dir), "residual", ["movie_id"])


def approx_residual_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the residual quartiles and 1st and 99th percentiles per genre, before applying genre effects."""
    ratings = read_train(spark, data_dir)
    model = fit_model(ratings)
    # Attach the genres to the movie effects so the ratings are joined on movie_id only once.
    genres = read_movies(spark, data_dir).select(
        "movie_id", genre_list().alias("genres")
    )
    movies = materialize(model.movies.drop("genres").join(genres, "movie_id", "left"))
    error = round_for_ranking(F.expr("pred_bias - rating")).alias("bias_residual")
    exploded = attach_terms(ratings, replace(model, movies=movies)).select(
        error, F.expr("explode(movie_genres) genre")
    )
    return approximate_percentiles(
        exploded, "bias_residual", ["genre"], percents=(1, 25, 50, 75, 99)
    )


def cohort_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 100 highest-error users under the movie and user effects model, plus a random control cohort."""
    ratings, model, members = _build_cohorts(spark, data_dir)
    return cohorts.summarize_cohort_members(
        residuals(cohorts.select_cohort_rows(ratings, members), model), model
    )


def cohort_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rating mean and standard deviation across the two cohorts and all users."""
    ratings, _, members = _build_cohorts(spark, data_dir)
    return cohorts.compare_cohort_rating_stats(ratings, members)


def cohort_user_effect_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the distribution of user effects between the two cohorts."""
    _, model, members = _build_cohorts(spark, data_dir)
    effects = cohorts.select_cohort_rows(model.users, members)
    return histogram(effects, "user_effect", ["cohort"]).withColumnRenamed(
        "n", "n_users"
    )


def cohort_genre_study(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rating statistics per cohort and genre, ranking each cohort's genres by ascending mean rating."""
    ratings, _, members = _build_cohorts(spark, data_dir)
    stats = genre_stats(
        cohorts.select_cohort_rows(ratings, members),
        read_movies(spark, data_dir),
        by=["cohort"],
    )
    rank_window = Window.partitionBy("cohort").orderBy(
        round_for_ranking(F.col("mean_rating")), "genre"
    )
    return stats.withColumn("place", F.row_number().over(rank_window))


def cohort_taste_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each cohort member's mean rating per genre to check whether high-error users vary more by genre."""
    ratings, _, members = _build_cohorts(spark, data_dir)
    means = user_genre_means(
        cohorts.select_cohort_rows(ratings, members),
        read_movies(spark, data_dir),
        by=["cohort"],
    )
    return with_genre_spread(means, by=["cohort"])


def cohort_residual_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box-plot statistics of the residuals per cohort and genre, before applying genre effects."""
    ratings, model, members = _build_cohorts(spark, data_dir)
    scored = residuals(cohorts.select_cohort_rows(ratings, members), model)
    return box_stats(
        explode_genres(scored, read_movies(spark, data_dir)),
        "bias_residual",
        ["cohort", "genre"],
    )


def tuned_error_report(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Write the cohort report with tuned shrinkage, and return its per-genre statistics, box plots and histograms."""
    ratings = read_train(spark, data_dir)
    keys = ["cohort", "genre", "best_lam"]
    report = studies.write_error_report(
        ratings, read_movies(spark, data_dir), resolve_output_folder(spark, out_dir)
    )
    bin_counts = F.expr("sort_array(collect_list(struct(bin, n))).n AS mean_histogram")
    bin_range = (
        F.expr("min(bin_low) AS bins_from"),
        F.expr("max(bin_high) AS bins_to"),
    )
    histograms = (
        report.read("genre_histograms").groupBy(keys).agg(*bin_range, bin_counts)
    )
    return (
        report.read("genre_stats")
        .join(report.read("error_boxes").drop("n"), keys)
        .join(histograms, keys)
    )


def _worst_with_titles(scored: DataFrame, movies: DataFrame, n: int) -> DataFrame:
    worst = materialize(cohorts.top_ratings_by_error(scored, n))
    titles = lookup(movies, worst.select("movie_id"), "movie_id", "left_semi")
    return worst.join(titles, "movie_id", "left").select(
        "place", *RATING_COLUMNS, "title", "prediction", "residual"
    )


def _build_cohorts(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, RatingModel, DataFrame]:
    """Return the training ratings, a model fitted without genre effects, and the members of both cohorts."""
    ratings = read_train(spark, data_dir)
    model = fit_model(ratings)
    return (
        ratings,
        model,
        materialize(cohorts.select_cohorts(ratings, residuals(ratings, model))),
    )
