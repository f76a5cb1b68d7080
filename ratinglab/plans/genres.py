"""Genre jobs: label normalisation and per-genre rating statistics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators import catalogue, tastes
from ratinglab.operators.distributions import histogram
from ratinglab.plans.common import resolve_output_folder
from ratinglab.sources.scratch import materialize
from ratinglab.sources.tables import read_movies, read_table, read_train
from ratinglab.sources.versions import save_tables


def genre_vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct genres of rated movies, with a movie count for each."""
    rated_movie_ids = (
        read_table(spark, data_dir, "ratings").select("movie_id").distinct()
    )
    return catalogue.genre_vocabulary(
        read_movies(spark, data_dir).join(rated_movie_ids, "movie_id", "left_semi")
    )


def movie_genre_bridge(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build and save a bridge table with one row per movie and genre."""
    bridge = catalogue.genre_bridge(read_movies(spark, data_dir))
    return save_tables(
        {"movie_genres": bridge}, resolve_output_folder(spark, out_dir)
    ).read("movie_genres")


def genre_columns(spark: SparkSession, data_dir: str, width: int = 6) -> DataFrame:
    """Split each movie's genre string into ``width`` columns."""
    return catalogue.genre_columns(read_movies(spark, data_dir), width)


def genre_rating_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the rating count, distinct user count, mean, exact median and standard deviation per genre."""
    ratings = read_train(spark, data_dir)
    movies = read_movies(spark, data_dir)
    user_counts = (
        tastes.user_genre_means(ratings, movies)
        .groupBy("genre")
        .agg(F.expr("count(*) AS n_users"))
    )
    stats = tastes.genre_stats(ratings, movies).join(user_counts, "genre")
    return stats.select(
        "genre", "n", "n_users", "mean_rating", "median_rating", "sd_rating"
    )


def user_genre_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each user's mean rating per genre and the standard deviation of those means."""
    return tastes.with_genre_spread(
        tastes.user_genre_means(
            read_train(spark, data_dir), read_movies(spark, data_dir)
        )
    )


def genre_mean_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a histogram of users' mean ratings per genre, with shared bin edges so genres are comparable."""
    means = tastes.user_genre_means(
        read_train(spark, data_dir), read_movies(spark, data_dir)
    )
    binned = histogram(
        materialize(means.select("genre", "mean_rating")),
        "mean_rating",
        ["genre"],
        shared_range=True,
    )
    return binned.withColumnRenamed("n", "n_users")


def user_genre_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot each user's mean ratings for the four main genres into columns."""
    return tastes.user_genre_pivot(
        read_train(spark, data_dir), read_movies(spark, data_dir), catalogue.MAIN_GENRES
    )
