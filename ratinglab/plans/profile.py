"""Data profiling jobs: table sizes, distributions, and data quality checks of the models' assumptions."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ratinglab.operators import profile, quality
from ratinglab.operators.catalogue import MAIN_GENRES
from ratinglab.sources.tables import read_movies, read_table, read_train


def dataset_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the raw training and holdout tables: shape, distinct ids, anomalous values and duplicate pairs."""
    train_profile, holdout_profile = (
        profile.profile_ratings(read_table(spark, data_dir, name)).select(
            F.lit(name).alias("table_name"), "*"
        )
        for name in ("ratings", "holdout_ratings")
    )
    return train_profile.union(holdout_profile)


def rating_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and rank rating values to show the most frequent ones and compare whole-star with half-star ratings."""
    return profile.rating_distribution(read_table(spark, data_dir, "ratings"))


def most_rated_movies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank all rated movies by their number of ratings."""
    return profile.most_rated_movies(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


def genre_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the ratings and movies whose genre string contains each of the four main genres."""
    ratings = read_table(spark, data_dir, "ratings")
    return profile.genre_match_counts(
        ratings, read_movies(spark, data_dir), MAIN_GENRES
    )


def approx_distinct_audience(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate distinct user and movie counts in the ratings, per genre and overall."""
    return profile.approximate_distinct_counts(
        read_table(spark, data_dir, "ratings"), read_movies(spark, data_dir)
    )


def lookup_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the latest rating and the movie title for each requested user-movie pair."""
    requests = read_table(spark, data_dir, "score_requests").drop("ts")
    return profile.lookup_ratings(
        requests, read_train(spark, data_dir), read_movies(spark, data_dir)
    )


def repeated_pair_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate user-movie pairs, distinguishing exact duplicates from updated ratings."""
    return quality.find_duplicate_pairs(read_train(spark, data_dir))


def holdout_coverage_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the holdout rows that are invalid, not covered by the training data, or leaked from it."""
    holdout = read_table(spark, data_dir, "holdout_ratings")
    return quality.check_holdout_coverage(
        read_train(spark, data_dir), holdout, read_movies(spark, data_dir)
    )
